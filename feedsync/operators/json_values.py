"""Strict JSON parsing and schemaless JSON access using Spark's variant type.

Spark's parsers ignore any content after the first value. To detect it, the input is parsed as the
array ``[text, checksum]``: the checksum is the second element only if the text is a single value.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    from_json,
    get,
    least,
    lit,
    map_entries,
    map_from_arrays,
    regexp_count,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from feedsync.operators.reshape import with_column_no_pushdown

JSON_OBJECT = "map<string, variant>"

# Maximum nesting depth supported by Spark's parser.
_MAX_DEPTH = 1000

# Numbers that a variant would round to a double: integers over 38 digits, and any other numbers
# that are equally long or have an exponent.
LONG_INTEGER = r"-?[1-9]\d{38,}+"
INEXACT_NUMBER = (
    r"-?(?=[\d.]{39}|[\d.]++[eE])(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}


def with_typed_json(
    df: DataFrame, text_col: str, output_col: str, fields: str
) -> DataFrame:
    """Parse ``text_col`` as JSON and add it as a struct with the DDL ``fields``.

    The result is null unless the text is exactly one well-formed object matching the schema. This
    is over twice as fast as ``with_parsed_json``, which can be the fallback for the remaining rows.
    """
    checksum = xxhash64(text_col).cast("string")
    # The input could close the array and repeat its key, so add a sentinel before it as well.
    sentinel = concat(lit('{"_checksum":"'), checksum, lit('"}'))
    wrapped = concat(
        lit('{"list":['), sentinel, lit(","), text_col, lit(","), sentinel, lit("]}")
    )
    schema = f"list array<struct<{fields}, _checksum string>>, _misfit string"
    parsed_df = with_column_no_pushdown(
        df, output_col, from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    )
    items = col(output_col)["list"]
    leading, trailing = (get(items, index)["_checksum"] for index in (0, 2))
    is_single_value = (
        (size(items) == 3) & (leading == trailing) & (trailing == checksum)
    )
    is_valid = col(output_col)["_misfit"].isNull() & is_single_value
    return parsed_df.withColumn(
        output_col, when(is_valid, get(items, 1).dropFields("_checksum"))
    )


def with_parsed_json(
    df: DataFrame, text_col: Column | str, output_col: str
) -> DataFrame:
    """Add ``text_col`` parsed as a variant, or null unless it is exactly one valid JSON value.

    JSON allows duplicate object keys, so this enables the session setting that accepts them.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = xxhash64(text_col).cast("string")
    wrapped = try_parse_json(concat(lit("["), text_col, lit(","), checksum, lit("]")))
    is_single_value = try_variant_get(output_col, "$[1]", "string") == checksum
    value = when(is_single_value, try_variant_get(output_col, "$[0]", "variant"))
    return with_column_no_pushdown(df, output_col, wrapped).withColumn(
        output_col, value
    )


def quote_numbers(text: Column, number_pattern: str, prefix: str = "") -> Column:
    """Rewrite JSON numbers matching ``number_pattern`` as strings starting with ``prefix``.

    ``number_pattern`` is ``LONG_INTEGER`` or ``INEXACT_NUMBER``. Quoting preserves the numbers'
    exact text during parsing. Malformed JSON stays malformed.
    """
    value_pattern = rf"{number_pattern}(?=\s*+[,\]}}])"
    skip_pattern = (
        rf'[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{value_pattern})[\d-][\d.eE+-]*+'
    )
    quoted = regexp_replace(
        text, rf"\G((?:{skip_pattern})*+)({value_pattern})", f'$1"{prefix}$2"'
    )
    # Few rows contain such numbers, and this pre-check is much cheaper than the replacement.
    may_match = text.rlike(r"\d(?:[\d.]{38}|[eE][-+]?\d++\s*+[,\]}])")
    return when(may_match, quoted).otherwise(text)


def json_leaves(value: Column) -> Column:
    """Flatten a JSON object into (dotted path, value) structs, one per non-object value.

    Nested objects are expanded breadth-first to any depth; arrays are not expanded. For duplicate
    paths, the first value is kept. Returns null if the input is not an object.
    """

    def get_entries(variant: Column) -> Column:
        return map_entries(variant.try_cast(JSON_OBJECT))

    def get_children(parent: Column) -> Column:
        return transform(
            get_entries(parent["value"]),
            lambda child: child.withField(
                "key", concat_ws(".", parent["key"], child["key"])
            ),
        )

    def expand_level(acc: Column, _: Column) -> Column:
        leaves = F.filter(
            acc["level"], lambda entry: get_entries(entry["value"]).isNull()
        )
        next_level = flatten(array_compact(transform(acc["level"], get_children)))
        return struct(
            concat(acc["leaves"], leaves).alias("leaves"), next_level.alias("level")
        )

    def deduplicate_paths(acc: Column) -> Column:
        leaves = acc["leaves"]
        paths = acc["leaves"]["key"]
        deduped = F.filter(
            leaves, lambda leaf, i: array_position(paths, leaf["key"]) == i + 1
        )
        return when(size(array_distinct(paths)) < size(leaves), deduped).otherwise(
            leaves
        )

    # The number of objects in the value's schema is an upper bound on its depth.
    n_objects = regexp_count(schema_of_variant(value), lit("OBJECT<"))
    levels = array_repeat(lit(0), least(n_objects, lit(_MAX_DEPTH)))
    empty_leaves = array().cast("array<struct<key string, value variant>>")
    initial_state = struct(
        empty_leaves.alias("leaves"), get_entries(value).alias("level")
    )
    leaves = aggregate(levels, initial_state, expand_level, deduplicate_paths)
    return when(get_entries(value).isNotNull(), leaves)


def json_kind(value: Column | str) -> Column:
    """Return the JSON type: "object", "array", "string", "boolean", "null" or "number"."""
    json_types = map_from_arrays(
        lit(["OBJECT", "ARRAY", "STRING", "BOOLEAN", "VOID"]),
        lit(["object", "array", "string", "boolean", "null"]),
    )
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(try_element_at(json_types, spark_type), lit("number"))


def json_record(keys: Mapping[str, str]) -> Column:
    """Serialize a row as JSON with string values, keeping nulls. ``keys`` maps columns to keys."""
    record = struct(
        *[col(column).cast("string").alias(key) for column, key in keys.items()]
    )
    return to_json(record, {"ignoreNullFields": "false"})
