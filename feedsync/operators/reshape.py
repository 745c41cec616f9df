"""Operators that reshape DataFrames. All are narrow transformations (no shuffle)."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    inline,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import StructType

from feedsync.errors import MissingFieldsError


def _quoted_col(name: str) -> Column:
    """Return a top-level column, backtick-quoted so that dots in its name are literal."""
    return F.col("`" + name.replace("`", "``") + "`")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).filter(lit(False))


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting predicate pushdown evaluate it twice.

    Spark pushes a filter below a projection by inlining the projected expression, but does not
    push a filter below a generator whose output it references.
    """
    return df.withColumn(name, explode(array(value)))


def explode_records(
    df: DataFrame, array_col: str, keep_cols: Sequence[str | Column]
) -> DataFrame:
    """Explode an array of structs into rows of ``keep_cols``, ``pos`` and the struct fields."""
    exploded = df.select(*keep_cols, posexplode(array_col).alias("pos", "_record"))
    return exploded.select("*", "_record.*").drop("_record")


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively flatten structs into ``parent.child`` columns. Arrays are left unchanged."""

    def flatten(col, name, data_type):
        if isinstance(data_type, StructType):
            for child in data_type:
                yield from flatten(
                    col[child.name], name + separator + child.name, child.dataType
                )
        else:
            yield col.alias(name)

    return df.select(
        [
            leaf
            for field in df.schema
            for leaf in flatten(_quoted_col(field.name), field.name, field.dataType)
        ]
    )


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match ``schema``, filling missing columns with null."""
    existing_cols = set(df.columns)
    return df.select(
        [
            (_quoted_col(field.name) if field.name in existing_cols else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def stringify(
    df: DataFrame, columns: Iterable[str], null_value: Column | str | None = None
) -> DataFrame:
    """Cast columns to string, replacing nulls with ``null_value`` (a literal or an expression)."""
    default = lit(null_value)
    return df.withColumns(
        {c: coalesce(_quoted_col(c).cast("string"), default) for c in columns}
    )


def prefix_columns(
    df: DataFrame, prefix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    return df.toDF(*[name if name in exclude else prefix + name for name in df.columns])


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``MissingFieldsError`` listing any required columns missing from ``df``."""
    existing_cols = set(df.columns)
    if missing := [name for name in columns if name not in existing_cols]:
        raise MissingFieldsError(dataset_name, missing)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def diff_struct_fields(
    df: DataFrame,
    old: str,
    new: str,
    fields: Sequence[str],
    keep_cols: Sequence[str | Column],
) -> DataFrame:
    """Return one row per field that differs between two structs (null-safe string comparison)."""
    comparisons = [
        struct(
            lit(name).alias("field_name"),
            F.col(old)[name].cast("string").alias("old_value"),
            F.col(new)[name].cast("string").alias("new_value"),
        )
        for name in fields
    ]
    compared = df.select(*keep_cols, inline(array(*comparisons)))
    return compared.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
