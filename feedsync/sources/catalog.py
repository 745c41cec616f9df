"""Parse CRM custom object descriptions into a field catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    get,
    lit,
    try_variant_get,
)

from feedsync.errors import MissingFieldsError
from feedsync.operators.json_values import with_parsed_json
from feedsync.operators.reshape import explode_records
from feedsync.schemas import MAPPED_JSON_NAMES


def parse_descriptions(descriptions: DataFrame) -> DataFrame:
    """Add a ``fields`` column, which is null if the body cannot be parsed."""
    fields = try_variant_get(
        "json", "$.fields", "array<struct<id string, name string>>"
    )
    parsed = with_parsed_json(descriptions, "body", "json")
    return parsed.select("object_id", "body", fields.alias("fields"))


def build_field_catalog(descriptions: DataFrame) -> DataFrame:
    """Return one row per field, with ``object_id``, ``pos``, ``field_id`` and ``field_name``."""
    fields = explode_records(parse_descriptions(descriptions), "fields", ["object_id"])
    return fields.withColumnsRenamed({"id": "field_id", "name": "field_name"})


def resolve_field_ids(descriptions: DataFrame, field_names: list[str]) -> DataFrame:
    """Return the number of ``matches`` and the first ``field_id`` per object and field name."""
    requested_fields = parse_descriptions(descriptions).withColumn(
        "field_name", explode(lit(field_names))
    )
    matching_fields = F.filter(
        "fields", lambda field: field["name"] == col("field_name")
    )
    return requested_fields.select(
        "object_id",
        "field_name",
        coalesce(array_size(matching_fields), lit(0)).alias("matches"),
        get(matching_fields, 0)["id"].alias("field_id"),
    )


def require_field_ids(descriptions: DataFrame, object_id: str) -> dict[str, str]:
    """Return an object's mapped field IDs, keyed by JSON name. Raise if any is missing."""
    object_description = descriptions.filter(col("object_id") == object_id)
    resolved = resolve_field_ids(object_description, MAPPED_JSON_NAMES).collect()
    field_ids = {row.field_name: row.field_id for row in resolved}
    if missing := [name for name in MAPPED_JSON_NAMES if field_ids.get(name) is None]:
        raise MissingFieldsError(f"object {object_id}", missing)
    return field_ids
