"""Import definitions: mappings from payload keys to CRM fields, and record matching rules."""

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bool_and,
    col,
    collect_list,
    concat,
    count,
    format_string,
    inline,
    length,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    struct,
    to_json,
    when,
)

from feedsync.operators.reshape import require_columns
from feedsync.schemas import (
    CONTACT_FIELDS,
    CONTACT_MAPPING,
    MAPPED_FIELDS,
    MAPPED_JSON_NAMES,
    OPPORTUNITY_OBJECT_ID,
    OPPORTUNITY_PAYLOAD_KEYS,
)
from feedsync.session import resolve_output_folder
from feedsync.sinks.versioned import VersionedTable
from feedsync.sources.catalog import (
    build_field_catalog,
    parse_descriptions,
    require_field_ids,
    resolve_field_ids,
)
from feedsync.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

# Field reference templates and import options for the CRM's bulk API.
_CONTACT_FIELD_TEMPLATE = "{{Contact.Field(%s)}}"
_OBJECT_FIELD_TEMPLATE = "{{CustomObject[%s].Field[%s]}}"
_CONTACT_OPTIONS = {
    "identifierFieldName": "EmailAddress",
    "isSyncTriggeredOnImport": "true",
    "isUpdatingMultipleMatchedRecords": "false",
}
_OPPORTUNITY_OPTIONS = {
    "mapDataCards": "true",
    "mapDataCardsEntityField": "{{Contact.Field(C_EmailAddress)}}",
    "mapDataCardsSourceField": "primary_email",
    "mapDataCardsEntityType": "Contact",
    "mapDataCardsCaseSensitiveMatch": "false",
    "updateRule": "always",
    "identifierFieldName": "solicitationNumber",
    "isSyncTriggeredOnImport": "true",
}


def contact_definition() -> dict:
    fields = {
        key: _CONTACT_FIELD_TEMPLATE % field for key, field in CONTACT_MAPPING.values()
    }
    return {"name": "Feed contacts", "fields": fields, **_CONTACT_OPTIONS}


def check_contact_mapping(uploads: DataFrame) -> DataFrame:
    """Return one row per mapped column, with its non-null count and maximum value length."""
    require_columns(uploads, CONTACT_FIELDS, "the contact queue")
    lengths = uploads.select("upload_id", *[length(c).alias(c) for c in CONTACT_FIELDS])
    column_stats = [
        struct(
            lit(key).alias("payload_column"),
            lit(_CONTACT_FIELD_TEMPLATE % field).alias("field_reference"),
            lit(key == _CONTACT_OPTIONS["identifierFieldName"]).alias("is_identifier"),
            count(column).alias("filled_uploads"),
            F.max(column).alias("longest_value"),
        )
        for column, (key, field) in CONTACT_MAPPING.items()
    ]
    return (
        lengths.distinct()
        .agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
    )


def build_opportunity_mappings(descriptions: DataFrame) -> DataFrame:
    """Return the field id per object and mapped field, flagging objects whose ids all resolved."""
    payload_keys = [OPPORTUNITY_PAYLOAD_KEYS[column] for column in MAPPED_FIELDS]
    payload_key_map = map_from_arrays(lit(MAPPED_JSON_NAMES), lit(payload_keys))
    is_resolved = col("field_id").isNotNull()
    field_ref = when(
        is_resolved, format_string(_OBJECT_FIELD_TEMPLATE, "object_id", "field_id")
    )
    return resolve_field_ids(descriptions, MAPPED_JSON_NAMES).select(
        "object_id",
        "field_name",
        payload_key_map[col("field_name")].alias("payload_column"),
        "matches",
        "field_id",
        field_ref.alias("field_reference"),
        (col("field_name") == _OPPORTUNITY_OPTIONS["identifierFieldName"]).alias(
            "is_identifier"
        ),
        bool_and(is_resolved).over(Window.partitionBy("object_id")).alias("complete"),
    )


def opportunity_definitions(mappings: DataFrame) -> DataFrame:
    """Build the JSON ``definition`` for each object that has all mapped fields."""
    field_entries = array_sort(
        collect_list(struct("payload_column", "field_reference"))
    )
    definition = struct(
        concat(lit("Feed opportunities for object "), "object_id").alias("name"),
        map_from_entries(field_entries).alias("fields"),
        *[lit(value).alias(option) for option, value in _OPPORTUNITY_OPTIONS.items()],
    )
    complete_objects = mappings.filter("complete").groupBy("object_id")
    return complete_objects.agg(to_json(definition).alias("definition"))


def find_missing_fields(mappings: DataFrame) -> DataFrame:
    """Return the mapped field names that have no id, for each incomplete object."""
    unresolved = mappings.filter(col("field_id").isNull()).groupBy("object_id")
    return unresolved.agg(array_sort(collect_list("field_name")).alias("missing_names"))


def annotate_catalog(descriptions: DataFrame) -> DataFrame:
    """Flag catalog fields that are ``mapped``, or ``shadowed`` by an earlier duplicate name."""
    has_name = col("field_name").isNotNull()
    first_pos = F.min("pos").over(Window.partitionBy("object_id", "field_name"))
    return build_field_catalog(descriptions).withColumns(
        {
            "shadowed": has_name & (col("pos") > first_pos),
            "mapped": has_name & col("field_name").isin(MAPPED_JSON_NAMES),
        }
    )


def bind_fields(
    uploads: DataFrame, descriptions: DataFrame, object_id: str
) -> DataFrame:
    """Unpivot to one row per upload and mapped field, keeping nulls since they clear the field."""
    require_columns(uploads, MAPPED_FIELDS, "the opportunity queue")
    field_ids = require_field_ids(descriptions, object_id)

    def get_by_position(items: list[str]) -> Column:
        return lit(items)[col("place")]

    deduplicated = uploads.select("upload_id", *MAPPED_FIELDS).distinct()
    values = posexplode(array(*MAPPED_FIELDS)).alias("place", "field_value")
    return deduplicated.select("upload_id", values).select(
        "upload_id",
        get_by_position(MAPPED_JSON_NAMES).alias("field_name"),
        get_by_position([field_ids[name] for name in MAPPED_JSON_NAMES]).alias(
            "field_id"
        ),
        "field_value",
    )


def contact_import_definition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the contact import definition and check its mapping against the upload queue."""
    mapping_stats = check_contact_mapping(
        read_table(spark, data_dir, "contact_uploads")
    )
    definition = spark.range(1, numPartitions=1).select(
        lit(json.dumps(contact_definition()))
    )
    location = f"{resolve_output_folder(spark, output_dir)}/contact_definition"
    VersionedTable(spark, location, file_format="text").write(definition.toDF("value"))
    return mapping_stats


def opportunity_import_definition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a definition for each fully mapped object, and the missing fields of the others."""
    folder = resolve_output_folder(spark, output_dir)
    mappings = build_opportunity_mappings(
        read_table(spark, data_dir, "object_descriptions")
    )
    VersionedTable(
        spark, f"{folder}/opportunity_definitions", file_format="text"
    ).write(opportunity_definitions(mappings).select(col("definition").alias("value")))
    VersionedTable(spark, f"{folder}/incomplete_objects").write(
        find_missing_fields(mappings)
    )
    log.info("the names that objects lack are listed in %s/incomplete_objects", folder)
    return mappings


def scan_field_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the fields of all CRM objects, and write out the objects that fail to parse."""
    descriptions = read_table(spark, data_dir, "object_descriptions")
    unparseable = parse_descriptions(descriptions).filter(col("fields").isNull())
    location = f"{resolve_output_folder(spark, output_dir)}/unreadable_objects"
    VersionedTable(spark, location).write(unparseable.select("object_id", "body"))
    log.info("the objects that cannot be read are listed in %s", location)
    return annotate_catalog(descriptions)


def bind_opportunity_fields(
    spark: SparkSession, data_dir: str, object_id: str = OPPORTUNITY_OBJECT_ID
) -> DataFrame:
    """Unpivot queued opportunities into the field-value rows that the custom object stores."""
    tables = read_tables(spark, data_dir, "opportunity_uploads", "object_descriptions")
    return bind_fields(*tables, object_id)
