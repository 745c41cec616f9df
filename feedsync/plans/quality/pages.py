"""Pre-load data quality checks on raw feed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_entries,
    sha2,
    when,
)

from feedsync.operators.joins import lookup_join
from feedsync.operators.json_values import JSON_OBJECT, json_kind
from feedsync.operators.reshape import union_by_name
from feedsync.schemas import REQUEST_LIMIT, SLICE_KEY, to_json_name
from feedsync.session import materialize
from feedsync.sources.pages import NOTICE_COLUMNS, decode_pages, parse_pages
from feedsync.sources.tables import read_table

_EXPECTED_KEYS = [to_json_name(column) for column in NOTICE_COLUMNS]
_VALUE_KINDS = ["array", "boolean", "number", "object", "string"]


def validate_pages(pages: DataFrame, limit: int = REQUEST_LIMIT) -> DataFrame:
    """Return each page's ``verdict`` and notice count, and flag duplicates within a slice.

    ``repeat_of`` is the first page with the same body. Bodies are compared by SHA-256 digest to
    avoid shuffling them.
    """
    hashed = pages.withColumn("digest", sha2("body", 256))
    dedup_keys = [*SLICE_KEY, "digest"]
    first_pages = hashed.groupBy(*dedup_keys).agg(F.min("page_id").alias("first_page"))
    validated = decode_pages(hashed, ["active"]).select(
        "page_id", *dedup_keys, "verdict", array_size("notices").alias("notice_count")
    )
    is_duplicate = (col("verdict") == "ok") & (col("first_page") != col("page_id"))
    return lookup_join(validated, first_pages, dedup_keys).select(
        "page_id",
        *SLICE_KEY,
        "verdict",
        "notice_count",
        coalesce(col("notice_count") >= limit, lit(False)).alias("at_limit"),
        when(is_duplicate, col("first_page")).alias("repeat_of"),
    )


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Return daily counts and value types for each expected or observed top-level notice key."""
    notices = (
        parse_pages(pages, JSON_OBJECT)
        .select(*SLICE_KEY, "page_id", explode("notices").alias("notice"))
        .filter(col("notice").isNotNull())
    )
    # Append a null sentinel key to every notice; its counts provide the daily totals.
    json_entries = notices.select(
        *SLICE_KEY,
        "page_id",
        inline(array_append(map_entries("notice"), lit(None))).alias(
            "json_key", "value"
        ),
    ).withColumn("kind", json_kind("value"))
    per_page = json_entries.groupBy(*SLICE_KEY, "page_id", "json_key").agg(
        count("*").alias("present"),
        *[
            count_if(col("kind") == kind).alias(kind)
            for kind in ["null", *_VALUE_KINDS]
        ],
    )
    count_columns = ["pages", "present", "null", *_VALUE_KINDS]
    sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns]
    per_day = materialize(
        per_page.withColumn("pages", lit(1))
        .groupBy("posted_day", "json_key")
        .agg(*sum_exprs)
    )

    is_total = col("json_key").isNull()
    totals = per_day.filter(is_total).select(
        "posted_day",
        col("present").alias("day_notices"),
        col("pages").alias("day_pages"),
    )
    expected_keys = totals.select(
        "posted_day", explode(lit(_EXPECTED_KEYS)).alias("json_key")
    )
    all_keys = union_by_name([per_day.filter(~is_total), expected_keys])
    report = all_keys.groupBy("posted_day", "json_key").agg(*sum_exprs)
    observed_kinds = [when(col(kind) > 0, kind) for kind in _VALUE_KINDS]
    return lookup_join(report, totals, ["posted_day"]).select(
        "posted_day",
        "json_key",
        col("json_key").isin(_EXPECTED_KEYS).alias("expected"),
        "present",
        (col("day_notices") - col("present")).alias("absent"),
        col("null").alias("null_values"),
        concat_ws(",", *observed_kinds).alias("kinds"),
        (col("day_pages") - col("pages")).alias("pages_without"),
    )


def validate_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed, truncated, empty and duplicate responses, and those at the request limit."""
    return validate_pages(read_table(spark, data_dir, "feed_pages"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily schema drift in the feed: new keys, missing keys, nulls and type changes."""
    return detect_schema_drift(read_table(spark, data_dir, "feed_pages"))
