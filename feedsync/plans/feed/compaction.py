"""Deduplicate refetched notices in the archive, keeping one row per notice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from feedsync.operators.dedup import keep_last
from feedsync.schemas import ADDRESS_PARTS, SLICE_KEY, TOP_LEVEL_FIELDS
from feedsync.session import resolve_output_folder
from feedsync.sinks.versioned import VersionedTable
from feedsync.sources.tables import read_table

_FETCH_METADATA_COLUMNS = ["fetches", "first_landing_id", "changed"]


def get_latest_fetches(notices: DataFrame) -> DataFrame:
    """Return the latest full row for each notice, with its fetch count and a change flag.

    Rows in the same slice with the same ``ui_link`` are fetches of the same notice. Rows with a
    null link cannot be matched, so each is treated as a separate notice.
    """
    rows = notices.drop(*_FETCH_METADATA_COLUMNS)
    content = struct(
        *TOP_LEVEL_FIELDS, *[f"office_address.{part}" for part in ADDRESS_PARTS]
    )
    order_by = ["fetched_at", "landing_id"]
    latest = keep_last(
        rows.withColumn(
            "unlinked_id", when(col("ui_link").isNull(), col("landing_id"))
        ),
        ["ui_link", *SLICE_KEY, "unlinked_id"],
        order_by,
        count("*").alias("fetches"),
        F.min(struct(*order_by))["landing_id"].alias("first_landing_id"),
        (F.min(content) != F.max(content)).alias("changed"),
    )
    return latest.select(*rows.columns, *_FETCH_METADATA_COLUMNS)


def compact_refetched_notices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest fetch of every notice to a new table, and return the retained rows."""
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/compacted_notices"
    )
    latest = table.write(get_latest_fetches(read_table(spark, data_dir, "notices")))
    return latest.select(
        "landing_id",
        *SLICE_KEY,
        "ui_link",
        "solicitation_number",
        "title",
        "active",
        *_FETCH_METADATA_COLUMNS,
    )
