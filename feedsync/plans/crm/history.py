"""Build contact history (SCD Type 2), which the CRM loses by overwriting records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lower,
    row_number,
    struct,
)

from feedsync.operators.dedup import keep_first
from feedsync.session import resolve_output_folder
from feedsync.sinks.versioned import VersionedTable
from feedsync.sources.tables import read_table

_TRACKED_FIELDS = ["business_phone", "title", "department", "sub_tier"]


def build_contact_versions(uploads: DataFrame) -> DataFrame:
    """Version the tracked fields per email. ``valid_to`` is the next version's ``valid_from``.

    Only the first upload per email and day is kept, so window partitions have one row per day
    even for a shared mailbox.
    """
    keyed = uploads.filter(col("email_address").isNotNull()).select(
        lower("email_address").alias("email_key"),
        "posted_day",
        "upload_id",
        struct(*_TRACKED_FIELDS).alias("values"),
    )
    window = Window.partitionBy("email_key").orderBy("posted_day")
    daily_uploads = keep_first(
        keyed, ["email_key", "posted_day"], ["upload_id"]
    ).withColumns(
        {
            "starts": ~col("values").eqNullSafe(lag("values").over(window)),
            "day_number": row_number().over(window),
            "days": count("*").over(Window.partitionBy("email_key")),
        }
    )
    next_start = coalesce(lead("day_number").over(window), col("days") + 1)
    return daily_uploads.filter("starts").select(
        "email_key",
        row_number().over(window).alias("version"),
        "values.*",
        col("posted_day").alias("valid_from"),
        lead("posted_day").over(window).alias("valid_to"),
        (next_start - col("day_number")).alias("days_seen"),
    )


def contact_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the version history of each contact's phone, job title and agency."""
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/contact_history"
    )
    return table.write(
        build_contact_versions(read_table(spark, data_dir, "contact_uploads"))
    )
