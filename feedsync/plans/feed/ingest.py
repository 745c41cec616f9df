"""Decode landed pages into a notice table with a fixed schema, regardless of the day's batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, struct

from feedsync.functions.notices import entry_count, is_loadable
from feedsync.plans.feed.search import flatten_address
from feedsync.schemas import NOTICE_FIELDS, SLICE_KEY
from feedsync.session import resolve_output_folder, run_concurrently
from feedsync.sinks.daily import DayPartitionedTable
from feedsync.sources.pages import bad_pages, decode_and_materialize, require_good_pages
from feedsync.sources.tables import read_table


def select_loadable_notices(notices: DataFrame) -> DataFrame:
    """Filter ``page_notices`` output to loadable rows, keyed by ``landing_id`` (page, position)."""
    loadable = notices.filter(is_loadable())
    return loadable.withColumn("landing_id", struct("page_id", "pos")).drop(
        "page_id", "pos"
    )


def ingest_pages(
    pages: DataFrame,
    notice_table: DayPartitionedTable,
    quarantine: DayPartitionedTable,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the pages' day partitions in both tables and return the notice table.

    Bad pages are quarantined. In strict mode, any bad page fails the job before it writes.
    """
    decoded = decode_and_materialize(pages)
    if strict:
        require_good_pages(decoded.pages)
    run_concurrently(
        lambda: notice_table.replace(decoded.notices, days=decoded.pages),
        lambda: quarantine.replace(bad_pages(decoded.pages), days=decoded.pages),
    )
    return notice_table.read(decoded.notices.schema)


def ingest_feed_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest all feed pages into a table and return each notice with its contact entry count."""
    folder = resolve_output_folder(spark, output_dir)
    notices = ingest_pages(
        read_table(spark, data_dir, "feed_pages"),
        DayPartitionedTable(spark, f"{folder}/page_notices"),
        DayPartitionedTable(spark, f"{folder}/bad_pages"),
        strict,
    )
    return flatten_address(notices).select(
        "page_id",
        "pos",
        *SLICE_KEY,
        *NOTICE_FIELDS,
        entry_count().alias("entries"),
        get("point_of_contact.email", 0).alias("first_email"),
    )
