"""Incrementally load landed pages into the notice archive, which reports and models read."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from feedsync.operators.calendar import collect_distinct_days, filter_posted_window
from feedsync.operators.ids import find_free_id_range_start
from feedsync.operators.joins import lookup_join
from feedsync.operators.ordering import with_row_number
from feedsync.schemas import SLICE_KEY, TABLE_SCHEMAS
from feedsync.session import materialize, resolve_output_folder, run_concurrently
from feedsync.sinks.daily import DayPartitionedTable
from feedsync.sources.pages import bad_pages, decode_and_materialize
from feedsync.sources.tables import get_page_archive_table, read_tables

_PAGE_KEYS = [*SLICE_KEY, "page_id"]
_ADDED_SCHEMA = f"{TABLE_SCHEMAS['notices']}, page_id bigint, pos int"


def find_unarchived_pages(
    pages: DataFrame, page_archive: DayPartitionedTable
) -> DataFrame:
    """Return the pages that have no notices in ``page_archive``.

    The anti-join uses only page keys, so page bodies are read only for days with new pages, and
    are not shuffled as long as the set of new keys is small.
    """
    if not page_archive.folders(pages):
        return pages
    archived_keys = (
        page_archive.read(StructType.fromDDL(_ADDED_SCHEMA), days=pages)
        .select(_PAGE_KEYS)
        .distinct()
    )
    new_keys = materialize(
        pages.select(_PAGE_KEYS).join(archived_keys, _PAGE_KEYS, "left_anti")
    )
    return pages.filter(col("posted_day").isin(collect_distinct_days(new_keys))).join(
        new_keys, _PAGE_KEYS, "left_semi"
    )


def archive_pages(
    notices: DataFrame,
    pages: DataFrame,
    page_archive: DayPartitionedTable,
    quarantine: DayPartitionedTable,
) -> DataFrame:
    """Add notices from unarchived pages to ``page_archive``, and return its full contents.

    New notices get landing ids unused in both tables, ascending in feed order within each slice.
    To preserve that order, notices after a late-arriving page in its slice also get new ids. Rows
    keep their ``page_id`` and ``pos``, so a rerun adds only newly landed or repaired pages.
    """
    schema = StructType.fromDDL(_ADDED_SCHEMA)
    decoded = decode_and_materialize(find_unarchived_pages(pages, page_archive))
    incoming = decoded.notices
    existing = page_archive.read(schema, days=decoded.notices)
    first_new_pages = incoming.groupBy(*SLICE_KEY).agg(
        F.min("page_id").alias("first_new")
    )
    needs_new_id = coalesce(col("page_id") > col("first_new"), lit(False))
    existing = lookup_join(existing, first_new_pages, SLICE_KEY)
    rows_to_number = incoming.unionByName(
        existing.filter(needs_new_id).select(incoming.columns)
    )

    used_ids = notices.select("landing_id").union(
        page_archive.read(schema).select("landing_id")
    )
    numbered = _with_landing_ids(
        rows_to_number, find_free_id_range_start(used_ids, rows_to_number)
    ).select(schema.names)
    rows = numbered.union(existing.filter(~needs_new_id).select(schema.names))
    run_concurrently(
        lambda: page_archive.replace(rows, days=incoming),
        lambda: quarantine.replace(bad_pages(decoded.pages), days=pages),
    )
    return page_archive.read(schema)


def _with_landing_ids(notices: DataFrame, first_id: int) -> DataFrame:
    """Assign consecutive landing ids from per-day row numbers and cumulative day offsets."""
    # The only unpartitioned window processes just one row per day.
    offset = F.sum("count").over(Window.orderBy("posted_day")) - col("count")
    day_offsets = (
        notices.groupBy("posted_day")
        .count()
        .select("posted_day", offset.alias("before"))
    )
    numbered = with_row_number(
        notices, ["posted_day"], ["ptype", "page_id", "pos"], "page_id", "place"
    )
    landing_id = col("before") + col("place") - 1 + first_id
    return lookup_join(numbered, day_offsets, ["posted_day"]).withColumn(
        "landing_id", landing_id
    )


def archive_feed_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Archive notices from new pages under unused ids, and return all notices added so far."""
    folder = resolve_output_folder(spark, output_dir)
    notices, pages = read_tables(spark, data_dir, "notices", "feed_pages")
    archived = archive_pages(
        notices,
        filter_posted_window(pages, first_day, last_day),
        get_page_archive_table(spark, folder),
        DayPartitionedTable(spark, f"{folder}/bad_pages"),
    )
    return archived.select(
        "landing_id", "page_id", "pos", *SLICE_KEY, "solicitation_number", "title"
    )
