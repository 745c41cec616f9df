"""Combine archived notices and unarchived pages into a single ordered history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from feedsync.functions.notices import has_ranked_ptype, type_rank
from feedsync.operators.ordering import with_row_number
from feedsync.operators.reshape import union_by_name
from feedsync.plans.feed.archive import find_unarchived_pages
from feedsync.schemas import SLICE_KEY
from feedsync.session import materialize
from feedsync.sources.pages import decode_pages, page_notices
from feedsync.sources.tables import get_page_archive_table, read_tables

_FIELDS = ["solicitation_number", "title", "active", "ui_link"]


def build_feed_history(notices: DataFrame, pages: DataFrame) -> DataFrame:
    """Return all notices of the ranked types, including duplicates, numbered within each day.

    ``day_order`` matches the load order: type rank, then archive before pages, then feed order.
    """
    archived = notices.filter(has_ranked_ptype()).select(
        lit(False).alias("paged"),
        col("landing_id").alias("source_id"),
        lit(0).alias("pos"),
        *SLICE_KEY,
        *_FIELDS,
    )
    unarchived = page_notices(
        decode_pages(pages.filter(has_ranked_ptype()), _FIELDS)
    ).select(
        lit(True).alias("paged"),
        col("page_id").alias("source_id"),
        "pos",
        *SLICE_KEY,
        *_FIELDS,
    )
    # Row numbering scans its input three times, so materialize to decode the pages only once.
    combined = union_by_name([archived, materialize(unarchived)]).withColumn(
        "type_rank", type_rank()
    )
    order_by = ["type_rank", "paged", "source_id", "pos"]
    return with_row_number(
        combined, ["posted_day"], order_by, "source_id", "day_order"
    ).select(
        when(col("paged"), "feed_pages").otherwise("notices").alias("source_table"),
        "source_id",
        "pos",
        *SLICE_KEY,
        "type_rank",
        "day_order",
        *_FIELDS,
    )


def union_feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union archived and newly landed notices, numbered in each day's load order."""
    notices, pages = read_tables(spark, data_dir, "notices", "feed_pages")
    return build_feed_history(
        notices, find_unarchived_pages(pages, get_page_archive_table(spark, data_dir))
    )
