"""Data quality gate for strict loads: a day with a bad page is blocked until it is repaired."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count_if, lit, struct, when

from feedsync.errors import BadPageError
from feedsync.functions.notices import has_ranked_ptype, type_rank
from feedsync.sources.pages import decode_pages, is_good_page
from feedsync.sources.tables import read_table


def validate_pages(pages: DataFrame) -> DataFrame:
    """Return pages of the ranked types with their ``verdict``, decoding only what is needed."""
    return decode_pages(pages.filter(has_ranked_ptype()), ["active"])


def _first_bad_page() -> Column:
    page = struct(type_rank(), "page_id", "ptype", "verdict")
    return F.min(when(has_ranked_ptype() & ~is_good_page(), page)).alias("stop")


def compute_daily_load_status(pages: DataFrame) -> DataFrame:
    """Return each day's load status and, if blocked, its first bad page and held notice count."""
    daily_stats = (
        validate_pages(pages)
        .groupBy("posted_day")
        .agg(
            _first_bad_page(),
            count_if(~is_good_page()).alias("bad_pages"),
            F.sum(coalesce(array_size("notices"), lit(0))).alias("notices"),
        )
    )
    may_load = col("bad_pages") == 0
    return daily_stats.select(
        "posted_day",
        may_load.alias("may_load"),
        "bad_pages",
        col("stop.page_id").alias("stop_page_id"),
        col("stop.ptype").alias("stop_ptype"),
        col("stop.verdict").alias("stop_reason"),
        when(may_load, 0).otherwise(col("notices")).alias("held_notices"),
    )


def get_blocked_days(validated_pages: DataFrame) -> dict[date, str]:
    """Map each blocked day to an error message identifying its first bad page."""
    blocked_days = (
        validated_pages.groupBy("posted_day").agg(_first_bad_page()).dropna().collect()
    )
    return {
        day: f"page {page.page_id} of {day}, type {page.ptype}, is bad: {page.verdict}"
        for day, page in sorted(blocked_days)
    }


def require_no_blocked_days(blocked_days: dict[date, str]) -> None:
    if blocked_days:
        raise BadPageError("; ".join(blocked_days.values()))


def gate_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which days pass strict validation, and which page blocks each failing day."""
    return compute_daily_load_status(read_table(spark, data_dir, "feed_pages"))
