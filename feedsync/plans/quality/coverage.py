"""Feed coverage checks: unfetched days, late-arriving notices and request limit truncation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    row_number,
    unix_date,
    when,
)

from feedsync.functions.dates import format_request_date
from feedsync.functions.notices import (
    has_solicitation_number,
    has_ranked_ptype,
    is_selected,
)
from feedsync.operators.calendar import build_date_spine
from feedsync.operators.joins import lookup_join
from feedsync.operators.reshape import union_by_name
from feedsync.plans.feed.search import limit_notices_per_slice
from feedsync.schemas import PAIRING_KEY, RANKED_PTYPES, REQUEST_LIMIT, SLICE_KEY
from feedsync.sources.pages import decode_pages, is_good_page
from feedsync.sources.tables import read_table, read_tables


def count_late_arrivals(notices: DataFrame) -> DataFrame:
    """Return each run date's requested day and its counts of on-time, late and early notices."""
    counts = notices.groupBy(
        col("fetched_at").cast("date").alias("run_date"), *SLICE_KEY
    ).count()
    load_date = date_sub("run_date", 1)
    days_late = datediff(load_date, "posted_day")
    timing = {"on_time": days_late == 0, "late": days_late > 0, "early": days_late < 0}
    return counts.groupBy("run_date").agg(
        load_date.alias("window_day"),
        format_request_date(load_date).alias("window_text"),
        *[
            F.sum(when(c, col("count")).otherwise(0)).alias(name)
            for name, c in timing.items()
        ],
        count_if(timing["late"]).alias("late_slices"),
        F.max(when(timing["late"], days_late)).alias("max_days_late"),
    )


def find_coverage_gaps(notices: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the date ranges per ranked type with neither an archived notice nor a valid page."""
    date_spine = build_date_spine(
        notices.select("posted_day").union(pages.select("posted_day"))
    )
    decoded = decode_pages(pages.filter(has_ranked_ptype()), ["active"])
    coverage = union_by_name(
        [
            date_spine.withColumn("ptype", explode(lit(RANKED_PTYPES))),
            notices.filter(has_ranked_ptype()).select(
                *SLICE_KEY, lit(True).alias("good")
            ),
            decoded.select(*SLICE_KEY, is_good_page().alias("good")),
        ]
    )
    slices = coverage.groupBy(*SLICE_KEY).agg(
        count_if("good").alias("good"), count_if(~col("good")).alias("bad")
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    # Each window partition holds only one row per day.
    row_num = row_number().over(Window.partitionBy("ptype").orderBy("posted_day"))
    missed = slices.filter(col("good") == 0).withColumn(
        "run", unix_date("posted_day") - row_num
    )
    first_day = F.min("posted_day")
    last_day = F.max("posted_day")
    gaps = missed.groupBy("ptype", "run").agg(
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        count("*").cast("int").alias("missed_days"),
        format_request_date(first_day).alias("posted_from"),
        format_request_date(last_day).alias("posted_to"),
        F.sum("bad").alias("bad_pages"),
    )
    return gaps.drop("run")


def count_overflow_losses(notices: DataFrame, limit: int = REQUEST_LIMIT) -> DataFrame:
    """Count the notices and solicitation numbers per slice that a single request would miss."""
    selected = notices.filter(is_selected())
    delivered = limit_notices_per_slice(notices, limit).select(*PAIRING_KEY)
    expected_keys = (
        selected.filter(has_solicitation_number()).select(*PAIRING_KEY).distinct()
    )
    missing_keys = expected_keys.join(delivered, PAIRING_KEY, "left_anti")
    delivered_numbers = delivered.select(
        "solicitation_number", lit(True).alias("elsewhere")
    ).distinct()
    losses = lookup_join(
        missing_keys, delivered_numbers, ["solicitation_number"]
    ).select(*SLICE_KEY, col("elsewhere").isNull().alias("never"))
    notice_count = count("is_notice")
    combined = union_by_name(
        [selected.select(*SLICE_KEY, lit(True).alias("is_notice")), losses]
    )
    return combined.groupBy(*SLICE_KEY).agg(
        notice_count.alias("active_notices"),
        ceil(notice_count / limit).alias("requests_needed"),
        greatest(notice_count - limit, lit(0)).alias("lost_notices"),
        count("never").alias("lost_numbers"),
        count_if("never").alias("never_delivered"),
    )


def request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per run date, the late notices that requesting only the previous day would miss."""
    return count_late_arrivals(read_table(spark, data_dir, "notices"))


def missed_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests needed to backfill gaps in the fetched data."""
    return find_coverage_gaps(*read_tables(spark, data_dir, "notices", "feed_pages"))


def slice_overflow(
    spark: SparkSession, data_dir: str, limit: int = REQUEST_LIMIT
) -> DataFrame:
    """Measure the data silently lost to the feed's per-request limit without pagination."""
    return count_overflow_losses(read_table(spark, data_dir, "notices"), limit)
