"""Estimates from mergeable summaries. Tasks shuffle a sketch or histogram per group, not raw rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    unix_date,
    when,
)

from feedsync.functions.notices import (
    closing_day,
    is_active,
    has_ranked_ptype,
    is_selected,
    lead_email,
    sector,
)
from feedsync.operators.calendar import filter_posted_window
from feedsync.operators.fan_in import task_group
from feedsync.operators.reshape import union_by_name, with_column_no_pushdown
from feedsync.session import resolve_output_folder
from feedsync.sinks.versioned import VersionedTable
from feedsync.sources.tables import read_table

# 2**14 HyperLogLog (HLL) registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14
_QUANTILES = {"p10_days": 0.1, "p50_days": 0.5, "p90_days": 0.9}
_ROLLING_WINDOW_DAYS = 30


def _with_lead(notices: DataFrame) -> DataFrame:
    return with_column_no_pushdown(notices, "lead", lead_email()).filter(
        col("lead").isNotNull()
    )


def _build_partial_sketches(notices: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate notices with a lead into a count and an HLL sketch per key and task group."""
    sketch = hll_sketch_agg("lead", _SKETCH_BITS)
    grouped = _with_lead(notices).groupBy(*keys, task_group())
    return grouped.agg(count("*").alias("notice_count"), sketch.alias("leads"))


def _sketch_merge_aggregates() -> list[Column]:
    return [
        F.sum("notice_count").alias("notice_count"),
        hll_union_agg("leads").alias("leads"),
    ]


def estimate_reach(notices: DataFrame) -> DataFrame:
    """Estimate distinct leads over a cube of department and sector. A null dimension means all."""
    classified = notices.filter(is_active()).withColumn("sector", sector())
    dimensions = ["department", "sector"]
    sketches = _build_partial_sketches(
        classified.dropna(subset=dimensions), *dimensions
    )
    cube = sketches.cube(*dimensions).agg(*_sketch_merge_aggregates())
    cube = cube.withColumn("leads_estimate", hll_sketch_estimate("leads"))
    count_cols = ["notice_count", "leads_estimate"]
    default_total_row = notices.sparkSession.sql("SELECT 0L, 0L").toDF(*count_cols)
    grouped = union_by_name([cube, default_total_row]).groupBy(*dimensions)
    return grouped.agg(*[F.sum(name).alias(name) for name in count_cols])


def store_daily_sketches(notices: DataFrame, table: VersionedTable) -> DataFrame:
    """Upsert the sketches for the days in ``notices`` and return the sketches for all days.

    Only the given notices are read. To include a late-arriving notice, reprocess its whole day.
    """
    partial_sketches = _build_partial_sketches(
        notices.filter(is_selected()), "posted_day"
    )
    sketches = partial_sketches.groupBy("posted_day").agg(*_sketch_merge_aggregates())
    if table.exists():
        batch_days = notices.select("posted_day").distinct()
        sketches = sketches.unionByName(
            table.read().join(batch_days, "posted_day", "left_anti")
        )
    return table.write(sketches)


def estimate_rolling_leads(sketches: DataFrame) -> DataFrame:
    """Estimate daily, 30-day and cumulative distinct leads. Windows hold only one sketch per day."""
    cumulative_window = Window.orderBy(unix_date("posted_day"))
    rolling_window = cumulative_window.rangeBetween(1 - _ROLLING_WINDOW_DAYS, 0)
    return sketches.select(
        "posted_day",
        "notice_count",
        hll_sketch_estimate("leads").alias("day_leads"),
        hll_sketch_estimate(hll_union_agg("leads").over(rolling_window)).alias(
            "month_leads"
        ),
        hll_sketch_estimate(hll_union_agg("leads").over(cumulative_window)).alias(
            "total_leads"
        ),
    )


def compute_open_time_quantiles(notices: DataFrame) -> DataFrame:
    """Compute quantiles of the number of days notices stay open, by department and type.

    Durations are whole days, so a histogram is both exact and smaller than a quantile sketch.
    Each window partition holds one row per distinct duration.
    """
    group_keys = ["department", "ptype"]
    open_days = datediff(closing_day(), "posted_day")
    durations = with_column_no_pushdown(
        notices.filter(has_ranked_ptype()), "days", open_days
    ).filter("days >= 0")
    window = Window.partitionBy(*group_keys)
    cumulative_share = F.sum("count").over(window.orderBy("days")) / F.sum(
        "count"
    ).over(window)
    histogram = (
        durations.groupBy(*group_keys, "days")
        .count()
        .withColumn("share", cumulative_share)
    )
    return histogram.groupBy(*group_keys).agg(
        F.sum("count").alias("notice_count"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
        *[
            F.min(when(col("share") >= quantile, col("days"))).alias(name)
            for name, quantile in _QUANTILES.items()
        ],
    )


def find_frequent_leads(notices: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every lead with at least ``min_share`` of the notices, and none with under half that.

    The frequent-items sketch is sized to keep the count error below a quarter of ``min_share``,
    so three quarters of it is a safe threshold.
    """
    top_k = int(2 / min_share)
    max_tracked = int(16 / min_share)
    sketch = expr(f"approx_top_k_accumulate(lead, {max_tracked})")
    top_leads = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        _with_lead(notices)
        .groupBy(task_group())
        .agg(sketch.alias("sketch"), count("*").alias("notices"))
        # Spark cannot combine zero sketches, so a global aggregate would fail on empty input.
        .groupBy(lit("all"))
        .agg(top_leads.alias("top"), F.sum("notices").alias("total_notices"))
        .select(inline("top").alias("lead_email", "notices_estimate"), "total_notices")
        .filter(col("notices_estimate") >= 0.75 * min_share * col("total_notices"))
    )


def approx_contact_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct buyers a campaign would reach."""
    return estimate_reach(read_table(spark, data_dir, "notices"))


def approx_rolling_contacts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Store one sketch per day and estimate rolling 30-day and all-time distinct buyers."""
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/daily_lead_sketches"
    )
    notices = filter_posted_window(
        read_table(spark, data_dir, "notices"), first_day, last_day
    )
    return estimate_rolling_leads(store_daily_sketches(notices, table))


def approx_open_day_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long notices stay open, which is the time available for outreach."""
    return compute_open_time_quantiles(read_table(spark, data_dir, "notices"))


def approx_busiest_contacts(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find shared mailboxes and other high-volume addresses to exclude from personal campaigns."""
    return find_frequent_leads(read_table(spark, data_dir, "notices"), min_share)
