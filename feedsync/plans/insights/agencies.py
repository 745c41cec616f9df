"""Agency procurement activity by hierarchy level, industry and day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    grouping,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    stack,
    struct,
    try_element_at,
    when,
)

from feedsync.functions.notices import (
    closing_day,
    industry,
    is_active,
    has_solicitation_number,
    is_loadable,
    is_selected,
    lead_email,
    stage_counts,
)
from feedsync.operators.calendar import latest_day
from feedsync.operators.reshape import union_by_name
from feedsync.schemas import AGENCY_LEVELS, EARLY_PTYPES, SOLICITING_PTYPES
from feedsync.sources.tables import read_table

# A day is busy if it has at least this many notices and exceeds its baseline by this factor.
_BUSY_MIN_NOTICES = 10
_BUSY_FACTOR = 2
_BASELINE_WEEKS = 4


def compute_hierarchy_totals(notices: DataFrame) -> DataFrame:
    """Count notices, distinct procurements and distinct leads at each hierarchy ``depth``.

    Solicitation numbers and leads are unpivoted into one column and pre-aggregated by office and
    value, because the rollup replicates every row for its four levels.
    """
    unpivoted = posexplode(array("solicitation_number", lead_email())).alias(
        "kind", "value"
    )
    per_value = (
        notices.filter(is_selected())
        .select(*AGENCY_LEVELS, "ptype", unpivoted)
        .groupBy(*AGENCY_LEVELS, "kind", "value")
        .agg(*stage_counts())
    )
    count_cols = ["notice_count", "early_notices", "awards"]
    grouping_sets = [
        ["kind", "value", *AGENCY_LEVELS[:n]] for n in range(len(AGENCY_LEVELS) + 1)
    ]
    depth = sum(1 - grouping(level) for level in AGENCY_LEVELS)
    per_level = per_value.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        depth.alias("depth"), *[F.sum(name).alias(name) for name in count_cols]
    )
    is_solicitation = col("kind") == 0
    default_total_row = notices.sparkSession.sql("SELECT 0 AS depth")
    grouped = union_by_name([per_level, default_total_row]).groupBy(
        "depth", *AGENCY_LEVELS
    )
    return grouped.agg(
        *[
            F.sum(when(is_solicitation, col(name)).otherwise(0)).alias(name)
            for name in count_cols
        ],
        count(when(is_solicitation, col("value"))).alias("solicitations"),
        count(when(~is_solicitation, col("value"))).alias("leads"),
    )


def rank_top_industries(notices: DataFrame, top: int = 5) -> DataFrame:
    """Return each agency's top industries by procurement count, with their share of its total."""
    agency_keys = ["department", "sub_tier"]
    per_code = (
        notices.filter(is_loadable() & industry().isNotNull())
        .groupBy(*agency_keys, "naics_code")
        .agg(count_distinct("solicitation_number").alias("solicitations"))
    )
    # Each window partition holds one row per six-digit NAICS code rather than one per notice.
    agency_window = Window.partitionBy(*agency_keys)
    rank = row_number().over(agency_window.orderBy(desc("solicitations"), "naics_code"))
    return per_code.select(
        *agency_keys,
        rank.alias("industry_rank"),
        "naics_code",
        "solicitations",
        (col("solicitations") / F.sum("solicitations").over(agency_window)).alias(
            "agency_share"
        ),
    ).filter(col("industry_rank") <= top)


def detect_volume_spikes(notices: DataFrame) -> DataFrame:
    """Compare each department's daily volume with its same-weekday average over prior weeks."""
    selected = notices.filter(is_selected())
    calendar = selected.agg(sequence(F.min("posted_day"), F.max("posted_day"))).scalar()
    # A department's map, like its window partition below, has at most one entry per calendar day.
    volumes = (
        selected.groupBy("department", "posted_day")
        .count()
        .groupBy("department")
        .agg(
            map_from_entries(collect_list(struct("posted_day", "count"))).alias(
                "by_day"
            )
        )
        .withColumn("calendar", calendar)
        .withColumn("posted_day", explode("calendar"))
        .select(
            "department",
            "posted_day",
            coalesce(try_element_at("by_day", "posted_day"), lit(0)).alias(
                "notice_count"
            ),
        )
    )
    department_window = Window.partitionBy("department").orderBy("posted_day")
    volume = col("notice_count")
    lags = [
        lag(volume, 7 * weeks).over(department_window)
        for weeks in range(1, _BASELINE_WEEKS + 1)
    ]
    trend = volumes.withColumns(
        {
            "week_total": F.sum(volume).over(department_window.rowsBetween(-6, 0)),
            "usual": sum(lags) / _BASELINE_WEEKS,
        }
    )
    is_busy = (volume >= _BUSY_MIN_NOTICES) & (volume > _BUSY_FACTOR * col("usual"))
    return trend.withColumn("busy", coalesce(is_busy, lit(False)))


def count_open_per_day(notices: DataFrame) -> DataFrame:
    """Count open and newly open procurements per department and day.

    Uses a sweep line to avoid exploding notices into days. A notice that extends its procurement's
    open interval emits +1 where the extension starts and -1 the day after it closes. A running sum
    of these deltas gives the daily counts.
    """
    can_be_open = col("ptype").isin(*EARLY_PTYPES, *SOLICITING_PTYPES)
    procurement_keys = ["department", "solicitation_number"]
    intervals = (
        notices.filter(is_active() & can_be_open & has_solicitation_number())
        .groupBy(*procurement_keys, col("posted_day").alias("start"))
        .agg(date_add(F.max(closing_day()), 1).alias("stop"))
        .filter(col("stop") > col("start"))
    )
    preceding_window = (
        Window.partitionBy(*procurement_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = col("start")
    stop = col("stop")
    max_prior_stop = col("reach")
    opened_flag = (max_prior_stop.isNull() | (start > max_prior_stop)).cast("int")
    open_event = greatest(start, max_prior_stop), lit(1), opened_flag
    close_event = stop, lit(-1), lit(0)
    events = stack(lit(2), *open_event, *close_event)
    deltas = (
        intervals.withColumn("reach", F.max(stop).over(preceding_window))
        .filter(max_prior_stop.isNull() | (stop > max_prior_stop))
        .select("department", events.alias("day", "change", "opened"))
        .groupBy("department", "day")
        .agg(F.sum("change").alias("change"), F.sum("opened").alias("opened"))
    )
    department_window = Window.partitionBy("department").orderBy("day")
    running_totals = deltas.withColumns(
        {
            "open_solicitations": F.sum("change").over(department_window),
            "next_change": lead("day").over(department_window),
        }
    ).withColumn("until", least(date_sub("next_change", 1), latest_day(notices)))
    newly_open = when(col("open_day") == col("day"), col("opened")).otherwise(0)
    return (
        running_totals.filter(
            (col("open_solicitations") > 0) & (col("day") <= col("until"))
        )
        .withColumn("open_day", explode(sequence("day", "until")))
        .select(
            "department",
            "open_day",
            "open_solicitations",
            newly_open.alias("newly_open"),
        )
    )


def agency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report notices, procurements and buyers per office, with subtotals and a grand total."""
    return compute_hierarchy_totals(read_table(spark, data_dir, "notices"))


def top_industries_per_agency(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Rank the industries in which each agency runs the most procurements."""
    return rank_top_industries(read_table(spark, data_dir, "notices"), top)


def busy_day_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a department's notice volume spikes above its baseline."""
    return detect_volume_spikes(read_table(spark, data_dir, "notices"))


def open_solicitations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open procurements per department and day."""
    return count_open_per_day(read_table(spark, data_dir, "notices"))
