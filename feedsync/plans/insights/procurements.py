"""Reconstruct procurement history from notices, since the CRM record is overwritten in place."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    get,
    lit,
    lower,
    nullif,
    percentile,
    posexplode_outer,
    sort_array,
    struct,
    trim,
    when,
)

from feedsync.functions.notices import (
    has_solicitation_number,
    has_ranked_ptype,
    lead_email,
)
from feedsync.operators.ordering import fill_as_of, with_lag
from feedsync.operators.reshape import diff_struct_fields
from feedsync.schemas import AWARD_PTYPE, RANKED_PTYPES, SOLICITING_PTYPES
from feedsync.sources.tables import read_table

_AMENDABLE_FIELDS = ["title", "archive_date", "naics_code", "lead"]


def _posted_day_if_ptype(*ptypes: str) -> Column:
    return when(col("ptype").isin(*ptypes), col("posted_day"))


def _collect_stages() -> Column:
    """Aggregate a procurement's notice types into an array sorted by each type's first ``day``."""
    stages = [
        struct(
            F.min(_posted_day_if_ptype(ptype)).alias("day"),
            lit(rank),
            lit(ptype).alias("ptype"),
        )
        for rank, ptype in enumerate(RANKED_PTYPES)
    ]
    return sort_array(F.filter(array(*stages), lambda stage: stage["day"].isNotNull()))


def build_lifecycles(notices: DataFrame) -> DataFrame:
    """Return each procurement's stage path and the days from solicitation to award."""
    lifecycles = (
        notices.filter(has_ranked_ptype() & has_solicitation_number())
        .groupBy("solicitation_number")
        .agg(
            count("*").alias("notice_count"),
            F.min("posted_day").alias("first_day"),
            F.max("posted_day").alias("last_day"),
            array_join(_collect_stages()["ptype"], ">").alias("stage_path"),
            F.min(_posted_day_if_ptype(*SOLICITING_PTYPES)).alias("solicited_day"),
            # The set has at most one entry per calendar day, regardless of the number of awards.
            collect_set(_posted_day_if_ptype(AWARD_PTYPE)).alias("award_days"),
        )
    )
    start_day = coalesce("solicited_day", "first_day")
    award_day = array_min(F.filter("award_days", lambda day: day >= start_day))
    return (
        lifecycles.withColumn("award_day", award_day)
        .withColumn("days_to_award", datediff("award_day", "solicited_day"))
        .drop("award_days")
    )


def summarize_transitions(notices: DataFrame) -> DataFrame:
    """Summarize stage transition counts and durations. The final stage transitions to "end"."""
    paths = (
        notices.filter(has_ranked_ptype() & has_solicitation_number())
        .groupBy("solicitation_number")
        .agg(_collect_stages().alias("stages"))
        .select("stages", posexplode_outer("stages").alias("i", "stage"))
    )
    next_stage = get("stages", col("i") + 1)
    histogram = paths.groupBy(
        col("stage.ptype").alias("from_ptype"),
        coalesce(next_stage["ptype"], lit("end")).alias("to_ptype"),
        datediff(next_stage["day"], "stage.day").alias("days"),
    ).agg(count("*").alias("moves"))
    # The median is exact, computed from one row per distinct duration rather than per transition.
    transitions = histogram.groupBy("from_ptype", "to_ptype").agg(
        F.sum("moves").alias("moves"),
        (F.sum(col("days") * col("moves")) / F.sum("moves")).alias("mean_days"),
        percentile("days", 0.5, col("moves")).alias("median_days"),
    )
    share = col("moves") / F.sum("moves").over(Window.partitionBy("from_ptype"))
    return transitions.select(
        "from_ptype",
        "to_ptype",
        "moves",
        share.alias("move_share"),
        "mean_days",
        "median_days",
    )


def find_amendments(notices: DataFrame) -> DataFrame:
    """Return one row per tracked field that changed since the procurement's previous notice."""
    versions = (
        notices.filter(has_solicitation_number())
        .withColumn("lead", lead_email())
        .select(
            "landing_id",
            "solicitation_number",
            "posted_day",
            struct("landing_id", *_AMENDABLE_FIELDS).alias("now"),
        )
    )
    with_previous = with_lag(
        versions, ["solicitation_number"], "posted_day", "landing_id", "now", "before"
    )
    pairs = with_previous.filter(col("before").isNotNull()).withColumn(
        "previous_landing_id", col("before.landing_id")
    )
    context_cols = ["solicitation_number", "posted_day", "previous_landing_id"]
    return diff_struct_fields(
        pairs, "before", "now", _AMENDABLE_FIELDS, ["landing_id", *context_cols]
    ).select("landing_id", "field_name", *context_cols, "old_value", "new_value")


def recover_solicitation_numbers(notices: DataFrame, max_days: int = 90) -> DataFrame:
    """Match each unnumbered notice to the next numbered notice with the same lead and title."""
    candidate = struct("posted_day", "landing_id", "solicitation_number")
    keyed = notices.select(
        "landing_id",
        "posted_day",
        lead_email().alias("lead"),
        nullif(lower(trim("title")), lit("")).alias("title"),
        when(has_solicitation_number(), candidate).alias("match"),
    )
    days_later = datediff("match.posted_day", "posted_day")
    return (
        fill_as_of(keyed, ["lead", "title"], "posted_day", "match", look_ahead=True)
        .withColumn("match", when(days_later <= max_days, col("match")))
        .select(
            "landing_id",
            col("match.landing_id").alias("match_landing_id"),
            col("match.solicitation_number").alias("match_number"),
            days_later.alias("days_later"),
        )
    )


def solicitation_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each procurement from its first notice to its award."""
    return build_lifecycles(read_table(spark, data_dir, "notices"))


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how procurements transition between notice types, to help time outreach."""
    return summarize_transitions(read_table(spark, data_dir, "notices"))


def notice_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List changes to the title, closing date, industry and buyer within each procurement."""
    return find_amendments(read_table(spark, data_dir, "notices"))


def match_numberless_notices(
    spark: SparkSession, data_dir: str, max_days: int = 90
) -> DataFrame:
    """Recover the solicitation number of notices that were posted without one."""
    return recover_solicitation_numbers(
        read_table(spark, data_dir, "notices"), max_days
    )
