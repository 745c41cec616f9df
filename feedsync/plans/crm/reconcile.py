"""Reconcile feed notices with CRM opportunities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, size, struct, when

from feedsync.functions.notices import is_loadable, role_emails, type_rank
from feedsync.operators.dedup import keep_first, keep_last
from feedsync.plans.feed.search import flatten_address
from feedsync.schemas import NOTICE_FIELDS
from feedsync.sources.tables import read_tables


def compare_with_crm(notices: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Compare each solicitation's latest loadable notice with its first CRM record (full join)."""
    join_key = "solicitation_number"
    loadable = notices.filter(is_loadable() & (size(role_emails("primary")) > 0))
    feed = keep_last(
        flatten_address(loadable).select(
            join_key,
            "landing_id",
            col("posted_day").alias("feed_day"),
            "ptype",
            struct(*NOTICE_FIELDS).alias("sent"),
        ),
        [join_key],
        ["feed_day", type_rank(), "landing_id"],
    )
    crm = keep_first(
        opportunities.filter(col(join_key).isNotNull()).select(
            join_key,
            "record_id",
            col("posted_day").alias("crm_day"),
            struct(*NOTICE_FIELDS).alias("stored"),
        ),
        [join_key],
        ["record_id"],
        count("*").alias("crm_records"),
    )
    outcome = (
        when(col("record_id").isNull(), "missing_in_crm")
        .when(col("landing_id").isNull(), "only_in_crm")
        .when(
            col("crm_day").isNull() | (col("crm_day") < col("feed_day")), "crm_behind"
        )
        .when(col("crm_day") > col("feed_day"), "crm_ahead")
        .when(col("sent") != col("stored"), "differs")
        .otherwise("equal")
    )
    return feed.join(crm, join_key, "full").select(
        join_key,
        "landing_id",
        "feed_day",
        "record_id",
        "crm_day",
        coalesce("crm_records", lit(0)).alias("crm_records"),
        outcome.alias("outcome"),
    )


def reconcile_feed_with_crm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each solicitation's CRM record is missing, stale, different or equal."""
    return compare_with_crm(
        *read_tables(spark, data_dir, "notices", "crm_opportunities")
    )
