"""Fill in missing office addresses on notices.

An entire feed extract can be missing addresses. Because imports also overwrite with nulls, loading
such an extract erases the addresses in the CRM even though they have not changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, datediff, struct, when

from feedsync.operators.ordering import fill_as_of
from feedsync.plans.feed.search import flatten_address
from feedsync.schemas import ADDRESS_FIELDS, AGENCY_LEVELS
from feedsync.sources.tables import read_table


def find_last_known_addresses(notices: DataFrame) -> DataFrame:
    """Return the office's latest complete address for each notice missing all address fields.

    Blank fields count as missing. If the office has no complete address, its latest partial one is
    used. The lookup is as of the posting day (inclusive), so later days never change a result. All
    three fields come from the same notice. An office with a missing agency level gets no address.
    """
    parts = [
        when(col(name).rlike(r"\S"), col(name)).alias(name) for name in ADDRESS_FIELDS
    ]
    candidate = struct(concat(*parts).isNotNull(), "posted_day", "landing_id", *parts)
    offices = flatten_address(notices).select(
        "landing_id",
        "posted_day",
        *AGENCY_LEVELS,
        when(coalesce(*parts).isNotNull(), candidate).alias("source"),
    )
    return fill_as_of(
        offices, AGENCY_LEVELS, "posted_day", "source", any_day=True
    ).select(
        "landing_id",
        *[f"source.{name}" for name in ADDRESS_FIELDS],
        col("source.landing_id").alias("source_landing_id"),
        datediff("posted_day", "source.posted_day").alias("days_old"),
    )


def recover_office_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing notice addresses from each office's last known address."""
    return find_last_known_addresses(read_table(spark, data_dir, "notices"))
