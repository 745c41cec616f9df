"""Field completeness metrics for each daily extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, trim

from feedsync.functions.notices import first_entry_field
from feedsync.plans.feed.search import flatten_address
from feedsync.schemas import NOTICE_FIELDS, SLICE_KEY
from feedsync.sources.tables import read_table

_ENTRY_FIELDS = [("primary", "email"), ("primary", "phone"), ("secondary", "email")]


def profile_fields(notices: DataFrame) -> DataFrame:
    """Return the null count, blank count and fill rate per slice and field.

    All fields are aggregated in a single pass; only the totals are unpivoted into rows.
    """
    entry_values = {
        f"{role}_{name}": first_entry_field(role, name) for role, name in _ENTRY_FIELDS
    }
    profiles = [
        struct(
            lit(name).alias("field_name"),
            count(name).alias("present"),
            count_if(trim(name) == "").alias("blank_count"),
        )
        for name in [*NOTICE_FIELDS, *entry_values]
    ]
    slices = (
        flatten_address(notices)
        .withColumns(entry_values)
        .groupBy(*SLICE_KEY)
        .agg(count("*").alias("notice_count"), array(*profiles).alias("profiles"))
    )
    filled_count = col("present") - col("blank_count")
    return slices.select(*SLICE_KEY, "notice_count", inline("profiles")).select(
        *SLICE_KEY,
        "field_name",
        "notice_count",
        (col("notice_count") - col("present")).alias("null_count"),
        "blank_count",
        (filled_count / col("notice_count")).alias("filled_share"),
        (filled_count == 0).alias("wholly_missing"),
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and blank values, and flag fields that are missing from an entire extract."""
    return profile_fields(read_table(spark, data_dir, "notices"))
