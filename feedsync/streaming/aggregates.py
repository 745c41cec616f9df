"""Streaming aggregations that maintain live views of the notices.

Every aggregate here is independent of arrival order, and is partially aggregated within each task
before it reaches the state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    date_sub,
    lit,
    lower,
    window,
)

from feedsync.functions.notices import (
    has_solicitation_number,
    has_ranked_ptype,
    is_selected,
    lead_email,
    stage_counts,
    type_rank,
)
from feedsync.operators.dedup import keep_first, keep_last
from feedsync.operators.reshape import with_column_no_pushdown
from feedsync.schemas import AWARD_PTYPE, SLICE_KEY
from feedsync.session import resolve_output_folder
from feedsync.sources.tables import read_table, stream_table
from feedsync.streaming.runner import maintain_table


def aggregate_first_appearances(notices: DataFrame) -> DataFrame:
    """Return the first notice and the notice count for each lead in the selected notices."""
    order_by = ["posted_day", "landing_id"]
    with_lead_email = with_column_no_pushdown(
        notices.filter(is_selected()), "lead_email", lead_email()
    )
    first_notices = keep_first(
        with_lead_email.filter(col("lead_email").isNotNull()).select(
            "lead_email", *order_by, "solicitation_number", "department"
        ),
        ["lead_email"],
        order_by,
        count("*").alias("notice_count"),
    )
    column_renames = {"posted_day": "first_day", "solicitation_number": "first_number"}
    return first_notices.drop("landing_id").withColumnsRenamed(column_renames)


def aggregate_current_status(notices: DataFrame) -> DataFrame:
    """Return the latest notice and a summary of the stages reached for each solicitation number."""
    stage_bitmask = bit_or(call_function("shiftleft", lit(1), type_rank()))
    latest_notices = keep_last(
        notices.filter(has_ranked_ptype() & has_solicitation_number()).select(
            "solicitation_number", *reversed(SLICE_KEY), "title", "active", "landing_id"
        ),
        ["solicitation_number"],
        ["posted_day", type_rank(), "landing_id"],
        F.min("posted_day").alias("first_day"),
        count("*").alias("notice_count"),
        bit_count(stage_bitmask).alias("stages"),
        bool_or(col("ptype") == AWARD_PTYPE).alias("awarded"),
    )
    column_renames = {"ptype": "current_ptype", "posted_day": "current_day"}
    return latest_notices.drop("landing_id").withColumnsRenamed(column_renames)


def aggregate_weekly_activity(notices: DataFrame) -> DataFrame:
    """Count selected notices per department over seven-day ``posted_day`` windows that slide daily."""
    sliding_window = window(col("posted_day").cast("timestamp_ntz"), "7 days", "1 day")
    counts = (
        notices.filter(is_selected())
        .groupBy("department", sliding_window)
        .agg(*stage_counts())
    )
    return counts.select(
        "department",
        col("window.start").cast("date").alias("window_start"),
        date_sub(col("window.end").cast("date"), 1).alias("window_end"),
        *counts.columns[2:],
    )


def stream_new_contacts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of buyers who appear in the feed but are not in the CRM."""
    contacts = read_table(spark, data_dir, "crm_contacts")
    crm_emails = contacts.select(lower("email_address").alias("lead_email")).distinct()
    return maintain_table(
        aggregate_first_appearances(stream_table(spark, data_dir, "notices")),
        ["lead_email"],
        f"{resolve_output_folder(spark, output_dir)}/new_contacts",
        interval,
        # Aggregation reduces a shared mailbox to a single row, so this join has no hot key.
        select=lambda leads: leads.join(crm_emails, "lead_email", "left_anti"),
    )


def stream_solicitation_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the current stage of each solicitation, even when notices arrive out of order."""
    status = aggregate_current_status(stream_table(spark, data_dir, "notices"))
    location = f"{resolve_output_folder(spark, output_dir)}/solicitation_status"
    return maintain_table(status, ["solicitation_number"], location, interval)


def stream_agency_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain sliding seven-day notice counts for each department."""
    activity = aggregate_weekly_activity(stream_table(spark, data_dir, "notices"))
    location = f"{resolve_output_folder(spark, output_dir)}/agency_activity"
    return maintain_table(activity, ["department", "window_start"], location, interval)
