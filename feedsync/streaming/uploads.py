"""Match queued opportunities with their queued contacts, since the CRM needs the contact first.

Spark's stream-stream outer join is unsuitable. It requires a watermark, which would drop late
uploads and delay the newest ones, and it would produce a many-to-many join for a shared mailbox.
Instead, both queues are logged by posted day, and each batch recomputes the outcomes of the
opportunities that match its days and emails.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, make_dt_interval, struct, when
from pyspark.sql.streaming import StreamingQuery

from feedsync.operators.joins import lookup_join
from feedsync.session import cached, resolve_output_folder, run_concurrently
from feedsync.sinks.appended import AppendOnlyTable
from feedsync.sinks.keyed import STREAM_MAX_CHANGES, KeyedTable
from feedsync.sinks.versioned import VersionedTable
from feedsync.sources.tables import stream_table
from feedsync.streaming.runner import start_foreach_batch

_JOIN_KEYS = ["posted_day", "email_key"]
_OUTCOME_SCHEMA = (
    "upload_id bigint, contact_upload_id bigint, outcome string, wait_seconds bigint"
)


def union_queue_events(opportunities: DataFrame, contacts: DataFrame) -> DataFrame:
    """Union both queues, keeping only the columns needed for matching."""

    def select_events(
        queue: DataFrame, email_column: str, is_contact: bool
    ) -> DataFrame:
        return queue.select(
            lit(is_contact).alias("is_contact"),
            "upload_id",
            "posted_day",
            "queued_at",
            lower(email_column).alias("email_key"),
        )

    return select_events(opportunities, "primary_email", False).union(
        select_events(contacts, "email_address", True)
    )


def compute_link_outcomes(events: DataFrame, max_wait_hours: int) -> DataFrame:
    """Classify each opportunity as "ready", "waited" or "unlinked".

    Only the earliest contact per day and email matters: if it is too late, so are the rest.
    """
    earliest_contacts = (
        events.filter("is_contact")
        .groupBy(*_JOIN_KEYS)
        .agg(F.min(struct("queued_at", "upload_id")).alias("contact"))
    )
    opportunities = events.filter(~col("is_contact")).distinct()
    wait_time = col("contact.queued_at") - col("queued_at")
    within_max_wait = wait_time <= make_dt_interval(hours=lit(max_wait_hours))
    is_ready = col("contact.queued_at") <= col("queued_at")
    return lookup_join(opportunities, earliest_contacts, _JOIN_KEYS).select(
        "upload_id",
        when(within_max_wait, col("contact.upload_id")).alias("contact_upload_id"),
        when(is_ready, "ready")
        .when(within_max_wait, "waited")
        .otherwise("unlinked")
        .alias("outcome"),
        when(is_ready, 0)
        .when(within_max_wait, wait_time.cast("long"))
        .alias("wait_seconds"),
    )


def start_linking(
    opportunities: DataFrame,
    contacts: DataFrame,
    outcome_table: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
    max_wait_hours: int = 72,
) -> StreamingQuery:
    """Upsert each batch's link outcomes. An opportunity stays "unlinked" until its contact arrives."""
    queue_log = AppendOnlyTable(opportunities.sparkSession, f"{checkpoint}/queue_log")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            previous_events = queue_log.earlier_rows(batch_df, batch_id)
            matching_events = lookup_join(
                previous_events,
                batch_df.select(_JOIN_KEYS).distinct(),
                _JOIN_KEYS,
                "left_semi",
            )
            outcomes = compute_link_outcomes(
                batch_df.unionByName(matching_events), max_wait_hours
            )
            run_concurrently(
                lambda: outcome_table.upsert(outcomes),
                lambda: queue_log.append(batch_df, batch_id),
            )

    events = union_queue_events(opportunities, contacts)
    return start_foreach_batch(
        events, process_batch, f"{checkpoint}/progress", interval
    )


def stream_link_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    max_wait_hours: int = 72,
) -> DataFrame:
    """Link each queued opportunity to its contact once both are queued, and return the outcomes."""
    stream_dir = f"{resolve_output_folder(spark, output_dir)}/upload_links"
    versioned_table = VersionedTable(spark, f"{stream_dir}/outcomes")
    outcome_table = KeyedTable(
        versioned_table, ["upload_id"], _OUTCOME_SCHEMA, max_changes=STREAM_MAX_CHANGES
    )
    start_linking(
        stream_table(spark, data_dir, "opportunity_uploads"),
        stream_table(spark, data_dir, "contact_uploads"),
        outcome_table,
        f"{stream_dir}/checkpoint",
        interval,
        max_wait_hours,
    ).awaitTermination()
    return outcome_table.read()
