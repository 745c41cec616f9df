"""Suppress opted-out and hard-bounced email addresses from all mailings."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, lower, nullif, trim

from feedsync.operators.dedup import keep_first
from feedsync.operators.joins import lookup_join
from feedsync.operators.reshape import require_columns, union_by_name
from feedsync.plans.insights.buyers import find_early_stage_buyers, write_audience
from feedsync.schemas import CONTACT_FIELDS, CONTACT_PAYLOAD_KEYS
from feedsync.session import materialize, resolve_output_folder, run_concurrently
from feedsync.sinks.payloads import BATCH_SIZE, write_bulk_batches
from feedsync.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

_BLOCKING_REASONS = ["opt_out", "hard_bounce"]


def _normalize_email(email_col: str) -> Column:
    return nullif(lower(trim(email_col)), lit("")).alias("email_key")


def find_blocked_emails(feedback: DataFrame) -> DataFrame:
    """Return each blocked ``email_key`` with the ``reason`` and date of its earliest active block.

    An opt-in clears blocks from earlier days. A block on the same day takes precedence.
    """
    events = feedback.select(
        _normalize_email("email_address"), "reason", "event_day", "feedback_id"
    )
    events = events.filter(col("email_key").isNotNull())
    opt_ins = events.filter(col("reason") == "opt_in").groupBy("email_key")
    blocks = lookup_join(
        events.filter(col("reason").isin(_BLOCKING_REASONS)),
        opt_ins.agg(F.max("event_day").alias("opted_in")),
        ["email_key"],
    )
    active_blocks = blocks.filter(col("event_day") >= coalesce("opted_in", "event_day"))
    earliest = keep_first(active_blocks, ["email_key"], ["event_day", "feedback_id"])
    return earliest.select(
        "email_key", "reason", col("event_day").alias("blocked_since")
    )


def mark_suppressed(
    recipients: DataFrame, email_col: str, blocked: DataFrame
) -> DataFrame:
    """Add a ``suppressed`` flag to each recipient, with the block reason and start date."""
    joined = lookup_join(
        recipients.select("*", _normalize_email(email_col)), blocked, ["email_key"]
    )
    return joined.withColumn("suppressed", col("reason").isNotNull()).drop("email_key")


def suppress_opted_out_contacts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    campaign_date: date = date(2020, 12, 22),
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Write contact payloads and a campaign audience, excluding blocked emails.

    Return all recipients with their suppression status.
    """
    folder = resolve_output_folder(spark, output_dir)
    queue = read_table(spark, data_dir, "contact_uploads")
    require_columns(queue, CONTACT_FIELDS, "the contact queue")
    tables = read_tables(spark, data_dir, "notices", "crm_contacts")
    blocked, leads = run_concurrently(
        lambda: materialize(
            find_blocked_emails(read_table(spark, data_dir, "mail_feedback"))
        ),
        lambda: materialize(find_early_stage_buyers(*tables, campaign_date)),
    )
    queue = queue.filter(col("email_address").isNotNull())
    uploads = mark_suppressed(queue, "email_address", blocked)
    audience = mark_suppressed(leads, "lead_email", blocked)
    status_cols = ["suppressed", "reason", "blocked_since"]
    payload_recipients = uploads.select(
        lit("payload").alias("target"), "upload_id", "email_address", *status_cols
    )
    audience_recipients = audience.select(
        lit("audience").alias("target"),
        col("lead_email").alias("email_address"),
        *status_cols,
    )
    recipients = union_by_name([payload_recipients.distinct(), audience_recipients])

    is_allowed = ~col("suppressed")
    records = (
        uploads.filter(is_allowed)
        .select("upload_id", "posted_day", *CONTACT_FIELDS)
        .distinct()
    )
    # Overwrite all days, so that no stale payload contains an email that has since been blocked.
    write_args = (
        f"{folder}/contact_payloads",
        CONTACT_PAYLOAD_KEYS,
        ["upload_id"],
        None,
        batch_size,
    )
    *_, counts = run_concurrently(
        lambda: write_bulk_batches(records, *write_args),
        lambda: write_audience(
            audience.filter(is_allowed).drop(*status_cols), folder, campaign_date
        ),
        recipients.groupBy("target")
        .agg(count_if(is_allowed), count_if(~is_allowed))
        .collect,
    )
    totals = {target: (allowed, suppressed) for target, allowed, suppressed in counts}
    for target in ("payload", "audience"):
        log.info("%s: %d kept and %d suppressed", target, *totals.get(target, (0, 0)))
    return recipients
