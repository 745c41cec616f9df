"""Export payloads for the CRM's bulk import, from the upload queues or directly from feed pages."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedsync.functions.notices import type_rank
from feedsync.operators.calendar import filter_posted_window
from feedsync.operators.reshape import require_columns
from feedsync.plans.feed.gate import require_no_blocked_days, get_blocked_days
from feedsync.plans.feed.ingest import select_loadable_notices
from feedsync.plans.load.contacts import CONTACT_SOURCE_COLUMNS, extract_daily_contacts
from feedsync.plans.load.opportunities import POSITION_COLUMNS, pair_opportunities
from feedsync.schemas import CONTACT_PAYLOAD_KEYS, OPPORTUNITY_PAYLOAD_KEYS
from feedsync.session import resolve_output_folder, run_concurrently
from feedsync.sinks.daily import Days, DayPartitionedTable
from feedsync.sinks.payloads import BATCH_SIZE, read_bulk_batches, write_bulk_batches
from feedsync.sources.pages import NOTICE_COLUMNS, bad_pages, decode_and_materialize
from feedsync.sources.tables import read_table

log = logging.getLogger(__name__)


def export_contacts(
    uploads: DataFrame, location: str, batch_size: int = BATCH_SIZE
) -> int:
    """Export the queued contacts that have an email and return the record count."""
    require_columns(uploads, CONTACT_PAYLOAD_KEYS, "the contact queue")
    with_email = uploads.filter(col("email_address").isNotNull())
    return _export_uploads(
        "contacts", with_email, location, CONTACT_PAYLOAD_KEYS, uploads, batch_size
    )


def export_opportunities(
    uploads: DataFrame, location: str, batch_size: int = BATCH_SIZE
) -> int:
    """Export the queued opportunities and return the record count.

    Each day's records stay in queue order, because the import keeps the last record per
    solicitation number.
    """
    require_columns(uploads, OPPORTUNITY_PAYLOAD_KEYS, "the opportunity queue")
    payload_keys = OPPORTUNITY_PAYLOAD_KEYS
    return _export_uploads(
        "opportunities", uploads, location, payload_keys, uploads, batch_size
    )


def _export_uploads(
    entity: str,
    uploads: DataFrame,
    location: str,
    payload_keys: Mapping[str, str],
    days: Days,
    batch_size: int,
) -> int:
    records = uploads.select("upload_id", "posted_day", *payload_keys).distinct()
    record_count = write_bulk_batches(
        records, location, payload_keys, ["upload_id"], days, batch_size
    )
    log.info("%d %s sent to %s", record_count, entity, location)
    return record_count


def write_contact_batches(contacts: DataFrame, location: str, days: Days) -> None:
    """Write ``extract_daily_contacts`` output as payload batches, in opportunity order."""
    record_count = write_bulk_batches(
        contacts, location, CONTACT_PAYLOAD_KEYS, ["place"], days
    )
    log.info("%d contacts sent to %s", record_count, location)


def write_opportunity_batches(notices: DataFrame, location: str, days: Days) -> None:
    """Write all opportunities from the notices, ordered by type and then by feed position."""
    opportunities = pair_opportunities(notices)
    order_by = [type_rank(), *POSITION_COLUMNS]
    record_count = write_bulk_batches(
        opportunities, location, OPPORTUNITY_PAYLOAD_KEYS, order_by, days
    )
    log.info("%d opportunities sent to %s", record_count, location)


def export_pages(
    pages: DataFrame,
    columns: Sequence[str],
    write_payloads: Callable[[DataFrame, Days], None],
    quarantine: DayPartitionedTable,
    strict: bool = False,
) -> None:
    """Decode ``columns``, pass notices and days to ``write_payloads``, and quarantine bad pages.

    If ``strict``, days with a bad page of a loadable type are skipped. The remaining days are
    exported, and then an error listing those pages is raised.
    """
    decoded = decode_and_materialize(pages, columns)
    blocked_days = get_blocked_days(decoded.pages) if strict else {}
    is_unblocked = ~col("posted_day").isin(*blocked_days)
    days = decoded.pages.filter(is_unblocked)
    if not (blocked_days and days.isEmpty()):
        run_concurrently(
            lambda: write_payloads(
                select_loadable_notices(decoded.notices.filter(is_unblocked)), days
            ),
            lambda: quarantine.replace(bad_pages(decoded.pages), decoded.pages),
        )
    require_no_blocked_days(blocked_days)


def export_contact_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Export the contact queue as payloads and read the records back."""
    location = f"{resolve_output_folder(spark, output_dir)}/contact_payloads"
    export_contacts(
        read_table(spark, data_dir, "contact_uploads"), location, batch_size
    )
    return read_bulk_batches(spark, location, CONTACT_PAYLOAD_KEYS)


def export_opportunity_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Export the opportunity queue as payloads and read the records back."""
    location = f"{resolve_output_folder(spark, output_dir)}/opportunity_payloads"
    export_opportunities(
        read_table(spark, data_dir, "opportunity_uploads"), location, batch_size
    )
    return read_bulk_batches(spark, location, OPPORTUNITY_PAYLOAD_KEYS)


def export_page_contacts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export contact payloads for each landed day, for a CRM that does its own merging."""
    folder = resolve_output_folder(spark, output_dir)
    location = f"{folder}/page_contact_payloads"
    export_pages(
        filter_posted_window(
            read_table(spark, data_dir, "feed_pages"), first_day, last_day
        ),
        CONTACT_SOURCE_COLUMNS,
        lambda notices, days: write_contact_batches(
            extract_daily_contacts(notices), location, days
        ),
        DayPartitionedTable(spark, f"{folder}/bad_pages"),
        strict,
    )
    return read_bulk_batches(spark, location, CONTACT_PAYLOAD_KEYS).drop("batch")


def export_page_opportunities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export opportunity payloads for each landed day, including secondary contacts."""
    folder = resolve_output_folder(spark, output_dir)
    location = f"{folder}/page_opportunity_payloads"
    export_pages(
        filter_posted_window(
            read_table(spark, data_dir, "feed_pages"), first_day, last_day
        ),
        NOTICE_COLUMNS,
        lambda notices, days: write_opportunity_batches(notices, location, days),
        DayPartitionedTable(spark, f"{folder}/bad_pages"),
        strict,
    )
    return read_bulk_batches(spark, location, OPPORTUNITY_PAYLOAD_KEYS).drop("batch")
