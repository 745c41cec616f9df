"""End-to-end load from landed pages to CRM contacts and their linked opportunities.

Contacts are written before opportunities, each as a new table version. A run that is interrupted
at any point can safely be retried.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedsync.functions.dates import get_load_date
from feedsync.operators.joins import lookup_join
from feedsync.operators.reshape import union_by_name
from feedsync.operators.upsert import upsert_action
from feedsync.plans.feed.gate import require_no_blocked_days, get_blocked_days
from feedsync.plans.feed.ingest import select_loadable_notices
from feedsync.plans.load.contacts import extract_daily_contacts
from feedsync.plans.load.crm import (
    OPPORTUNITY_UPSERT,
    Crm,
    merge_contacts_and_opportunities,
)
from feedsync.plans.load.export import write_contact_batches, write_opportunity_batches
from feedsync.plans.load.opportunities import (
    get_latest_opportunities,
    get_loaded_solicitation_numbers,
    sent_numbers,
)
from feedsync.schemas import MAPPED_FIELDS, OPPORTUNITY_OBJECT_ID
from feedsync.session import cached, resolve_output_folder, run_concurrently
from feedsync.sinks.daily import DayPartitionedTable
from feedsync.sources.pages import bad_pages, decode_and_cache
from feedsync.sources.tables import read_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """A load's inputs, the rows it sent, and the resulting state of both CRM tables."""

    load_id: str
    pages: DataFrame
    notices: DataFrame
    sent_contacts: DataFrame
    sent_numbers: DataFrame
    contacts: DataFrame
    opportunities: DataFrame

    def linked_records(self) -> DataFrame:
        """Return every opportunity with its ``action`` and, if it was upserted, its contact."""
        records = OPPORTUNITY_UPSERT.outcome(
            self.opportunities, self.load_id, "contact_id"
        )
        contacts = self.contacts.select(
            "contact_id",
            col("email_address").alias("contact_email"),
            col("last_name").alias("contact_last_name"),
            upsert_action(self.load_id).alias("contact_action"),
        )
        is_unchanged = col("action") == "kept"
        upserted = lookup_join(records.filter(~is_unchanged), contacts, ["contact_id"])
        return union_by_name([upserted, records.filter(is_unchanged)]).select(
            "record_id", "action", "posted_day", *MAPPED_FIELDS, *contacts.columns[1:]
        )


@dataclass(frozen=True)
class SyncResult:
    """The ``linked_records`` after a daily load, and the counts of rows sent."""

    records: DataFrame
    contacts_sent: int
    opportunities_sent: int


@contextmanager
def load_days(
    pages: DataFrame,
    days: Sequence[date],
    crm: Crm,
    quarantine: DayPartitionedTable,
    load_id: str,
    strict: bool = False,
) -> Iterator[LoadResult]:
    """Load the pages for the given days. Decoded data stays cached until the context exits."""
    with decode_and_cache(pages.filter(col("posted_day").isin(*days))) as decoded:
        if strict:
            require_no_blocked_days(get_blocked_days(decoded.pages))
        notices = select_loadable_notices(decoded.notices)
        opportunities = get_latest_opportunities(notices)
        numbers = get_loaded_solicitation_numbers(notices)
        with cached(extract_daily_contacts(notices)) as contacts:
            tables, _ = run_concurrently(
                lambda: merge_contacts_and_opportunities(
                    crm, contacts, opportunities, numbers, load_id
                ),
                lambda: quarantine.replace(bad_pages(decoded.pages), days),
            )
            yield LoadResult(
                load_id,
                decoded.pages,
                notices,
                contacts,
                sent_numbers(notices),
                *tables,
            )


def sync_day(
    pages: DataFrame,
    descriptions: DataFrame,
    crm: Crm,
    quarantine: DayPartitionedTable,
    run_date: date,
    export_dir: str | None = None,
    object_id: str = OPPORTUNITY_OBJECT_ID,
    strict: bool = False,
) -> SyncResult:
    """Load the pages posted on the day before ``run_date``, and optionally export them.

    If ``strict``, a bad page of a loaded notice type fails the load before any write.
    """
    crm.require_mapped_fields(descriptions, object_id)
    days = [get_load_date(run_date)]
    with load_days(pages, days, crm, quarantine, f"daily {run_date}", strict) as load:
        if export_dir:
            write_contact_batches(load.sent_contacts, f"{export_dir}/contacts", days)
            write_opportunity_batches(load.notices, f"{export_dir}/opportunities", days)
        sent_rows = union_by_name(
            [load.sent_contacts.select("email_address"), load.sent_numbers]
        )
        totals = sent_rows.agg(
            F.count("email_address"), F.sum("opportunities_sent")
        ).first()
    counts = [int(count or 0) for count in totals]
    log.info("%s: %d contacts and %d opportunities sent", load.load_id, *counts)
    return SyncResult(load.linked_records(), *counts)


def daily_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = date(2020, 12, 22),
    export_dir: str | None = None,
    strict: bool = False,
    max_changes: int = 0,
) -> DataFrame:
    """Load yesterday's pages into the CRM and return its opportunities with their contacts."""
    folder = resolve_output_folder(spark, output_dir)
    return sync_day(
        *read_tables(spark, data_dir, "feed_pages", "object_descriptions"),
        Crm.at(spark, folder, data_dir, max_changes),
        DayPartitionedTable(spark, f"{folder}/bad_pages"),
        run_date,
        export_dir,
        strict=strict,
    ).records
