"""Backfill a date range, with a ledger of the records that each day sent and changed.

Upserts give precedence to the latest day, so loading a month in one pass has the same result as
daily runs. Longer ranges are split into batches, which bounds the cached data and the work lost to
an interruption. Each batch ends by writing the ledger, and a restart skips the days whose pages
have not changed.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from pyspark.sql.types import StructType

from feedsync.errors import InputError
from feedsync.operators.calendar import collect_distinct_days, filter_posted_window
from feedsync.operators.reshape import conform_schema, create_empty_df, union_by_name
from feedsync.operators.upsert import upsert_action
from feedsync.plans.feed.gate import (
    validate_pages,
    require_no_blocked_days,
    get_blocked_days,
)
from feedsync.plans.load.crm import CONTACT_UPSERT, OPPORTUNITY_UPSERT, Crm
from feedsync.plans.load.sync import LoadResult, load_days
from feedsync.schemas import OPPORTUNITY_OBJECT_ID
from feedsync.session import cached, resolve_output_folder, run_concurrently
from feedsync.sinks.daily import DayPartitionedTable
from feedsync.sinks.versioned import VersionedTable
from feedsync.sources.pages import build_page_count_aggregates
from feedsync.sources.tables import read_tables

log = logging.getLogger(__name__)

DAYS_PER_STEP = 31

# All backfills into a CRM use the same load id because they share one ledger.
_LOAD_ID = "backfill"

# Sent metrics depend only on a day's own pages; CRM metrics can change when any other day is loaded.
_SENT_METRICS = ["good_pages", "bad_pages", "opportunities_sent", "contacts_sent"]
_CRM_METRICS = [
    "contacts_inserted",
    "opportunities_inserted",
    "contacts_held",
    "opportunities_held",
]
_LEDGER_SCHEMA = "posted_day date, fingerprint string, " + ", ".join(
    f"{name} bigint" for name in _SENT_METRICS + _CRM_METRICS
)
_KEY_SCHEMA = "posted_day date, match_key string, is_contact boolean"


def _with_page_hash(pages: DataFrame) -> DataFrame:
    return pages.withColumn(
        "page_hash", xxhash64("page_id", "ptype", "fetched_at", "body")
    )


def _aggregate_fingerprint() -> Column:
    return (
        F.sum(col("page_hash").cast("decimal(28, 0)"))
        .cast("string")
        .alias("fingerprint")
    )


def compute_day_fingerprints(pages: DataFrame) -> dict[date, str]:
    """Return a fingerprint per day that changes whenever a page is added, removed or replaced."""
    return dict(
        _with_page_hash(pages)
        .groupBy("posted_day")
        .agg(_aggregate_fingerprint())
        .collect()
    )


class BackfillLedger:
    """Daily metrics for all backfills into one CRM, regardless of their date ranges or run order.

    The ledger also tracks which days sent each inserted record, so an insert is attributed to the
    earliest of them even if that day is loaded late. The ``*_inserted`` and ``*_held`` metrics are
    computed once, at the end of a run, and are null after an interrupted run.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._counts = VersionedTable(spark, location)
        self._inserted_keys = DayPartitionedTable(spark, f"{location}/inserted_keys")

    def read(self) -> DataFrame:
        return self._entries().drop("fingerprint")

    def pending_days(self, pages: DataFrame, strict: bool = False) -> list[date]:
        """Return the days that are new or whose pages changed, without reading new days' bodies.

        If ``strict``, days that were loaded with bad pages are also pending.
        """
        entries = self._entries().collect() if self._counts.exists() else []
        loaded = {
            (e.posted_day, e.fingerprint)
            for e in entries
            if not (strict and e.bad_pages)
        }
        is_loaded = col("posted_day").isin([day for day, _ in loaded])
        changed = dict(
            compute_day_fingerprints(pages.filter(is_loaded)).items() - loaded
        )
        return sorted([*changed, *collect_distinct_days(pages.filter(~is_loaded))])

    def record(self, load: LoadResult, days: list[date], is_last_batch: bool) -> None:
        """Record the loaded days in the ledger. ``load.pages`` must include ``page_hash``.

        The counts are written last because they mark the days as complete.
        """
        with cached(load.sent_numbers):
            self._inserted_keys.replace(_inserted_keys(load), days)
            self._counts.write(self._totals(load, days, is_last_batch))

    def _totals(
        self, load: LoadResult, days: list[date], is_last_batch: bool
    ) -> DataFrame:
        metric_dfs = [
            self._entries().filter(~col("posted_day").isin(days)).drop(*_CRM_METRICS),
            load.pages.groupBy("posted_day").agg(
                _aggregate_fingerprint(), *build_page_count_aggregates()
            ),
            load.sent_numbers.select("posted_day", "opportunities_sent"),
            _to_count_rows(load.sent_contacts, "contacts_sent"),
            *(self._standing(load) if is_last_batch else []),
        ]
        metric_cols = _SENT_METRICS + _CRM_METRICS if is_last_batch else _SENT_METRICS
        totals = (
            union_by_name(metric_dfs)
            .groupBy("posted_day")
            .agg(
                F.max("fingerprint").alias("fingerprint"),
                *[coalesce(F.sum(name), lit(0)).alias(name) for name in metric_cols],
            )
        )
        return conform_schema(totals.dropna(), StructType.fromDDL(_LEDGER_SCHEMA))

    def _entries(self) -> DataFrame:
        if self._counts.exists():
            return self._counts.read(_LEDGER_SCHEMA)
        return create_empty_df(self._counts.spark, _LEDGER_SCHEMA)

    def _standing(self, load: LoadResult) -> list[DataFrame]:
        keys = self._inserted_keys.read(StructType.fromDDL(_KEY_SCHEMA))
        first_day = F.min("posted_day").alias("posted_day")
        first_seen = keys.groupBy("is_contact", "match_key").agg(first_day)
        is_contact = col("is_contact").cast("int")
        insert_flags = {
            "contacts_inserted": is_contact,
            "opportunities_inserted": 1 - is_contact,
        }
        return [
            first_seen.withColumns(insert_flags).select("posted_day", *insert_flags),
            _to_count_rows(load.contacts, "contacts_held"),
            _to_count_rows(load.opportunities, "opportunities_held"),
        ]


def _to_count_rows(df: DataFrame, count_col: str) -> DataFrame:
    return df.select("posted_day", lit(1).alias(count_col))


def _inserted_keys(load: LoadResult) -> DataFrame:
    """Return the match keys sent on each loaded day, limited to records inserted by a backfill."""

    def union_keys(
        contacts: DataFrame, opportunities: DataFrame, *extra_cols: str | Column
    ) -> DataFrame:
        emails = contacts.select(
            *extra_cols, CONTACT_UPSERT.match_key(), lit(True).alias("is_contact")
        )
        return emails.union(
            opportunities.select(
                *extra_cols, OPPORTUNITY_UPSERT.match_key(), lit(False)
            )
        )

    # This predicate lets the scan skip other loads' files; filtering on the action alone would not.
    from_backfill = col("inserted_by") == _LOAD_ID
    action = upsert_action(_LOAD_ID).alias("action")
    stored_keys = union_keys(
        load.contacts.filter(from_backfill),
        load.opportunities.filter(from_backfill),
        action,
    )
    sent_keys = union_keys(load.sent_contacts, load.sent_numbers, "posted_day")
    inserted_keys = stored_keys.filter(col("action") == "inserted").drop("action")
    return sent_keys.join(inserted_keys, ["match_key", "is_contact"])


def backfill(
    pages: DataFrame,
    descriptions: DataFrame,
    crm: Crm,
    quarantine: DayPartitionedTable,
    ledger: BackfillLedger,
    first_day: date | None = None,
    last_day: date | None = None,
    object_id: str = OPPORTUNITY_OBJECT_ID,
    days_per_step: int = DAYS_PER_STEP,
    strict: bool = False,
) -> DataFrame:
    """Load the pending days in a date range (all landed days by default) and return the ledger.

    If ``strict``, days with a bad page of a loadable type are skipped. The run loads the remaining
    days and then raises an error listing those pages.
    """
    if days_per_step < 1:
        raise InputError(f"a step must hold at least one day, not {days_per_step}")
    pages = filter_posted_window(pages, first_day, last_day)
    _, pending_days = run_concurrently(
        lambda: crm.require_mapped_fields(descriptions, object_id),
        lambda: ledger.pending_days(pages, strict),
    )
    pending_pages = pages.filter(col("posted_day").isin(*pending_days))
    blocked_days = get_blocked_days(validate_pages(pending_pages)) if strict else {}
    days_to_load = [day for day in pending_days if day not in blocked_days]
    for start in range(0, len(days_to_load), days_per_step):
        days = days_to_load[start : start + days_per_step]
        with load_days(_with_page_hash(pages), days, crm, quarantine, _LOAD_ID) as load:
            ledger.record(load, days, days[-1] == days_to_load[-1])
        log.info("backfill: loaded %d days from %s to %s", len(days), days[0], days[-1])
    require_no_blocked_days(blocked_days)
    return ledger.read()


def backfill_sync(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    days_per_step: int = DAYS_PER_STEP,
    strict: bool = False,
    max_changes: int = 0,
) -> DataFrame:
    """Backfill all landed days and return daily counts of the records sent and changed."""
    folder = resolve_output_folder(spark, output_dir)
    return backfill(
        *read_tables(spark, data_dir, "feed_pages", "object_descriptions"),
        Crm.at(spark, folder, data_dir, max_changes),
        DayPartitionedTable(spark, f"{folder}/bad_pages"),
        BackfillLedger(spark, f"{folder}/ledger"),
        first_day,
        last_day,
        days_per_step=days_per_step,
        strict=strict,
    )
