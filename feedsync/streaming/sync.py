"""Streaming version of the daily load.

Contacts are paired across all pages of a slice, and those pages can span micro-batches. Each batch
therefore appends its notices to a staging table next to the checkpoint, and is loaded together with
previously staged notices from the same days that share a solicitation number or an email. The merges
are idempotent and the latest day wins, so a late page corrects its day and a replayed batch is a no-op.
"""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode
from pyspark.sql.streaming import StreamingQuery

from feedsync.functions.notices import role_emails
from feedsync.operators.joins import lookup_join
from feedsync.plans.feed.ingest import select_loadable_notices
from feedsync.plans.load.contacts import extract_daily_contacts
from feedsync.plans.load.crm import (
    CONTACT_UPSERT,
    OPPORTUNITY_UPSERT,
    Crm,
    merge_contacts,
    merge_contacts_and_opportunities,
)
from feedsync.plans.load.opportunities import (
    get_latest_opportunities,
    get_loaded_solicitation_numbers,
)
from feedsync.schemas import OPPORTUNITY_OBJECT_ID, PAIRING_KEY, SLICE_KEY
from feedsync.session import (
    cached,
    materialize,
    resolve_output_folder,
    run_concurrently,
)
from feedsync.sinks.appended import AppendOnlyTable
from feedsync.sinks.keyed import STREAM_MAX_CHANGES
from feedsync.sources.pages import bad_pages, decode_and_cache, parse_pages
from feedsync.sources.tables import read_table, stream_table
from feedsync.streaming.runner import start_foreach_batch


def get_stream_load_id(checkpoint: str) -> str:
    """Return the load ID shared by a stream's batches, so actions are relative to the initial table."""
    return f"stream {checkpoint}"


def start_sync(
    pages: DataFrame,
    descriptions: DataFrame,
    crm: Crm,
    quarantine: AppendOnlyTable,
    checkpoint: str,
    interval: str | None = None,
    object_id: str = OPPORTUNITY_OBJECT_ID,
    read_skipped_pages: Callable[[], DataFrame] | None = None,
) -> StreamingQuery:
    """Merge a stream of pages into the CRM contacts, and then into their linked opportunities.

    ``read_skipped_pages`` (e.g. ``read_empty_pages``) returns the bad pages that the source skips.
    Each batch calls it and quarantines the pages not already quarantined by an earlier batch.
    """
    crm.require_mapped_fields(descriptions, object_id)
    return _start_sync_query(
        pages,
        crm,
        quarantine,
        checkpoint,
        interval,
        read_skipped_pages,
        with_opportunities=True,
    )


def start_contact_sync(
    pages: DataFrame,
    crm: Crm,
    quarantine: AppendOnlyTable,
    checkpoint: str,
    interval: str | None = None,
    read_skipped_pages: Callable[[], DataFrame] | None = None,
) -> StreamingQuery:
    """Merge a stream of pages into the CRM contacts only. See ``start_sync``."""
    CONTACT_UPSERT.require_target(crm.contacts.read())
    return _start_sync_query(
        pages,
        crm,
        quarantine,
        checkpoint,
        interval,
        read_skipped_pages,
        with_opportunities=False,
    )


def _start_sync_query(
    pages: DataFrame,
    crm: Crm,
    quarantine: AppendOnlyTable,
    checkpoint: str,
    interval: str | None,
    read_skipped_pages: Callable[[], DataFrame] | None,
    with_opportunities: bool,
) -> StreamingQuery:
    load_id = get_stream_load_id(checkpoint)
    staging_table = AppendOnlyTable(pages.sparkSession, f"{checkpoint}/staged_notices")

    def merge_into_crm(
        new_notices: DataFrame, staged_notices: DataFrame, is_first_batch: bool
    ) -> None:
        with ExitStack() as cache_stack:
            if is_first_batch:
                affected, contacts = new_notices, extract_daily_contacts(new_notices)
            else:
                affected, contacts = find_affected_records(
                    new_notices, staged_notices, cache_stack
                )
            if with_opportunities:
                latest, solicitation_numbers = get_latest_opportunities(
                    affected
                ), get_loaded_solicitation_numbers(affected)
                if not is_first_batch:
                    # The merge reads these twice; materialize to avoid rescanning the staged notices.
                    solicitation_numbers = materialize(solicitation_numbers)
                merge_contacts_and_opportunities(
                    crm, contacts, latest, solicitation_numbers, load_id
                )
            else:
                merge_contacts(crm, contacts, "place", load_id)

    def quarantine_pages(invalid_pages: DataFrame, batch_id: int) -> None:
        if read_skipped_pages:
            skipped = bad_pages(parse_pages(read_skipped_pages()))
            quarantined = quarantine.earlier_rows(skipped, batch_id)
            invalid_pages = invalid_pages.unionByName(
                skipped.join(quarantined, ["page_id", *SLICE_KEY], "left_anti")
            )
        quarantine.append(invalid_pages, batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with decode_and_cache(batch_df) as decoded:
            new_notices = select_loadable_notices(decoded.notices)
            staged_notices = staging_table.earlier_rows(new_notices, batch_id)
            run_concurrently(
                lambda: merge_into_crm(
                    new_notices, staged_notices, is_first_batch=batch_id == 0
                ),
                lambda: staging_table.append(new_notices, batch_id),
                lambda: quarantine_pages(bad_pages(decoded.pages), batch_id),
            )

    return start_foreach_batch(pages, process_batch, f"{checkpoint}/progress", interval)


def find_affected_records(
    new_notices: DataFrame, staged_notices: DataFrame, cache_stack: ExitStack
) -> tuple[DataFrame, DataFrame]:
    """Return the notices for the batch's solicitation numbers, and their primary contacts.

    A contact may come from another solicitation with the same email, so those are searched too.
    All other staged notices are filtered out before any aggregation. Each key set is cached and
    counted, so that Spark knows its size and, while it is small, avoids shuffling discarded notices.
    """

    def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
        return lookup_join(df, keys, keys.columns, "left_semi")

    def cache_distinct(keys: DataFrame) -> DataFrame:
        keys = cache_stack.enter_context(cached(keys.distinct()))
        keys.count()
        return keys

    def explode_primary_emails(notices: DataFrame) -> DataFrame:
        emails = notices.withColumn("email_address", explode(role_emails("primary")))
        return emails.select(*PAIRING_KEY, CONTACT_UPSERT.match_key())

    affected = new_notices.unionByName(
        semi_join(
            staged_notices, cache_distinct(new_notices.select("solicitation_number"))
        )
    )
    email_keys = cache_distinct(explode_primary_emails(affected).select("match_key"))
    all_notices = new_notices.unionByName(staged_notices)
    pairing_keys = cache_distinct(
        semi_join(explode_primary_emails(all_notices), email_keys).select(PAIRING_KEY)
    )
    contacts = extract_daily_contacts(semi_join(all_notices, pairing_keys)).select(
        "*", CONTACT_UPSERT.match_key()
    )
    return affected, semi_join(contacts, email_keys).drop("match_key")


def stream_sync_opportunities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Run the daily load as a stream, and return the CRM opportunities once it terminates."""
    output_root = resolve_output_folder(spark, output_dir)
    crm = Crm.at(spark, output_root, data_dir, STREAM_MAX_CHANGES)
    checkpoint = f"{output_root}/opportunity_stream"
    start_sync(
        stream_table(spark, data_dir, "feed_pages"),
        read_table(spark, data_dir, "object_descriptions"),
        crm,
        AppendOnlyTable(spark, f"{checkpoint}/bad_pages"),
        checkpoint,
        interval,
    ).awaitTermination()
    return OPPORTUNITY_UPSERT.outcome(
        crm.opportunities.read(), get_stream_load_id(checkpoint)
    )


def stream_sync_contacts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sync the CRM contacts from incoming pages, and return them once the stream terminates."""
    output_root = resolve_output_folder(spark, output_dir)
    crm = Crm.at(
        spark, output_root, data_dir, STREAM_MAX_CHANGES, optional="crm_opportunities"
    )
    checkpoint = f"{output_root}/contact_stream"
    start_contact_sync(
        stream_table(spark, data_dir, "feed_pages"),
        crm,
        AppendOnlyTable(spark, f"{checkpoint}/bad_pages"),
        checkpoint,
        interval,
    ).awaitTermination()
    return CONTACT_UPSERT.outcome(crm.contacts.read(), get_stream_load_id(checkpoint))
