"""Incremental export: payloads containing only the records that would change the CRM.

The queues repeat a buyer for every day with a notice, and a procurement for every stage. An import
keeps one row per key, so only that row is exported, and it is skipped if the CRM already has the
same or newer values. Importing these payloads produces the same values and links as importing the
full queue.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from feedsync.operators.reshape import require_columns
from feedsync.operators.upsert import Upsert
from feedsync.plans.load.crm import (
    CONTACT_UPSERT,
    OPPORTUNITY_UPSERT,
    link_contacts,
    deduplicate_contacts_by_email,
)
from feedsync.plans.load.imports import get_latest_uploads
from feedsync.schemas import (
    CONTACT_FIELDS,
    CONTACT_PAYLOAD_KEYS,
    OPPORTUNITY_FIELDS,
    OPPORTUNITY_PAYLOAD_KEYS,
    SECONDARY_FIELDS,
)
from feedsync.session import materialize, resolve_output_folder
from feedsync.sinks.payloads import BATCH_SIZE, read_bulk_batches, write_bulk_batches
from feedsync.sources.tables import read_tables


def find_changed_contacts(uploads: DataFrame, target: DataFrame) -> DataFrame:
    """Return the queued contacts that would insert a record or change an existing value."""
    require_columns(uploads, CONTACT_FIELDS, "the contact queue")
    source = deduplicate_contacts_by_email(
        uploads.dropna(subset=["email_address"]), "upload_id"
    )
    return _filter_changed_uploads(CONTACT_UPSERT, target, source)


def find_changed_opportunities(
    uploads: DataFrame, target: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return the queued opportunities that would insert a record or change a value or contact link.

    Secondary contact fields are passed through, but are not stored or compared.
    """
    require_columns(uploads, OPPORTUNITY_FIELDS, "the opportunity queue")
    source = get_latest_uploads(
        uploads.dropna(subset=["solicitation_number"]), OPPORTUNITY_FIELDS
    )
    upsert_with_links = replace(
        OPPORTUNITY_UPSERT, fields=[*OPPORTUNITY_UPSERT.fields, "contact_id"]
    )
    return _filter_changed_uploads(
        upsert_with_links, target, link_contacts(source, contacts), *SECONDARY_FIELDS
    )


def _filter_changed_uploads(
    upsert: Upsert, target: DataFrame, source: DataFrame, *passthrough_cols: str
) -> DataFrame:
    changes = materialize(
        upsert.changes(target, source, "upload_id", *passthrough_cols)
    )
    return upsert.effective(target, changes).select(
        "upload_id", "new.*", *passthrough_cols
    )


def _overwrite_payloads(
    uploads: DataFrame, location: str, payload_keys: Mapping[str, str], batch_size: int
) -> DataFrame:
    """Overwrite all earlier payloads, which were computed against an older CRM state."""
    write_bulk_batches(
        uploads, location, payload_keys, ["upload_id"], days=None, batch_size=batch_size
    )
    return read_bulk_batches(uploads.sparkSession, location, payload_keys).drop(
        "batch", "key_count"
    )


def export_changed_contacts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Export only the queued contacts that would change the CRM, and read them back."""
    changed = find_changed_contacts(
        *read_tables(spark, data_dir, "contact_uploads", "crm_contacts")
    )
    location = f"{resolve_output_folder(spark, output_dir)}/changed_contact_payloads"
    return _overwrite_payloads(changed, location, CONTACT_PAYLOAD_KEYS, batch_size)


def export_changed_opportunities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Export only the queued opportunities that would change the CRM, and read them back."""
    table_names = "opportunity_uploads", "crm_opportunities", "crm_contacts"
    changed = find_changed_opportunities(*read_tables(spark, data_dir, *table_names))
    location = (
        f"{resolve_output_folder(spark, output_dir)}/changed_opportunity_payloads"
    )
    return _overwrite_payloads(changed, location, OPPORTUNITY_PAYLOAD_KEYS, batch_size)
