"""CRM bulk imports: upsert queued records into the CRM tables."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from feedsync.operators.dedup import keep_last
from feedsync.operators.reshape import require_columns
from feedsync.plans.load.crm import (
    CONTACT_UPSERT,
    OPPORTUNITY_UPSERT,
    Crm,
    merge_contacts,
    merge_opportunities,
    deduplicate_contacts_by_email,
)
from feedsync.schemas import CONTACT_FIELDS, MAPPED_FIELDS
from feedsync.session import resolve_output_folder
from feedsync.sinks.versioned import VersionedTable
from feedsync.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

_QUEUE_ORDER = ["posted_day", "upload_id"]
_PREVIEW_COLUMNS = ["upload_id", "old_value", "new_value", "effect"]


@dataclass(frozen=True)
class ImportResult:
    """All records after an import, each with its ``action``, and the import's row counts."""

    records: DataFrame
    counts: dict[str, int]


def import_contact_uploads(
    uploads: DataFrame, crm: Crm, set_aside: VersionedTable
) -> ImportResult:
    """Upsert queued contacts by email. If several records match, only the first is updated."""
    require_columns(uploads, [*_QUEUE_ORDER, *CONTACT_FIELDS], "the contact queue")
    CONTACT_UPSERT.require_target(crm.contacts.read())
    load_id = f"contact import {uuid.uuid4()}"
    valid, skipped = _quarantine_keyless_uploads(uploads, "email_address", set_aside)
    records = CONTACT_UPSERT.outcome(
        merge_contacts(crm, valid, "upload_id", load_id), load_id
    )
    return _build_import_result(load_id, records, skipped)


def import_opportunity_uploads(
    uploads: DataFrame, crm: Crm, set_aside: VersionedTable
) -> ImportResult:
    """Upsert queued opportunities by solicitation number and link them to contacts by email."""
    require_columns(uploads, [*_QUEUE_ORDER, *MAPPED_FIELDS], "the opportunity queue")
    OPPORTUNITY_UPSERT.require_target(crm.opportunities.read())
    load_id = f"opportunity import {uuid.uuid4()}"
    valid, skipped = _quarantine_keyless_uploads(
        uploads, "solicitation_number", set_aside
    )
    _, merged = merge_opportunities(
        crm, get_latest_uploads(valid), load_id, crm.contacts.read
    )
    unlinked_count = count_if((col("action") != "kept") & col("contact_id").isNull())
    records = OPPORTUNITY_UPSERT.outcome(merged, load_id, "contact_id")
    return _build_import_result(
        load_id, records, skipped, unlinked_count.alias("unlinked")
    )


def preview_contact_import(uploads: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row per existing value that the contact import would fill, erase or change."""
    changes = CONTACT_UPSERT.changes(
        target, deduplicate_contacts_by_email(uploads, "upload_id"), "upload_id"
    )
    return CONTACT_UPSERT.preview(target, changes).select(
        "contact_id",
        "field_name",
        col("match_key").alias("email_key"),
        *_PREVIEW_COLUMNS,
    )


def preview_opportunity_import(uploads: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row per mapped value that the import would modify, excluding contact links."""
    changes = OPPORTUNITY_UPSERT.changes(
        target, get_latest_uploads(uploads), "upload_id"
    )
    solicitation_number = col("match_key").alias("solicitation_number")
    return OPPORTUNITY_UPSERT.preview(target, changes).select(
        "record_id", "field_name", solicitation_number, *_PREVIEW_COLUMNS
    )


def get_latest_uploads(
    uploads: DataFrame, fields: Sequence[str] = MAPPED_FIELDS
) -> DataFrame:
    """Return ``fields`` of the latest upload per solicitation number, the one an import keeps."""
    return keep_last(
        uploads.select(*_QUEUE_ORDER, *fields), ["solicitation_number"], _QUEUE_ORDER
    )


def _quarantine_keyless_uploads(
    uploads: DataFrame, key: str, set_aside: VersionedTable
) -> tuple[DataFrame, DataFrame]:
    """Quarantine distinct uploads with a null key; return the valid and quarantined uploads."""
    has_null_key = col(key).isNull()
    return uploads.filter(~has_null_key), set_aside.write(
        uploads.filter(has_null_key).distinct()
    )


def _build_import_result(
    load_id: str, records: DataFrame, skipped: DataFrame, *extra_aggs: Column
) -> ImportResult:
    totals = records.agg(
        *[
            count_if(col("action") == name).alias(name)
            for name in ("inserted", "updated")
        ],
        skipped.agg(count("*")).scalar().alias("skipped"),
        *extra_aggs,
    )
    counts = totals.first().asDict()
    log.info("%s: %s", load_id, ", ".join(f"{n} {name}" for name, n in counts.items()))
    return ImportResult(records, counts)


def import_contacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the contact queue and return the resulting CRM contacts."""
    folder = resolve_output_folder(spark, output_dir)
    return import_contact_uploads(
        read_table(spark, data_dir, "contact_uploads"),
        Crm.at(spark, folder, data_dir, optional="crm_opportunities"),
        VersionedTable(spark, f"{folder}/uploads_without_email"),
    ).records


def import_opportunities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the opportunity queue and return the resulting CRM opportunities."""
    folder = resolve_output_folder(spark, output_dir)
    return import_opportunity_uploads(
        read_table(spark, data_dir, "opportunity_uploads"),
        Crm.at(spark, folder, data_dir),
        VersionedTable(spark, f"{folder}/uploads_without_number"),
    ).records


def import_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the opportunity import, which always overwrites and so can erase values."""
    tables = read_tables(spark, data_dir, "opportunity_uploads", "crm_opportunities")
    return preview_opportunity_import(*tables)


def contact_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the contact import, which can overwrite manually entered values."""
    return preview_contact_import(
        *read_tables(spark, data_dir, "contact_uploads", "crm_contacts")
    )
