"""The CRM contact and opportunity tables, and the upsert rules shared by all loads."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, unix_date

from feedsync import files
from feedsync.operators.dedup import descending, keep_first
from feedsync.operators.ids import find_free_id_range_start
from feedsync.operators.joins import lookup_join
from feedsync.operators.reshape import conform_schema, union_by_name
from feedsync.operators.upsert import Upsert
from feedsync.schemas import CONTACT_FIELDS, MAPPED_FIELDS
from feedsync.session import cached, materialize, run_concurrently
from feedsync.sinks.keyed import KeyedTable
from feedsync.sinks.versioned import VersionedTable
from feedsync.sources.catalog import require_field_ids
from feedsync.sources.tables import (
    contact_survivors,
    get_crm_table,
    read_table,
    get_table_location,
)

CONTACT_UPSERT = Upsert(
    record_id="contact_id",
    identifier="email_address",
    fields=CONTACT_FIELDS,
    ignore_case=True,
    update_all_matches=False,
)
OPPORTUNITY_UPSERT = Upsert(
    record_id="record_id",
    identifier="solicitation_number",
    fields=MAPPED_FIELDS,
    ignore_case=False,
    update_all_matches=True,
)


@dataclass(frozen=True)
class Crm:
    """The contact and opportunity tables, plus mappings from merged contacts to their survivors."""

    contacts: KeyedTable
    opportunities: KeyedTable
    survivor_maps: Sequence[VersionedTable] = ()

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        folder: str,
        data_dir: str | None = None,
        max_changes: int = 0,
        optional: str | None = None,
    ) -> "Crm":
        """Open the CRM in ``folder``. It is seeded from ``data_dir`` if given, or starts empty.

        The table named by ``optional`` may be missing from ``data_dir``.
        """

        def open_table(name: str) -> KeyedTable:
            has_seed = data_dir and (
                name != optional
                or files.exists(spark, get_table_location(data_dir, name))
            )
            read_seed = (
                cache(partial(read_table, spark, data_dir, name)) if has_seed else None
            )
            return get_crm_table(
                spark, name, f"{folder}/{name}", read_seed, max_changes
            )

        survivor_maps = [
            contact_survivors(spark, path) for path in {folder, data_dir or folder}
        ]
        return cls(
            open_table("crm_contacts"), open_table("crm_opportunities"), survivor_maps
        )

    def require_mapped_fields(self, descriptions: DataFrame, object_id: str) -> None:
        """Raise if the opportunity object or either table is missing a mapped field."""
        run_concurrently(
            lambda: require_field_ids(descriptions, object_id),
            lambda: CONTACT_UPSERT.require_target(self.contacts.read()),
            lambda: OPPORTUNITY_UPSERT.require_target(self.opportunities.read()),
        )


def link_contacts(
    rows: DataFrame, contacts: DataFrame, email_col: str = "primary_email"
) -> DataFrame:
    """Set ``contact_id`` to the lowest id matching the email, ignoring case; count ``matches``."""
    keyed = rows.drop("contact_id").withColumn("match_key", lower(email_col))
    linked = lookup_join(keyed, CONTACT_UPSERT.first_matches(contacts), ["match_key"])
    return linked.withColumns(
        {"contact_id": col("first_match"), "matches": coalesce("matches", lit(0))}
    ).drop("match_key", "first_match")


def deduplicate_contacts_by_email(rows: DataFrame, place: str) -> DataFrame:
    """Keep one row per case-insensitive email: the latest day's first row by ``place``."""
    keyed = rows.select(
        CONTACT_UPSERT.match_key(), "posted_day", place, *CONTACT_FIELDS
    )
    return keep_first(
        keyed, ["match_key"], [descending(unix_date("posted_day")), place]
    )


def merge_contacts_and_opportunities(
    crm: Crm,
    contacts: DataFrame,
    opportunities: DataFrame,
    solicitation_numbers: DataFrame,
    load_id: str,
) -> tuple[DataFrame, DataFrame]:
    """Run ``merge_contacts`` and then ``merge_opportunities``, with one query for the max ids.

    ``solicitation_numbers`` holds the same numbers as ``opportunities``, possibly with duplicates,
    but is cheaper to compute.
    """
    contact_ids = [
        table.select("contact_id")
        for table in (crm.contacts.read(), *_read_survivor_maps(crm))
    ]
    ids = union_by_name(
        [*contact_ids, crm.opportunities.read().select("contact_id", "record_id")]
    )
    max_contact_id, max_record_id = ids.agg(
        F.max("contact_id"), F.max("record_id")
    ).first()
    upsert_contacts = partial(
        merge_contacts, crm, contacts, "place", load_id, max_contact_id or 0
    )
    with cached(
        solicitation_numbers.select(OPPORTUNITY_UPSERT.match_key()).distinct()
    ) as keys:
        return merge_opportunities(
            crm, opportunities, load_id, upsert_contacts, max_record_id or 0, keys
        )


def merge_contacts(
    crm: Crm, rows: DataFrame, place: str, load_id: str, highest_id: int | None = None
) -> DataFrame:
    """Deduplicate ``rows``, upsert them into the contact table and return the updated table."""
    target = crm.contacts.read()
    source = deduplicate_contacts_by_email(rows, place)
    # Opportunities and survivor maps still reference deleted contacts, whose ids must not be reused.
    id_tables = [target, crm.opportunities.read(), *_read_survivor_maps(crm)]
    records = _build_upsert_records(
        CONTACT_UPSERT, target, source, id_tables, load_id, highest_id
    )
    return crm.contacts.upsert(records)


def merge_opportunities(
    crm: Crm,
    source: DataFrame,
    load_id: str,
    get_contacts: Callable[[], DataFrame],
    highest_id: int | None = None,
    keys: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Upsert one row per solicitation number, linked to ``get_contacts()``; return both tables.

    ``get_contacts`` may itself run an upsert. It runs concurrently with opportunity matching, and
    no opportunity is written unless it succeeds. If the source's distinct match ``keys`` are given,
    the target's keys are scanned only once, and the source rows are not materialized in between.
    """

    def build_opportunity_records() -> DataFrame:
        target = crm.opportunities.read()
        id_tables = [target]
        return _build_upsert_records(
            OPPORTUNITY_UPSERT, target, source, id_tables, load_id, highest_id, keys
        )

    contacts, records = run_concurrently(get_contacts, build_opportunity_records)
    return contacts, crm.opportunities.upsert(
        link_contacts(records, contacts).select(records.columns)
    )


def _read_survivor_maps(crm: Crm) -> list[DataFrame]:
    return [table.read() for table in crm.survivor_maps if table.exists()]


def _build_upsert_records(
    upsert: Upsert,
    target: DataFrame,
    source: DataFrame,
    id_tables: list[DataFrame],
    load_id: str,
    highest_id: int | None,
    keys: DataFrame | None = None,
) -> DataFrame:
    def compute_changes() -> tuple[DataFrame, DataFrame]:
        if keys is None:
            # Materialize the changes so Spark knows their size. It can then broadcast a small
            # change set, which avoids reshuffling even the target's keys.
            return target, materialize(upsert.changes(target, source))
        # Use the records matching these keys as the target, with nulls in the fields to overwrite.
        matched = conform_schema(
            materialize(upsert.records_with(target, keys)), target.schema
        )
        return matched, upsert.changes(matched, source)

    ids = union_by_name(table.select(upsert.record_id) for table in id_tables)
    (records, changes), first_id = run_concurrently(
        compute_changes, lambda: find_free_id_range_start(ids, source, highest_id)
    )
    return upsert.written_records(records, changes, load_id, first_id, keys)
