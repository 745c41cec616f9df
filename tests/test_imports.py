"""Tests for bulk imports and import definitions. All records are synthetic."""

import json
import logging

import pytest

from feedsync import jobs
from feedsync.errors import MissingFieldsError
from feedsync.operators.upsert import AUDIT_COLUMNS
from feedsync.plans.load.crm import Crm
from feedsync.plans.load.definitions import check_contact_mapping
from feedsync.plans.load.imports import (
    import_contact_uploads,
    import_opportunity_uploads,
)
from feedsync.sinks.versioned import VersionedTable
from feedsync.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_same_rows, to_multiset
from tests.rows import (
    DAY,
    day,
    make_description,
    make_dataframe,
    write_tables,
    make_upload,
)

IMPORTS = [
    (import_contact_uploads, "contact_uploads", "contacts"),
    (import_opportunity_uploads, "opportunity_uploads", "opportunities"),
]


def create_target_tables(spark, output_dir, data_dir):
    return Crm.at(spark, str(output_dir), data_dir), VersionedTable(
        spark, f"{output_dir}/aside"
    )


def test_contact_import_counts_actions_and_quarantines_invalid_uploads(spark, tmp_path):
    contacts = [
        {"contact_id": 1, "email_address": "A@x.example", "city": "typed in"},
        {"contact_id": 2, "email_address": "a@x.example", "city": "second"},
        {
            "contact_id": 3,
            "email_address": "b@x.example",
            "city": "newer",
            "posted_day": day(1),
        },
    ]
    orphan_opportunities = [{"record_id": 1, "contact_id": 900_000}]
    data_dir = write_tables(
        tmp_path, crm_contacts=contacts, crm_opportunities=orphan_opportunities
    )
    uploads = [
        make_upload(i, email_address=f"{name}@x.example")
        for i, name in enumerate("abc")
    ]
    crm, quarantine_table = create_target_tables(spark, tmp_path, data_dir)

    uploads_df = make_dataframe(
        spark, "contact_uploads", [*uploads, make_upload(7), make_upload(7)]
    )
    result = import_contact_uploads(uploads_df, crm, quarantine_table)

    assert result.counts == {"inserted": 1, "updated": 1, "skipped": 1}
    assert_same_rows(quarantine_table.read().select("upload_id"), [(7,)])
    *existing_contacts, new_contact = (
        crm.contacts.read().orderBy("contact_id").collect()
    )
    assert [contact.city for contact in existing_contacts] == [None, "second", "newer"]
    assert new_contact.contact_id > 900_000


def test_opportunity_import_counts_unlinked_records(spark, tmp_path):
    opportunities = [
        {"record_id": i, "solicitation_number": "S-1", "contact_id": 5} for i in (1, 2)
    ]
    contacts = [{"contact_id": i, "email_address": "A@x.example"} for i in (8, 9)]
    data_dir = write_tables(
        tmp_path, crm_contacts=contacts, crm_opportunities=opportunities
    )
    uploads = [
        make_upload(1, solicitation_number="S-1", primary_email="a@X.example"),
        make_upload(2, solicitation_number="s-1", primary_email="b@x.example"),
        make_upload(3),
    ]
    uploads_df = make_dataframe(spark, "opportunity_uploads", uploads)
    result = import_opportunity_uploads(
        uploads_df, *create_target_tables(spark, tmp_path, data_dir)
    )
    assert result.counts == {"inserted": 1, "updated": 2, "skipped": 1, "unlinked": 1}
    assert_same_rows(
        result.records.select("record_id", "contact_id"), [(1, 8), (2, 8), (None, None)]
    )


@pytest.mark.parametrize("taken", [[], [-5], [-(2**63), 0, 2**63 - 9, 2**63 - 1]])
def test_inserted_records_get_unused_ids(spark, tmp_path, taken):
    data_dir = write_tables(tmp_path, crm_contacts=[{"contact_id": i} for i in taken])
    uploads = [make_upload(i, email_address=f"{i}@x.example") for i in range(6000)]
    crm, quarantine_table = create_target_tables(spark, tmp_path, data_dir)
    import_contact_uploads(
        make_dataframe(spark, "contact_uploads", uploads), crm, quarantine_table
    )
    contact_ids = {contact.contact_id for contact in crm.contacts.read().collect()}
    assert len(contact_ids - {None}) == 6000 + len(taken)


@pytest.mark.parametrize(("run", "queue", "table"), IMPORTS)
def test_missing_upload_column_fails_import_before_any_write(
    spark, tmp_path, run, queue, table
):
    uploads_df = make_dataframe(spark, queue, [make_upload(1)]).drop("title")
    with pytest.raises(MissingFieldsError, match="title"):
        run(uploads_df, *create_target_tables(spark, tmp_path, None))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("import_contacts", "crm_contacts"),
        ("import_opportunities", "crm_opportunities"),
        ("daily_sync", "crm_opportunities"),
        ("stream_sync_contacts", "crm_contacts"),
    ],
)
def test_missing_crm_column_fails_load_before_any_write(spark, tmp_path, job, table):
    data_dir = write_tables(tmp_path / "in")
    missing_column_df = read_table(spark, data_dir, table).drop("sub_tier")
    VersionedTable(spark, f"{data_dir}/{table}").write(missing_column_df)
    with pytest.raises(MissingFieldsError, match="sub_tier"):
        getattr(jobs, job)(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(("run", "queue", "table"), IMPORTS)
def test_import_is_idempotent_and_handles_out_of_order_batches(
    spark, tmp_path, awkward_dir, run, queue, table
):
    def import_batches(subdir, *batches):
        crm, quarantine_table = create_target_tables(
            spark, tmp_path / subdir, awkward_dir
        )
        for batch_df in batches:
            run(batch_df, crm, quarantine_table)
        return getattr(crm, table).read().drop(*AUDIT_COLUMNS)

    uploads_df = read_table(spark, awkward_dir, queue)
    expected_df = import_batches("whole", uploads_df)
    assert to_multiset(import_batches("whole", uploads_df)) == to_multiset(expected_df)
    is_new = uploads_df.posted_day >= DAY
    out_of_order_df = import_batches(
        "parts", uploads_df.filter(is_new), uploads_df.filter(~is_new)
    )
    assert to_multiset(out_of_order_df.drop(expected_df.columns[0])) == to_multiset(
        expected_df.drop(expected_df.columns[0])
    )


def read_json_output(output_dir):
    lines = [
        line
        for file in output_dir.rglob("part-*")
        for line in file.read_text().splitlines()
    ]
    return [json.loads(line) for line in lines]


def test_writes_contact_import_definition(spark, tmp_path, empty_dir):
    jobs.contact_import_definition(spark, empty_dir, str(tmp_path))
    (definition,) = read_json_output(tmp_path / "contact_definition")
    assert definition["identifierFieldName"] == "EmailAddress"
    assert definition["isUpdatingMultipleMatchedRecords"] == "false"
    assert len(definition["fields"]) == 10
    assert definition["fields"]["subTier"] == "{{Contact.Field(C_Agency_Bureau1)}}"
    with pytest.raises(MissingFieldsError, match="sub_tier"):
        check_contact_mapping(
            make_dataframe(spark, "contact_uploads", []).drop("sub_tier")
        )


@pytest.fixture
def described(spark, tmp_path):
    descriptions = [
        make_description(),
        make_description("59", without=["uiLink", "type"]),
        {"object_id": "60", "body": '{"fields": [{"id": "1"'},
    ]
    return write_tables(
        tmp_path, object_descriptions=descriptions, opportunity_uploads=[make_upload(1)]
    )


def test_writes_definitions_only_for_complete_objects(spark, tmp_path, described):
    jobs.opportunity_import_definition(spark, described, str(tmp_path))
    (definition,) = read_json_output(tmp_path / "opportunity_definitions")
    assert len(definition["fields"]) == 22
    assert (
        definition["fields"]["officeAddressZipcode"]
        == "{{CustomObject[58].Field[114]}}"
    )
    assert definition["identifierFieldName"] == "solicitationNumber"
    assert definition["updateRule"] == "always"
    assert definition["mapDataCardsSourceField"] == "primary_email"
    assert definition["mapDataCardsCaseSensitiveMatch"] == "false"
    missing_fields = dict(
        VersionedTable(spark, f"{tmp_path}/incomplete_objects").read().collect()
    )
    assert (missing_fields.keys(), missing_fields["59"]) == (
        {"59", "60"},
        ["type", "uiLink"],
    )


def test_malformed_object_descriptions_are_reported(spark, tmp_path, described):
    jobs.scan_field_catalog(spark, described, str(tmp_path))
    malformed_df = VersionedTable(spark, f"{tmp_path}/unreadable_objects").read()
    assert_same_rows(malformed_df.select("object_id"), [("60",)])


@pytest.mark.parametrize(
    ("object_id", "missing"), [("59", 2), ("60", 22), ("absent", 22)]
)
def test_binding_error_lists_all_fields_missing_an_id(
    spark, described, object_id, missing
):
    with pytest.raises(MissingFieldsError) as exc_info:
        jobs.bind_opportunity_fields(spark, described, object_id)
    assert len(exc_info.value.names) == missing


def test_schema_conformance_logs_added_and_dropped_columns(spark, empty_dir, caplog):
    with caplog.at_level(logging.INFO, "feedsync"):
        jobs.conform_opportunity_sources(spark, empty_dir)
    assert (
        "opportunity_uploads: added []; dropped ['posted_day', 'queued_at']"
        in caplog.messages
    )
    assert "crm_opportunities: added ['secondary_email'," in caplog.text


@pytest.mark.parametrize("records", ["contacts", "opportunities"])
def test_change_export_is_empty_after_import(spark, tmp_path, records):
    data_dir = write_tables(tmp_path, **generate_edge_case_tables(seed=3))
    export_changes = getattr(jobs, f"export_changed_{records}")
    assert not export_changes(spark, data_dir, data_dir).isEmpty()
    getattr(jobs, f"import_{records}")(spark, data_dir, data_dir)
    assert export_changes(spark, data_dir, data_dir).isEmpty()


def test_incremental_import_matches_full_import_fields_and_links(spark, tmp_path):
    def make_fields(number):
        return {"solicitation_number": number, "primary_email": "a@x.example"}

    uploads = [
        make_upload(i, **make_fields(number))
        for i, number in enumerate(["same", "stale", "unlinked"])
    ]
    crm_tables = {
        "crm_contacts": [{"contact_id": 1, "email_address": "A@x.example"}],
        "crm_opportunities": [
            {"record_id": 1, "contact_id": 1, "posted_day": DAY, **make_fields("same")},
            {
                "record_id": 2,
                "contact_id": 9,
                "posted_day": DAY,
                **make_fields("stale"),
            },
            {
                "record_id": 3,
                "contact_id": None,
                "posted_day": DAY,
                **make_fields("unlinked"),
            },
        ],
    }
    full_dir = write_tables(
        tmp_path / "whole", opportunity_uploads=uploads, **crm_tables
    )
    changed_rows = jobs.export_changed_opportunities(spark, full_dir).collect()
    assert sorted(row.solicitation_number for row in changed_rows) == [
        "stale",
        "unlinked",
    ]
    changed_uploads = [
        make_upload(i, **row.asDict()) for i, row in enumerate(changed_rows)
    ]
    incremental_dir = write_tables(
        tmp_path / "changes", opportunity_uploads=changed_uploads, **crm_tables
    )
    results = [
        jobs.import_opportunities(spark, data_dir)
        for data_dir in (incremental_dir, full_dir)
    ]
    assert_same_rows(*(result_df.drop("action") for result_df in results))


def test_merged_contact_id_is_not_reused(spark, tmp_path):
    duplicate_contacts = [
        {"contact_id": i, "email_address": "a@x.example"} for i in (1, 100_000)
    ]
    uploads = [make_upload(1, email_address="new@x.example")]
    data_dir = write_tables(
        tmp_path, crm_contacts=duplicate_contacts, contact_uploads=uploads
    )
    jobs.merge_duplicate_contacts(spark, data_dir, data_dir)
    jobs.import_contacts(spark, data_dir, data_dir)
    new_contact_df = (
        Crm.at(spark, data_dir)
        .contacts.read()
        .filter("email_address = 'new@x.example'")
    )
    assert new_contact_df.first().contact_id > 100_000
