"""Tests for merging a load into the opportunities table. All test data is synthetic."""

import pytest

from feedsync import jobs
from feedsync.plans.load.contacts import extract_daily_contacts
from feedsync.plans.load.crm import (
    Crm,
    merge_contacts,
    merge_contacts_and_opportunities,
    merge_opportunities,
)
from feedsync.plans.load.opportunities import (
    get_latest_opportunities,
    get_loaded_solicitation_numbers,
)
from tests.compare import assert_same_rows, explain_plan
from tests.rows import (
    day,
    make_entry,
    make_dataframe,
    write_tables,
    make_notice,
    make_page,
    make_raw_entry,
    raw_notice,
)

CONTACT_ENTRY = make_entry("a@x.example")
EDGE_CASE_NOTICES = [
    *[make_notice(1, "new", CONTACT_ENTRY)] * 2,
    *[
        make_notice(i, number, CONTACT_ENTRY)
        for i, number in enumerate([None, "", "shared", "later"], 2)
    ],
    {**make_notice(6, "undated", CONTACT_ENTRY), "posted_day": None},
    make_notice(7, "no email", make_entry(None)),
    # Enough solicitations that assigning IDs to those without a primary contact would shift new IDs.
    *[make_notice(i, f"S-{i}", *[CONTACT_ENTRY] * (i % 2)) for i in range(10, 1000)],
]
EDGE_CASE_RECORDS = [
    *[{"record_id": i, "solicitation_number": "shared"} for i in (1, 1, 2)],
    {
        "record_id": 3,
        "solicitation_number": "later",
        "posted_day": day(1),
        "title": "stays",
    },
    {"record_id": 4, "solicitation_number": "no email", "title": "stays"},
    {"record_id": 70_000, "contact_id": 90_000},
]


def test_batch_scans_opportunities_table_three_times(
    spark, tmp_path, monkeypatch, written_plans
):
    dataframe_cls = type(spark.range(0))
    original_first = dataframe_cls.first
    captured_dfs = []
    monkeypatch.setattr(
        dataframe_cls, "first", lambda df: captured_dfs.append(df) or original_first(df)
    )
    pages = [make_page(1, raw_notice("shared", make_raw_entry("a@x.example")))]
    data_dir = write_tables(
        tmp_path, feed_pages=pages, crm_opportunities=EDGE_CASE_RECORDS
    )
    jobs.stream_sync_opportunities(spark, data_dir)

    plan_lines = "\n".join(
        [*written_plans, *map(explain_plan, captured_dfs)]
    ).splitlines()
    # One scan each to get the max IDs, look up the batch's solicitations, and rewrite the table.
    assert sum("crm_opportunities.parquet" in line for line in plan_lines) == 3
    assert sum("partial_max_by(notice" in line for line in plan_lines) == 1
    assert not any(
        "/intermediate/" in line and "ui_link" in line for line in plan_lines
    )


@pytest.mark.parametrize(
    ("listed", "records"),
    [
        (EDGE_CASE_NOTICES, EDGE_CASE_RECORDS),
        (EDGE_CASE_NOTICES, [{"record_id": None, "solicitation_number": "shared"}]),
        ([], EDGE_CASE_RECORDS),
    ],
)
def test_combined_merge_matches_separate_merges(spark, tmp_path, listed, records):
    data_dir = write_tables(tmp_path / "in", crm_opportunities=records)
    combined_crm, separate_crm = (
        Crm.at(spark, str(tmp_path / name), data_dir) for name in "ab"
    )
    notices_df = make_dataframe(spark, "notices", listed)
    contacts_df = extract_daily_contacts(notices_df)
    latest_df = get_latest_opportunities(notices_df)
    merged_contacts_df = merge_contacts(separate_crm, contacts_df, "place", "load")
    expected_dfs = merge_opportunities(
        separate_crm, latest_df, "load", lambda: merged_contacts_df
    )
    actual_dfs = merge_contacts_and_opportunities(
        combined_crm,
        contacts_df,
        latest_df,
        get_loaded_solicitation_numbers(notices_df),
        "load",
    )
    for actual_df, expected_df in zip(actual_dfs, expected_dfs):
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df, expected_df)
