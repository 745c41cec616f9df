"""Tests for the tables written by the CRM maintenance jobs."""

import pytest

from feedsync import jobs
from feedsync.plans.feed.compaction import get_latest_fetches
from feedsync.schemas import CONTACT_FIELDS, MAPPED_FIELDS
from feedsync.sinks.daily import DayPartitionedTable
from feedsync.sinks.versioned import VersionedTable
from feedsync.sources.tables import read_table
from tests.compare import assert_same_rows, to_multiset
from tests.rows import day


def read_versioned_table(spark, base_dir, table_name):
    return VersionedTable(spark, f"{base_dir}/{table_name}").read()


@pytest.mark.parametrize(
    ("job", "changed", "reported"),
    [
        ("relink_opportunities", ["contact_id"], ["new_contact_id"]),
        ("expire_archived_opportunities", ["active"], ["active"]),
        ("repair_legacy_nulls", MAPPED_FIELDS, MAPPED_FIELDS),
    ],
)
def test_repair_job_writes_only_reported_changes(
    spark, tmp_path, awkward_dir, job, changed, reported
):
    before_df = read_table(spark, awkward_dir, "crm_opportunities")
    report_df = getattr(jobs, job)(spark, awkward_dir, str(tmp_path))
    after_df = read_table(spark, str(tmp_path), "crm_opportunities")
    assert after_df.dtypes == before_df.dtypes and to_multiset(after_df) != to_multiset(
        before_df
    )
    assert_same_rows(after_df.drop(*changed), before_df.drop(*changed))
    assert_same_rows(
        after_df.select("record_id", *changed), report_df.select("record_id", *reported)
    )

    getattr(jobs, job)(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        read_versioned_table(spark, tmp_path, "crm_opportunities"), after_df
    )


def test_contact_merge_relinks_opportunities_and_recovers_from_write_failure(
    spark, tmp_path, awkward_dir, failing_writes
):
    def read_outputs(subdir):
        table_names = ["crm_contacts", "contact_survivors", "crm_opportunities"]
        return [
            read_versioned_table(spark, tmp_path / subdir, name) for name in table_names
        ]

    report_df = jobs.merge_duplicate_contacts(
        spark, awkward_dir, str(tmp_path / "whole")
    )
    contacts_df, survivors_df, opportunities_df = read_outputs("whole")
    assert_same_rows(
        contacts_df.drop("posted_day"), report_df.select("contact_id", *CONTACT_FIELDS)
    )
    survivor_by_id = dict(survivors_df.collect())
    original_contacts_df = read_table(spark, awkward_dir, "crm_contacts").select(
        "contact_id", "posted_day"
    )
    assert_same_rows(
        contacts_df.select(original_contacts_df.columns),
        [
            row
            for row in original_contacts_df.collect()
            if row.contact_id not in survivor_by_id
        ],
    )
    original_opportunities = read_table(
        spark, awkward_dir, "crm_opportunities"
    ).collect()
    assert_same_rows(
        opportunities_df,
        [
            (r[0], survivor_by_id.get(r[1], r[1]), *r[2:])
            for r in original_opportunities
        ],
    )

    with failing_writes("crm_contacts"), pytest.raises(OSError):
        jobs.merge_duplicate_contacts(spark, awkward_dir, str(tmp_path / "stopped"))
    for _ in range(2):
        jobs.merge_duplicate_contacts(spark, awkward_dir, str(tmp_path / "stopped"))
        assert list(map(to_multiset, read_outputs("stopped"))) == list(
            map(to_multiset, read_outputs("whole"))
        )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("compact_refetched_notices", "compacted_notices"),
        ("rejected_notices", "rejected_notices"),
    ],
)
def test_notices_are_written_with_all_columns(spark, tmp_path, awkward_dir, job, table):
    report_df = getattr(jobs, job)(spark, awkward_dir, str(tmp_path))
    notices_df = read_table(spark, awkward_dir, "notices")
    assert_same_rows(
        read_versioned_table(spark, tmp_path, table).select(notices_df.columns),
        notices_df.join(report_df, "landing_id", "left_semi"),
    )


def test_compaction_is_idempotent(spark, awkward_dir):
    notices_df = read_table(spark, awkward_dir, "notices")
    compacted_df = get_latest_fetches(notices_df)
    assert_same_rows(
        get_latest_fetches(compacted_df).select(notices_df.columns),
        compacted_df.select(notices_df.columns),
    )


def test_audiences_are_partitioned_by_campaign_date(spark, tmp_path, awkward_dir):
    expected_counts = {
        campaign_date: jobs.outreach_audience(
            spark, awkward_dir, str(tmp_path), campaign_date
        ).count()
        for campaign_date in (day(-60), day(0), day(-60))
    }
    audiences_df = DayPartitionedTable(
        spark, f"{tmp_path}/audiences", "campaign_date"
    ).read()
    assert (
        dict(audiences_df.groupBy("campaign_date").count().collect()) == expected_counts
    )
