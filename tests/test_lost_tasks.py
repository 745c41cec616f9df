"""Tests that results are unchanged when tasks fail after writing and cached blocks are lost."""

import pytest

from feedsync import jobs
from feedsync.plans.load.export import export_opportunities
from feedsync.sources.tables import read_table
from tests.compare import assert_matches_statement, assert_same_rows
from tests.rows import make_dataframe, make_upload


@pytest.mark.parametrize(
    "job",
    [
        "build_opportunities",
        "archive_feed_pages",
        "contact_teams",
        "stream_ingest_pages",
    ],
)
def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, awkward_dir, lost_tasks, job
):
    with lost_tasks():
        result_df = getattr(jobs, job)(spark, awkward_dir)
    assert_matches_statement(result_df, job, awkward_dir)


def test_task_retries_do_not_change_loaded_ids_or_links(
    spark, tmp_path, awkward_dir, lost_tasks
):
    baseline_dir = str(tmp_path / "calm")
    retry_dir = str(tmp_path / "troubled")
    jobs.daily_sync(spark, awkward_dir, baseline_dir)
    with lost_tasks():
        jobs.daily_sync(spark, awkward_dir, retry_dir)
    for table_name in ("crm_contacts", "crm_opportunities"):
        assert_same_rows(
            read_table(spark, retry_dir, table_name),
            read_table(spark, baseline_dir, table_name),
        )


def test_task_retries_do_not_inflate_export_count(spark, tmp_path, lost_tasks):
    uploads_df = make_dataframe(
        spark, "opportunity_uploads", [make_upload(i) for i in range(30)]
    )
    with lost_tasks():
        assert export_opportunities(uploads_df, str(tmp_path / "out")) == 30
