"""Tests for physical plan properties that determine whether jobs scale on a cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from feedsync import jobs
from feedsync.errors import InputError
from feedsync.sources.pages import read_pages
from tests.compare import (
    assert_matches_statement,
    get_final_plan,
    explain_plan,
    override_settings,
)
from tests.rows import DAY, day, write_page_files, make_page

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "5000",
}
# The only forced broadcast is the bounded list of hot keys used when pairing opportunities.
PAIRING_JOBS = {
    "build_opportunities",
    "legacy_opportunities",
    "export_page_opportunities",
}


@pytest.mark.parametrize("job", jobs.__all__)
def test_plans_avoid_cross_joins_python_udfs_and_unbounded_broadcasts(
    spark, awkward_dir, monkeypatch, job
):
    write_plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        write_plans.append(explain_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    with override_settings(spark, LARGE_SCALE_CONF):
        result_plan = explain_plan(getattr(jobs, job)(spark, awkward_dir))
    all_plans = "\n".join([*write_plans, result_plan])
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", all_plans)
    assert job in PAIRING_JOBS or "BroadcastExchange" not in all_plans


def test_select_posted_window_pushes_down_filters_and_prunes_contacts(
    spark, sample_dir
):
    with override_settings(spark, LARGE_SCALE_CONF):
        plan = explain_plan(jobs.select_posted_window(spark, sample_dir))
    pushed_filters = plan.partition("PushedFilters")[2]
    for condition in ("GreaterThanOrEqual(posted_day", "In(ptype", "(active,Yes)"):
        assert condition in pushed_filters
    assert "point_of_contact" not in plan and "Exchange" not in plan


def test_select_posted_window_rejects_reversed_date_range(spark, sample_dir):
    with pytest.raises(InputError):
        jobs.select_posted_window(spark, sample_dir, "09/02/2020", "09/01/2020")


def test_contact_cohorts_prunes_nested_schema_to_type_and_email(spark, sample_dir):
    with override_settings(spark, LARGE_SCALE_CONF):
        plan = explain_plan(jobs.contact_cohorts(spark, sample_dir))
    assert "point_of_contact:array<struct<type:string,email:string>>" in plan


def test_cap_per_slice_applies_partial_limit_before_shuffle(spark, sample_dir):
    pre_shuffle_plan = explain_plan(jobs.cap_per_slice(spark, sample_dir)).partition(
        "Exchange"
    )[2]
    assert re.search("WindowGroupLimit.*Partial", pre_shuffle_plan)


@pytest.mark.parametrize(
    "job", ["validate_feed_pages", "flatten_page_notices", "missed_slices"]
)
def test_json_parsing_is_not_duplicated_in_filters(spark, sample_dir, job):
    plan = explain_plan(getattr(jobs, job)(spark, sample_dir))
    assert plan.count("parseJson") == 1 and plan.count("from_json") <= 1


def test_file_and_directory_inputs_are_repartitioned_only_when_configured(
    spark, sample_dir, awkward_dir
):
    for data_dir in (sample_dir, awkward_dir):
        assert "Exchange" not in explain_plan(
            jobs.flatten_page_notices(spark, data_dir)
        )
        with override_settings(spark, {"spark.feedsync.spreadTasks": "3"}):
            assert "Exchange" in explain_plan(
                jobs.flatten_page_notices(spark, data_dir)
            )


def test_entries_shuffle_is_reused_for_both_contact_roles(spark, awkward_dir):
    plan = get_final_plan(jobs.legacy_opportunities(spark, awkward_dir))
    assert re.search(r"ReusedExchange .*full_name.* hashpartitioning", plan)


def test_daily_json_read_prunes_partitions(spark, tmp_path):
    pages_dir = write_page_files(
        tmp_path, [make_page(1), make_page(2, posted_day=day(-1))]
    )
    with override_settings(spark, LARGE_SCALE_CONF):
        plan = explain_plan(read_pages(spark, pages_dir, "json", DAY, DAY))
    assert re.search(r"PartitionFilters: \[[^\]]*posted_day#\d+ >= 2020-12-21", plan)


@pytest.mark.parametrize(
    "job",
    [
        "request_windows",
        "missed_slices",
        "parse_notice_dates",
        "ingest_feed_pages",
        "load_funnel_counts",
        "stream_agency_activity",
        "stream_ingest_pages",
        "stream_link_uploads",
    ],
)
def test_results_do_not_depend_on_time_zone_or_ansi_mode(spark, awkward_dir, job):
    conf_overrides = {
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.ansi.enabled": "false",
    }
    with override_settings(spark, conf_overrides):
        assert_matches_statement(
            getattr(jobs, job)(spark, awkward_dir), job, awkward_dir
        )
