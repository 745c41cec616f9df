"""Tests that compare sketch estimates with exact SQL results."""

from math import ceil, floor

from pyspark.sql.functions import array, col, expr, lit, struct

from feedsync import jobs
from feedsync.plans.insights.estimates import (
    find_frequent_leads,
    estimate_reach,
    estimate_rolling_leads,
    store_daily_sketches,
)
from feedsync.sinks.versioned import VersionedTable
from feedsync.sources.tables import read_table
from tests.compare import assert_same_rows, run_reference_query
from tests.rows import day


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_reach_estimates_are_within_tolerance(spark, data_dir):
    exact_rows = run_reference_query(
        data_dir,
        """SELECT department, industry[:2] AS sector, count(*), count(DISTINCT lead_email)
           FROM archive WHERE active = 'Yes' AND lead_email || department || industry IS NOT NULL
           GROUP BY CUBE (department, sector)""",
    )
    estimates = {
        row[:3]: row[3] for row in jobs.approx_contact_reach(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    assert all(is_within_tolerance(estimates[row[:3]], row[3]) for row in exact_rows)


def test_rolling_lead_estimates_are_within_tolerance(spark, data_dir):
    leads_query = "SELECT posted_day, lead_email FROM archive WHERE selected AND lead_email NOT NULL"
    lead_rows = run_reference_query(data_dir, leads_query)
    rows = jobs.approx_rolling_contacts(spark, data_dir).collect()
    assert sorted(row.posted_day for row in rows) == sorted(
        {posted_day for posted_day, _ in lead_rows}
    )
    for row in rows:
        lead_ages = [
            ((row.posted_day - posted_day).days, lead) for posted_day, lead in lead_rows
        ]
        assert row.notice_count == sum(age == 0 for age, _ in lead_ages)
        for estimate, window_days in [
            (row.day_leads, 1),
            (row.month_leads, 30),
            (row.total_leads, 10**6),
        ]:
            assert is_within_tolerance(
                estimate,
                len({lead for age, lead in lead_ages if 0 <= age < window_days}),
            )


def test_daily_sketches_support_incremental_updates(spark, tmp_path, awkward_dir):
    notices_df = read_table(spark, awkward_dir, "notices")
    table = VersionedTable(spark, str(tmp_path))
    is_new = col("posted_day") > day(-30)
    for batch_filter in (~is_new, is_new, is_new):
        sketches_df = store_daily_sketches(notices_df.filter(batch_filter), table)
    assert_same_rows(
        estimate_rolling_leads(sketches_df),
        jobs.approx_rolling_contacts(spark, awkward_dir),
    )


def test_incremental_rolling_contacts_job_matches_full_run(
    spark, tmp_path, awkward_dir
):
    jobs.approx_rolling_contacts(spark, awkward_dir, str(tmp_path), last_day=day(-31))
    incremental_df = jobs.approx_rolling_contacts(
        spark, awkward_dir, str(tmp_path), first_day=day(-30)
    )
    assert_same_rows(incremental_df, jobs.approx_rolling_contacts(spark, awkward_dir))


def test_open_day_quantiles_are_within_rank_error(spark, data_dir):
    groups = run_reference_query(
        data_dir,
        """SELECT department, ptype, list_sort(list(closing_day - posted_day))
           FROM archive WHERE type_rank NOT NULL AND closing_day >= posted_day GROUP BY ALL""",
    )
    rows_by_group = {
        row[:2]: row
        for row in jobs.approx_open_day_quantiles(spark, data_dir).collect()
    }
    assert len(rows_by_group) == len(groups)
    for department, ptype, open_days in groups:
        row, n = rows_by_group[department, ptype], len(open_days)
        assert (row.notice_count, row.min_days, row.max_days) == (
            n,
            open_days[0],
            open_days[-1],
        )
        for q, estimate in [
            (0.1, row.p10_days),
            (0.5, row.p50_days),
            (0.9, row.p90_days),
        ]:
            assert (
                estimate
                in open_days[max(floor((q - 0.01) * n) - 1, 0) : ceil((q + 0.01) * n)]
            )


def assert_heavy_hitter_estimates(rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row.lead_email: row.notices_estimate for row in rows}
    assert len(estimates) == len(rows) and all(
        row.total_notices == total for row in rows
    )
    assert {lead for lead, n in exact_counts.items() if n >= 0.001 * total} <= set(
        estimates
    )
    for lead, estimate in estimates.items():
        assert exact_counts[lead] >= 0.0005 * total
        assert abs(estimate - exact_counts[lead]) <= ceil(0.0005 * total)


def test_heavy_hitter_estimates_are_within_tolerance(spark, data_dir):
    exact_counts = run_reference_query(
        data_dir,
        "SELECT lead_email, count(*) FROM archive WHERE lead_email NOT NULL GROUP BY ALL",
    )
    assert_heavy_hitter_estimates(
        jobs.approx_busiest_contacts(spark, data_dir).collect(), dict(exact_counts)
    )


def test_estimates_stay_accurate_when_cardinality_exceeds_sketch_capacity(spark):
    # Half of the notices have a unique lead; in the other half, lead k has about 2 * k notices.
    lead_email = expr("if(id % 2 = 0, -id, floor(sqrt(id / 2))) || '@x.example'")
    primary_contact = struct(lit("primary").alias("type"), lead_email.alias("email"))
    notices_df = spark.range(300_000, numPartitions=8).select(
        array(primary_contact).alias("point_of_contact"),
        lit("Yes").alias("active"),
        lit("D").alias("department"),
        lit("541330").alias("naics_code"),
    )
    exact_counts = dict(
        notices_df.groupBy(expr("point_of_contact[0].email")).count().collect()
    )
    heavy_hitters = find_frequent_leads(notices_df).collect()
    assert heavy_hitters
    assert_heavy_hitter_estimates(heavy_hitters, exact_counts)
    assert all(
        is_within_tolerance(row.leads_estimate, len(exact_counts))
        for row in estimate_reach(notices_df).collect()
    )
