"""Tests for strict loads and the quality gate report. All malformed page bodies are synthetic."""

import pytest

from feedsync import jobs
from feedsync.errors import BadPageError
from feedsync.plans.load.crm import Crm
from tests.compare import assert_same_rows, read_sent_batches
from tests.rows import DAY, day, write_tables, make_page, make_raw_entry, raw_notice

PAGES = [
    make_page(1, raw_notice("held", make_raw_entry("a@x.example")), None),
    make_page(2, body="<html>"),
    make_page(9, body='{"error": 1}', ptype="p"),
    make_page(
        3,
        raw_notice("sent", make_raw_entry("b@x.example")),
        posted_day=day(-1),
        http_status=500,
    ),
    make_page(4, posted_day=day(-1), ptype="a"),
    make_page(5, body=None, posted_day=day(-1), ptype="g"),
    make_page(6, body=None, posted_day=day(-2), ptype="g"),
]


@pytest.fixture
def landed(spark, tmp_path):
    return write_tables(tmp_path / "in", feed_pages=PAGES)


def test_gate_reports_first_bad_page_by_rank_and_ignores_unselected_types(
    spark, landed
):
    assert_same_rows(
        jobs.gate_daily_loads(spark, landed),
        [
            (DAY, False, 2, 9, "p", "no_data", 2),
            (day(-1), True, 0, None, None, None, 0),
        ],
    )


def test_strict_daily_sync_writes_nothing_for_invalid_day(spark, tmp_path, landed):
    output_dir = tmp_path / "out"
    with pytest.raises(BadPageError, match="page 9 of 2020-12-21"):
        jobs.daily_sync(
            spark,
            landed,
            str(output_dir),
            day(1),
            str(output_dir / "bodies"),
            strict=True,
        )
    assert not output_dir.exists()
    assert (
        jobs.daily_sync(spark, landed, str(output_dir), DAY, strict=True).count() == 1
    )


def test_strict_backfill_loads_valid_days_before_failing(spark, tmp_path, landed):
    with pytest.raises(BadPageError, match="page 9 of 2020-12-21"):
        jobs.backfill_sync(spark, landed, str(tmp_path), strict=True)
    opportunities_df = Crm.at(spark, str(tmp_path)).opportunities.read()
    assert_same_rows(opportunities_df.select("solicitation_number"), [("sent",)])


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        ("export_page_contacts", "page_contact_payloads"),
        ("export_page_opportunities", "page_opportunity_payloads"),
    ],
)
def test_strict_export_skips_invalid_day(spark, tmp_path, landed, job, folder):
    with pytest.raises(BadPageError, match="page 9 of 2020-12-21"):
        getattr(jobs, job)(spark, landed, str(tmp_path), strict=True)
    assert [
        len(read_sent_batches(tmp_path / folder, posted_day))
        for posted_day in (day(-1), DAY)
    ] == [1, 0]
