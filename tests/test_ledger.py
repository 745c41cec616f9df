"""Tests for the reads that maintain the backfill ledger. All test data is synthetic."""

import re

from pyspark.sql.functions import col, raise_error

from feedsync import jobs
from feedsync.plans.load.backfill import BackfillLedger, compute_day_fingerprints
from feedsync.sinks.versioned import VersionedTable
from feedsync.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.rows import DAY, day, write_tables, make_page, make_raw_entry, raw_notice

RAW_NOTICE = raw_notice("S-1", make_raw_entry("a@x.example"))


def test_pending_days_does_not_read_bodies_for_new_days(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, feed_pages=[make_page(1, posted_day=day(1)), make_page(2)]
    )
    pages_df = read_table(spark, data_dir, "feed_pages")
    unreadable_df = pages_df.withColumn("body", raise_error(col("body")).cast("string"))
    assert BackfillLedger(spark, str(tmp_path / "ledger")).pending_days(
        unreadable_df
    ) == [DAY, day(1)]


def test_ledger_pushes_down_filters_and_caches_opportunity_counts(
    spark, tmp_path, written_plans
):
    jobs.backfill_sync(
        spark, write_tables(tmp_path, feed_pages=[make_page(1, RAW_NOTICE)])
    )
    *_, inserted_keys_plan, counts_plan = written_plans
    assert inserted_keys_plan.count("EqualTo(inserted_by,backfill)") == 2
    for plan in (inserted_keys_plan, counts_plan):
        assert re.search(r"InMemoryRelation \[[^\]]*opportunities_sent", plan)


def test_ledger_is_idempotent_for_duplicate_empty_and_null_body_pages(spark, tmp_path):
    null_key_notices = raw_notice(None, make_raw_entry("b@x.example")), raw_notice(
        "S-2", make_raw_entry(None)
    )
    pages = [
        *[make_page(1, RAW_NOTICE, *null_key_notices)] * 2,
        make_page(2, posted_day=day(1)),
        make_page(3, posted_day=day(2), ptype=None, body=None),
    ]
    data_dir = write_tables(tmp_path / "in", feed_pages=pages)
    output_dir = tmp_path / "out"
    for _ in range(2):
        assert_same_rows(
            jobs.backfill_sync(spark, data_dir, str(output_dir)),
            [(DAY, 2, 0, 4, *[1] * 5), (day(1), 1, *[0] * 7), (day(2), 0, 1, *[0] * 6)],
        )
    assert len(list(output_dir.glob("ledger/version=*"))) == 1
    ledger_df = (
        VersionedTable(spark, str(output_dir / "ledger"))
        .read()
        .select("posted_day", "fingerprint")
    )
    assert_same_rows(
        ledger_df,
        compute_day_fingerprints(read_table(spark, data_dir, "feed_pages")).items(),
    )
