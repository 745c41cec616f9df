"""Test that streaming results are independent of micro-batch boundaries and batch replays."""

import random
from contextlib import ExitStack

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from feedsync import jobs
from feedsync.sinks.daily import DayPartitionedTable
from feedsync.sources.tables import read_table
from feedsync.streaming.sync import find_affected_records
from tests.awkward import generate_edge_case_tables
from tests.compare import (
    STATEMENTS,
    assert_matches_statement,
    assert_same_rows,
    to_multiset,
    explain_plan,
    override_settings,
)
from tests.rows import (
    make_entry,
    make_dataframe,
    write_tables,
    make_notice,
    make_page,
    make_raw_entry,
    raw_notice,
)

STREAMED_TABLES = ["notices", "feed_pages", "contact_uploads", "opportunity_uploads"]
NUM_BATCHES = 3


@pytest.fixture
def run_in_arrivals(spark, tmp_path, monkeypatch):
    """Return a runner that writes shuffled input in three batches, yielding the job's result after each.

    The second batch fails once between its writes and its commit, so it is replayed on restart.
    """
    tables = generate_edge_case_tables(seed=2)
    for name in STREAMED_TABLES:
        random.Random(0).shuffle(tables[name])
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("stopped before the commit")

        return original_foreach_batch(writer, process_then_fail)

    def run(job):
        static_tables = {
            name: rows for name, rows in tables.items() if name not in STREAMED_TABLES
        }
        data_dir = write_tables(tmp_path / "in", **static_tables)
        output_dir = str(tmp_path / "out")
        for batch_index in range(NUM_BATCHES):
            write_tables(
                data_dir,
                **{
                    name: tables[name][batch_index::NUM_BATCHES]
                    for name in STREAMED_TABLES
                },
            )
            if batch_index == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(
                        DataStreamWriter, "foreachBatch", failing_foreach_batch
                    )
                    with pytest.raises(
                        StreamingQueryException, match="before the commit"
                    ):
                        job(spark, data_dir, output_dir)
            yield job(spark, data_dir, output_dir), data_dir

    return run


@pytest.mark.parametrize(
    "job", [name for name in STATEMENTS if name.startswith("stream_")]
)
def test_stream_matches_reference_after_each_batch(run_in_arrivals, job):
    for result_df, data_dir in run_in_arrivals(getattr(jobs, job)):
        assert_matches_statement(result_df, job, data_dir)


def assert_notices_processed_once(spark, result_df, data_dir):
    with_link_df = read_table(spark, data_dir, "notices").filter("ui_link is not null")
    key_columns = result_df.columns[:3]
    assert_same_rows(
        result_df.select(key_columns), with_link_df.select(key_columns).distinct()
    )
    assert to_multiset(result_df) <= to_multiset(with_link_df.select(result_df.columns))


def test_stream_deduplicates_notices(spark, data_dir):
    assert_notices_processed_once(
        spark, jobs.stream_unique_notices(spark, data_dir), data_dir
    )


def test_emitted_notices_are_never_replaced_or_duplicated(
    spark, tmp_path, run_in_arrivals
):
    emitted_rows = to_multiset([])
    for result_df, data_dir in run_in_arrivals(jobs.stream_unique_notices):
        assert_notices_processed_once(spark, result_df, data_dir)
        assert emitted_rows < to_multiset(result_df)
        emitted_rows = to_multiset(result_df)
    without_link_df = read_table(spark, data_dir, "notices").filter("ui_link is null")
    quarantined_df = spark.read.parquet(
        str(tmp_path / "out" / "unique_notices" / "without_link")
    )
    assert_same_rows(quarantined_df.select(without_link_df.columns), without_link_df)


def test_pages_are_ingested_exactly_once(spark, tmp_path, run_in_arrivals):
    *_, (_, data_dir) = run_in_arrivals(jobs.stream_ingest_pages)
    jobs.ingest_feed_pages(spark, data_dir, str(tmp_path / "batch"))
    for stream_table, batch_table in [
        ("notices", "page_notices"),
        ("bad_pages", "bad_pages"),
    ]:
        assert_same_rows(
            spark.read.parquet(
                str(tmp_path / "out" / "page_stream" / stream_table)
            ).drop("batch_id"),
            DayPartitionedTable(spark, str(tmp_path / "batch" / batch_table)).read(),
        )


def test_late_page_rewrites_only_affected_contacts(spark, tmp_path):
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    notices = [
        raw_notice(f"S-{i}", make_raw_entry(f"{i}@x.example"), department="old")
        for i in range(9)
    ]
    jobs.stream_sync_contacts(
        spark,
        write_tables(data_dir, feed_pages=[make_page(2, *notices)]),
        str(output_dir),
    )
    # The late notice has no contacts, but it sorts first for its solicitation number, so it sets the
    # department of that solicitation's contacts.
    late_page = make_page(1, raw_notice("S-3", department="new"))
    jobs.stream_sync_contacts(
        spark, write_tables(data_dir, feed_pages=[late_page]), str(output_dir)
    )
    written_df = spark.read.parquet(str(max(output_dir.glob("crm_contacts/version=*"))))
    assert_same_rows(
        written_df.select("email_address", "department"), [("3@x.example", "new")]
    )


def test_batch_aggregates_only_affected_historical_notices(spark):
    unrelated_notices = [
        make_notice(i, f"S-{i}", make_entry(f"{i}@x.example")) for i in range(10, 200)
    ]
    related_notices = [
        make_notice(1, "other", make_entry("A@x.example", "By Email")),
        make_notice(2, "new", make_entry("b@x.example", "By Number")),
    ]
    history_df = make_dataframe(spark, "notices", unrelated_notices + related_notices)
    batch_df = make_dataframe(
        spark,
        "notices",
        [make_notice(500, "new", make_entry("a@x.example", "Arrived"))],
    )
    with ExitStack() as caches, override_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        affected_df, contacts_df = find_affected_records(batch_df, history_df, caches)
        assert "LeftSemi" in explain_plan(contacts_df).rpartition("partial_min_by")[2]
        assert_same_rows(affected_df.select("landing_id"), [(2,), (500,)])
        assert_same_rows(
            contacts_df.select("last_name"), [("Email",), ("Number",), ("Arrived",)]
        )


def test_stream_uses_rocksdb_state_store_without_changing_session_config(
    spark, tmp_path
):
    jobs.stream_agency_activity(
        spark, write_tables(tmp_path, notices=[make_notice(1, "S-1")]), str(tmp_path)
    )
    assert "RocksDB" in (tmp_path / "agency_activity/_checkpoint/offsets/0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
