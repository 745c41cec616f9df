"""Tests for tables and request payloads written to disk, including after failures and reruns."""

import json
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from feedsync import jobs
from feedsync.errors import MissingFieldsError
from feedsync.plans.load.export import export_contacts, export_opportunities
from feedsync.schemas import CONTACT_FIELDS, OPPORTUNITY_FIELDS
from feedsync.session import materialize, get_shared_folder
from feedsync.sinks.appended import AppendOnlyTable
from feedsync.sinks.daily import DayPartitionedTable
from feedsync.sinks.keyed import KeyedTable
from feedsync.sinks.versioned import VersionedTable
from feedsync.sources.tables import read_table
from tests.compare import assert_same_rows, read_sent_batches, override_settings
from tests.rows import DAY, day, make_dataframe, make_upload


def create_failing_df(spark):
    """Return a DataFrame whose last task fails, possibly after other tasks have written output."""
    return spark.range(8, numPartitions=8).filter("id < 7 or raise_error('disk full')")


def create_dated_df(spark, *rows):
    return spark.createDataFrame(list(rows), "value string, posted_day date")


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    shared_dir = get_shared_folder(spark).removeprefix("file:")
    assert files and all(f"{shared_dir}/intermediate/" in file for file in files)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.write(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.write(create_failing_df(spark))
    assert_same_rows(table.read(), [(0,), (1,)])
    table.write(table.read().filter("id = 1"))
    assert_same_rows(table.read(), [(1,)])


def test_replace_overwrites_or_clears_only_target_partitions(spark, tmp_path):
    table = DayPartitionedTable(spark, str(tmp_path))
    initial_df = create_dated_df(spark, ("a", day(0)), ("b", day(1)), ("c", day(2)))
    table.replace(initial_df, days=initial_df)
    initial_files = set(tmp_path.rglob("part-*"))

    with pytest.raises(Exception, match="disk full"):
        table.replace(
            create_failing_df(spark).withColumn("posted_day", lit(DAY)), days=initial_df
        )
    assert_same_rows(table.read(), initial_df)

    table.replace(create_dated_df(spark, ("new", day(1))), [day(1), day(2)])
    assert_same_rows(table.read(), [("a", day(0)), ("new", day(1))])
    assert_same_rows(table.read(initial_df.schema, [day(1), day(9)]), [("new", day(1))])
    table.replace(create_dated_df(spark, ("back", day(2))), [day(2)])
    assert table.read().count() == 3
    assert initial_files < set(tmp_path.rglob("part-*"))


def test_append_completes_partially_written_batch_idempotently(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path))
    batch_df = create_dated_df(
        spark, ("a", DAY), ("a", DAY), (None, DAY), ("b", day(1))
    )
    table.append(create_dated_df(spark, ("a", DAY)), 0)
    table.append(create_dated_df(spark, ("a", DAY), (None, DAY)), 1)
    # Simulate an interrupted write: a task's output file is complete but was never committed.
    uncommitted_path = (
        f"{tmp_path}/_temporary/0/task_0_0000_m_000000/posted_day={day(1)}/batch_id=1"
    )
    create_dated_df(spark, ("b", day(1))).drop("posted_day").write.parquet(
        uncommitted_path
    )
    for _ in range(2):
        table.append(batch_df, 1)
        assert_same_rows(table.read(batch_df.schema), [("a", DAY), *batch_df.collect()])
    assert_same_rows(table.earlier_rows(batch_df, 1), [("a", DAY)])


def test_keyed_table_returns_latest_row_per_key_across_compactions(spark, tmp_path):
    expected = {"a": -1, "untouched": -1}
    initial_df = spark.createDataFrame(list(expected.items()), "key string, batch int")
    versioned_table = VersionedTable(spark, str(tmp_path))
    table = KeyedTable(
        versioned_table, ["key"], initial_df.schema, lambda: initial_df, max_changes=2
    )
    unseeded_table = KeyedTable(versioned_table, ["key"], initial_df.schema)
    for batch_id, keys in enumerate(
        [["a", None], ["a"], [], [None, "b"], ["c"], ["a"]]
    ):
        expected.update(dict.fromkeys(keys, batch_id))
        table.upsert(
            spark.createDataFrame(
                [(k, batch_id) for k in keys], "key string, batch int"
            )
        )
        assert_same_rows(table.read(), expected.items())
        assert_same_rows(unseeded_table.read(), expected.items())
    assert len(list(tmp_path.glob("version=????????"))) == 2


@pytest.mark.parametrize(
    ("job", "queue", "fields", "condition"),
    [
        (
            "export_contact_payloads",
            "contact_uploads",
            CONTACT_FIELDS,
            "email_address is not null",
        ),
        (
            "export_opportunity_payloads",
            "opportunity_uploads",
            OPPORTUNITY_FIELDS,
            "true",
        ),
    ],
)
def test_exported_records_round_trip(spark, data_dir, job, queue, fields, condition):
    records = getattr(jobs, job)(spark, data_dir, batch_size=7).collect()
    uploads_df = read_table(spark, data_dir, queue).filter(condition).distinct()
    expected_df = uploads_df.select("posted_day", lit(len(fields)), *fields)
    assert_same_rows([record[1:] for record in records], expected_df)
    batch_sizes = Counter(record.batch for record in records)
    assert all(size <= 7 for size in batch_sizes.values())
    assert len({(record.batch, record.posted_day) for record in records}) == len(
        batch_sizes
    )


def test_contact_payloads_use_crm_field_names_and_explicit_nulls(spark, tmp_path):
    uploads = [
        make_upload(1, email_address="a@x.example", zip_or_postal_code="02110"),
        make_upload(2),
    ]
    assert (
        export_contacts(
            make_dataframe(spark, "contact_uploads", uploads * 2), str(tmp_path)
        )
        == 1
    )
    null_fields = (
        "BusinessPhone Title FirstName LastName City StateorProvince department subTier"
    )
    record = {"EmailAddress": "a@x.example", "ZiporPostalCode": "02110"}
    assert read_sent_batches(tmp_path, DAY) == [
        [{**dict.fromkeys(null_fields.split()), **record}]
    ]


def test_large_daily_export_is_split_across_files_in_queue_order(
    spark, tmp_path, many_small_tasks
):
    uploads = [
        make_upload(i, solicitation_number="S-1", title=str(i))
        for i in range(500, 0, -1)
    ]
    uploads_df = make_dataframe(spark, "opportunity_uploads", uploads)
    assert export_opportunities(uploads_df, str(tmp_path), batch_size=20) == 500
    records = [record for batch in read_sent_batches(tmp_path, DAY) for record in batch]
    assert [int(record["title"]) for record in records] == list(range(1, 501))
    assert {"officeAddressZipcode", "type", "secondary_firstName"} < set(records[0])
    assert len(list(tmp_path.rglob("part-*"))) > 1


def test_export_batch_size_can_exceed_arrow_batch_size(spark, tmp_path):
    uploads_df = make_dataframe(
        spark, "opportunity_uploads", [make_upload(i, title=str(i)) for i in range(25)]
    )
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    ):
        export_opportunities(uploads_df, str(tmp_path), batch_size=10)
    assert [len(batch) for batch in read_sent_batches(tmp_path, DAY)] == [10, 10, 5]


def test_export_rerun_overwrites_only_affected_partitions(spark, tmp_path):
    def export(*uploads):
        export_contacts(
            make_dataframe(spark, "contact_uploads", list(uploads)), str(tmp_path)
        )

    export(*[make_upload(i, day(i), email_address="old@x.example") for i in range(3)])
    export(
        make_upload(1, day(1), email_address="new@x.example"), make_upload(2, day(2))
    )
    daily_payloads = [json.dumps(read_sent_batches(tmp_path, day(i))) for i in range(3)]
    assert [(text.count("old@"), text.count("new@")) for text in daily_payloads] == [
        (1, 0),
        (0, 1),
        (0, 0),
    ]


def test_export_with_missing_column_raises_and_writes_nothing(spark, tmp_path):
    with pytest.raises(MissingFieldsError, match="city"):
        export_contacts(
            make_dataframe(spark, "contact_uploads", [make_upload(1)]).drop("city"),
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())
