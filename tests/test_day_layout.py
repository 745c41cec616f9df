"""Tests for deduplicating and partitioning by day in one shuffle. All notices are synthetic."""

import pytest
from pyspark.sql import functions as F

from feedsync import jobs
from feedsync.operators.day_layout import DayPartitioner
from feedsync.operators.dedup import keep_first
from tests.compare import assert_same_rows, override_settings
from tests.rows import DAY, day, make_dataframe, write_tables, make_notice

KEYS = ["link", "posted_day"]
# Fits 1,000 rows with two numeric columns and a date column.
SMALL_PARTITION_CONFIG = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000"}


def test_new_notices_are_shuffled_once_into_few_files(spark, tmp_path, written_plans):
    notices = [
        make_notice(i, "S-1", posted_day=day(i % 10), ui_link=str(i % 500))
        for i in range(600)
    ]
    unique_df = jobs.stream_unique_notices(
        spark, write_tables(tmp_path, notices=notices)
    )
    (plan,) = [plan for plan in written_plans if "min_by" in plan]
    assert plan.count("Exchange") == 1
    assert unique_df.count() == 500
    assert len(unique_df.inputFiles()) <= 2 * 10


@pytest.mark.parametrize(
    ("link", "offset"),
    [
        pytest.param("id", "if(id % 3 = 0, 0, id % 7)", id="hot day"),
        pytest.param("if(id % 3 = 0, 0, id)", "0", id="hot key"),
        pytest.param("id % 40", "0", id="mostly copies"),
        pytest.param(
            "if(id % 3 = 0, null, id)", "if(id < 50, null, 0)", id="null keys"
        ),
    ],
)
def test_partition_size_is_bounded_under_day_or_key_skew(spark, link, offset):
    df = spark.range(30_000).selectExpr(
        "id", f"{link} AS link", f"date_add('{DAY}', int({offset})) AS posted_day"
    )
    with override_settings(spark, SMALL_PARTITION_CONFIG):
        partitioner = DayPartitioner(df, KEYS)
    reduced_df = partitioner.thinned(df, ["id"])
    assert (
        reduced_df.groupBy(partitioner._task()).count().agg(F.max("count")).first()[0]
        < 1300
    )
    assert_same_rows(
        partitioner.firsts(reduced_df, ["id"]), keep_first(df, KEYS, ["id"])
    )


@pytest.mark.parametrize("posted_day", [DAY, None])
def test_deduplication_preserves_first_row_with_null_or_empty_fields(
    spark, tmp_path, posted_day
):
    def make_row(landing_id, link, **fields):
        return {
            **make_notice(landing_id, None, ui_link=link, **fields),
            "posted_day": posted_day,
        }

    first_rows = [
        make_row(2, "a", fetched_at=None),
        make_row(3, "a", ptype=None),
        make_row(5, "", title="first"),
    ]
    duplicates = [
        make_row(1, "a"),
        make_row(4, "a", ptype=None),
        make_row(6, "", title="second"),
        *first_rows,
    ]
    null_link_rows = [make_row(7, None)] * 2
    data_dir = write_tables(
        tmp_path, notices=[*duplicates, *first_rows, *null_link_rows]
    )
    jobs.stream_unique_notices(spark, data_dir, data_dir)
    for table, rows in [("notices", first_rows), ("without_link", null_link_rows)]:
        expected_df = make_dataframe(spark, "notices", rows)
        actual_df = spark.read.schema(expected_df.schema).parquet(
            f"{data_dir}/unique_notices/{table}"
        )
        assert_same_rows(actual_df.select(expected_df.columns), expected_df)


def test_batch_with_only_null_links_returns_no_notices(spark, tmp_path):
    assert jobs.stream_unique_notices(
        spark, write_tables(tmp_path, notices=[make_notice(1, "S-1")])
    ).isEmpty()
