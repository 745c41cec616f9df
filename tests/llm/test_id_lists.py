"""Test ID filtering against Python sets, with and without the Bloom filter."""

import pytest
from pyspark.sql.functions import col

from feedsync.llm.id_lists import IdFilter
from tests.compare import assert_same_rows, override_settings


@pytest.fixture
def long_lists(spark, monkeypatch):
    monkeypatch.setattr("feedsync.llm.frames.MAX_BROADCAST_ROWS", 2)
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize(
    ("ids", "words"),
    [
        ([], 1),
        ([3, None], 1),
        ([*range(-9, 900, 3), 3, None], 1),
        ([*range(-9, 90, 3), None], 50),
    ],
    ids=["empty", "short", "overfull filter", "roomy filter"],
)
def test_splits_rows_by_id_membership(spark, long_lists, monkeypatch, ids, words):
    monkeypatch.setattr("feedsync.llm.id_lists.FILTER_WORDS", words)
    rows = [(key, f"row {key}") for key in [*range(-20, 120), 3, 4, None, None]]
    df = spark.createDataFrame(rows, "key int, id string")
    id_filter = IdFilter(spark.createDataFrame([(n,) for n in ids], "id long"))
    listed_ids = set(ids) - {None}
    assert_same_rows(
        id_filter.listed(df, "key"), [row for row in rows if row[0] in listed_ids]
    )
    assert_same_rows(
        id_filter.unlisted(df, "key"), [row for row in rows if row[0] not in listed_ids]
    )


def test_bloom_filter_is_applied_before_shuffle(spark, long_lists, capsys):
    df = spark.range(100).withColumn("text", col("id").cast("string"))
    IdFilter(spark.range(10)).listed(df, "id").explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange hashpartitioning(id") < plan.index("BroadcastHashJoin")


def test_false_positive_rate_is_low_with_ten_ids_per_word(
    spark, long_lists, monkeypatch
):
    monkeypatch.setattr("feedsync.llm.id_lists.FILTER_WORDS", 1000)
    id_filter = IdFilter(spark.range(10_000))
    unlisted_df = spark.range(10_000, 110_000)
    assert id_filter.likely(unlisted_df, "id").count() < 100_000 / 14
