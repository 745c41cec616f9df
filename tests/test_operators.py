"""Tests for the generic operators: parity with pure Python references and handling of skew."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    greatest,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from feedsync.errors import MissingFieldsError
from feedsync.operators.components import connected_components
from feedsync.operators.dedup import descending, keep_first, keep_last
from feedsync.operators.joins import lookup_join, salted_join
from feedsync.operators.ordering import (
    fill_as_of,
    top_n_per_group,
    with_row_number,
    with_lag,
)
from feedsync.operators.reshape import (
    conform_schema,
    flatten_structs,
    require_columns,
    stringify,
)
from tests.compare import assert_same_rows, get_final_plan, override_settings


def test_flatten_structs_recurses_into_structs_but_not_arrays(spark):
    schema = "`a.b` struct<c int, d struct<e int>>, f array<struct<g int>>"
    nested_df = spark.createDataFrame([((1, (2,)), [(3,)]), (None, None)], schema)
    flat_df = flatten_structs(nested_df)
    assert flat_df.columns == ["a.b.c", "a.b.d.e", "f"]
    assert_same_rows(flat_df, [(1, 2, [(3,)]), (None, None, None)])


def test_conform_schema_matches_columns_by_name(spark):
    df = spark.createDataFrame(
        [(7, "dropped", "x")], "`a.b` int, extra string, c string"
    )
    conformed_df = conform_schema(
        df, StructType.fromDDL("c string, new date, `a.b` string")
    )
    assert conformed_df.dtypes == [("c", "string"), ("new", "date"), ("a.b", "string")]
    assert_same_rows(conformed_df, [("x", None, "7")])


def test_stringify_preserves_nulls_unless_replacement_is_given(spark):
    df = spark.createDataFrame([(1, None)], "a int, b int")
    assert_same_rows(stringify(df, ["a", "b"]), [("1", None)])
    assert_same_rows(stringify(df, ["a", "b"], "nan"), [("1", "nan")])


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(MissingFieldsError, match="a, b"):
        require_columns(spark.range(1), ["a", "id", "b"], "the table")


def test_deduplication_keeps_entire_row_including_nulls(spark):
    min_long = -(2**63)
    df = spark.createDataFrame(
        [("k", 2, "late"), ("k", min_long, None), (None, 5, "x")],
        "key string, id long, value string",
    ).repartition(3)
    expected = [("k", min_long, None), (None, 5, "x")]
    assert_same_rows(keep_first(df, ["key"], ["id"]), expected)
    assert_same_rows(keep_last(df, ["key"], [descending("id")]), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_splits_skewed_partition_with_aggregated_lookup(spark, how):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(60_000, numPartitions=8).select(
        skewed_key, xxhash64("id").alias("value")
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with override_settings(spark, skew_join_conf):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"], how)
        assert "skew=true" in get_final_plan(joined_df)


def test_salted_join_distributes_many_to_many_hot_key_and_keeps_all_pairs(spark):
    df = spark.range(3000).select(greatest("id", lit(1499)).alias("key"), "id")
    joined_df = salted_join(df, df.toDF("key", "other"), ["key"], "id")
    by_partition = joined_df.withColumn("task", spark_partition_id()).groupBy("task")
    partition_sizes = [
        size for _, size in by_partition.agg(count_distinct("id", "other")).collect()
    ]
    assert sum(partition_sizes) == joined_df.count() == 1500**2 + 1500
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.fixture(scope="module")
def ordered_rows():
    """Return sorted (group, day, id) rows, skewed to one group, with widely spaced ID ranges."""
    rng = random.Random(3)
    ids = [block * 10**15 + i for block in (-4, 0, 9) for i in range(700)]
    return sorted((rng.choice("aaaabc"), rng.randrange(3), i) for i in ids)


def group_rows(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups.values()


def test_with_row_number_matches_sequential_numbering_across_blocks(
    spark, ordered_rows
):
    df = spark.createDataFrame(ordered_rows, "g string, day int, id long").repartition(
        5
    )
    assert_same_rows(
        with_row_number(df, ["g"], ["day", "id"], "id", "n"),
        [
            (*row, n)
            for group in group_rows(ordered_rows)
            for n, row in enumerate(group, 1)
        ],
    )


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group_below_and_above_window_limit(spark, ordered_rows, limit):
    df = spark.createDataFrame(ordered_rows, "g string, day int, id long")
    sorted_groups = group_rows(sorted(ordered_rows, key=lambda row: row[2]))
    assert_same_rows(
        top_n_per_group(df, ["g"], "id", limit, "n"),
        [
            (*row, n)
            for group in sorted_groups
            for n, row in enumerate(group[:limit], 1)
        ],
    )


def test_with_lag_returns_previous_value_across_blocks(spark, ordered_rows):
    rows_with_values = [
        (*row, None if row[2] % 4 == 0 else row[2]) for row in ordered_rows
    ]
    df = spark.createDataFrame(
        rows_with_values, "g string, day int, id long, value long"
    ).repartition(5)
    assert_same_rows(
        with_lag(df, ["g"], "day", "id", "value", "previous"),
        [
            (*row, group[i - 1][3] if i else None)
            for group in group_rows(rows_with_values)
            for i, row in enumerate(group)
        ],
    )


@pytest.mark.parametrize(
    ("look_ahead", "filled"), [(False, [None, 7, 7, 1]), (True, [5, 5, 1, None])]
)
def test_fill_as_of_fills_nulls_from_nearest_day(spark, look_ahead, filled):
    known_rows = [("a", 2, 5), ("a", 2, 7), ("a", 4, 1), ("b", 3, 9), (None, 2, 9)]
    gaps = [("a", 1), ("a", 2), ("a", 3), ("a", 5), (None, 2)]
    df = spark.createDataFrame(
        known_rows + [(*gap, None) for gap in gaps], "g string, day int, v int"
    )
    assert_same_rows(
        fill_as_of(df, ["g"], "day", "v", look_ahead),
        [(*gap, value) for gap, value in zip(gaps, [*filled, None])],
    )


def reference_connected_components(edges):
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def test_connected_components_matches_reference_on_partitioned_random_graph(
    spark, many_small_tasks
):
    rng = random.Random(5)
    edges = [(f"n{rng.randrange(900)}", f"n{rng.randrange(900)}") for _ in range(500)]
    edges += [("hub", f"leaf{i}") for i in range(300)] + [("loop", "loop")] + edges[:20]
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    ):
        components_df = connected_components(
            spark.createDataFrame(edges, "a string, b string")
        )
        assert_same_rows(components_df, reference_connected_components(edges))


def test_long_chain_of_ascending_ids_forms_one_component(spark, many_small_tasks):
    edges_df = spark.range(20_000).select(
        col("id").alias("a"), (col("id") + 1).alias("b")
    )
    component_rows = connected_components(edges_df).drop("node").collect()
    assert Counter(map(tuple, component_rows)) == {(0, 20_001): 20_001}
