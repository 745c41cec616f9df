"""Row numbering, lag and as-of fill for groups that may be too large for one task.

A standard window sorts an entire group in one task. These operators split the sort order into
blocks of about one shuffle partition, process each block, then combine the results per group.
"""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    row_number,
    when,
)

from feedsync.operators.fan_in import task_group
from feedsync.operators.joins import lookup_join, get_shuffle_partitions

_MAX_RANGES = 20_000


def _with_id_range(df: DataFrame, id_col: str) -> DataFrame:
    """Add ``_range``, the id's quantile bucket, which splits rows evenly for any id distribution.

    The boundaries are computed up front, so retried tasks see the same ranges.
    """
    n_ranges = min(max(get_shuffle_partitions(df), 2), _MAX_RANGES)
    bounds = df.approxQuantile(
        id_col, [i / n_ranges for i in range(1, n_ranges)], 0.25 / n_ranges
    )
    splits = [float("-inf"), *sorted(set(bounds) or {0.0}), float("inf")]
    return Bucketizer(splits=splits, inputCol=id_col, outputCol="_range").transform(df)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    id_col: str,
    output_col: str,
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1.

    ``id_col`` must be a nearly unique numeric column in ``order_by``. The columns before it must
    have low cardinality within each group. None of these columns may be null.
    """
    id_index = order_by.index(id_col)
    block_order = [*order_by[:id_index], "_range"]
    block_keys = [*keys, *block_order]
    bucketed_df = _with_id_range(df, id_col)

    window = Window.partitionBy(*keys).orderBy(*block_order)
    sizes = bucketed_df.groupBy(*block_keys).agg(count("*").alias("_size"))
    offsets = sizes.select(
        *block_keys, (F.sum("_size").over(window) - col("_size")).alias("_offset")
    )

    row_in_block = row_number().over(
        Window.partitionBy(*block_keys).orderBy(*order_by[id_index:])
    )
    numbered_df = bucketed_df.withColumn(output_col, row_in_block).join(
        offsets, block_keys
    )
    return numbered_df.select(
        *df.columns, (col("_offset") + col(output_col)).alias(output_col)
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], id_col: str, n: int, rank_col: str
) -> DataFrame:
    """Return the ``n`` rows with the lowest unique ids in each group, ranked from 1.

    Up to its window group limit threshold, Spark keeps only ``n`` rows per group in each task
    before the shuffle, and each task group is limited again before the final ranking. Above the
    threshold Spark skips this optimization, so rows are numbered in blocks instead.
    """

    def rank_within(*partition_cols: str) -> Column:
        return row_number().over(Window.partitionBy(*partition_cols).orderBy(id_col))

    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        partial_df = df.withColumn("_tasks", task_group()).withColumn(
            rank_col, rank_within(*keys, "_tasks")
        )
        ranked_df = (
            partial_df.filter(col(rank_col) <= n)
            .drop("_tasks")
            .withColumn(rank_col, rank_within(*keys))
        )
    else:
        ranked_df = with_row_number(df, keys, [id_col], id_col, rank_col)
    return ranked_df.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    day_col: str,
    id_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value_col`` within each group, ordered by day and unique id.

    The first row of each block carries the block's last value into a second window, whose partition
    for a group has just one row per day and id range. All other rows get single-row partitions.
    """
    block_window = Window.partitionBy(*keys, day_col, "_range").orderBy(id_col)
    full_frame = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_block_start = row_number().over(block_window) == 1
    lagged_df = _with_id_range(df, id_col).withColumns(
        {
            "_inside": lag(value_col).over(block_window),
            "_closing": when(is_block_start, last(value_col).over(full_frame)),
            "_alone": when(~is_block_start, col(id_col)),
        }
    )
    cross_block_window = Window.partitionBy(*keys, "_alone").orderBy(day_col, "_range")
    previous_value = coalesce("_inside", lag("_closing").over(cross_block_window))
    return lagged_df.select(*df.columns, previous_value.alias(output_col))


def fill_as_of(
    df: DataFrame,
    keys: Sequence[str],
    day_col: str,
    value_col: str,
    look_ahead: bool = False,
    any_day: bool = False,
) -> DataFrame:
    """Return only rows with a null ``value_col``, filled from the group's nearest day with a value.

    Uses the maximum value of the same or an earlier day or, with ``look_ahead``, the minimum of
    the same or a later day. With ``any_day``, all such days are considered, not just the nearest.
    The value stays null if there is no such day or a group key is null. Each day is aggregated to
    one row before the window, so window partitions are bounded by the number of days.
    """
    agg_fn, sort_order = (F.min, desc) if look_ahead else (F.max, asc)
    is_missing = col(value_col).isNull()
    daily_df = df.groupBy(*keys, day_col).agg(
        agg_fn(value_col).alias(value_col), bool_or(is_missing).alias("_wanted")
    )
    window = Window.partitionBy(*keys).orderBy(sort_order(day_col))
    fill_value = agg_fn(value_col) if any_day else last(value_col, ignorenulls=True)
    filled_df = daily_df.withColumn(value_col, fill_value.over(window))
    lookup_df = filled_df.filter("_wanted").drop("_wanted")
    return lookup_join(
        df.filter(is_missing).drop(value_col), lookup_df, [*keys, day_col]
    )
