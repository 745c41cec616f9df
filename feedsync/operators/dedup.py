"""Deduplicate to one complete row per key.

These operators use aggregations instead of windows to get map-side partial aggregation, so even a
key that accounts for a third of the table shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, max_by, min_by, struct, xxhash64

SortOrder = Sequence[str | Column]


def descending(int_col: Column | str) -> Column:
    """Reverse an integer column's sort order. Unlike negation, this cannot overflow."""
    return bitwise_not(int_col)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, *aggs: Column
) -> DataFrame:
    """Return the first row per key, plus any extra aggregates in ``aggs``. Nulls sort first."""
    return _deduplicate(min_by, df, keys, order_by, aggs)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, *aggs: Column
) -> DataFrame:
    """Return the last row per key, plus any extra aggregates in ``aggs``. Nulls sort first."""
    return _deduplicate(max_by, df, keys, order_by, aggs)


def _deduplicate(
    select_row: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    aggs: Sequence[Column],
) -> DataFrame:
    row = struct(*[name for name in df.columns if name not in keys])
    # This aggregate is sort-based. A leading hash resolves most comparisons without reading a row.
    grouped = df.groupBy(xxhash64(*keys).alias("_hash"), *keys)
    deduped_df = grouped.agg(select_row(row, struct(*order_by)).alias("_row"), *aggs)
    return deduped_df.select(*keys, "_row.*", *deduped_df.columns[len(keys) + 2 :])
