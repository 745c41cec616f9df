"""Shared DataFrame helpers and column expressions. None of them run Python on executors."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    get,
    lit,
    size,
    split,
    transform,
)

# Row limit for broadcasting a table of a few numeric columns (tens of megabytes).
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if its row count is within the limit.

    Broadcasting avoids shuffling the text side of the join; otherwise Spark shuffles both sides.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark would otherwise recompute it per array element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def long_array(numbers: list[int]) -> Column:
    """Build a literal array from a single string, since ``lit`` makes one JVM call per element."""
    return split(lit(",".join(map(str, numbers)) or None), ",").cast("array<long>")


def binary_search_steps(array: Column) -> Column:
    """Return the powers of two up to the array's size, in descending order."""
    powers = long_array([2**bit for bit in range(30, -1, -1)]).cast("array<int>")
    return F.filter(powers, lambda step: step <= size(array))


def search_sorted(sorted_array: Column, target: Column, steps: Column) -> Column:
    """Count the elements less than ``target`` in a sorted array, using ``binary_search_steps``."""

    def advance(index: Column, step: Column) -> Column:
        return call_function(
            "if", get(sorted_array, index + step) < target, index + step, index
        )

    return aggregate(steps, lit(-1), advance) + 1


def compute_range_bounds(df: DataFrame, id_col: str, n_ranges: int) -> list[int]:
    """Return the upper bounds of roughly ``n_ranges`` ID ranges with similar row counts.

    The last bound is the maximum ID. Unlike the bounds from ``repartitionByRange``, these are
    fixed, so a retried task sees the same ranges.
    """
    ids = df.select(col(id_col).cast("long").alias("id")).dropna()
    probs = [n / n_ranges for n in range(1, n_ranges + 1)]
    # Quantiles are doubles and cannot represent every ID, so look up each range's exact maximum.
    splits = [
        min(int(q), 2**63 - 1) for q in ids.approxQuantile("id", probs, 0.25 / n_ranges)
    ]
    bounds_df = ids.groupBy(range_partition_id(col("id"), splits)).agg(
        F.max("id").alias("end")
    )
    return sorted(row["end"] for row in bounds_df.collect())


def range_partition_id(row_id: Column, upper_bounds: list[int]) -> Column:
    """Return the 0-based index of the range containing an ID. Null IDs map to the first range."""
    bounds_array = long_array(upper_bounds)
    return search_sorted(bounds_array, row_id, binary_search_steps(bounds_array))
