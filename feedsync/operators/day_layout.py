"""Co-locate rows by key and lay them out for a day-partitioned write in a single shuffle."""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, get, lit, pmod, xxhash64

from feedsync.operators.dedup import SortOrder, keep_first
from feedsync.operators.joins import get_shuffle_partitions


class DayPartitioner:
    """Plans partitions from row counts per key hash. ``keys`` must include ``posted_day``.

    Days form consecutive row ranges that are split into equal-sized partitions. Large days span
    several partitions, small days are coalesced, and a write produces at most partitions + days
    files. The three counts collected per day affect only placement, never which rows are kept.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        key_counts = df.groupBy("posted_day", xxhash64(*keys)).count()
        day_stats = key_counts.groupBy("posted_day").agg(
            count("*"), F.sum("count"), F.max("count")
        )
        rows_per_task = _estimate_rows_per_task(df)
        self.days, self._sizes, self._crowded = [], [], []
        for day, n_keys, n_rows, max_rows_per_key in day_stats.collect():
            if max_rows_per_key > rows_per_task or n_rows > 2 * n_keys + rows_per_task:
                self._crowded.append(day)
                n_rows = n_keys
            self.days.append(day)
            self._sizes.append(n_rows)
        min_tasks = min(len(self.days), get_shuffle_partitions(df))
        self._tasks = max(ceil(sum(self._sizes) / rows_per_task), min_tasks)

    def thinned(self, df: DataFrame, order_by: SortOrder) -> DataFrame:
        """Reduce ahead of the shuffle each day that is mostly copies, or has a key too large."""
        if not self._crowded:
            return df
        is_skewed = col("posted_day").isin(self._crowded).eqNullSafe(True)
        return df.filter(~is_skewed).unionByName(
            keep_first(df.filter(is_skewed), self._keys, order_by)
        )

    def firsts(self, df: DataFrame, order_by: SortOrder) -> DataFrame:
        """Apply ``keep_first`` in the planned partitions to all or part of ``thinned``'s output."""
        if not self.days:
            return df
        partitioned_df = df.withColumn("_task", self._task()).repartitionById(
            self._tasks, "_task"
        )
        return keep_first(partitioned_df, [*self._keys, "_task"], order_by).drop(
            "_task"
        )

    def _task(self) -> Column:
        """Compute the partition id by hashing the key to a position in its day's row range."""
        *offsets, total_rows = accumulate(self._sizes, initial=0)
        day_index = array_position(lit(self.days), col("posted_day")).cast("int") - 1
        offset = get(lit(offsets), day_index)
        size = get(lit(self._sizes), day_index)
        position = offset + pmod(xxhash64(*self._keys), size)
        return (position / total_rows * self._tasks).cast("int")


def _estimate_rows_per_task(df: DataFrame) -> int:
    """Estimate how many rows fill the advisory partition size, using Spark's row size estimate."""
    spark = df.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    n_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(advisory_size)
    return ceil(n_bytes / df._jdf.schema().defaultSize())
