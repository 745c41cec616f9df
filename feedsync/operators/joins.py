"""Skew-tolerant joins that spread hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_SALT = 100_000
MAX_SKEWED_KEYS = 10_000


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with unique keys.

    Spark broadcasts the lookup if it is small enough. Otherwise AQE splits skewed partitions, but
    only when both sides come directly from a shuffle, which is not true of a lookup just
    aggregated by the same keys. Adding the key hash to the join keys forces that shuffle.
    """
    key_hash = xxhash64(*keys).alias("_key_hash")
    df = df.select("*", key_hash)
    lookup_df = lookup_df.select("*", key_hash)
    return df.join(lookup_df, ["_key_hash", *keys], how).drop("_key_hash")


class JoinSalter:
    """Salts a many-to-many join in which a few input rows can produce a very large output.

    AQE sees only input sizes, so it cannot split such keys. Each skewed key gets a number of salt
    buckets proportional to ``output_rows``, an aggregate over ``df``. One side is distributed
    across the buckets, the other sides are replicated to all of them, and the sides are joined on
    ``join_keys``. Other keys get one bucket, and results match an unsalted join. If even a single
    distributed row produces too much output, its bucket is split, along with one replicated side.

    The skewed-key table stores three numbers per key for at most ``MAX_SKEWED_KEYS`` keys. Any
    further key is joined unsalted and produces less than 1/10,000 of the output. Spark decides
    whether to broadcast the table, unless ``wide_rows`` forces it to avoid a costly extra shuffle.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        output_rows: Column,
        wide_rows: bool = False,
    ):
        self.join_keys = [*keys, "_lane"]
        self._keys = list(keys)
        self._partitions = get_shuffle_partitions(df)
        target_salts = ceil(
            least(output_rows / ROWS_PER_SALT, lit(8 * self._partitions))
        )
        n_buckets = least(target_salts, count("*")).cast("int").alias("_lanes")
        n_splits = ceil(target_salts / count("*")).cast("int").alias("_splits")
        skewed_keys_df = (
            df.groupBy(xxhash64(*keys).alias("_heavy_hash"))
            .agg(n_buckets, n_splits, output_rows.alias("_rows"))
            .filter(col("_lanes") * col("_splits") > 1)
            .orderBy(desc("_rows"), "_heavy_hash")
            .limit(MAX_SKEWED_KEYS)
            .drop("_rows")
        )
        self._heavy = broadcast(skewed_keys_df) if wide_rows else skewed_keys_df

    def deal(self, df: DataFrame, id_col: str) -> DataFrame:
        """Assign each row to one salt bucket, replicating it across that bucket's splits."""
        start = pmod(F.hash(id_col), col("_lanes")) * col("_splits")
        return self.align(
            self._with_lane(df, sequence(start, start + col("_splits") - 1))
        )

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition by the salted keys. A fixed count stops AQE coalescing small partitions."""
        return df.repartition(self._partitions, *self.join_keys)

    def copy(self, df: DataFrame, split_by: Column) -> DataFrame:
        """Replicate rows to all their key's buckets. The hint keeps the join partitioned by salt.

        In a split bucket, the integer ``split_by`` selects the row's split; null selects them all.
        """
        n_splits = col("_splits")
        max_salt = col("_lanes") * col("_splits") - 1
        salts = sequence(pmod(split_by, n_splits), max_salt, n_splits)
        return self._with_lane(df, coalesce(salts, sequence(lit(0), max_salt))).hint(
            "merge"
        )

    def _with_lane(self, df: DataFrame, salts_if_skewed: Column) -> DataFrame:
        joined_df = df.join(
            self._heavy, xxhash64(*self._keys) == col("_heavy_hash"), "left"
        )
        salts = coalesce(salts_if_skewed, array(lit(0)))
        return joined_df.select(*df.columns, explode(salts).alias("_lane"))


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides. ``id_col`` identifies ``left`` rows."""
    keys_df = left.select(*keys, lit(1.0).alias("_left")).union(
        right.select(*keys, lit(0.0))
    )
    salter = JoinSalter(keys_df, keys, F.sum("_left") * F.sum(1 - col("_left")))
    replicated_df = salter.copy(right, split_by=F.hash(*right.columns))
    return salter.deal(left, id_col).join(replicated_df, salter.join_keys).drop("_lane")
