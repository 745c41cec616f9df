"""Merge-on-read tables that support upserts by writing only the changed rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from feedsync.operators.dedup import keep_last
from feedsync.operators.reshape import create_empty_df, union_by_name
from feedsync.sinks.versioned import VersionedTable

# Number of delta batches a stream accumulates before compacting its table into a new snapshot.
STREAM_MAX_CHANGES = 24

_CHANGES_SUFFIX = "-changes"


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as its latest full snapshot plus the deltas written since.

    The table is compacted into a new snapshot once it has more than ``max_changes`` deltas. With 0,
    every upsert compacts, so the latest version is a complete Parquet table any reader can open.

    Before its first write the table contains the ``initial`` rows, or is empty with ``schema``.
    That write always produces a snapshot, after which the table depends only on its own directory.
    """

    versions: VersionedTable
    keys: Sequence[str]
    schema: StructType | str
    initial: Callable[[], DataFrame] | None = None
    max_changes: int = 0

    def read(self) -> DataFrame:
        snapshot_path, delta_paths = self._live_versions()
        reader = self.versions.spark.read
        if snapshot_path:
            base_df = reader.parquet(snapshot_path)
        elif self.initial:
            base_df = self.initial()
        else:
            base_df = create_empty_df(self.versions.spark, self.schema)
        if not delta_paths:
            return base_df
        delta_df = reader.parquet(*delta_paths)
        if len(delta_paths) > 1:
            versioned_df = delta_df.withColumn("_file", col("_metadata.file_path"))
            delta_df = keep_last(versioned_df, self.keys, ["_file"]).drop("_file")
        return self._overlay(base_df, delta_df)

    def write(self, df: DataFrame) -> DataFrame:
        """Replace all rows with a new snapshot, and read it back."""
        return self.versions.write(df)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert rows idempotently and return the table. Expects at most one row per key."""
        snapshot_path, delta_paths = self._live_versions()
        if not (snapshot_path or delta_paths or self.initial):
            return self.write(df)
        merged_df = self._overlay(self.read(), self.versions.write(df, _CHANGES_SUFFIX))
        return (
            merged_df
            if snapshot_path and len(delta_paths) < self.max_changes
            else self.write(merged_df)
        )

    def _overlay(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        """Merge in a delta, joining only its keys. No shuffle occurs if Spark broadcasts them."""
        join_condition = [base_df[key].eqNullSafe(delta_df[key]) for key in self.keys]
        return union_by_name(
            [base_df.join(delta_df, join_condition, "left_anti"), delta_df]
        )

    def _live_versions(self) -> tuple[str | None, list[str]]:
        delta_paths = []
        for path in self.versions.finished_versions():
            if not path.endswith(_CHANGES_SUFFIX):
                return path, delta_paths
            delta_paths.append(path)
        return None, delta_paths
