"""Day-partitioned tables with atomic partition overwrites.

Each write creates a version with one partition per day, ``version=N/posted_day=D``, and a manifest
of the partitions retained from earlier versions. This makes a write atomic across days and lets a
day be overwritten with no rows. In-place partition overwrite supports neither. A reader resolves
partitions from the latest committed version alone, regardless of how many versions exist.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedsync import files
from feedsync.operators.calendar import collect_distinct_days
from feedsync.operators.reshape import create_empty_df
from feedsync.sinks.versioned import VersionedTable, get_success_marker_writer

# Partition filter: a list of days, a DataFrame whose distinct days are used, or None for all days.
Days = DataFrame | Sequence[date] | None

# Manifest mapping each day a version leaves unchanged to its path, relative to the table root.
_RETAINED_DAYS_FILE = "_kept_days.json"


@dataclass(frozen=True)
class DayPartitionedTable:
    spark: SparkSession
    location: str
    day: str = "posted_day"
    file_format: str = "parquet"

    def replace(self, df: DataFrame, days: Days, keep_order: bool = False) -> str:
        """Overwrite the partitions for ``days`` with ``df``, and return the new version's path.

        Rows are rebalanced to split large days across files and coalesce small ones. Set
        ``keep_order`` to preserve the input's partitioning and sort order instead.
        """
        version_path = VersionedTable(self.spark, self.location).next_version()
        partitions = self._current()
        retained = dict(
            sorted(partitions.items() - self._among(partitions, days).items())
        )
        files.write_text(
            self.spark, f"{version_path}/{_RETAINED_DAYS_FILE}", json.dumps(retained)
        )
        writer = get_success_marker_writer(
            df if keep_order else df.hint("rebalance", self.day)
        )
        writer.save(version_path, self.file_format, "append", partitionBy=self.day)
        return version_path

    def folders(self, days: Days = None) -> dict[str, str]:
        """Return the current path of each non-empty partition, keyed by day (yyyy-MM-dd)."""
        partitions = self._among(self._current(), days)
        return {day: f"{self.location}/{path}" for day, path in partitions.items()}

    def read(self, schema: StructType | None = None, days: Days = None) -> DataFrame:
        """Read the current rows. ``schema`` is required if there are no partitions to read."""
        paths = list(self.folders(days).values())
        if schema and not paths:
            return create_empty_df(self.spark, schema)
        df = self.spark.read.load(
            paths, self.file_format, schema, basePath=self.location
        )
        return df.select(schema.names) if schema else df.drop("version")

    def _current(self) -> dict[str, str]:
        version_path = next(
            VersionedTable(self.spark, self.location).finished_versions(), None
        )
        if version_path is None:
            return {}
        written_partitions = {
            name.partition("=")[2]: f"{version_path.rpartition('/')[2]}/{name}"
            for name in files.list_directory(self.spark, version_path)
            if name.startswith(f"{self.day}=")
        }
        return (
            json.loads(
                files.read_text(self.spark, f"{version_path}/{_RETAINED_DAYS_FILE}")
            )
            | written_partitions
        )

    def _among(self, partitions: dict[str, str], days: Days) -> dict[str, str]:
        if days is None or not partitions:
            return partitions
        requested_days = map(
            str,
            (
                collect_distinct_days(days, self.day)
                if isinstance(days, DataFrame)
                else days
            ),
        )
        return {day: partitions[day] for day in requested_days if day in partitions}
