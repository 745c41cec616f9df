"""Versioned tables that are overwritten atomically and stay readable during writes.

Every write goes to a new ``version=N`` directory and is committed once Spark writes the
``_SUCCESS`` marker. A failed write leaves the previous version in place.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from feedsync import files

_VERSION_PATTERN = re.compile(r"version=(\d+)")


def get_success_marker_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the ``_SUCCESS`` marker even if the cluster disables it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


@dataclass(frozen=True)
class VersionedTable:
    spark: SparkSession
    location: str
    file_format: str = "parquet"

    def exists(self) -> bool:
        return any(self.finished_versions())

    def read(self, schema: str | None = None) -> DataFrame:
        version_path = next(self.finished_versions(), None)
        if version_path is None:
            raise FileNotFoundError(f"{self.location} holds no finished version")
        return self.spark.read.load(version_path, self.file_format, schema)

    def write(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Write ``df`` as the next version, and read it back."""
        version_path = self.next_version() + suffix
        get_success_marker_writer(df).save(version_path, self.file_format)
        return self.spark.read.load(version_path, self.file_format, df.schema)

    def next_version(self) -> str:
        """Return a version path not used by any earlier write, committed or not."""
        return f"{self.location}/version={max(self._versions(), default=0) + 1:08d}"

    def finished_versions(self) -> Iterator[str]:
        """Yield the paths of the committed versions, newest first."""
        for _, name in sorted(self._versions().items(), reverse=True):
            if files.exists(self.spark, f"{self.location}/{name}/_SUCCESS"):
                yield f"{self.location}/{name}"

    def _versions(self) -> dict[int, str]:
        names = files.list_directory(self.spark, self.location)
        return {
            int(match[1]): name
            for name in names
            if (match := _VERSION_PATTERN.match(name))
        }
