"""Append-only Parquet tables for streaming output, partitioned as ``posted_day=D/batch_id=N``."""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from feedsync import files
from feedsync.operators.calendar import collect_distinct_days
from feedsync.operators.reshape import create_empty_df


@dataclass(frozen=True)
class AppendOnlyTable:
    spark: SparkSession
    location: str

    def append(self, df: DataFrame, batch_id: int, by_day: bool = False) -> None:
        """Append a batch idempotently. A retry adds only the rows that are not yet written.

        Rows are rebalanced to avoid small files. Set ``by_day`` if they are already partitioned by
        day to skip that shuffle on the first write.
        """
        if existing_paths := files.glob_paths(
            self.spark, f"{self.location}/posted_day=*/batch_id={batch_id}"
        ):
            df = df.exceptAll(self._load(existing_paths, df.schema).select(df.columns))
        if existing_paths or not by_day:
            df = df.hint("rebalance", "posted_day")
        batch_df = df.withColumn("batch_id", lit(batch_id))
        # A unique attempt ID stops this write from committing pending files left by a killed one.
        attempt_options = {
            "mapreduce.job.application.attempt.id": random.SystemRandom().getrandbits(
                31
            )
        }
        writer = batch_df.write.options(**attempt_options).partitionBy(
            "posted_day", "batch_id"
        )
        writer.parquet(self.location, mode="append")

    def read(self, schema: StructType) -> DataFrame:
        if not files.exists(self.spark, self.location):
            return create_empty_df(self.spark, schema)
        return self._load([self.location], schema).select(schema.names)

    def earlier_rows(
        self, batch_df: DataFrame, batch_id: int, days: Sequence[date] = ()
    ) -> DataFrame:
        """Return rows from earlier batches for this batch's days, listing only those partitions.

        Pass ``days`` to avoid scanning the batch.
        """
        schema, days = batch_df.schema, (
            (sorted(days) or collect_distinct_days(batch_df)) if batch_id > 0 else []
        )
        paths = [f"{self.location}/posted_day={day}" for day in days]
        paths = [path for path in paths if files.exists(self.spark, path)]
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self._load(paths, schema)
            .filter(col("batch_id") < batch_id)
            .select(schema.names)
        )

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        read_schema = StructType([*schema, StructField("batch_id", LongType())])
        return self.spark.read.load(
            paths, "parquet", read_schema, basePath=self.location
        )
