"""Request bodies for the CRM's bulk import.

Each day partition contains text files with one request body per line: a JSON array of records.
Sending the files in name order, line by line, preserves the sort order of that day's records.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    lit,
    map_keys,
    map_values,
    monotonically_increasing_id,
    size,
    transform,
    when,
)
from pyspark.sql.types import DateType, StringType, StructType

from feedsync.errors import InputError
from feedsync.operators.json_values import json_record
from feedsync.operators.reshape import require_columns
from feedsync.sinks.daily import Days, DayPartitionedTable

BATCH_SIZE = 1000

_LINE_SCHEMA = StructType().add("value", StringType()).add("posted_day", DateType())


def write_bulk_batches(
    records: DataFrame,
    location: str,
    payload_keys: Mapping[str, str],
    order_by: Sequence[str | Column],
    days: Days,
    batch_size: int = BATCH_SIZE,
) -> int:
    """Overwrite the batches for ``days``, and return the number of records written.

    ``payload_keys`` maps each exported column to its payload key. A single range shuffle sorts the
    records and spreads large days across tasks. Each task then batches its records, buffering at
    most one Arrow chunk and one pending batch at a time.
    """
    if batch_size < 1:
        raise InputError(f"a batch must hold at least one record, not {batch_size}")
    require_columns(records, payload_keys, "the export")
    # Updated in the write tasks, where Spark counts one attempt each, so retries do not overcount.
    record_count = records.sparkSession.sparkContext.accumulator(0)

    def build_bodies(buffer: pa.RecordBatch, offsets: list[int]) -> pa.RecordBatch:
        json_records, posted_days = buffer.columns
        bodies = pc.binary_join(pa.ListArray.from_arrays(offsets, json_records), ",")
        return pa.record_batch(
            {"value": bodies, "posted_day": posted_days.take(offsets[:-1])}
        )

    def batch_records(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in chunks:
            record_count.add(len(chunk))
            buffer = pa.concat_batches([*pending, chunk])
            day_ranges = pairwise(
                [0, *pc.run_end_encode(buffer["posted_day"]).run_ends.to_pylist()]
            )
            offsets = [
                offset
                for start, end in day_ranges
                for offset in range(start, end, batch_size)
            ]
            pending = [buffer[offsets[-1] :]]
            if len(offsets) > 1:
                yield build_bodies(buffer, offsets)
        yield from (
            build_bodies(remainder, [0, len(remainder)]) for remainder in pending
        )

    sort_keys = ["posted_day", *order_by]
    sorted_records = records.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    lines = sorted_records.select(
        json_record(payload_keys).alias("value"), "posted_day"
    )
    json_array = concat(lit("["), "value", lit("]"))
    batches = lines.mapInArrow(batch_records, _LINE_SCHEMA).withColumn(
        "value", json_array
    )
    # The writer would sort by day only, which does not guarantee row order within a day.
    batches = batches.withColumn("line", monotonically_increasing_id())
    batches = batches.sortWithinPartitions("posted_day", "line").drop("line")
    get_payload_table(records.sparkSession, location).replace(
        batches, days, keep_order=True
    )
    return record_count.value


def read_bulk_batches(
    spark: SparkSession, location: str, payload_keys: Mapping[str, str]
) -> DataFrame:
    """Read one row per record, with ``batch``, ``posted_day``, ``key_count`` and its columns."""
    batch_id = concat_ws("/", "posted_day", monotonically_increasing_id())
    batches = (
        get_payload_table(spark, location)
        .read(_LINE_SCHEMA)
        .withColumn("batch", batch_id)
    )
    records = from_json("value", "array<map<string, string>>", {"mode": "FAILFAST"})
    record = col("record")
    expected_keys = lit(list(payload_keys.values()))
    # Map lookups are linear scans, so read by position when the keys are in the expected order.
    values_by_key = transform(expected_keys, lambda key: record[key])
    values = when(map_keys(record) == expected_keys, map_values(record)).otherwise(
        values_by_key
    )
    exploded = batches.withColumn("record", explode(records)).withColumn(
        "values", values
    )
    return exploded.select(
        "batch",
        "posted_day",
        size(record).alias("key_count"),
        *[
            col("values")[index].alias(column)
            for index, column in enumerate(payload_keys)
        ],
    )


def get_payload_table(spark: SparkSession, location: str) -> DayPartitionedTable:
    """Return the payload table. Senders use its ``folders()`` to find a day's current batches."""
    return DayPartitionedTable(spark, location, file_format="text")
