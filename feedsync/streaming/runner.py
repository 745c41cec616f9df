"""Helpers for starting streaming queries.

No query sets a watermark, because it would drop notices that arrive weeks late and must still be
counted. With ``interval`` (such as "10 minutes") a query keeps running; without it, the query
processes the available data and stops, which suits scheduled runs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedsync.session import use_default_config
from feedsync.sinks.keyed import STREAM_MAX_CHANGES, KeyedTable
from feedsync.sinks.versioned import VersionedTable

# Keys are never evicted, so the state store must be able to grow beyond the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. The last batch may be replayed after a restart."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A query copies the session config on start, so the caller's config can be restored afterwards.
    with use_default_config(stream_df.sparkSession, _ROCKSDB_STATE_CONFIG):
        return writer.option("checkpointLocation", checkpoint).start()


def maintain_table(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    location: str,
    interval: str | None = None,
    select: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert a streaming aggregate into a table, and return the table once the query terminates.

    Each batch writes only the groups that it updated, optionally filtered by ``select``.
    """
    versioned_table = VersionedTable(aggregate_df.sparkSession, location)
    table = KeyedTable(
        versioned_table, keys, aggregate_df.schema, max_changes=STREAM_MAX_CHANGES
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(select(batch_df))

    checkpoint = f"{location}/_checkpoint"
    start_foreach_batch(
        aggregate_df, upsert_batch, checkpoint, interval, "update"
    ).awaitTermination()
    return table.read()
