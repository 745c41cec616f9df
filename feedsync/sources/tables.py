"""Readers for the input tables: Parquet files or directories named ``<name>.parquet`` in one data directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from feedsync import files
from feedsync.schemas import RECORD_IDS, TABLE_SCHEMAS
from feedsync.sinks.daily import DayPartitionedTable
from feedsync.sinks.keyed import KeyedTable
from feedsync.sinks.versioned import VersionedTable

# The remaining tables are written by external systems. Their schemas are inferred, so that a
# missing column fails the import instead of overwriting CRM values with nulls.
_DECLARED_SCHEMA_TABLES = {"notices", "feed_pages", "object_descriptions"}

# Tables with large rows, mapped to their repartitioning keys.
_LARGE_ROW_TABLE_KEYS = {"feed_pages": "page_id", "documents": "doc_id"}

_BYTES_PER_BATCH = 512 * 2**30


def get_table_location(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_location(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the named table from the given location."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name])
        if name in _DECLARED_SCHEMA_TABLES
        else spark.read
    )
    df = reader.parquet(location)
    # Pages and documents are expensive to process. Users can opt in to repartitioning them when
    # the input has fewer row groups than there are cores.
    if name in _LARGE_ROW_TABLE_KEYS and (
        num_partitions := spark.conf.get("spark.feedsync.spreadTasks", None)
    ):
        return df.repartition(int(num_partitions), _LARGE_ROW_TABLE_KEYS[name])
    return df


def get_crm_table(
    spark: SparkSession,
    name: str,
    location: str,
    read_initial: Callable[[], DataFrame] | None = None,
    max_changes: int = 0,
) -> KeyedTable:
    """Return the keyed table that the load jobs maintain for CRM contacts or opportunities."""
    versioned_table = VersionedTable(spark, location)
    return KeyedTable(
        versioned_table,
        [RECORD_IDS[name]],
        TABLE_SCHEMAS[name],
        read_initial,
        max_changes,
    )


def contact_survivors(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table mapping each CRM contact removed by a merge to its surviving contact."""
    return VersionedTable(spark, f"{folder}/contact_survivors")


def get_page_archive_table(spark: SparkSession, folder: str) -> DayPartitionedTable:
    """Return the table of notices archived from landed pages."""
    return DayPartitionedTable(spark, f"{folder}/archived_pages")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, including any rows that jobs have loaded or archived there."""
    read_base = partial(read_location, spark, get_table_location(data_dir, name), name)
    if name in RECORD_IDS:
        return get_crm_table(spark, name, f"{data_dir}/{name}", read_base).read()
    base_df = read_base()
    archive_table = get_page_archive_table(spark, data_dir)
    if name == "notices" and archive_table.folders():
        return base_df.union(archive_table.read(base_df.schema))
    return base_df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def build_stream_reader(
    spark: SparkSession, schema: str, options: dict
) -> DataStreamReader:
    """Build a file stream reader that processes a backlog in bounded, checkpointed micro-batches."""
    rate_limit = (
        {}
        if "maxFilesPerTrigger" in options
        else {"maxBytesPerTrigger": _BYTES_PER_BATCH}
    )
    return spark.readStream.schema(schema).options(**(rate_limit | options))


def stream_location(
    spark: SparkSession, location: str, name: str, **options
) -> DataFrame:
    """Stream the table's files as they land. ``options`` are passed to Spark's file source."""
    if files.is_file(spark, location):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, separator, file_name = location.rpartition("/")
        location = f"{parent_dir}{separator}{{{file_name}}}"
    return build_stream_reader(spark, TABLE_SCHEMAS[name], options).parquet(location)


def stream_table(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    return stream_location(spark, get_table_location(data_dir, name), name, **options)
