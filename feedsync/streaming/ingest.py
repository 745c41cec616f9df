"""Streaming ingestion: decode pages as they land and deduplicate notices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit
from pyspark.sql.streaming import StreamingQuery

from feedsync.functions.notices import is_active
from feedsync.operators.day_layout import DayPartitioner
from feedsync.operators.reshape import create_empty_df
from feedsync.schemas import SLICE_KEY
from feedsync.session import resolve_output_folder, run_concurrently
from feedsync.sinks.appended import AppendOnlyTable
from feedsync.sinks.versioned import VersionedTable
from feedsync.sources.pages import (
    DecodedPages,
    bad_pages,
    decode_pages,
    decode_and_cache,
    build_page_count_aggregates,
    page_notices,
)
from feedsync.sources.tables import stream_table
from feedsync.streaming.runner import start_foreach_batch

_NOTICE_DEDUP_KEY = ["ui_link", *SLICE_KEY]
_ARRIVAL_ORDER = ["fetched_at", "landing_id"]


def compute_slice_totals(decoded: DecodedPages) -> DataFrame:
    """Count the good, bad and late pages and their notices for each slice."""
    fetch_delay_days = datediff(col("fetched_at").cast("date"), "posted_day")
    page_counts = decoded.pages.groupBy(*SLICE_KEY).agg(
        *build_page_count_aggregates(),
        count_if(fetch_delay_days > 1).alias("late_pages"),
    )
    notice_counts = decoded.notices.groupBy(*SLICE_KEY).agg(
        count("*").alias("notice_count"), count_if(is_active()).alias("active_notices")
    )
    return page_counts.join(notice_counts, SLICE_KEY, "left").fillna(0)


def _add_to_totals(totals: VersionedTable, counts: DataFrame, batch_id: int) -> None:
    """Add a batch's counts to the totals, storing the last ``batch_id`` so replays are idempotent."""
    if totals.exists():
        previous_totals = totals.read()
        if not previous_totals.filter(col("batch_id") >= batch_id).isEmpty():
            return
        sum_exprs = [
            F.sum(name).alias(name) for name in counts.drop(*SLICE_KEY).columns
        ]
        counts = (
            counts.unionByName(previous_totals.drop("batch_id"))
            .groupBy(*SLICE_KEY)
            .agg(*sum_exprs)
        )
    totals.write(counts.withColumn("batch_id", lit(batch_id)))


def start_ingest(
    pages: DataFrame,
    notice_table: AppendOnlyTable,
    quarantine: AppendOnlyTable,
    totals: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each batch's notices, quarantine its bad pages and update the running totals."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with decode_and_cache(batch_df) as decoded:
            run_concurrently(
                lambda: notice_table.append(decoded.notices, batch_id),
                lambda: quarantine.append(bad_pages(decoded.pages), batch_id),
            )
            _add_to_totals(totals, compute_slice_totals(decoded), batch_id)

    return start_foreach_batch(pages, process_batch, checkpoint, interval)


def start_notice_deduplication(
    notices: DataFrame,
    output_table: AppendOnlyTable,
    missing_link_table: AppendOnlyTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the first occurrence of each notice, dropping duplicates however late they arrive.

    The output table serves as the deduplication state: duplicates share a posted day, so each batch
    is anti-joined with the links already written for its days. This avoids an unbounded state store,
    and a single shuffle both co-locates a batch's duplicates and clusters its rows by day for writing.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_link = col("ui_link").isNotNull()
        with_link = batch_df.filter(has_link)
        partitioner = DayPartitioner(with_link, _NOTICE_DEDUP_KEY)
        existing = output_table.earlier_rows(batch_df, batch_id, partitioner.days)
        new_notices = partitioner.thinned(with_link, _ARRIVAL_ORDER).join(
            existing, _NOTICE_DEDUP_KEY, "left_anti"
        )
        deduplicated = partitioner.firsts(new_notices, _ARRIVAL_ORDER)
        run_concurrently(
            lambda: output_table.append(
                deduplicated.select(batch_df.columns), batch_id, by_day=True
            ),
            lambda: missing_link_table.append(batch_df.filter(~has_link), batch_id),
        )

    return start_foreach_batch(notices, process_batch, checkpoint, interval)


def stream_ingest_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Decode each landed page exactly once, and return the running totals per day and type."""
    stream_dir = f"{resolve_output_folder(spark, output_dir)}/page_stream"
    pages = stream_table(spark, data_dir, "feed_pages")
    totals = VersionedTable(spark, f"{stream_dir}/totals")
    start_ingest(
        pages,
        AppendOnlyTable(spark, f"{stream_dir}/notices"),
        AppendOnlyTable(spark, f"{stream_dir}/bad_pages"),
        totals,
        f"{stream_dir}/_checkpoint",
        interval,
    ).awaitTermination()
    if not totals.exists():
        empty_df = decode_pages(create_empty_df(spark, pages.schema))
        return compute_slice_totals(DecodedPages(empty_df, page_notices(empty_df)))
    return totals.read().drop("batch_id")


def stream_unique_notices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate the notice stream and return the notices written so far."""
    stream_dir = f"{resolve_output_folder(spark, output_dir)}/unique_notices"
    notices = stream_table(spark, data_dir, "notices")
    output_table = AppendOnlyTable(spark, f"{stream_dir}/notices")
    missing_link_table = AppendOnlyTable(spark, f"{stream_dir}/without_link")
    checkpoint = f"{stream_dir}/_checkpoint"
    start_notice_deduplication(
        notices, output_table, missing_link_table, checkpoint, interval
    ).awaitTermination()
    unique_notices = output_table.read(notices.schema)
    return unique_notices.select(
        *SLICE_KEY, "ui_link", "landing_id", "solicitation_number", "active"
    )
