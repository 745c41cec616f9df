"""Read raw feed responses and parse them into notices.

A page is good if its body is one well-formed JSON object whose key ``opportunitiesData`` holds an
array. A bad page yields no notices, even if the start of its body is parseable.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    convert_timezone,
    count_if,
    lit,
    posexplode_outer,
    raise_error,
    regexp_extract,
    regexp_replace,
    timestamp_millis,
    try_variant_get,
    when,
)

from feedsync import files
from feedsync.errors import BadPageError
from feedsync.operators.calendar import filter_posted_window
from feedsync.operators.json_values import (
    LONG_INTEGER,
    quote_numbers,
    with_parsed_json,
    with_typed_json,
)
from feedsync.operators.reshape import explode_records, with_column_no_pushdown
from feedsync.schemas import (
    ADDRESS_PARTS,
    ENTRY_FIELDS,
    SLICE_KEY,
    TOP_LEVEL_FIELDS,
    to_json_name,
    build_string_ddl,
)
from feedsync.session import cached, materialize
from feedsync.sources.tables import read_location, stream_location, build_stream_reader

log = logging.getLogger(__name__)

PAGE_FORMATS = ("parquet", "json")
NOTICE_COLUMNS = (*TOP_LEVEL_FIELDS, "office_address", "point_of_contact")

_NOTICES_KEY = "opportunitiesData"
_LINEAGE_COLUMNS = ["page_id", *SLICE_KEY, "fetched_at"]
_FILE_SCHEMA = "value string, posted_day date, ptype string"
_FILE_OPTIONS = {"wholetext": True, "pathGlobFilter": "*.json"}


def read_pages(
    spark: SparkSession,
    location: str,
    page_format: str = "parquet",
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Read pages in a date range from a table with a ``body`` column or one JSON file per page.

    Files are laid out as ``posted_day=2020-12-21/ptype=r/page-7.json``; the last number in a file's
    name is its ``page_id``.
    """
    if page_format == "json":
        text_files = spark.read.schema(_FILE_SCHEMA).text(location, **_FILE_OPTIONS)
        empty_files = _list_empty_files(
            spark, location, first_day or date.min, last_day or date.max
        )
        pages = _files_to_pages(
            _with_file_metadata(text_files).unionByName(empty_files)
        )
    else:
        pages = read_location(spark, location, "feed_pages")
    return filter_posted_window(pages, first_day, last_day)


def stream_pages(
    spark: SparkSession, location: str, page_format: str = "parquet", **options
) -> DataFrame:
    """Stream pages like ``read_pages``, minus empty files. ``options`` go to the file source."""
    if page_format == "json":
        reader = build_stream_reader(spark, _FILE_SCHEMA, options)
        return _files_to_pages(
            _with_file_metadata(reader.text(location, **_FILE_OPTIONS))
        )
    return stream_location(spark, location, "feed_pages", **options)


def read_empty_pages(spark: SparkSession, location: str) -> DataFrame:
    """Read zero-byte JSON files as pages. In a stream they trigger a batch but yield no rows."""
    return _files_to_pages(_list_empty_files(spark, location, date.min, date.max))


def _with_file_metadata(text_files: DataFrame) -> DataFrame:
    return text_files.select(
        "*", "_metadata.file_path", "_metadata.file_modification_time"
    )


def _list_empty_files(
    spark: SparkSession, location: str, first_day: date, last_day: date
) -> DataFrame:
    """List the day partitions in the range to find zero-byte files, which Spark's scan skips."""
    empty_files = [
        file
        for partition_dir in files.list_directory(spark, location)
        if f"posted_day={first_day}" <= partition_dir <= f"posted_day={last_day}"
        for file in files.find_empty_files(
            spark, f"{location}/{partition_dir}/ptype=*/[^._]*.json"
        )
    ]
    partition_pattern = r"/posted_day=([^/]+)/ptype=([^/]+)/[^/]+$"
    return spark.createDataFrame(empty_files, "file_path string, millis long").select(
        lit("").alias("value"),
        regexp_extract("file_path", partition_pattern, 1)
        .cast("date")
        .alias("posted_day"),
        regexp_extract("file_path", partition_pattern, 2).alias("ptype"),
        "file_path",
        timestamp_millis("millis").alias("file_modification_time"),
    )


def _files_to_pages(text_files: DataFrame) -> DataFrame:
    cleaned_path = regexp_replace("file_path", r"%\p{XDigit}{2}", " ")
    page_id = regexp_extract(cleaned_path, r"(\d+)[^\d/]*$", 1).try_cast("long")
    missing_id_error = raise_error(concat(lit("no page number in "), "file_path"))
    fetched_at = convert_timezone(None, lit("UTC"), "file_modification_time")
    return text_files.select(
        coalesce(page_id, missing_id_error).alias("page_id"),
        *SLICE_KEY,
        fetched_at.alias("fetched_at"),
        lit(None).cast("int").alias("http_status"),
        col("value").alias("body"),
    )


def parse_pages(pages: DataFrame, notice_type: str = "variant") -> DataFrame:
    """Add ``notices``, an array of the given type that is null on a bad page, and a ``verdict``.

    A value that cannot be cast to the type becomes null without affecting other values.
    """
    return _parse_remaining_pages(pages, notice_type, col("body"), known=lit(None))


def _parse_remaining_pages(
    pages: DataFrame, notice_type: str, body: Column, known: Column
) -> DataFrame:
    """Parse like ``parse_pages``, but reuse the already parsed ``known`` notices where not null."""
    parsed = with_parsed_json(pages, when(known.isNull(), body), "_json")
    extracted_notices = try_variant_get(
        "_json", f"$.{_NOTICES_KEY}", f"array<{notice_type}>"
    )
    notices = coalesce(known, extracted_notices)
    verdict = (
        when(array_size("notices") > 0, "ok")
        .when(col("notices").isNotNull(), "empty")
        .when(col("_json").isNotNull(), "no_data")
        .when(col("body") != "", "malformed")
        .otherwise("no_body")
    )
    return (
        with_column_no_pushdown(parsed, "notices", notices)
        .withColumn("verdict", verdict)
        .drop("_json")
    )


def is_good_page() -> Column:
    """Return a predicate for pages that parsed to a notices array, even an empty one."""
    return col("verdict").isin("ok", "empty")


def build_page_count_aggregates() -> list[Column]:
    """Build aggregate expressions that count good and bad parsed pages."""
    return [
        count_if(is_good_page()).alias("good_pages"),
        count_if(~is_good_page()).alias("bad_pages"),
    ]


def decode_pages(
    pages: DataFrame, columns: Sequence[str] = NOTICE_COLUMNS
) -> DataFrame:
    """Parse pages with the declared notice schema, restricted to ``columns``.

    Missing keys become null, unknown keys are dropped, and numbers and booleans become strings.
    Only bad pages keep their body, so that the result is cheap to cache.
    """
    notice_type = _build_notice_type(columns, to_json_name)
    typed = with_typed_json(
        pages, "body", "_page", f"{_NOTICES_KEY} array<{notice_type}>"
    )
    body = quote_numbers(col("body"), LONG_INTEGER)
    parsed = _parse_remaining_pages(
        typed, notice_type, body, col("_page")[_NOTICES_KEY]
    ).drop("_page")
    return parsed.withColumns(
        {
            "notices": col("notices").cast(
                f"array<{_build_notice_type(columns, str)}>"
            ),
            "body": when(~is_good_page(), col("body")),
        }
    )


def _build_notice_type(
    columns: Sequence[str], format_name: Callable[[str], str]
) -> str:
    nested_types = {
        "office_address": f"struct<{build_string_ddl(ADDRESS_PARTS)}>",
        "point_of_contact": f"array<struct<{build_string_ddl(map(format_name, ENTRY_FIELDS))}>>",
        "award": "variant",
    }
    fields = ", ".join(
        f"{format_name(name)} {nested_types.get(name, 'string')}" for name in columns
    )
    return f"struct<{fields}>"


def page_notices(decoded: DataFrame) -> DataFrame:
    """Explode pages to one row per notice in the archive layout, with ``page_id`` and ``pos``."""
    return explode_records(decoded, "notices", _LINEAGE_COLUMNS)


@dataclass(frozen=True)
class DecodedPages:
    """Decoded ``pages`` with their verdicts but no notice data, and their exploded ``notices``."""

    pages: DataFrame
    notices: DataFrame


@contextmanager
def decode_and_cache(pages: DataFrame) -> Iterator[DecodedPages]:
    """Decode a bounded batch of pages, and cache it for the duration of the context."""
    with cached(_decode_to_rows(pages, NOTICE_COLUMNS)) as rows:
        # The page count populates the cache. Otherwise concurrent actions would each decode pages.
        yield _split_decoded_rows(rows, NOTICE_COLUMNS)


def decode_and_materialize(
    pages: DataFrame, columns: Sequence[str] = NOTICE_COLUMNS
) -> DecodedPages:
    """Decode ``columns`` once and materialize them to shared storage, for any number of pages."""
    return _split_decoded_rows(materialize(_decode_to_rows(pages, columns)), columns)


def _decode_to_rows(pages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode pages to one row per notice, keeping a single row for each page without notices.

    Spark caches in batches of 10,000 rows, which would take gigabytes with one row per page.
    """
    decoded = decode_pages(pages, columns)
    page_columns = decoded.drop("notices").columns
    exploded = decoded.select(
        *page_columns, posexplode_outer("notices").alias("pos", "notice")
    )
    return exploded.select(*page_columns, "pos", "notice.*")


def _split_decoded_rows(rows: DataFrame, columns: Sequence[str]) -> DecodedPages:
    """Split persisted ``_decode_to_rows`` output into pages and notices, and log page counts."""
    pages = rows.filter(coalesce("pos", lit(0)) == 0).drop("pos", *columns)
    good_count, bad_count = pages.agg(*build_page_count_aggregates()).first()
    log.log(
        logging.WARNING if bad_count else logging.INFO,
        "%d good and %d bad pages",
        good_count,
        bad_count,
    )
    return DecodedPages(
        pages,
        rows.filter(col("pos").isNotNull()).select(*_LINEAGE_COLUMNS, "pos", *columns),
    )


def bad_pages(parsed: DataFrame) -> DataFrame:
    """Return the bad pages to quarantine, each with its rejection reason and body."""
    return parsed.filter(~is_good_page()).select(
        "page_id",
        *SLICE_KEY,
        "fetched_at",
        "http_status",
        col("verdict").alias("reason"),
        "body",
    )


def require_good_pages(parsed: DataFrame) -> None:
    """Raise ``BadPageError`` for the first bad page, if any."""
    page = (
        bad_pages(parsed)
        .select(*SLICE_KEY, "page_id", "reason")
        .orderBy(*SLICE_KEY, "page_id")
        .first()
    )
    if page:
        raise BadPageError(
            f"page {page.page_id} of {page.posted_day}, type {page.ptype}, is bad: {page.reason}"
        )
