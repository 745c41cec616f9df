"""Run feed search queries against the notice archive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedsync.functions.dates import parse_request_date
from feedsync.functions.notices import is_active, is_selected
from feedsync.operators.calendar import filter_posted_window
from feedsync.operators.ordering import top_n_per_group
from feedsync.schemas import (
    ADDRESS_PARTS,
    NOTICE_FIELDS,
    RANKED_PTYPES,
    REQUEST_LIMIT,
    SLICE_KEY,
)
from feedsync.sources.tables import read_table


def flatten_address(notices: DataFrame) -> DataFrame:
    """Flatten the ``office_address`` struct into three columns, all null if it is missing."""
    address_cols = [
        col(f"office_address.{part}").alias(f"office_{part}") for part in ADDRESS_PARTS
    ]
    return notices.select("*", *address_cols).drop("office_address")


def search_notices(
    notices: DataFrame,
    first_day: date,
    last_day: date,
    ptypes: Sequence[str] = RANKED_PTYPES,
) -> DataFrame:
    """Return flattened active notices for the given types and dates. All filters are pushed down."""
    matches = filter_posted_window(notices, first_day, last_day).filter(
        col("ptype").isin(*ptypes) & is_active()
    )
    return flatten_address(matches).select("landing_id", *SLICE_KEY, *NOTICE_FIELDS)


def select_posted_window(
    spark: SparkSession,
    data_dir: str,
    posted_from: str = "09/01/2020",
    posted_to: str = "09/30/2020",
    ptypes: Sequence[str] = RANKED_PTYPES,
) -> DataFrame:
    """Search the archive as a feed request would, with dates in MM/dd/yyyy format."""
    first_day = parse_request_date(posted_from)
    last_day = parse_request_date(posted_to)
    return search_notices(
        read_table(spark, data_dir, "notices"), first_day, last_day, ptypes
    )


def limit_notices_per_slice(
    notices: DataFrame, limit: int = REQUEST_LIMIT
) -> DataFrame:
    """Return the first ``limit`` selected notices per slice, with their ``slice_rank``."""
    return top_n_per_group(
        notices.filter(is_selected()), SLICE_KEY, "landing_id", limit, "slice_rank"
    )


def cap_per_slice(
    spark: SparkSession, data_dir: str, limit: int = REQUEST_LIMIT
) -> DataFrame:
    """Keep the first ``limit`` notices per day and type, as an unpaginated request does."""
    capped = limit_notices_per_slice(read_table(spark, data_dir, "notices"), limit)
    return capped.select(
        "landing_id", *SLICE_KEY, "slice_rank", "solicitation_number", "title"
    )
