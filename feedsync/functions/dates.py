"""Helpers for the feed's date strings. Column parsers return null on bad input and never raise."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    regexp_extract,
    regexp_replace,
    when,
)

from feedsync.errors import InputError
from feedsync.functions.text import is_full_match

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format, returning null otherwise."""
    return when(is_full_match(text, _ISO_DATE_PATTERN), text.try_cast("date"))


def parse_feed_date(text: Column) -> Column:
    """Parse a date in any feed format: yyyy-MM-dd with an optional time, or MM/dd/yyyy."""
    date_part = regexp_extract(text, rf"\A({_ISO_DATE_PATTERN})(?:[ T]|\z)", 1)
    iso_text = regexp_replace(text, r"\A(\d{2})/(\d{2})/(\d{4})\z", "$3-$1-$2")
    return coalesce(date_part.try_cast("date"), parse_iso_date(iso_text))


def format_request_date(date_col: Column | str) -> Column:
    """Format a date as MM/dd/yyyy for feed requests."""
    return date_format(date_col, "MM/dd/yyyy")


def get_load_date(run_date: date) -> date:
    """Return the posted date to load, which is the calendar day before ``run_date``."""
    return run_date - timedelta(days=1)


def parse_request_date(text: str) -> date:
    """Parse an MM/dd/yyyy job argument. Unlike the column parsers, raise on invalid input."""
    try:
        return datetime.strptime(text, "%m/%d/%Y").date()
    except ValueError:
        raise InputError(f"{text!r} is not a day written MM/dd/yyyy") from None
