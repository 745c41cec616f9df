"""Helpers for date range filters, distinct days and date spines."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from feedsync.errors import InputError


def filter_posted_window(
    df: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Filter to an inclusive ``posted_day`` range. A bound of None leaves that end open."""
    if first_day and last_day and first_day > last_day:
        raise InputError(f"the first day, {first_day}, is after the last, {last_day}")
    if first_day:
        df = df.filter(col("posted_day") >= first_day)
    if last_day:
        df = df.filter(col("posted_day") <= last_day)
    return df


def collect_distinct_days(df: DataFrame, day_col: str = "posted_day") -> list[date]:
    """Collect the sorted distinct days. The result is bounded by the date range, not row count."""
    return sorted(row[day_col] for row in df.select(day_col).distinct().collect())


def build_date_spine(df: DataFrame, day_col: str = "posted_day") -> DataFrame:
    """Return one row per day from the earliest to the latest, including days with no data."""
    range_df = df.agg(sequence(F.min(day_col), F.max(day_col)).alias("days"))
    return range_df.select(explode("days").alias(day_col))


def latest_day(df: DataFrame, day_col: str = "posted_day") -> Column:
    """Return the latest day as a scalar subquery for use in other DataFrames."""
    return df.agg(F.max(day_col)).scalar()
