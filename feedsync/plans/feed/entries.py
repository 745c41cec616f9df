"""Explode the notices' point-of-contact arrays into a table of contact entries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from feedsync.functions.text import first_name, is_valid_email, last_name
from feedsync.operators.reshape import explode_records
from feedsync.sources.tables import read_table


def explode_contact_entries(
    notices: DataFrame, keep_cols: Sequence[str | Column]
) -> DataFrame:
    """Return one row per contact entry, with its ``pos`` and the notice's ``keep_cols``."""
    return explode_records(notices, "point_of_contact", keep_cols)


def select_role(entries: DataFrame, role: str) -> DataFrame:
    """Filter to entries with an exact ``role`` match and a valid email."""
    return entries.filter((col("type") == role) & is_valid_email("email")).drop("type")


def split_names(entries: DataFrame) -> DataFrame:
    """Add ``first_name`` and ``last_name`` as the CRM stores them: the first and last word."""
    return entries.withColumns(
        {"first_name": first_name("full_name"), "last_name": last_name("full_name")}
    )


def clean_entries(notices: DataFrame) -> DataFrame:
    """Return the contact entries for all roles, with split names and a ``valid`` email flag."""
    entries = split_names(
        explode_contact_entries(notices, ["landing_id", "solicitation_number"])
    )
    return entries.select(
        "landing_id",
        "pos",
        "solicitation_number",
        col("type").alias("contact_type"),
        "email",
        "phone",
        "title",
        "full_name",
        "first_name",
        "last_name",
        is_valid_email("email").alias("valid"),
    )


def clean_points_of_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest all points of contact, with split names and a flag for valid emails."""
    return clean_entries(read_table(spark, data_dir, "notices"))
