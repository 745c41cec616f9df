"""Extract each day's primary contacts, deduplicated by email and mapped to the CRM schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from feedsync.functions.notices import is_loadable, type_rank
from feedsync.operators.calendar import filter_posted_window
from feedsync.operators.dedup import keep_first
from feedsync.operators.joins import lookup_join
from feedsync.plans.feed.entries import (
    explode_contact_entries,
    select_role,
    split_names,
)
from feedsync.plans.feed.search import flatten_address
from feedsync.schemas import CONTACT_FIELDS, PAIRING_KEY
from feedsync.session import resolve_output_folder
from feedsync.sinks.daily import DayPartitionedTable
from feedsync.sources.tables import read_table

# Notice columns required to build contacts.
CONTACT_SOURCE_COLUMNS = (
    "solicitation_number",
    "active",
    "department",
    "sub_tier",
    "office_address",
    "point_of_contact",
)

_CRM_RENAMES = {
    "email": "email_address",
    "phone": "business_phone",
    "office_zipcode": "zip_or_postal_code",
    "office_city": "city",
    "office_state": "state_or_province",
}


def extract_daily_contacts(notices: DataFrame) -> DataFrame:
    """Return one row per day and exact primary email, taken from its first opportunity.

    ``place`` is that opportunity's sort key. A contact entry's first opportunity pairs it with the
    first notice for its solicitation number, which may not be the notice that lists the entry.
    Only that notice is joined, which avoids fan-out.
    """
    loadable_notices = notices.filter(is_loadable())
    first_notices = keep_first(
        loadable_notices.select(
            *PAIRING_KEY,
            col("landing_id").alias("first_notice"),
            "office_address",
            "department",
            "sub_tier",
        ),
        PAIRING_KEY,
        ["first_notice"],
    )
    primary_entries = select_role(
        explode_contact_entries(loadable_notices, [*PAIRING_KEY, "landing_id"]),
        "primary",
    )
    sort_key = struct(
        type_rank().alias("type_rank"), "first_notice", "landing_id", "pos"
    )
    candidates = lookup_join(
        primary_entries, first_notices, PAIRING_KEY, "inner"
    ).select(
        "posted_day",
        "email",
        "phone",
        "title",
        "full_name",
        "office_address",
        "department",
        "sub_tier",
        sort_key.alias("place"),
    )
    deduplicated = keep_first(candidates, ["email", "posted_day"], ["place"])
    contacts = flatten_address(split_names(deduplicated)).withColumnsRenamed(
        _CRM_RENAMES
    )
    return contacts.select("posted_day", *CONTACT_FIELDS, "place")


def build_contacts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Build the table of unique contacts per day, or rebuild its partitions for a date range."""
    notices = filter_posted_window(
        read_table(spark, data_dir, "notices"), first_day, last_day
    )
    contacts = extract_daily_contacts(notices).drop("place")
    table = DayPartitionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/contacts"
    )
    table.replace(contacts, days=notices)
    return table.read(contacts.schema)
