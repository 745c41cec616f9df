"""Predicates and derived columns for notice rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    lower,
    substring,
    when,
    zip_with,
)

from feedsync.functions.dates import parse_iso_date
from feedsync.functions.text import is_valid_email, is_full_match
from feedsync.schemas import AWARD_PTYPE, EARLY_PTYPES, RANKED_PTYPES


def is_active() -> Column:
    return col("active").eqNullSafe("Yes")


def has_ranked_ptype() -> Column:
    return col("ptype").isin(RANKED_PTYPES)


def has_solicitation_number() -> Column:
    return col("solicitation_number").isNotNull()


def is_selected() -> Column:
    """Check whether the notice matches the daily job's feed request filters."""
    return is_active() & has_ranked_ptype()


def is_loadable() -> Column:
    """Check whether the notice is selected and has a solicitation number, the contact join key."""
    return is_selected() & has_solicitation_number()


def type_rank() -> Column:
    """Return the ptype's 1-based rank in the daily load order, or 0 if it is not loaded."""
    return array_position(lit(RANKED_PTYPES), col("ptype")).cast("int")


def role_entries(role: str) -> Column:
    """Return the notice's own contact entries with the given role and a valid email, in order."""
    return F.filter(
        "point_of_contact",
        lambda entry: (entry["type"] == role) & is_valid_email(entry["email"]),
    )


def role_emails(role: str) -> Column:
    """Return the emails of ``role_entries``, never null. Only two nested fields are scanned."""
    emails = zip_with(
        "point_of_contact.type",
        "point_of_contact.email",
        lambda entry_type, email: when(
            (entry_type == role) & is_valid_email(email), email
        ),
    )
    return coalesce(array_compact(emails), array())


def first_entry_field(role: str, field: str) -> Column:
    """Return a field of the first contact entry with this role, even if its email is invalid."""
    position = array_position("point_of_contact.type", role).cast("int")
    return get(f"point_of_contact.{field}", position - 1)


def lead_email() -> Column:
    """Return the lead buyer's email: the first valid primary email, lowercased, or null if none."""
    # The first primary email is almost always valid, and a lookup is cheaper than an array filter.
    email = first_entry_field("primary", "email")
    return lower(
        when(is_valid_email(email), email).otherwise(get(role_emails("primary"), 0))
    )


def entry_count() -> Column:
    return coalesce(array_size("point_of_contact.type"), lit(0))


def industry() -> Column:
    """Return the NAICS code if it is exactly six digits, otherwise null."""
    return when(is_full_match("naics_code", "[0-9]{6}"), col("naics_code"))


def sector() -> Column:
    return substring(industry(), 1, 2)


def closing_day() -> Column:
    return parse_iso_date(col("archive_date"))


def stage_counts() -> list[Column]:
    """Return aggregate expressions that count all notices, early-stage notices and awards."""
    return [
        count("*").alias("notice_count"),
        count_if(col("ptype").isin(EARLY_PTYPES)).alias("early_notices"),
        count_if(col("ptype") == AWARD_PTYPE).alias("awards"),
    ]
