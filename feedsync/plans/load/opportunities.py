"""Build opportunities: notices with a primary and a secondary contact flattened into columns.

Contacts are joined on solicitation number within a slice, not on their source notice. So n notices
sharing a number, with p primary and s secondary entries in total, produce n * p * max(s, 1)
opportunities. ``landing_id`` may be of any type that sorts in feed order.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    greatest,
    lit,
    max_by,
    size,
    struct,
    try_element_at,
    when,
)

from feedsync.functions.notices import (
    has_solicitation_number,
    is_loadable,
    is_selected,
    role_emails,
    role_entries,
    type_rank,
)
from feedsync.functions.text import is_valid_email
from feedsync.operators.calendar import filter_posted_window
from feedsync.operators.dedup import keep_last
from feedsync.operators.joins import JoinSalter
from feedsync.operators.reshape import (
    prefix_columns,
    stringify,
    with_column_no_pushdown,
)
from feedsync.plans.feed.entries import explode_contact_entries, split_names
from feedsync.plans.feed.search import flatten_address
from feedsync.schemas import (
    MAPPED_FIELDS,
    NOTICE_FIELDS,
    OPPORTUNITY_FIELDS,
    PAIRING_KEY,
    ROLES,
    SECONDARY_FIELDS,
    SLICE_KEY,
)
from feedsync.session import resolve_output_folder
from feedsync.sinks.daily import DayPartitionedTable
from feedsync.sources.tables import read_table

# Feed positions of an opportunity's notice and two entries; also its sort key within a slice.
POSITION_COLUMNS = [
    "landing_id",
    "primary_landing_id",
    "primary_pos",
    "secondary_landing_id",
    "secondary_pos",
]

# The null placeholder that legacy loads stored, and the only notice type exempt from it.
_LEGACY_NULL = "nan"
_LEGACY_EXEMPT_PTYPE = "r"


def with_role_counts(notices: DataFrame) -> DataFrame:
    """Add each notice's valid contact counts as ``primaries`` and ``secondaries``."""
    return notices.withColumns(
        {
            "primaries": size(role_emails("primary")),
            "secondaries": size(role_emails("secondary")),
        }
    )


def count_opportunity_rows(
    notice_count: Column, primaries: Column, secondaries: Column
) -> Column:
    """Compute the opportunity count for a group of notices without running the join."""
    return notice_count * primaries * greatest(secondaries, lit(1))


def sent_numbers(notices: DataFrame) -> DataFrame:
    """Return the solicitation numbers sent per slice, with their opportunity counts."""
    # A few million duplicates of one solicitation number would overflow a bigint opportunity count.
    notice_count = count("*").cast("decimal(38, 0)")
    row_count = count_opportunity_rows(
        notice_count, F.sum("primaries"), F.sum("secondaries")
    )
    groups = with_role_counts(notices.filter(is_loadable())).groupBy(*PAIRING_KEY)
    return groups.agg(row_count.alias("opportunities_sent")).filter(
        col("opportunities_sent") > 0
    )


def pair_opportunities(notices: DataFrame) -> DataFrame:
    """Return one row per combination of loadable notice, primary and optional secondary entry."""
    loadable = notices.filter(is_loadable())
    return _join_contact_entries(
        flatten_address(loadable),
        explode_contact_entries(loadable, ["landing_id", *PAIRING_KEY]),
    )


def pair_legacy_opportunities(notices: DataFrame) -> DataFrame:
    """Like ``pair_opportunities``, but replace nulls with a placeholder where legacy loads did.

    Null solicitation numbers are replaced too, so such notices share contacts within a slice.
    """
    selected = notices.filter(is_selected())
    fill_value = when(col("ptype") != _LEGACY_EXEMPT_PTYPE, _LEGACY_NULL)
    flat_notices = stringify(
        flatten_address(selected), NOTICE_FIELDS, fill_value
    ).filter(has_solicitation_number())
    entries = stringify(
        explode_contact_entries(selected, ["landing_id", *PAIRING_KEY]),
        ["solicitation_number", "phone", "title", "full_name"],
        _LEGACY_NULL,
    )
    return stringify(
        _join_contact_entries(flat_notices, entries), SECONDARY_FIELDS, fill_value
    )


def _join_contact_entries(flat_notices: DataFrame, entries: DataFrame) -> DataFrame:
    row_count = count_opportunity_rows(
        count("*").cast("double"), F.sum("primaries"), F.sum("secondaries")
    )
    join_cost = greatest(row_count, count("*"))
    salter = JoinSalter(
        with_role_counts(flat_notices), PAIRING_KEY, join_cost, wide_rows=True
    )
    join_keys = salter.join_keys
    valid = entries.filter(col("type").isin(ROLES) & is_valid_email("email"))
    # Split by role only after the shuffle, so both joins reuse one scan and one exchange.
    replicated = salter.copy(
        valid, when(col("type") == "primary", F.hash("landing_id", "pos"))
    )
    replicated = with_column_no_pushdown(salter.align(replicated), "type", col("type"))

    def select_role_entries(role: str) -> DataFrame:
        contacts = split_names(replicated.filter(col("type") == role).drop("type"))
        return prefix_columns(contacts, f"{role}_", exclude=join_keys)

    return (
        salter.deal(flat_notices, "landing_id")
        .join(select_role_entries("primary"), join_keys)
        .join(select_role_entries("secondary"), join_keys, "left")
        .select(*POSITION_COLUMNS, *SLICE_KEY, *OPPORTUNITY_FIELDS)
    )


def get_latest_opportunities(notices: DataFrame) -> DataFrame:
    """Return the latest opportunity per solicitation number, by day, type and feed position.

    This is the row an import keeps: the latest group's last notice with that group's last primary
    entry. Two aggregations find it without joining notices to contacts.
    """
    fields = [name for name in NOTICE_FIELDS if name not in PAIRING_KEY]
    candidates = flatten_address(notices.filter(is_loadable())).select(
        *PAIRING_KEY,
        "landing_id",
        struct(*fields).alias("notice"),
        try_element_at(role_entries("primary"), lit(-1)).alias("entry"),
    )
    has_entry = col("entry").isNotNull()
    groups = candidates.groupBy(*PAIRING_KEY).agg(
        max_by("notice", "landing_id").alias("notice"),
        max_by("entry", when(has_entry, col("landing_id"))).alias("entry"),
    )
    latest = keep_last(
        groups.filter(has_entry), ["solicitation_number"], ["posted_day", type_rank()]
    )
    with_names = split_names(latest.select(*PAIRING_KEY, "notice", "entry.*"))
    prefixed = prefix_columns(with_names, "primary_", exclude=[*PAIRING_KEY, "notice"])
    return prefixed.select("*", "notice.*").select("posted_day", *MAPPED_FIELDS)


def get_loaded_solicitation_numbers(notices: DataFrame) -> DataFrame:
    """Return the solicitation numbers of loadable notices that have a primary contact.

    These are the same numbers as in ``get_latest_opportunities``, but not deduplicated.
    """
    with_primary = with_role_counts(notices.filter(is_loadable())).filter(
        col("primaries") > 0
    )
    return with_primary.select("solicitation_number")


def pair_own_contacts(notices: DataFrame) -> DataFrame:
    """Return each selected notice that has a primary contact, with its own first entry per role."""
    selected = notices.filter(is_selected()).withColumns(
        {role: role_entries(role) for role in ROLES}
    )
    extra_count = size("primary") - 1 + greatest(size("secondary") - 1, lit(0))
    return selected.filter(size("primary") > 0).select(
        "landing_id",
        "solicitation_number",
        "title",
        *[
            get(role, 0)[field].alias(f"{role}_{field}")
            for role in ROLES
            for field in ("email", "phone", "full_name")
        ],
        extra_count.alias("further_contacts"),
    )


def build_opportunities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Build the opportunity table, or rebuild its partitions for a date range."""
    notices = filter_posted_window(
        read_table(spark, data_dir, "notices"), first_day, last_day
    )
    opportunities = pair_opportunities(notices)
    table = DayPartitionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/opportunities"
    )
    table.replace(opportunities, days=notices)
    return table.read(opportunities.schema)


def legacy_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build opportunities with "nan" for missing values, to compare with legacy CRM records."""
    return pair_legacy_opportunities(read_table(spark, data_dir, "notices"))


def own_contact_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each notice with its own contacts, so nobody is emailed about someone else's notice."""
    return pair_own_contacts(read_table(spark, data_dir, "notices"))
