"""Email quality checks: duplicate spellings, malformed values and addresses never loaded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    lower,
    max_by,
    struct,
    trim,
    when,
)

from feedsync.functions.notices import role_emails
from feedsync.functions.text import extract_emails, is_single_email
from feedsync.operators.dedup import descending
from feedsync.operators.joins import lookup_join
from feedsync.plans.feed.entries import explode_contact_entries, select_role
from feedsync.sources.tables import read_table, read_tables


def find_spelling_collisions(notices: DataFrame) -> DataFrame:
    """Return primary emails with variants that differ only in case or surrounding spaces."""
    daily_counts = (
        notices.select("posted_day", explode(role_emails("primary")).alias("spelling"))
        .groupBy("spelling", "posted_day")
        .agg(count("*").alias("entries"))
        .withColumn("email_key", lower(trim("spelling")))
    )
    subtotals = daily_counts.groupingSets(
        [["email_key", "spelling"], ["email_key", "posted_day"]],
        "email_key",
        "spelling",
        "posted_day",
    ).agg(F.sum("entries").alias("entries"), count("*").alias("uses"))
    is_spelling_total = col("spelling").isNotNull()
    frequency_order = when(is_spelling_total, struct(descending("entries"), "spelling"))
    emails = subtotals.groupBy("email_key").agg(
        count("spelling").alias("spellings"),
        F.sum(when(is_spelling_total, col("entries"))).alias("entries"),
        F.min(frequency_order)["spelling"].alias("usual_spelling"),
        count_if(~is_spelling_total & (col("uses") > 1)).alias("collision_days"),
    )
    return emails.filter(col("spellings") > 1)


def extract_addresses_from_malformed_emails(notices: DataFrame) -> DataFrame:
    """Extract addresses from email values that are not exactly one address; null if none found."""
    malformed = (
        notices.select(explode("point_of_contact.email").alias("raw_email"))
        .filter(~is_single_email("raw_email"))
        .groupBy("raw_email")
        .agg(count("*").alias("entries"))
    )
    address = explode_outer(extract_emails(col("raw_email")))
    return malformed.select("raw_email", address.alias("address"), "entries")


def find_unloaded_secondaries(notices: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return details of secondary emails that never appear as a primary and are not in the CRM."""
    known_emails = (
        notices.select(explode(role_emails("primary")).alias("email"))
        .union(contacts.select("email_address"))
        .select(lower("email").alias("email_key"))
        .distinct()
    )
    entries = explode_contact_entries(
        notices, ["posted_day", "landing_id", "solicitation_number"]
    )
    secondaries = select_role(entries, "secondary").withColumn(
        "email_key", lower("email")
    )

    def get_latest_non_empty(field: str) -> Column:
        sort_key = when(col(field) != "", struct("posted_day", "landing_id", "pos"))
        return max_by(field, sort_key).alias(field)

    return (
        lookup_join(secondaries, known_emails, ["email_key"], "left_anti")
        .groupBy("email_key")
        .agg(
            count_distinct("landing_id").alias("notice_count"),
            count_distinct("solicitation_number").alias("solicitations"),
            F.max("posted_day").alias("last_day"),
            get_latest_non_empty("full_name"),
            get_latest_non_empty("phone"),
        )
    )


def email_case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate emails that the daily exact-match deduplication misses."""
    return find_spelling_collisions(read_table(spark, data_dir, "notices"))


def recover_email_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid addresses from padded, bracketed, multi-address or spelled-out email fields."""
    return extract_addresses_from_malformed_emails(
        read_table(spark, data_dir, "notices")
    )


def unloaded_secondary_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contacts missing from the CRM because only primary contacts are loaded."""
    return find_unloaded_secondaries(
        *read_tables(spark, data_dir, "notices", "crm_contacts")
    )
