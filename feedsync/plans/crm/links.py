"""Rebuild and suggest links from CRM opportunities to contacts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_repeat,
    col,
    concat,
    count,
    endswith,
    explode,
    instr,
    levenshtein,
    lit,
    lower,
    overlay,
    regexp_substr,
    transform,
    when,
    xxhash64,
)

from feedsync.functions.text import is_full_match
from feedsync.operators.joins import lookup_join
from feedsync.plans.load.crm import CONTACT_UPSERT, Crm, link_contacts
from feedsync.session import resolve_output_folder
from feedsync.sources.tables import read_tables

_SINGLE_AT_PATTERN = "[^@]*+@[^@]*+"

# Single-character edits as (characters to remove, replacement). "@" serves as the wildcard
# because it cannot occur in the local part of the email, which is the only part edited.
_REPLACE = (1, "@")
_INSERT = (0, "@")
_DELETE = (1, "")


def compute_link_changes(opportunities: DataFrame, contacts: DataFrame) -> DataFrame:
    """Compare each opportunity's stored contact id with the one its email now resolves to."""
    old_id = col("old_contact_id")
    new_id = col("contact_id")
    old_links = opportunities.select(
        "record_id", new_id.alias("old_contact_id"), "primary_email"
    )
    existing_ids = contacts.select(
        new_id.alias("old_contact_id"), lit(True).alias("alive")
    )
    outcome = (
        when(old_id.isNull() & new_id.isNull(), "unlinked")
        .when(old_id.isNull(), "added")
        .when(new_id.isNull(), "removed")
        .when(old_id == new_id, "unchanged")
        .otherwise("moved")
    )
    return lookup_join(
        link_contacts(old_links, contacts), existing_ids, ["old_contact_id"]
    ).select(
        "record_id",
        old_id,
        new_id.alias("new_contact_id"),
        "matches",
        outcome.alias("outcome"),
        (old_id.isNotNull() & col("alive").isNull()).alias("was_dangling"),
    )


def find_typo_candidates(opportunities: DataFrame, contacts: DataFrame) -> DataFrame:
    """For each unmatched email, find contact emails at edit distance 1 in the local part.

    Each email is expanded into single-edit patterns whose hashes serve as join keys. The join
    produces only candidate pairs, avoiding an all-pairs comparison within a domain.
    """
    known = (
        CONTACT_UPSERT.first_matches(contacts)
        .filter(is_full_match("match_key", _SINGLE_AT_PATTERN))
        .select(col("match_key").alias("email"), col("first_match").alias("contact_id"))
    )
    unmatched = (
        opportunities.filter(is_full_match("primary_email", _SINGLE_AT_PATTERN))
        .groupBy(lower("primary_email").alias("email"))
        .agg(count("*").alias("opportunities"))
        .join(known, "email", "left_anti")
    )
    email_hash = xxhash64("email")
    unmatched_hashes = concat(
        _edit_pattern_hashes(*_REPLACE),
        _edit_pattern_hashes(*_INSERT),
        array_distinct(_edit_pattern_hashes(*_DELETE)),
    )
    known_hashes = array_append(_edit_pattern_hashes(*_REPLACE), email_hash)
    unmatched_keys = unmatched.select(
        email_hash.alias("orphan"), explode(unmatched_hashes).alias("pattern")
    )
    known_keys = known.select(
        email_hash.alias("known"), explode(known_hashes).alias("pattern")
    )
    pairs = (
        unmatched_keys.join(known_keys, "pattern").select("orphan", "known").distinct()
    )
    pairs = lookup_join(
        pairs, known.withColumn("known", email_hash), ["known"], "inner"
    )
    pairs = lookup_join(
        pairs.withColumnRenamed("email", "candidate_email"),
        unmatched.withColumn("orphan", email_hash),
        ["orphan"],
        "inner",
    )
    # Compare the actual strings to rule out hash collisions.
    same_domain = endswith("candidate_email", regexp_substr("email", lit("(?s)@.*")))
    # Each window partition holds only emails at edit distance 1, regardless of the contact count.
    return pairs.filter(
        same_domain & (levenshtein("email", "candidate_email", 1) == 1)
    ).select(
        col("email").alias("orphan_email"),
        "candidate_email",
        "contact_id",
        "opportunities",
        count("*").over(Window.partitionBy("email")).alias("candidates"),
    )


def _edit_pattern_hashes(num_removed: int, replacement: str) -> Column:
    """Apply the edit at each position in the local part of ``email`` and hash each result."""
    num_positions = instr("email", "@") - num_removed
    return transform(
        array_repeat(lit(0), num_positions),
        lambda _, i: xxhash64(overlay("email", lit(replacement), i + 1, num_removed)),
    )


def relink_opportunities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Relink every CRM opportunity to a contact by email, and report which links changed."""
    crm = Crm.at(spark, resolve_output_folder(spark, output_dir), data_dir)
    opportunities = crm.opportunities.read()
    contacts = crm.contacts.read()
    crm.opportunities.write(
        link_contacts(opportunities, contacts).select(opportunities.columns)
    )
    return compute_link_changes(opportunities, contacts)


def suggest_contact_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest contacts for the opportunities whose email has a one-character typo."""
    return find_typo_candidates(
        *read_tables(spark, data_dir, "crm_opportunities", "crm_contacts")
    )
