"""Detect duplicate CRM contacts and opportunities, and merge duplicate contacts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    length,
    lit,
    lower,
    max_by,
    min_by,
    regexp_replace,
    struct,
    trim,
    upper,
    when,
)

from feedsync.functions.text import is_valid_email
from feedsync.operators.components import connected_components
from feedsync.operators.dedup import descending
from feedsync.operators.joins import lookup_join
from feedsync.plans.load.crm import CONTACT_UPSERT, Crm
from feedsync.schemas import CONTACT_FIELDS
from feedsync.session import resolve_output_folder
from feedsync.sinks.versioned import VersionedTable
from feedsync.sources.tables import contact_survivors, read_table

_MIN_PHONE_DIGITS = 10


def find_duplicate_contacts(contacts: DataFrame) -> DataFrame:
    """Map each duplicate to its ``survivor_id``, the lowest id with the same valid email."""
    valid_contacts = contacts.filter(is_valid_email("email_address"))
    duplicate_keys = CONTACT_UPSERT.first_matches(valid_contacts).filter(
        col("matches") > 1
    )
    contact_keys = valid_contacts.select("contact_id", CONTACT_UPSERT.match_key())
    return (
        lookup_join(contact_keys, duplicate_keys, ["match_key"], "inner")
        .filter(col("contact_id") != col("first_match"))
        .select("contact_id", col("first_match").alias("survivor_id"))
    )


def _remap_to_survivors(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remap ``contact_id`` to the survivor id, keeping the original value as ``member_id``."""
    return lookup_join(df, duplicates, ["contact_id"]).withColumns(
        {
            "member_id": col("contact_id"),
            "contact_id": coalesce("survivor_id", "contact_id"),
        }
    )


def merge_contacts_by_email(crm: Crm, survivor_map: VersionedTable) -> DataFrame:
    """Merge contacts that share an email, and return the survivors with merge statistics.

    Each contact field takes its group's first non-null value by id; other columns come from the
    survivor. The map is written first and the contacts last, so an interrupted run leaves no
    dangling links and a rerun completes the merge. The map retains ids removed by earlier runs.
    """
    contacts = crm.contacts.read()
    opportunities = crm.opportunities.read()
    duplicates = find_duplicate_contacts(contacts)
    if survivor_map.exists():
        previous_map = survivor_map.read().join(contacts, "contact_id", "left_anti")
        remapped = _remap_to_survivors(
            previous_map.toDF("removed_id", "contact_id"), duplicates
        )
        survivor_map.write(
            duplicates.union(remapped.select("removed_id", "contact_id"))
        )
    else:
        duplicates = survivor_map.write(duplicates)

    crm.opportunities.write(
        _remap_to_survivors(opportunities, duplicates).select(opportunities.columns)
    )

    members = _remap_to_survivors(contacts, duplicates)
    agg_exprs = [
        (
            min_by(name, when(col(name).isNotNull(), col("member_id"))).alias(name)
            if name in CONTACT_FIELDS
            else min_by(name, "member_id").alias(name)
        )
        for name in contacts.columns
        if name != "contact_id"
    ]
    merged = crm.contacts.write(members.groupBy("contact_id").agg(*agg_exprs))

    link_counts = opportunities.groupBy(col("contact_id").alias("member_id")).count()
    moved_count = when(col("member_id") != col("contact_id"), col("count"))
    merge_stats = (
        members.join(link_counts, "member_id", "left")
        .groupBy("contact_id")
        .agg(
            count("*").alias("merged_records"),
            F.sum("count").alias("opportunities"),
            F.sum(moved_count).alias("moved_links"),
        )
        .fillna(0)
    )
    return merged.select("contact_id", *CONTACT_FIELDS).join(merge_stats, "contact_id")


def build_identity_clusters(contacts: DataFrame) -> DataFrame:
    """Cluster contacts that match transitively on email, or on phone and last name.

    Contacts that share a match key are linked to the lowest id rather than pairwise, so the edge
    count stays linear even when millions of contacts share a mailbox.
    """
    email = lower(trim("email_address"))
    digits = regexp_replace("business_phone", "[^0-9]", "")
    has_phone_and_name = (length(digits) >= _MIN_PHONE_DIGITS) & (
        col("last_name") != ""
    )
    match_keys = array(
        when(email.rlike("(?s).@."), concat(lit("email "), email)),
        when(has_phone_and_name, concat(digits, lit(" "), lower("last_name"))),
    )
    contact_keys = contacts.select(
        col("contact_id").alias("a"), explode(match_keys).alias("trait")
    ).dropna()
    groups = contact_keys.groupBy("trait").agg(
        F.min("a").alias("b"), count("*").alias("bearers")
    )
    edges = lookup_join(
        contact_keys, groups.filter(col("bearers") > 1), ["trait"], "inner"
    )
    clusters = connected_components(edges).withColumnRenamed("node", "contact_id")
    return contacts.join(clusters, "contact_id", "left").select(
        "contact_id",
        coalesce("component", "contact_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def find_duplicate_opportunities(opportunities: DataFrame) -> DataFrame:
    """Find duplicate solicitation numbers, ignoring case and punctuation, and pick a survivor."""
    number_key = upper(regexp_replace("solicitation_number", "[^A-Za-z0-9]", ""))
    # A solicitation number with no digits is a placeholder such as N/A.
    records = opportunities.filter(col("solicitation_number").rlike("[0-9]")).select(
        "record_id", "solicitation_number", number_key.alias("number_key"), "posted_day"
    )
    sort_key = struct("posted_day", descending("record_id"))
    groups = records.groupBy("number_key").agg(
        count("*").alias("group_size"),
        count_distinct("solicitation_number").alias("spellings"),
        max_by("record_id", sort_key).alias("keep_record_id"),
    )
    duplicates = lookup_join(
        records, groups.filter(col("group_size") > 1), ["number_key"], "inner"
    )
    return duplicates.select("record_id", "solicitation_number", *groups.columns)


def merge_duplicate_contacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge contacts that share an email, and reassign their opportunities to the survivor."""
    folder = resolve_output_folder(spark, output_dir)
    survivor_map = contact_survivors(spark, folder)
    return merge_contacts_by_email(Crm.at(spark, folder, data_dir), survivor_map)


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the contact records that refer to the same person."""
    return build_identity_clusters(read_table(spark, data_dir, "crm_contacts"))


def duplicate_opportunity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate opportunities by normalized solicitation number."""
    return find_duplicate_opportunities(
        read_table(spark, data_dir, "crm_opportunities")
    )
