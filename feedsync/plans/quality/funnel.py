"""Audits of dropped notices and join fan-out. Opportunities are counted without being built."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    posexplode_outer,
    size,
    transform,
    when,
)

from feedsync.functions.notices import (
    entry_count,
    is_active,
    has_solicitation_number,
    is_loadable,
    has_ranked_ptype,
    is_selected,
    role_emails,
)
from feedsync.functions.text import is_valid_email
from feedsync.operators.joins import lookup_join
from feedsync.plans.load.opportunities import count_opportunity_rows, with_role_counts
from feedsync.schemas import PAIRING_KEY, SLICE_KEY
from feedsync.session import resolve_output_folder
from feedsync.sinks.versioned import VersionedTable
from feedsync.sources.tables import read_table


def find_dropped_notices(notices: DataFrame) -> DataFrame:
    """Return the full notices that produce no opportunity, with the first applicable ``reason``.

    A loadable notice without a valid primary email is still loaded if another loadable notice with
    the same pairing key has one.
    """
    is_loadable_with_primary = is_loadable() & (size(role_emails("primary")) > 0)
    loaded_keys = (
        notices.filter(is_loadable_with_primary).select(*PAIRING_KEY).distinct()
    )
    dropped = lookup_join(
        notices.filter(~is_loadable_with_primary).withColumn("pairable", is_loadable()),
        loaded_keys.withColumn("pairable", lit(True)),
        [*PAIRING_KEY, "pairable"],
        "left_anti",
    )
    reason = (
        when(~has_ranked_ptype(), "other_type")
        .when(~is_active(), "inactive")
        .when(~has_solicitation_number(), "no_number")
        .when(entry_count() == 0, "no_contacts")
        .when(array_contains("point_of_contact.type", "primary"), "bad_email")
        .otherwise("no_primary")
    )
    return dropped.select(*notices.columns, reason.alias("reason"))


def compute_load_funnel(notices: DataFrame) -> DataFrame:
    """Return daily input and output counts for each stage of the load."""
    stage_counts = {
        "selected": lit(1),
        "entries": entry_count(),
        "valid_entries": array_size(F.filter("point_of_contact.email", is_valid_email)),
        "primaries": col("primaries"),
        "secondaries": col("secondaries"),
    }
    per_notice = with_role_counts(notices).select(
        *PAIRING_KEY,
        *[
            coalesce(when(is_selected(), n), lit(0)).alias(name)
            for name, n in stage_counts.items()
        ],
    )
    sum_exprs = [F.sum(name).alias(name) for name in stage_counts]
    per_solicitation = per_notice.groupBy(*PAIRING_KEY).agg(
        count("*").alias("fetched"), *sum_exprs
    )
    sent_count = count_opportunity_rows(
        col("selected"), col("primaries"), col("secondaries")
    )
    per_day = per_solicitation.groupBy("posted_day").agg(
        F.sum("fetched").alias("fetched"),
        *sum_exprs,
        F.sum(when(has_solicitation_number(), sent_count).otherwise(0)).alias(
            "opportunities_sent"
        ),
    )
    contact_counts = (
        notices.filter(is_loadable())
        .select("posted_day", explode(role_emails("primary")).alias("email"))
        .groupBy("posted_day")
        .agg(count_distinct("email").alias("contacts_sent"))
    )
    return per_day.join(contact_counts, "posted_day", "left").fillna(
        0, ["contacts_sent"]
    )


def compute_join_fanout(notices: DataFrame) -> DataFrame:
    """Return fan-out metrics for solicitation numbers with multiple opportunities in a slice.

    ``foreign_pairs`` counts all (notice, primary email) pairs, minus those listed on the notices.
    """
    notice_emails = array_distinct(transform(role_emails("primary"), lower))
    exploded = with_role_counts(notices.filter(is_loadable())).select(
        *PAIRING_KEY,
        "primaries",
        "secondaries",
        posexplode_outer(notice_emails).alias("i", "email"),
    )
    is_first_notice_row = coalesce("i", lit(0)) == 0
    notice_count = count_if(is_first_notice_row)
    primary_count = F.sum(when(is_first_notice_row, col("primaries")))
    secondary_count = F.sum(when(is_first_notice_row, col("secondaries")))
    email_count = count_distinct("email")
    per_solicitation = exploded.groupBy(*PAIRING_KEY).agg(
        notice_count.alias("notice_count"),
        primary_count.alias("primaries"),
        secondary_count.alias("secondaries"),
        count_opportunity_rows(notice_count, primary_count, secondary_count).alias(
            "opportunity_rows"
        ),
        email_count.alias("primary_emails"),
        (notice_count * email_count - count("email")).alias("foreign_pairs"),
    )
    return per_solicitation.filter(col("opportunity_rows") > 1)


def rejected_notices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every notice that the load silently drops, and return the rejection reasons."""
    quarantine = VersionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/rejected_notices"
    )
    rejected = quarantine.write(
        find_dropped_notices(read_table(spark, data_dir, "notices"))
    )
    return rejected.select("landing_id", *SLICE_KEY, "solicitation_number", "reason")


def load_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of notices and contact entries at each load stage, and of rows sent."""
    return compute_load_funnel(read_table(spark, data_dir, "notices"))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find solicitation numbers whose duplicates cause join fan-out or misattributed contacts."""
    return compute_join_fanout(read_table(spark, data_dir, "notices"))
