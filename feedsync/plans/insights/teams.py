"""Infer buyer teams from contact co-occurrence on notices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bit_xor,
    coalesce,
    col,
    count,
    explode_outer,
    get,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
    zip_with,
)

from feedsync.functions.text import is_full_match
from feedsync.operators.components import connected_components
from feedsync.operators.joins import lookup_join, salted_join
from feedsync.schemas import ROLES
from feedsync.session import materialize, run_concurrently
from feedsync.sources.tables import read_table


def _build_memberships(notices: DataFrame) -> DataFrame:
    """Return one row per distinct roster and ``member``, with roster hash, size and first member.

    A roster is the set of contacts on a notice. Most notices duplicate an existing roster.
    """
    emails = zip_with(
        "point_of_contact.type",
        "point_of_contact.email",
        lambda role, email: when(role.isin(ROLES), lower(trim(email))),
    )
    members = F.filter(emails, lambda email: is_full_match(email, "[^ @]++@[^ @]++"))
    rosters = notices.select(
        sort_array(array_distinct(members)).alias("members")
    ).distinct()
    return (
        rosters.withColumn("roster", sha2(array_join("members", " "), 256))
        .withColumns({"first": get("members", 0), "size": size("members")})
        .select("roster", "first", "size", explode_outer("members").alias("member"))
        .filter(col("member").isNotNull())
    )


def _count_colleagues(memberships: DataFrame) -> DataFrame:
    """Count each member's distinct direct ``colleagues`` without self-joining large rosters.

    A member's largest roster (``home``) is counted by its size alone. The extra members on another
    roster are computed once per (``home``, ``roster``) pair, so near-duplicate rosters are cheap.
    Members with identical sets of rosters are collapsed into one group (``circle``), keyed by a
    128-bit hash of those rosters, and are joined and counted as a unit.
    """
    hash_parts = [bit_xor(xxhash64(lit(seed), "roster")) for seed in (0, 1)]
    members = memberships.groupBy("member").agg(
        struct(*hash_parts).alias("circle"),
        F.max(struct("size", "roster")).alias("home"),
    )
    groups = members.groupBy("circle", col("home.roster").alias("home")).agg(
        F.min("member").alias("member"), count("*").alias("people")
    )
    group_memberships = materialize(
        lookup_join(memberships, groups, ["member"], "inner")
    )
    roster_groups = group_memberships.select(
        "roster", col("circle").alias("other"), "people"
    )
    other_rosters = group_memberships.filter(col("roster") != col("home")).select(
        "circle", "home", "roster"
    )
    candidates = salted_join(
        other_rosters.drop("circle").distinct(), roster_groups, ["roster"], "home"
    )
    home_groups = roster_groups.select(col("roster").alias("home"), "other")
    extra_groups = materialize(
        lookup_join(candidates, home_groups, ["home", "other"], "left_anti")
    )
    extra_counts = (
        salted_join(other_rosters, extra_groups, ["home", "roster"], "circle")
        .select("circle", "other", "people")
        .distinct()
        .groupBy("circle")
        .agg(F.sum("people").alias("outsiders"))
    )
    colleague_count = (col("home.size") - 1 + coalesce("outsiders", lit(0))).alias(
        "colleagues"
    )
    return lookup_join(members, extra_counts, ["circle"]).select(
        "member", colleague_count
    )


def assign_teams(notices: DataFrame) -> DataFrame:
    """Assign each member to a team: their connected component in the co-occurrence graph."""
    memberships = materialize(_build_memberships(notices))
    edges = memberships.select(col("member").alias("a"), col("first").alias("b"))
    colleague_counts, components = run_concurrently(
        lambda: _count_colleagues(memberships), lambda: connected_components(edges)
    )
    return colleague_counts.join(
        components.withColumnRenamed("node", "member"), "member", "left"
    ).select(
        col("member").alias("email_key"),
        coalesce("component", "member").alias("team_key"),
        coalesce("size", lit(1)).alias("team_size"),
        "colleagues",
    )


def contact_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into teams to avoid duplicate outreach to the same team."""
    return assign_teams(read_table(spark, data_dir, "notices"))
