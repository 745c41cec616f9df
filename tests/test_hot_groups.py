"""Tests for skewed groups too large for all-pairs comparison. All emails are synthetic."""

from collections import Counter

from feedsync.plans.crm.duplicates import build_identity_clusters
from feedsync.plans.crm.links import find_typo_candidates
from feedsync.plans.insights.teams import assign_teams
from tests.compare import assert_same_rows
from tests.rows import make_entry, make_dataframe, make_notice


def test_assign_teams_scales_to_large_contact_lists(spark):
    def make_team_notice(landing_id, names):
        return make_notice(
            landing_id, None, *[make_entry(f"{name}@x.example") for name in names]
        )

    # Two large, near-identical contact lists, plus one whose members each also appear in a pair.
    notices = [
        make_team_notice(-1, range(20_000)),
        make_team_notice(-2, range(1, 20_001)),
    ]
    notices.append(make_team_notice(-3, (f"a{i}" for i in range(10_000))))
    notices += [make_team_notice(i, [f"a{i}", f"b{i}"]) for i in range(10_000)]
    team_rows = (
        assign_teams(make_dataframe(spark, "notices", notices))
        .drop("email_key")
        .collect()
    )
    assert Counter(map(tuple, team_rows)) == {
        ("0@x.example", 20_001, 20_000): 19_999,
        ("0@x.example", 20_001, 19_999): 2,
        ("a0@x.example", 20_000, 10_000): 10_000,
        ("a0@x.example", 20_000, 1): 10_000,
    }


def test_assign_teams_scales_to_many_overlapping_contact_lists(spark):
    # Each notice omits a different contact, so no two contacts appear on the same set of notices.
    contacts_expr = """transform(
        array_remove(sequence(0L, 799L), id),
        i -> named_struct('type', 'secondary', 'email', i || '@x.example'))"""
    notices_df = spark.range(800).selectExpr(f"{contacts_expr} AS point_of_contact")
    team_counts_df = (
        assign_teams(notices_df).groupBy("team_key", "team_size", "colleagues").count()
    )
    assert_same_rows(team_counts_df, [("0@x.example", 800, 799, 800)])


def test_many_contacts_sharing_an_email_form_one_cluster(spark):
    contacts = [
        {"contact_id": i, "email_address": "desk@x.example"} for i in range(50_000)
    ]
    clusters_df = build_identity_clusters(
        make_dataframe(spark, "crm_contacts", contacts)
    )
    assert_same_rows(
        clusters_df.groupBy("cluster_id", "cluster_size").count(), [(0, 50_000, 50_000)]
    )


def test_typo_matching_scales_to_large_domains_and_long_emails(spark):
    long_local_part = "ab" * 2000
    contact_emails = [f"k{i}k@x.example" for i in range(20_000)] + [
        f"{long_local_part}@x.example"
    ]
    orphan_emails = [f"o{i}o@x.example" for i in range(20_000)]
    orphan_emails += ["k12345@x.example", f"{long_local_part}c@x.example"]
    candidates_df = find_typo_candidates(
        make_dataframe(
            spark,
            "crm_opportunities",
            [{"primary_email": email} for email in orphan_emails],
        ),
        make_dataframe(
            spark,
            "crm_contacts",
            [{"email_address": email} for email in contact_emails],
        ),
    )
    assert_same_rows(
        candidates_df.select("orphan_email", "candidate_email"),
        [
            ("k12345@x.example", "k12345k@x.example"),
            ("k12345@x.example", "k1234k@x.example"),
        ]
        + [(orphan_emails[-1], contact_emails[-1])],
    )
