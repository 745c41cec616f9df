"""Tests for email suppression, awards and vendor matching. All people and firms are fictional."""

import logging

from feedsync import jobs
from feedsync.sinks.daily import DayPartitionedTable
from tests.compare import assert_same_rows, read_sent_batches
from tests.rows import (
    DAY,
    day,
    make_entry,
    write_tables,
    morning_after,
    make_notice,
    make_page,
    raw_notice,
    make_upload,
)


def make_feedback(feedback_id, email, reason, day_offset=0):
    return {
        "feedback_id": feedback_id,
        "email_address": email,
        "reason": reason,
        "event_day": day(day_offset),
    }


def make_award_notice(number, vendor, amount=None, **fields):
    return raw_notice(
        number, award={"awardee": {"name": vendor}, "amount": amount}, **fields
    )


def test_only_later_opt_in_clears_suppression(spark, tmp_path):
    feedback = [
        make_feedback(1, " BACK@x.example", "opt_out", -2),
        make_feedback(2, "back@x.example", "opt_in", -1),
        make_feedback(3, "tie@x.example", "opt_in"),
        make_feedback(4, "tie@x.example", "hard_bounce"),
        make_feedback(5, "again@x.example", "opt_out", -9),
        make_feedback(6, "again@x.example", "opt_in", -8),
        make_feedback(7, "again@x.example", "opt_out", -7),
        make_feedback(8, "soft@x.example", "soft_bounce"),
        make_feedback(9, " ", "opt_out"),
    ]
    emails = [
        "back@x.example",
        "Tie@x.example ",
        "again@x.example",
        "soft@x.example",
        "",
        None,
    ]
    uploads = [make_upload(i, email_address=email) for i, email in enumerate(emails)]
    data_dir = write_tables(
        tmp_path, mail_feedback=feedback, contact_uploads=uploads * 2
    )
    assert_same_rows(
        jobs.suppress_opted_out_contacts(spark, data_dir).drop(
            "target", "email_address"
        ),
        [
            (0, False, None, None),
            (1, True, "hard_bounce", DAY),
            (2, True, "opt_out", day(-7)),
            (3, False, None, None),
            (4, False, None, None),
        ],
    )


def test_newly_suppressed_email_is_removed_from_payloads_and_audiences(
    spark, tmp_path, caplog
):
    def run_and_count_outputs():
        jobs.suppress_opted_out_contacts(spark, data_dir, data_dir)
        audience_table = DayPartitionedTable(
            spark, f"{data_dir}/audiences", day="campaign_date"
        )
        return len(read_sent_batches(tmp_path / "contact_payloads", DAY)), len(
            audience_table.folders()
        )

    data_dir = write_tables(
        tmp_path,
        contact_uploads=[make_upload(1, email_address="a@x.example")],
        notices=[make_notice(1, "S-1", make_entry("a@x.example"), ptype="r")],
    )
    assert run_and_count_outputs() == (1, 1)
    write_tables(data_dir, mail_feedback=[make_feedback(1, "a@x.example", "opt_out")])
    with caplog.at_level(logging.INFO, "feedsync"):
        assert run_and_count_outputs() == (0, 0)
    assert {
        f"{target}: 0 kept and 1 suppressed" for target in ("payload", "audience")
    } <= {*caplog.messages}


def test_build_awards_keeps_latest_fetch_per_link_and_is_idempotent(spark, tmp_path):
    refetched_at = morning_after(day(3))
    pages = [
        make_page(
            1,
            make_award_notice("S-1", "Late", "012.50", uiLink="u"),
            ptype="a",
            fetched_at=refetched_at,
        ),
        make_page(
            2,
            make_award_notice("S-1", "Early", 1, uiLink="u"),
            raw_notice("S-2", award=None),
            ptype="a",
        ),
        make_page(
            3,
            make_award_notice(None, 7, "1,200"),
            make_award_notice(None, " Acme", -1e22),
            ptype="a",
        ),
        make_page(4, make_award_notice("S-3", "Of another type")),
        make_page(5, body="<html>", ptype="a"),
    ]
    opportunities = [
        {"record_id": i, "solicitation_number": n} for i, n in [(8, "S-1"), (6, "S-1")]
    ]
    data_dir = write_tables(
        tmp_path, feed_pages=pages, crm_opportunities=[*opportunities, {"record_id": 1}]
    )
    for _ in range(2):
        awards_df = jobs.build_awards(spark, data_dir, data_dir)
    assert_same_rows(
        awards_df.select("page_id", "pos", "vendor_name", "amount", "record_id"),
        [
            (1, 0, "Late", 12.5, 6),
            (3, 0, None, None, None),
            (3, 1, " Acme", -1e22, None),
        ],
    )
    quarantined_df = DayPartitionedTable(spark, f"{data_dir}/bad_award_pages").read()
    assert_same_rows(quarantined_df.select("page_id"), [(5,)])


def test_vendor_matches_rank_by_department_awards_then_recency(spark, tmp_path):
    def make_candidate_notice(
        landing_id, number, day_offset, department="other", **fields
    ):
        fields = {"naics_code": "541330", "department": department, **fields}
        return make_notice(landing_id, number, posted_day=day(day_offset), **fields)

    notices = [
        make_candidate_notice(1, "old but at home", -50, "home"),
        *[make_candidate_notice(10 + n, f"N-{n}", -n) for n in range(2, 8)],
        make_candidate_notice(2, "won", 0, "home"),
        make_candidate_notice(3, "closed", 0, "home", archive_date="2020-12-21"),
        make_candidate_notice(4, "awarded", -9, ptype="a"),
        make_candidate_notice(5, "awarded", 0, "home"),
        make_candidate_notice(6, "too late", 1, "home"),
        make_candidate_notice(7, "other industry", 0, "home", naics_code="238160"),
    ]
    award_page = make_page(
        1,
        make_award_notice("won", "Acme", naicsCode=541330, department="home"),
        ptype="a",
    )
    data_dir = write_tables(tmp_path, notices=notices, feed_pages=[award_page])
    matches_df = jobs.match_vendors_to_opportunities(spark, data_dir, day(1), top=3)
    assert_same_rows(
        matches_df.select(
            "match_rank", "solicitation_number", "industry_awards", "department_awards"
        ),
        [(1, "old but at home", 1, 1), (2, "N-2", 1, 0), (3, "N-3", 1, 0)],
    )
