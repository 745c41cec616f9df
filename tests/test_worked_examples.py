"""Test reports against hand-computed results on small synthetic datasets.

``DAY`` is Monday, 21 December 2020.
"""

from datetime import datetime, timedelta

import pytest

from feedsync import jobs
from tests.compare import assert_same_rows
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

ANN = "ann@x.example"
BOB = "bob@x.example"
CY = "cy@x.example"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables. Omitted tables are empty."""
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def notice_on_day(day_offset, landing_id, solicitation_number, *entries, **fields):
    return make_notice(
        landing_id, solicitation_number, *entries, posted_day=day(day_offset), **fields
    )


def secondary_entry(email, full_name=None, **fields):
    return make_entry(email, full_name, "secondary", **fields)


def record(record_id, solicitation_number=None, posted_day=None, **fields):
    return dict(
        record_id=record_id,
        solicitation_number=solicitation_number,
        posted_day=posted_day,
        **fields,
    )


def contact(contact_id, email, **fields):
    return {"contact_id": contact_id, "email_address": email, **fields}


def test_legacy_load_groups_null_solicitation_numbers_except_for_sources_sought(run):
    notices = [
        make_notice(1, None, make_entry(ANN), title=""),
        make_notice(2, "nan"),
        make_notice(3, None, make_entry(BOB, "bob lee"), ptype="r"),
        make_notice(4, "nan", ptype="r"),
        make_notice(5, None, ptype="k"),
    ]
    columns = "landing_id primary_landing_id title primary_last_name secondary_last_name".split()
    assert_same_rows(
        run(jobs.legacy_opportunities, notices=notices).select(
            *columns, "secondary_pos"
        ),
        [
            (1, 1, "", "Nan", "nan", None),
            (2, 1, "nan", "Nan", "nan", None),
            (4, 3, None, "Lee", None, None),
        ],
    )


def test_funnel_counts_each_stage_per_day(run):
    notices = [
        make_notice(
            1, "S-1", make_entry(ANN), secondary_entry(BOB), secondary_entry(CY), None
        ),
        make_notice(2, "S-1", make_entry(ANN.upper()), make_entry("no at sign")),
        make_notice(3, "S-1", make_entry(ANN), ptype="k"),
        make_notice(4, None, make_entry(CY), make_entry(CY, role="technical")),
        make_notice(5, "S-2", make_entry(BOB), active="yes"),
        notice_on_day(1, 6, "S-3", make_entry(BOB), ptype="g"),
    ]
    assert_same_rows(
        run(jobs.load_funnel_counts, notices=notices),
        [(DAY, 5, 4, 9, 7, 4, 2, 2 * 2 * 2 + 1, 2), (day(1), 1, 0, 0, 0, 0, 0, 0, 0)],
    )


def test_notice_uses_its_own_first_contacts_and_preserves_null_fields(run):
    entries = (
        make_entry("none"),
        make_entry(ANN),
        make_entry(BOB, "Bob", phone="1"),
        secondary_entry(CY, "Cy"),
        secondary_entry(ANN),
    )
    notices = [
        make_notice(1, None, *entries),
        make_notice(2, "S", make_entry(BOB)),
        make_notice(3, "S", secondary_entry(CY)),
    ]
    assert_same_rows(
        run(jobs.own_contact_opportunities, notices=notices).drop("title"),
        [
            (1, None, ANN, None, None, CY, None, "Cy", 2),
            (2, "S", BOB, None, None, None, None, None, 0),
        ],
    )


def test_feed_history_orders_by_type_then_archive_before_pages(run):
    notices = [
        make_notice(9, "A"),
        make_notice(8, "B", ptype="a"),
        make_notice(7, "C", ptype="g"),
        notice_on_day(1, 6, "D"),
    ]
    pages = [
        make_page(2, raw_notice(5), None),
        make_page(3, raw_notice("E"), ptype="r"),
        make_page(1, body="{"),
    ]
    history_df = run(jobs.union_feed_history, notices=notices, feed_pages=pages)
    assert_same_rows(
        history_df.select(
            "posted_day", "day_order", "source_id", "pos", "solicitation_number"
        ),
        [
            (DAY, 1, 3, 0, "E"),
            (DAY, 2, 9, 0, "A"),
            (DAY, 3, 2, 0, "5"),
            (DAY, 4, 2, 1, None),
            (DAY, 5, 8, 0, "B"),
            (day(1), 1, 6, 0, "D"),
        ],
    )


def test_run_date_ends_at_midnight(run):
    end_of_day = datetime(2020, 12, 22, 23, 59, 59, 999_999)
    midnight = datetime(2020, 12, 23)
    notices = [
        notice_on_day(n, i, None, fetched_at=end_of_day)
        for i, n in enumerate([0, 1, -3, -3, -1])
    ]
    assert_same_rows(
        run(
            jobs.request_windows,
            notices=[*notices, notice_on_day(1, 9, None, fetched_at=midnight)],
        ),
        [
            (day(1), DAY, "12/21/2020", 1, 3, 1, 2, 3),
            (day(2), day(1), "12/22/2020", 1, 0, 0, 0, None),
        ],
    )


def test_empty_page_covers_slice_but_malformed_page_does_not(run):
    pages = [
        make_page(1, posted_day=day(3)),
        *[make_page(i, body="", posted_day=day(i)) for i in (2, 4)],
    ]
    gaps_df = run(
        jobs.missed_slices,
        notices=[make_notice(1, None, active="No")],
        feed_pages=pages,
    )
    assert_same_rows(
        gaps_df,
        [
            ("o", day(1), day(2), 2, "12/22/2020", "12/23/2020", 1),
            ("o", day(4), day(4), 1, "12/25/2020", "12/25/2020", 1),
            *[
                (ptype, DAY, day(4), 5, "12/21/2020", "12/25/2020", 0)
                for ptype in "rpksua"
            ],
        ],
    )


def test_overflow_solicitation_may_be_delivered_in_another_slice(run):
    solicitation_numbers = ["first"] * 1000 + [
        "first",
        "elsewhere",
        "gone",
        "gone",
        None,
    ]
    notices = [make_notice(i, number) for i, number in enumerate(solicitation_numbers)]
    assert_same_rows(
        run(
            jobs.slice_overflow, notices=[*notices, notice_on_day(1, 5000, "elsewhere")]
        ),
        [(DAY, "o", 1005, 2, 5, 2, 1), (day(1), "o", 1, 1, 0, 0, 0)],
    )


def test_schema_drift_distinguishes_missing_keys_from_null_values(run):
    pages = [
        make_page(1, {"title": None}, {"title": 1}, {"title": "x"}, 5),
        make_page(2, {"Title": []}),
    ]
    drift_df = run(
        jobs.schema_drift_report, feed_pages=[*pages, make_page(3, posted_day=day(1))]
    )
    assert drift_df.count() == 17
    assert_same_rows(
        drift_df.filter("json_key IN ('title', 'Title', 'office')"),
        [
            (DAY, "title", True, 3, 1, 1, "number,string", 1),
            (DAY, "Title", False, 1, 3, 0, "array", 1),
            (DAY, "office", True, 0, 4, 0, "", 2),
        ],
    )


def test_completeness_counts_only_spaces_as_blank_and_invalid_email_as_populated(run):
    titles = [None, "  ", "nan", "\t"]
    entries = make_entry("none"), make_entry(ANN, phone="1")
    notices = [
        make_notice(i, None, *entries, title=title) for i, title in enumerate(titles)
    ]
    profile_df = run(jobs.field_completeness, notices=notices).drop(
        "posted_day", "ptype"
    )
    assert_same_rows(
        profile_df.filter("field_name IN ('title', 'primary_email', 'primary_phone')"),
        [
            ("title", 4, 1, 1, 0.5, False),
            ("primary_email", 4, 0, 0, 1.0, False),
            ("primary_phone", 4, 4, 0, 0.0, True),
        ],
    )


def test_fanout_audit_counts_contacts_joined_from_other_notices(run):
    notices = [
        make_notice(1, "", make_entry(ANN), make_entry(ANN.upper())),
        make_notice(2, "", make_entry(BOB), secondary_entry(CY)),
        make_notice(3, ""),
        make_notice(4, "", make_entry(ANN), ptype="k"),
    ]
    assert_same_rows(
        run(jobs.join_fanout_audit, notices=notices), [(DAY, "o", "", 3, 3, 1, 9, 2, 4)]
    )


def test_email_variants_collide_only_within_same_day(run):
    notices = [
        make_notice(
            1,
            None,
            make_entry(ANN),
            make_entry(f" {ANN}"),
            make_entry(f"{ANN}\t"),
            secondary_entry(BOB.upper()),
        ),
        notice_on_day(
            1,
            2,
            None,
            make_entry(ANN.upper()),
            make_entry(ANN.upper()),
            make_entry(BOB),
        ),
        notice_on_day(2, 3, None, make_entry(ANN)),
    ]
    assert_same_rows(
        run(jobs.email_case_collisions, notices=notices), [(ANN, 3, 5, ANN.upper(), 1)]
    )


def test_unloaded_secondary_contact_uses_latest_non_empty_values(run):
    notices = [
        make_notice(
            9,
            "S-1",
            secondary_entry(ANN, "Old", phone="1"),
            secondary_entry(BOB),
            secondary_entry(CY),
        ),
        notice_on_day(
            1,
            1,
            None,
            secondary_entry(ANN.upper(), "New"),
            secondary_entry(ANN, "", phone=""),
            make_entry(BOB),
        ),
    ]
    contacts = [contact(1, CY.upper())]
    assert_same_rows(
        run(jobs.unloaded_secondary_contacts, notices=notices, crm_contacts=contacts),
        [(ANN, 2, 1, day(1), "New", "1")],
    )


def test_opportunity_preview_uses_latest_upload_and_skips_newer_records(run):
    uploads = [
        make_upload(1, solicitation_number="S", title="loses"),
        make_upload(2, solicitation_number="S", title="New", office="O"),
        make_upload(3, day(-1), solicitation_number="S", title="older"),
        make_upload(4, solicitation_number="inserted"),
    ]
    opportunities = [
        record(1, "S", DAY, title="new", department="nan"),
        record(2, "S", day(1)),
    ]
    assert_same_rows(
        run(
            jobs.import_change_preview,
            opportunity_uploads=uploads,
            crm_opportunities=opportunities,
        ),
        [
            (1, "title", "S", 2, "new", "New", "changed"),
            (1, "office", "S", 2, None, "O", "filled"),
            (1, "department", "S", 2, "nan", None, "erased"),
        ],
    )


def test_contact_preview_uses_first_upload_and_lowest_contact_id(run):
    uploads = [
        make_upload(1, email_address=ANN, city="Town"),
        make_upload(2, email_address=ANN, city="loses"),
    ]
    contacts = [
        contact(5, ANN.upper(), title="Buyer"),
        contact(6, ANN, title="untouched"),
    ]
    assert_same_rows(
        run(
            jobs.contact_change_preview, contact_uploads=uploads, crm_contacts=contacts
        ),
        [
            (5, "email_address", ANN, 1, ANN.upper(), ANN, "changed"),
            (5, "city", ANN, 1, None, "Town", "filled"),
            (5, "title", ANN, 1, "Buyer", None, "erased"),
        ],
    )


def test_contact_history_creates_new_version_when_values_revert(run):
    observations = [(0, "A"), (0, "loses"), (2, "A"), (3, None), (7, "A")]
    uploads = [
        make_upload(i, day(offset), email_address=ANN, title=title, city=str(i))
        for i, (offset, title) in enumerate(observations)
    ]
    history_df = run(jobs.contact_history, contact_uploads=uploads)
    assert_same_rows(
        history_df.select("version", "title", "valid_from", "valid_to", "days_seen"),
        [
            (1, "A", DAY, day(3), 2),
            (2, None, day(3), day(7), 1),
            (3, "A", day(7), None, 1),
        ],
    )


def test_reconciliation_reports_first_matching_outcome(run):
    feed_numbers = ["missing_in_crm", "crm_behind", "crm_ahead", "differs", "equal"]
    notices = [
        make_notice(i, number, make_entry(ANN)) for i, number in enumerate(feed_numbers)
    ]
    opportunities = [
        record(1, "only_in_crm"),
        record(2, "crm_behind", None),
        record(3, "crm_ahead", day(1)),
        record(4, "differs", DAY, active="Yes", office_city=""),
        record(5, "equal", DAY, active="Yes", primary_email="not compared"),
        record(6, "equal", day(5)),
        record(7, None),
    ]
    notices.append(make_notice(9, "only_in_crm", secondary_entry(ANN)))
    outcomes_df = run(
        jobs.reconcile_feed_with_crm, notices=notices, crm_opportunities=opportunities
    )
    expected_counts = {"missing_in_crm": 0, "equal": 2}
    assert_same_rows(
        outcomes_df.select("solicitation_number", "outcome", "crm_records"),
        [
            (outcome, outcome, expected_counts.get(outcome, 1))
            for outcome in [*feed_numbers, "only_in_crm"]
        ],
    )


def test_duplicate_records_resolve_to_latest_day_then_lowest_record_id(run):
    opportunities = [
        record(1, "s 1"),
        record(3, "S-1", DAY),
        record(2, "S-1", DAY),
        record(4, "S-2"),
    ]
    placeholders = [record(5, "N/A"), record(6, "N/A")]
    assert_same_rows(
        run(
            jobs.duplicate_opportunity_records,
            crm_opportunities=opportunities + placeholders,
        ),
        [
            (1, "s 1", "S1", 3, 2, 2),
            (2, "S-1", "S1", 3, 2, 2),
            (3, "S-1", "S1", 3, 2, 2),
        ],
    )


def test_numberless_notice_matches_only_within_90_day_lookahead(run):
    notices = [
        notice_on_day(0, 1, None, make_entry(ANN), title=" ROOF "),
        notice_on_day(-1, 2, None, make_entry(ANN), title="roof"),
        notice_on_day(91, 3, None, make_entry(ANN), title="roof"),
        notice_on_day(90, 4, None, make_entry(ANN), title=" "),
        notice_on_day(90, 8, "S-8", make_entry(ANN), title="roof"),
        notice_on_day(90, 7, "S-7", make_entry(ANN.upper()), title="Roof"),
        notice_on_day(90, 6, "S-6", make_entry(ANN), title=""),
    ]
    assert_same_rows(
        run(jobs.match_numberless_notices, notices=notices),
        [(1, 7, "S-7", 90), *[(i, None, None, None) for i in (2, 3, 4)]],
    )


def test_contact_portfolio_breaks_ties_by_naics_code_and_record_id(run):
    opportunities = [
        record(
            1, None, DAY, contact_id=1, naics_code="541330", title="loses", active="Yes"
        ),
        record(2, None, DAY, contact_id=1, naics_code="238160", title="latest"),
        record(3, None, None, contact_id=1, naics_code="1111", title="undated"),
        record(4, None, day(-5), contact_id=1),
        record(5, None, day(9), contact_id=404),
    ]
    contacts = [contact(1, ANN), contact(2, None)]
    assert_same_rows(
        run(
            jobs.contact_portfolio,
            crm_contacts=contacts,
            crm_opportunities=opportunities,
        ),
        [
            (1, ANN, 4, 1, day(-5), DAY, 2, "238160", "latest"),
            (2, None, 0, 0, None, None, 0, None, None),
        ],
    )


def test_cohort_week_runs_from_monday_to_sunday(run):
    observations = [(0, ANN), (6, BOB), (14, ANN), (20, ANN.upper()), (-1, CY), (0, CY)]
    notices = [
        notice_on_day(offset, i, None, make_entry(email))
        for i, (offset, email) in enumerate(observations)
    ]
    assert_same_rows(
        run(jobs.contact_cohorts, notices=notices),
        [
            (DAY, 0, 2, 2, 1.0),
            (DAY, 2, 1, 2, 0.5),
            (day(-7), 0, 1, 1, 1.0),
            (day(-7), 1, 1, 1, 1.0),
        ],
    )


def build_stage_notices(*stages):
    return [
        notice_on_day(offset, i, number, ptype=ptype)
        for i, (number, ptype, offset) in enumerate(stages)
    ]


def test_award_before_solicitation_does_not_end_lifecycle(run):
    stages = [("A", ptype, offset) for ptype, offset in zip("akpag", (0, 2, 2, 7, 9))]
    stages.append(("B", "a", 1))
    assert_same_rows(
        run(jobs.solicitation_lifecycle, notices=build_stage_notices(*stages)),
        [
            ("A", 4, DAY, day(7), "a>p>k", day(2), day(7), 5),
            ("B", 1, day(1), day(1), "a", None, day(1), None),
        ],
    )


def test_stage_duration_is_measured_from_first_posted_day(run):
    stages = [(number, "r", 0) for number in "ABCDE"] + [("A", "r", 30)]
    stages += [("A", "o", 0), ("B", "o", 1), ("C", "o", 4), ("D", "o", 11)]
    assert_same_rows(
        run(jobs.stage_transitions, notices=build_stage_notices(*stages)),
        [
            ("r", "o", 4, 0.8, 4.0, 2.5),
            ("r", "end", 1, 0.2, None, None),
            ("o", "end", 4, 1.0, None, None),
        ],
    )


def test_amendments_report_changes_from_previous_notice(run):
    notices = [
        notice_on_day(0, 9, "S", make_entry(ANN), title="A"),
        notice_on_day(1, 2, "S", make_entry(ANN.upper()), title="A"),
        notice_on_day(1, 3, "S", title="a", ptype="g"),
    ]
    assert_same_rows(
        run(jobs.notice_amendments, notices=notices),
        [
            (3, "title", "S", day(1), 2, "A", "a"),
            (3, "lead", "S", day(1), 2, ANN, None),
        ],
    )


def test_rollup_counts_distinct_per_level_and_separates_nulls_from_subtotals(run):
    notices = [
        make_notice(1, "S", make_entry(ANN), department="D", office="O", ptype="r"),
        make_notice(2, "S", make_entry(ANN.upper()), department="D", ptype="a"),
        make_notice(3, "T", make_entry(BOB), department="D", active="No"),
    ]
    assert_same_rows(
        run(jobs.agency_rollup, notices=notices),
        [
            (3, "D", None, "O", 1, 1, 0, 1, 1),
            (3, "D", None, None, 1, 0, 1, 1, 1),
            (2, "D", None, None, 2, 1, 1, 1, 1),
            (1, "D", None, None, 2, 1, 1, 1, 1),
            (0, None, None, None, 2, 1, 1, 1, 1),
        ],
    )


def test_industry_share_denominator_includes_codes_outside_top_five(run):
    number_code_pairs = [
        *[("S", f"10000{n}") for n in range(7)],
        ("T", "100006"),
        ("T", "100006"),
        ("U", "10"),
    ]
    notices = [
        make_notice(i, number, naics_code=code)
        for i, (number, code) in enumerate(number_code_pairs)
    ]
    assert_same_rows(
        run(jobs.top_industries_per_agency, notices=notices).drop(
            "department", "sub_tier"
        ),
        [(1, "100006", 2, 0.25), *[(n + 2, f"10000{n}", 1, 0.125) for n in range(4)]],
    )


def test_busy_day_requires_four_prior_weeks_and_count_above_twice_their_mean(run):
    day_offsets = [0] * 20 + [1] * 19 + [28] * 10 + [29] * 10
    trend_df = run(
        jobs.busy_day_trend,
        notices=[notice_on_day(n, i, None) for i, n in enumerate(day_offsets)],
    )
    metrics_by_day = {row.posted_day: row[2:] for row in trend_df.collect()}
    assert len(metrics_by_day) == 30
    assert [metrics_by_day[day(n)] for n in (0, 7, 28, 29)] == [
        (20, 20, None, False),
        (0, 19, None, False),
        (10, 10, 5.0, False),
        (10, 20, 4.75, True),
    ]


def test_solicitation_counts_as_newly_open_only_after_gap(run):
    notices = [
        notice_on_day(0, 1, "A", archive_date="2020-12-21"),
        notice_on_day(1, 2, "A", archive_date="2020-12-22"),
        notice_on_day(3, 3, "A", archive_date="9999-12-31"),
        notice_on_day(1, 4, "B", archive_date="2020-12-21"),
        notice_on_day(1, 5, "C", archive_date="12/31/2020"),
        notice_on_day(4, 6, None, ptype="g"),
    ]
    assert_same_rows(
        run(jobs.open_solicitations_per_day, notices=notices).drop("department"),
        [(DAY, 1, 1), (day(1), 1, 0), (day(3), 1, 1), (day(4), 1, 0)],
    )


def test_address_recovery_prefers_complete_over_later_blank_or_partial_address(run):
    def make_office_notice(day_offset, landing_id, office, *address_parts):
        address = dict(zip(["zipcode", "city", "state"], address_parts))
        agency = {"department": "D", "sub_tier": "S", "office": office}
        return notice_on_day(
            day_offset, landing_id, None, office_address=address, **agency
        )

    notices = [
        make_office_notice(-1, 1, "full"),
        make_office_notice(0, 2, "full", "02110", "Town", "MA"),
        make_office_notice(1, 3, "full", ""),
        make_office_notice(2, 4, "full", " ", "Elsewhere"),
        make_office_notice(3, 5, "full"),
        make_office_notice(0, 6, "partial", "", "Village"),
        make_office_notice(0, 7, "partial"),
    ]
    assert_same_rows(
        run(jobs.recover_office_addresses, notices=notices),
        [
            (1, None, None, None, None, None),
            (3, "02110", "Town", "MA", 2, 1),
            (5, "02110", "Town", "MA", 2, 3),
            (7, None, "Village", None, 6, 0),
        ],
    )


def test_new_contact_uses_earliest_notice_and_preserves_null_fields(run):
    notices = [
        notice_on_day(1, 1, "S-1", make_entry(ANN), department="D"),
        notice_on_day(0, 2, None, make_entry("none"), make_entry(ANN.upper())),
        notice_on_day(-1, 3, "S-3", make_entry(ANN), active="No"),
        make_notice(4, "S-4", make_entry(BOB)),
    ]
    assert_same_rows(
        run(
            jobs.stream_new_contacts,
            notices=notices,
            crm_contacts=[contact(1, BOB.upper())],
        ),
        [(ANN, DAY, None, None, 2)],
    )


def test_opportunity_links_to_contact_queued_within_three_days(run):
    def make_contact_upload(upload_id, email, **delay):
        queued_at = morning_after(DAY) + timedelta(**delay)
        return make_upload(upload_id, email_address=email, queued_at=queued_at)

    contact_uploads = [
        make_contact_upload(11, ANN.upper()),
        make_contact_upload(12, BOB, hours=72),
        make_contact_upload(13, CY, hours=72, microseconds=1),
        make_contact_upload(14, None),
        make_upload(15, day(-1), email_address=CY),
    ]
    opportunity_uploads = [
        make_upload(i, primary_email=email)
        for i, email in enumerate([ANN, BOB, CY, None])
    ]
    assert_same_rows(
        run(
            jobs.stream_link_uploads,
            opportunity_uploads=opportunity_uploads * 2,
            contact_uploads=contact_uploads,
        ),
        [
            (0, 11, "ready", 0),
            (1, 12, "waited", 72 * 3600),
            (2, None, "unlinked", None),
            (3, None, "unlinked", None),
        ],
    )


def test_solicitation_status_uses_latest_notice_by_day_then_type(run):
    notices = [
        notice_on_day(0, 9, "S", ptype="a", title="award"),
        notice_on_day(1, 1, "S", ptype="k", active="No"),
        notice_on_day(1, 2, "S", ptype="r", title="loses"),
        notice_on_day(1, 3, "S", ptype="r"),
        notice_on_day(5, 4, "S", ptype="g"),
    ]
    assert_same_rows(
        run(jobs.stream_solicitation_status, notices=notices),
        [("S", "k", day(1), None, "No", DAY, 4, 3, True)],
    )


def test_notice_is_counted_in_seven_sliding_windows(run):
    activity_df = run(
        jobs.stream_agency_activity,
        notices=build_stage_notices(("A", "r", 0), ("B", "a", 6)),
    )
    expected_counts = [(1, 1, 0)] * 6 + [(2, 1, 1)] + [(1, 0, 1)] * 6
    assert_same_rows(
        activity_df,
        [
            (None, day(n), day(n + 6), *counts)
            for n, counts in enumerate(expected_counts, -6)
        ],
    )
