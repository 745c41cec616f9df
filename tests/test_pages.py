"""Tests for decoding raw feed pages. All malformed bodies are synthetic."""

import json
import random

import pytest

from feedsync import jobs
from feedsync.errors import BadPageError
from feedsync.plans.feed.flatten import flatten_notices
from feedsync.plans.feed.ingest import ingest_pages
from feedsync.plans.quality.pages import validate_pages
from feedsync.sinks.daily import DayPartitionedTable
from feedsync.sources.pages import (
    decode_pages,
    decode_and_cache,
    page_notices,
    read_pages,
)
from tests.compare import assert_same_rows
from tests.rows import (
    DAY,
    day,
    make_dataframe,
    write_tables,
    write_page_files,
    make_notice,
    make_page,
    make_raw_entry,
    raw_notice,
)

VALID_PAGE_BODY = '{"opportunitiesData": [{"title": "x"}]}'


def create_pages_df(spark, *bodies):
    return make_dataframe(
        spark, "feed_pages", [make_page(i, body=body) for i, body in enumerate(bodies)]
    )


def test_validate_pages_requires_exactly_one_strict_json_value(spark):
    expected_statuses = {
        VALID_PAGE_BODY: "ok",
        f" \n{VALID_PAGE_BODY}\r\n": "ok",
        '{"opportunitiesData": [{"a": 1, "a": 2}]}': "ok",
        '{"opportunities\\u0044ata": [5]}': "ok",
        '{"opportunitiesData": []}': "empty",
        VALID_PAGE_BODY + VALID_PAGE_BODY: "malformed",
        VALID_PAGE_BODY + ",1": "malformed",
        VALID_PAGE_BODY + ",1] and more": "malformed",
        VALID_PAGE_BODY + "]": "malformed",
        "[" + VALID_PAGE_BODY: "malformed",
        VALID_PAGE_BODY[:-1]: "malformed",
        VALID_PAGE_BODY.replace('"', "'"): "malformed",
        '{"opportunitiesData": [NaN]}': "malformed",
        '{"opportunitiesData": [1,]}': "malformed",
        '{"skipped": [NaN], "opportunitiesData": []}': "malformed",
        '{"skipped": {"a": "\\q"}, "opportunitiesData": []}': "malformed",
        '{"skipped": "line\nbreak", "opportunitiesData": []}': "malformed",
        '{"skipped": 01, "opportunitiesData": []}': "malformed",
        VALID_PAGE_BODY + ',{"_checksum": "0"}]}': "malformed",
        '{}],"list":[' + VALID_PAGE_BODY: "malformed",
        '{}],"list":[{},' + VALID_PAGE_BODY: "malformed",
        '{"opportunitiesData": [{"title": 0%s}]}' % ("1" * 40): "malformed",
        '{"opportunitiesData": [{%s: 1}]}' % ("1" * 40): "malformed",
        '{"opportunitiesData": ""}': "no_data",
        '{"opportunitiesData": {"title": "x"}}': "no_data",
        '{"_checksum": [], "_misfit": 1, "opportunitiesData": [null]}': "ok",
        " ": "malformed",
        "5": "no_data",
        "null": "no_data",
        json.dumps(VALID_PAGE_BODY): "no_data",
        f"[{VALID_PAGE_BODY}]": "no_data",
        "": "no_body",
        None: "no_body",
    }
    results = (
        validate_pages(create_pages_df(spark, *expected_statuses))
        .orderBy("page_id")
        .collect()
    )
    assert (
        dict(zip(expected_statuses, (row.verdict for row in results)))
        == expected_statuses
    )


def reference_page_status(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return "malformed", None
    notices = parsed.get("opportunitiesData") if isinstance(parsed, dict) else None
    if not isinstance(notices, list):
        return "no_data", None
    return "ok" if notices else "empty", len(notices)


def test_validate_pages_matches_python_parser_on_fuzzed_bodies(spark):
    rng = random.Random(7)
    notice = raw_notice(
        "é\n", make_raw_entry("a"), None, officeAddress={"city": -1.5e3}, x=[{}, True]
    )
    valid_body = json.dumps(
        {"limit": 10, "opportunitiesData": [notice, {}], "more": {"a": ["\\"]}}
    )
    fuzz_tokens = [
        *"{}[]\",:\\' 0-.e/\t\n\x00\xa0\ufeff",
        "",
        "",
        "null",
        "[]",
        "{}",
        '""',
    ]
    bodies = []
    for _ in range(6000):
        body = valid_body
        for _ in range(rng.randint(1, 2)):
            start = rng.randint(0, len(body))
            body = (
                body[:start]
                + rng.choice(fuzz_tokens)
                + body[start + rng.choice([0, 1, 1, 4, 20]) :]
            )
        bodies.append(body)
    results = validate_pages(create_pages_df(spark, *bodies)).collect()
    assert_same_rows(
        [(bodies[row.page_id], row.verdict, row.notice_count) for row in results],
        [(body, *reference_page_status(body)) for body in bodies],
    )


def test_page_at_notice_limit_is_flagged(spark):
    pages_df = make_dataframe(
        spark, "feed_pages", [make_page(1, *[{}] * 999), make_page(2, *[{}] * 1000)]
    )
    assert_same_rows(
        validate_pages(pages_df).select("page_id", "at_limit"), [(1, False), (2, True)]
    )


def test_schema_mismatch_does_not_affect_other_fields_or_notices(spark):
    mistyped_notice = raw_notice(
        7, officeAddress="none", pointOfContact={"email": "a@x.example"}, title=True
    )
    pages_df = make_dataframe(
        spark,
        "feed_pages",
        [make_page(1, 5, mistyped_notice, raw_notice("007", Title="wrong case"))],
    )
    assert_same_rows(
        page_notices(decode_pages(pages_df)).select(
            "pos", "solicitation_number", "title"
        ),
        [(0, None, None), (1, "7", "true"), (2, "007", None)],
    )


def test_cache_distinguishes_null_notice_from_empty_page(spark):
    pages = [
        make_page(1, None, raw_notice("S-1")),
        make_page(2),
        make_page(3, body="<html>"),
        make_page(4, None),
    ]
    pages_df = make_dataframe(spark, "feed_pages", pages)
    with decode_and_cache(pages_df) as decoded:
        assert_same_rows(decoded.notices, page_notices(decode_pages(pages_df)))
        assert_same_rows(
            decoded.pages.select("page_id", "verdict", "body"),
            [
                (1, "ok", None),
                (2, "empty", None),
                (3, "malformed", "<html>"),
                (4, "ok", None),
            ],
        )


def test_integers_and_booleans_are_decoded_as_strings(spark):
    expected_by_literal = {
        "-0": "0",
        **{literal: literal for literal in ("0", "-17", "9" * 45, "true")},
    }
    notices_json = ", ".join(
        f'{{"title": {literal} }}' for literal in expected_by_literal
    )
    decoded_df = decode_pages(
        create_pages_df(spark, f'{{"opportunitiesData": [{notices_json}]}}')
    )
    assert [row.title for row in page_notices(decoded_df).collect()] == list(
        expected_by_literal.values()
    )


def test_large_integer_keeps_precision_in_page_with_schema_mismatch(spark):
    digits = "1234567890" * 4 + "1"
    body = f'{{"opportunitiesData": [5, {{"title": {digits}, "office": "a\\" {digits},"}}]}}'
    notices_df = page_notices(decode_pages(create_pages_df(spark, body))).filter(
        "pos = 1"
    )
    assert_same_rows(notices_df.select("title", "office"), [(digits, f'a" {digits},')])


def test_flatten_notices_preserves_numeric_precision(spark):
    numbers = [
        "1234567890" * 4 + "1",
        "-1e400",
        "2.5E-400",
        "0." + "3" * 50,
        "7",
        "-0.5",
    ]
    fields_json = ", ".join(f'"n{i}": {number} ' for i, number in enumerate(numbers))
    body = f'{{"opportunitiesData": [{{"text": "1e400,", "list": [1e400], {fields_json}}}]}}'
    assert_same_rows(
        flatten_notices(create_pages_df(spark, body)).select("kind", "field_value"),
        [
            ("string", "1e400,"),
            ("array", None),
            *[("number", number) for number in numbers],
        ],
    )


def test_flatten_notices_handles_deep_nesting_and_deduplicates_paths(spark):
    deeply_nested = 1.5
    for _ in range(60):
        deeply_nested = {"d": deeply_nested}
    duplicate_path_notice = {
        "a": {"b": "x"},
        "a.b": "x",
        "empty": {},
        "list": [{"c": 1}, 2],
        "gone": None,
    }
    flat_df = flatten_notices(
        make_dataframe(
            spark,
            "feed_pages",
            [make_page(1, deeply_nested, duplicate_path_notice, "text", None)],
        )
    )
    assert_same_rows(
        flat_df.drop("page_id"),
        [
            (0, ".".join("d" * 60), "number", "1.5", None),
            (1, "a.b", "string", "x", None),
            (1, "list", "array", None, 2),
            (1, "gone", "null", None, None),
        ],
    )


def test_json_source_matches_table_schema_and_rows(spark, tmp_path):
    rows = [
        make_page(
            3, body=json.dumps({"opportunitiesData": [raw_notice("Ö-1")]}, indent=2)
        ),
        make_page(12, body="<html>", ptype="r", posted_day=day(-1)),
        make_page(13, body="", ptype="r", posted_day=day(-1)),
        make_page(14, body="", ptype="k", posted_day=day(-2)),
    ]
    columns = ["page_id", "posted_day", "ptype", "body"]
    pages_df = read_pages(spark, write_page_files(tmp_path, rows), "json")
    assert pages_df.dtypes == make_dataframe(spark, "feed_pages", rows).dtypes
    assert_same_rows(
        pages_df.select(columns), [[row[c] for c in columns] for row in rows]
    )


@pytest.fixture
def landed(spark, tmp_path):
    notice = raw_notice(
        "S-1", make_raw_entry("a@x.example", "Ann Lee"), make_raw_entry("b@x.example")
    )
    return write_tables(
        tmp_path / "in",
        feed_pages=[make_page(1, notice), make_page(2, body=VALID_PAGE_BODY[:-2])],
    )


def test_ingest_preserves_contacts_quarantines_bad_pages_and_is_idempotent(
    spark, tmp_path, landed
):
    for _ in range(2):
        jobs.ingest_feed_pages(spark, landed, str(tmp_path))
    (stored_notice,) = (
        DayPartitionedTable(spark, f"{tmp_path}/page_notices").read().collect()
    )
    assert [contact.full_name for contact in stored_notice.point_of_contact] == [
        "Ann Lee",
        None,
    ]
    quarantined_df = DayPartitionedTable(spark, f"{tmp_path}/bad_pages").read()
    assert_same_rows(
        quarantined_df.select("page_id", "posted_day", "reason", "body"),
        [(2, DAY, "malformed", VALID_PAGE_BODY[:-2])],
    )


def test_zero_byte_file_is_quarantined(spark, tmp_path):
    pages = [make_page(1, body=""), make_page(2, body="", posted_day=day(1))]
    pages_dir = write_page_files(tmp_path / "in", pages)
    notices_table, quarantine_table = (
        DayPartitionedTable(spark, f"{tmp_path}/{name}") for name in ("notices", "bad")
    )
    ingest_pages(
        read_pages(spark, pages_dir, "json", DAY, DAY), notices_table, quarantine_table
    )
    assert_same_rows(
        quarantine_table.read().select("page_id", "reason"), [(1, "no_body")]
    )


@pytest.mark.parametrize(
    "job",
    "ingest_feed_pages export_page_contacts export_page_opportunities archive_feed_pages".split(),
)
def test_full_scan_jobs_count_and_quarantine_bad_pages_without_caching(
    spark, tmp_path, landed, caplog, monkeypatch, job
):
    monkeypatch.setattr(
        type(spark.range(0)), "persist", lambda *_: pytest.fail("a cache was made")
    )
    assert getattr(jobs, job)(spark, landed, str(tmp_path)).count() > 0
    assert "1 good and 1 bad pages" in caplog.messages
    assert_same_rows(
        DayPartitionedTable(spark, f"{tmp_path}/bad_pages").read().select("page_id"),
        [(2,)],
    )


def test_strict_mode_reports_bad_page_and_writes_nothing(spark, tmp_path, landed):
    with pytest.raises(BadPageError, match="page 2 .* malformed"):
        jobs.ingest_feed_pages(spark, landed, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_archiving_is_idempotent_and_visible_to_reports(spark, tmp_path):
    def archive_and_query():
        jobs.archive_feed_pages(spark, data_dir, data_dir)
        notices_df = jobs.select_posted_window(
            spark, data_dir, "12/01/2020", "12/31/2020"
        )
        return notices_df.select("landing_id", "solicitation_number")

    initial_pages = [
        make_page(5, raw_notice("B"), raw_notice("C")),
        make_page(5, raw_notice("D"), posted_day=day(1)),
    ]
    data_dir = write_tables(
        tmp_path, notices=[make_notice(10, "A")], feed_pages=initial_pages
    )
    assert_same_rows(archive_and_query(), [(10, "A"), (11, "B"), (12, "C"), (13, "D")])
    write_tables(
        data_dir,
        feed_pages=[make_page(4, raw_notice("late")), make_page(3, body="<html>")],
    )
    for _ in range(2):
        assert_same_rows(
            archive_and_query(),
            [(10, "A"), (13, "D"), (14, "late"), (15, "B"), (16, "C")],
        )


def test_feed_history_does_not_duplicate_archived_pages(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        notices=[make_notice(10, "A")],
        feed_pages=[make_page(5, raw_notice("B"))],
    )
    jobs.archive_feed_pages(spark, data_dir, data_dir)
    write_tables(data_dir, feed_pages=[make_page(6, raw_notice("C"))])
    history_df = jobs.union_feed_history(spark, data_dir)
    assert_same_rows(
        history_df.select("day_order", "source_table", "solicitation_number"),
        [(1, "notices", "A"), (2, "notices", "B"), (3, "feed_pages", "C")],
    )


def test_archive_and_page_contacts_match_after_late_arriving_page(spark, tmp_path):
    for page_id, name in [(5, "Five"), (4, "Four"), (6, "Six")]:
        notice = raw_notice(f"S-{page_id}", make_raw_entry("a@x.example", name))
        data_dir = write_tables(tmp_path, feed_pages=[make_page(page_id, notice)])
        jobs.archive_feed_pages(spark, data_dir, data_dir)
    for contacts_job in (jobs.build_contacts, jobs.export_page_contacts):
        assert_same_rows(contacts_job(spark, data_dir).select("last_name"), [("Four",)])
