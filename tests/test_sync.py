"""Test the sync from feed pages to the CRM. All notices and contacts are synthetic."""

import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from feedsync import jobs
from feedsync.errors import InputError, MissingFieldsError
from feedsync.operators.upsert import AUDIT_COLUMNS
from feedsync.plans.load.crm import Crm
from feedsync.plans.load.opportunities import pair_opportunities
from feedsync.plans.load.sync import load_days, sync_day
from feedsync.sinks.daily import DayPartitionedTable
from feedsync.sources.tables import read_tables
from tests.compare import (
    assert_matches_statement,
    assert_same_rows,
    to_multiset,
    read_sent_batches,
)
from tests.rows import (
    DAY,
    day,
    make_description,
    make_entry,
    make_dataframe,
    write_tables,
    make_notice,
    make_page,
    make_raw_entry,
    raw_notice,
)

PAGES = [
    make_page(
        30,
        raw_notice(
            "SOL-1",
            make_raw_entry("ann@example.org", "ANN MARIE O'NEIL"),
            make_raw_entry("bob@example.org", "bob smith-jones", "secondary"),
            title="Roof survey",
            officeAddress={"zipcode": "02110"},
        ),
        raw_notice(
            "SOL-2",
            make_raw_entry("no-at"),
            make_raw_entry("cy@example.org", "Cy", "secondary"),
        ),
        raw_notice(None, make_raw_entry("nul@example.org")),
        raw_notice(
            "SOL-3",
            make_raw_entry("dee@example.org", "dee"),
            make_raw_entry(None, "No Mail", "secondary"),
            title="Paint",
        ),
        ptype="r",
    ),
    make_page(
        20,
        raw_notice(
            "SOL-1",
            make_raw_entry("ANN@EXAMPLE.ORG", "ann o'neil "),
            title="Roof repair",
        ),
        raw_notice(
            "SOL-4", make_raw_entry("dee@example.org", "Doe, Dee Jr."), title="Desks v1"
        ),
        raw_notice("SOL-4", make_raw_entry("eve@example.org"), title="Desks v2"),
        ptype="p",
    ),
    make_page(
        10,
        raw_notice("SOL-5"),
        raw_notice("SOL-6", make_raw_entry("fay@example.org", "Fay Wu", "Primary")),
        raw_notice("SOL-7", make_raw_entry("@", " 3rd mcdonald"), title="Bare at"),
    ),
    make_page(40, body='{"error": "x"}'),
    make_page(
        50, raw_notice("SOL-8", make_raw_entry("gus@example.org")), posted_day=day(-1)
    ),
]


def read_crm_tables(spark, crm_dir):
    crm = Crm.at(spark, str(crm_dir))
    return crm.contacts.read(), crm.opportunities.read()


def read_normalized_crm_tables(spark, crm_dir):
    """Return both CRM tables as multisets without IDs or audit columns, identifying linked contacts by email."""
    contacts_df, opportunities_df = (
        df.drop(*AUDIT_COLUMNS) for df in read_crm_tables(spark, crm_dir)
    )
    emails_df = contacts_df.select("contact_id", "email_address")
    joined_df = opportunities_df.join(emails_df, "contact_id", "left")
    return to_multiset(contacts_df.drop("contact_id")), to_multiset(
        joined_df.drop("contact_id", "record_id")
    )


def test_sync_day_exports_payloads_and_links_crm_records(spark, tmp_path):
    data_dir = write_tables(tmp_path, feed_pages=PAGES)
    tables = read_tables(spark, data_dir, "feed_pages", "object_descriptions")
    crm = Crm.at(spark, str(tmp_path))
    quarantine = DayPartitionedTable(spark, str(tmp_path / "bad"))
    result = sync_day(
        *tables, crm, quarantine, day(1), export_dir=str(tmp_path / "export")
    )

    assert (result.contacts_sent, result.opportunities_sent) == (5, 8)
    keys = [
        "title",
        "primary_email",
        "primary_firstName",
        "primary_lastName",
        "secondary_lastName",
    ]
    (opportunities,) = read_sent_batches(tmp_path / "export" / "opportunities", DAY)
    assert [tuple(record[key] for key in keys) for record in opportunities] == [
        ("Roof survey", "ann@example.org", "Ann", "O'Neil", "Smith-Jones"),
        ("Paint", "dee@example.org", "Dee", "Dee", None),
        ("Roof repair", "ANN@EXAMPLE.ORG", "Ann", "", None),
        ("Desks v1", "dee@example.org", "Doe,", "Jr.", None),
        ("Desks v1", "eve@example.org", None, None, None),
        ("Desks v2", "dee@example.org", "Doe,", "Jr.", None),
        ("Desks v2", "eve@example.org", None, None, None),
        ("Bare at", "@", "", "Mcdonald", None),
    ]
    (contacts,) = read_sent_batches(tmp_path / "export" / "contacts", DAY)
    assert [
        (record["EmailAddress"], record["ZiporPostalCode"]) for record in contacts
    ] == [
        ("ann@example.org", "02110"),
        ("dee@example.org", None),
        ("ANN@EXAMPLE.ORG", None),
        ("eve@example.org", None),
        ("@", None),
    ]
    assert_same_rows(
        result.records.select("solicitation_number", "title", "contact_email"),
        [
            ("SOL-1", "Roof repair", "ann@example.org"),
            ("SOL-3", "Paint", "dee@example.org"),
            ("SOL-4", "Desks v2", "eve@example.org"),
            ("SOL-7", "Bare at", "@"),
        ],
    )
    assert crm.contacts.read().count() == 4
    assert_same_rows(quarantine.read().select("page_id", "reason"), [(40, "no_data")])


@pytest.mark.parametrize(
    "job", ["daily_sync", "backfill_sync", "stream_sync_opportunities"]
)
def test_missing_fields_fail_sync_before_any_write(spark, tmp_path, job):
    incomplete_descriptions = [
        make_description(without=["uiLink", "title"]),
        make_description("59"),
    ]
    data_dir = write_tables(
        tmp_path / "in", feed_pages=PAGES, object_descriptions=incomplete_descriptions
    )
    with pytest.raises(MissingFieldsError, match="object 58 .* title, uiLink"):
        getattr(jobs, job)(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("job", ["daily_sync", "backfill_sync"])
def test_sync_retry_is_idempotent_after_failure_between_writes(
    spark, tmp_path, awkward_dir, failing_writes, job
):
    run_sync = getattr(jobs, job)
    baseline_dir = tmp_path / "whole"
    retry_dir = tmp_path / "stopped"
    run_sync(spark, awkward_dir, str(baseline_dir))
    expected = [to_multiset(df) for df in read_crm_tables(spark, baseline_dir)]

    with failing_writes("crm_opportunities"), pytest.raises(OSError):
        run_sync(spark, awkward_dir, str(retry_dir))
    assert to_multiset(read_crm_tables(spark, retry_dir)[0]) == expected[0]
    for _ in range(2):
        assert_matches_statement(
            run_sync(spark, awkward_dir, str(retry_dir)), job, awkward_dir
        )
        assert [to_multiset(df) for df in read_crm_tables(spark, retry_dir)] == expected


def test_opportunities_are_not_written_if_contact_write_fails(
    spark, tmp_path, failing_writes
):
    data_dir = write_tables(tmp_path / "in", feed_pages=PAGES)
    with failing_writes("crm_contacts"), pytest.raises(OSError):
        jobs.daily_sync(spark, data_dir, str(tmp_path))
    assert not (tmp_path / "crm_opportunities").exists()


def test_backfill_and_stream_match_out_of_order_daily_syncs(
    spark, tmp_path, awkward_dir
):
    for run_date in (day(1), day(-12), day(2), day(0)):
        jobs.daily_sync(spark, awkward_dir, str(tmp_path / "daily"), run_date)
    jobs.backfill_sync(spark, awkward_dir, str(tmp_path / "backfill"))
    jobs.stream_sync_opportunities(spark, awkward_dir, str(tmp_path / "stream"))
    expected = read_normalized_crm_tables(spark, tmp_path / "daily")
    assert read_normalized_crm_tables(spark, tmp_path / "backfill") == expected
    assert read_normalized_crm_tables(spark, tmp_path / "stream") == expected


def test_backfill_resumes_from_failed_step(spark, tmp_path, awkward_dir, monkeypatch):
    step_start_days = []

    def fail_on_second_call(pages_df, days, *args):
        step_start_days.append(days[0])
        if len(step_start_days) == 2:
            raise OSError("stopped")
        return load_days(pages_df, days, *args)

    monkeypatch.setattr("feedsync.plans.load.backfill.load_days", fail_on_second_call)
    with pytest.raises(OSError):
        jobs.backfill_sync(spark, awkward_dir, str(tmp_path), days_per_step=3)
    ledger_df = jobs.backfill_sync(spark, awkward_dir, str(tmp_path), days_per_step=3)
    assert step_start_days == [day(-13), DAY, DAY]
    assert_matches_statement(ledger_df, "backfill_sync", awkward_dir)


def test_backfill_does_not_double_count_after_ledger_write_failure(
    spark, tmp_path, failing_writes
):
    data_dir = write_tables(tmp_path / "in", feed_pages=PAGES)
    with failing_writes("ledger"), pytest.raises(OSError):
        jobs.backfill_sync(spark, data_dir, str(tmp_path))
    ledger_df = jobs.backfill_sync(spark, data_dir, str(tmp_path))
    assert_matches_statement(ledger_df, "backfill_sync", data_dir)


def test_backfill_reprocesses_day_with_late_page(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", feed_pages=PAGES[1:])
    jobs.backfill_sync(spark, data_dir, str(tmp_path))
    write_tables(data_dir, feed_pages=PAGES[:1])
    ledger_df = jobs.backfill_sync(spark, data_dir, str(tmp_path))
    assert_matches_statement(ledger_df, "backfill_sync", data_dir)


def test_backfill_loads_page_repaired_in_place(spark, tmp_path):
    valid_page = make_page(1, raw_notice("S-1", make_raw_entry("a@x.example")))
    truncated_dir = write_tables(
        tmp_path / "cut", feed_pages=[{**valid_page, "body": valid_page["body"][:-5]}]
    )
    assert_same_rows(
        jobs.backfill_sync(spark, truncated_dir, str(tmp_path)), [(DAY, 0, 1, *[0] * 6)]
    )
    repaired_dir = write_tables(tmp_path / "repaired", feed_pages=[valid_page])
    for _ in range(2):
        ledger_df = jobs.backfill_sync(spark, repaired_dir, str(tmp_path))
        assert_same_rows(ledger_df, [(DAY, 1, 0, *[1] * 6)])
        assert len(list((tmp_path / "ledger").glob("version=*"))) == 2


def test_sync_supports_incremental_writes(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", feed_pages=PAGES)
    for run_date in (DAY, day(1)):
        records_df = jobs.daily_sync(
            spark, data_dir, str(tmp_path), run_date, max_changes=5
        )
    assert records_df.count() == 5
    assert len(list((tmp_path / "crm_opportunities").glob("version=????????"))) == 1


def test_backfill_excludes_days_outside_date_range(spark, tmp_path):
    data_dir = write_tables(tmp_path, feed_pages=PAGES)
    ledger_df = jobs.backfill_sync(spark, data_dir, last_day=day(-1))
    assert_same_rows(ledger_df, [(day(-1), 1, 0, 1, 1, 1, 1, 1, 1)])
    with pytest.raises(InputError, match="after the last"):
        jobs.backfill_sync(spark, data_dir, first_day=DAY, last_day=day(-1))


def test_backfill_loads_skewed_key_without_materializing_pairs(spark, tmp_path):
    secondary = make_raw_entry("b@x.example", role="secondary")
    skewed_notices = [
        raw_notice("N/A", make_raw_entry(f"{i}@x.example"), secondary)
        for i in range(5000)
    ]
    pages = [
        make_page(offset, *skewed_notices[offset : offset + 1000])
        for offset in range(0, 5000, 1000)
    ]
    data_dir = write_tables(tmp_path, feed_pages=pages)
    (ledger_row,) = jobs.backfill_sync(spark, data_dir, data_dir).collect()
    assert (ledger_row.opportunities_sent, ledger_row.contacts_sent) == (5000**3, 5000)
    assert_same_rows(
        read_crm_tables(spark, data_dir)[1].select("primary_email"),
        [("4999@x.example",)],
    )


def test_pairs_for_skewed_key_are_complete_and_spread_across_partitions(spark):
    entries = make_entry("a@x.example"), make_entry("b@x.example", role="secondary")
    notices = [make_notice(i, "N/A", *entries) for i in range(120)] + [
        make_notice(999, "S-1", *entries)
    ]
    pairs_df = pair_opportunities(make_dataframe(spark, "notices", notices))
    distinct_pair_count = count_distinct(
        "landing_id", "primary_landing_id", "secondary_landing_id"
    )
    by_partition = pairs_df.withColumn("task", spark_partition_id()).groupBy("task")
    counts = by_partition.agg(
        count("*").alias("rows"), distinct_pair_count.alias("places")
    ).collect()
    assert (
        sum(partition.rows for partition in counts)
        == sum(partition.places for partition in counts)
        == 120**3 + 1
    )
    assert max(partition.rows for partition in counts) < 120**3 / 2


def test_pairs_for_notice_with_many_contacts_are_complete_and_spread_across_partitions(
    spark,
):
    entries = [
        make_entry("a@x.example"),
        make_entry("b@x.example", role="secondary"),
    ] * 1200
    pairs_df = pair_opportunities(
        make_dataframe(spark, "notices", [make_notice(1, "S-1", *entries)])
    )
    by_partition = pairs_df.withColumn("task", spark_partition_id()).groupBy("task")
    counts = by_partition.agg(
        count("*").alias("rows"), count_distinct("primary_pos")
    ).collect()
    assert [sum(partition[i] for partition in counts) for i in (1, 2)] == [
        1200**2,
        1200,
    ]
    assert max(partition.rows for partition in counts) < 1200**2 / 2


@pytest.mark.parametrize("job", ["build_opportunities", "build_contacts"])
def test_rebuild_overwrites_only_partitions_in_date_range(spark, tmp_path, job):
    def make_notices(department, *active_flags):
        entry = make_entry("a@x.example")
        return [
            make_notice(
                i, "S-1", entry, posted_day=day(i), department=department, active=flag
            )
            for i, flag in enumerate(active_flags)
        ]

    build = getattr(jobs, job)
    output_dir = str(tmp_path / "out")
    build(
        spark,
        write_tables(tmp_path / "a", notices=make_notices("old", "Yes", "Yes", "Yes")),
        output_dir,
    )
    updated_dir = write_tables(
        tmp_path / "b", notices=make_notices("new", "Yes", "Yes", "No")
    )
    result_df = build(spark, updated_dir, output_dir, first_day=day(1))
    assert_same_rows(
        result_df.select("posted_day", "department"), [(day(0), "old"), (day(1), "new")]
    )


@pytest.mark.parametrize("earlier_range", [{"last_day": day(-1)}, {"first_day": DAY}])
def test_ledger_is_independent_of_previously_loaded_ranges(
    spark, tmp_path, awkward_dir, earlier_range
):
    jobs.backfill_sync(spark, awkward_dir, str(tmp_path), **earlier_range)
    ledger_df = jobs.backfill_sync(spark, awkward_dir, str(tmp_path))
    assert_matches_statement(ledger_df, "backfill_sync", awkward_dir)
