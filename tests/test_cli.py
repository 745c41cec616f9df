"""End-to-end tests for the CLI. All pages are synthetic."""

import pytest

from feedsync.cli import main
from feedsync.plans.load.crm import Crm
from tests.compare import assert_same_rows
from tests.rows import (
    day,
    write_tables,
    write_page_files,
    make_notice,
    make_page,
    make_raw_entry,
    raw_notice,
)


@pytest.fixture
def page_options(spark, tmp_path):
    pages = [
        make_page(1, raw_notice("S-1", make_raw_entry("a@x.example"))),
        make_page(
            1, raw_notice("S-2", make_raw_entry("b@x.example")), posted_day=day(-1)
        ),
        make_page(2, body="<html>"),
    ]
    pages_dir = write_page_files(tmp_path / "pages", pages)
    return [
        f"--pages={pages_dir}",
        "--page-format=json",
        f"--quarantine={tmp_path}/bad",
    ]


@pytest.mark.parametrize(
    ("command", "numbers"),
    [
        ("sync --run-date=2020-12-22", ["S-1"]),
        ("backfill --ledger={folder}/ledger", ["S-1", "S-2"]),
        ("stream --checkpoint={folder}/progress --files-per-batch=2", ["S-1", "S-2"]),
    ],
)
def test_loads_json_files_into_empty_crm(
    spark, tmp_path, page_options, command, numbers
):
    crm_options = [
        f"--descriptions={write_tables(tmp_path / 'in')}/object_descriptions.parquet",
        f"--contacts={tmp_path}/crm_contacts",
        f"--opportunities={tmp_path}/crm_opportunities",
    ]
    assert (
        main([*command.format(folder=tmp_path).split(), *page_options, *crm_options])
        == 0
    )
    crm = Crm.at(spark, str(tmp_path))
    joined_df = crm.opportunities.read().join(crm.contacts.read(), "contact_id")
    assert sorted(row.solicitation_number for row in joined_df.collect()) == numbers
    assert spark.read.parquet(f"{tmp_path}/bad").count() == 1


def test_invalid_input_logs_error_and_exits_nonzero(
    spark, tmp_path, page_options, caplog
):
    argv = ["ingest", *page_options, f"--notices={tmp_path}/notices", "--strict"]
    assert main(argv) == 1
    assert "page 2 of 2020-12-21" in caplog.text
    assert main([*argv, "--last-day=2020-12-20"]) == 0
    assert spark.read.parquet(f"{tmp_path}/notices").count() == 1


def test_job_accepts_parameters_as_cli_options(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, notices=[make_notice(1, "S-1"), make_notice(2, "S-2", ptype="g")]
    )
    date_options = ["--posted-from=09/01/2020", "--posted-to=12/21/2020"]
    options = [*date_options, "--ptypes", "g", "i", f"--save={tmp_path}/found"]
    assert main(["run", "select_posted_window", data_dir, *options]) == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/found").select("landing_id"), [(2,)]
    )


def test_job_requires_explicit_run_date(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["run", "expire_archived_opportunities", str(tmp_path)])
    assert "--run-date" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command", ["sync --run-date=2020-12-22", "backfill --ledger={folder}/l"]
)
def test_strict_load_fails_on_empty_file_until_repaired(
    spark, tmp_path, caplog, command
):
    argv = [
        *command.format(folder=tmp_path).split(),
        f"--pages={write_page_files(tmp_path / 'pages', [make_page(7, body='')])}",
        f"--descriptions={write_tables(tmp_path / 'in')}/object_descriptions.parquet",
        *[f"--{name}={tmp_path}/crm_{name}" for name in ("contacts", "opportunities")],
        f"--quarantine={tmp_path}/bad",
        "--page-format=json",
        "--strict",
    ]
    assert main(argv) == 1
    assert "page 7 of 2020-12-21, type o, is bad: no_body" in caplog.text
    assert not (tmp_path / "crm_contacts").exists()
    write_page_files(
        tmp_path / "pages",
        [make_page(7, raw_notice("S-1", make_raw_entry("a@x.example")))],
    )
    assert main(argv) == 0
    assert Crm.at(spark, str(tmp_path)).opportunities.read().count() == 1


def test_stream_quarantines_each_empty_file_once(spark, tmp_path):
    argv = [
        "stream",
        f"--pages={tmp_path}/pages",
        f"--descriptions={write_tables(tmp_path / 'in')}/object_descriptions.parquet",
        *[f"--{name}={tmp_path}/crm_{name}" for name in ("contacts", "opportunities")],
        f"--quarantine={tmp_path}/bad",
        f"--checkpoint={tmp_path}/progress",
        "--page-format=json",
    ]
    for new_pages in (
        [make_page(1, body=""), make_page(2, body="<html>")],
        [make_page(3, body="")],
    ):
        write_page_files(tmp_path / "pages", new_pages)
        assert main(argv) == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/bad").select("page_id", "reason", "batch_id"),
        [(1, "no_body", 0), (2, "malformed", 0), (3, "no_body", 1)],
    )
