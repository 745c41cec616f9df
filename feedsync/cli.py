"""Command-line interface.

``ingest``, ``sync``, ``backfill`` and ``stream`` take each path as a separate option, for use with
a scheduler. ``run`` executes any job against a directory of tables.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from feedsync import jobs
from feedsync.errors import InputError
from feedsync.functions.dates import get_load_date
from feedsync.plans.feed.ingest import ingest_pages
from feedsync.plans.load.backfill import DAYS_PER_STEP, BackfillLedger, backfill
from feedsync.plans.load.crm import Crm
from feedsync.plans.load.sync import sync_day
from feedsync.schemas import OPPORTUNITY_OBJECT_ID
from feedsync.session import build_session
from feedsync.sinks.appended import AppendOnlyTable
from feedsync.sinks.daily import DayPartitionedTable
from feedsync.sinks.keyed import STREAM_MAX_CHANGES, KeyedTable
from feedsync.sources.pages import (
    PAGE_FORMATS,
    read_empty_pages,
    read_pages,
    stream_pages,
)
from feedsync.sources.tables import contact_survivors, get_crm_table, read_location
from feedsync.streaming.sync import start_sync

log = logging.getLogger("feedsync")

# The job defaults for these parameters only suit the sample tables, so the CLI requires them.
_REQUIRED_DATE_PARAMS = {
    "run_date",
    "campaign_date",
    "train_before",
    "posted_from",
    "posted_to",
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except InputError as error:
        log.error("%s", error)
        return 1
    return 0


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest_pages(
        read_pages(spark, args.pages, args.page_format, args.first_day, args.last_day),
        DayPartitionedTable(spark, args.notices),
        DayPartitionedTable(spark, args.quarantine),
        args.strict,
    )


def _run_sync(spark: SparkSession, args: argparse.Namespace) -> None:
    load_date = get_load_date(args.run_date)
    sync_day(
        read_pages(spark, args.pages, args.page_format, load_date, load_date),
        read_location(spark, args.descriptions, "object_descriptions"),
        _build_crm(spark, args),
        DayPartitionedTable(spark, args.quarantine),
        args.run_date,
        args.export_dir,
        args.object_id,
        args.strict,
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    backfill(
        read_pages(spark, args.pages, args.page_format, args.first_day, args.last_day),
        read_location(spark, args.descriptions, "object_descriptions"),
        _build_crm(spark, args),
        DayPartitionedTable(spark, args.quarantine),
        BackfillLedger(spark, args.ledger),
        args.first_day,
        args.last_day,
        args.object_id,
        args.days_per_step,
        args.strict,
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    read_options = (
        {"maxFilesPerTrigger": args.files_per_batch} if args.files_per_batch else {}
    )
    start_sync(
        stream_pages(spark, args.pages, args.page_format, **read_options),
        read_location(spark, args.descriptions, "object_descriptions"),
        _build_crm(spark, args, STREAM_MAX_CHANGES),
        AppendOnlyTable(spark, args.quarantine),
        args.checkpoint,
        args.interval,
        args.object_id,
        (
            partial(read_empty_pages, spark, args.pages)
            if args.page_format == "json"
            else None
        ),
    ).awaitTermination()


def _build_crm(
    spark: SparkSession, args: argparse.Namespace, default_max_changes: int = 0
) -> Crm:
    max_changes = default_max_changes if args.max_changes is None else args.max_changes

    def build_table(name: str, location: str, initial_path: str | None) -> KeyedTable:
        read_initial = (
            partial(read_location, spark, initial_path, name) if initial_path else None
        )
        return get_crm_table(spark, name, location, read_initial, max_changes)

    return Crm(
        build_table("crm_contacts", args.contacts, args.initial_contacts),
        build_table(
            "crm_opportunities", args.opportunities, args.initial_opportunities
        ),
        [contact_survivors(spark, args.contacts.rstrip("/").rpartition("/")[0] or ".")],
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(args.job)
    }
    result = args.job(spark, args.data_dir, **job_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedsync", description="Days are written yyyy-MM-dd."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    pages = argparse.ArgumentParser(add_help=False)
    pages.add_argument("--pages", required=True, help="the landed feed pages")
    pages.add_argument("--page-format", choices=PAGE_FORMATS, default="parquet")
    pages.add_argument("--quarantine", required=True, help="where bad pages go")

    days = argparse.ArgumentParser(add_help=False)
    days.add_argument(
        "--first-day", type=date.fromisoformat, help="default: the earliest"
    )
    days.add_argument("--last-day", type=date.fromisoformat, help="default: the latest")

    crm = argparse.ArgumentParser(add_help=False)
    crm.add_argument(
        "--descriptions", required=True, help="the CRM's object descriptions"
    )
    crm.add_argument(
        "--object-id", default=OPPORTUNITY_OBJECT_ID, help="the opportunity object"
    )
    for name in ("contacts", "opportunities"):
        crm.add_argument(
            f"--{name}", required=True, help=f"where versions of the {name} are kept"
        )
        crm.add_argument(
            f"--initial-{name}", help="a Parquet table to start from; default: empty"
        )
    crm.add_argument(
        "--max-changes",
        type=int,
        help="loads that write only changed records before a table is written whole again; "
        f"default: 0, or {STREAM_MAX_CHANGES} for a stream",
    )

    def add_command(
        name: str, func: Callable, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=func)
        return subparser

    ingest_cmd = add_command(
        "ingest", _run_ingest, "decode pages into a notice table", pages, days
    )
    ingest_cmd.add_argument("--notices", required=True, help="the table to write")
    ingest_cmd.add_argument("--strict", action="store_true", help="stop at a bad page")

    sync_cmd = add_command(
        "sync", _run_sync, "load the day before the run date into the CRM", pages, crm
    )
    today = datetime.now(timezone.utc).date()
    sync_cmd.add_argument(
        "--run-date", type=date.fromisoformat, default=today, help="default: today"
    )
    sync_cmd.add_argument(
        "--export-dir", help="also write the JSON request bodies here"
    )

    backfill_cmd = add_command(
        "backfill", _run_backfill, "load a range of days", pages, crm, days
    )
    backfill_cmd.add_argument(
        "--ledger", required=True, help="where the counts per day go"
    )
    backfill_cmd.add_argument("--days-per-step", type=int, default=DAYS_PER_STEP)
    for cmd in (sync_cmd, backfill_cmd):
        cmd.add_argument(
            "--strict", action="store_true", help="load no day that has a bad page"
        )

    stream_cmd = add_command(
        "stream", _run_stream, "load pages as they land", pages, crm
    )
    stream_cmd.add_argument(
        "--checkpoint", required=True, help="where the stream keeps its progress"
    )
    stream_cmd.add_argument(
        "--interval", help='such as "10 minutes"; default: catch up and stop'
    )
    stream_cmd.add_argument("--files-per-batch", type=int)

    run_cmd = add_command("run", _run, "run any job on a folder of tables")
    job_parsers = run_cmd.add_subparsers(required=True, metavar="job")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        _add_job_options(
            job_parsers.add_parser(name, help=job.__doc__, description=job.__doc__), job
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a command-line option for each of the job's keyword parameters."""
    parser.set_defaults(job=job)
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument(
        "--save", help="write the result to this new folder; default: print some"
    )
    for param in _get_job_parameters(job):
        param_type = next(iter(get_args(param.annotation)), param.annotation)
        if param_type is bool:
            kwargs = {"action": "store_true"}
        elif get_origin(param.annotation) is Sequence:
            kwargs = {"nargs": "+"}
        else:
            kwargs = {"type": date.fromisoformat if param_type is date else param_type}
        if param.name in _REQUIRED_DATE_PARAMS:
            kwargs["required"] = True
        else:
            kwargs |= {"default": param.default, "help": "default: %(default)s"}
        parser.add_argument("--" + param.name.replace("_", "-"), **kwargs)
