"""Command-line interface with the list, run, load, stream and show subcommands."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.catalog import jobs as catalog
from tillroll.plans.daily import jobs as daily
from tillroll.plans.ingest import loaders
from tillroll.plans.rebates import jobs as rebates
from tillroll.plans.receipts import jobs as receipts
from tillroll.plans.reviews import jobs as reviews
from tillroll.plans.workload import jobs as workload
from tillroll.session import build_session
from tillroll.settings import Settings
from tillroll.sources.scratch import scratch_scope
from tillroll.sources.stored_table import StoredTable
from tillroll.sources.tables import InputError
from tillroll.streaming.jobs import STREAM_JOBS, start_job

BATCH_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (daily, reviews, workload, catalog, receipts, rebates)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
LOADERS = {
    "review_events": loaders.load_review_events,
    "vendor_feed": loaders.load_vendor_feed,
    "supplier_lines": loaders.load_supplier_lines,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return 0
    spark = build_session(args.master, dict(args.conf))
    try:
        with scratch_scope(spark):
            args.action(spark, args)
    except (InputError, FileNotFoundError) as error:
        print(f"tillroll: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit or spark-defaults",
    )
    session_parser.add_argument(
        "--conf",
        type=_key_and_value,
        action="append",
        default=[],
        help="a Spark setting KEY=VALUE",
    )
    job_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    job_parser.add_argument(
        "--settings",
        type=_read_settings,
        default=Settings(),
        help="JSON file of parameters",
    )
    job_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="run date; by default the settings' or today",
    )

    parser = argparse.ArgumentParser(
        prog="tillroll", description="Receipt, catalog and rebate jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe all jobs")

    run = subparsers.add_parser(
        "run", parents=[job_parser], help="run a batch job and print its first rows"
    )
    run.add_argument("name", choices=BATCH_JOBS, metavar="JOB")
    inputs = run.add_mutually_exclusive_group(required=True)
    inputs.add_argument("--input", help="folder of the <table>.parquet inputs")
    inputs.add_argument(
        "--table",
        type=_key_and_value,
        action="append",
        help="INPUT=SCHEMA.TABLE, once per input",
    )
    run.add_argument(
        "--output",
        help="folder for the job's own tables, files and models; else they are not kept",
    )
    run.add_argument(
        "--result", help="also publish the rows that the job returns as a table here"
    )
    run.set_defaults(action=_run)

    stream = subparsers.add_parser(
        "stream", parents=[job_parser], help="start or resume a streaming job"
    )
    stream.add_argument("name", choices=STREAM_JOBS, metavar="JOB")
    stream.add_argument(
        "--input", required=True, help="folder of the <table>.parquet inputs"
    )
    stream.add_argument(
        "--output", required=True, help="folder for the job's tables and checkpoint"
    )
    stream.add_argument(
        "--interval",
        help="such as '1 minute'; by default stop when the input is used up",
    )
    stream.set_defaults(action=_stream)

    load = subparsers.add_parser(
        "load", parents=[session_parser], help="load delivered files into a table"
    )
    load.add_argument("name", choices=LOADERS)
    load.add_argument("--source", required=True, help="folder of the delivered files")
    load.add_argument("--target", required=True, help="folder of the table")
    load.set_defaults(
        action=lambda spark, args: LOADERS[args.name](spark, args.source, args.target)
    )

    show = subparsers.add_parser(
        "show", parents=[session_parser], help="print the first rows of a stored table"
    )
    show.add_argument("table", help="folder of the table")
    show.set_defaults(
        action=lambda spark, args: StoredTable(spark, args.table).read().show()
    )
    return parser


def _key_and_value(entry: str) -> tuple[str, str]:
    key, separator, value = entry.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {entry!r}")
    return key, value


def _read_settings(path: str) -> Settings:
    try:
        return Settings.from_json(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _resolve_settings(args: argparse.Namespace) -> Settings:
    settings = args.settings
    return replace(
        settings,
        as_of=args.as_of or settings.as_of,
        output_dir=args.output or settings.output_dir,
    )


def _list_jobs() -> None:
    streaming_jobs = {name: job.start for name, job in STREAM_JOBS.items()}
    for command, jobs in (
        ("run", BATCH_JOBS),
        ("stream", streaming_jobs),
        ("load", LOADERS),
    ):
        for name, job in jobs.items():
            print(f"{command:7}{name:31}{inspect.getdoc(job).splitlines()[0]}")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = BATCH_JOBS[args.name]
    job_kwargs = (
        {"settings": _resolve_settings(args)}
        if "settings" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(spark, args.input or dict(args.table), **job_kwargs)
    if args.result:
        result_df = StoredTable(spark, args.result).publish(result_df).read()
    result_df.show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    start_job(
        spark, args.name, args.input, _resolve_settings(args), args.interval
    ).awaitTermination()
