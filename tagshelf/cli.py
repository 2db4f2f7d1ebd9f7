"""Run the jobs, reports and streams of tagshelf."""

import argparse
import ast
import configparser
import datetime
import inspect
import re
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tagshelf.config import Rules
from tagshelf.functions.days import EPOCH
from tagshelf.plans.daily import published_status
from tagshelf.plans.database_sync import database_sync
from tagshelf.plans.history import import_reporting_history
from tagshelf.plans.shards import consolidate_tracking_shards
from tagshelf.registry import JOBS, REPORTS
from tagshelf.session import build_session
from tagshelf.sources.database import Database
from tagshelf.sources.exports import read_export_files
from tagshelf.sources.inputs import Inputs
from tagshelf.sources.scratch import scratch_scope
from tagshelf.sources.warehouse import Warehouse
from tagshelf.store import Store
from tagshelf.streaming import links, sessions, snapshots, tracking
from tagshelf.streaming.runner import read_stream
from tagshelf.tables import (
    DOWNLOAD_COUNTS,
    INPUT_TABLES,
    LINKS,
    SHEET_EXPORTS,
    TRACKING,
)

_COMMANDS_BY_NAME = {function.__name__: function for function in (*JOBS, *REPORTS)}
_INPUT_TABLES_BY_NAME = {table.name: table for table in INPUT_TABLES}
_KEY_VALUE_ARG_OPTIONS = {"action": "append", "default": [], "metavar": "NAME=VALUE"}

# The table that each stream reads.
_STREAM_SOURCE_TABLES = {
    "link_ingest": LINKS,
    "tagged_apps": LINKS,
    "editor_sessions": LINKS,
    "tracking_totals": TRACKING,
    "seven_day_funnel": TRACKING,
    "milestones": DOWNLOAD_COUNTS,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(map(_describe, _COMMANDS_BY_NAME.values())))
        return
    spark = build_session()
    with scratch_scope(spark):
        result = args.action(spark, args)
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(truncate=40)


def _describe(function: Callable) -> str:
    summary = " ".join(
        inspect.getdoc(function).split("\n\n")[0].replace("``", "").split()
    )
    return (
        f"{'run' if function in JOBS else 'report'} {function.__name__}\n    {summary}"
    )


def _run_by_name(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    function = _COMMANDS_BY_NAME[args.name]
    if "csv_dir" in inspect.signature(function).parameters and not (
        args.state or dict(args.option).get("csv_dir")
    ):
        raise SystemExit(
            f"{args.name} writes a CSV file: give it --state or --option csv_dir=FOLDER"
        )
    return function(
        spark,
        _build_inputs(spark, args),
        state=args.state,
        rules=_build_rules(args),
        **dict(args.option),
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    rows = read_stream(
        spark, args.landing, _STREAM_SOURCE_TABLES[args.name], args.files_per_batch
    )
    into = Warehouse(spark, args.into)
    rules = _build_rules(args)
    every = args.every
    store = Store(spark, _build_inputs(spark, args), args.state, rules)
    starters = {
        "link_ingest": lambda: links.stream_link_ingest(rows, into, every),
        "tagged_apps": lambda: links.stream_tagged_apps(
            rows, store.inputs.apps, into, rules, every
        ),
        "editor_sessions": lambda: sessions.stream_editor_sessions(
            rows, into, rules, every
        ),
        "tracking_totals": lambda: tracking.stream_tracking_totals(rows, into, every),
        "seven_day_funnel": lambda: tracking.stream_seven_day_funnel(
            rows, store.tags, into, rules, every
        ),
        "milestones": lambda: snapshots.stream_milestones(rows, into, every),
    }
    starters[args.name]().awaitTermination()


def _status(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return published_status(spark, args.state)


def _obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in Warehouse(spark, args.state).obsolete_folders(args.keep_versions):
        print(folder)


def _consolidate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return consolidate_tracking_shards(spark, args.shard_dir, args.state, args.shard)


def _import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return import_reporting_history(
        spark,
        _build_inputs(spark, args),
        args.export_dir,
        args.state,
        _build_rules(args),
    )


def _sync(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    settings = configparser.ConfigParser(interpolation=None)
    settings.optionxform = str
    with open(args.connections, encoding="utf-8") as file:
        settings.read_file(file)

    def database(section: str) -> Database:
        properties = dict(settings[section])
        url = properties.pop("url")
        connections = properties.pop("connections", Database.connections)
        return Database(spark, url, properties, int(connections))

    databases = database("operational"), database("reporting")
    return database_sync(
        spark,
        _build_inputs(spark, args),
        *databases,
        args.state,
        _build_rules(args),
        **dict(args.option),
    )


def _build_inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    supplied = {
        _INPUT_TABLES_BY_NAME[name]: _INPUT_TABLES_BY_NAME[name].empty(spark)
        for name in args.without
    }
    published = Warehouse(spark, args.state).version()
    for name in args.from_state:
        if not published.has(_INPUT_TABLES_BY_NAME[name]):
            raise SystemExit(f"--from-state: the warehouse has no table {name}")
        supplied[_INPUT_TABLES_BY_NAME[name]] = published.read(
            _INPUT_TABLES_BY_NAME[name]
        )
    if args.exports:
        supplied[SHEET_EXPORTS] = read_export_files(spark, args.exports)
    return Inputs(spark, args.data, supplied)


def _build_rules(args: argparse.Namespace) -> Rules:
    return Rules(**{**dict(args.rule), "current_day": args.current_day})


def _server_day(text: str) -> int:
    return (
        int(text)
        if text.isdigit()
        else (datetime.date.fromisoformat(text) - EPOCH).days
    )


def _assignment(text: str) -> tuple[str, Any]:
    """``name=value``, where the value is a Python literal, a range of days like ``5285..5344``, or text."""
    name, value = text.split("=", 1)
    if days := re.fullmatch(r"(\d+)\.\.(\d+)", value):
        return name, range(int(days[1]), int(days[2]) + 1)
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tagshelf", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe all jobs and reports")

    def command(
        name: str, summary: str, action: Callable, needs_state: bool = True
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(name, help=summary, description=summary)
        sub.set_defaults(action=action)
        sub.add_argument("--state", required=needs_state, help="warehouse folder")
        return sub

    run = command("run", "run a job that publishes tables", _run_by_name)
    run.add_argument("name", choices=[job.__name__ for job in JOBS], metavar="JOB")

    report = command(
        "report",
        "compute a report or a model's scores",
        _run_by_name,
        needs_state=False,
    )
    report.add_argument(
        "name", choices=[report.__name__ for report in REPORTS], metavar="REPORT"
    )

    stream = command(
        "stream", "keep a table current from arriving files", _stream, needs_state=False
    )
    stream.add_argument("name", choices=_STREAM_SOURCE_TABLES)
    stream.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--into", required=True, help="the stream's own warehouse folder"
    )
    stream.add_argument(
        "--every",
        help="such as '5 minutes'; without it the stream ends once it has caught up",
    )
    stream.add_argument("--files-per-batch", type=int)

    sync = command("sync", "do the daily run between two databases", _sync)
    sync.add_argument(
        "--connections",
        required=True,
        help="INI file with sections operational and reporting",
    )

    consolidate = command(
        "consolidate", "load weekly tracking shards into the warehouse", _consolidate
    )
    consolidate.add_argument("shard_dir", help="folder with one subfolder per week")
    consolidate.add_argument(
        "--shard", action="append", help="load only this subfolder"
    )

    history = command(
        "import", "take over the history of an earlier installation", _import
    )
    history.add_argument(
        "export_dir",
        help="folder with the CSV exports of editor_tags and download_trends",
    )

    status = command("status", "summarise the published tables", _status)

    obsolete = command(
        "obsolete", "list the folders that only old versions need", _obsolete
    )
    obsolete.add_argument("--keep-versions", type=int, default=7)

    for sub in (run, report, stream, sync, history):
        _add_input_arguments(sub)
    for sub in (run, report, sync):
        sub.add_argument(
            "--option",
            help="an argument of the job or report itself",
            **_KEY_VALUE_ARG_OPTIONS,
            type=_assignment,
        )
    for sub in (run, report, sync, status, consolidate, history):
        sub.add_argument(
            "--output",
            help="new folder for the result, as Parquet; otherwise its top is shown",
        )
    return parser


def _add_input_arguments(parser: argparse.ArgumentParser) -> None:
    rules = ", ".join(
        field.name for field in fields(Rules) if field.name != "current_day"
    )
    tables = {
        "action": "append",
        "default": [],
        "choices": _INPUT_TABLES_BY_NAME,
        "metavar": "TABLE",
    }
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument(
        "--current-day",
        required=True,
        type=_server_day,
        help="today, as a date or server day",
    )
    parser.add_argument(
        "--rule",
        help=f"override one of {rules}",
        **_KEY_VALUE_ARG_OPTIONS,
        type=_assignment,
    )
    parser.add_argument(
        "--from-state", help="take this input from the warehouse", **tables
    )
    parser.add_argument("--without", help="treat this input as empty", **tables)
    parser.add_argument(
        "--exports",
        help="take the spreadsheet exports from queue/*.csv and qa/*.csv in this folder",
    )
