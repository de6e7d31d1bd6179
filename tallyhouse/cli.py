"""Command-line interface with one subcommand per scheduled run, and ``query`` for everything else."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse import catalog
from tallyhouse.lazy import Tables
from tallyhouse.plans import deliveries, runs, summaries
from tallyhouse.session import build_session
from tallyhouse.sources.csv_feeds import FeedError
from tallyhouse.sources.data_folder import (
    read_feeds,
    read_history,
    read_imported_store,
    read_records,
)
from tallyhouse.sources.deliveries import read_inbox_deliveries
from tallyhouse.store.adoption import migrate_store, summarise_migration
from tallyhouse.store.export import by_natural_key, export_feeds
from tallyhouse.store.load import open_store
from tallyhouse.store.records import denormalise_tables
from tallyhouse.store.retry import retry_pending_lines
from tallyhouse.streaming import (
    finance,
    ingest,
    job_state,
    sessions,
    start_delay,
    usage_windows,
)
from tallyhouse.warehouse.load import FactPolicy
from tallyhouse.warehouse.snapshot import export_extracts

_log = logging.getLogger("tallyhouse")

_MAX_DISPLAY_ROWS = 120
_EXPECTED_FAILURES = (
    runs.StageFailed,
    deliveries.LateDeliveryError,
    FeedError,
    OSError,
    PySparkException,
    Py4JJavaError,
)

# Streaming job factories. Each takes the session and the data folder containing the job's static tables.
_STREAMS = {
    "ingest": lambda spark, data_dir: ingest.ingest_job(),
    "job-state": lambda spark, data_dir: job_state.job_state_job(),
    "sessions": lambda spark, data_dir: sessions.sessions_job(),
    "start-delay": lambda spark, data_dir: start_delay.start_delay_job(),
    "finance": lambda spark, data_dir: finance.finance_job(
        read_history(spark, data_dir)
    ),
    "usage-windows": lambda spark, data_dir: usage_windows.usage_windows_job(
        read_feeds(spark, data_dir)["feed_jobs"], read_records(spark, data_dir)
    ),
}
_STREAMS_REQUIRING_DATA = ("finance", "usage-windows")


def _load_store(spark: SparkSession, args: Namespace) -> None:
    """Load one batch of CSV feeds into the store."""
    options = dict(
        initial_records=_read_initial_records(spark, args),
        delivered_at=args.delivered_at,
    )
    result = runs.load_store(
        spark, args.feeds, args.store, ordered=not args.unordered, **options
    )
    _show_summary(summaries.store_changes(result))


def _load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Refresh the warehouse from the store."""
    history = _read_initial_history(spark, args)
    result = runs.load_warehouse(
        spark,
        args.store,
        args.warehouse,
        args.batch_time,
        initial_history=history,
        facts=_build_fact_policy(args),
    )
    _show_summary(summaries.warehouse_changes(result))


def _run_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Load the store, then the warehouse, and show monthly totals for the views."""
    result = runs.run_all(
        spark,
        args.feeds,
        args.store,
        args.warehouse,
        args.batch_time,
        initial_records=_read_initial_records(spark, args),
        initial_history=_read_initial_history(spark, args),
        delivered_at=args.delivered_at,
        facts=_build_fact_policy(args),
    )
    _show_summary(summaries.monthly_view_totals(result.views))


def _load_pending_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Load the inbox's pending deliveries one by one."""
    inbox = read_inbox_deliveries(spark, args.inbox, numbered=not args.unnumbered)
    loaded = deliveries.catch_up(
        spark, inbox, args.store, initial_records=_read_initial_records(spark, args)
    )
    print(f"loaded {len(loaded)} of {len(inbox)} deliveries")


def _retry_quarantined(spark: SparkSession, args: Namespace) -> None:
    """Load quarantined lines whose parent record has since arrived."""
    _show_summary(
        retry_pending_lines(spark, args.store).groupBy("feed", "outcome").count()
    )


def _export_feeds(spark: SparkSession, args: Namespace) -> None:
    """Export the store's latest version as five CSV feeds that can be restored with load-store --unordered."""
    store = open_store(spark, args.store).published()
    export_feeds(
        spark, by_natural_key(denormalise_tables(store), store["job_logs"]), args.feeds
    )


def _bootstrap_store(spark: SparkSession, args: Namespace) -> None:
    """Publish the valid rows of a data folder's imported tables as a new store."""
    _show_summary(
        summarise_migration(
            migrate_store(spark, read_imported_store(spark, args.folder), args.store)
        )
    )


def _export_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Export the five extracts from the store's latest version."""
    export_extracts(open_store(spark, args.store).published(), args.output)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over a landing folder."""
    if args.job in _STREAMS_REQUIRING_DATA and args.data is None:
        raise SystemExit(f"the {args.job} stream needs --data")
    job = _STREAMS[args.job](spark, args.data)
    job.start(
        spark, args.landing, args.output, interval=args.interval
    ).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run one query and show or save its result."""
    result = catalog.get_all_queries()[args.name](spark, args.folder)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(_MAX_DISPLAY_ROWS)


_WAREHOUSE_OPTIONS = ("--batch-time", "--restate", "--since")
_COMMANDS = {
    "load-store": (
        _load_store,
        ["feeds", "store", "--initial", "--delivered-at", "--unordered"],
    ),
    "load-warehouse": (
        _load_warehouse,
        ["store", "warehouse", "--initial", *_WAREHOUSE_OPTIONS],
    ),
    "run": (
        _run_pipeline,
        [
            "feeds",
            "store",
            "warehouse",
            "--initial",
            "--delivered-at",
            *_WAREHOUSE_OPTIONS,
        ],
    ),
    "catch-up": (
        _load_pending_deliveries,
        ["inbox", "store", "--initial", "--unnumbered"],
    ),
    "retry": (_retry_quarantined, ["store"]),
    "export": (_export_feeds, ["store", "feeds"]),
    "adopt": (_bootstrap_store, ["folder", "store"]),
    "snapshot": (_export_snapshot, ["store", "output"]),
    "stream": (_run_stream, ["job", "landing", "output", "--data", "--interval"]),
    "query": (_run_query, ["name", "folder", "--save"]),
}


def _build_parser() -> ArgumentParser:
    argument_specs = {
        "feeds": dict(help="folder with a subfolder or a .csv file for each feed"),
        "store": dict(help="folder of the operational store"),
        "warehouse": dict(help="folder of the warehouse"),
        "inbox": dict(
            help="folder with a feed folder for each delivery, named like 20260205T000000Z"
        ),
        "job": dict(choices=_STREAMS),
        "landing": dict(
            help="folder with a subfolder for each feed, in which CSV files land"
        ),
        "output": dict(help="folder of the tables to publish"),
        "name": dict(
            choices=catalog.get_all_queries(),
            metavar="name",
            help="a name that the list command shows",
        ),
        "folder": dict(
            help="a data folder, or the store or warehouse that the query reads"
        ),
        "--initial": dict(
            metavar="DATA",
            help="data folder from which a new store or warehouse starts",
        ),
        "--delivered-at": dict(
            type=datetime.fromisoformat, help="for files without line_id and batch_ts"
        ),
        "--batch-time": dict(
            type=datetime.fromisoformat,
            default=datetime.now(timezone.utc),
            help="default: now",
        ),
        "--restate": dict(
            action="store_true", help="remove fact rows that are no longer produced"
        ),
        "--since": dict(
            type=date.fromisoformat,
            metavar="DATE",
            help="leave the facts of earlier dates alone",
        ),
        "--unnumbered": dict(
            action="store_true", help="the files lack line_id and batch_ts"
        ),
        "--unordered": dict(
            action="store_true", help="reject all records that disagree on a key"
        ),
        "--data": dict(
            help=f"data folder with the static tables of {' and '.join(_STREAMS_REQUIRING_DATA)}"
        ),
        "--interval": dict(
            help="keep running and look for files this often, e.g. '5 minutes'"
        ),
        "--save": dict(
            metavar="FOLDER", help="write the result as Parquet into this new folder"
        ),
    }
    parser = ArgumentParser(
        prog="tallyhouse",
        description="Times are ISO 8601, and UTC unless they name a zone.",
    )
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    parser.add_argument(
        "--traceback", action="store_true", help="show where a failure arose"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")
    for name, (handler, argument_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in argument_names:
            subparser.add_argument(argument, **argument_specs[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    try:
        handler(
            SparkSession.getActiveSession()
            or build_session(args.master, dict(args.conf)),
            args,
        )
    except _EXPECTED_FAILURES as exc:
        _log.error("%s", _strip_stack_trace(exc), exc_info=args.traceback)
        return 1
    return 0


def _strip_stack_trace(exc: Exception) -> str:
    """Return the exception's message and causes without JVM stack frames."""
    return "\n".join(
        dict.fromkeys(
            line for line in str(exc).splitlines() if line and not line.startswith("\t")
        )
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _list_queries() -> None:
    for package in catalog.PACKAGES:
        print(f"{package}:")
        for name, query in catalog.get_package_queries(package).items():
            print(f"  {name:30}{inspect.getdoc(query).splitlines()[0]}")


def _read_initial_records(spark: SparkSession, args: Namespace) -> Tables | None:
    return read_records(spark, args.initial) if args.initial else None


def _read_initial_history(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return read_history(spark, args.initial) if args.initial else None


def _build_fact_policy(args: Namespace) -> FactPolicy:
    return FactPolicy(restate=args.restate, since=args.since)


def _show_summary(summary: DataFrame) -> None:
    summary.orderBy(*summary.columns[:2]).show(_MAX_DISPLAY_ROWS, truncate=False)
