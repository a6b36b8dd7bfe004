"""Command-line interface for the production jobs. Each job can be run from any scheduler and is safe to retry.

Pass @FILE to read arguments from a file, one per line, so the options of a store can be kept in one place.
"""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from feedmirror.functions.file_names import LOADED_PREFIXES
from feedmirror.functions.pseudonyms import Salt
from feedmirror.operators.persons import PERSONS
from feedmirror.plans import maintenance
from feedmirror.plans.apply import EmptySnapshot, rebuild_mirror
from feedmirror.plans.backfill import load_days
from feedmirror.plans.daily import load_day
from feedmirror.plans.erasure import ErasureIncomplete, erase_deleted_persons
from feedmirror.plans.ingest import BatchRejected, Feed
from feedmirror.plans.person_database import PersonDatabase
from feedmirror.plans.rotation import repair_staged_pseudonyms, rotate_store
from feedmirror.plans.run_log import record_starts, run_log
from feedmirror.plans.setup import create_store, declare_file_table
from feedmirror.queries.index import all_queries
from feedmirror.reports.store_contents import compute_layer_totals
from feedmirror.runs import Run, date_range
from feedmirror.schemas import QUARANTINED_FILES
from feedmirror.session import build_session
from feedmirror.sources.database import Database
from feedmirror.sources.datasets import (
    CATALOG_PREFIX,
    DROP_FOLDER_PREFIX,
    STORE_TABLES,
    read_table,
)
from feedmirror.sources.drop_folder import stream_files
from feedmirror.sources.store import BY_BATCH, BY_DATE, LayoutConflictError, Store
from feedmirror.sources.tables import FileTable
from feedmirror.sources.versioned import OutOfOrderLoadError
from feedmirror.streaming.batches import StreamConfig, batch_table
from feedmirror.streaming.feed import FeedStream

Job = Callable[[SparkSession, argparse.Namespace], None]

# Secrets are read from the environment, because arguments are visible in process lists and Spark's logs.
SALT_VARIABLE = "FEEDMIRROR_SALT"
NEW_SALT_VARIABLE = "FEEDMIRROR_NEW_SALT"
JDBC_URL_VARIABLE = "FEEDMIRROR_JDBC_URL"

_SECRET_PARAMETERS = {"salt": SALT_VARIABLE, "new_salt": NEW_SALT_VARIABLE}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedmirror").setLevel(logging.INFO)
    try:
        options.job(SparkSession.getActiveSession() or build_session(), options)
    except (BatchRejected, EmptySnapshot, OutOfOrderLoadError) as error:
        print(f"not loaded: {error}", file=sys.stderr)
        return 1
    except (LayoutConflictError, ErasureIncomplete) as error:
        print(f"failed: {error}", file=sys.stderr)
        return 1
    return 0


def _create_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register the eight tables, the key link view and the run log in the catalog."""
    if not options.database:
        raise SystemExit("create-store needs --database")
    contents = options.import_from and {
        name: read_table(spark, options.import_from, name) for name in STORE_TABLES
    }
    layout = _open_store(spark, options).record_layout().layout
    create_store(
        spark, options.database, options.payments, options.persons, contents, **layout
    )
    declare_file_table(_open_run_log(spark, options))


def _run_daily_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the files dated the day before the load date."""
    run = _build_run(options)
    feed = _build_feed(spark, options)
    store = _open_store(spark, options, BY_DATE).record_layout()
    record_starts(_open_run_log(spark, options), [run], datetime.now(UTC))
    load_day(feed, store, run)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill a date range in order, and list any skipped days."""
    feed = _build_feed(spark, options)
    runs = [Run.catching_up(day) for day in date_range(options.first, options.last)]
    store = _open_store(spark, options, BY_DATE).record_layout()
    record_starts(_open_run_log(spark, options), runs, datetime.now(UTC))
    for day, reason in load_days(feed, store, options.first, options.last).items():
        print(f"skipped {day}: {reason}")


def _run_streaming_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load files as they arrive, including late-arriving files."""
    feed = _build_feed(spark, options)
    quarantine = batch_table(
        spark, f"{options.payments}/quarantined_files", QUARANTINED_FILES
    )
    store = _open_store(spark, options, BY_BATCH).record_layout()
    job = FeedStream(store, quarantine, feed.salt, feed.system_id, feed.prefixes)
    files = stream_files(spark, feed.folder, max_bytes_per_batch=options.batch_bytes)
    job.load(
        files, StreamConfig(options.checkpoint, options.interval)
    ).awaitTermination()


def _publish_persons(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy one day of the person tables, and the person mirror, to a relational database."""
    persons = _open_store(spark, options).persons
    load_date = (
        options.load_date or persons.staging.read().selectExpr("max(date)").first()[0]
    )
    _open_person_database(spark, options).publish_day(
        persons, load_date or persons.mirror.last_load()
    )


def _capture_persons(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply one day of person records staged in a relational database to that database's tables."""
    _open_person_database(spark, options).capture_day(
        _build_run(options), replace(PERSONS, full_snapshots=options.full_snapshots)
    )


def _roll_back(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll back the latest daily load."""
    for branch in _open_store(spark, options, BY_DATE):
        maintenance.roll_back(branch, options.load_date)


def _rebuild_mirrors(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild both mirrors from their delta logs."""
    for branch in _open_store(spark, options):
        rebuild_mirror(branch, branch.delta.read())


def _compact_payment_log(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the payment delta log."""
    maintenance.compact_delta(_open_store(spark, options).payments)


def _purge_tombstones(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop old tombstones from the payment mirror."""
    maintenance.purge_tombstones(
        _open_store(spark, options).payments.mirror, options.before
    )


def _erase_deleted_persons(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase deleted persons from all tables. Rerun with the same request id to resume an interrupted erasure."""
    erase_deleted_persons(
        _open_store(spark, options), f"{options.persons}/erasures/{options.request}"
    ).show()


def _repair_hashes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Repair staged hashes that were computed with a different salt or from a missing personal number."""
    repair_staged_pseudonyms(
        _open_store(spark, options), Salt(spark, _get_secret(SALT_VARIABLE))
    )


def _repair_timestamps(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reset future timestamps on mirror rows to the start time of their run."""
    for branch in _open_store(spark, options):
        maintenance.repair_future_timestamps(
            branch, _open_run_log(spark, options).read()
        )


def _rotate_salt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create a new store from both mirrors, using a new salt."""
    old_store = _open_store(spark, options)
    salt = Salt(spark, _get_secret(NEW_SALT_VARIABLE))
    new_store = Store.open(
        spark, options.new_payments, options.new_persons, **old_store.layout
    ).record_layout()
    unmatched_table = rotate_store(old_store, new_store, salt)
    print(
        f"{unmatched_table.read().count()} payments of unknown documents stay in {unmatched_table.path}"
    )


def _show_status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show row counts and list superseded mirror versions."""
    store = _open_store(spark, options)
    compute_layer_totals(store).orderBy("entity", "layer").show()
    for branch in store:
        print(f"last {branch.entity.name} load: {branch.mirror.last_load() or 'none'}")
        for folder in branch.mirror.superseded():
            print(f"superseded: {folder}")


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report, or dry-run a job on a copy of the tables."""
    query = all_queries()[options.name]
    parameters = inspect.signature(query, eval_str=True).parameters
    secrets = {
        name: _get_secret(env_var)
        for name, env_var in _SECRET_PARAMETERS.items()
        if name in parameters
    }
    result = query(
        spark,
        options.data,
        **_parse_query_arguments(parameters, options.set),
        **secrets,
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _parse_query_arguments(
    parameters: Mapping[str, inspect.Parameter], settings: Sequence[str]
) -> dict:
    """Parse `--set`. Column lists are comma-separated, and `run` is built from `load_date`, `job_id` and `stamp`."""
    raw_args = dict(pair.partition("=")[::2] for pair in settings)
    arguments = {}
    if "run" in parameters:
        run = (
            Run.catching_up(_normalize_date_arg(raw_args.pop("load_date")))
            if "load_date" in raw_args
            else parameters["run"].default
        )
        arguments["run"] = Run(
            raw_args.pop("job_id", run.job_id),
            run.load_date,
            _normalize_timestamp_arg(raw_args.pop("stamp", run.stamp)),
        )
    for name, text in raw_args.items():
        if name not in parameters.keys() - {
            "spark",
            "data_dir",
            "run",
            *_SECRET_PARAMETERS,
        }:
            raise SystemExit(f"this query has no parameter {name} to set")
        is_list = parameters[name].annotation == Sequence[str]
        arguments[name] = tuple(filter(None, text.split(","))) if is_list else text
    return arguments


def _get_secret(env_var: str) -> str:
    if not os.environ.get(env_var):
        raise SystemExit(f"set the environment variable {env_var}")
    return os.environ[env_var]


def _open_store(
    spark: SparkSession,
    options: argparse.Namespace,
    partition_by: tuple[str, ...] | None = None,
) -> Store:
    """Open the store with its recorded layout, which must match the options and the command's partitioning."""
    if options.streamed and partition_by == BY_DATE:
        raise LayoutConflictError("this command does not work on a streamed store")
    partition_by = BY_BATCH if options.streamed else partition_by
    layout = {
        "full_snapshots": options.full_snapshots,
        "buckets": options.buckets,
        "partition_by": partition_by,
    }
    requested_layout = {name: value for name, value in layout.items() if value}
    return Store.open(
        spark, options.payments, options.persons, options.database, **requested_layout
    )


def _build_run(options: argparse.Namespace) -> Run:
    run = (
        Run.catching_up(options.load_date) if options.load_date else Run.starting_now()
    )
    return replace(
        run, job_id=options.job_id or run.job_id, stamp=options.stamp or run.stamp
    )


def _open_person_database(
    spark: SparkSession, options: argparse.Namespace
) -> PersonDatabase:
    person_db = PersonDatabase(
        Database(spark, _get_secret(JDBC_URL_VARIABLE), connections=options.connections)
    )
    if options.create_tables:
        person_db.create()
    return person_db


def _open_run_log(spark: SparkSession, options: argparse.Namespace) -> FileTable:
    return run_log(spark, options.payments, options.database)


def _build_feed(spark: SparkSession, options: argparse.Namespace) -> Feed:
    return Feed(
        options.feed,
        Salt(spark, _get_secret(SALT_VARIABLE)),
        options.system_id,
        tuple(options.prefixes),
    )


def _build_parser() -> argparse.ArgumentParser:
    store = argparse.ArgumentParser(add_help=False)
    store.add_argument(
        "--payments", required=True, help="location of the payment tables"
    )
    store.add_argument(
        "--persons",
        required=True,
        help="location of the person tables, which hold personal data",
    )
    store.add_argument(
        "--database", help="catalog database whose tables are kept current"
    )
    store.add_argument(
        "--buckets",
        type=int,
        help="bucket the payment mirror, so that loads do not shuffle it",
    )
    store.add_argument(
        "--full-snapshots",
        action="store_true",
        help="delete the rows that a load lacks",
    )
    store.add_argument(
        "--streamed",
        action="store_true",
        help="the store is filled by the stream command",
    )

    feed = argparse.ArgumentParser(add_help=False)
    feed.add_argument(
        "--feed", required=True, help="folder into which senders drop their XML files"
    )
    feed.add_argument(
        "--system-id",
        required=True,
        help="name of the source system, stored with each row",
    )
    feed.add_argument(
        "--prefixes",
        nargs="+",
        default=LOADED_PREFIXES,
        help="prefixes of the files to load",
    )

    run = argparse.ArgumentParser(add_help=False)
    run.add_argument(
        "--load-date", type=_normalize_date_arg, help="yyyy-MM-dd; by default today"
    )
    run.add_argument("--job-id", help="id of the run, stored with each row")
    run.add_argument(
        "--stamp", type=_normalize_timestamp_arg, help="yyyy-MM-dd HH:mm:ss"
    )

    jdbc = argparse.ArgumentParser(add_help=False)
    jdbc.add_argument(
        "--create-tables",
        action="store_true",
        help="first create any missing table and the view",
    )
    jdbc.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="how many tasks connect at once",
    )

    parser = argparse.ArgumentParser(
        prog="feedmirror", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job: Job, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    create = add_command("create-store", _create_tables, store)
    create.add_argument(
        "--import-from", help="data set that replaces the tables' content"
    )

    add_command("daily", _run_daily_load, store, feed, run)

    backfill = add_command("backfill", _backfill, store, feed)
    backfill.add_argument(
        "--first", type=_normalize_date_arg, required=True, help="first load date"
    )
    backfill.add_argument(
        "--last", type=_normalize_date_arg, required=True, help="last load date"
    )

    stream = add_command("stream", _run_streaming_load, store, feed)
    stream.add_argument(
        "--checkpoint", required=True, help="shared folder for the stream's progress"
    )
    stream.add_argument(
        "--interval",
        help='such as "5 minutes"; by default, load what is there and stop',
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        help="work off a backlog in batches of about this size",
    )

    publish = add_command("publish-persons", _publish_persons, store, jdbc)
    publish.add_argument(
        "--load-date", type=_normalize_date_arg, help="by default that of the last load"
    )

    capture = add_command("capture-persons", _capture_persons, run, jdbc)
    capture.add_argument(
        "--full-snapshots",
        action="store_true",
        help="delete the persons that the day lacks",
    )

    roll_back = add_command("roll-back", _roll_back, store)
    roll_back.add_argument(
        "--load-date",
        type=_normalize_date_arg,
        required=True,
        help="refused if a later day has been loaded",
    )

    add_command("rebuild", _rebuild_mirrors, store)
    add_command("compact", _compact_payment_log, store)
    add_command("purge", _purge_tombstones, store).add_argument(
        "--before",
        type=_normalize_timestamp_arg,
        required=True,
        help="yyyy-MM-dd HH:mm:ss",
    )
    add_command("erase", _erase_deleted_persons, store).add_argument(
        "--request", required=True, help="id of this erasure"
    )
    add_command("repair-hashes", _repair_hashes, store)
    add_command("repair-stamps", _repair_timestamps, store)

    rotate = add_command("rotate-salt", _rotate_salt, store)
    rotate.add_argument(
        "--new-payments",
        required=True,
        help="location of the new store's payment tables",
    )
    rotate.add_argument(
        "--new-persons", required=True, help="location of the new store's person tables"
    )

    add_command("status", _show_status, store)

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of %(choices)s"
    )
    data_help = f"folder of Parquet tables, {CATALOG_PREFIX}<database> or {DROP_FOLDER_PREFIX}<drop folder>"
    query.add_argument("--data", required=True, help=data_help)
    query.add_argument(
        "--set",
        nargs="+",
        default=[],
        metavar="NAME=TEXT",
        help="as in load_date=2021-06-01 key=a,b",
    )
    query.add_argument(
        "--output",
        help="new folder for the whole result, as Parquet; by default, print its start",
    )
    return parser


def _normalize_date_arg(text: str) -> str:
    """Normalise to yyyy-MM-dd. Dates and timestamps are compared as strings, so other formats would sort wrongly."""
    return date.fromisoformat(text).isoformat()


def _normalize_timestamp_arg(text: str) -> str:
    return f"{datetime.fromisoformat(text):%Y-%m-%d %H:%M:%S}"
