"""Change data capture and merge queries over staged or logged rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedmirror.operators.changes import filter_by_load_date
from feedmirror.operators.history import capture_daily_changes
from feedmirror.plans.apply import (
    apply_load,
    capture_changes,
    merge_delta,
    rebuild_mirror,
)
from feedmirror.plans.backfill import replay_staged_days
from feedmirror.queries import scratch
from feedmirror.queries.defaults import CAPTURE_RUN, MERGE_RUN
from feedmirror.runs import Run
from feedmirror.sources.datasets import read_table
from feedmirror.sources.store import Branch


def payment_delta_capture(
    spark: SparkSession, data_dir: str, run: Run = CAPTURE_RUN
) -> DataFrame:
    """Classify a day's staged payments as inserted, updated or unchanged, with one row per payment."""
    return _build_captured_branch(
        scratch.store(spark).payments, data_dir, run
    ).delta.read()


def payment_duplicates_log(
    spark: SparkSession, data_dir: str, run: Run = CAPTURE_RUN
) -> DataFrame:
    """Log all staged payments with a duplicate key within the load date."""
    return (
        _build_captured_branch(scratch.store(spark).payments, data_dir, run)
        .duplicates.read()
        .drop("date")
    )


def person_delta_capture(
    spark: SparkSession, data_dir: str, run: Run = CAPTURE_RUN
) -> DataFrame:
    """Assign change types and surrogate keys to a day's staged persons, then deduplicate them."""
    return _build_captured_branch(
        scratch.store(spark).persons, data_dir, run
    ).delta.read()


def person_duplicates_log(
    spark: SparkSession, data_dir: str, run: Run = CAPTURE_RUN
) -> DataFrame:
    """Log each person's duplicate rows within the load date and flag the surviving record."""
    return (
        _build_captured_branch(scratch.store(spark).persons, data_dir, run)
        .duplicates.read()
        .drop("date")
    )


def payment_snapshot_delta(
    spark: SparkSession, data_dir: str, run: Run = CAPTURE_RUN
) -> DataFrame:
    """Apply a staged day as a full snapshot and return the delta, treating missing payments as deletes."""
    payments = scratch.store_with_tables(
        spark, data_dir, "payment_mirror", full_snapshots=True
    ).payments
    apply_load(payments, _read_staged_day(payments, data_dir, run), run, run.load_date)
    return payments.delta.read()


def person_snapshot_delta(
    spark: SparkSession, data_dir: str, run: Run = CAPTURE_RUN
) -> DataFrame:
    """Apply a staged day as a full snapshot and return the delta, treating missing persons as deletes."""
    persons = scratch.store_with_tables(
        spark, data_dir, "person_mirror", full_snapshots=True
    ).persons
    apply_load(persons, _read_staged_day(persons, data_dir, run), run, run.load_date)
    return persons.delta.read()


def payment_mirror_merge(
    spark: SparkSession, data_dir: str, run: Run = MERGE_RUN
) -> DataFrame:
    """Upsert one day of payment changes into the mirror, keeping the latest row per key and using soft deletes."""
    payments = scratch.store_with_tables(spark, data_dir, "payment_mirror").payments
    merge_delta(
        payments,
        filter_by_load_date(
            read_table(spark, data_dir, "payment_delta"), run.load_date
        ),
        run,
    )
    return payments.mirror.read()


def person_mirror_merge(
    spark: SparkSession, data_dir: str, run: Run = MERGE_RUN
) -> DataFrame:
    """Upsert one day of person changes into the mirror by personal number, or by document if there is no number."""
    persons = scratch.store_with_tables(spark, data_dir, "person_mirror").persons
    merge_delta(
        persons,
        filter_by_load_date(read_table(spark, data_dir, "person_delta"), run.load_date),
        run,
    )
    return persons.mirror.read()


def payment_mirror_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the payment mirror using only the full change log."""
    payments = scratch.store(spark).payments
    rebuild_mirror(payments, read_table(spark, data_dir, "payment_delta"))
    return payments.mirror.read()


def person_mirror_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the person mirror using only the full change log."""
    persons = scratch.store(spark).persons
    rebuild_mirror(persons, read_table(spark, data_dir, "person_delta"))
    return persons.mirror.read()


def payment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all staged payment loads in date order and return their combined deltas."""
    payments = scratch.payment_branch(spark, data_dir)
    replay_staged_days(payments, read_table(spark, data_dir, "payment_staging"))
    return payments.delta.read()


def person_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all staged person loads in date order and return the final mirror."""
    persons = scratch.store_with_tables(spark, data_dir, "person_mirror").persons
    replay_staged_days(persons, read_table(spark, data_dir, "person_staging"))
    return persons.mirror.read()


def keyed_table_change_capture(
    spark: SparkSession,
    data_dir: str,
    table: str = "events",
    key: Sequence[str] = ("user_id",),
    tracked: Sequence[str] = ("event_type",),
    carried: Sequence[str] = ("value",),
    time: str = "ts",
    tie_breakers: Sequence[str] = ("event_id",),
) -> DataFrame:
    """Capture daily changes in any keyed table, by default using each user's latest event per day."""
    return capture_daily_changes(
        read_table(spark, data_dir, table), key, tracked, carried, time, tie_breakers
    )


def _read_staged_day(branch: Branch, data_dir: str, run: Run) -> DataFrame:
    return filter_by_load_date(
        read_table(branch.spark, data_dir, f"{branch.entity.name}_staging"),
        run.load_date,
    )


def _build_captured_branch(branch: Branch, data_dir: str, run: Run) -> Branch:
    mirror = read_table(branch.spark, data_dir, f"{branch.entity.name}_mirror")
    capture_changes(branch, _read_staged_day(branch, data_dir, run), mirror, run)
    return branch
