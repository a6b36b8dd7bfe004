"""Streaming queries that replay a full stored table through a job, with a restart partway through.

Newer rows are replayed before the restart and older rows after it, so every job also has to handle
late-arriving data.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from feedmirror.functions.dates import to_local_date
from feedmirror.functions.pseudonyms import Salt
from feedmirror.queries import scratch
from feedmirror.queries.defaults import (
    CAPTURE_RUN,
    MIDDLE_OF_FILES,
    MIDDLE_OF_LOG,
    SALT,
    SYSTEM_ID,
)
from feedmirror.schemas import QUARANTINED_FILES
from feedmirror.session import create_scratch_folder
from feedmirror.sources.datasets import read_table
from feedmirror.sources.keyed import KeyedTable
from feedmirror.sources.store import BY_BATCH, Branch
from feedmirror.streaming import matches, mirrors, monitors
from feedmirror.streaming.batches import batch_table
from feedmirror.streaming.feed import FeedStream
from feedmirror.streaming.replay import replay_with_restart


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, salt: str = SALT
) -> DataFrame:
    """Stage each incoming XML file exactly once and return the payment staging table."""
    store = scratch.store(spark, partition_by=BY_BATCH)
    job = _feed_stream(store, salt).stage
    replay_with_restart(
        spark, data_dir, ["feed_files"], _arrived_since(MIDDLE_OF_FILES), job
    )
    return store.payments.staging.read().drop("batch")


def stream_feed_load_payments(
    spark: SparkSession, data_dir: str, salt: str = SALT
) -> DataFrame:
    """Update the payment tables directly from incoming XML files and return the final mirror."""
    payments = scratch.payment_branch(spark, data_dir, partition_by=BY_BATCH)
    job = _feed_stream([payments], salt).load
    replay_with_restart(
        spark, data_dir, ["feed_files"], _arrived_since(MIDDLE_OF_FILES), job
    )
    return payments.mirror.read()


def stream_feed_load_persons(
    spark: SparkSession, data_dir: str, salt: str = SALT
) -> DataFrame:
    """Update the person tables directly from incoming XML files and return the final mirror."""
    layout = {
        "partition_by": BY_BATCH,
        "buckets": scratch.mirror_buckets(spark, data_dir, "person_mirror"),
    }
    persons = scratch.store_with_tables(
        spark, data_dir, "person_mirror", **layout
    ).persons
    job = _feed_stream([persons], salt).load
    replay_with_restart(
        spark, data_dir, ["feed_files"], _arrived_since(MIDDLE_OF_FILES), job
    )
    return persons.mirror.read()


def stream_payment_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the payment change log as a stream and return the resulting mirror."""
    mirror = scratch.payment_branch(spark, data_dir).mirror
    job = partial(mirrors.follow_keyed_log, mirror=mirror)
    replay_with_restart(
        spark, data_dir, ["payment_delta"], _loaded_since(MIDDLE_OF_LOG), job
    )
    return mirror.read()


def stream_person_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the person change log as a stream and return the resulting mirror."""
    num_buckets = scratch.mirror_buckets(spark, data_dir, "person_mirror")
    mirror = mirrors.StreamedPersonMirror(
        spark, create_scratch_folder(spark, "persons"), num_buckets
    )
    mirror.start_from(read_table(spark, data_dir, "person_mirror"))
    replay_with_restart(
        spark, data_dir, ["person_delta"], _loaded_since(MIDDLE_OF_LOG), mirror.follow
    )
    return mirror.read()


def stream_office_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain active payment totals per office as payments are inserted, reassigned and deleted."""
    payments = scratch.payment_branch(spark, data_dir)
    totals = payments.side_table("office_totals", mirrors.OFFICE_TOTALS)
    job = partial(mirrors.follow_office_totals, mirror=payments.mirror, totals=totals)
    replay_with_restart(
        spark, data_dir, ["payment_delta"], _loaded_since(MIDDLE_OF_LOG), job
    )
    return mirrors.office_totals(totals)


def stream_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each new or changed payment once as staged rows stream in."""
    alerts = batch_table(spark, create_scratch_folder(spark, "alerts"), matches.ALERTS)
    mirror = scratch.payment_branch(spark, data_dir).mirror
    state_folder = create_scratch_folder(spark, "alert-state")
    job = partial(
        matches.alert_on_changes,
        mirror=mirror,
        alerts=alerts,
        state_folder=state_folder,
    )
    replay_with_restart(
        spark, data_dir, ["payment_staging"], _loaded_since(CAPTURE_RUN.load_date), job
    )
    return alerts.read().drop("batch")


def stream_payment_person_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two change logs as streams to enrich each payment with the person key from the same run."""
    sink = batch_table(
        spark, create_scratch_folder(spark, "keyed-payments"), matches.KEYED_PAYMENTS
    )
    job = partial(
        matches.join_logs,
        matches=sink,
        state_folder=create_scratch_folder(spark, "join-state"),
    )
    # Split by change type rather than date, so that matching rows often arrive on opposite sides of the restart.
    replay_with_restart(
        spark, data_dir, ["payment_delta", "person_delta"], isnotnull("dws_act"), job
    )
    return sink.read().drop("batch")


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed records and missing identifiers per sender and hourly arrival window."""
    windows = KeyedTable(
        spark,
        create_scratch_folder(spark, "arrivals"),
        monitors.ARRIVAL_WINDOWS,
        key=monitors.ARRIVAL_KEY,
    )
    job = partial(monitors.count_arrivals, windows=windows)
    replay_with_restart(
        spark, data_dir, ["feed_records"], _arrived_since(MIDDLE_OF_LOG), job
    )
    return windows.read()


def stream_delivery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sender's incoming files into deliveries to detect when a batch is complete."""
    deliveries = KeyedTable(
        spark,
        create_scratch_folder(spark, "deliveries"),
        monitors.DELIVERIES,
        key=monitors.DELIVERY_KEY,
    )
    job = partial(monitors.track_deliveries, deliveries=deliveries)
    replay_with_restart(
        spark, data_dir, ["feed_files"], _arrived_since(MIDDLE_OF_FILES), job
    )
    return deliveries.read()


def _feed_stream(branches: Sequence[Branch], salt: str) -> FeedStream:
    spark = branches[0].spark
    quarantine = batch_table(
        spark, create_scratch_folder(spark, "quarantine"), QUARANTINED_FILES
    )
    return FeedStream(branches, quarantine, Salt(spark, salt), SYSTEM_ID)


def _arrived_since(start_date: str) -> Column:
    return to_local_date("arrived_at") >= start_date


def _loaded_since(start_date: str) -> Column:
    return col("date") >= start_date
