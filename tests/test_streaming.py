"""Test streaming jobs with replayed micro-batches and late-arriving data."""

import os
from collections import Counter, namedtuple
from datetime import UTC, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from feedmirror import schemas
from feedmirror.queries import defaults, sql_fragments, streams, streams_sql
from feedmirror.session import create_scratch_folder
from feedmirror.sources.datasets import DECLARED_SCHEMAS
from feedmirror.sources.versioned import VersionedTable
from feedmirror.streaming import matches, mirrors, monitors
from feedmirror.streaming.batches import StreamConfig, batch_table
from feedmirror.streaming.replay import replay_with_restart
from tests.duck import assert_matches_sql, fetch
from tests.rows import TODAY, payment, person, table, values

NOON = datetime(2021, 5, 1, 12, tzinfo=UTC)

Person = namedtuple("Person", ["insert_date", *schemas.PERSON_FIELDS])


class CrashAfterWriting(StreamConfig):
    """Force a replay by failing after a micro-batch is written but before Spark commits it."""

    def start(self, stream, handler, mode="append"):
        def handle_and_crash(batch_df, batch):
            handler(batch_df, batch)
            raise InterruptedError("simulated crash")

        return super().start(stream, handle_and_crash, mode)


def with_every_batch_replayed(job):
    def start(*inputs, schedule):
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            job(
                *inputs, schedule=CrashAfterWriting(schedule.checkpoint)
            ).awaitTermination()
        return job(*inputs, schedule=schedule)

    return start


def replay(spark, job, first: str = "date = 'first'", **tables: list) -> None:
    data_dir = create_scratch_folder(spark, "data")
    for name, rows in tables.items():
        table(spark, DECLARED_SCHEMAS[name], rows).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    replay_with_restart(
        spark, data_dir, list(tables), expr(first), with_every_batch_replayed(job)
    )


def test_streamed_payment_mirror_is_independent_of_read_order(spark, odd_dir):
    mirror_df = streams.stream_feed_load_payments(spark, odd_dir)
    assert_matches_sql(
        mirror_df.drop("dws_job", "hash").toArrow(),
        odd_dir,
        streams_sql.STREAMED_PAYMENT_STATES,
    )


def sort_newest_first(persons: list[Person]) -> list[Person]:
    by_value = sorted(
        set(persons), key=lambda row: [(value is None, value) for value in row]
    )
    return sorted(by_value, key=lambda row: row.insert_date, reverse=True)


def get_current_persons(persons: list[Person]) -> list[Person]:
    """Return the latest row per person number, plus rows with a null number that are the latest for their document."""
    ranked = sort_newest_first(persons)

    def has_same_key(row: Person, other: Person) -> bool:
        return (
            other.hash_dc == row.hash_dc if row.hash is None else other.hash == row.hash
        )

    return [
        row
        for rank, row in enumerate(ranked)
        if not any(has_same_key(row, other) for other in ranked[:rank])
    ]


def build_expected_mirror_rows(records: list[Person]) -> list[Person]:
    """Merge one document's records into one row per person number, using each field's latest non-null value."""
    rows = []
    for number_hash in {row.hash for row in records} - {None} or {None}:
        raw_number = min(
            {row.gn for row in records if row.hash == number_hash is not None} - {None},
            default=None,
        )
        matched = [
            row._replace(hash=number_hash, gn=raw_number)
            for row in records
            if row.hash in (number_hash, None)
        ]
        columns = zip(*sort_newest_first(matched), *sort_newest_first(records))
        rows.append(
            Person(
                *(
                    next((value for value in column if value is not None), None)
                    for column in columns
                )
            )
        )
    return rows


@pytest.mark.parametrize("day", ["2021-05-28", defaults.MIDDLE_OF_FILES])
def test_streamed_person_mirror_reflects_all_files_regardless_of_restart_point(
    spark, odd_dir, monkeypatch, day
):
    monkeypatch.setattr(streams, "MIDDLE_OF_FILES", day)
    fields = ", ".join(schemas.PERSON_FIELDS)
    timestamp_sql = "timezone('Europe/Moscow', arrived_at)::VARCHAR"
    staged_sql = sql_fragments.staged_records(
        "NULL", "file_name", defaults.SALT, defaults.SYSTEM_ID
    )
    existing = [
        Person(*row)
        for row in fetch(odd_dir, f"SELECT insert_date, {fields} FROM person_mirror")
    ]
    incoming = [
        Person(*row)
        for row in fetch(
            odd_dir, f"SELECT ({timestamp_sql})[:19], {fields} FROM {staged_sql}"
        )
    ]
    by_document = {
        row.hash_dc: [
            other for other in existing + incoming if other.hash_dc == row.hash_dc
        ]
        for row in incoming
    }
    unchanged = [row for row in existing if row.hash_dc not in by_document]
    expected = get_current_persons(
        unchanged
        + [
            row
            for records in by_document.values()
            for row in build_expected_mirror_rows(records)
        ]
    )
    assert Counter(
        values(streams.stream_feed_load_persons(spark, odd_dir), *Person._fields)
    ) == Counter(expected)


@pytest.mark.parametrize("typo", [9e13, 1e300])
def test_office_totals_apply_office_changes_and_deletes_without_precision_loss(
    spark, store, typo
):
    change_log = [
        payment("typo", date="first", po=2, sm=typo),
        payment("small", date="first", po=2, sm=0.001),
        payment("typo", po=2, sm=typo, dws_act="D", insert_date=TODAY.stamp),
        payment("deleted", date="first", dws_act="D", insert_date=TODAY.stamp),
        payment("moved", date="first", dws_act="I"),
        payment("deleted", dws_act="I"),
        payment("moved", dws_act="U", po=2, insert_date=TODAY.stamp),
    ]
    totals = store.payments.side_table("totals", mirrors.OFFICE_TOTALS)
    job = partial(
        mirrors.follow_office_totals, mirror=store.payments.mirror, totals=totals
    )
    replay(spark, job, payment_delta=change_log)
    assert values(mirrors.office_totals(totals)) == [(2, 2, 10.001)]


def test_late_row_with_null_number_stays_superseded_after_document_change(
    spark, tmp_path
):
    change_log = [
        person("g", "old document", date="first", insert_date="2"),
        person("g", "new document", date="first", insert_date="3"),
        person(None, "old document", insert_date="1"),
    ]
    mirror = mirrors.StreamedPersonMirror(spark, str(tmp_path))
    replay(spark, mirror.follow, person_delta=change_log)
    assert values(mirror.read(), "hash_dc") == [("new document",)]


def test_emits_no_duplicate_alerts(spark, store, tmp_path):
    staged = [
        payment("new", d=None, date="first"),
        payment("new", d=None),
        payment(po=2),
        payment(),
    ]
    alerts = batch_table(spark, str(tmp_path / "alerts"), matches.ALERTS)
    mirror = store.payments.mirror
    mirror.replace(table(spark, schemas.PAYMENT_MIRROR, [payment()]))
    job = partial(
        matches.alert_on_changes,
        mirror=mirror,
        alerts=alerts,
        state_folder=str(tmp_path / "state"),
    )
    replay(spark, job, payment_staging=staged)
    assert values(alerts.read(), "hash_dc", "dws_act") == [("doc", "U"), ("new", "I")]


def test_joins_change_logs_regardless_of_arrival_order(spark, tmp_path):
    payments = [
        payment("a", date="first"),
        payment("a"),
        payment("b"),
        payment("b", dws_job="another run"),
    ]
    persons = [
        person("1", "a", nk="k1"),
        person("2", "b", nk="k2", date="first"),
        person("3", "b", nk="k3"),
    ]
    keyed_payments = batch_table(spark, str(tmp_path / "keyed"), matches.KEYED_PAYMENTS)
    job = partial(
        matches.join_logs, matches=keyed_payments, state_folder=str(tmp_path / "state")
    )
    replay(spark, job, payment_delta=payments, person_delta=persons)
    assert values(keyed_payments.read(), "hash_dc", "nk") == [
        ("a", "k1"),
        ("b", "k2"),
        ("b", "k3"),
    ]


def test_hourly_counts_persist_across_restarts(spark, tmp_path):
    records = [
        ("SZN_s_1", i, NOON + timedelta(minutes=minutes))
        for i, minutes in enumerate([0, 60, 59])
    ]
    windows = VersionedTable(spark, str(tmp_path), monitors.ARRIVAL_WINDOWS)
    job = partial(monitors.count_arrivals, windows=windows)
    replay(spark, job, feed_records=records, first="record_no < 2")
    counts = values(windows.read(), "window_start", "n_records")
    assert counts == [("2021-05-01 12:00:00", 2), ("2021-05-01 13:00:00", 1)]


def test_late_file_merges_two_delivery_sessions(spark, tmp_path):
    offsets = {"first": 0, "late": 3600, "second": 7200, "apart": 10_800.000001}
    files = [
        (f"SZN_s_1_{name}.xml", NOON + timedelta(seconds=offset), b"12")
        for name, offset in offsets.items()
    ]
    deliveries = VersionedTable(spark, str(tmp_path), monitors.DELIVERIES)
    job = partial(monitors.track_deliveries, deliveries=deliveries)
    replay(spark, job, feed_files=files, first="file_name NOT LIKE '%late%'")
    assert values(deliveries.read(), "n_files", "n_bytes") == [(1, 2), (3, 6)]
