"""Test batch jobs under failures, restarts and reruns."""

from dataclasses import replace
from pathlib import Path

import pyarrow.orc
import pytest

from feedmirror import schemas
from feedmirror.plans import backfill
from feedmirror.plans.apply import (
    EmptySnapshot,
    apply_load,
    capture_changes,
    rebuild_mirror,
)
from feedmirror.plans.archive import archive_files, type_records
from feedmirror.plans.erasure import erase_deleted_persons
from feedmirror.plans.rotation import build_hash_mapping, rotate_payments
from feedmirror.plans.setup import import_tables
from feedmirror.sources.store import Store
from feedmirror.sources.tables import FileTable
from tests.rows import TODAY, YESTERDAY, payment, person, table, values


def read_store_contents(store: Store) -> dict[str, list[tuple]]:
    return {
        name: values(stored_table.read())
        for name, stored_table in store.tables().items()
    }


def stop(*arguments):
    raise InterruptedError


def test_backfill_resumes_after_last_completed_day_and_matches_rebuild(
    spark, store, monkeypatch
):
    rows = [payment(date=YESTERDAY.load_date), payment(po=2), payment("other")]
    staging = table(spark, schemas.PAYMENT_STAGING, rows)
    payments = store.payments
    applied_dates = []

    def apply_then_interrupt(*arguments, **kwargs):
        apply_load(*arguments, **kwargs)
        applied_dates.append(arguments[-1])
        stop()

    monkeypatch.setattr(backfill, "apply_load", apply_then_interrupt)
    for _ in range(2):
        with pytest.raises(InterruptedError):
            backfill.replay_staged_days(payments, staging)
    backfill.replay_staged_days(payments, staging)
    assert applied_dates == [YESTERDAY.load_date, TODAY.load_date]
    assert values(payments.delta.read(), "hash_dc", "dws_act") == [
        ("doc", "I"),
        ("doc", "U"),
        ("other", "I"),
    ]

    merged = values(payments.mirror.read())
    rebuild_mirror(payments, payments.delta.read())
    assert values(payments.mirror.read()) == merged


def test_capture_retry_overwrites_own_output_and_keeps_earlier_same_day_runs(
    spark, store
):
    mirror = table(spark, schemas.PAYMENT_MIRROR, [])
    later_run = replace(TODAY, job_id="job-3")
    for run, office in ((TODAY, 1), (later_run, 2), (later_run, 3)):
        capture_changes(
            store.payments,
            table(spark, schemas.PAYMENT_STAGING, [payment(po=office)] * 2),
            mirror,
            run,
        )
    assert values(store.payments.delta.read(), "dws_job", "po") == [
        ("job-2", 1),
        ("job-3", 3),
    ]
    assert values(store.payments.duplicates.read(), "po") == [(1,), (1,), (3,), (3,)]


def test_empty_snapshot_is_rejected(spark, tmp_path):
    persons = Store.at(
        spark, str(tmp_path / "a"), str(tmp_path / "b"), full_snapshots=True
    ).persons
    with pytest.raises(EmptySnapshot):
        apply_load(
            persons, table(spark, schemas.PERSON_STAGING, []), TODAY, TODAY.load_date
        )


def test_interrupted_erasure_resumes_and_purges_rows_from_all_versions(
    spark, store, tmp_path, monkeypatch
):
    persons = [
        person("1", "gone", deleted_flag="Y"),
        person("2", "shared", deleted_flag="Y"),
        person("3", "shared"),
    ]
    payments = [
        payment("gone", date="day 1"),
        payment("gone", date="day 2", sm=1.0),
        payment("shared", date="day 2"),
    ]
    tables = {
        "person_mirror": table(spark, schemas.PERSON_MIRROR, persons),
        "payment_delta": table(
            spark, schemas.PAYMENT_DELTA, [*payments, payment("unknown", date="day 3")]
        ),
    }
    import_tables(store, tables)
    store.persons.mirror.replace(store.persons.mirror.read())
    unaffected_files = sorted(Path(store.payments.delta.path, "date=day 3").iterdir())

    rewrite = FileTable.rewrite
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            FileTable,
            "rewrite",
            lambda t, *args: (rewrite if "person_mirror" in t.path else stop)(t, *args),
        )
        erase_deleted_persons(store, str(tmp_path / "journal"))
    assert store.persons.mirror.read().count() == 2

    report = erase_deleted_persons(store, str(tmp_path / "journal"))
    assert values(report.filter("n_before > 0")) == [
        ("payment_delta", 4, 2, 1),
        ("person_mirror", 3, 2, 1),
    ]
    assert report.count() == 8
    files = [file for branch in store for file in Path(branch.root).rglob("*.orc")]
    remaining_docs = {
        document
        for file in files
        for document in pyarrow.orc.read_table(file)["hash_dc"].to_pylist()
    }
    assert remaining_docs == {"shared", "unknown"}
    assert (
        sorted(Path(store.payments.delta.path, "date=day 3").iterdir())
        == unaffected_files
    )


def test_archive_quarantines_malformed_files(spark, tmp_path):
    files = [
        ("whole.xml", b"<r><cl><vd>A</vd></cl></r>"),
        ("cut.xml", b"<r><cl/>"),
        ("empty.xml", b""),
        ("a.txt", b""),
    ]
    records = FileTable(spark, str(tmp_path / "records"), schemas.TEXT_RECORDS)
    malformed = FileTable(spark, str(tmp_path / "malformed"), schemas.QUARANTINED_FILES)
    archive_files(
        table(spark, "file_name string, content binary", files), records, malformed
    )
    assert values(records.read(), "file_name", "vd") == [("whole.xml", "A")]
    assert values(malformed.read()) == [
        ("cut.xml", "malformed_file"),
        ("empty.xml", "malformed_file"),
    ]


def test_invalid_records_are_quarantined_with_raw_values_and_failing_fields(
    spark, tmp_path
):
    valid_record = {"record_no": 1, "po": " 7", "dc": "", "sm": "1e2", "pm": "2"}
    raw = table(
        spark,
        schemas.FEED_RECORDS,
        [valid_record, valid_record | {"record_no": 2, "dc": None, "sm": "1,5"}],
    )
    valid = FileTable(spark, str(tmp_path / "valid"), schemas.TYPED_RECORDS)
    quarantine = FileTable(
        spark, str(tmp_path / "quarantine"), schemas.QUARANTINED_RECORDS
    )
    type_records(raw, valid, quarantine)
    assert values(valid.read(), "record_no", "po", "sm") == [(1, 7, 100.0)]
    assert values(quarantine.read(), "record_no", "po", "sm", "failing_fields") == [
        (2, " 7", "1,5", ["dc", "sm"])
    ]
