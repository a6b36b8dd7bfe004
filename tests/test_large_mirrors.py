"""Check that job results are unchanged when the mirror is treated as too large to shuffle or copy."""

import pytest

from feedmirror import schemas
from feedmirror.plans.apply import apply_load
from feedmirror.plans.erasure import erase_deleted_persons
from feedmirror.plans.setup import create_store, import_tables
from feedmirror.queries import changes, changes_sql, streams, streams_sql
from feedmirror.sources import keyed
from feedmirror.sources.versioned import INITIAL_LOAD_ID
from tests.duck import assert_matches_sql
from tests.rows import TODAY, YESTERDAY, get_final_plan, payment, person, table, values


@pytest.fixture(autouse=True)
def every_mirror_is_large(monkeypatch):
    monkeypatch.setattr(
        keyed, "_is_worth_a_broadcast", lambda hashes, folder: folder.exists()
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            changes.payment_backfill,
            changes_sql.PAYMENT_BACKFILL,
            id="payment backfill",
        ),
        pytest.param(
            changes.person_backfill, changes_sql.PERSON_BACKFILL, id="person backfill"
        ),
        pytest.param(
            streams.stream_payment_mirror,
            streams_sql.STREAM_PAYMENT_MIRROR,
            id="payment stream",
        ),
        pytest.param(
            streams.stream_person_mirror,
            streams_sql.STREAM_PERSON_MIRROR,
            id="person stream",
        ),
    ],
)
def test_large_mirror_results_match_sql(spark, odd_dir, query, statement):
    assert_matches_sql(query(spark, odd_dir).toArrow(), odd_dir, statement)


def test_load_affects_persons_with_matching_number_or_document(spark, store):
    mirror = store.persons.mirror
    existing = [
        person("1", "sent"),
        person(None, "sent"),
        person("2", "replaced"),
        person("3", "c"),
        person(None, "d"),
    ]
    staged = table(
        spark,
        schemas.PERSON_STAGING,
        [person("1", "sent"), person("2", "new"), person(None, "stranger")],
    )

    mirror.replace(table(spark, schemas.PERSON_MIRROR, existing), INITIAL_LOAD_ID)
    with mirror.split_before("day 1", staged) as split:
        assert (split.affected.count(), split.unaffected) == (5, None)

    mirror.replace(mirror.read(), "day 1")
    with mirror.split_before("day 2", staged) as split:
        assert values(split.affected, "hash_dc") == [
            ("replaced",),
            ("sent",),
            ("sent",),
        ]
        assert values(split.unaffected, "hash_dc") == [("c",), ("d",)]
        assert "hashpartitioning" not in get_final_plan(split.unaffected)


def test_erasure_removes_rows_from_patch_versions(spark, store, tmp_path):
    tables = {
        "payment_mirror": table(
            spark,
            schemas.PAYMENT_MIRROR,
            [payment("gone"), payment("kept"), payment("idle")],
        ),
        "person_mirror": table(
            spark, schemas.PERSON_MIRROR, [person("1", "gone", deleted_flag="Y")]
        ),
    }
    import_tables(store, tables)
    staged = table(
        spark, schemas.PAYMENT_STAGING, [payment("gone", po=0), payment("kept", po=0)]
    )
    apply_load(store.payments, staged, YESTERDAY, YESTERDAY.load_date, may_patch=True)
    assert store.payments.mirror.current_version().base

    erase_deleted_persons(store, str(tmp_path / "journal"))
    assert values(store.payments.mirror.all_states().read(), "hash_dc", "po") == [
        ("idle", 1),
        ("kept", 0),
        ("kept", 1),
    ]


def test_catalog_table_reflects_each_backfilled_day(spark, tmp_path):
    tables = {"payment_mirror": table(spark, schemas.PAYMENT_MIRROR, [payment("idle")])}
    payments = create_store(
        spark, "backfilled", str(tmp_path / "a"), str(tmp_path / "b"), tables
    ).payments
    for n_rows, run in enumerate([YESTERDAY, TODAY], start=2):
        staged = table(spark, schemas.PAYMENT_STAGING, [payment(run.job_id)])
        apply_load(payments, staged, run, run.load_date, may_patch=True)
        catalog_rows = values(spark.table("backfilled.payment_mirror"))
        assert (
            catalog_rows == values(payments.mirror.read())
            and len(catalog_rows) == n_rows
        )
