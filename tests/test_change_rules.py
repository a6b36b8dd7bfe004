"""One hand-written test case for each change labelling, deduplication and merge rule."""

from dataclasses import replace

import pytest

from feedmirror import schemas
from feedmirror.operators.changes import PAYMENTS, KeyedEntity
from feedmirror.operators.persons import PERSONS
from tests.rows import TODAY, YESTERDAY, payment, person, table, values

OLD = YESTERDAY.stamp
NEW = TODAY.stamp
FUTURE = "2021-07-01 00:00:00"

PAYMENT_MIRROR = [
    payment("absent"),
    payment("absent tombstone", deleted_flag="Y"),
    payment("corrected", sm=10.0),
    payment("from the future", insert_date=FUTURE),
    payment("future tombstone", deleted_flag="Y", insert_date=FUTURE),
    payment("null key", d=None),
    payment("null value"),
    payment("revived", deleted_flag="Y"),
    payment("unchanged"),
    payment("updated"),
]
INCOMING_PAYMENTS = [
    payment("corrected", sm=11.0),
    payment("doubled", po=2),
    payment("doubled", po=1),
    payment("from the future", po=2),
    payment("future tombstone", po=2),
    payment("new"),
    payment("null key", d=None),
    payment("null value", po=None),
    payment("revived"),
    payment("unchanged"),
    payment("updated", po=2),
]


@pytest.fixture(scope="module")
def payment_tables(spark):
    return table(spark, schemas.PAYMENT_STAGING, INCOMING_PAYMENTS), table(
        spark, schemas.PAYMENT_MIRROR, PAYMENT_MIRROR
    )


def test_payments_are_labelled_then_filled_then_deduplicated(payment_tables):
    changes = PAYMENTS.capture(*payment_tables, TODAY)
    assert values(changes.delta, "hash_dc", "dws_act", "po") == [
        ("corrected", "I", 1),
        ("doubled", "I", 1),
        ("from the future", "U", 2),
        ("future tombstone", None, 2),
        ("new", "I", 1),
        ("null key", "I", 1),
        ("null value", "U", 1),
        ("revived", "I", 1),
        ("unchanged", None, 1),
        ("updated", "U", 2),
    ]
    assert values(changes.duplicates, "hash_dc", "po") == [
        ("doubled", 1),
        ("doubled", 2),
    ]


def test_merge_keeps_latest_payment_version(payment_tables):
    staged, mirror = payment_tables
    merged = PAYMENTS.merge(mirror, PAYMENTS.capture(staged, mirror, TODAY).delta)
    assert values(merged, "hash_dc", "insert_date", "deleted_flag", "po") == [
        ("absent", OLD, "N", 1),
        ("absent tombstone", OLD, "Y", 1),
        ("corrected", OLD, "N", 1),
        ("corrected", NEW, "N", 1),
        ("doubled", NEW, "N", 1),
        ("from the future", FUTURE, "N", 1),
        ("future tombstone", FUTURE, "Y", 1),
        ("new", NEW, "N", 1),
        ("null key", NEW, "N", 1),
        ("null value", NEW, "N", 1),
        ("revived", NEW, "N", 1),
        ("unchanged", NEW, "N", 1),
        ("updated", NEW, "N", 2),
    ]


def test_snapshot_deletes_missing_active_payments_and_matches_null_keys(payment_tables):
    staged, mirror = payment_tables
    snapshot_entity = replace(PAYMENTS, full_snapshots=True)
    delta = snapshot_entity.capture(staged, mirror, TODAY).delta
    assert values(delta.filter("dws_act = 'D' OR d IS NULL"), "hash_dc", "dws_act") == [
        ("absent", "D"),
        ("corrected", "D"),
        ("null key", None),
    ]
    deleted_today = snapshot_entity.merge(mirror, delta).filter(
        f"deleted_flag = 'Y' AND insert_date = '{NEW}'"
    )
    assert values(deleted_today, "hash_dc", "sm") == [
        ("absent", 10.0),
        ("corrected", 10.0),
    ]


def test_change_capture_supports_any_keyed_table(spark):
    prices = KeyedEntity(
        name="price",
        fields=("item id", "cents", "note"),
        key=("item id",),
        tracked=("cents",),
    )
    data_schema = "`item id` int, cents int, note string"
    audit_schema = "dws_job string, insert_date string, deleted_flag string"
    mirror = table(spark, f"{data_schema}, {audit_schema}", [(1, 5, "a", "j", OLD)])
    delta = prices.capture(
        table(spark, data_schema, [(1, 5, "b"), (2, 6, None)]), mirror, TODAY
    ).delta
    assert values(delta, "item id", "dws_act") == [(1, None), (2, "I")]
    assert values(prices.merge(mirror, delta), "item id", "note") == [
        (1, "b"),
        (2, None),
    ]


@pytest.fixture(scope="module")
def person_tables(spark):
    mirror = [
        person("g1", "moved"),
        person("g2", "old document"),
        person("g3", "new number"),
        person(None, "number arrives"),
        person("g5", "number omitted"),
        person(None, "no number"),
        person("g7", "renamed"),
        person("g8", "absent"),
    ]
    incoming = [
        person("g1", "moved", "b"),
        person("g2", "new document"),
        person("g3b", "new number"),
        person("g4", "number arrives"),
        person(None, "number omitted", "b"),
        person(None, "no number", "b"),
        person("g7", "renamed", nm_f="Other"),
        person(None, "stranger 1"),
        person(None, "stranger 2"),
        *[person("g9", "doubled", address) for address in "baa"],
    ]
    return table(spark, schemas.PERSON_STAGING, incoming), table(
        spark, schemas.PERSON_MIRROR, mirror
    )


def test_persons_are_matched_by_document_and_keep_their_key(person_tables):
    delta = PERSONS.capture(*person_tables, TODAY).delta.collect()
    assert sorted(
        (row.hash_dc, row.hash, row.ad, row.dws_act, row.nk == "known") for row in delta
    ) == [
        ("doubled", "g9", "a", "I", False),
        ("moved", "g1", "b", "U", True),
        ("new document", "g2", "a", "I", False),
        ("new number", "g3b", "a", None, True),
        ("no number", None, "b", "U", True),
        ("number arrives", "g4", "a", None, True),
        ("number omitted", "g5", "b", None, True),
        ("renamed", "g7", "a", None, True),
        ("stranger 1", None, "a", "I", False),
        ("stranger 2", None, "a", "I", False),
    ]
    assert len({row.nk for row in delta if row.dws_act == "I"}) == 4


def test_only_one_duplicate_person_row_is_flagged_effective(person_tables):
    duplicates = PERSONS.capture(*person_tables, TODAY).duplicates
    assert values(duplicates, "ad", "effective_flag") == [
        ("a", False),
        ("a", True),
        ("b", False),
    ]


def test_person_merge_deduplicates_by_number_with_document_fallback(person_tables):
    staged, mirror = person_tables
    merged = PERSONS.merge(mirror, PERSONS.capture(staged, mirror, TODAY).delta)
    assert values(merged, "hash_dc", "hash") == [
        ("absent", "g8"),
        ("doubled", "g9"),
        ("moved", "g1"),
        ("new document", "g2"),
        ("new number", "g3"),
        ("new number", "g3b"),
        ("no number", None),
        ("number arrives", "g4"),
        ("number omitted", "g5"),
        ("renamed", "g7"),
        ("stranger 1", None),
        ("stranger 2", None),
    ]


def test_snapshot_deletes_missing_person_unless_their_number_is_present(person_tables):
    staged, mirror = person_tables
    snapshot_entity = replace(PERSONS, full_snapshots=True)
    changes = snapshot_entity.capture(staged, mirror, TODAY)
    assert values(
        snapshot_entity.merge(mirror, changes.delta).filter("deleted_flag = 'Y'"),
        "hash_dc",
    ) == [("absent",)]
    assert set(values(changes.duplicates, "hash_dc")) == {("doubled",)}
