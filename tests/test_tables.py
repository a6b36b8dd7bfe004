from pathlib import Path

import pyarrow.orc
import pytest

from feedmirror import schemas
from feedmirror.operators.changes import PAYMENTS
from feedmirror.plans.setup import KEY_LINK_VIEW, create_store
from feedmirror.reports.store_contents import describe_catalog
from feedmirror.sources.filesystem import Folder
from feedmirror.sources.keyed import KeyedTable
from feedmirror.sources.store import BY_BATCH, Store
from feedmirror.sources.tables import FileTable
from feedmirror.sources.versioned import (
    OutOfOrderLoadError,
    Split,
    Version,
    VersionedTable,
)
from tests.rows import TODAY, failing, get_final_plan, payment, person, table, values


@pytest.fixture
def staging(spark, store) -> FileTable:
    rows = [payment("a", date="day 1", vd=""), payment("b", date="day:2", vd=None)]
    store.payments.staging.replace_all(table(spark, schemas.PAYMENT_STAGING, rows))
    return store.payments.staging


def test_replace_partition_preserves_files_in_other_partitions(spark, staging):
    other_partition_files = sorted(Path(staging.path, "date=day 1").iterdir())
    staging.replace_partition(
        table(spark, schemas.PAYMENT_STAGING, [payment("c")]), "day:2"
    )
    assert values(staging.read(), "date", "hash_dc", "vd") == [
        ("day 1", "a", ""),
        ("day:2", "c", "A"),
    ]
    assert sorted(Path(staging.path, "date=day 1").iterdir()) == other_partition_files


def test_rewrite_with_empty_result_clears_partition(staging):
    staging.rewrite(lambda df: df.filter("sm < 0"), ["day:2"])
    assert values(staging.read(), "hash_dc") == [("a",)]
    assert staging.leftover_copies() == []


def test_rewrite_clears_date_partition_within_batch(spark, tmp_path):
    delta = Store.at(
        spark, str(tmp_path / "a"), str(tmp_path / "b"), partition_by=BY_BATCH
    ).payments.delta
    delta.replace_partition(
        table(
            spark,
            schemas.PAYMENT_DELTA,
            [payment("a", date="1"), payment("b", date="2")],
        ),
        "007",
    )
    delta.rewrite(lambda df: df.filter("hash_dc = 'b'"))
    assert values(delta.read(), "batch", "date", "hash_dc") == [("007", "2", "b")]


def test_failed_write_leaves_existing_partitions_readable(spark, staging):
    with pytest.raises(Exception, match="simulated failure"):
        staging.replace_partition(
            failing(table(spark, schemas.PAYMENT_STAGING, [payment("c")])), "day 1"
        )
    with pytest.raises(Exception, match="simulated failure"):
        staging.rewrite(failing)
    assert values(staging.read(), "hash_dc", "vd") == [("a", ""), ("b", None)]


def test_rewrite_interrupted_during_swap_loses_no_partitions(
    spark, staging, tmp_path, monkeypatch
):
    def move_partition_and_fail(*args):
        Path(staging.path, "date=day 1").rename(tmp_path / "out of sight")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileTable, "_swap_in", move_partition_and_fail)
        staging.rewrite(lambda df: df.distinct())
    assert staging.partitions() == ["day 1", "day:2"]
    assert values(staging.read(), "hash_dc") == [("a",), ("b",)]
    assert [
        values(staging.read_partitions(day), "hash_dc") for day in staging.partitions()
    ] == [[("a",)], [("b",)]]

    staging.append(table(spark, schemas.PAYMENT_STAGING, [payment("c", date="day 1")]))
    assert values(staging.read_partitions("day 1"), "hash_dc") == [("a",), ("c",)]


def test_mirror_exposes_only_complete_published_versions(spark, store):
    mirror = store.payments.mirror
    assert mirror.read().isEmpty()
    mirror.replace(table(spark, schemas.PAYMENT_MIRROR, [payment("a"), payment("b")]))
    snapshot_df = mirror.read()

    with pytest.raises(Exception, match="simulated failure"):
        mirror.replace(failing(mirror.read()))
    prepared = mirror.prepare(mirror.read().filter("hash_dc = 'a'"))
    assert mirror.read().count() == 2
    mirror.publish(prepared)
    assert (mirror.read().count(), snapshot_df.count()) == (1, 2)


def test_only_latest_load_can_be_rerun(spark, store):
    mirror = store.payments.mirror
    for index, load_id in enumerate(["day 1", "day 2", "day 3", "day 3"]):
        mirror.replace(
            table(spark, schemas.PAYMENT_MIRROR, [payment(po=index)]), load_id
        )
    assert values(mirror.read_before("day 3"), "po") == [(1,)]
    assert values(mirror.read_before("day 4"), "po") == [(3,)]
    with pytest.raises(OutOfOrderLoadError):
        mirror.read_before("day 2")


def test_run_deletes_only_its_own_superseded_versions(spark, tmp_path):
    df = table(spark, schemas.PAYMENT_MIRROR, [payment()])
    previous_run, current_run = (
        VersionedTable(spark, str(tmp_path), df.schema) for _ in range(2)
    )
    previous_run.replace(df, "a")
    for load_id in "bcdddd":
        current_run.replace(df, load_id)
    retained_versions = [(1, "a"), (3, "c"), (5, "d"), (6, "d"), (7, "d")]
    assert current_run.versions() == [
        Version(*version) for version in retained_versions
    ]
    assert current_run.superseded() == [
        current_run.location(Version(*retained_versions[i])) for i in (0, 2, 3)
    ]


def test_bucketed_merge_matches_unbucketed_without_shuffling_mirror(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    mirror = KeyedTable(
        spark, str(tmp_path), schemas.PAYMENT_MIRROR, key=PAYMENTS.key, buckets=3
    )
    initial_df = table(
        spark,
        schemas.PAYMENT_MIRROR,
        [payment(f"doc {n}", d=None, sm=0.0) for n in range(40)],
    )
    changed_rows = [
        payment(f"doc {n}", d=None, sm=-0.0, po=9, insert_date=TODAY.stamp)
        for n in range(35, 45)
    ]
    delta_df = table(spark, schemas.PAYMENT_DELTA, changed_rows)
    mirror.replace(initial_df)

    for load_id in ("day 1", "day 2"):
        with mirror.split_before(load_id, delta_df) as split:
            plan = get_final_plan(split.unaffected)
            assert "Exchange" not in plan[: plan.index("Bucketed: true")]
            assert split.unaffected.count() == 35
            mirror.replace(PAYMENTS.merge(split.affected, delta_df), load_id, split)
    assert values(mirror.read()) == values(PAYMENTS.merge(initial_df, delta_df))

    mirror.all_states().rewrite(lambda df: df)
    with mirror.split_before("day 3", delta_df) as split:
        assert (split.affected.count(), split.unaffected) == (45, None)


def test_small_load_reads_only_affected_buckets(spark, tmp_path):
    mirror = KeyedTable(
        spark, str(tmp_path), schemas.PAYMENT_MIRROR, key=PAYMENTS.key, buckets=8
    )
    mirror.replace(
        table(spark, schemas.PAYMENT_MIRROR, [payment(f"doc {n}") for n in range(100)])
    )
    bucket_files = list(Path(mirror.location(mirror.current_version())).glob("*.orc"))
    other_files = [
        file
        for file in bucket_files
        if "doc 7" not in pyarrow.orc.read_table(file)["hash_dc"].to_pylist()
    ]
    assert len(other_files) == 7
    for file in other_files:
        file.write_text("damaged on purpose, so that opening it fails")

    delta_df = table(
        spark, schemas.PAYMENT_DELTA, [payment("doc 7", po=9, insert_date=TODAY.stamp)]
    )
    with mirror.split_before("day 1", delta_df, may_patch=True) as split:
        assert values(split.affected, "hash_dc", "po") == [("doc 7", 1)]
        mirror.replace(PAYMENTS.merge(split.affected, delta_df), "day 1", split)


@pytest.mark.parametrize(
    ("limit", "n_affected"), [("800b", 2), ("16", 2), ("1MB", 40), ("-1", 40)]
)
def test_broadcasts_key_hashes_only_if_they_fit_and_mirror_does_not(
    spark, store, configure, limit, n_affected
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    mirror = store.payments.mirror
    initial_df = table(
        spark, schemas.PAYMENT_MIRROR, [payment(f"doc {n}", vd=None) for n in range(40)]
    )
    changed_rows = [
        payment(f"doc {n}", vd=None, po=9, insert_date=TODAY.stamp)
        for n in (38, 39, 39, 40)
    ]
    delta_df = table(spark, schemas.PAYMENT_DELTA, changed_rows)
    mirror.replace(initial_df)

    with mirror.split_before("day 1", delta_df) as split:
        assert split.affected.count() == n_affected
        assert split.unaffected is None or "hashpartitioning" not in get_final_plan(
            split.unaffected
        )
        mirror.replace(PAYMENTS.merge(split.affected, delta_df), "day 1", split)
    assert values(mirror.read()) == values(PAYMENTS.merge(initial_df, delta_df))


@pytest.mark.parametrize("buckets", [None, 3], ids=["broadcast", "bucketed"])
def test_patches_store_only_affected_rows_until_compacted_into_new_base(
    spark, tmp_path, configure, buckets
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "800b"})
    mirror = KeyedTable(
        spark, str(tmp_path), schemas.PAYMENT_MIRROR, key=PAYMENTS.key, buckets=buckets
    )
    expected_offices = {f"doc {n:02d}": 0 for n in range(40)}
    initial_df = table(
        spark,
        schemas.PAYMENT_MIRROR,
        [payment(doc, d=None, po=0) for doc in expected_offices],
    )
    mirror.replace(initial_df.coalesce(1))
    base_bytes = Folder(spark, mirror.path).size()
    patch_bytes = []

    for load_id in range(1, 10):
        upserts = dict.fromkeys(
            ["doc 00", f"doc {load_id:02d}", f"new {load_id}"], load_id
        )
        rows = [
            payment(doc, d=None, po=load_id, insert_date=f"2022-0{load_id}")
            for doc in upserts
        ]
        delta_df = table(
            spark,
            schemas.PAYMENT_DELTA,
            [*rows, payment("doc 39", d=None, insert_date="1999, read late")],
        )
        with mirror.split_before(str(load_id), delta_df, may_patch=True) as split:
            mirror.replace(
                PAYMENTS.merge(split.affected, delta_df), str(load_id), split
            )
        expected_offices |= upserts
        assert values(mirror.read(), "hash_dc", "po") == sorted(
            expected_offices.items()
        )
        assert mirror.read().schema == schemas.PAYMENT_MIRROR
        location = mirror.location(mirror.current_version())
        if not mirror.current_version().base:
            break
        assert spark.read.orc(location).count() == 2 + 2 * load_id
        patch_bytes.append(Folder(spark, location).size())

    assert spark.read.orc(location).count() == len(expected_offices)
    assert sum(patch_bytes[1:]) / 2 < base_bytes <= sum(patch_bytes)


def test_patch_base_version_is_retained_until_consolidation(spark, store, configure):
    mirror = store.payments.mirror
    mirror.replace(table(spark, schemas.PAYMENT_MIRROR, [payment("a"), payment("b")]))
    base_version = mirror.current_version()
    for load_id in range(5):
        patch_df = table(spark, schemas.PAYMENT_MIRROR, [payment("b", po=load_id)])
        mirror.replace(
            patch_df, str(load_id), Split(patch_df, base=base_version.number)
        )
    assert mirror.location(base_version) not in mirror.superseded()

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    mirror.consolidate()
    consolidated_df = spark.read.orc(mirror.location(mirror.current_version()))
    assert (mirror.last_load(), values(consolidated_df, "hash_dc", "po")) == (
        "4",
        [("a", 1), ("b", 4)],
    )
    assert values(mirror.read_before("4"), "hash_dc", "po") == [("a", 1), ("b", 3)]


def test_store_can_be_recreated_and_view_reflects_mirror_updates(spark, tmp_path):
    roots = str(tmp_path / "it's payments"), str(tmp_path / "persons")
    seed_data = {
        "payment_delta": table(spark, schemas.PAYMENT_DELTA, [payment(), payment()]),
        "person_mirror": table(spark, schemas.PERSON_MIRROR, [person("g", "old")]),
    }
    original_store = create_store(spark, "created_twice", *roots, seed_data)
    original_store.payments.duplicates.replace_partition(
        seed_data["payment_delta"], "another day"
    )
    original_store.payments.delta.replace_partition(
        seed_data["payment_delta"], "another day"
    )
    assert [
        spark.table(f"created_twice.payment_{layer}").count()
        for layer in ("delta", "duplicates")
    ] == [4, 2]

    recreated_store = create_store(spark, "created_twice", *roots, seed_data)
    non_empty_tables_df = describe_catalog(recreated_store).filter("n_rows > 0")
    assert values(non_empty_tables_df, "table_label", "n_rows") == [
        ("payment_delta", 2),
        ("person_mirror", 1),
    ]

    recreated_store.persons.mirror.replace(
        table(spark, schemas.PERSON_MIRROR, [person("g", "new")])
    )
    view_df = spark.table(f"created_twice.{KEY_LINK_VIEW}")
    assert (view_df.columns, values(view_df, "hash_dc")) == (
        schemas.KEY_LINK.names,
        [("new",)],
    )


def test_store_rejects_person_root_nested_under_payment_root(spark):
    with pytest.raises(ValueError, match="separate"):
        Store.at(spark, "/data/feed", "/data/feed/persons")
