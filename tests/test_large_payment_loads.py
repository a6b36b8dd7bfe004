"""Check that a large payment load is labelled and merged in one shuffle and matches the two-step result."""

import pytest

from feedmirror import schemas
from feedmirror.operators.changes import PAYMENTS
from feedmirror.operators.hot_keys import HOT_KEY_ROWS
from feedmirror.plans.apply import apply_load
from feedmirror.sources.datasets import read_tables
from feedmirror.sources.keyed import KeyedTable
from tests.rows import TODAY, payment, table, values

pytestmark = pytest.mark.usefixtures("every_input_is_large")


def test_merged_mirror_is_written_without_extra_shuffle(
    spark, store, configure, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": "false"})
    store.payments.mirror.replace(
        table(spark, schemas.PAYMENT_MIRROR, [payment("sent"), payment("idle")])
    )
    original_prepare, plans = KeyedTable.prepare, []

    def prepare_spy(mirror, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_prepare(mirror, df, *args)

    monkeypatch.setattr(KeyedTable, "prepare", prepare_spy)
    staged = table(
        spark, schemas.PAYMENT_STAGING, [payment("sent", po=0), payment("new")]
    )
    apply_load(store.payments, staged, TODAY, TODAY.load_date)
    assert values(store.payments.mirror.read(), "hash_dc", "po") == [
        ("idle", 1),
        ("new", 1),
        ("sent", 0),
    ]
    downstream_plan, _, cached_plan = plans[0].partition("InMemoryRelation")
    assert "Exchange" not in downstream_plan and cached_plan.count("Exchange") == 1


@pytest.mark.parametrize("n_copies", [1, HOT_KEY_ROWS + 1])
def test_capture_for_merge_matches_separate_capture_and_merge(spark, odd_dir, n_copies):
    staged, mirror = read_tables(spark, odd_dir, "payment_staging", "payment_mirror")
    existing = [
        payment("later", insert_date="2099-01-01 00:00:00"),
        *(
            payment(name, po=5, insert_date=TODAY.stamp)
            for name in ("tie won", "tie lost")
        ),
        *(
            payment(name, po=po)
            for name in ("rivals", "idle rivals", "crowd")
            for po in (2, 3)
        ),
        payment("no date", d=None),
    ]
    incoming = [
        payment("later", po=0),
        payment("tie won", po=4),
        payment("tie lost", po=6),
        payment("no date", d=None),
    ]
    hot_key_df = table(
        spark, schemas.PAYMENT_STAGING, [payment("crowd", po=None)]
    ).crossJoin(spark.range(n_copies).select())
    staged = staged.unionByName(
        table(
            spark, schemas.PAYMENT_STAGING, [*incoming, payment("rivals", po=None)]
        ).union(hot_key_df)
    )
    mirror = mirror.unionByName(table(spark, schemas.PAYMENT_MIRROR, existing))

    def collect_sorted(*outputs):
        return [sorted(map(repr, df.collect())) for df in outputs]

    fused = PAYMENTS.capture_for_merge(staged, mirror, TODAY)
    separate = PAYMENTS.capture(staged, mirror, TODAY)
    merged = PAYMENTS.merge(mirror, separate.delta)
    assert collect_sorted(
        fused.delta, fused.duplicates, fused.merged
    ) == collect_sorted(separate.delta, separate.duplicates, merged)
