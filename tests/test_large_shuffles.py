"""Check that large inputs are partitioned by document with minimal shuffling and match the small-input results."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from feedmirror import schemas
from feedmirror.operators import owners
from feedmirror.operators.changes import PAYMENTS
from feedmirror.operators.hot_keys import HOT_KEY_ROWS
from feedmirror.operators.persons import PERSONS
from feedmirror.sources.datasets import read_tables
from tests.rows import TODAY, get_final_plan, payment, table, values

pytestmark = pytest.mark.usefixtures("every_input_is_large")


@pytest.mark.parametrize("full_snapshots", [False, True])
@pytest.mark.parametrize("entity", [PAYMENTS, PERSONS], ids=lambda entity: entity.name)
def test_capture_and_merge_match_on_large_and_small_input_paths(
    spark, odd_dir, monkeypatch, entity, full_snapshots
):
    entity = replace(entity, full_snapshots=full_snapshots)
    staged, mirror, log = read_tables(
        spark, odd_dir, *(f"{entity.name}_{x}" for x in ("staging", "mirror", "delta"))
    )

    def collect_results():
        changes = entity.capture(staged, mirror, TODAY)
        outputs = changes.delta, changes.duplicates, entity.merge(mirror, log)
        return [sorted(map(repr, df.collect())) for df in outputs]

    large_input_results = collect_results()
    monkeypatch.setattr(owners, "_SMALL_INPUT_BYTES", float("inf"))
    assert large_input_results == collect_results()


def test_payment_capture_shuffles_once_by_document(spark):
    staged, mirror = (
        table(spark, schema, [payment()])
        for schema in (schemas.PAYMENT_STAGING, schemas.PAYMENT_MIRROR)
    )
    plan = get_final_plan(PAYMENTS.capture(staged, mirror, TODAY).delta)
    assert plan.count("Exchange") == 1 and re.search(
        r"hashpartitioning\(hash_dc#\d+, \d+\)", plan
    )


def test_skewed_owner_key_is_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(4 * HOT_KEY_ROWS).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS owner", "id"
    )
    counts = owners.apply_by_owner(
        skewed_df, "owner", lambda df: df.groupBy("owner", col("id") + 1).count()
    )
    partition_sizes = [
        size for _, size in counts.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 4 * HOT_KEY_ROWS
        and max(partition_sizes) <= HOT_KEY_ROWS
    )


def test_split_separates_unaffected_rows_when_keys_exceed_broadcast_threshold(
    spark, store, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    constants = {name: lit(value) for name, value in payment(deleted_flag="N").items()}
    payments = spark.range(5000).withColumns(
        constants | {"hash_dc": expr("sha2(string(id), 512)")}
    )
    store.payments.mirror.replace(payments, "day 1")
    with store.payments.mirror.split_before(
        "day 2", payments.filter("id < 1000"), may_patch=True
    ) as split:
        affected = values(split.affected, "hash_dc")
        unaffected = values(split.unaffected, "hash_dc")
    assert (
        set(values(payments.filter("id < 1000"), "hash_dc")) <= set(affected)
        and len(affected) < 1100
    )
    assert sorted(affected + unaffected) == values(payments, "hash_dc")
