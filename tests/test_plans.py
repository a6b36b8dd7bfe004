"""Test the physical plan properties that the jobs rely on at scale."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nullif, spark_partition_id

from feedmirror import schemas
from feedmirror.operators import hot_keys
from feedmirror.operators.changes import PAYMENTS, filter_by_load_date
from feedmirror.operators.hot_keys import HOT_KEY_ROWS, HotKeys
from feedmirror.operators.joins import null_safe_join, look_up
from feedmirror.operators.persons import PERSONS
from feedmirror.queries.persons import payments_with_person_key
from feedmirror.session import cached, create_scratch_folder
from feedmirror.sources.datasets import read_tables
from tests.rows import TODAY, get_final_plan, payment, person, table, values


@pytest.fixture
def hot_payments(spark, configure):
    """Return skewed payments where a third share one key, and scale down Spark's size thresholds to match."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    constant_cols = {
        name: lit(value) for name, value in payment(deleted_flag="N").items()
    }
    derived_cols = {
        "hash_dc": expr("string(IF(id % 3 = 0, 0, id))"),
        "hash": expr("sha2(string(id), 512)"),
    }
    path = f"{create_scratch_folder(spark, 'hot')}/payments"
    spark.range(0, 4 * HOT_KEY_ROWS, numPartitions=8).withColumns(
        constant_cols | derived_cols
    ).write.parquet(path)
    return spark.read.parquet(path)


def test_lookup_against_aggregate_uses_skew_join(hot_payments):
    joined_df = look_up(
        hot_payments, hot_payments.groupBy("hash_dc").count(), ["hash_dc"]
    )
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("hash_dc", "count").agg(F.max("hash"))
    )


def max_partition_row_count(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_distributes_exact_duplicates_and_matches_unsalted_join(
    spark, hot_payments, configure, how
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    skewed_df = hot_payments.select(nullif("hash_dc", lit("0")).alias("key"))
    lookup_df = table(
        spark,
        "key string, note string",
        [("1", "a")] + [(None, "b")] * (how != "left_anti"),
    )
    salted_df = HotKeys.find(skewed_df, ["key"], limit=1000).join(
        skewed_df, lookup_df, how
    )
    assert values(salted_df) == values(
        null_safe_join(skewed_df, lookup_df, ["key"], how)
    )
    assert (
        max_partition_row_count(salted_df) < skewed_df.filter("key IS NULL").count() / 2
    )


@pytest.mark.parametrize("full_snapshots", [False, True])
def test_capture_splits_hot_key_and_matches_window_result(
    hot_payments, configure, full_snapshots, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": "false"})
    mirror_df = hot_payments.filter("id < 3").to(schemas.PAYMENT_MIRROR)
    entity = replace(PAYMENTS, full_snapshots=full_snapshots)
    split_changes = entity.capture(hot_payments, mirror_df, TODAY)
    assert (
        max_partition_row_count(split_changes.shared_steps[0])
        <= HOT_KEY_ROWS
        < hot_payments.filter("hash_dc = '0'").count()
    )

    monkeypatch.setattr(HotKeys, "find", lambda df, keys: HotKeys(keys, {}))
    window_changes = entity.capture(hot_payments, mirror_df, TODAY)
    assert values(split_changes.delta) == values(window_changes.delta)
    assert values(split_changes.duplicates) == values(window_changes.duplicates)


def test_capture_uses_skew_join_for_document_shared_by_many_persons(hot_payments):
    person_cols = {
        name: col("hash") for name in ("nk", "default_flag", *schemas.PERSONAL_DATA)
    }
    staged_df = hot_payments.withColumns(person_cols)
    pairs_df, _ = PERSONS.capture(
        staged_df, staged_df.filter("id < 3").to(schemas.PERSON_MIRROR), TODAY
    ).shared_steps
    assert "skew=true" in get_final_plan(pairs_df)


@pytest.mark.parametrize(("n_staged", "n_known"), [(2, 4000), (400, 400), (4000, 20)])
def test_capture_distributes_placeholder_document_pairs_across_partitions(
    spark, n_staged, n_known
):
    def make_persons(schema, count):
        return table(
            spark,
            schema,
            [person(str(number), "placeholder") for number in range(count)],
        )

    changes = PERSONS.capture(
        make_persons(schemas.PERSON_STAGING, n_staged),
        make_persons(schemas.PERSON_MIRROR, n_known),
        TODAY,
    )
    pairs_df, _ = changes.shared_steps
    assert (
        2 * max_partition_row_count(pairs_df) < pairs_df.count() == n_staged * n_known
    )


def test_capture_shuffles_unskewed_keys_once_per_side(hot_payments):
    unskewed_df = hot_payments.filter("hash_dc != '0'")
    [labeled_df] = PAYMENTS.capture(
        unskewed_df, unskewed_df.to(schemas.PAYMENT_MIRROR), TODAY
    ).shared_steps
    assert get_final_plan(labeled_df).count("Exchange") == 2


def test_snapshot_capture_uses_single_shuffle_for_staging_and_mirror(hot_payments):
    unskewed_df = hot_payments.filter("hash_dc != '0'")
    entity = replace(PAYMENTS, full_snapshots=True)
    delta_df = entity.capture(
        unskewed_df.filter("id > 2"), unskewed_df.to(schemas.PAYMENT_MIRROR), TODAY
    ).delta
    assert get_final_plan(delta_df).count("Exchange") == 1
    assert values(delta_df.filter("dws_act = 'D'"), "hash_dc", "dws_job") == [
        ("1", TODAY.job_id),
        ("2", TODAY.job_id),
    ]


def test_capture_uses_plain_join_for_document_shared_by_a_few_dozen_persons(spark):
    mirror_df = table(
        spark,
        schemas.PERSON_MIRROR,
        [person(str(number), "shared") for number in range(40)],
    )
    pairs_df, _ = PERSONS.capture(
        table(spark, schemas.PERSON_STAGING, [person("1", "shared")]), mirror_df, TODAY
    ).shared_steps
    assert get_final_plan(pairs_df).count("Join") == 1 and not pairs_df.inputFiles()


def test_hot_key_threshold_does_not_grow_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "_SLOTS", 4)
    monkeypatch.setattr(hot_keys, "_MOST_ROWS_PER_TASK", 100)
    assert (
        sum(HotKeys.find(spark.range(4000), ["id"], limit=10).tasks_by_slot.values())
        >= 40
    )


@pytest.mark.parametrize("entity", [PAYMENTS, PERSONS], ids=lambda entity: entity.name)
def test_merge_drops_superseded_rows_before_single_shuffle(spark, sample_dir, entity):
    plan = get_final_plan(
        entity.merge(
            *read_tables(
                spark, sample_dir, f"{entity.name}_mirror", f"{entity.name}_delta"
            )
        )
    )
    assert plan.count("Exchange") == 1
    assert "row_number(), 1, Partial" in plan.partition("Exchange")[2]


def test_load_date_filter_prunes_partitions(spark, store):
    store.payments.delta.append(
        table(spark, schemas.PAYMENT_DELTA, [payment(date="a"), payment(date="b")])
    )
    assert "PartitionFilters: [isnotnull(date" in get_final_plan(
        filter_by_load_date(store.payments.delta.read(), "a")
    )


def test_person_key_join_reads_no_plaintext_pii(spark, sample_dir):
    plan = get_final_plan(payments_with_person_key(spark, sample_dir))
    assert not [
        name for name in schemas.PERSONAL_DATA if re.search(rf"\b{name}#", plan)
    ]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "step").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/step-"
    )


def test_cached_coalesces_small_dataframe_and_restores_session_conf(spark, configure):
    configure({"spark.sql.shuffle.partitions": "200"})
    original_conf = spark.conf.getAll
    with cached(spark.range(1000).groupBy(col("id") % 500).count()) as cached_df:
        assert max_partition_row_count(cached_df) == 500
    assert spark.conf.getAll == original_conf
