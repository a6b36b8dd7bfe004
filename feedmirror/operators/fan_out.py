"""Joins with high fan-out, where one key can produce far more output rows than input rows.

Adaptive query execution (AQE) only considers a join's input size, and never splits the right side of a left join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, least, lit, pmod, xxhash64

from feedmirror.operators.hot_keys import in_slots, hash_slot
from feedmirror.operators.joins import look_up
from feedmirror.session import materialize

_SMALL_KEY_ROWS = 16
_PAIRS_PER_TASK = 2_000_000
_ROWS_PER_PART = 100
# Salt buckets are hash-partitioned across tasks, so the load only balances with several buckets per task.
_MAX_PARTS_PER_TASK = 16


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_part: int = _ROWS_PER_PART,
) -> DataFrame:
    """Perform an inner or left join of distinct rows, spreading keys with high fan-out across all tasks."""

    def count_by_key(df: DataFrame, count_col: str) -> DataFrame:
        return (
            df.groupBy(hash_slot(keys), xxhash64(*keys))
            .count()
            .toDF("slot", "key_hash", count_col)
        )

    # With few rows on the right, a key's output is proportional to its input, so AQE can handle the skew.
    fan_out_keys = count_by_key(right, "n_right").filter(
        col("n_right") > _SMALL_KEY_ROWS
    )
    pairs_by_slot = {}
    if slots := [row.slot for row in fan_out_keys.select("slot").distinct().collect()]:
        left_counts = count_by_key(left.filter(in_slots(keys, slots)), "n_left")
        n_pairs = expr("n_left * n_right")
        hot_keys = left_counts.join(fan_out_keys, ["slot", "key_hash"]).filter(
            n_pairs > rows_per_part**2 / 2
        )
        pairs_by_slot = dict(hot_keys.groupBy("slot").agg(F.sum(n_pairs)).collect())
    if not pairs_by_slot:
        return left.join(right, list(keys), how)

    is_hot = in_slots(keys, pairs_by_slot)
    n_tasks = max(
        left.sparkSession.sparkContext.defaultParallelism,
        sum(pairs_by_slot.values()) // _PAIRS_PER_TASK,
    )
    left_hot = materialize(left.filter(is_hot))
    right_hot = right.filter(is_hot)
    unsalted = left.filter(~is_hot).join(right.filter(~is_hot), list(keys), how)
    joined = unsalted.unionByName(
        _salted_grid_join(left_hot, right_hot, keys, rows_per_part, n_tasks)
    )
    if how == "inner":
        return joined
    unmatched = look_up(left_hot, right_hot.select(*keys).distinct(), keys, "left_anti")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _salted_grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_part: int,
    n_tasks: int,
) -> DataFrame:
    """Inner join by salting both sides of each key into buckets and joining each pair of buckets independently."""

    def count_buckets(df: DataFrame, side: str) -> DataFrame:
        n_buckets = least(
            ceil(count("*") / rows_per_part), lit(n_tasks * _MAX_PARTS_PER_TASK)
        )
        return df.groupBy(*keys).agg(n_buckets.alias(f"n_{side}_parts"))

    bucket_counts = count_buckets(left, "left").join(
        count_buckets(right, "right"), list(keys)
    )

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            look_up(df, bucket_counts, keys)
            .withColumn(f"{side}_part", pmod(xxhash64(*df.columns), f"n_{side}_parts"))
            .withColumn(
                f"{other_side}_part",
                expr(f"explode(sequence(0, n_{other_side}_parts - 1))"),
            )
            .drop("n_left_parts", "n_right_parts")
        )

    salted_keys = [*keys, "left_part", "right_part"]
    salted_left = add_salt(left, "left", "right").repartition(n_tasks, *salted_keys)
    return salted_left.join(
        add_salt(right, "right", "left").hint("merge"), salted_keys
    ).drop("left_part", "right_part")
