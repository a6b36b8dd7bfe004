"""Exact medians per group, including groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, median, spark_partition_id

from feedmirror.operators.hot_keys import HOT_KEY_ROWS, HotKeys
from feedmirror.operators.joins import null_safe_join
from feedmirror.session import materialize


def with_group_median(
    df: DataFrame, keys: Sequence[str], value_col: str, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Add `group_size` and the exact `median` of `value_col`, which must be non-null. Null keys compare equal.

    Spark's built-in median buffers a whole group in one task, so it is used only for groups known to be small.
    """
    window = Window.partitionBy(*keys)
    group_stats = {
        "group_size": count("*").over(window),
        "median": median(value_col).over(window),
    }
    hot_keys = HotKeys.find(df, keys, hot_rows)
    if not hot_keys:
        return df.withColumns(group_stats)
    skewed = df.filter(hot_keys.is_hot)
    skewed_with_median = hot_keys.join(
        skewed, _medians_by_range(skewed, keys, value_col)
    )
    return (
        df.filter(~hot_keys.is_hot)
        .withColumns(group_stats)
        .unionByName(skewed_with_median)
    )


def _medians_by_range(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute medians by range-partitioning the values and adding partition offsets to the local ranks."""
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partitioned = materialize(
        counts.repartitionByRange(*keys, value_col).withColumn(
            "slice", spark_partition_id()
        )
    )
    window = Window.partitionBy(*keys)
    sum_rows_over = F.sum("rows").over
    offsets = (
        partitioned.groupBy(*keys, "slice")
        .agg(F.sum("copies").alias("rows"))
        .withColumns(
            {
                "group_size": sum_rows_over(window),
                "rows_before": sum_rows_over(window.orderBy("slice")) - col("rows"),
            }
        )
    )
    local_rank = F.sum("copies").over(
        Window.partitionBy(*keys, "slice").orderBy(value_col)
    )
    middle_values = (
        null_safe_join(partitioned, offsets, [*keys, "slice"])
        .withColumn("last_rank", col("rows_before") + local_rank)
        .filter(
            "2 * last_rank >= group_size AND 2 * (last_rank - copies) <= group_size"
        )
    )
    return middle_values.groupBy(*keys, "group_size").agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median")
    )
