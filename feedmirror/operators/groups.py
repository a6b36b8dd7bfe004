"""Skew-safe ranking, deduplication and counting that never shuffle all rows of a key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    every,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

_MAX_LOCAL_COPIES = 100
_COPIES_PER_CHUNK = 10_000


def ascending(*cols: str) -> list[Column]:
    return [asc_nulls_last(name) for name in cols]


def latest_first_order(*tie_breakers: str) -> list[Column]:
    """Return the sort order for row versions: `insert_date` descending, then tie-breakers ascending, nulls last."""
    return [desc("insert_date"), *ascending(*tie_breakers)]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `place`. Null keys compare equal.

    Spark applies the limit in every task before the shuffle, so each task shuffles at most `n` rows per key.
    Sorting by a hash first avoids most comparisons of the long keys. The upper 32 bits of the hash depend only on
    the first key column, so rows that share it stay adjacent and compress well.
    """
    key_hash = xxhash64(keys[0]).bitwiseXOR(shiftrightunsigned(xxhash64(*keys), 32))
    row_number = F.row_number().over(
        Window.partitionBy(key_hash, *keys).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    return top_n_per_key(df, keys, order_by, 1).drop("place")


def distinct_except(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` not in `other`. Unlike `subtract`, this deduplicates before the shuffle."""
    combined = df.withColumn("is_new", lit(True)).unionByName(
        other.withColumn("is_new", lit(False))
    )
    return (
        combined.groupBy(*df.columns)
        .agg(every("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def collapse_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's occurrence count in `copies`."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def expand_copies(df: DataFrame, chunk: int = _COPIES_PER_CHUNK) -> DataFrame:
    """Reverse `collapse_copies`, numbering the copies of each row from 1 in `copy_no`.

    Most rows are exploded without a shuffle. Rows with many copies are split into chunks and repartitioned first.
    """
    chunks = df.filter("copies > 0").withColumn(
        "start", expr(f"explode(sequence(1, copies, {chunk}))")
    )
    is_hot = col("copies") > _MAX_LOCAL_COPIES
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    rebalanced = chunks.filter(~is_hot).union(
        chunks.filter(is_hot).repartition(n_partitions)
    )
    copy_no = expr(f"explode(sequence(start, least(start + {chunk} - 1, copies)))")
    return rebalanced.withColumn("copy_no", copy_no).drop("copies", "start")
