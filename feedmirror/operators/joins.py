"""Joins that stay balanced under key skew.

Adaptive query execution (AQE) splits a hot key across tasks, but only if both sides of the join come directly
from a shuffle and no later step relies on that shuffle's partitioning. Joining to an aggregate on the same key
breaks the first condition, and a subsequent grouping breaks the second. A null-safe join is partitioned by its
own expressions, so it meets both. Only key hashes are explicitly broadcast, and only after a size check.

Inputs that may contain many exact duplicates are deduplicated first, or joined through `HotKeys`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from feedmirror.functions.text import fingerprint
from feedmirror.session import get_broadcast_threshold

_BYTES_PER_KEY_HASH = 8


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared column names using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"right_{key}" for key in keys}
    condition = expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def look_up(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join a possibly skewed `df` to a `lookup` table with few rows per key. Null keys never match."""
    return null_safe_join(
        df,
        lookup.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys)),
        keys,
        how,
    )


def key_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(fingerprint(*keys).alias("key_hash"))


def can_broadcast_key_hashes(df: DataFrame) -> bool:
    """Return whether one key hash per row fits within the session's broadcast threshold."""
    return _BYTES_PER_KEY_HASH * df.count() <= get_broadcast_threshold(df.sparkSession)


def prefilter_by_keys(
    df: DataFrame, key_rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows of a large `df` whose key is not in `key_rows` to shrink a later shuffle. Null keys compare equal.

    False positives may remain, and nothing is filtered if there are too many key hashes to broadcast.
    """
    if not can_broadcast_key_hashes(key_rows):
        return df
    return df.join(
        broadcast(key_hashes(key_rows, keys)),
        fingerprint(*keys) == col("key_hash"),
        "left_semi",
    )
