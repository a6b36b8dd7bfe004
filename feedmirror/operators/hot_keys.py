"""Detect hot keys, which have too many rows for one task, and salt joins on them.

Adaptive query execution (AQE) measures skew in compressed bytes, so it misses skew from duplicate rows, which
compress to almost nothing in a shuffle. This module uses row counts instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    split,
    xxhash64,
)

from feedmirror.operators.joins import null_safe_join

HOT_KEY_ROWS = 10_000

_SLOTS = 16_384
_HOT_SHARES = 8
_MOST_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class HotKeys:
    """The skewed hash slots for a set of key columns, each with the number of tasks to spread its rows over.

    The few ordinary keys that hash to the same slot as a hot key are also treated as hot. `n_rows` is the total
    row count, or 0 if the input is too small to contain a hot key.
    """

    keys: Sequence[str]
    tasks_by_slot: Mapping[int, int]
    n_rows: int = 0

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], limit: int = HOT_KEY_ROWS
    ) -> HotKeys:
        """Find slots whose row count exceeds `limit` and either eight times an even share or one million.

        The number of slots is fixed, so the shuffle is minimal and at most one count per slot is collected.
        """
        counts = rows.select(hash_slot(keys).alias("slot")).rollup("slot").count()
        candidates = dict(counts.filter(col("count") > limit).collect())
        n_rows = candidates.pop(None, 0)
        capacity = max(
            limit,
            min(_HOT_SHARES * sum(candidates.values()) / _SLOTS, _MOST_ROWS_PER_TASK),
        )
        tasks_by_slot = {
            slot: math.ceil(count / capacity)
            for slot, count in candidates.items()
            if count > capacity
        }
        return cls(keys, tasks_by_slot, n_rows)

    def __bool__(self) -> bool:
        return bool(self.tasks_by_slot)

    @property
    def is_hot(self) -> Column:
        return in_slots(self.keys, self.tasks_by_slot)

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Null-safe join `rows` to a `table` with few rows per key, salting the hot keys.

        The salt is derived from the partition ID. Unlike a hash of the row, it spreads identical rows across
        tasks, and unlike a random number, it is deterministic when a failed task is retried.
        """
        if not self:
            return null_safe_join(rows, table, self.keys, how)
        # The string is constant-folded into one array, so the per-row cost is independent of the hot slot count.
        salt_counts_csv = ",".join(
            str(self.tasks_by_slot.get(slot, 1)) for slot in range(_SLOTS)
        )
        n_salts = split(lit(salt_counts_csv), ",").cast("array<int>")[
            hash_slot(self.keys)
        ]
        salted = rows.withColumn("salt", spark_partition_id() % n_salts)
        replicated = table.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
        return null_safe_join(salted, replicated, [*self.keys, "salt"], how).drop(
            "salt"
        )


def hash_slot(keys: Sequence[str]) -> Column:
    """Hash the keys into a fixed number of slots, so slot lists stay small regardless of key cardinality."""
    return pmod(xxhash64(*keys), _SLOTS)


def in_slots(keys: Sequence[str], slots: Iterable[int]) -> Column:
    return hash_slot(keys).isin(list(slots))
