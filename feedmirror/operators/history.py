"""Temporal operators over the history of each key.

Each operator first reduces its input to one row per key and timestamp, using map-side partial aggregation.
The size of the subsequent window partition then depends on the length of the key's history, not its row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    lit,
    row_number,
    unix_micros,
    when,
)

from feedmirror.functions.aggregates import min_struct
from feedmirror.operators.changes import any_changed, fill_nulls_from_mirror
from feedmirror.operators.hot_keys import HotKeys


def build_validity_periods(
    df: DataFrame, keys: Sequence[str], state_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive equal states.

    Adds `version_no`, `valid_from`, `last_seen` and `valid_to`. Timestamp ties resolve to the smallest state.
    """
    window = Window.partitionBy(*keys).orderBy("valid_from")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    states = df.groupBy(*keys, col(time_col).alias("valid_from")).agg(
        min_struct(*state_cols).alias("state")
    )
    period_starts = states.withColumns(
        {
            "is_start": ~col("state").eqNullSafe(lag("state").over(window)),
            "seen_before": lag("valid_from").over(window),
            "seen_last": F.max("valid_from").over(full_window),
        }
    ).filter("is_start")
    return period_starts.select(
        *keys,
        row_number().over(window).alias("version_no"),
        *(f"state.{name}" for name in state_cols),
        "valid_from",
        coalesce(lead("seen_before").over(window), "seen_last").alias("last_seen"),
        lead("valid_from").over(window).alias("valid_to"),
    )


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `value_cols` from the latest version of each row's key at or before the row's timestamp.

    Timestamp ties resolve to the smallest version. No input row is dropped or duplicated.
    """
    join_keys = [*keys, time_col]
    states = versions.groupBy(*join_keys).agg(min_struct(*value_cols).alias("version"))
    lookup_keys = df.select(*join_keys).distinct().withColumn("asked", lit(True))
    window = Window.partitionBy(*keys).orderBy(time_col)
    forward_filled = (
        lookup_keys.unionByName(states, allowMissingColumns=True)
        .withColumn("version", last("version", ignorenulls=True).over(window))
        .filter("asked")
    )
    as_of_values = forward_filled.select(
        *join_keys, *(f"version.{name}" for name in value_cols)
    )
    return HotKeys.find(df, join_keys).join(df, as_of_values, "left")


def capture_daily_changes(
    df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    untracked_cols: Sequence[str],
    time_col: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Compute in one pass the deltas that daily incremental loads into an empty mirror would produce.

    Keeps the latest row per key and day. It is an insert on the key's first day and an update when a tracked
    column differs from the previous state. Nulls in `tracked_cols` and `untracked_cols` are then forward-filled
    from that state. Rows with a null key or timestamp are skipped.
    """
    value_cols = [*tracked_cols, *untracked_cols]
    day = col(time_col).cast("date")
    valid_rows = df.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in (*keys, time_col))
    )
    daily_latest = (
        valid_rows.withColumns(
            {"date": day.cast("string"), "latest_first": day - col(time_col)}
        )
        .groupBy(*keys, "date")
        .agg(
            min_struct("latest_first", *tie_breakers, *value_cols).alias("survivor"),
            count("*").alias("n_rows"),
        )
        .select(*keys, "date", *(f"survivor.{name}" for name in value_cols), "n_rows")
    )
    window = Window.partitionBy(*keys).orderBy("date")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    previous_state = {
        f"known_{name}": last(name, ignorenulls=True).over(preceding_window)
        for name in value_cols
    }
    labelled = daily_latest.withColumns(
        {**previous_state, "day_no": row_number().over(window)}
    ).withColumn(
        "dws_act", when(col("day_no") == 1, "I").when(any_changed(tracked_cols), "U")
    )
    return fill_nulls_from_mirror(labelled, value_cols).select(
        *keys, "date", "dws_act", *value_cols, "n_rows"
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int, totals: Sequence[str]
) -> DataFrame:
    """Merge each key's `first_at`..`last_at` intervals that are at most `gap_seconds` apart, summing `totals`."""
    window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        unix_micros("first_at") - unix_micros(max_previous_end)
        > gap_seconds * 1_000_000
    )
    return (
        intervals.withColumn("after_gap", exceeds_gap)
        .withColumn("run_no", count_if("after_gap").over(window))
        .groupBy(*keys, "run_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(F.sum(name).alias(name) for name in totals),
        )
        .drop("run_no")
    )
