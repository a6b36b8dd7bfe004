"""Aggregates that select one value per group. Partial aggregation before the shuffle avoids skew from hot keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    isnotnull,
    lit,
    min_by,
    struct,
    translate,
    when,
)


def nulls_last_sort_key(*col_names: str) -> Column:
    """Build a struct of the given columns that sorts like `ORDER BY <col_names> ASC NULLS LAST`."""
    fields = ", ".join(f"`{name}` IS NULL, `{name}`" for name in col_names)
    return expr(f"struct({fields})")


def min_struct(*col_names: str) -> Column:
    """Return the minimum `nulls_last_sort_key` struct in the group."""
    return F.min(nulls_last_sort_key(*col_names))


def descending_timestamp_key(timestamp: Column | str) -> Column:
    """Build a string key that sorts in reverse order of `timestamp`, so one `min` can mix sort directions.

    Every byte is complemented. The trailing "Z" makes a string sort after longer strings that it is a prefix of.
    """
    return concat(
        translate(F.hex(timestamp), "0123456789ABCDEF", "FEDCBA9876543210"), lit("Z")
    )


def latest_non_null_value(value: Column | str, sort_key: Column | str) -> Column:
    """Return the non-null value with the lowest `sort_key` (see `descending_timestamp_key`).

    Ties are broken by the smallest value.
    """
    return min_by(value, when(isnotnull(value), struct(sort_key, value)))
