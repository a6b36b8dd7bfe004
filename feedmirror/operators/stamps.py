"""Detect and repair mirror rows that are future-dated because of clock skew.

Merges keep the latest timestamp, so such a row blocks all updates to its key until that time has passed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, substring, when

from feedmirror.functions.dates import to_local_date, local_stamp, parse_iso_date

TOLERANCE_DAYS = 1


def is_misdated(tolerance_days: int = TOLERANCE_DAYS) -> Column:
    """Return whether `insert_date` is more than `tolerance_days` after the date of its run's `started_at`."""
    insert_day = parse_iso_date(substring("insert_date", 1, 10))
    return datediff(insert_day, to_local_date("started_at")) > tolerance_days


def restamp_misdated(
    mirror: DataFrame, runs: DataFrame, tolerance_days: int = TOLERANCE_DAYS
) -> DataFrame:
    """Reset each future-dated `insert_date` to its run's start time. Rows from unknown runs are unchanged."""
    timestamp = when(is_misdated(tolerance_days), local_stamp("started_at")).otherwise(
        col("insert_date")
    )
    return (
        mirror.join(runs, "dws_job", "left")
        .withColumn("insert_date", timestamp)
        .select(*mirror.columns)
    )
