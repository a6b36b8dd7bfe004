"""Streaming metrics for monitoring feed arrivals and deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, TimestampType

from feedmirror.functions import file_names
from feedmirror.functions.dates import local_stamp
from feedmirror.functions.pseudonyms import normalize_personal_number
from feedmirror.operators.history import merge_intervals
from feedmirror.schemas import build_schema
from feedmirror.session import cached
from feedmirror.sources.drop_folder import with_size
from feedmirror.sources.versioned import VersionedTable
from feedmirror.streaming.batches import StreamConfig

_ARRIVAL_COUNTS = {
    name: LongType() for name in ("n_records", "n_no_number", "n_no_document")
}
_DELIVERY_TOTALS = {name: LongType() for name in ("n_files", "n_bytes")}

# With a `KeyedTable` on these keys, a batch rewrites only the affected part of a long history.
ARRIVAL_KEY = ("sender", "window_start")
DELIVERY_KEY = ("sender",)

ARRIVAL_WINDOWS = build_schema(
    ["sender", "window_start", *_ARRIVAL_COUNTS], **_ARRIVAL_COUNTS
)
DELIVERIES = build_schema(
    ["sender", "first_at", "last_at", *_DELIVERY_TOTALS],
    first_at=TimestampType(),
    last_at=TimestampType(),
    **_DELIVERY_TOTALS,
)


def count_arrivals(
    records: DataFrame, windows: VersionedTable, schedule: StreamConfig
) -> StreamingQuery:
    """Count all records and those missing a personal number or document, per sender and UTC hour of arrival."""
    counts = records.groupBy(
        file_names.sender().alias("sender"), window("arrived_at", "1 hour")
    ).agg(
        count("*").alias("n_records"),
        count_if(normalize_personal_number().isNull()).alias("n_no_number"),
        count_if(isnull("dc")).alias("n_no_document"),
    )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        with cached(batch_df), windows.split_before(
            batch, batch_df, may_patch=True
        ) as split:
            # Counts increase monotonically, so the maximum is the latest value.
            grouped = split.affected.unionByName(batch_df).groupBy(*ARRIVAL_KEY)
            windows.replace(
                grouped.agg(*(F.max(name).alias(name) for name in _ARRIVAL_COUNTS)),
                batch,
                split,
            )

    updates = counts.withColumn(
        "window_start", local_stamp("window.start", "UTC")
    ).drop("window")
    return schedule.start(updates, process_batch, "update")


def track_deliveries(
    files: DataFrame,
    deliveries: VersionedTable,
    schedule: StreamConfig,
    gap_minutes: int = 60,
) -> StreamingQuery:
    """Sessionize each sender's files into deliveries separated by more than `gap_minutes` of inactivity.

    A `session_window` would cause skew by sending all of a busy sender's files to one task. Files in the same
    tumbling window of `gap_minutes` always belong to one delivery, so they are pre-aggregated per window and only
    the resulting intervals are merged.
    """

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        window_totals = batch_df.groupBy(
            "sender", window("arrived_at", f"{gap_minutes} minutes")
        ).agg(
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
            count("*").alias("n_files"),
            F.sum("n_bytes").alias("n_bytes"),
        )
        with deliveries.split_before(batch, window_totals, may_patch=True) as split:
            intervals = split.affected.unionByName(window_totals.drop("window"))
            merged = merge_intervals(
                intervals, DELIVERY_KEY, gap_minutes * 60, list(_DELIVERY_TOTALS)
            )
            deliveries.replace(merged, batch, split)

    feed_files = with_size(files).filter(
        file_names.is_xml() & file_names.token(3).isNotNull()
    )
    return schedule.start(
        feed_files.select(file_names.sender().alias("sender"), "arrived_at", "n_bytes"),
        process_batch,
    )
