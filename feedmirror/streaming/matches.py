"""Streams that emit each distinct result exactly once, even with late or duplicate input.

Without a watermark, streaming state grows without bound, and Spark's built-in deduplication and stream-stream
join would keep all rows of a hot key in one state partition. State is therefore stored in tables, and a batch
reads only the matching buckets or runs. Duplicates are combined before the shuffle, and skewed joins can be split.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, md5
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from feedmirror.operators.changes import PAYMENTS
from feedmirror.operators.fan_out import skew_aware_join
from feedmirror.operators.groups import distinct_except
from feedmirror.operators.owners import apply_by_owner
from feedmirror.runs import DEFAULT_START_TIME
from feedmirror.schemas import (
    PAYMENT_DELTA,
    PAYMENT_KEY,
    build_schema,
    with_string_columns,
)
from feedmirror.session import run_in_parallel, materialize
from feedmirror.sources.keyed import KeyedTable
from feedmirror.sources.tables import FileTable
from feedmirror.streaming.batches import StreamConfig

_ALERT_COLUMNS = (*PAYMENT_KEY, *PAYMENTS.tracked)
ALERTS = StructType([PAYMENT_DELTA[name] for name in ("dws_act", *_ALERT_COLUMNS)])

_LOGGED_PAYMENTS = StructType(
    [PAYMENT_DELTA[name] for name in ("dws_job", *PAYMENT_KEY)]
)
_LOGGED_KEYS = build_schema(["dws_job", "hash_dc", "nk"])
KEYED_PAYMENTS = with_string_columns(_LOGGED_PAYMENTS, ["nk"])

_BY_RUN = ("run", "batch")


def alert_on_changes(
    staged: DataFrame,
    mirror: KeyedTable,
    alerts: FileTable,
    state_folder: str,
    schedule: StreamConfig,
) -> StreamingQuery:
    """Append payments that are new or changed relative to a pinned mirror version to the `batch_table` `alerts`."""
    state_table = KeyedTable(
        alerts.spark, state_folder, ALERTS, key=PAYMENT_KEY, buckets=mirror.buckets
    )
    pinned_version = mirror.current_version()

    def deduplicate(df: DataFrame) -> DataFrame:
        # Against a pinned mirror, equal values can only get one change type, and the latest row is most likely to.
        return df.groupBy(*_ALERT_COLUMNS).agg(
            F.max(concat("date", lit(f" {DEFAULT_START_TIME}"))).alias("insert_date"),
            count("dws_act").alias("n_alerts"),
        )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        with state_table.split_before(
            batch, batch_df, may_patch=True
        ) as state_split, mirror.split(pinned_version, batch_df) as mirror_split:
            observations = apply_by_owner(
                batch_df.unionByName(state_split.affected, allowMissingColumns=True),
                PAYMENTS.owner,
                deduplicate,
            )
            classified = PAYMENTS.match(
                observations.filter("n_alerts = 0"), mirror_split.affected
            )
            alerts.replace_partition(classified.filter("dws_act IS NOT NULL"), batch)
            state_table.replace(
                state_split.affected.unionByName(
                    alerts.read_partitions(batch).drop("batch")
                ),
                batch,
                state_split,
            )

    return schedule.start(staged.select("date", *_ALERT_COLUMNS), process_batch)


def join_logs(
    payment_log: DataFrame,
    person_log: DataFrame,
    matches: FileTable,
    state_folder: str,
    schedule: StreamConfig,
) -> StreamingQuery:
    """Join logged payments to logged person keys on run and document, and append the results to `matches`."""
    spark = matches.spark
    join_keys = ["dws_job", "hash_dc"]
    payment_state = FileTable(
        spark,
        f"{state_folder}/payments",
        with_string_columns(_LOGGED_PAYMENTS, _BY_RUN),
        _BY_RUN,
    )
    key_state = FileTable(
        spark,
        f"{state_folder}/keys",
        with_string_columns(_LOGGED_KEYS, _BY_RUN),
        _BY_RUN,
    )
    # Hash the run id, since not every id is a valid folder name.
    run_hash = md5("dws_job")

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        run_partitions = [
            value
            for (value,) in batch_df.select("dws_job")
            .distinct()
            .select(run_hash)
            .collect()
        ]

        def update_state(
            state_table: FileTable, incoming: DataFrame
        ) -> tuple[DataFrame, DataFrame]:
            existing = (
                state_table.read_partitions(*run_partitions)
                .filter(col("batch") < batch)
                .drop(*_BY_RUN)
            )
            new_rows = materialize(
                distinct_except(incoming.select(*existing.columns), existing)
            )
            state_table.replace_partitions(
                state_table.gathered(
                    new_rows.withColumns({"run": run_hash, "batch": lit(batch)})
                ),
                [],
            )
            return existing, new_rows

        jobs = [
            partial(update_state, payment_state, batch_df.filter("is_payment")),
            partial(update_state, key_state, batch_df.filter("is_key")),
        ]
        (existing_payments, new_payments), (existing_keys, new_keys) = run_in_parallel(
            spark, jobs
        )

        # Both sides are deduplicated, so each match is emitted once: in the batch where its second side arrives.
        new_payment_matches = skew_aware_join(
            new_payments, existing_keys.union(new_keys), join_keys
        )
        new_key_matches = skew_aware_join(existing_payments, new_keys, join_keys)
        matches.replace_partition(
            new_payment_matches.unionByName(new_key_matches), batch
        )

    combined_logs = payment_log.selectExpr(
        *_LOGGED_PAYMENTS.names, "true AS is_payment"
    ).unionByName(
        person_log.selectExpr(*_LOGGED_KEYS.names, "true AS is_key"),
        allowMissingColumns=True,
    )
    return schedule.start(combined_logs.filter("dws_job IS NOT NULL"), process_batch)
