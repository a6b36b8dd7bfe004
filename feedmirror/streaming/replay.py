"""Replay stored tables through a streaming job to reprocess history or test checkpoint recovery."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedmirror.session import create_scratch_folder
from feedmirror.sources.datasets import stream_table
from feedmirror.streaming.batches import StreamConfig

# File name glob patterns. File names never contain a slash, so "/" matches nothing.
_NO_FILES, _ALL_FILES = "/", "*"


def replay_with_restart(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    before_restart: Column,
    start_query: Callable[..., StreamingQuery],
) -> None:
    """Run the job to completion on rows matching `before_restart`, then restart it on the remaining rows.

    `start_query` is called with one stream per table and a `schedule`. Both runs share a checkpoint. No data is
    copied: each stream unions two sources over the table's files, and the second matches no files until the restart.
    """
    schedule = StreamConfig(create_scratch_folder(spark, "checkpoint"))
    is_first_run = before_restart.eqNullSafe(True)

    def build_stream(name: str, deferred_glob: str) -> DataFrame:
        deferred = stream_table(spark, data_dir, name, deferred_glob).filter(
            ~is_first_run
        )
        return (
            stream_table(spark, data_dir, name, _ALL_FILES)
            .filter(is_first_run)
            .union(deferred)
        )

    for deferred_glob in (_NO_FILES, _ALL_FILES):
        start_query(
            *(build_stream(name, deferred_glob) for name in tables), schedule=schedule
        ).awaitTermination()
