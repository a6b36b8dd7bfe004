"""Run a function on each micro-batch, with exactly-once results.

Spark may replay the last batch after a restart. To stay idempotent, every job writes its output under the
batch id and reads only the state from earlier batches, so a replay overwrites its first attempt. No job sets a
watermark, because late data must not be dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedmirror.schemas import with_string_columns
from feedmirror.session import scratch_scope
from feedmirror.sources.tables import FileTable


@dataclass(frozen=True)
class StreamConfig:
    """A stream's checkpoint location and trigger interval, such as `"5 minutes"`.

    Without an interval, the stream processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch` with each micro-batch and its id, zero-padded so that ids sort as strings."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                process_batch(batch_df, f"{batch_id:010d}")

        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", self.checkpoint
        )
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(process_with_cleanup).start()


def batch_table(spark: SparkSession, path: str, schema: StructType) -> FileTable:
    """Return a table partitioned by micro-batch id."""
    return FileTable(spark, path, with_string_columns(schema, ["batch"]), ("batch",))
