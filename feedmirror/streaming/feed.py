"""Ingest XML files as they arrive, including late ones. Invalid files are quarantined without failing the stream.

The input is a stream of `file_name`, `arrived_at` and `content`, and the store is partitioned `BY_BATCH`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from feedmirror.functions.dates import to_local_date, local_stamp
from feedmirror.functions.file_names import LOADED_PREFIXES, is_feed_file
from feedmirror.functions.pseudonyms import Salt
from feedmirror.operators.records import add_lineage, pseudonymize, with_fault
from feedmirror.plans.apply import apply_load
from feedmirror.runs import Run
from feedmirror.session import cached, run_in_parallel, small_arrow_batches
from feedmirror.sources.drop_folder import list_batch_files, with_checksum
from feedmirror.sources.store import Branch
from feedmirror.sources.tables import FileTable
from feedmirror.sources.xml_records import only_records, read_xml_records
from feedmirror.streaming.batches import StreamConfig
from feedmirror.streaming.persons import apply_observations

# A null hash is filled from the mirror as of the start of the batch, so the hash must not break ties between files.
_PAYMENT_TIEBREAKERS = ("po", "pm", "table_name", "hash_table", "deleted_flag", "hash")


@dataclass(frozen=True)
class FeedStream:
    """Streaming ingestion of feed files. `quarantine` is a `batch_table` of rejected file names and reasons."""

    branches: Sequence[Branch]
    quarantine: FileTable
    salt: Salt
    system_id: str
    prefixes: tuple[str, ...] = LOADED_PREFIXES

    def stage(self, files: DataFrame, schedule: StreamConfig) -> StreamingQuery:
        """Write to the staging tables, partitioned by each file's local arrival date."""
        return self._start(files, schedule, [_write_staging])

    def load(self, files: DataFrame, schedule: StreamConfig) -> StreamingQuery:
        """Write to the staging tables and update the delta, duplicates and mirror tables.

        Rows are timestamped with their file's arrival time, so an old file read late cannot overwrite newer data.
        """
        return self._start(files, schedule, [_apply_batch, _write_staging])

    def _start(
        self,
        files: DataFrame,
        schedule: StreamConfig,
        steps: Sequence[Callable[[Branch, DataFrame, str], None]],
    ) -> StreamingQuery:
        def process_batch(batch_files: DataFrame, batch: str) -> None:
            arrival_cols = {
                "date": to_local_date("arrived_at").cast("string"),
                "insert_date": local_stamp("arrived_at"),
            }
            files_with_metadata = (
                with_checksum(batch_files).withColumns(arrival_cols).drop("arrived_at")
            )
            with (
                small_arrow_batches(files_with_metadata.sparkSession),
                cached(
                    pseudonymize(
                        with_fault(read_xml_records(files_with_metadata)), self.salt
                    )
                ) as parsed,
            ):
                errors = parsed.select("file_name", "fault")
                if "n_bytes" in files.columns:
                    errors = errors.union(self._empty_files(errors, schedule, batch))
                errors_by_file = errors.filter("fault IS NOT NULL").groupBy("file_name")
                self.quarantine.replace_partition(
                    errors_by_file.agg(F.min("fault").alias("reason")), batch
                )
                valid_df = only_records(parsed).join(
                    self.quarantine.read_partitions(batch), "file_name", "left_anti"
                )
                staged = add_lineage(valid_df, col("date"), self.system_id)
                jobs = [
                    partial(step, branch, staged, batch)
                    for step in steps
                    for branch in self.branches
                ]
                run_in_parallel(staged.sparkSession, jobs)

        return schedule.start(files.filter(is_feed_file(self.prefixes)), process_batch)

    def _empty_files(
        self, scanned: DataFrame, schedule: StreamConfig, batch: str
    ) -> DataFrame:
        """Flag the drop folder's zero-byte files as malformed. Spark lists them for a batch but never scans them."""
        listed = list_batch_files(scanned.sparkSession, schedule.checkpoint, int(batch))
        unscanned = listed.join(
            scanned.select("file_name").distinct(), "file_name", "left_anti"
        )
        return unscanned.filter(is_feed_file(self.prefixes)).withColumn(
            "fault", lit("malformed_file")
        )


def _write_staging(branch: Branch, staged: DataFrame, batch: str) -> None:
    branch.staging.replace_partition(staged, batch)


def _apply_batch(branch: Branch, staged: DataFrame, batch: str) -> None:
    run = Run(f"batch-{batch}")
    if branch.sightings:
        apply_observations(branch, staged, run, batch)
    else:
        payments = replace(
            branch, entity=replace(branch.entity, tie_order=_PAYMENT_TIEBREAKERS)
        )
        apply_load(payments, staged, run, batch, may_patch=True)
