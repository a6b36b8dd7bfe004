"""The `load_runs` table, which records the start time of every run, including runs that wrote no data."""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import explode, lit

from feedmirror.runs import Run
from feedmirror.schemas import LOAD_RUNS
from feedmirror.session import select_constants
from feedmirror.sources.catalog import qualified_name
from feedmirror.sources.tables import FileTable


def run_log(
    spark: SparkSession, payment_root: str, database: str | None = None
) -> FileTable:
    catalog_name = database and qualified_name(database, "load_runs")
    return FileTable(
        spark, f"{payment_root}/load_runs", LOAD_RUNS, catalog_name=catalog_name
    )


def record_starts(log: FileTable, runs: list[Run], started_at: datetime) -> None:
    """Append the runs that are not yet logged. A restarted run keeps its original start time."""
    job_ids = explode(lit([run.job_id for run in runs]).cast("array<string>"))
    run_starts = select_constants(
        log.spark, job_ids.alias("dws_job"), lit(started_at).alias("started_at")
    )
    log.append(run_starts.join(log.read(), "dws_job", "left_anti"))
