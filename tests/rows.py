"""Helpers for building small test DataFrames and feed files. All personal data is synthetic."""

from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, rand
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmirror.runs import Run

YESTERDAY = Run("job-1", "2021-02-16", "2021-02-16 03:00:00")
TODAY = Run("job-2", "2021-02-17", "2021-02-17 03:00:00")

_AUDIT_DEFAULTS = {
    "dws_job": YESTERDAY.job_id,
    "insert_date": YESTERDAY.stamp,
    "date": TODAY.load_date,
    "table_name": "file_raw",
    "hash_table": "checksum",
}


def payment(hash_dc: str = "doc", **overrides) -> dict:
    fields = {
        "hash_dc": hash_dc,
        "d": "2021-02-10",
        "vd": "A",
        "sm": 10.0,
        "po": 1,
        "pm": 2,
        "hash": "number",
    }
    return _AUDIT_DEFAULTS | fields | overrides


def person(
    number: str | None, document: str, address: str | None = "a", **overrides
) -> dict:
    fields = {
        "gn": number,
        "hash": number,
        "dc": document,
        "hash_dc": document,
        "ad": address,
        "nm_f": "Sample",
    }
    return _AUDIT_DEFAULTS | fields | {"nk": "known", "default_flag": "N"} | overrides


def table(
    spark: SparkSession, schema: StructType | str, rows: list[dict | tuple]
) -> DataFrame:
    """Create a DataFrame. Dict rows may have extra or missing fields. Mirror rows default to not deleted."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    defaults = {"deleted_flag": False if "snapshot" in schema.names else "N"}
    records = [
        defaults | (row if isinstance(row, dict) else dict(zip(schema.names, row)))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    collected = map(tuple, (rows.select(*columns) if columns else rows).collect())
    return sorted(collected, key=lambda row: [(value is None, value) for value in row])


def failing(rows: DataFrame) -> DataFrame:
    """Wrap the DataFrame so that any task that produces one of its rows fails."""
    return rows.repartition(2).where(
        assert_true(rand() < 0, "simulated failure").isNull()
    )


def inject_task_failures(rows: DataFrame) -> DataFrame:
    """Wrap the DataFrame so that each task's first attempt fails after emitting its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("simulated loss of an executor")

    return rows.coalesce(2).mapInArrow(fail_first_attempt, rows.schema)


def record_xml(document: str = "DOC-1", **overrides) -> str:
    fields = {
        "vd": "A",
        "po": 7,
        "gn": document[-1],
        "dc": document,
        "sm": 100,
        "ad": "Example St",
        "pm": 2,
        "d": "x",
    }
    elements = (
        f"<{tag}>{text}</{tag}>"
        for tag, text in (fields | overrides).items()
        if text is not None
    )
    return f"<cl>{''.join(elements)}</cl>"


def write_feed_file(output_dir: Path | str, file_name: str, *records: str) -> Path:
    path = Path(output_dir) / file_name
    path.write_text(f"<feed>{''.join(records)}</feed>", encoding="utf-8")
    return path


def get_final_plan(rows: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    execution = rows._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().partition("== Initial Plan ==")[0]
