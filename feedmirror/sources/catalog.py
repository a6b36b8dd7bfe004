"""Catalog entries for stored tables. All tables are external, so dropping one never deletes its files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from feedmirror.sources.filesystem import Folder


def qualified_name(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {qualified_name(database)} LOCATION {_sql_literal(location)}"
    )


def register_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    file_format: str,
    location: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
    bucket_by: tuple[str, int] | None = None,
) -> None:
    """Register an external table at `location`, replacing any existing table with the same name."""
    clauses = [f"USING {file_format}", f"LOCATION {_sql_literal(location)}"]
    if partition_by:
        clauses.append(
            f"PARTITIONED BY ({', '.join(map(qualified_name, partition_by))})"
        )
    if bucket_by:
        bucket_col, n_buckets = bucket_by
        clauses.append(
            f"CLUSTERED BY ({qualified_name(bucket_col)}) INTO {n_buckets} BUCKETS"
        )
    if options:
        clauses.append(
            f"OPTIONS ({', '.join(f'{key} {_sql_literal(value)}' for key, value in options.items())})"
        )
    Folder(spark, location).create()
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({schema.toDDL()}) {' '.join(clauses)}")


def register_view(
    spark: SparkSession, name: str, table: str, columns: Sequence[str]
) -> None:
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(map(qualified_name, columns))} FROM {table}"
    )


def set_table_location(spark: SparkSession, name: str, location: str) -> None:
    """Atomically point a table, and therefore every view over it, at a new location."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_literal(location)}")


def get_partition_columns(spark: SparkSession, name: str) -> list[str]:
    """Return the table's partition columns. Unlike `catalog.listColumns`, this does not trigger a Spark job."""
    lines = [row.col_name for row in spark.sql(f"DESCRIBE TABLE {name}").collect()]
    return (
        lines[lines.index("# col_name") + 1 :]
        if "# Partition Information" in lines
        else []
    )


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Recover partitions and refresh the table to pick up writes that bypassed the catalog."""
    if get_partition_columns(spark, name):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
