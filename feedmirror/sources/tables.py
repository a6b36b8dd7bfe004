"""Tables stored as folders of Avro or ORC files, where a failed write never corrupts the data readers see.

Each table supports a single writer at a time.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from feedmirror.session import concurrent_output_writers
from feedmirror.sources.catalog import recover_partitions
from feedmirror.sources.filesystem import Folder, OwnedFolder

# Spark ships the Avro format but registers its short name only with the optional spark-avro package.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
ORC = "orc"

# Hash columns have high cardinality, and dictionary encoding them would double the write time.
_ORC_OPTIONS = {
    "orc.dictionary.key.threshold": "0.05",
    "orc.dictionary.implementation": "hash",
}

# Characters that Spark escapes in the name of a partition folder.
_ESCAPED_IN_FOLDERS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_REWRITES_FOLDER = "_rewrites"
_RECOVERED = "_recovered"


def to_avro_schema(schema: StructType) -> str:
    """Convert a flat Spark schema to an Avro record schema with every field nullable."""
    fields = [
        {
            "name": field.name,
            "type": ["null", field.dataType.simpleString().replace("bigint", "long")],
        }
        for field in schema
    ]
    return json.dumps(
        {"type": "record", "name": "row", "namespace": "feedmirror", "fields": fields}
    )


def orc_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format(ORC).options(**_ORC_OPTIONS)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*columns).limit(0)


def escape_folder_name(value: str) -> str:
    return _ESCAPED_IN_FOLDERS.sub(lambda match: f"%{ord(match[0]):02X}", value)


@dataclass(frozen=True)
class FileTable:
    """A table with Hive-style `column=value` partitioning, which any engine can read.

    In these methods, a partition means a value of the first column of `partition_by`. A table
    with a `catalog_name` keeps that catalog entry up to date.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    file_format: str = ORC
    catalog_name: str | None = None

    def read(self) -> DataFrame:
        return self._with_stranded(self._scan([""]))

    def read_partitions(self, *values: str) -> DataFrame:
        """Read the given partitions without listing the files of the others."""
        return self._with_stranded(self._scan(map(self._folder_name, values)), values)

    def scan_every_file(self, column: str) -> DataFrame:
        """Read one stored column from every data file in the table's folder, regardless of partitioning."""
        schema = StructType([self.schema[column]])
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .option("recursiveFileLookup", True)
        )
        return (
            reader.load(self.path)
            if self._folder.exists()
            else create_empty_df(self.spark, schema)
        )

    def partitions(self) -> list[str]:
        prefix = f"{self.partition_by[0]}="
        names = {
            name
            for table in (self, *self._unfinished_copies())
            for name in table._folder.names()
        }
        return sorted(
            unquote(name[len(prefix) :]) for name in names if name.startswith(prefix)
        )

    def append(self, df: DataFrame) -> None:
        self.recover()
        with concurrent_output_writers(df.sparkSession):
            self._writer(df).mode("append").save(self.path)
        self._refresh_catalog()

    def replace_partition(self, df: DataFrame, value: str) -> None:
        """Overwrite one partition with `df`, leaving the files of all other partitions untouched."""
        self.replace_partitions(
            df.withColumn(self.partition_by[0], lit(value)), [value]
        )

    def replace_all(self, df: DataFrame) -> None:
        self.replace_partitions(df, self.partitions())

    def replace_partitions(self, df: DataFrame, values: Iterable[str]) -> None:
        """Overwrite the partitions present in `df`, and truncate those in `values` that receive no rows.

        Spark commits the new folders only after every task has succeeded.
        """
        self.recover()
        self._swap_in(df, values)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        values: list[str] | None = None,
    ) -> None:
        """Overwrite partitions (all by default) with the result of applying `transform` to them.

        Unlike a load, a rewrite has no source to replay. The full result is therefore first written to a hidden
        temporary copy, which is kept until every partition has been overwritten. If an interruption leaves a
        partition missing, reads fall back to that copy and the next write restores it.
        """
        self.recover()
        values = self.partitions() if values is None else values
        if values:
            temp_folder = OwnedFolder(
                self.spark, f"{self.path}/{_REWRITES_FOLDER}/{time.time_ns()}"
            )
            temp_table = self._copy_at(temp_folder)
            try:
                temp_table.append(transform(self.read_partitions(*values)))
            except BaseException:
                temp_folder.remove()
                raise
            self._swap_in(temp_table.read(), values)
            temp_folder.remove()

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns after a shuffle, to avoid writing many small files.

        Adaptive query execution still splits a large partition across tasks.
        """
        return df.hint("rebalance", *self.partition_by)

    def leftover_copies(self) -> list[FileTable]:
        """Return the complete temporary copies left by interrupted rewrites, newest first."""
        rewrites = self._folder.child(_REWRITES_FOLDER)
        folders = map(rewrites.child, reversed(rewrites.names()))
        return [
            self._copy_at(folder)
            for folder in folders
            if folder.child("_SUCCESS").exists()
        ]

    def recover(self) -> None:
        """Restore any partition left missing by an interrupted rewrite."""
        for temp_table in self._unfinished_copies():
            if missing := self._missing_leaves(temp_table):
                self._swap_in(temp_table._scan(missing), [])
            temp_table._folder.child(_RECOVERED).create()

    def _swap_in(self, df: DataFrame, values: Iterable[str]) -> None:
        folders = [self._folder.child(leaf) for leaf in self._leaves(values)]
        files_before = [folder.names() for folder in folders]
        with concurrent_output_writers(df.sparkSession):
            self._writer(df).mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).save(self.path)
        for folder, files in zip(folders, files_before):
            if files and files == folder.names():
                empty_df = create_empty_df(self.spark, self.schema).drop(
                    *self.partition_by
                )
                empty_df.write.format(self.file_format).mode("overwrite").save(
                    folder.uri
                )
        self._refresh_catalog()

    def _unfinished_copies(self) -> list[FileTable]:
        """Return the unrecovered copies: at most one, since each rewrite first recovers the previous one."""
        return [
            table
            for table in self.leftover_copies()
            if not table._folder.child(_RECOVERED).exists()
        ]

    def _missing_leaves(
        self, temp_table: FileTable, values: Iterable[str] | None = None
    ) -> set[str]:
        temp_leaves = temp_table._existing(
            temp_table._leaves(temp_table.partitions() if values is None else values)
        )
        return set(temp_leaves) - set(self._existing(temp_leaves))

    def _with_stranded(
        self, df: DataFrame, values: Iterable[str] | None = None
    ) -> DataFrame:
        for temp_table in self._unfinished_copies():
            df = df.union(temp_table._scan(self._missing_leaves(temp_table, values)))
        return df

    def _copy_at(self, folder: Folder) -> FileTable:
        return replace(self, path=folder.uri, catalog_name=None)

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _folder_name(self, value: str) -> str:
        return f"{self.partition_by[0]}={escape_folder_name(value)}"

    def _leaves(self, values: Iterable[str]) -> list[str]:
        """Return the leaf folders of these partitions, such as `batch=7/date=2021-05-01`."""
        leaves = [self._folder_name(value) for value in values]
        for column in self.partition_by[1:]:
            entries = [
                (leaf, name)
                for leaf in leaves
                for name in self._folder.child(leaf).names()
            ]
            leaves = [
                f"{leaf}/{name}"
                for leaf, name in entries
                if name.startswith(f"{column}=")
            ]
        return leaves

    def _existing(self, subfolders: Iterable[str]) -> list[str]:
        return [
            name
            for name in subfolders
            if Folder(self.spark, f"{self.path}/{name}").exists()
        ]

    def _scan(self, subfolders: Iterable[str]) -> DataFrame:
        existing_paths = [f"{self.path}/{name}" for name in self._existing(subfolders)]
        if not existing_paths:
            return create_empty_df(self.spark, self.schema)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(self.schema)
            .option("basePath", self.path)
        )
        return reader.load(existing_paths).to(self.schema.toNullable())

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.file_format == ORC:
            return orc_writer(df.to(self.schema)).partitionBy(*self.partition_by)
        # An Avro file holds all declared fields, so each partition column is also written into the file.
        fields = [f"`{name}` AS `field_{name}`" for name in self.schema.names]
        writer = (
            df.selectExpr(*fields, *self.partition_by)
            .write.format(AVRO)
            .partitionBy(*self.partition_by)
        )
        return writer.options(
            avroSchema=to_avro_schema(self.schema), positionalFieldMatching=True
        )

    def _refresh_catalog(self) -> None:
        if self.catalog_name:
            recover_partitions(self.spark, self.catalog_name)
