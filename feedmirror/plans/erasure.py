"""Permanently erase soft-deleted persons from every table in a store."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, every, explode, lit
from pyspark.sql.types import LongType

from feedmirror.operators.hot_keys import HotKeys
from feedmirror.schemas import build_schema
from feedmirror.session import select_constants, run_in_parallel, materialize
from feedmirror.sources.store import Store
from feedmirror.sources.tables import FileTable
from feedmirror.sources.versioned import VersionedTable

_DOCUMENTS_SCHEMA = build_schema(["hash_dc"])
_COUNTS_SCHEMA = build_schema(
    ["table_label", "n_before", "n_documents"],
    n_before=LongType(),
    n_documents=LongType(),
)


class ErasureIncomplete(Exception):
    """Raised when a data file still contains a document that should have been erased."""


def erasable_documents(person_mirror: DataFrame) -> DataFrame:
    """Return the documents whose persons are all deleted. Documents shared with an active person are excluded."""
    documents = person_mirror.groupBy("hash_dc").agg(
        every(col("deleted_flag") == "Y").alias("erasable")
    )
    return documents.filter("erasable").select("hash_dc")


def erase_deleted_persons(store: Store, journal_dir: str) -> DataFrame:
    """Remove erasable documents, rewriting only the partitions and mirror versions that contain them.

    Erasure also removes the tombstones that triggered it, so the document list is first saved to `journal_dir`,
    a directory on the person side. Restarting with the same directory resumes the same erasure. Returns each
    table's row counts before and after, and the number of documents removed from it. Raises `ErasureIncomplete`
    if any file anywhere under the table directories still contains an erasable document afterwards.
    """
    spark, tables = store.spark, store.tables()
    copies = [
        copy
        for table in [*tables.values(), store.persons.sightings]
        if table
        for copy in _list_table_copies(table)
    ]
    for copy in copies:
        copy.recover()

    documents_table = VersionedTable(
        spark, f"{journal_dir}/documents", _DOCUMENTS_SCHEMA
    )
    if not documents_table.versions():
        documents_table.replace(erasable_documents(store.persons.mirror.read()))
    documents = documents_table.read()

    counts_table = VersionedTable(spark, f"{journal_dir}/tally", _COUNTS_SCHEMA)
    if not counts_table.versions():
        counts_table.replace(_count_before(tables, documents))

    def drop_documents(df: DataFrame) -> DataFrame:
        return HotKeys.find(df, ["hash_dc"]).join(df, documents, "left_anti")

    affected = _affected_partitions(copies, documents)
    run_in_parallel(
        spark,
        [
            partial(copies[i].rewrite, drop_documents, partitions)
            for i, partitions in affected
        ],
    )
    remaining = reduce(
        DataFrame.union, (copy.scan_every_file("hash_dc") for copy in copies)
    )
    if not remaining.distinct().join(documents, "hash_dc").isEmpty():
        raise ErasureIncomplete(
            "erasable rows remain; was the store opened with the layout that it was written in?"
        )
    for table in tables.values():
        if table.catalog_name:
            spark.catalog.refreshTable(table.catalog_name)

    counts_after = (
        _stored_documents(tables)
        .groupBy("table_label")
        .agg(count("hash_dc").alias("n_after"))
    )
    report = counts_table.read().join(counts_after, "table_label")
    return materialize(
        report.select("table_label", "n_before", "n_after", "n_documents")
    )


def _list_table_copies(table: FileTable | VersionedTable) -> list[FileTable]:
    """List every physical copy of a table's data: all versions, and leftovers from interrupted rewrites."""
    file_table = table.all_states() if isinstance(table, VersionedTable) else table
    return [file_table, *file_table.leftover_copies()]


def _affected_partitions(
    tables: list[FileTable], documents: DataFrame
) -> list[tuple[int, list[str]]]:
    locations = (
        table.read().select(
            lit(index).alias("holder"),
            col(table.partition_by[0]).alias("partition"),
            "hash_dc",
        )
        for index, table in enumerate(tables)
    )
    matches = reduce(DataFrame.union, locations).distinct().join(documents, "hash_dc")
    return matches.groupBy("holder").agg(collect_set("partition")).collect()


def _stored_documents(tables: dict[str, FileTable | VersionedTable]) -> DataFrame:
    """Return `table_label` and `hash_dc` for every current row, plus one null per table so empty tables appear."""
    spark = next(iter(tables.values())).spark
    labels = select_constants(
        spark,
        explode(lit(list(tables))).alias("table_label"),
        lit(None).alias("hash_dc"),
    )
    labelled_dfs = (
        table.read().select(lit(label), "hash_dc") for label, table in tables.items()
    )
    return reduce(DataFrame.union, labelled_dfs, labels)


def _count_before(
    tables: dict[str, FileTable | VersionedTable], documents: DataFrame
) -> DataFrame:
    row_counts = (
        _stored_documents(tables)
        .groupBy("table_label", "hash_dc")
        .agg(count("hash_dc").alias("n_rows"))
    )
    return (
        row_counts.join(documents.withColumn("erasable", lit(True)), "hash_dc", "left")
        .groupBy("table_label")
        .agg(F.sum("n_rows").alias("n_before"), count("erasable").alias("n_documents"))
    )
