"""Temporary stores, tables and drop folders for queries that run write jobs on a dataset."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedmirror.functions.file_names import is_in_load_range
from feedmirror.functions.pseudonyms import Salt
from feedmirror.plans.ingest import Feed
from feedmirror.plans.person_database import PersonDatabase
from feedmirror.plans.setup import import_tables
from feedmirror.queries import defaults
from feedmirror.session import is_local_mode, create_scratch_folder
from feedmirror.sources.catalog import create_database
from feedmirror.sources.database import Database
from feedmirror.sources.datasets import get_table_size_bytes, read_table
from feedmirror.sources.drop_folder import land_files
from feedmirror.sources.keyed import suggest_bucket_count
from feedmirror.sources.store import Branch, Store
from feedmirror.sources.tables import FileTable
from feedmirror.sources.versioned import VersionedTable

JDBC_URL_SETTING = "spark.feedmirror.jdbc.url"


def store(spark: SparkSession, **layout) -> Store:
    """Create an empty store, forwarding `layout` to `Store.at`."""
    return Store.at(
        spark,
        create_scratch_folder(spark, "payments"),
        create_scratch_folder(spark, "persons"),
        **layout,
    )


def mirror_buckets(
    spark: SparkSession, data_dir: str, mirror: str = "payment_mirror"
) -> int | None:
    """Suggest a bucket count for one of the dataset's mirrors, for jobs that access it repeatedly."""
    return suggest_bucket_count(get_table_size_bytes(spark, data_dir, mirror))


def store_with_tables(
    spark: SparkSession, data_dir: str, *table_names: str, **layout
) -> Store:
    """Create a store containing only the named tables from the dataset."""
    target = store(spark, **layout)
    copy_into(target, data_dir, *table_names)
    return target


def payment_branch(spark: SparkSession, data_dir: str, **layout) -> Branch:
    """Create the payment tables, seeded with the dataset's mirror and ready for loading."""
    return store_with_tables(
        spark,
        data_dir,
        "payment_mirror",
        buckets=mirror_buckets(spark, data_dir),
        **layout,
    ).payments


def copy_into(target: Store, data_dir: str, *table_names: str) -> None:
    import_tables(
        target, {name: read_table(target.spark, data_dir, name) for name in table_names}
    )


def file_table(spark: SparkSession, label: str, schema: StructType) -> FileTable:
    return FileTable(spark, create_scratch_folder(spark, label), schema)


def versioned_table(
    spark: SparkSession, label: str, schema: StructType
) -> VersionedTable:
    return VersionedTable(spark, create_scratch_folder(spark, label), schema)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new scratch table and read it back."""
    table = versioned_table(df.sparkSession, label, df.schema)
    table.replace(df)
    return table.read()


def catalog_database(spark: SparkSession) -> str:
    name = f"feedmirror_{uuid.uuid4().hex}"
    create_database(spark, name, create_scratch_folder(spark, "catalog"))
    return name


def landed_feed(
    spark: SparkSession, data_dir: str, start_date: str, end_date: str, salt: str
) -> Feed:
    """Create a feed whose drop folder contains the dataset's files for the given load date range."""
    folder = create_scratch_folder(spark, "drop")
    land_files(
        read_table(spark, data_dir, "feed_files").filter(
            is_in_load_range(start_date, end_date)
        ),
        folder,
    )
    return Feed(folder, Salt(spark, salt), defaults.SYSTEM_ID)


@contextmanager
def person_database(spark: SparkSession, url: str | None) -> Iterator[PersonDatabase]:
    """Yield a person database with a unique table prefix at `url`, defaulting to `spark.feedmirror.jdbc.url`.

    If neither is set, a local session uses Spark's bundled Derby engine with an in-memory database that is
    dropped on exit. Other processes cannot access it, so a JDBC URL is required on a cluster.
    """
    prefix = f"p{uuid.uuid4().hex[:8]}"
    if url := url or spark.conf.get(JDBC_URL_SETTING, None):
        yield PersonDatabase(Database(spark, url), prefix)
        return
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {JDBC_URL_SETTING} to a database that all executors can reach"
        )
    try:
        yield PersonDatabase(
            Database(spark, f"jdbc:derby:memory:{prefix};create=true"), prefix
        )
    finally:
        # Derby reports a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            Database(spark, f"jdbc:derby:memory:{prefix};drop=true").transact()
