"""Create a store's catalog tables and import existing data."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedmirror.schemas import KEY_LINK
from feedmirror.session import run_in_parallel
from feedmirror.sources import catalog
from feedmirror.sources.store import Branch, Store
from feedmirror.sources.tables import ORC, FileTable, create_empty_df
from feedmirror.sources.versioned import INITIAL_LOAD_ID, VersionedTable

KEY_LINK_VIEW = "person_key_link"


def create_store(
    spark: SparkSession,
    database: str,
    payment_root: str,
    person_root: str,
    contents: Mapping[str, DataFrame] | None = None,
    **layout,
) -> Store:
    """Register the eight tables and the key link view, replacing any with the same names.

    If `contents` is given, the tables are overwritten with those rows, and tables it omits are emptied.
    Otherwise, existing data under the two roots is preserved and becomes queryable. `layout` is forwarded
    to `Store.at`.
    """
    if contents is not None:
        unregistered = Store.at(spark, payment_root, person_root, **layout)
        empty_dfs = {
            label: create_empty_df(spark, table.schema)
            for label, table in unregistered.tables().items()
        }
        import_tables(unregistered, empty_dfs | dict(contents))
    store = Store.at(spark, payment_root, person_root, database=database, **layout)
    catalog.create_database(spark, database, f"{payment_root}/_catalog")
    for branch in store:
        declare_branch(branch)
    declare_key_link(store.persons, database)
    return store


def import_tables(store: Store, contents: Mapping[str, DataFrame]) -> None:
    """Overwrite the tables named in `contents`, such as `payment_mirror`, in parallel."""

    def overwrite_table(table: FileTable | VersionedTable, df: DataFrame) -> None:
        if isinstance(table, VersionedTable):
            table.replace(df, INITIAL_LOAD_ID)
        else:
            table.replace_all(df)

    tables = store.tables()
    run_in_parallel(
        store.spark,
        [partial(overwrite_table, tables[label], df) for label, df in contents.items()],
    )
    if (
        "person_mirror" in contents
        and store.persons.sightings
        and store.persons.sightings.versions()
    ):
        overwrite_table(store.persons.sightings, store.persons.mirror.read())


def declare_branch(branch: Branch) -> None:
    declare_file_table(branch.staging)
    declare_file_table(branch.delta)
    declare_duplicates(branch.duplicates)
    declare_mirror(branch.mirror)


def declare_file_table(table: FileTable) -> None:
    name = table.catalog_name
    catalog.register_table(
        table.spark,
        name,
        table.schema,
        table.file_format,
        table.path,
        table.partition_by,
    )
    if table.partition_by and table.partitions():
        catalog.recover_partitions(table.spark, name)


def declare_duplicates(table: FileTable) -> None:
    """Register the duplicates as an unpartitioned table.

    The files are partitioned by load only so that a retry can overwrite them.
    """
    schema = StructType(
        [field for field in table.schema if field.name not in table.partition_by]
    )
    options = {"recursiveFileLookup": "true"}
    catalog.register_table(
        table.spark,
        table.catalog_name,
        schema,
        table.file_format,
        table.path,
        options=options,
    )


def declare_mirror(mirror: VersionedTable) -> None:
    mirror.consolidate()
    location = mirror.location(mirror.current_version())
    catalog.register_table(
        mirror.spark, mirror.catalog_name, mirror.schema, ORC, location
    )


def declare_key_link(persons: Branch, database: str) -> str:
    """Register the view that maps document hashes to person keys, and return its name."""
    name = catalog.qualified_name(database, KEY_LINK_VIEW)
    catalog.register_view(
        persons.spark, name, persons.mirror.catalog_name, KEY_LINK.names
    )
    return name
