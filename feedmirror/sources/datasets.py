"""Read the tables of a dataset.

A `data_dir` is one of:

    <folder>            one `<table>.parquet` per table
    catalog:<database>  a live store
    drop:<folder>       a live drop folder, whose only table is `feed_files`
"""

from pyspark.sql import DataFrame, SparkSession

from feedmirror import schemas
from feedmirror.operators.persons import all_versions
from feedmirror.sources.catalog import qualified_name
from feedmirror.sources.drop_folder import UNLIMITED_FILE_AGE, read_files, stream_files
from feedmirror.sources.filesystem import Folder

CATALOG_PREFIX = "catalog:"
DROP_FOLDER_PREFIX = "drop:"

DECLARED_SCHEMAS = {
    "feed_files": schemas.FEED_FILES,
    "feed_records": schemas.FEED_RECORDS,
    "payment_staging": schemas.PAYMENT_STAGING,
    "payment_delta": schemas.PAYMENT_DELTA,
    "payment_mirror": schemas.PAYMENT_MIRROR,
    "person_staging": schemas.PERSON_STAGING,
    "person_delta": schemas.PERSON_DELTA,
    "person_mirror": schemas.PERSON_MIRROR,
    "person_pairs": schemas.PERSON_PAIRS,
    "load_runs": schemas.LOAD_RUNS,
}
STORE_TABLES = (
    "payment_staging",
    "payment_delta",
    "payment_mirror",
    "person_staging",
    "person_delta",
    "person_mirror",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the dataset, using its declared schema if it has one."""
    if data_dir.startswith(CATALOG_PREFIX):
        return spark.table(qualified_name(data_dir.removeprefix(CATALOG_PREFIX), name))
    if data_dir.startswith(DROP_FOLDER_PREFIX):
        return read_files(spark, _get_drop_folder(data_dir, name))
    reader = (
        spark.read.schema(DECLARED_SCHEMAS[name])
        if name in DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, pattern: str = "*"
) -> DataFrame:
    """Read a feed table as a stream, including only the files that match the glob pattern."""
    if data_dir.startswith(DROP_FOLDER_PREFIX):
        return stream_files(spark, _get_drop_folder(data_dir, name), pattern)
    reader = spark.readStream.options(
        pathGlobFilter=pattern, maxFileAge=UNLIMITED_FILE_AGE
    )
    if data_dir.startswith(CATALOG_PREFIX):
        return reader.table(qualified_name(data_dir.removeprefix(CATALOG_PREFIX), name))
    # A file stream treats a plain path as a directory, so a single file must be specified as a glob.
    path = f"{data_dir}/{name}.parquet"
    source_path = (
        f"{data_dir}/{{{name}}}.parquet" if Folder(spark, path).is_file() else path
    )
    return reader.schema(DECLARED_SCHEMAS[name]).parquet(source_path)


def get_table_size_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of a table's Parquet files, or 0 for a catalog table."""
    return (
        0
        if data_dir.startswith(CATALOG_PREFIX)
        else Folder(spark, f"{data_dir}/{name}.parquet").size()
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_person_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_versions(*read_tables(spark, data_dir, "person_mirror", "person_delta"))


def _get_drop_folder(data_dir: str, name: str) -> str:
    if name != "feed_files":
        raise ValueError(f"a drop folder has no table {name}")
    return data_dir.removeprefix(DROP_FOLDER_PREFIX)
