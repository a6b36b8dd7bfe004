"""Read from and write to the drop folder, the landing zone for senders' files."""

import json
from collections.abc import Sequence
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    md5,
    octet_length,
    replace,
    substring_index,
    url_decode,
)

from feedmirror.functions import file_names
from feedmirror.runs import days_before
from feedmirror.session import small_arrow_batches
from feedmirror.sources.filesystem import Folder, count_listed_files, get_listed_files

# By default a file stream ignores files that are a week older than the newest one.
UNLIMITED_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Characters that are not allowed in a Hadoop file name, plus the escape character itself.
_ESCAPES = {"%": "%25", "/": "%2F", ":": "%3A"}


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read each file matching the glob pattern as a row of `file_name`, `arrived_at`, `n_bytes` and `content`.

    Spark lists zero-byte files but never scans them. They are added from the listing, with a null
    `arrived_at`, because an empty file must fail its batch.
    """
    scan = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    files = _to_feed_files(scan)
    if scan.coalesce(
        spark.sparkContext.defaultParallelism
    ).count() == count_listed_files(scan):
        return files
    empty_files = (
        get_listed_files(scan)
        .select(_file_name_from_uri(col("uri")))
        .join(files, "file_name", "left_anti")
    )
    return files.unionByName(
        empty_files.withColumns({"n_bytes": lit(0), "content": lit(b"")}),
        allowMissingColumns=True,
    )


def read_files_for_load_date(
    spark: SparkSession,
    folder: str,
    load_date: str,
    prefixes: Sequence[str] = file_names.LOADED_PREFIXES,
) -> DataFrame:
    """Read the files dated the day before `load_date`. No other files are opened."""
    pattern = f"{{{','.join(prefixes)}}}_*_{days_before(load_date):%y%m%d}_*.xml"
    return read_files(spark, folder, pattern).filter(
        file_names.is_in_load_range(load_date, load_date, prefixes)
    )


def stream_files(
    spark: SparkSession,
    folder: str,
    pattern: str = "*.xml",
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the folder's files regardless of age. Zero-byte files appear only in `list_batch_files`.

    Senders must give a file its final name only after it is fully written.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(pathGlobFilter=pattern, maxFileAge=UNLIMITED_FILE_AGE)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return _to_feed_files(reader.load(folder))


def list_batch_files(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> DataFrame:
    """Return the `file_name` of every file, even empty ones, that a single-source stream logged for a micro-batch."""
    logs = Folder(spark, checkpoint_dir)
    offset_json = logs.read_file(f"offsets/{batch_id}").splitlines()[2]
    offset = json.loads(offset_json)["logOffset"] if offset_json != b"-" else None
    log_uris = [
        log.uri
        for name in (offset, f"{offset}.compact")
        if (log := logs.child(f"sources/0/{name}")).exists()
    ]
    log_entries = spark.read.schema("path string, batchId long").json(log_uris)
    return log_entries.filter(col("batchId") == offset).select(
        _file_name_from_uri(col("path"))
    )


def land_files(files: DataFrame, folder: str) -> None:
    """Write each row's `content` to `<folder>/<file_name>`, from the executors.

    Each file is written to a hidden temporary path and then renamed, so a failed or retried task never exposes
    a partial file.
    """
    target = Folder(files.sparkSession, folder)
    target.create()
    uri = target.uri
    escape_table = str.maketrans(_ESCAPES)

    def write_batches(batches):
        fs, root = FileSystem.from_uri(
            quote(uri.replace("s3a://", "s3://"), safe=":/@")
        )
        temp_path = f"{root}/.{uuid4().hex}"
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{name.translate(escape_table)}")
            yield batch.select(["file_name"])

    landed = files.select("file_name", "content").mapInArrow(
        write_batches, "file_name string"
    )
    with small_arrow_batches(files.sparkSession):
        landed.write.format("noop").mode("append").save()


def with_checksum(files: DataFrame) -> DataFrame:
    """Add `hash_table`, the MD5 of the file's bytes. It is computed once per file, before parsing."""
    return files.withColumn("hash_table", md5("content"))


def with_size(files: DataFrame) -> DataFrame:
    """Add `n_bytes` if it is missing. Reusing the size from the file listing avoids opening the files."""
    return (
        files
        if "n_bytes" in files.columns
        else files.withColumn("n_bytes", octet_length("content").cast("long"))
    )


def _to_feed_files(scan: DataFrame) -> DataFrame:
    files = scan.select(
        _file_name_from_path("path"), "modificationTime", "length", "content"
    )
    return files.toDF("file_name", "arrived_at", "n_bytes", "content")


def _file_name_from_uri(uri: Column) -> Column:
    return _file_name_from_path(url_decode(replace(uri, lit("+"), lit("%2B")))).alias(
        "file_name"
    )


def _file_name_from_path(path: Column | str) -> Column:
    name = substring_index(path, "/", -1)
    for character, escape in reversed(_ESCAPES.items()):
        name = replace(name, lit(escape), lit(character))
    return name
