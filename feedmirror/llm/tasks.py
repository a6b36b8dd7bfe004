"""Shared utilities for the operators' Python tasks: code distribution, input batching and shared file access."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from feedmirror.llm.arrays import bounded_slices
from feedmirror.session import create_scratch_folder
from feedmirror.sources.filesystem import Folder

_PACKAGE = Path(__file__).parents[1]
_SMALL_INPUT_BYTES_PER_CORE = 4 << 20
_SHIPPED_APP_IDS: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the Python workers once per application, unless it was imported from an archive."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED_APP_IDS or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in _PACKAGE.rglob("*.py"):
            archive.writestr(
                str(module_path.relative_to(_PACKAGE.parent)), module_path.read_bytes()
            )
    folder = Folder(spark, create_scratch_folder(spark, "library"))
    zip_name = f"{_PACKAGE.name}-tasks.zip"
    folder.write_file(zip_name, zip_buffer.getvalue())
    sc.addPyFile(folder.child(zip_name).uri)
    _SHIPPED_APP_IDS.add(sc.applicationId)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for its scan to use all cores. Larger inputs are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    leaf_plans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    estimated_bytes = sum(
        int(str(leaf_plans.apply(i).stats().sizeInBytes()))
        for i in range(leaf_plans.size())
    )
    return (
        df.repartition(n_cores)
        if estimated_bytes < n_cores * _SMALL_INPUT_BYTES_PER_CORE
        else df
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks of at most `block_bytes` of `text` plus one document."""
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            yield batch[row_slice]
        # Workers are reused across tasks, and Arrow's pool would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()


def map_text_blocks(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Apply `transform` to size-bounded blocks of rows. The `text` column must be non-null."""
    ship_library(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(transform, iter_text_blocks(batches, block_bytes)), schema
    )


@dataclass(frozen=True)
class SharedFiles:
    """Task-side access to a folder in shared storage, given as a mounted path or any URI that pyarrow supports."""

    uri: str

    @property
    def is_mounted(self) -> bool:
        return self.uri.startswith(("file:", "/"))

    def publish(self, name: str, *arrays: np.ndarray) -> None:
        """Write a file atomically, so that a retried or speculative task never exposes a partial file."""
        filesystem, folder = self.locate()
        temp_path = f"{folder}/_{name}-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            for array in arrays:
                stream.write(array.ravel())
        filesystem.move(temp_path, f"{folder}/{name}")

    def map(self, name: str) -> pa.Buffer:
        """Return a file's contents, memory-mapped if the folder is mounted and read into memory otherwise."""
        filesystem, folder = self.locate()
        open_file = pa.memory_map if self.is_mounted else filesystem.open_input_file
        with open_file(f"{folder}/{name}") as stream:
            return stream.read_buffer()

    def locate(self) -> tuple[fs.FileSystem, str]:
        if self.is_mounted:
            return fs.LocalFileSystem(), "/" + self.uri.removeprefix("file:").lstrip(
                "/"
            )
        return fs.FileSystem.from_uri(self.uri)
