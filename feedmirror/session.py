"""Spark session setup, scratch storage, and execution helpers for jobs with multiple outputs."""

import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from feedmirror.sources.filesystem import OwnedFolder

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_SIZE_UNITS = ("", "k", "m", "g", "t", "p")
_ADAPTIVE_CACHE = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
_SCOPE_FOLDER = "feedmirror.scratch.scope"
_SETTINGS_LOCK = threading.RLock()
_OVERRIDE_REF_COUNTS: Counter[tuple] = Counter()
_PREVIOUS_VALUES: dict[tuple, str | None] = {}
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Their results do not depend on this tuning."""
    builder = SparkSession.builder.appName("feedmirror").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder under `spark.checkpoint.dir` that every executor can reach.

    Scratch data can hold personal data, so the folder goes away when the application ends.
    """
    folder = _create_shared_folder(spark, prefix)
    folder.remove_at_exit()
    return folder.uri


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing `rows` to shared scratch storage and reading them back.

    The result survives executor loss, and Spark has accurate size statistics when planning joins with it.
    """
    spark = rows.sparkSession
    path = f"{spark.sparkContext.getLocalProperty(_SCOPE_FOLDER) or create_scratch_folder(spark, 'step')}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables materialized inside the block by this thread and its `run_in_parallel` jobs."""
    sc = spark.sparkContext
    folder = _create_shared_folder(spark, "steps")
    outer_scope = sc.getLocalProperty(_SCOPE_FOLDER)
    sc.setLocalProperty(_SCOPE_FOLDER, folder.uri)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_FOLDER, outer_scope)
        folder.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each action in the block finishes, instead of waiting for garbage collection."""
    return _override_setting(spark, _SHUFFLE_CLEANUP, "true")


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few megabytes inside the block, for rows that contain entire files."""
    return _override_setting(spark, _ARROW_BATCH_BYTES, "2m")


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let each task write to a few partitions concurrently, to avoid sorting all its rows by partition first."""
    return _override_setting(spark, _MAX_CONCURRENT_WRITERS, "8")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for all actions inside the block. Lineage is preserved, so lost partitions are recomputed."""
    # Let AQE coalesce the cached plan. Otherwise every shuffle partition, however small, becomes an output file.
    with _override_setting(rows.sparkSession, _ADAPTIVE_CACHE, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently, wait for all of them, and raise the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def select_constants(spark: SparkSession, *columns: Column) -> DataFrame:
    """Build a DataFrame from constant expressions, like a SELECT without a FROM."""
    return spark.range(0, 1, numPartitions=1).select(*columns)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit)


def _create_shared_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="feedmirror-")
        sc.setCheckpointDir(checkpoint_dir)
    return OwnedFolder(spark, f"{checkpoint_dir}/{prefix}-{uuid.uuid4().hex}")


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. Blocks may overlap across threads; the last to exit restores the original."""
    key = spark._jsparkSession, name
    with _SETTINGS_LOCK:
        if not _OVERRIDE_REF_COUNTS[key]:
            _PREVIOUS_VALUES[key] = spark.conf.get(name, None)
            spark.conf.set(name, value)
        _OVERRIDE_REF_COUNTS[key] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            _OVERRIDE_REF_COUNTS[key] -= 1
            if not _OVERRIDE_REF_COUNTS[key]:
                del _OVERRIDE_REF_COUNTS[key]
                if (previous := _PREVIOUS_VALUES.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, previous)
