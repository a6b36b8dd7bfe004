"""Folder operations on any file system Spark is configured for: HDFS, an object store or local disk."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._location = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def child(self, name: str) -> Folder:
        return Folder(self._spark, f"{self._location}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the total size of the folder's files in bytes, or 0 if the folder does not exist."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def create(self) -> None:
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self.uri}")

    def write_file(self, name: str, content: bytes) -> None:
        """Write a small file to the folder. The file must not already exist."""
        with closing(self._files.create(self.child(name)._path, False)) as stream:
            stream.write(content)

    def read_file(self, name: str) -> bytes:
        with closing(self._files.open(self.child(name)._path)) as stream:
            return bytes(stream.readAllBytes())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )


class OwnedFolder(Folder):
    """A new folder created by this instance. Only folders created this way can be deleted.

    Creation is atomic, so an empty folder can also serve as a marker.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.uri)
        self.create()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def count_listed_files(scan: DataFrame) -> int:
    """Return `len(scan.inputFiles())` without fetching each path from the JVM."""
    return len(scan._jdf.inputFiles())


def get_listed_files(scan: DataFrame) -> DataFrame:
    """Return the `uri` of each input file of a scan. The DataFrame is built in the JVM from Spark's file listing."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    jvm_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(jvm_dataset.toDF(), spark).toDF("uri")
