"""Directory listing and small-file I/O for any Hadoop-compatible file system."""

import uuid
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import SparkSession

from stakeline.session import session_settings

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Roughly how much text a task can validate and parse in the time it takes to open a file.
_TEXT_OPEN_COST_BYTES = 128 * 2**10


def _to_hadoop_path(spark: SparkSession, path: str):
    # Looking up the class by its fully qualified name takes one JVM call instead of five.
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _to_hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by ``DataFrame.inputFiles``."""
    fs, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one per directory."""
    num_tasks = spark.sparkContext.defaultParallelism
    return session_settings(spark, {_LISTING_TASKS: num_tasks})


def pack_small_text_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Lower the file open cost during a text scan, so tasks are packed by roughly actual size.

    Spark's default open cost is 4 MiB per file, so small files produce many nearly empty tasks.
    """
    return session_settings(
        spark, {"spark.sql.files.openCostInBytes": _TEXT_OPEN_COST_BYTES}
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a small UTF-8 file, creating parent directories as needed."""
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write or overwrite a small binary file, creating parent directories as needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source`` to the new path ``target``; return False if ``source`` does not exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.exists(source_path):
        return False
    target_path = _to_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")
    return True


class StagingFolder:
    """A uniquely named staging directory owned by this run. No other directories are deleted."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.name = uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"
        self._spark = spark

    def hand_over(self, subdir: str, target: str) -> bool:
        """Move ``subdir`` to the new path ``target``; return False if it was not staged."""
        return move(self._spark, f"{self.path}/{subdir}", target)

    def discard(self) -> None:
        """Recursively delete the staging directory."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
