"""Storage for intermediate results in a directory shared by all executors."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stakeline.sources import files

# Materializes a DataFrame and returns one that reads the stored result.
Store = Callable[[DataFrame], DataFrame]

# Writers and readers buffer a whole row group in memory, regardless of row size.
_ROW_GROUP_BYTES = 16 * 2**20

_ARCHIVE = "stakeline-tasks.zip"


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one, and then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="stakeline-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory, so the result survives executor loss."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def store(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet, so later reads benefit from column pruning.

    Partitioning may not be preserved.
    """
    return _write_and_read(frame, new_scratch_path(frame.sparkSession, "table"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a ``store`` function whose tables are deleted when the context exits."""
    staging = files.StagingFolder(spark, get_shared_root(spark))
    try:
        yield lambda frame: _write_and_read(frame, f"{staging.path}/{uuid.uuid4().hex}")
    finally:
        staging.discard()


def _write_and_read(frame: DataFrame, path: str) -> DataFrame:
    frame.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to Python workers, unless it was already shipped as an archive."""
    package = Path(__file__).parent
    if not package.is_dir() or any(
        uri.endswith(_ARCHIVE) for uri in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    path = f"{new_scratch_path(spark, 'library')}/{_ARCHIVE}"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
