"""Shared source, checkpoint and micro-batch handling for streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stakeline.session import session_settings
from stakeline.sources.tables import empty_table, overwrite_table

# Late rows must not be dropped, so state is never evicted and must be able to spill to disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one directory.

    Spark replays the uncommitted micro-batch after a failure, so ``handle_batch`` must be
    idempotent.
    """

    input_schema: ClassVar[StructType]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally."""
        return stream

    @abstractmethod
    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of ``transform``'s output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has published so far."""

    def read_inbox(
        self, input_dir: str, max_batch_bytes: int = 64 * 2**30
    ) -> DataFrame:
        """Stream Parquet files recursively from ``input_dir`` in size-limited micro-batches."""
        reader = self.spark.readStream.schema(self.input_schema).option(
            "recursiveFileLookup", True
        )
        return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(input_dir)

    def start(
        self,
        stream: DataFrame,
        num_partitions: int | None = None,
        **trigger: str | bool,
    ) -> StreamingQuery:
        """Start the query, or resume it from the checkpoint; ``trigger`` is passed to Spark.

        ``num_partitions`` sets the number of state partitions and cannot change after the first
        run. It defaults to the session's number of shuffle partitions.
        """
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.handle_batch)
        )
        num_partitions = num_partitions or self.spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        settings = {
            **_ROCKSDB_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": num_partitions,
        }
        with session_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, input_dir: str, num_partitions: int | None = None) -> None:
        """Process all unprocessed files in ``input_dir``, then stop."""
        self.start(
            self.read_inbox(input_dir), num_partitions, availableNow=True
        ).awaitTermination()


@dataclass(frozen=True)
class DoubleBufferedTable:
    """A table that each micro-batch derives from the previous micro-batch's version.

    Writes alternate between two directories, so a replayed batch's input is still intact.
    """

    spark: SparkSession
    folder: str
    schema: StructType

    def before(self, batch_id: int) -> DataFrame:
        """Read the version written by the previous batch, or an empty table for batch 0."""
        if batch_id == 0:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._slot(batch_id - 1))

    def save(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as the version for ``batch_id`` and read it back."""
        return overwrite_table(df.select(self.schema.names), self._slot(batch_id))

    def _slot(self, batch_id: int) -> str:
        return f"{self.folder}/{'odd' if batch_id % 2 else 'even'}"
