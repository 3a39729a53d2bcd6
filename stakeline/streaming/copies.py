"""Deduplication of redelivered rows in a stream."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate ``stream`` by ``id_column``, regardless of how late duplicates arrive.

    Streaming deduplication shuffles every duplicate to the task that holds the state for its ID,
    so rows are first deduplicated map-side to limit skew from frequently redelivered rows.
    """
    return deduplicate_within_arrow_batches(stream, id_column).dropDuplicates(
        [id_column]
    )


def deduplicate_within_arrow_batches(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate each Arrow batch by ``id_column``, without a shuffle or state."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[id_column]
            yield batch.take(pc.index_in(ids.unique(), value_set=ids))

    return df.mapInArrow(deduplicate_batches, df.schema)
