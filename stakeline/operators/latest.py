"""Last-writer-wins deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on the remaining columns.

    Uses an aggregate instead of a window so that hot keys are reduced before the shuffle.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_columns)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(df.columns)
