"""Hash-based random ordering and sampling for datasets too large for a single task."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, row_number

from stakeline.workspace import materialize


def assign_random_row_numbers(
    df: DataFrame, group_key: str, hash_column: str, num_buckets: int, alias: str
) -> DataFrame:
    """Assign consecutive zero-based row numbers per ``group_key``, randomised by ``hash_column``.

    Each group is hashed into ``num_buckets`` buckets, which are sorted in parallel in one shuffle.
    A prior pass over just those two columns counts each bucket, so ``df`` must be deterministic.
    """
    bucketed = df.withColumn("pile", pmod(hash_column, num_buckets))
    offset = F.sum("count").over(Window.partitionBy(group_key).orderBy("pile")) - col(
        "count"
    )
    offsets = (
        bucketed.groupBy(group_key, "pile")
        .count()
        .select(group_key, "pile", offset.alias("earlier"))
    )
    local_index = (
        row_number().over(Window.partitionBy(group_key, "pile").orderBy(hash_column))
        - 1
    )
    return (
        bucketed.withColumn(alias, local_index)
        .join(materialize(offsets), [group_key, "pile"])
        .withColumn(alias, col("earlier") + col(alias))
        .drop("pile", "earlier")
    )


def sample_by_hash(
    df: DataFrame, hash_expr: Column, size: int, *tiebreakers: str
) -> DataFrame:
    """Sample the first ``size`` rows, ordered by the 64-bit ``hash_expr`` and then ``tiebreakers``.

    A limit alone would send ``size`` rows from every partition to one task. Hashes are uniform, so
    rows are prefiltered by a threshold derived from the row count, with a margin of ten standard
    deviations. This can only shrink the sample if many rows share a hash.
    """
    num_candidates = size + 10 * math.isqrt(size) + 50
    max_hash = min(num_candidates * 2**64 // max(df.count(), 1), 2**64 - 1) - 2**63
    return df.filter(hash_expr <= max_hash).orderBy(hash_expr, *tiebreakers).limit(size)
