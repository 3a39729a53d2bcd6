"""Hot key detection for skewed data, and repartitioning for compute-heavy stages."""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    create_map,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from stakeline.session import parallelism

# Shard a key once it exceeds half the average rows per task, since other keys share that task.
_SHARES_PER_TASK = 2

# Any key beyond this limit has under 0.1% of the rows and is left to adaptive query execution.
_MAX_HOT_KEYS = 1_000


def estimate_hot_key_shards(df: DataFrame, key_cols: Sequence[str]) -> Column | None:
    """Return a column with the number of shards each key needs, or None if there are no hot keys.

    The column can be used on any DataFrame that has the key columns. It is estimated from a
    frequent-items sketch, so it may control partitioning but must never affect results.
    """
    key_hash = xxhash64(
        *[col(name).cast(df.schema[name].dataType) for name in key_cols]
    )
    total_shards = _SHARES_PER_TASK * parallelism(df.sparkSession)
    shards_by_hash = {
        hash_value: math.ceil(total_shards * fraction)
        for hash_value, fraction in _find_frequent_values(
            df, key_hash, min(total_shards, _MAX_HOT_KEYS)
        ).items()
        if total_shards * fraction > 1
    }
    if not shards_by_hash:
        return None
    shard_map = create_map(
        [lit(number) for entry in shards_by_hash.items() for number in entry]
    )
    return when(key_hash.isin(list(shards_by_hash)), shard_map[key_hash]).otherwise(1)


def _find_frequent_values(df: DataFrame, value: Column, top_k: int) -> dict[int, float]:
    """Map the ``top_k`` most frequent values to their estimated fraction of the rows."""
    # A large scan produces too many sketches for a single task to merge.
    num_merge_groups = math.isqrt(parallelism(df.sparkSession))
    bucketed = df.select(
        value.alias("value"), (spark_partition_id() % num_merge_groups).alias("merger")
    )
    sketches = bucketed.groupBy("merger").agg(
        F.count("*"), call_function("approx_top_k", col("value"), lit(top_k))
    )
    total_rows, counts = 0, Counter()
    for _, row_count, frequent_items in sketches.collect():
        total_rows += row_count
        counts.update({item: count for item, count in frequent_items})
    return {item: count / total_rows for item, count in counts.most_common(top_k)}


def spread(df: DataFrame) -> DataFrame:
    """Repartition round-robin to full parallelism before compute-heavy work on a small input.

    Adaptive query execution sizes a stage by its input bytes and would use too few tasks.
    """
    return df.repartition(parallelism(df.sparkSession))
