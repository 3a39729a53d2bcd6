"""Exact ranking that never shuffles a whole group, or all of its ties, into one task.

Each group is split into value ranges that are sorted in parallel. A row's rank or running total is
its result within its own range, plus an offset for all higher ranges.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lag,
    last,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from stakeline.operators.joins import join_lookup
from stakeline.operators.ranges import (
    compute_quantile_cuts,
    build_range_edges,
    with_range,
)
from stakeline.session import parallelism
from stakeline.workspace import materialize

# A bucket is a subset of a group that one task can sort. The range index is first for sort speed.
_BUCKET_KEY = ("_range", "_shard", "_group")


def rank_descending(
    df: DataFrame, value_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank`` by descending ``value_col`` in each group, and the group's size as ``peers``.

    Ties share a rank and leave a gap; nulls come last and tie.
    """
    rank = col("_ranges_above") + F.rank().over(_bucket_window_desc(value_col))
    bucketed = _with_bucket_offsets(df, value_col, partition_by, weight=lit(1))
    return bucketed.select(
        *df.columns, rank.alias("rank"), col("_group_total").alias("peers")
    )


def with_descending_totals(
    df: DataFrame, value_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``total_above``, the sum of greater values in the group, and the group's ``total``."""
    window = _bucket_window_desc(value_col)
    preceding_sum = F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Tied rows all use the running total that precedes the first of them.
    is_new_value = ~col(value_col).eqNullSafe(lag(value_col).over(window))
    sum_before_ties = last(when(is_new_value, preceding_sum), ignorenulls=True).over(
        window
    )
    total_above = col("_ranges_above") + coalesce(sum_before_ties, lit(0))
    return _with_bucket_offsets(
        df, value_col, partition_by, weight=col(value_col)
    ).select(
        *df.columns,
        total_above.alias("total_above"),
        col("_group_total").alias("total"),
    )


def filter_top_ranked(
    df: DataFrame, value_col: str, partition_by: Sequence[str], max_rank: int
) -> DataFrame:
    """Return rows whose ``rank`` by descending ``value_col`` per group is at most ``max_rank``.

    A row can be in the global top N only if it is in its own partition's top N. The top values
    among these candidates are then joined back to them, which finds all tied rows in place.
    """

    def build_window(*extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*partition_by, *extra_keys).orderBy(desc(value_col))

    def filter_by_rank(rows: DataFrame, rank: Column) -> DataFrame:
        # Spark also applies this window group limit before the shuffle.
        return rows.withColumn("_place", rank).filter(col("_place") <= max_rank)

    with_partition_id = df.withColumn("_origin", spark_partition_id())
    candidates = materialize(
        filter_by_rank(
            with_partition_id, F.rank().over(build_window("_origin"))
        ).select(df.columns)
    )
    # A struct key makes the join null-safe: its null fields match, unlike plain join keys.
    join_key = struct(*partition_by, value_col).alias("_entry")
    top_values = filter_by_rank(candidates, row_number().over(build_window())).groupBy(
        join_key
    )
    ranks = materialize(top_values.agg(F.min("_place").alias("rank")))
    return join_lookup(candidates.select("*", join_key), ranks, ["_entry"]).drop(
        "_entry"
    )


def _bucket_window_desc(value_col: str) -> WindowSpec:
    return Window.partitionBy(*_BUCKET_KEY).orderBy(desc(value_col))


def _with_bucket_offsets(
    df: DataFrame, value_col: str, partition_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add each row's bucket key, and the total ``weight`` of higher ranges and of its group."""
    bucketed = _with_bucket(materialize(df), value_col, partition_by)
    # These windows process one row per bucket, which is only a few rows per cluster task.
    group_window = Window.partitionBy("_group")
    offset_window = group_window.orderBy(desc("_range")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    weights = bucketed.groupBy(*_BUCKET_KEY).agg(F.sum(weight).alias("_weight"))
    offsets = weights.select(
        *_BUCKET_KEY,
        coalesce(F.sum("_weight").over(offset_window), lit(0)).alias("_ranges_above"),
        F.sum("_weight").over(group_window).alias("_group_total"),
    )
    # An inner join would let Spark broadcast the rows to the one task that holds the offsets.
    return bucketed.join(offsets, list(_BUCKET_KEY), "left")


def _with_bucket(
    df: DataFrame, value_col: str, partition_by: Sequence[str]
) -> DataFrame:
    """Add the bucket key columns.

    Null and each frequent value get a dedicated range. All rows in such a range tie, so it can be
    sharded arbitrarily; shards are based on the stable partition IDs of the materialized DataFrame.
    """
    cuts = Counter(compute_quantile_cuts(df, col(value_col)))
    frequent = {
        cut: count for cut, count in cuts.items() if count > 1 and math.isfinite(cut)
    }
    edges = build_range_edges(
        [*cuts, *[math.nextafter(cut, math.inf) for cut in frequent]]
    )
    shard_counts = [
        parallelism(df.sparkSession),
        *[frequent.get(edge, 1) for edge in edges],
    ]
    shard = spark_partition_id() % expr(
        f"array({', '.join(map(str, shard_counts))})[_range + 1]"
    )
    bucketed = with_range(df, col(value_col), edges, "_range")
    return bucketed.withColumns({"_shard": shard, "_group": struct(*partition_by)})
