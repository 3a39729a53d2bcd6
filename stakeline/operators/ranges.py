"""Quantile-based range bucketing, for ordered operations on groups too large for one task."""

import math
from collections.abc import Iterable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from stakeline.session import parallelism

# Ranges are hash-partitioned across tasks, so several per task reduce skew from collisions.
_RANGES_PER_TASK = 4
_MIN_RANGES = 128

# The quantile sketch grows with the number of ranges; this keeps it to about a megabyte.
_MAX_RANGES = 8_192


def compute_quantile_cuts(df: DataFrame, value: Column) -> list[float]:
    """Return ascending cut points for ranges with similar row counts; frequent values repeat."""
    target_ranges = _RANGES_PER_TASK * parallelism(df.sparkSession)
    num_ranges = min(max(target_ranges, _MIN_RANGES), _MAX_RANGES)
    levels = [i / num_ranges for i in range(1, num_ranges)]
    error = min(0.001, 0.5 / num_ranges)
    return df.select(_normalize_double(value).alias("value")).approxQuantile(
        "value", levels, error
    )


def build_range_edges(cuts: Iterable[float]) -> list[float]:
    """Return the sorted distinct finite cuts, plus zero and both infinities to cover all values."""
    return [-math.inf, *sorted({0.0, *filter(math.isfinite, cuts)}), math.inf]


def with_range(
    df: DataFrame, value: Column, edges: list[float], alias: str
) -> DataFrame:
    """Add the range index i for which ``edges[i] <= value < edges[i + 1]``, or -1 for a null."""
    bucketizer = Bucketizer(
        splits=edges, inputCol="_sought", outputCol=alias, handleInvalid="keep"
    )
    bucketed = bucketizer.transform(
        df.withColumn("_sought", _normalize_double(value))
    ).drop("_sought")
    return bucketed.withColumn(alias, coalesce(col(alias).cast("int"), lit(-1)))


def _normalize_double(value: Column) -> Column:
    # Adding zero normalizes -0.0 to 0.0; the binary search would otherwise order it below 0.0.
    return value.cast("double") + 0.0
