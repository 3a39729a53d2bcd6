"""Exact membership tests as column expressions, using a Bloom filter cascade (Larisch et al., 2017).

The first level stores the listed keys. Each subsequent level stores the keys misclassified by the
previous levels, alternating between unlisted and listed keys. Once none are misclassified, the
cascade is exact for the key universe it was built on and uses a few bytes per listed key.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_get,
    col,
    explode,
    expr,
    forall,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    transform,
    xxhash64,
)

from stakeline.workspace import materialize

# Each level costs two small Spark jobs, so use a low false positive rate to need fewer levels.
_FALSE_POSITIVE_RATE = 1 / 16


@dataclass(frozen=True)
class BloomLevel:
    """A Bloom filter whose bits are packed into 64-bit ``words``."""

    seed: int
    probes: int
    bits: int
    words: Sequence[int]

    def holds(self, key: Column) -> Column:
        """Test whether the filter may contain ``key``, with no false negatives."""
        # A string literal reaches the JVM in a single call and is constant-folded into an array.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<long>")
        return forall(
            _bit_positions(key, self.seed, self.probes, self.bits),
            lambda position: bit_get(words[shiftright(position, 6)], position % 64)
            == 1,
        )


def is_listed(cascade: Sequence[BloomLevel], key: Column) -> Column:
    """Test whether ``key`` is listed. Exact only for keys in the cascade's universe."""
    is_member = lit(False)
    for level in reversed(cascade):
        is_member = level.holds(key) & ~is_member
    return is_member


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomLevel]:
    """Build a cascade that distinguishes the ``listed`` keys from all others in ``universe``.

    Both DataFrames have a single non-null ``key`` column; duplicates are allowed. The first level
    is sized to produce about as many false positives as there are listed keys. Only keys that pass
    it are shuffled, and the cascade grows logarithmically with the size of the universe.
    """
    key = col("key")
    count = listed.count()
    if not count:
        return []
    cardinality = max(universe.agg(approx_count_distinct(key)).first()[0], 1)
    cascade = [
        _build_level(
            listed, count, min(count / cardinality, _FALSE_POSITIVE_RATE), seed=0
        )
    ]

    positives = universe.filter(cascade[0].holds(key)).withColumn("listed", lit(False))
    labeled = positives.unionByName(listed.withColumn("listed", lit(True)))
    candidates = materialize(labeled.groupBy(key).agg(F.max("listed").alias("listed")))
    while True:
        misclassified = candidates.filter(is_listed(cascade, key) != col("listed"))
        count = misclassified.count()
        if not count:
            return cascade
        cascade.append(
            _build_level(misclassified, count, _FALSE_POSITIVE_RATE, seed=len(cascade))
        )


def _build_level(
    keys: DataFrame, count: int, false_positive_rate: float, seed: int
) -> BloomLevel:
    probes = math.ceil(-math.log2(false_positive_rate))
    bits = math.ceil(count * probes / math.log(2))
    positions = keys.select(
        explode(_bit_positions(col("key"), seed, probes, bits)).alias("at")
    )
    packed = positions.groupBy(shiftright("at", 6)).agg(
        expr("bit_or(shiftleft(1L, at % 64))")
    )
    words = [0] * math.ceil(bits / 64)
    for index, word in packed.collect():
        words[index] = word
    return BloomLevel(seed, probes, bits, words)


def _bit_positions(key: Column, seed: int, probes: int, bits: int) -> Column:
    return transform(
        sequence(lit(1), lit(probes)),
        lambda probe: pmod(xxhash64(lit(seed), probe, key), bits).cast("int"),
    )
