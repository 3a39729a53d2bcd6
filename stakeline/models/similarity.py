"""Find symbol pairs with highly correlated daily returns using locality-sensitive hashing (LSH).

The correlation of two series is the cosine similarity of their centred vectors, and a random
hyperplane separates two vectors with probability proportional to their angle (Charikar, 2002).
To avoid a cross join, correlation is computed only for candidate pairs that hash to the same
bucket in at least one band.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    log,
    md5,
    pandas_udf,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    unhex,
    xxhash64,
    zip_with,
)

from stakeline.operators.calendar import distinct_dates
from stakeline.operators.closes import daily_moves, select_valid_quotes
from stakeline.operators.joins import join_lookup, join_salted
from stakeline.operators.skew import spread
from stakeline.session import parallelism
from stakeline.workspace import materialize

# Stocks move with the market, so bands must separate series even at this baseline correlation.
_BACKGROUND_CORRELATION = 0.5

# Extra hyperplanes form a bit sketch that prunes candidates before their vectors are joined.
_SKETCH_WORDS = 4
_SKETCH_BITS = 64 * _SKETCH_WORDS


def _bit_mismatch_probability(correlation: float) -> float:
    return math.acos(correlation) / math.pi


@dataclass(frozen=True)
class Banding:
    """LSH parameters: band count, bits per band and maximum Hamming distance between sketches."""

    bands: int
    bits: int
    max_sketch_distance: int

    @classmethod
    def choose(
        cls, num_series: int, min_correlation: float, miss_rate: float
    ) -> "Banding":
        """Size the bands so that each series has about one false-positive collision per band."""
        background_match_prob = 1 - _bit_mismatch_probability(_BACKGROUND_CORRELATION)
        bits = min(
            62,
            max(
                8,
                math.ceil(math.log(num_series + 1) / -math.log(background_match_prob)),
            ),
        )
        mismatch_prob = _bit_mismatch_probability(min_correlation)
        band_miss_prob = 1 - (1 - mismatch_prob) ** bits
        bands = (
            math.ceil(math.log(miss_rate) / math.log(band_miss_prob))
            if band_miss_prob
            else 1
        )
        stddev = math.sqrt(_SKETCH_BITS * mismatch_prob * (1 - mismatch_prob))
        return cls(bands, bits, math.ceil(_SKETCH_BITS * mismatch_prob + 4 * stddev))


def find_correlated_pairs(
    prices: DataFrame,
    min_correlation: float = 0.95,
    min_returns: int = 200,
    miss_rate: float = 0.002,
    block_size: int = 1_000,
    seed: int = 1,
) -> DataFrame:
    """Return symbol pairs whose daily log returns correlate at or above ``min_correlation``.

    Missing returns are treated as 0. Reported correlations are exact. ``miss_rate`` is the
    false-negative probability at the threshold; more correlated pairs are missed less often.
    Identical series are deduplicated before the search.
    """
    num_days = len(distinct_dates(select_valid_quotes(prices))) - 1
    series = materialize(_build_return_series(prices, num_days, min_returns))
    banding = Banding.choose(series.count(), min_correlation, miss_rate)
    signature = _make_signature_function(num_days, banding, seed)(
        "returns.date_no", "returns.growth"
    )
    signatures = materialize(
        spread(series.dropDuplicates(["shape"]))
        .select("shape", signature.alias("signature"))
        .select("shape", "signature.*")
    )
    scored_pairs = _correlate(
        materialize(_candidates(signatures, banding, block_size)), signatures
    )
    self_pairs = signatures.select(
        col("shape").alias("a"), col("shape").alias("b"), lit(1.0).alias("correlation")
    )
    matches = scored_pairs.where(col("correlation") >= min_correlation).unionByName(
        self_pairs
    )
    return _expand_to_symbol_pairs(materialize(matches), series)


def _build_return_series(
    prices: DataFrame, num_days: int, min_returns: int
) -> DataFrame:
    """Collect each symbol's ``returns`` and hash them into ``shape``, dropping constant series."""
    log_return = log("ratio").alias("growth")
    all_returns_equal = F.min(log_return) == F.max(log_return)
    is_constant = all_returns_equal & (
        (F.max(log_return) == 0) | (count("*") == num_days)
    )
    return (
        daily_moves(prices)
        .groupBy("symbol")
        .agg(
            sort_array(collect_list(struct("date_no", log_return))).alias("returns"),
            is_constant.alias("is_constant"),
        )
        .where((array_size("returns") >= min_returns) & ~col("is_constant"))
        .select("symbol", "returns", unhex(md5(to_json("returns"))).alias("shape"))
    )


def _make_signature_function(num_days: int, banding: Banding, seed: int):
    """Build a pandas UDF that maps sparse returns to a unit vector, band keys and a sketch.

    The closure captures only plain values, so executors do not need this package installed.
    """
    bands, bits = banding.bands, banding.bits

    @pandas_udf("unit array<double>, keys array<long>, sketch array<long>")
    def compute_signatures(date_nos: pd.Series, log_returns: pd.Series) -> pd.DataFrame:
        vectors = np.zeros((len(date_nos), num_days))
        for vector, date_no, log_return in zip(
            vectors, date_nos, log_returns, strict=True
        ):
            vector[date_no - 1] = log_return
        vectors -= vectors.mean(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        planes = np.random.default_rng(seed).standard_normal(
            (num_days, _SKETCH_BITS + bands * bits)
        )
        sign_bits = vectors @ planes > 0
        sketches = np.packbits(sign_bits[:, :_SKETCH_BITS], axis=1).view(np.int64)
        keys = sign_bits[:, _SKETCH_BITS:].reshape(-1, bands, bits) @ (
            1 << np.arange(bits)
        )
        return pd.DataFrame(
            {"unit": list(vectors), "keys": list(keys), "sketch": list(sketches)}
        )

    return compute_signatures


def _candidates(signatures: DataFrame, banding: Banding, block_size: int) -> DataFrame:
    """Return pairs of series hashes (``a``, ``b``) that share a bucket and have similar sketches.

    To limit skew, oversized buckets are split into blocks, with one join key per pair of blocks.
    """
    entries = signatures.select(
        "shape", "sketch", posexplode("keys").alias("band", "key")
    ).select("shape", "sketch", xxhash64("band", "key").alias("bucket"))
    block_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    hot_buckets = materialize(block_counts.where(col("blocks") > 1))
    with_block_counts = join_lookup(entries, hot_buckets, ["bucket"], "left").fillna(
        {"blocks": 1}
    )
    join_keys = ["bucket", "block_a", "block_b"]

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return with_block_counts.select(
            "bucket",
            col("shape").alias(side),
            col("sketch").alias(f"sketch_{side}"),
            pmod(xxhash64("shape"), col("blocks")).alias(f"block_{side}"),
            explode(sequence(lit(0), col("blocks") - 1)).alias(f"block_{other_side}"),
        ).repartition(parallelism(signatures.sparkSession), *join_keys)

    hamming_distance = sum(
        bit_count(col("sketch_a")[word].bitwiseXOR(col("sketch_b")[word]))
        for word in range(_SKETCH_WORDS)
    )
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), join_keys)
        .where(
            (col("a") < col("b")) & (hamming_distance <= banding.max_sketch_distance)
        )
        .select("a", "b")
        .distinct()
    )


def _correlate(candidates: DataFrame, signatures: DataFrame) -> DataFrame:
    def select_vectors(side: str) -> DataFrame:
        return signatures.select(
            col("shape").alias(side), col("unit").alias(f"unit_{side}")
        )

    products = zip_with("unit_a", "unit_b", lambda left, right: left * right)
    cosine = aggregate(products, lit(0.0), lambda total, product: total + product)
    # Salt the joins: a series with many neighbours is a hot key, and each pair carries its vector.
    with_a = join_salted(candidates, select_vectors("a"), ["a"], deal_by="b")
    with_both = join_salted(
        with_a, select_vectors("b"), ["b"], deal_by="a", keys_from=candidates
    )
    return with_both.select("a", "b", least(cosine, lit(1.0)).alias("correlation"))


def _expand_to_symbol_pairs(matches: DataFrame, series: DataFrame) -> DataFrame:
    """Expand matching series hashes into unique symbol pairs."""

    def select_symbols(side: str) -> DataFrame:
        return series.select(
            col("shape").alias(side), col("symbol").alias(f"symbol_{side}")
        )

    # Repartition before the second join, which fans out when many symbols share a series.
    with_symbol_a = spread(
        join_salted(select_symbols("a"), matches, ["a"], deal_by="symbol_a")
    )
    is_canonical_pair = (col("a") != col("b")) | (col("symbol_a") < col("symbol_b"))
    return (
        join_salted(with_symbol_a, select_symbols("b"), ["b"], deal_by="symbol_a")
        .where(is_canonical_pair)
        .select(
            least("symbol_a", "symbol_b").alias("symbol_a"),
            greatest("symbol_a", "symbol_b").alias("symbol_b"),
            "correlation",
        )
    )
