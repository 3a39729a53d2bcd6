"""Column expressions for sampling without replacement.

A ``seed`` is any hashable column. The same seed always produces the same sample, so results are
deterministic across task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    ceil,
    coalesce,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from stakeline.functions.binding import let

# By Bernstein's inequality, a count more than _DEVIATIONS standard deviations plus _MARGIN from
# the mean has probability below e^-45, too small for a 53-bit random number to select.
_DEVIATIONS = 10
_MARGIN = 30


def sample_hypergeometric(
    successes: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample the success count in ``draws`` draws from ``total`` items containing ``successes``.

    Uses the Gumbel-max trick: a single pass over the possible counts updates the log-probability,
    adds Gumbel noise and keeps the count with the highest score.
    """
    rate = coalesce(try_divide(successes, total), lit(0.0))
    radius = (
        _DEVIATIONS * sqrt(least(draws, total - draws) * rate * (1 - rate)) + _MARGIN
    )
    min_count = greatest(
        lit(0), draws + successes - total, floor(draws * rate - radius)
    )
    max_count = least(successes, draws, ceil(draws * rate + radius))

    def make_state(log_weight: Column, score: Column, count: Column) -> Column:
        best = struct(score.alias("luck"), count.cast("long").alias("count"))
        return struct(log_weight.alias("weight"), best.alias("best"))

    def update_state(acc: Column, count: Column) -> Column:
        ratio = try_divide(
            (successes - count + 1.0) * (draws - count + 1.0),
            count.cast("double") * (total - successes - draws + count),
        )
        log_weight = acc["weight"] + coalesce(log(ratio), lit(0.0))
        uniform = (shiftrightunsigned(xxhash64(seed, count), 12) + 0.5) / 2.0**52
        current = make_state(log_weight, log_weight - log(-log(uniform)), count)
        return current.withField("best", greatest(current["best"], acc["best"]))

    initial = make_state(lit(0.0), lit(float("-inf")), min_count)
    return aggregate(sequence(min_count, max_count), initial, update_state)["best"][
        "count"
    ]


def sample_multivariate_hypergeometric(
    sizes: Column, draws: Column, seed: Column
) -> Column:
    """Sample per-category counts for ``draws`` draws from categories of the given ``sizes``."""

    def make_state(counts: Column, items_left: Column, draws_left: Column) -> Column:
        return struct(
            counts.alias("taken"), items_left.alias("items"), draws_left.alias("wanted")
        )

    def sample_category(acc: Column, size: Column) -> Column:
        category_seed = xxhash64(seed, array_size(acc["taken"]))
        return let(
            sample_hypergeometric(size, acc["items"], acc["wanted"], category_seed),
            lambda count: make_state(
                array_append(acc["taken"], count),
                acc["items"] - size,
                acc["wanted"] - count,
            ),
        )

    initial = make_state(array().cast("array<long>"), array_sum(sizes), draws)
    return aggregate(sizes, initial, sample_category)["taken"]


def array_sum(counts: Column) -> Column:
    """Return the sum of an array of counts."""
    return aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)
