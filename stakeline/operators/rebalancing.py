"""Equal-weight portfolios that are rebalanced whenever a position exceeds a drift threshold.

After a rebalance all positions have the same value, so a portfolio's state is just that value and
the rebalance month. Advancing the state requires only the mean and maximum growth of its positions
since that month. Both support partial aggregation, so a portfolio does not have to fit in a single
task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_prepend,
    array_size,
    avg,
    col,
    collect_list,
    count,
    element_at,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from stakeline.functions.binding import let
from stakeline.functions.dates import month_diff
from stakeline.functions.money import DEFAULT_STAKE
from stakeline.operators.closes import close_date_span, closes_on
from stakeline.operators.joins import join_lookup, join_salted
from stakeline.operators.portfolios import get_month_end_prices
from stakeline.operators.skew import spread
from stakeline.workspace import materialize

# An excess below this is floating-point noise and does not trigger a rebalance.
_TOLERANCE = 0.000001

# Returns struct(mean, greatest) of the positions' growth between two indexes of their price paths.
Growth = Callable[[Column, Column], Column]


def rebalance_on_drift(
    holdings: DataFrame,
    prices: DataFrame,
    stake: float = DEFAULT_STAKE,
    drift_limit: float = 1.25,
    positions_per_row: int = 5_000,
) -> DataFrame:
    """Invest ``stake`` in each portfolio symbol on the first date and check for drift monthly.

    Positions are rebalanced to their mean when the largest exceeds ``drift_limit`` times that mean.
    ``positions_per_row`` only selects the execution strategy and does not affect the result.
    """
    start, end = close_date_span(prices).literals()
    price_paths = (
        closes_on(prices, start, "start_price")
        .join(get_month_end_prices(prices, end), "symbol")
        .select(
            "symbol", array_prepend("month_prices", col("start_price")).alias("path")
        )
    )
    positions = materialize(
        holdings.select("portfolio_id", "symbol").dropna().distinct()
    )
    sizes = positions.groupBy("portfolio_id").count()
    large_ids = materialize(
        sizes.filter(col("count") > positions_per_row).select("portfolio_id")
    )
    months = sequence(lit(1), month_diff(start, end) + 1)

    def simulate(portfolios: DataFrame, growth_fn: Growth) -> DataFrame:
        simulated = portfolios.withColumn(
            "end", _simulate_rebalancing(months, growth_fn, stake, drift_limit)
        )
        return simulated.select(
            "portfolio_id",
            "positions",
            col("end.resets").alias("rebalances"),
            (col("end.mean") * col("positions")).alias("final_value"),
        )

    def join_paths(df: DataFrame) -> DataFrame:
        return join_salted(df, price_paths, ["symbol"], deal_by="portfolio_id")

    if large_ids.isEmpty():
        return simulate(*_build_inline_growth(join_paths(positions)))
    small_df = join_paths(
        join_lookup(positions, large_ids, ["portfolio_id"], "left_anti")
    )
    large_df = join_paths(
        join_lookup(positions, large_ids, ["portfolio_id"], "left_semi")
    )
    return simulate(*_build_inline_growth(small_df)).unionByName(
        simulate(*_build_precomputed_growth(large_df))
    )


def _build_inline_growth(positions: DataFrame) -> tuple[DataFrame, Growth]:
    """Collect each small portfolio's price paths into one row and compute growth on demand."""

    def compute_growth(base_month: Column, month: Column) -> Column:
        ratios = transform("paths", lambda path: path[month] / path[base_month])
        total = aggregate(ratios, lit(0.0), lambda acc, ratio: acc + ratio)
        return struct(
            (total / col("positions")).alias("mean"),
            array_max(ratios).alias("greatest"),
        )

    portfolios = positions.groupBy("portfolio_id").agg(
        count("*").alias("positions"), collect_list("path").alias("paths")
    )
    return spread(portfolios), compute_growth


def _build_precomputed_growth(positions: DataFrame) -> tuple[DataFrame, Growth]:
    """Precompute large portfolios' growth from every possible rebalance month, across many tasks."""
    later_prices = F.slice("path", col("since") + 2, array_size("path"))
    ratio = col("price") / col("reset_price")
    growth_stats = (
        spread(positions)
        .select(
            "portfolio_id", "path", posexplode("path").alias("since", "reset_price")
        )
        .select(
            "portfolio_id",
            "since",
            "reset_price",
            posexplode(later_prices).alias("lag", "price"),
        )
        .groupBy("portfolio_id", "since", "lag")
        .agg(
            count("*").alias("positions"),
            struct(avg(ratio).alias("mean"), F.max(ratio).alias("greatest")).alias(
                "growth"
            ),
        )
    )
    entries = collect_list(struct(struct("since", "lag"), "growth"))
    portfolios = growth_stats.groupBy("portfolio_id", "positions").agg(
        map_from_entries(entries).alias("table")
    )

    def lookup_growth(base_month: Column, month: Column) -> Column:
        key = struct(base_month.alias("since"), (month - base_month - 1).alias("lag"))
        return element_at("table", key)

    return portfolios, lookup_growth


def _simulate_rebalancing(
    months: Column, growth_fn: Growth, stake: float, drift_limit: float
) -> Column:
    """Fold over the months to get the rebalance count (``resets``) and ``mean`` position value."""

    def build_state(
        base_month: Column, base_value: Column, rebalances: Column, mean: Column
    ) -> Column:
        return struct(
            base_month.alias("since"),
            base_value.alias("level"),
            rebalances.alias("resets"),
            mean.alias("mean"),
        )

    def advance_month(state: Column, month: Column) -> Column:
        def apply_growth(growth: Column) -> Column:
            mean = state["level"] * growth["mean"]
            largest = state["level"] * growth["greatest"]
            has_drifted = largest - drift_limit * mean > _TOLERANCE
            return when(
                has_drifted, build_state(month, mean, state["resets"] + 1, mean)
            ).otherwise(
                build_state(state["since"], state["level"], state["resets"], mean)
            )

        return let(growth_fn(state["since"], month), apply_growth)

    initial_value = lit(float(stake))
    return aggregate(
        months, build_state(lit(0), initial_value, lit(0), initial_value), advance_month
    )
