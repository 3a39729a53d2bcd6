"""Per-symbol time series metrics: best holding period, maximum drawdown, trend and risk."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    exp,
    lag,
    least,
    lit,
    log,
    min_by,
    row_number,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from stakeline.functions.dates import DAYS_PER_YEAR
from stakeline.functions.money import percent_change
from stakeline.operators.calendar import join_per_date
from stakeline.operators.closes import daily_closes, daily_moves, symbol_window

# Averages within this tolerance count as equal, so floating-point noise cannot cause a crossover.
_LEVEL_TOLERANCE = 0.000001


def _trailing_window(num_rows: int) -> WindowSpec:
    return symbol_window().rowsBetween(1 - num_rows, Window.currentRow)


def find_best_holding_periods(prices: DataFrame) -> DataFrame:
    """Find each symbol's buy and later sell with the highest return; ties go to the earliest."""
    preceding_window = symbol_window().rowsBetween(Window.unboundedPreceding, -1)
    lowest_prior_close = F.min(struct("price", "price_date")).over(preceding_window)
    candidates = (
        daily_closes(prices)
        .withColumn("buy", lowest_prior_close)
        .filter(col("buy").isNotNull())
    )
    trade = struct(
        col("buy.price_date").alias("buy_date"),
        col("buy.price").alias("buy_price"),
        col("price_date").alias("sell_date"),
        col("price").alias("sell_price"),
    )
    sort_key = struct(-(col("price") / col("buy.price")), "price_date")
    return (
        candidates.groupBy("symbol")
        .agg(min_by(trade, sort_key).alias("trade"))
        .select("symbol", "trade.*")
        .withColumn("change_percentage", percent_change("buy_price", "sell_price"))
    )


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery dates."""
    peak_sort_key = struct(
        "price", (-unix_date("price_date")).alias("age"), "price_date"
    )
    closes = daily_closes(prices).withColumn(
        "peak", F.max(peak_sort_key).over(symbol_window())
    )
    price, peak = col("price"), col("peak.price")
    drawdown = struct((price / peak).alias("ratio"), "price_date", "price", "peak")
    max_drawdown = F.min(when(price < peak, drawdown)).over(
        Window.partitionBy("symbol")
    )
    trough = col("trough")
    has_recovered = (col("price_date") > trough["price_date"]) & (
        price >= trough["peak"]["price"]
    )
    drawdowns = (
        closes.withColumn("trough", max_drawdown)
        .groupBy("symbol", "trough")
        .agg(F.min(when(has_recovered, col("price_date"))).alias("recovery_date"))
    )
    drawdown_pct = -percent_change(trough["peak"]["price"], trough["price"])
    return drawdowns.select(
        "symbol",
        trough["peak"]["price_date"].alias("peak_date"),
        trough["price_date"].alias("trough_date"),
        "recovery_date",
        coalesce(drawdown_pct, lit(0.0)).alias("drawdown_percentage"),
    )


def find_moving_average_crossovers(
    prices: DataFrame, short: int = 20, long: int = 50
) -> DataFrame:
    """Find the closes at which the ``short`` moving average crosses the ``long`` one.

    Spark recomputes a sliding window sum for every row, so both averages are built from sums over
    one shorter window. Unlike cumulative sums, this loses no precision.
    """
    window = symbol_window()
    block_size = math.gcd(short, long)

    def moving_average(num_closes: int) -> Column:
        lagged_sums = [
            lag("block", offset).over(window)
            for offset in range(block_size, num_closes, block_size)
        ]
        return sum(lagged_sums, col("block")) / num_closes

    block_sums = daily_closes(prices).withColumn(
        "block", F.sum("price").over(_trailing_window(block_size))
    )
    averages = block_sums.select(
        "symbol",
        "price_date",
        moving_average(short).alias("short_average"),
        moving_average(long).alias("long_average"),
        row_number().over(window).alias("close_no"),
    )
    is_above = col("short_average") - col("long_average") > _LEVEL_TOLERANCE
    is_crossover = is_above != lag(is_above).over(window)
    return (
        averages.filter(col("close_no") >= long)
        .withColumn(
            "direction", when(is_crossover, when(is_above, "up").otherwise("down"))
        )
        .filter(col("direction").isNotNull())
        .drop("close_no")
    )


def compute_rolling_volatility(prices: DataFrame, changes: int = 20) -> DataFrame:
    """Compute each symbol's rolling sample standard deviation over ``changes`` daily returns."""
    volatility = daily_moves(prices).select(
        "symbol",
        "price_date",
        stddev_samp("change_percentage")
        .over(_trailing_window(changes))
        .alias("volatility"),
        row_number().over(symbol_window()).alias("change_no"),
    )
    return volatility.filter(col("change_no") >= changes).drop("change_no")


def compute_market_betas(prices: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute each symbol's beta and correlation against the equal-weighted daily market return."""
    returns = daily_moves(prices).select(
        "symbol", "price_date", (col("ratio") - 1).alias("own")
    )
    market_returns = returns.groupBy("price_date").agg(avg("own").alias("market"))
    covariance = covar_pop("own", "market")
    stddev_product = stddev_pop("own") * stddev_pop("market")
    return (
        join_per_date(returns, market_returns)
        .groupBy("symbol")
        .agg(
            count("*").alias("observations"),
            try_divide(covariance, var_pop("market")).alias("beta"),
            try_divide(covariance, stddev_product).alias("correlation"),
        )
        .filter(col("observations") >= min_returns)
    )


def fit_growth_trends(prices: DataFrame, min_closes: int = 3) -> DataFrame:
    """Fit a least-squares trend line to each symbol's log closes using mergeable moments."""
    years = unix_date("price_date") / DAYS_PER_YEAR
    log_price = log("price")
    covariance = covar_pop(years, log_price)
    slope = try_divide(covariance, var_pop(years))
    fitted_last_log_price = avg(log_price) + slope * (F.max(years) - avg(years))
    r_squared = least(try_divide(slope * covariance, var_pop(log_price)), lit(1.0))
    has_moved = F.min("price") < F.max("price")
    return (
        daily_closes(prices)
        .groupBy("symbol")
        .agg(
            count("*").alias("closes"),
            when(has_moved, exp(slope)).otherwise(1.0).alias("annual_factor"),
            exp(fitted_last_log_price).alias("fitted_last_price"),
            when(has_moved, r_squared).alias("r_squared"),
        )
        .filter(col("closes") >= min_closes)
    )
