"""Anomaly scores indicating how likely each stored price is to be a feed error.

Each symbol's log returns are modeled as beta times the market return plus idiosyncratic noise. Both
are estimated robustly to prevent outlier masking. A real price jump persists, whereas a bad quote
deviates from both the previous and the next close.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    hypot,
    lag,
    lead,
    least,
    lit,
    log,
    median,
    percentile_approx,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from stakeline.operators.calendar import join_per_date, number_dates
from stakeline.operators.closes import (
    daily_closes,
    daily_moves,
    select_valid_quotes,
    symbol_window,
)

# Scale factor from median absolute deviation to standard deviation.
_MAD_TO_STDDEV = 1.4826
# Lower bound on a symbol's daily idiosyncratic volatility.
_MIN_NOISE = 0.002
# Returns beyond this multiple of the median absolute return are excluded from the fit.
_OUTLIER_MEDIANS = 6.0
# Minimum increment of a stored price.
_TICK_SIZE = 0.01


def score_price_anomalies(prices: DataFrame, z_threshold: float = 5.0) -> DataFrame:
    """Score each distinct (symbol, date, price) from 0 (normal) to 1 (certain feed error).

    A price that deviates by ``z_threshold`` standard deviations scores 0.5. At or above that score,
    ``reason`` is 'not_a_price', 'frozen' or 'spike'.
    """
    quotes_df = prices.filter(col("symbol").isNotNull()).select(
        "symbol", "price_date", "price"
    )
    joined_df = quotes_df.distinct().join(
        _compute_expected_prices(prices), ["symbol", "price_date"], "left"
    )

    before, after = col("before"), col("after")
    z_before, z_after = (
        (log("price") - s["level"]) / s["spread"] for s in (before, after)
    )
    spike_z = coalesce(
        when(z_before * z_after > 0, least(F.abs(z_before), F.abs(z_after))),
        when(z_before * z_after <= 0, 0.0),
        # At either end of a series, the only adjacent close is equally likely to be the bad one.
        F.abs(coalesce(z_before, z_after)) / 2,
        lit(0.0),
    )
    stale_z = when(col("price") == col("close"), col("stillness")).otherwise(0.0)
    scored_df = joined_df.withColumns(
        {"spike": spike_z, "deviation": greatest(spike_z, stale_z)}
    )

    deviation = col("deviation")
    is_valid_price = coalesce(col("price") > 0, lit(False))
    expected_log_price = coalesce(
        (before["level"] + after["level"]) / 2, before["level"], after["level"]
    )
    reason = (
        when(~is_valid_price, "not_a_price")
        .when(deviation < z_threshold, None)
        .when(deviation > col("spike"), "frozen")
        .otherwise("spike")
    )
    return scored_df.select(
        *quotes_df.columns,
        exp(expected_log_price).alias("expected_price"),
        when(is_valid_price, 1 - 1 / (1 + (deviation / z_threshold) ** 2))
        .otherwise(1.0)
        .alias("score"),
        reason.alias("reason"),
    )


def _compute_market_levels(prices: DataFrame) -> DataFrame:
    """Return each date's ``date_no`` and the cumulative sum of the median log return."""
    median_return = percentile_approx(log("ratio"), 0.5).alias("typical")
    returns_df = daily_moves(prices).groupBy("price_date").agg(median_return)
    dates_df = join_per_date(
        number_dates(select_valid_quotes(prices)), returns_df, how="left"
    )
    market_level = F.sum(coalesce("typical", lit(0.0))).over(Window.orderBy("date_no"))
    return dates_df.select("price_date", "date_no", market_level.alias("market"))


def _fit_market_model(prices: DataFrame) -> DataFrame:
    """Return closes with each symbol's ``beta``, its standard error, and the daily ``noise``."""
    history_window = symbol_window()
    full_window = Window.partitionBy("symbol")

    def diff_from_previous(name: str) -> Column:
        return col(name) - lag(name).over(history_window)

    # Divide a return spanning n dates by sqrt(n) to make it comparable with a daily return.
    scale = sqrt(diff_from_previous("date_no"))
    symbol_return = col("own")
    market_return = col("common")

    def sum_inliers(product: Column) -> Column:
        return F.sum(when(col("is_ordinary"), product)).over(full_window)

    is_inlier = F.abs(symbol_return) <= _OUTLIER_MEDIANS * median(
        F.abs(symbol_return)
    ).over(full_window)
    market_sum_squares = sum_inliers(market_return * market_return)
    beta = try_divide(sum_inliers(symbol_return * market_return), market_sum_squares)
    beta_stderr = try_divide(col("noise"), sqrt("market_motion"))
    residual_stddev = _MAD_TO_STDDEV * median(
        F.abs(symbol_return - col("beta") * market_return)
    ).over(full_window)
    return (
        join_per_date(daily_closes(prices), _compute_market_levels(prices))
        .withColumn("level", log("price"))
        .withColumns(
            {
                "own": diff_from_previous("level") / scale,
                "common": diff_from_previous("market") / scale,
            }
        )
        .withColumn("is_ordinary", is_inlier)
        .withColumns(
            {"beta": coalesce(beta, lit(1.0)), "market_motion": market_sum_squares}
        )
        .withColumn("noise", greatest(residual_stddev, lit(_MIN_NOISE)))
        .withColumn("beta_error", coalesce(beta_stderr, lit(1.0)))
    )


def _compute_expected_prices(prices: DataFrame) -> DataFrame:
    """For each close, compute the log prices implied by adjacent closes and a staleness score."""
    history_window = symbol_window()

    def estimate_from_neighbor(offset: int) -> Column:
        def get_neighbor(name: str) -> Column:
            return lead(name, offset).over(history_window)

        market_return = col("market") - get_neighbor("market")
        log_price = get_neighbor("level") + col("beta") * market_return
        residual_stddev = col("noise") * sqrt(
            F.abs(col("date_no") - get_neighbor("date_no"))
        )
        # Estimation error in beta widens the tolerance on days with large market moves.
        total_stddev = hypot(residual_stddev, col("beta_error") * market_return)
        return struct(log_price.alias("level"), total_stddev.alias("spread"))

    closes_df = _fit_market_model(prices).withColumn(
        "close_no", row_number().over(history_window)
    )
    last_change_no = F.max(when(~col("own").eqNullSafe(0.0), col("close_no"))).over(
        history_window
    )
    # Probability that a live price repeats the same tick, converted below to standard deviations.
    repeat_probability = _TICK_SIZE / (
        col("price") * col("noise") * math.sqrt(2 * math.pi)
    )
    neg_log_likelihood = (col("close_no") - last_change_no) * -log(
        least(repeat_probability, lit(1.0))
    )
    return closes_df.select(
        "symbol",
        "price_date",
        col("price").alias("close"),
        estimate_from_neighbor(-1).alias("before"),
        estimate_from_neighbor(1).alias("after"),
        sqrt(2 * neg_log_likelihood).alias("stillness"),
    )
