"""One-month-ahead forecasts of each symbol's volatility and return rank."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    covar_pop,
    expm1,
    greatest,
    lag,
    lead,
    lit,
    log,
    log1p,
    median,
    stddev_pop,
    try_divide,
    when,
)

from stakeline.functions.dates import date_literal, month_start
from stakeline.models.regression import fit_ridge_regression
from stakeline.operators.calendar import date_span
from stakeline.operators.closes import daily_moves, monthly_moves, symbol_window
from stakeline.operators.ranking import rank_descending
from stakeline.workspace import materialize


def _build_lag_features(value: Column | str, months_ago: int) -> dict[str, Column]:
    """Build the last value, 3-row rolling mean and expanding mean, lagged ``months_ago`` rows."""
    history_window = symbol_window("month_start")
    end = -months_ago
    return {
        "last": avg(value).over(history_window.rowsBetween(end, end)),
        "recent": avg(value).over(history_window.rowsBetween(end - 2, end)),
        "usual": avg(value).over(
            history_window.rowsBetween(Window.unboundedPreceding, end)
        ),
    }


def forecast_swings(prices: DataFrame, holdout_start: date) -> DataFrame:
    """Predict each symbol's swing (volatility) for the months from ``holdout_start`` onward.

    Swing is the median absolute daily percentage change in a month with at least ten observations.
    The model is trained only on earlier months, and no prediction uses data from its own month.
    """
    swings_df = (
        daily_moves(prices)
        .groupBy("symbol", month_start("price_date").alias("month_start"))
        .agg(
            median(F.abs("change_percentage")).alias("actual_swing"),
            count("*").alias("moves"),
        )
        .filter(col("moves") >= 10)
    )
    # Log-transform so that a few outlier months do not dominate the fit.
    log_swing = log1p("actual_swing")
    features = _build_lag_features(log_swing, months_ago=1)
    previous_month = lag("month_start").over(symbol_window("month_start"))
    examples_df = materialize(
        swings_df.withColumns(
            {**features, "level": log_swing, "month_before": previous_month}
        ).filter(add_months("month_before", 1) == col("month_start"))
    )
    is_holdout = col("month_start") >= month_start(date_literal(holdout_start))
    prediction = fit_ridge_regression(
        examples_df.filter(~is_holdout), list(features), "level", baseline="usual"
    )
    return examples_df.filter(is_holdout).select(
        "symbol",
        "month_start",
        "actual_swing",
        greatest(expm1(prediction), lit(0.0)).alias("predicted_swing"),
    )


def forecast_ranks(prices: DataFrame, holdout_months: int = 3) -> DataFrame:
    """Rank the symbols in the table's latest month by predicted performance in the next month.

    A symbol's standing is the percentile rank of its return within a month. Past returns are weak
    predictors, so every row includes ``holdout_correlation``: the correlation of predicted and
    actual standings over the last ``holdout_months``, for the same model trained without them.
    """
    returns_df = monthly_moves(prices).select(
        "symbol", "month_start", log("ratio").alias("growth")
    )
    percentile_rank = 1 - (col("rank") - 0.5) / col("peers")
    history_window = symbol_window("month_start")
    features = {
        **_build_lag_features(percentile_rank, months_ago=0),
        "mean_growth": avg("growth").over(history_window),
        "risk": stddev_pop("growth").over(history_window),
    }
    next_month = add_months("month_start", 1)
    has_label = lead("month_start").over(history_window) == next_month
    examples_df = materialize(
        rank_descending(returns_df, "growth", ["month_start"]).select(
            "symbol",
            next_month.alias("month_start"),
            *[column.alias(name) for name, column in features.items()],
            when(has_label, lead(percentile_rank).over(history_window)).alias(
                "outcome"
            ),
        )
    )

    def fit_model(train_df: DataFrame) -> Column:
        return fit_ridge_regression(
            train_df, list(features), "outcome", baseline="usual"
        )

    _, target_month = date_span(examples_df, "month_start").literals()
    is_holdout = col("month_start") >= add_months(target_month, -holdout_months)
    holdout_df = examples_df.filter(is_holdout).select(
        fit_model(examples_df.filter(~is_holdout)).alias("predicted"), "outcome"
    )
    stddev_product = stddev_pop("predicted") * stddev_pop("outcome")
    correlation_df = holdout_df.dropna().agg(
        try_divide(covar_pop("predicted", "outcome"), stddev_product)
    )
    forecasts_df = examples_df.filter(col("month_start") == target_month).select(
        "symbol", "month_start", fit_model(examples_df).alias("expected_standing")
    )
    return rank_descending(forecasts_df, "expected_standing").select(
        *forecasts_df.columns,
        col("rank").alias("predicted_rank"),
        correlation_df.scalar().alias("holdout_correlation"),
    )
