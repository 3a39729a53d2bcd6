"""Instrument performance metrics across periods, relative to peers and relative to the market."""

from pyspark.sql import DataFrame, SparkSession

from stakeline.operators import periods, trends
from stakeline.sources.tables import read_table


def monthly_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's monthly return, investment value and rank."""
    return periods.compare_months(read_table(spark, data_dir, "daily_prices"))


def trailing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's return and rank over the trailing 1, 3, 6 and 12 months."""
    return periods.compare_trailing(read_table(spark, data_dir, "daily_prices"))


def own_span_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns over each symbol's own date range, including late listings and delistings."""
    return periods.compare_own_spans(read_table(spark, data_dir, "daily_prices"))


def daily_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols with the highest cumulative return as of each date."""
    return periods.find_leaders_since_start(read_table(spark, data_dir, "daily_prices"))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten gainers and top ten losers for each date."""
    return periods.find_top_movers(read_table(spark, data_dir, "daily_prices"))


def global_move_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank close-to-close returns across all symbols and dates."""
    return periods.rank_all_moves(read_table(spark, data_dir, "daily_prices"))


def change_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven approximate percentiles of close-to-close returns for each month."""
    return periods.compute_move_quantiles(read_table(spark, data_dir, "daily_prices"))


def quintile_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-month transitions between return quintiles."""
    return periods.compute_quintile_transitions(
        read_table(spark, data_dir, "daily_prices")
    )


def best_holding_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the buy and sell dates that maximize each symbol's return."""
    return trends.find_best_holding_periods(read_table(spark, data_dir, "daily_prices"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery date."""
    return trends.compute_max_drawdowns(read_table(spark, data_dir, "daily_prices"))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a symbol's 20-close and 50-close moving averages cross."""
    return trends.find_moving_average_crossovers(
        read_table(spark, data_dir, "daily_prices")
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volatility over a rolling window of 20 daily returns."""
    return trends.compute_rolling_volatility(
        read_table(spark, data_dir, "daily_prices")
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta and correlation against an equal-weighted index of all symbols."""
    return trends.compute_market_betas(read_table(spark, data_dir, "daily_prices"))


def price_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's annual growth by regression on all closes, not just the endpoints."""
    return trends.fit_growth_trends(read_table(spark, data_dir, "daily_prices"))
