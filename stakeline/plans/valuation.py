"""Valuation plans for equal-weight investments and portfolios."""

from pyspark.sql import DataFrame, SparkSession

from stakeline.operators import curves, portfolios
from stakeline.operators.rebalancing import rebalance_on_drift
from stakeline.operators.risk import value_at_risk
from stakeline.sources.tables import read_table


def equal_stake_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily total value of 10000 invested in each instrument on the first date."""
    return curves.buy_and_hold_curve(read_table(spark, data_dir, "daily_prices"))


def value_by_start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top performer and the equal-weight portfolio value for each start date."""
    return curves.outcomes_by_start_date(read_table(spark, data_dir, "daily_prices"))


def rebalanced_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly value of one million, rebalanced to equal weights each month."""
    return curves.rebalanced_curve(read_table(spark, data_dir, "daily_prices"))


def portfolio_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's cost basis and its market value at the latest closing prices."""
    holdings = read_table(spark, data_dir, "holdings")
    return portfolios.value_portfolios(
        holdings, read_table(spark, data_dir, "daily_prices")
    )


def portfolio_month_end_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the month-end statements for each portfolio."""
    holdings = read_table(spark, data_dir, "holdings")
    return portfolios.build_month_end_statements(
        holdings, read_table(spark, data_dir, "daily_prices")
    )


def portfolio_annual_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's money-weighted annual growth factor."""
    holdings = read_table(spark, data_dir, "holdings")
    return portfolios.compute_annual_yields(
        holdings, read_table(spark, data_dir, "daily_prices")
    )


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's one-day 99% value at risk (VaR) by historical simulation."""
    holdings = read_table(spark, data_dir, "holdings")
    return value_at_risk(holdings, read_table(spark, data_dir, "daily_prices"))


def drift_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each portfolio's symbols equally, rebalancing when one drifts 25% above target."""
    holdings = read_table(spark, data_dir, "holdings")
    return rebalance_on_drift(holdings, read_table(spark, data_dir, "daily_prices"))
