"""Models fitted to the stored prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stakeline.models.anomalies import score_price_anomalies
from stakeline.models.clusters import cluster_by_risk_and_return
from stakeline.models.factors import compute_principal_factors
from stakeline.models.forecasts import forecast_ranks, forecast_swings
from stakeline.models.similarity import find_correlated_pairs
from stakeline.plans.inputs import HOLDOUT_START_DATE
from stakeline.sources.tables import read_table


def similar_instruments_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated symbol pairs, which add little diversification when held together."""
    return find_correlated_pairs(read_table(spark, data_dir, "daily_prices"))


def risk_return_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into five clusters by risk and return."""
    return cluster_by_risk_and_return(read_table(spark, data_dir, "daily_prices"))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of monthly returns across symbols."""
    return compute_principal_factors(read_table(spark, data_dir, "daily_prices"))


def volatility_forecast(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Return each symbol's predicted and actual volatility for the holdout months."""
    return forecast_swings(read_table(spark, data_dir, "daily_prices"), held_out_from)


def next_month_rank_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how symbols will rank by return next month."""
    return forecast_ranks(read_table(spark, data_dir, "daily_prices"))


def suspect_price_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored price an anomaly score indicating how likely it is to be a feed error."""
    return score_price_anomalies(read_table(spark, data_dir, "daily_prices"))
