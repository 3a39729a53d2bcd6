"""Streaming plans that replay a stored table in batches, restarting the job after each batch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stakeline.functions.dates import epoch_seconds
from stakeline.sources.tables import read_table
from stakeline.streaming.prices import (
    DuplicateAlerts,
    PortfolioValues,
    RunningComparison,
)
from stakeline.streaming.quotes import CloseIngest, FetchHealth, RetryMatching
from stakeline.streaming.replay import replay
from stakeline.workspace import new_scratch_path


def _arrival_seconds(column: str) -> Column:
    return epoch_seconds(col(column))


def stream_close_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert closing prices as responses, retries and revisions arrive."""
    ticker_changes = read_table(spark, data_dir, "ticker_changes")
    job = CloseIngest(spark, new_scratch_path(spark, "close-stream"), ticker_changes)
    return replay(
        read_table(spark, data_dir, "bar_responses"),
        _arrival_seconds("fetched_at"),
        job,
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total responses, throttled responses and usable closes per hour as responses arrive."""
    job = FetchHealth(spark, new_scratch_path(spark, "health-stream"))
    return replay(
        read_table(spark, data_dir, "bar_responses"),
        _arrival_seconds("fetched_at"),
        job,
    )


def stream_retry_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each throttled request with its retry as responses arrive."""
    job = RetryMatching(spark, new_scratch_path(spark, "retry-stream"))
    return replay(
        read_table(spark, data_dir, "bar_responses"),
        _arrival_seconds("fetched_at"),
        job,
    )


def stream_duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of conflicting price updates as updates arrive."""
    job = DuplicateAlerts(spark, new_scratch_path(spark, "alert-stream"))
    return replay(
        read_table(spark, data_dir, "price_updates"), _arrival_seconds("issued_at"), job
    )


def stream_running_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the performance comparison as daily prices arrive out of date order."""
    job = RunningComparison(spark, new_scratch_path(spark, "comparison-stream"))
    return replay(
        read_table(spark, data_dir, "daily_prices"), F.hash("price_date"), job
    )


def stream_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue every portfolio as price updates arrive."""
    holdings = read_table(spark, data_dir, "holdings")
    prices = read_table(spark, data_dir, "daily_prices")
    job = PortfolioValues(
        spark, new_scratch_path(spark, "portfolio-stream"), holdings, prices
    )
    return replay(
        read_table(spark, data_dir, "price_updates"), _arrival_seconds("issued_at"), job
    )
