"""Monitoring plans for the quote service."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stakeline.operators import feed
from stakeline.operators.calendar import Span
from stakeline.operators.requests import get_due_dates
from stakeline.operators.revisions import build_close_versions, compare_revisions
from stakeline.plans.inputs import FIRST_RUN_DAY, load_quote_feed
from stakeline.sources.tables import read_for_parsing, read_table


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count response outcomes and unresolved failures for each request date."""
    return feed.count_outcomes(read_for_parsing(spark, data_dir, "bar_responses"))


def close_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each close, so an earlier run's prices can be reproduced."""
    return build_close_versions(read_for_parsing(spark, data_dir, "bar_responses"))


def revision_impact(
    spark: SparkSession, data_dir: str, run_day: date = FIRST_RUN_DAY
) -> DataFrame:
    """Show how revised closes affect each instrument's return and rank over a run's date range."""
    quote_feed = load_quote_feed(spark, data_dir)
    span = Span.of(get_due_dates(spark, run_day, stored=Span(None, None)))
    return compare_revisions(
        quote_feed.instruments, quote_feed.ticker_changes, quote_feed.responses, span
    )


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each ticker's open, high, low, close and volume (OHLCV) by month."""
    return feed.roll_up_months(read_for_parsing(spark, data_dir, "bar_responses"))


def distinct_tickers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tickers and ticker-days requested, per month and overall."""
    return feed.estimate_distinct_counts(read_table(spark, data_dir, "bar_responses"))


def busiest_tickers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 20 tickers by request quota usage."""
    return feed.top_tickers_by_responses(read_table(spark, data_dir, "bar_responses"))
