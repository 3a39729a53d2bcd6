"""Data profiling and quality checks for the stored prices."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stakeline.jobs.maintenance import publish_unique_dates
from stakeline.operators import quality
from stakeline.operators.comparison import POSITION
from stakeline.operators.coverage import check_coverage
from stakeline.operators.layout import pivot_dates, preview_prices
from stakeline.plans.inputs import REPORTING_DATES
from stakeline.sources.dated_table import DatePartitionedTable
from stakeline.sources.tables import read_for_parsing, read_table
from stakeline.workspace import new_scratch_path


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 price rows, ordered by company name."""
    return preview_prices(read_table(spark, data_dir, "daily_prices"))


def price_pivot_by_date(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = REPORTING_DATES
) -> DataFrame:
    """Pivot each position's prices into one column per reporting date."""
    return pivot_dates(
        read_table(spark, data_dir, "daily_prices"), POSITION, dates, col("price")
    )


def row_count_pivot(
    spark: SparkSession, data_dir: str, dates: Sequence[date] = REPORTING_DATES
) -> DataFrame:
    """Pivot each company's row counts by reporting date; any value but 1 indicates a bad load."""
    prices = read_table(spark, data_dir, "daily_prices")
    return pivot_dates(prices, ["company_name"], dates, lit(1))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies with more than one row for the same date."""
    return quality.describe_duplicates(read_table(spark, data_dir, "daily_prices"))


def uniqueness_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Publish the date partitions without duplicates, and return each date's validation result."""
    prices = read_table(spark, data_dir, "daily_prices")
    target_table = DatePartitionedTable(spark, new_scratch_path(spark, "published"))
    return publish_unique_dates(prices, target_table, strict=strict)


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the stored prices and the latest quote service responses."""
    return quality.reconcile(
        read_table(spark, data_dir, "daily_prices"),
        read_for_parsing(spark, data_dir, "bar_responses"),
        read_table(spark, data_dir, "ticker_changes"),
    )


def list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listed or stored symbol has a comparison result, with a reason if not."""
    return check_coverage(
        read_table(spark, data_dir, "instruments"),
        read_table(spark, data_dir, "daily_prices"),
        read_table(spark, data_dir, "ticker_changes"),
    )


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing trading days to backfill for each symbol."""
    prices = read_table(spark, data_dir, "daily_prices")
    return quality.find_gaps(prices, read_table(spark, data_dir, "market_days"))


def forward_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price per symbol and trading day, forward-filling gaps with the last close."""
    prices = read_table(spark, data_dir, "daily_prices")
    return quality.forward_fill(prices, read_table(spark, data_dir, "market_days"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes far above or below both adjacent closes, which may indicate a bad quote."""
    return quality.find_spikes(read_table(spark, data_dir, "daily_prices"))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive unchanged closes, which may indicate a stale feed."""
    return quality.find_stale_runs(read_table(spark, data_dir, "daily_prices"))
