"""Default run dates and shared inputs for the plans."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from stakeline.jobs.ingest import QuoteFeed
from stakeline.sources.csv_files import land_files
from stakeline.sources.dated_table import DatePartitionedTable
from stakeline.sources.tables import read_table
from stakeline.workspace import materialize

FIRST_RUN_DAY = date(2025, 3, 13)
LATER_RUN_DAY = date(2025, 3, 21)
HOLDOUT_START_DATE = date(2024, 10, 1)
REPORTING_DATES = (
    date(2023, 3, 20),
    date(2023, 6, 30),
    date(2023, 12, 29),
    date(2024, 6, 28),
    date(2024, 12, 31),
    date(2025, 2, 28),
)


def load_quote_feed(
    spark: SparkSession,
    data_dir: str,
    read_responses: Callable[[SparkSession, str, str], DataFrame] = read_table,
) -> QuoteFeed:
    """Load the instruments, ticker changes and responses from ``data_dir``."""
    return QuoteFeed(
        read_table(spark, data_dir, "instruments"),
        read_table(spark, data_dir, "ticker_changes"),
        read_responses(spark, data_dir, "bar_responses"),
    )


def stage_price_table(
    spark: SparkSession, data_dir: str, path: str
) -> DatePartitionedTable:
    """Stage a date-partitioned working copy of the stored prices at ``path``."""
    table = DatePartitionedTable(spark, path)
    table.append(read_table(spark, data_dir, "daily_prices"))
    return table


def stage_price_table_in_two_loads(
    spark: SparkSession, data_dir: str, path: str
) -> DatePartitionedTable:
    """Like ``stage_price_table``, but split each date's rows round-robin across two files."""
    table = DatePartitionedTable(spark, path)
    prices_by_date = read_table(spark, data_dir, "daily_prices").hint(
        "rebalance", "price_date"
    )
    assigned_load = monotonically_increasing_id() % 2
    prices = materialize(
        prices_by_date.sortWithinPartitions("price_date").withColumn(
            "load", assigned_load
        )
    )
    for load_no in range(2):
        table.append(prices.filter(col("load") == load_no))
    return table


def stage_raw_files(
    spark: SparkSession, data_dir: str, table_name: str, staging_dir: str
) -> str:
    """Write the raw files of ``table_name`` under ``staging_dir`` and return their directory."""
    land_files(read_table(spark, data_dir, table_name), f"{staging_dir}/{table_name}")
    return f"{staging_dir}/{table_name}"
