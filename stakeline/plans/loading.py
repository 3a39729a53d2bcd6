"""Ingestion plans for instrument lists, API requests, quote responses and price files."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stakeline.jobs import deliveries, ingest
from stakeline.operators.calendar import date_span
from stakeline.operators.companies import resolve_companies
from stakeline.operators.requests import (
    plan_gap_requests,
    plan_refreshes,
    plan_requests,
)
from stakeline.operators.tickers import resolve_chains
from stakeline.plans.inputs import (
    FIRST_RUN_DAY,
    LATER_RUN_DAY,
    stage_raw_files,
    load_quote_feed,
    stage_price_table,
)
from stakeline.schemas import CLOSES
from stakeline.sources.dated_table import DatePartitionedTable
from stakeline.sources.tables import read_for_parsing, read_table
from stakeline.workspace import new_scratch_path


def instrument_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the instrument list files, adding each entry's current symbol and initial investment."""
    scratch_dir = new_scratch_path(spark, "list-load")
    return deliveries.load_lists(
        stage_raw_files(spark, data_dir, "list_files", scratch_dir),
        read_table(spark, data_dir, "ticker_changes"),
        f"{scratch_dir}/rejects",
    )


def instrument_list_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new symbols and changed company names from the list files into the instrument list."""
    scratch_dir = new_scratch_path(spark, "list-merge")
    return deliveries.merge_delivered_lists(
        read_table(spark, data_dir, "instruments"),
        stage_raw_files(spark, data_dir, "list_files", scratch_dir),
        read_table(spark, data_dir, "ticker_changes"),
        f"{scratch_dir}/instruments",
        f"{scratch_dir}/rejects",
    )


def rename_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each old ticker to its current symbol through any number of renames."""
    return resolve_chains(read_table(spark, data_dir, "ticker_changes"))


def company_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match instrument list entries for the same company across ticker and spelling variants."""
    instruments = read_table(spark, data_dir, "instruments")
    return resolve_companies(instruments, read_table(spark, data_dir, "ticker_changes"))


def refresh_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates a price table refresh would request if run on each calendar day."""
    stored_span = date_span(read_table(spark, data_dir, "daily_prices"))
    return plan_refreshes(read_table(spark, data_dir, "market_days"), stored_span)


def request_plan(
    spark: SparkSession, data_dir: str, run_day: date = FIRST_RUN_DAY
) -> DataFrame:
    """Plan requests for two years of daily closes, using the ticker in effect on each date."""
    return plan_requests(
        read_table(spark, data_dir, "instruments"),
        read_table(spark, data_dir, "ticker_changes"),
        read_table(spark, data_dir, "market_days"),
        run_day,
    )


def gap_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the date range requests needed to backfill gaps in the stored prices."""
    return plan_gap_requests(
        read_table(spark, data_dir, "daily_prices"),
        read_table(spark, data_dir, "market_days"),
        read_table(spark, data_dir, "ticker_changes"),
    )


def closing_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price table from all landed responses, and return it."""
    scratch_dir = new_scratch_path(spark, "ingest")
    table = DatePartitionedTable(spark, f"{scratch_dir}/prices")
    feed = load_quote_feed(spark, data_dir, read_responses=read_for_parsing)
    ingest.load_all(feed, table, f"{scratch_dir}/rejects")
    return table.read()


def price_table_refresh(
    spark: SparkSession, data_dir: str, run_day: date = FIRST_RUN_DAY
) -> DataFrame:
    """Extend the price table's date range at both ends, and return the full table."""
    scratch_dir = new_scratch_path(spark, "refresh")
    table = stage_price_table(spark, data_dir, f"{scratch_dir}/prices")
    ingest.refresh(
        load_quote_feed(spark, data_dir), run_day, table, f"{scratch_dir}/quarantine"
    )
    return table.read()


def missing_bar_quarantine(
    spark: SparkSession, data_dir: str, run_day: date = FIRST_RUN_DAY
) -> DataFrame:
    """Load an initial run's start and end dates, and return rows missing a close, with reasons."""
    scratch_dir = new_scratch_path(spark, "quarantine")
    table = DatePartitionedTable(spark, f"{scratch_dir}/prices")
    ingest.refresh(
        load_quote_feed(spark, data_dir), run_day, table, f"{scratch_dir}/quarantine"
    )
    return ingest.read_quarantine(spark, f"{scratch_dir}/quarantine")


def missed_dates_catch_up(
    spark: SparkSession,
    data_dir: str,
    run_day: date = LATER_RUN_DAY,
    first_sitting: int = 5,
) -> DataFrame:
    """Backfill the trading days missing from the price table, and return the loaded rows.

    The job stops after ``first_sitting`` dates and is restarted to load the remainder.
    """
    scratch_dir = new_scratch_path(spark, "catch-up")
    table = stage_price_table(spark, data_dir, f"{scratch_dir}/prices")
    feed = load_quote_feed(spark, data_dir)
    market_days = read_table(spark, data_dir, "market_days")
    yesterday = run_day - timedelta(days=1)
    loaded_dates = []
    for stop_after in (first_sitting, None):
        loaded_dates += ingest.catch_up(
            feed,
            market_days,
            yesterday,
            table,
            f"{scratch_dir}/quarantine",
            stop_after=stop_after,
        )
    return table.read(loaded_dates)


def all_or_nothing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the dates with no failed tickers, and return the load status of each date."""
    table = DatePartitionedTable(spark, new_scratch_path(spark, "strict-load"), CLOSES)
    return ingest.load_complete_dates(
        read_for_parsing(spark, data_dir, "bar_responses"), table
    )


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily closes since 2019 from the range responses, and return the table."""
    scratch_dir = new_scratch_path(spark, "backfill")
    table = DatePartitionedTable(spark, f"{scratch_dir}/closes", CLOSES)
    ingest.backfill_history(
        read_for_parsing(spark, data_dir, "history_responses"),
        read_table(spark, data_dir, "ticker_changes"),
        table,
        f"{scratch_dir}/rejects",
    )
    return table.read()


def typed_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price CSV files, and return each line's parsed values and validation status."""
    scratch_dir = new_scratch_path(spark, "price-files")
    return deliveries.load_price_files(
        stage_raw_files(spark, data_dir, "price_files", scratch_dir),
        DatePartitionedTable(spark, f"{scratch_dir}/prices"),
        f"{scratch_dir}/quarantine",
    )
