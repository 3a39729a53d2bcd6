"""Ingest quote service responses into date-partitioned tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from stakeline.errors import MissingQuoteError
from stakeline.functions.money import DEFAULT_STAKE
from stakeline.operators import history, quotes
from stakeline.operators.calendar import (
    Span,
    distinct_dates,
    join_per_date,
    get_trading_days,
)
from stakeline.operators.instruments import get_tracked_instruments
from stakeline.operators.requests import get_due_dates
from stakeline.schemas import build_schema
from stakeline.sources.dated_table import DatePartitionedTable
from stakeline.sources.tables import overwrite_table
from stakeline.workspace import materialize, store

QUARANTINE = build_schema(
    company_name="string",
    symbol="string",
    request_date="date",
    ticker="string",
    attempts="long",
    reason="string",
)


@dataclass(frozen=True)
class QuoteFeed:
    """Ingestion inputs: the instrument list, ticker changes and raw responses."""

    listed: DataFrame
    ticker_changes: DataFrame
    responses: DataFrame
    stake: float = DEFAULT_STAKE

    @cached_property
    def instruments(self) -> DataFrame:
        """The instruments with their current symbols and stake, cached on first access."""
        return materialize(
            get_tracked_instruments(self.listed, self.ticker_changes, self.stake)
        )


def load_all(feed: QuoteFeed, table: DatePartitionedTable, rejects_path: str) -> None:
    """Overwrite each partition that has a valid response; write the rest to ``rejects_path``."""
    parsed = store(quotes.compact_quotes(feed.responses))
    overwrite_table(parsed.filter(~quotes.is_usable()).drop("close"), rejects_path)
    table.replace_dates(
        quotes.price_instruments(feed.instruments, feed.ticker_changes, parsed)
    )


def load_dates(
    feed: QuoteFeed,
    dates: Sequence[date],
    table: DatePartitionedTable,
    quarantine_dir: str,
    strict: bool = False,
) -> None:
    """Load ``dates`` and quarantine each instrument and date pair that has no closing price.

    Each pair ends up either in the table or in quarantine, even when a date is reloaded. With
    ``strict``, any missing closing price fails the load before the table is modified.
    """
    outcomes = materialize(
        quotes.resolve_request_outcomes(
            feed.instruments, feed.ticker_changes, feed.responses, dates
        )
    )
    has_price = col("price").isNotNull()
    _quarantine_table(table.spark, quarantine_dir).replace_dates(
        outcomes.filter(~has_price), dates
    )
    if strict and (missing_count := outcomes.filter(~has_price).count()):
        raise MissingQuoteError(
            f"{missing_count} closes are missing; see {quarantine_dir}"
        )
    table.replace_dates(
        outcomes.filter(has_price).withColumnRenamed("request_date", "price_date")
    )


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Read the rows quarantined by the latest load of each date."""
    return _quarantine_table(spark, quarantine_dir).read()


def _quarantine_table(spark: SparkSession, quarantine_dir: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, quarantine_dir, QUARANTINE, "request_date")


def refresh(
    feed: QuoteFeed,
    run_day: date,
    table: DatePartitionedTable,
    quarantine_dir: str,
    strict: bool = False,
) -> list[date]:
    """Extend the table's date range to the start and end of the lookback window for ``run_day``.

    Returns the dates that were due: both endpoints for a new table, and none on a same-day rerun.
    """
    table.recover()
    existing_span = table.span() if table.exists() else Span(None, None)
    due_dates = get_due_dates(table.spark, run_day, existing_span)
    if due_dates:
        load_dates(feed, due_dates, table, quarantine_dir, strict)
    return due_dates


def find_missing_dates(
    table: DatePartitionedTable, market_days: DataFrame, end_date: date
) -> list[date]:
    """Return trading days with no rows, from the table's first date to ``end_date`` inclusive."""
    existing_dates = set(table.dates())
    span = Span(min(existing_dates, default=None), end_date)
    trading_days = get_trading_days(market_days, "price_date")
    due_dates = distinct_dates(
        trading_days.filter(col("price_date").between(*span.literals()))
    )
    return [day for day in due_dates if day not in existing_dates]


def catch_up(
    feed: QuoteFeed,
    market_days: DataFrame,
    end_date: date,
    table: DatePartitionedTable,
    quarantine_dir: str,
    dates_per_load: int = 32,
    stop_after: int | None = None,
) -> list[date]:
    """Load missing dates, oldest first, and return the dates attempted in this run.

    Partition writes are atomic, so the table itself serves as the checkpoint. A run that fails, or
    stops early after ``stop_after`` dates, can simply be restarted. Previously quarantined dates
    are retried last so that they cannot block the others.
    """
    table.recover()
    quarantined = set(_quarantine_table(table.spark, quarantine_dir).dates())
    pending = sorted(
        find_missing_dates(table, market_days, end_date), key=quarantined.__contains__
    )[:stop_after]
    for dates in batched(pending, dates_per_load):
        load_dates(feed, dates, table, quarantine_dir)
    return pending


def load_complete_dates(responses: DataFrame, table: DatePartitionedTable) -> DataFrame:
    """Write only the dates on which every requested ticker has a closing price.

    A previously loaded partition that is now incomplete is cleared. Returns the load status of
    each date, with its row count in the table after the write.
    """
    requests = materialize(quotes.get_request_prices(quotes.read_quotes(responses)))
    is_failed = col("price").isNull()
    load_status = materialize(
        requests.groupBy("request_date").agg(
            count("*").alias("tickers"),
            count_if(is_failed).alias("failed_tickers"),
            F.min(when(is_failed, col("ticker"))).alias("first_failed"),
            (count_if(is_failed) == 0).alias("written"),
        )
    )
    complete = join_per_date(
        requests, load_status.filter("written"), "request_date", "left_semi"
    )
    table.replace_dates(
        complete.withColumnsRenamed(
            {"ticker": "symbol", "request_date": table.date_column}
        ),
        or_clear=distinct_dates(load_status.filter("NOT written"), "request_date"),
    )
    return table.with_row_counts(load_status, "request_date", "stored_rows")


def backfill_history(
    responses: DataFrame,
    ticker_changes: DataFrame,
    table: DatePartitionedTable,
    rejects_path: str,
    since: date = history.HISTORY_START,
) -> None:
    """Load closing prices from range responses, rejecting malformed responses and invalid bars."""
    table.replace_dates(read_history(responses, ticker_changes, rejects_path, since))


def read_history(
    responses: DataFrame, ticker_changes: DataFrame, rejects_path: str, since: date
) -> DataFrame:
    """Extract closing prices from range responses, writing invalid records to ``rejects_path``."""
    parsed = materialize(history.parse_range_responses(responses, ticker_changes))
    overwrite_table(history.find_invalid_bars(parsed), rejects_path)
    return history.history_closes(history.get_valid_bars(parsed, since))
