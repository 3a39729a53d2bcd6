"""Plan the dates and tickers that a run needs to request."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_sub, greatest, least, lit

from stakeline.functions.dates import date_literal, window_end, window_start
from stakeline.functions.payloads import request_path
from stakeline.operators.calendar import Span, join_per_date, explode_trading_days
from stakeline.operators.quality import find_gaps
from stakeline.operators.skew import spread
from stakeline.operators.tickers import (
    apply_renames,
    flatten_ticker_changes,
    build_ticker_periods,
)
from stakeline.workspace import materialize


def with_refresh_flags(run_days: DataFrame, stored: Span) -> DataFrame:
    """Add each ``run_day``'s start and end dates, and whether they extend the ``stored`` range."""
    stored_from, stored_to = stored.literals()
    start = window_start(col("run_day"))
    end = window_end(col("run_day"))
    return run_days.withColumns(
        {
            "start_date": start,
            "end_date": end,
            "stored_from": stored_from,
            "stored_to": stored_to,
            "needs_newer": coalesce(end > stored_to, lit(True)),
            "needs_older": coalesce(start < stored_from, lit(True)),
        }
    )


def get_due_dates(spark: SparkSession, run_day: date, stored: Span) -> list[date]:
    """Return the dates (at most two) by which a run on ``run_day`` extends the ``stored`` range."""
    run_df = spark.sql("VALUES (:day) AS run(run_day)", {"day": run_day})
    refresh = with_refresh_flags(run_df, stored).first()
    candidates = {
        refresh.start_date: refresh.needs_older,
        refresh.end_date: refresh.needs_newer,
    }
    return [day for day, is_due in candidates.items() if is_due]


def plan_refreshes(market_days: DataFrame, stored: Span) -> DataFrame:
    """Return the dates a run on each calendar day would request, with market-open flags."""
    plan = with_refresh_flags(
        market_days.select(col("calendar_date").alias("run_day")), stored
    )
    for bound in ("start", "end"):
        calendar = market_days.select(
            col("calendar_date").alias(f"{bound}_date"),
            col("is_open").alias(f"{bound}_is_open"),
        )
        columns = [*plan.columns, f"{bound}_is_open"]
        plan = join_per_date(plan, calendar, f"{bound}_date", "left").select(columns)
    return plan


def plan_requests(
    listings: DataFrame, changes: DataFrame, market_days: DataFrame, run_day: date
) -> DataFrame:
    """Plan one request per symbol and trading day in the date window for ``run_day``."""
    periods = spread(build_ticker_periods(apply_renames(listings, changes), changes))
    start, end = _clip_to_period(
        window_start(date_literal(run_day)), window_end(date_literal(run_day))
    )
    return explode_trading_days(
        periods, start, end, market_days, "request_date"
    ).select(
        "symbol",
        "request_date",
        "ticker",
        request_path("ticker", "request_date", "request_date").alias("request_path"),
    )


def plan_gap_requests(
    prices: DataFrame, market_days: DataFrame, changes: DataFrame
) -> DataFrame:
    """Plan one range request to backfill each gap in a company's prices, split at ticker changes.

    Rows from before a rename map to the current symbol, so a gap may span any number of renames.
    """
    changes = flatten_ticker_changes(changes)
    gaps = materialize(
        find_gaps(apply_renames(prices, changes, as_of="price_date"), market_days)
    )
    start, end = _clip_to_period(col("gap_from"), col("gap_to"))
    return (
        gaps.join(build_ticker_periods(gaps, changes), "symbol")
        .select("symbol", "ticker", start.alias("from_date"), end.alias("to_date"))
        .filter(col("from_date") <= col("to_date"))
        .withColumn("request_path", request_path("ticker", "from_date", "to_date"))
    )


def _clip_to_period(start: Column, end: Column) -> tuple[Column, Column]:
    return greatest(start, "valid_from"), least(end, date_sub("valid_until", 1))
