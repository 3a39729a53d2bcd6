"""Date range and trading calendar utilities.

Data collected or broadcast here has at most one entry per date, so its size scales with the length
of the history (up to 366 entries a year), regardless of the number of instruments.
"""

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    posexplode,
    sequence,
    sort_array,
    when,
)

from stakeline.functions.dates import date_literal


class Span(NamedTuple):
    """The inclusive date range of a table. Both bounds are None if the table is empty."""

    first: date | None
    last: date | None

    @classmethod
    def of(cls, dates: Collection[date]) -> "Span":
        """Build a span from the earliest and latest of ``dates``."""
        return cls(min(dates, default=None), max(dates, default=None))

    def literals(self) -> tuple[Column, Column]:
        """Return both bounds as literals, which allows predicate pushdown."""
        return date_literal(self.first), date_literal(self.last)


def date_span(df: DataFrame, column: str = "price_date") -> Span:
    """Compute the minimum and maximum date in ``column`` in a single pass."""
    return Span(*df.agg(F.min(column), F.max(column)).first())


def distinct_dates(df: DataFrame, column: str = "price_date") -> list[date]:
    """Collect the distinct non-null dates in ``column`` in ascending order."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def join_per_date(
    df: DataFrame,
    date_lookup: DataFrame,
    on: str | list[str] = "price_date",
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a table with a fixed number of rows per date to avoid shuffling ``df``."""
    return df.join(broadcast(date_lookup), on, how)


def number_dates(df: DataFrame, column: str = "price_date") -> DataFrame:
    """Assign a zero-based chronological index, ``date_no``, to each distinct date in ``column``."""
    sorted_dates = sort_array(collect_list(column)).alias("dates")
    dates = df.select(column).distinct().agg(sorted_dates)
    return dates.select(posexplode("dates").alias("date_no", column))


def date_sequence(start: Column, end: Column) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive, or null if the range is empty."""
    return when(start <= end, sequence(start, end))


def get_trading_days(market_days: DataFrame, alias: str = "calendar_date") -> DataFrame:
    """Return the dates on which the exchange is open."""
    return market_days.filter("is_open").select(col("calendar_date").alias(alias))


def explode_trading_days(
    df: DataFrame, start: Column, end: Column, market_days: DataFrame, alias: str
) -> DataFrame:
    """Explode each row into one row per trading day from ``start`` to ``end`` inclusive."""
    days = df.withColumn(alias, explode(date_sequence(start, end)))
    return join_per_date(days, get_trading_days(market_days, alias), alias, "left_semi")


def locate_in_trading_calendar(df: DataFrame, market_days: DataFrame) -> DataFrame:
    """Return the previous and next trading day and trading day counts for each ``price_date``.

    ``opens_before`` counts earlier trading days. ``opens_through`` also includes the date itself
    if it is a trading day.
    """
    trading_days = get_trading_days(market_days, "price_date").withColumn(
        "open_day", col("price_date")
    )
    days = (
        df.select("price_date")
        .unionByName(trading_days, allowMissingColumns=True)
        .groupBy("price_date")
        .agg(F.max("open_day").alias("open_day"))
    )
    running_window = Window.orderBy("price_date")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = Window.orderBy(desc("price_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return days.select(
        "price_date",
        F.max("open_day").over(preceding_window).alias("previous_open"),
        F.min("open_day").over(following_window).alias("next_open"),
        count("open_day").over(preceding_window).alias("opens_before"),
        count("open_day").over(running_window).alias("opens_through"),
    )
