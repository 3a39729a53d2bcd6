"""Build clean closing price series from the price table for downstream analyses.

Partial aggregation collapses duplicate rows before the first shuffle. After deduplication each
symbol has at most one row per date, so window partitions are bounded by the length of the history,
even for hot symbols.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lag, struct, when

from stakeline.functions.dates import month_start
from stakeline.functions.money import percent_change
from stakeline.operators.calendar import Span, date_span, join_per_date, number_dates


def symbol_window(order_by: str = "price_date") -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ``order_by``."""
    return Window.partitionBy("symbol").orderBy(order_by)


def repartition_by_symbol(df: DataFrame) -> DataFrame:
    """Hash partition by symbol. ``df`` should have at most one row per symbol and date.

    The resulting DataFrames are co-partitioned, so a window over their union needs no extra
    shuffle. Branches of a plan that repartition the same input reuse the scan and shuffles up to
    this point.
    """
    return df.repartition("symbol")


def is_valid_quote() -> Column:
    """Return a predicate for rows with a non-null symbol and a positive price."""
    return col("symbol").isNotNull() & (col("price") > 0)


def select_valid_quotes(prices: DataFrame) -> DataFrame:
    """Select the symbol, date and price of valid quotes, without deduplicating."""
    return prices.filter(is_valid_quote()).select("symbol", "price_date", "price")


def close_date_span(prices: DataFrame) -> Span:
    """Return the first and last date with a valid close."""
    return date_span(select_valid_quotes(prices))


def daily_closes(prices: DataFrame) -> DataFrame:
    """Deduplicate to one row per symbol and date, keeping the highest positive ``price``."""
    return (
        select_valid_quotes(prices)
        .groupBy("symbol", "price_date")
        .agg(F.max("price").alias("price"))
    )


def closes_on(prices: DataFrame, day: Column, alias: str) -> DataFrame:
    """Return each symbol's close on ``day``, scanning only that date."""
    quotes = select_valid_quotes(prices).filter(col("price_date") == day)
    return quotes.groupBy("symbol").agg(F.max("price").alias(alias))


def price_moves(prices: DataFrame) -> DataFrame:
    """Compute each close's change from the symbol's previous close, regardless of date gaps."""
    closes = repartition_by_symbol(daily_closes(prices))
    return _with_previous_close(closes).filter(col("previous_date").isNotNull())


def daily_moves(prices: DataFrame) -> DataFrame:
    """Compute price changes between consecutive table dates. ``date_no`` indexes the later date."""
    closes = join_per_date(
        daily_closes(prices), number_dates(select_valid_quotes(prices))
    )
    date_gap = col("date_no") - lag("date_no").over(symbol_window())
    return (
        _with_previous_close(closes.withColumn("_step", date_gap))
        .filter("_step = 1")
        .drop("_step")
    )


def _with_previous_close(closes: DataFrame) -> DataFrame:
    return closes.withColumns(
        {
            "previous_date": lag("price_date").over(symbol_window()),
            "previous_price": lag("price").over(symbol_window()),
        }
    ).withColumns(
        {
            "ratio": col("price") / col("previous_price"),
            "change_percentage": percent_change("previous_price", "price"),
        }
    )


def month_closes(prices: DataFrame) -> DataFrame:
    """Return each symbol's last close in each calendar month."""
    return (
        select_valid_quotes(prices)
        .groupBy("symbol", month_start("price_date").alias("month_start"))
        .agg(F.max(struct("price_date", "price"))["price"].alias("price"))
    )


def monthly_close_pairs(prices: DataFrame) -> DataFrame:
    """Pair each monthly close (``end_price``) with the previous calendar month's close, if any."""
    window = symbol_window("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    months = month_closes(prices).select(
        "month_start",
        "symbol",
        when(is_consecutive, lag("price").over(window)).alias("start_price"),
        col("price").alias("end_price"),
    )
    return months.withColumn("ratio", col("end_price") / col("start_price"))


def monthly_moves(prices: DataFrame) -> DataFrame:
    """Return the rows of ``monthly_close_pairs`` that have both a start and an end price."""
    return monthly_close_pairs(prices).filter(col("start_price").isNotNull())
