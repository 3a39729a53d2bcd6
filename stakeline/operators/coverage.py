"""Diagnose why symbols are missing from the comparison results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from stakeline.operators.calendar import date_span
from stakeline.operators.comparison import value_endpoints
from stakeline.operators.joins import join_salted
from stakeline.operators.tickers import apply_renames, flatten_ticker_changes
from stakeline.workspace import materialize


def check_coverage(
    instruments: DataFrame, prices: DataFrame, changes: DataFrame
) -> DataFrame:
    """Report the date range, ``is_listed`` flag and ``status`` of each tracked or stored symbol.

    The status is 'compared' if and only if the comparison yields a percentage change for at least
    one of the symbol's positions. Otherwise it is the first reason that applies:

    - 'zero_price': a position has start and end prices, but the start price is zero.
    - 'split_by_stake', 'split_by_name': the start and end prices belong to different positions.
    - 'null_price': rows exist on both dates, but the price is null on at least one.
    - 'split_by_ticker': both dates are covered only when the company's other tickers are included.
    - 'never_priced', 'starts_late', 'ends_early': even the company's tickers combined do not cover
      both dates.
    """
    span = date_span(prices)
    start, end = span.literals()
    priced = value_endpoints(prices, span).dropna(
        how="all", subset=["start_price", "end_price"]
    )
    tracked = apply_renames(instruments.select("symbol"), changes).withColumn(
        "is_listed", lit(True)
    )
    combined = prices.select("symbol", "price_date")
    for df in (priced, tracked):
        combined = combined.unionByName(df, allowMissingColumns=True)

    starts_at_zero = (col("start_price") == 0) & col("end_price").isNotNull()
    has_both_prices = (count("start_price") > 0) & (count("end_price") > 0)
    stakes_differ = F.min("initial_investment") != F.max("initial_investment")
    ticker_status = (
        when(count("change_percentage") > 0, "compared")
        .when(bool_or(starts_at_zero), "zero_price")
        .when(has_both_prices & stakes_differ, "split_by_stake")
        .when(has_both_prices, "split_by_name")
        .when(
            (F.min("price_date") == start) & (F.max("price_date") == end), "null_price"
        )
    )
    tickers = (
        combined.dropna(subset="symbol")
        .groupBy(col("symbol").alias("ticker"))
        .agg(
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
            (count("is_listed") > 0).alias("is_listed"),
            ticker_status.alias("status"),
        )
    )
    tickers = materialize(
        apply_renames(materialize(tickers), flatten_ticker_changes(changes), "ticker")
    )

    company_status = (
        when(F.min("first_date").isNull(), "never_priced")
        .when(F.min("first_date") > start, "starts_late")
        .when(F.max("last_date") < end, "ends_early")
        .otherwise("split_by_ticker")
    )
    companies = tickers.groupBy("symbol").agg(company_status.alias("company_status"))
    return join_salted(tickers, companies, ["symbol"], deal_by="ticker").select(
        col("ticker").alias("symbol"),
        "first_date",
        "last_date",
        "is_listed",
        coalesce("status", "company_status").alias("status"),
    )
