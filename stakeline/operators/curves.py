"""Equal-weight portfolio values over time and by purchase date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    first,
    lead,
    lit,
    product,
    struct,
    when,
)

from stakeline.functions.money import DEFAULT_STAKE, percent_change, stake_value
from stakeline.operators.calendar import date_sequence
from stakeline.operators.closes import (
    close_date_span,
    closes_on,
    daily_closes,
    monthly_close_pairs,
    symbol_window,
)


def buy_and_hold_curve(prices: DataFrame, stake: float = DEFAULT_STAKE) -> DataFrame:
    """Compute the daily value of investing ``stake`` in every symbol quoted on the first date.

    Each close is forward-filled until the symbol's next one. Values are aggregated per interval
    before the intervals are exploded into days, which avoids building a full symbol-by-date table.
    """
    start, end = close_date_span(prices).literals()
    window = symbol_window()
    purchase_price = first(when(col("price_date") == start, col("price"))).over(window)
    position_values = daily_closes(prices).select(
        col("price_date").alias("quoted_on"),
        coalesce(date_sub(lead("price_date").over(window), 1), end).alias("until"),
        stake_value(stake, purchase_price, "price").alias("value"),
    )
    intervals = position_values.groupBy("quoted_on", "until").agg(
        count("value").alias("held"), F.sum("value").alias("value")
    )
    is_quote_date = col("quoted_on") == col("price_date")
    return (
        intervals.withColumn(
            "price_date", explode(date_sequence(col("quoted_on"), col("until")))
        )
        .groupBy("price_date")
        .agg(
            F.sum("held").alias("positions"),
            F.sum(when(is_quote_date, col("held"))).alias("quoted_positions"),
            F.sum("value").alias("total_value"),
        )
        .filter(col("quoted_positions").isNotNull())
    )


def outcomes_by_start_date(
    prices: DataFrame, stake: float = DEFAULT_STAKE
) -> DataFrame:
    """Compute the top performer and final equal-weight portfolio value for each purchase date."""
    _, end = close_date_span(prices).literals()
    start_closes = daily_closes(prices).filter(col("price_date") < end)
    change = percent_change("price", "end_price")
    return (
        start_closes.join(closes_on(prices, end, "end_price"), "symbol")
        .groupBy(col("price_date").alias("start_date"))
        .agg(
            count("*").alias("positions"),
            (count("*") * float(stake)).alias("initial_total"),
            F.sum(stake_value(stake, "price", "end_price")).alias("current_total"),
            F.min(struct(-change, "symbol"))["symbol"].alias("winner_symbol"),
            F.max(change).alias("winner_change_percentage"),
        )
    )


def rebalanced_curve(prices: DataFrame, capital: float = 1_000_000.0) -> DataFrame:
    """Compute the monthly value of ``capital`` when rebalanced to equal weights every month."""
    months = (
        monthly_close_pairs(prices)
        .groupBy("month_start")
        .agg(
            count("ratio").alias("positions"),
            coalesce(avg("ratio"), lit(1.0)).alias("growth_factor"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    cumulative_growth = product("growth_factor").over(Window.orderBy("month_start"))
    return months.withColumn("total_value", capital * cumulative_growth)
