"""Valuation of portfolios, each with its own investment amounts and purchase dates.

Prices are computed per symbol, so the work per key is bounded by the number of dates. Holdings are
matched to prices in one salted join and then only summed, so neither a popular symbol nor a large
portfolio is concentrated in a single task.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_max,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    exp,
    first,
    flatten,
    last,
    last_day,
    lead,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from stakeline.functions.dates import DAYS_PER_YEAR, is_in_dates, month_diff
from stakeline.functions.money import shares_bought
from stakeline.operators.calendar import Span, distinct_dates
from stakeline.operators.closes import (
    repartition_by_symbol,
    close_date_span,
    daily_closes,
    month_closes,
    select_valid_quotes,
    symbol_window,
)
from stakeline.operators.joins import join_salted
from stakeline.operators.skew import spread

_ORDER_KEY = ("symbol", "bought_on")

# Search bounds for the annual growth factor, and the iterations needed to reach double precision.
_FACTOR_BOUNDS = (0.01, 100.0)
_BISECTION_ITERATIONS = 52


def fill_orders(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the fill price and the latest close for each symbol and order date.

    An order fills at the first close on or after its date. This as-of join is implemented by
    unioning the order dates with each symbol's price history.
    """
    orders = holdings.filter(col("symbol").isNotNull()).select(
        "symbol", col("bought_on").alias("price_date")
    )
    timeline = repartition_by_symbol(daily_closes(prices)).unionByName(
        repartition_by_symbol(orders.distinct()), allowMissingColumns=True
    )
    lookahead_window = Window.partitionBy("symbol").orderBy(desc("price_date"))
    close_date = when(col("price").isNotNull(), col("price_date"))
    matched = timeline.select(
        "symbol",
        col("price_date").alias("bought_on"),
        F.min(close_date).over(lookahead_window).alias("purchase_date"),
        last("price", ignorenulls=True).over(lookahead_window).alias("purchase_price"),
        F.max(close_date).over(lookahead_window).alias("last_date"),
        first("price", ignorenulls=True).over(lookahead_window).alias("last_price"),
        col("price").isNull().alias("ordered"),
    )
    return matched.filter(col("ordered") & col("purchase_date").isNotNull()).drop(
        "ordered"
    )


def _compute_shares() -> Column:
    stake = col("initial_investment")
    return when(stake > 0, shares_bought(stake, "purchase_price"))


def get_filled_lots(holdings: DataFrame, fills: DataFrame) -> DataFrame:
    """Return the filled holdings, with their ``shares`` and the columns of ``fill_orders``."""
    funded = holdings.filter(
        (col("initial_investment") > 0) & col("symbol").isNotNull()
    )
    return join_salted(funded, fills, _ORDER_KEY, deal_by="holding_id").withColumn(
        "shares", _compute_shares()
    )


def value_portfolios(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each portfolio's cost, latest value, and counts of priced and unpriced holdings."""
    fills = fill_orders(holdings, prices)
    lots = join_salted(holdings, fills, _ORDER_KEY, "left", deal_by="holding_id")
    is_priced = _compute_shares().isNotNull()

    def sum_priced(amount: Column) -> Column:
        return F.sum(when(is_priced, amount).otherwise(0.0))

    return (
        lots.groupBy("portfolio_id")
        .agg(
            count_if(is_priced).alias("priced_holdings"),
            count_if(~is_priced).alias("unpriced_holdings"),
            sum_priced(col("initial_investment")).alias("initial_total"),
            sum_priced(_compute_shares() * col("last_price")).alias("current_total"),
        )
        .withColumn("growth_factor", try_divide("current_total", "initial_total"))
    )


def get_month_end_prices(prices: DataFrame, last_month: Column) -> DataFrame:
    """Return forward-filled month-end prices per symbol, from ``first_month`` to ``last_month``."""
    next_month = lead("month_start").over(symbol_window("month_start"))
    months_to_fill = month_diff(
        "month_start", coalesce(next_month, add_months(last_month, 1))
    )
    runs = month_closes(prices).withColumn("run", array_repeat("price", months_to_fill))
    ordered = sort_array(collect_list(struct("month_start", "run")))
    return runs.groupBy("symbol").agg(
        F.min("month_start").alias("first_month"),
        flatten(ordered["run"]).alias("month_prices"),
    )


def build_month_end_statements(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the holding count, cost basis and market value per portfolio and month end."""
    quoted_months = select_valid_quotes(prices).select(
        last_day("price_date").alias("month_end")
    )
    month_ends = distinct_dates(quoted_months, "month_end")
    _, last_month = Span.of(month_ends).literals()
    fills = fill_orders(holdings, prices).join(
        get_month_end_prices(prices, last_month), "symbol"
    )
    prices_since_purchase = F.slice(
        "month_prices",
        month_diff("first_month", "purchase_date") + 1,
        array_size("month_prices"),
    )
    month_end = last_day(add_months("purchase_date", col("months_held")))
    return (
        get_filled_lots(holdings, fills)
        .select("*", posexplode(prices_since_purchase).alias("months_held", "price"))
        .groupBy("portfolio_id", month_end.alias("month_end"))
        .agg(
            count("*").alias("held"),
            F.sum("initial_investment").alias("invested"),
            F.sum(col("shares") * col("price")).alias("total_value"),
        )
        .filter(is_in_dates("month_end", month_ends))
    )


def compute_annual_yields(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each portfolio's money-weighted annual growth factor (1 + IRR).

    Investments are first summed by purchase date, so a portfolio has at most one cash flow per date.
    """
    _, end = close_date_span(prices).literals()
    years_held = datediff(end, "purchase_date") / DAYS_PER_YEAR
    cash_flows = (
        get_filled_lots(holdings, fill_orders(holdings, prices))
        .groupBy("portfolio_id", years_held.alias("years"))
        .agg(
            F.sum("initial_investment").alias("stake"),
            F.sum(col("shares") * col("last_price")).alias("value"),
        )
    )
    portfolios = cash_flows.groupBy("portfolio_id").agg(
        F.sum("value").alias("current_total"),
        sort_array(collect_list(struct("years", "stake"))).alias("flows"),
    )
    factor = _solve_growth_factor(col("flows"), col("current_total"))
    return spread(portfolios).select(
        "portfolio_id", "current_total", factor.alias("annual_factor")
    )


def _solve_growth_factor(cash_flows: Column, target: Column) -> Column:
    """Solve sum(stake * factor ^ years) = target by bisecting the factor's logarithm."""

    def future_value(rate: Column | float) -> Column:
        return aggregate(
            cash_flows,
            lit(0.0),
            lambda acc, flow: acc + flow.stake * exp(flow.years * rate),
        )

    def refine_rate(rate: Column, step: Column) -> Column:
        return when(future_value(rate + step) <= target, rate + step).otherwise(rate)

    low, high = map(math.log, _FACTOR_BOUNDS)
    iterations = sequence(lit(1), lit(_BISECTION_ITERATIONS))
    steps = transform(iterations, lambda n: (high - low) / F.pow(2.0, n))
    is_solvable = (array_max(cash_flows["years"]) > 0) & target.between(
        future_value(low), future_value(high)
    )
    return when(is_solvable, exp(aggregate(steps, lit(low), refine_rate)))
