"""Price comparisons and rankings over periods other than the table's full date range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    datediff,
    explode,
    expr,
    inline,
    lag,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    percentile_approx,
    struct,
    when,
)

from stakeline.functions.dates import DAYS_PER_YEAR, month_start
from stakeline.functions.money import DEFAULT_STAKE, percent_change, stake_value
from stakeline.operators.calendar import Span, join_per_date
from stakeline.operators.closes import (
    close_date_span,
    closes_on,
    daily_closes,
    daily_moves,
    monthly_moves,
    price_moves,
    select_valid_quotes,
    symbol_window,
)
from stakeline.operators.comparison import endpoint_rows
from stakeline.operators.ranking import rank_descending, filter_top_ranked

# Shorter price histories do not give a meaningful annualised return.
_MIN_DAYS_TO_ANNUALISE = 30


def _rank_changes(periods: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    changes = periods.withColumn(
        "change_percentage", percent_change("start_price", "end_price")
    )
    ranked = rank_descending(changes, "change_percentage", partition_by)
    return ranked.select(*changes.columns, col("rank").cast("int"))


def _with_value(periods: DataFrame, stake: float) -> DataFrame:
    return periods.withColumn(
        "current_value", stake_value(stake, "start_price", "end_price")
    )


def compare_closes(
    prices: DataFrame, span: Span, stake: float = DEFAULT_STAKE
) -> DataFrame:
    """Value and rank every symbol that has a close on the start or end date of ``span``."""
    start, end = span.literals()
    endpoint_prices = (
        endpoint_rows(select_valid_quotes(prices), span)
        .groupBy("symbol")
        .agg(
            F.max(when(col("price_date") == start, col("price"))).alias("start_price"),
            F.max(when(col("price_date") == end, col("price"))).alias("end_price"),
        )
    )
    return _rank_changes(_with_value(endpoint_prices, stake))


def compare_months(prices: DataFrame, stake: float = DEFAULT_STAKE) -> DataFrame:
    """Value and rank every symbol in each month by its month-over-month price change."""
    return _rank_changes(
        _with_value(monthly_moves(prices).drop("ratio"), stake), ["month_start"]
    )


def compare_trailing(
    prices: DataFrame, horizons: Sequence[int] = (1, 3, 6, 12)
) -> DataFrame:
    """Rank the symbols quoted on the last date by trailing return for each horizon, in months.

    A period starts at the symbol's latest close on or before its first day. A single aggregation
    finds these closes for all horizons, so only one row per symbol is shuffled.
    """
    _, end = close_date_span(prices).literals()
    close = struct(
        col("price_date").alias("start_date"), col("price").alias("start_price")
    )

    def get_start_close(months: int) -> Column:
        latest = F.max(when(col("price_date") <= add_months(end, -months), close))
        return struct(lit(months).alias("months_back"), latest.alias("start"))

    endpoint_prices = (
        select_valid_quotes(prices)
        .groupBy("symbol")
        .agg(
            array([get_start_close(months) for months in horizons]).alias("starts"),
            F.max(when(col("price_date") == end, col("price"))).alias("end_price"),
        )
    )
    periods = endpoint_prices.select("symbol", inline("starts"), "end_price").dropna()
    return _rank_changes(
        periods.select("symbol", "months_back", "start.*", "end_price"), ["months_back"]
    )


def compare_own_spans(prices: DataFrame) -> DataFrame:
    """Compute each symbol's price change between its first and last available closes."""
    start, end = close_date_span(prices).literals()
    spans = (
        daily_closes(prices)
        .groupBy("symbol")
        .agg(
            F.min("price_date").alias("first_date"),
            min_by("price", "price_date").alias("first_price"),
            F.max("price_date").alias("last_date"),
            max_by("price", "price_date").alias("last_price"),
            count("*").alias("closes"),
        )
    )
    days = datediff("last_date", "first_date")
    annual_factor = F.pow(col("last_price") / col("first_price"), DAYS_PER_YEAR / days)
    return spans.withColumns(
        {
            "change_percentage": percent_change("first_price", "last_price"),
            "annual_factor": when(days >= _MIN_DAYS_TO_ANNUALISE, annual_factor),
            "full_span": (col("first_date") == start) & (col("last_date") == end),
        }
    )


def find_leaders_since_start(prices: DataFrame) -> DataFrame:
    """Return the symbols with the highest cumulative return on each date after the first."""
    start, _ = close_date_span(prices).literals()
    later_closes = daily_closes(prices).filter(col("price_date") > start)
    changes = later_closes.join(
        closes_on(prices, start, "start_price"), "symbol"
    ).select(
        "price_date",
        "symbol",
        percent_change("start_price", "price").alias("change_percentage"),
    )
    max_changes = changes.groupBy("price_date").agg(
        F.max("change_percentage").alias("change_percentage"),
        count("*").alias("contenders"),
    )
    leaders = join_per_date(changes, max_changes, ["price_date", "change_percentage"])
    return leaders.select(*changes.columns, "contenders")


def find_top_movers(prices: DataFrame, places: int = 10) -> DataFrame:
    """Return each date's top gainers and losers relative to the previous date, including ties."""
    change = col("change_percentage")
    moves = (
        daily_moves(prices)
        .filter(change != 0)
        .select(
            "price_date",
            "symbol",
            when(change > 0, "gainer").otherwise("loser").alias("side"),
            change,
            F.abs(change).alias("size"),
        )
    )
    return filter_top_ranked(moves, "size", ["price_date", "side"], places).drop("size")


def rank_all_moves(prices: DataFrame) -> DataFrame:
    """Rank price moves globally, across all symbols and dates."""
    moves = price_moves(prices).select(
        "symbol", "price_date", "previous_date", "change_percentage"
    )
    return rank_descending(moves, "change_percentage").drop("peers")


def compute_move_quantiles(
    prices: DataFrame,
    levels: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles of each month's price moves, with rank error 1 / ``accuracy``."""
    probabilities = [level / 100 for level in levels]
    monthly_quantiles = (
        price_moves(prices)
        .groupBy(month_start("price_date").alias("month_start"))
        .agg(
            count("*").alias("changes"),
            percentile_approx("change_percentage", probabilities, accuracy).alias(
                "quantiles"
            ),
        )
    )
    by_level = explode(map_from_arrays(lit(list(levels)), "quantiles"))
    exploded = monthly_quantiles.select(
        "*", by_level.alias("level_percent", "change_percentage")
    )
    return exploded.select(
        "month_start", "level_percent", "changes", "change_percentage"
    )


def compute_quintile_transitions(prices: DataFrame) -> DataFrame:
    """Compute how often symbols transition between return quintiles in consecutive months."""
    ratios = monthly_moves(prices).select("symbol", "month_start", "ratio")
    quintile = expr("CAST(1 + 5 * (rank - 1) DIV peers AS INT)")
    window = symbol_window("month_start")
    transitions = rank_descending(ratios, "ratio", ["month_start"]).select(
        lag(quintile).over(window).alias("from_quintile"),
        quintile.alias("to_quintile"),
        (lag("month_start").over(window) == add_months("month_start", -1)).alias(
            "adjacent"
        ),
        "ratio",
    )
    transition_stats = (
        transitions.filter("adjacent")
        .groupBy("from_quintile", "to_quintile")
        .agg(count("*").alias("moves"), avg("ratio").alias("mean_next_ratio"))
    )
    share = col("moves") / F.sum("moves").over(Window.partitionBy("from_quintile"))
    return transition_stats.select(
        "from_quintile", "to_quintile", "moves", share.alias("share"), "mean_next_ratio"
    )
