"""Data quality checks and gap filling for the stored price table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    lag,
    lead,
    when,
    xxhash64,
)

from stakeline.operators.calendar import (
    join_per_date,
    explode_trading_days,
    locate_in_trading_calendar,
)
from stakeline.operators.closes import daily_closes, symbol_window
from stakeline.operators.joins import join_lookup
from stakeline.operators.quotes import get_latest_closes, read_quotes, with_symbol
from stakeline.operators.tickers import apply_renames
from stakeline.workspace import materialize

# Key columns that must be unique within a date.
UNIQUE_KEY = ("company_name",)


def find_duplicate_keys(
    prices: DataFrame, key: Sequence[str] = UNIQUE_KEY
) -> DataFrame:
    """Return the ``key`` values that occur more than once on a date, with their ``row_count``."""
    key_counts = prices.groupBy("price_date", *key).agg(count("*").alias("row_count"))
    return key_counts.filter(col("row_count") > 1)


def describe_duplicates(
    prices: DataFrame, key: Sequence[str] = UNIQUE_KEY
) -> DataFrame:
    """Return the rows of ``find_duplicate_keys`` with distinct symbol and price counts.

    One symbol indicates a duplicate load; several indicate instruments that share a name. Distinct
    counts multiply the shuffled rows, so they are computed only for keys with a duplicate hash.
    """
    hashed = prices.withColumn("_hash", xxhash64("price_date", *key))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter(col("count") > 1).select("_hash")
    )
    return (
        join_lookup(hashed, materialize(duplicate_hashes), ["_hash"], "left_semi")
        .groupBy("price_date", *key)
        .agg(
            count("*").alias("row_count"),
            count_distinct("symbol").alias("symbols"),
            count_distinct("price").alias("prices"),
        )
        .filter(col("row_count") > 1)
    )


def check_uniqueness_by_date(
    prices: DataFrame, key: Sequence[str] = UNIQUE_KEY
) -> DataFrame:
    """Return duplicate counts per date and whether the ``key`` uniqueness check ``passed``."""
    key_counts = prices.groupBy("price_date", *key).count()
    return (
        key_counts.groupBy("price_date")
        .agg(
            F.sum("count").alias("total_rows"),
            count_if(col("count") > 1).alias("duplicate_groups"),
            F.sum(col("count") - 1).alias("surplus_rows"),
        )
        .withColumn("passed", col("duplicate_groups") == 0)
    )


def reconcile(
    prices: DataFrame,
    responses: DataFrame,
    changes: DataFrame,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find mismatches between stored and latest source prices, per symbol and stored date."""
    stored = (
        apply_renames(
            prices.dropna(subset=["symbol", "price"]), changes, as_of="price_date"
        )
        .groupBy("symbol", "price_date")
        .agg(F.max("price").alias("stored_price"))
    )
    stored_dates = prices.select(col("price_date").alias("request_date")).distinct()
    in_scope = join_per_date(responses, stored_dates, "request_date", "left_semi")
    source = get_latest_closes(
        read_quotes(with_symbol(in_scope, changes)), by="symbol"
    ).select("symbol", "price_date", col("price").alias("source_price"))
    finding = (
        when(col("stored_price").isNull(), "missing_in_store")
        .when(col("source_price").isNull(), "missing_in_source")
        .when(
            F.abs(col("stored_price") - col("source_price")) > tolerance,
            "price_differs",
        )
    )
    joined = stored.join(source, ["symbol", "price_date"], "full")
    return joined.withColumn("finding", finding).filter(col("finding").isNotNull())


def find_gaps(prices: DataFrame, market_days: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between consecutive closes of each symbol."""
    closes = join_per_date(
        daily_closes(prices), locate_in_trading_calendar(prices, market_days)
    )
    window = symbol_window()
    intervals = closes.select(
        "symbol",
        lag("next_open").over(window).alias("gap_from"),
        col("previous_open").alias("gap_to"),
        (col("opens_before") - lag("opens_through").over(window)).alias("missing_days"),
    )
    return intervals.filter(col("missing_days") > 0)


def forward_fill(prices: DataFrame, market_days: DataFrame) -> DataFrame:
    """Forward-fill prices for every trading day from a symbol's first close through its last."""
    next_close_date = lead("price_date").over(symbol_window())
    closes = daily_closes(prices).select(
        "symbol",
        "price",
        col("price_date").alias("quoted_on"),
        coalesce(date_sub(next_close_date, 1), "price_date").alias("stands_until"),
    )
    start = col("quoted_on")
    end = col("stands_until")
    filled = explode_trading_days(closes, start, end, market_days, "price_date")
    is_filled = col("quoted_on") < col("price_date")
    return filled.select(
        "symbol", "price_date", "price", "quoted_on", is_filled.alias("is_filled")
    )


def find_spikes(prices: DataFrame, factor: float = 1.5) -> DataFrame:
    """Find closes that are above or below both adjacent closes by a ratio exceeding ``factor``."""
    closes = daily_closes(prices).withColumns(
        {
            "previous_price": lag("price").over(symbol_window()),
            "next_price": lead("price").over(symbol_window()),
        }
    )
    price = col("price")
    prev_price = col("previous_price")
    next_price = col("next_price")
    is_up = (price > factor * prev_price) & (price > factor * next_price)
    is_down = (prev_price > factor * price) & (next_price > factor * price)
    direction = when(is_up, "up").otherwise("down")
    return closes.filter(is_up | is_down).withColumn("direction", direction)


def find_stale_runs(prices: DataFrame, min_closes: int = 5) -> DataFrame:
    """Find runs of at least ``min_closes`` consecutive closes at the same price."""
    has_changed = ~col("price").eqNullSafe(lag("price").over(symbol_window()))
    starts = daily_closes(prices).withColumn(
        "run_from", when(has_changed, col("price_date"))
    )
    runs = starts.withColumn("run_from", F.max("run_from").over(symbol_window()))
    return (
        runs.groupBy("symbol", "run_from")
        .agg(
            F.max("price_date").alias("run_to"),
            count("*").alias("closes"),
            F.max("price").alias("price"),
        )
        .filter(col("closes") >= min_closes)
    )
