"""Parse date range responses into one close per symbol and date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    posexplode_outer,
    struct,
    unix_date,
    when,
)

from stakeline.functions.dates import date_literal, utc_date
from stakeline.functions.money import to_cents
from stakeline.operators.quotes import with_bars
from stakeline.operators.tickers import renamed_symbol, with_ticker_change

# First date covered by the full price history.
HISTORY_START = date(2019, 1, 1)


def parse_range_responses(responses: DataFrame, changes: DataFrame) -> DataFrame:
    """Parse ``bars`` and join ticker changes, keeping the body only for responses with no bars.

    Ticker changes are joined before exploding, so the lookup runs once per response rather than
    for each of its hundreds of bars.
    """
    parsed_responses = with_bars(
        with_ticker_change(responses, changes, "ticker"), ["t", "c"]
    )
    has_bars = coalesce(array_size("bars") > 0, lit(False))
    return parsed_responses.withColumn("body", when(~has_bars, col("body")))


def find_invalid_bars(parsed_responses: DataFrame) -> DataFrame:
    """Return invalid bars (by ``position``) and responses (with ``body``) and their ``fault``."""
    error_reason = (
        when(~col("is_json"), "unreadable")
        .when(col("position").isNull(), "no_results")
        .when(col("price_date").isNull(), "bad_time")
        .when(col("close").isNull(), "bad_close")
    )
    bars = (
        _explode_bars(parsed_responses)
        .withColumn("fault", error_reason)
        .filter(col("fault").isNotNull())
    )
    return bars.select(
        "history_id", "ticker", "fetched_at", "position", "fault", "body"
    )


def get_valid_bars(
    parsed_responses: DataFrame, since: date = HISTORY_START
) -> DataFrame:
    """Return valid bars dated on or after ``since``, with ticker renames applied."""
    is_valid = col("close").isNotNull() & (col("price_date") >= date_literal(since))
    # Deduplication priority for a date: the latest response, then the first bar within it.
    recency = struct("fetched_at", "history_id", (-col("position")).alias("first"))
    return (
        _explode_bars(parsed_responses)
        .filter(is_valid)
        .withColumns(
            {"symbol": renamed_symbol("ticker", as_of="price_date"), "recency": recency}
        )
        .select("symbol", "price_date", "close", "recency")
    )


def _explode_bars(parsed_responses: DataFrame) -> DataFrame:
    bars = parsed_responses.select(
        "*", posexplode_outer("bars").alias("position", "bar")
    )
    return bars.withColumns(
        {"price_date": utc_date(col("bar.t")), "close": col("bar.c")}
    )


def history_closes(bars: DataFrame) -> DataFrame:
    """Deduplicate the output of ``get_valid_bars`` to one ``price`` per symbol and date."""
    price = to_cents(max_by("close", "recency"))
    return bars.groupBy("symbol", "price_date").agg(price.alias("price"))


def first_and_last_closes(bars: DataFrame) -> DataFrame:
    """Return each symbol's first and last ``history_closes`` row without shuffling the rest."""
    bar = struct("price_date", "close")
    endpoints = bars.groupBy("symbol").agg(
        max_by(bar, struct(-unix_date("price_date"), "recency")).alias("first"),
        max_by(bar, struct("price_date", "recency")).alias("last"),
    )
    return endpoints.select(
        "symbol", inline(array_distinct(array("first", "last")))
    ).select("symbol", "price_date", to_cents("close").alias("price"))
