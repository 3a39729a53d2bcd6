"""Parse the quote service's single-day responses into instrument closing prices."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from stakeline.functions.dates import date_literal
from stakeline.functions.money import to_cents
from stakeline.functions.payloads import HTTP_OK, HTTP_THROTTLED, parse_body
from stakeline.operators.joins import join_salted
from stakeline.operators.latest import get_latest_per_key
from stakeline.operators.tickers import (
    apply_renames,
    period_covers,
    build_ticker_periods,
)
from stakeline.schemas import PRICES
from stakeline.workspace import materialize

REQUEST_KEY = ("ticker", "request_date")
FETCH_ORDER = ("fetched_at", "response_id")
OUTCOMES = ("usable", "throttled", "failed", "malformed", "no_close", "no_results")


def with_bars(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each response body with ``parse_body``, adding ``is_json`` and ``bars`` columns."""
    # The generator blocks predicate pushdown, which would otherwise parse every body again.
    return responses.select("*", inline(array(parse_body(col("body"), fields))))


def read_quotes(responses: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Add each response's ``close``, any ``extra_fields`` of its first bar, and its ``outcome``.

    A response is 'usable' if it has a close, regardless of HTTP status. The others are 'throttled',
    'failed', 'malformed', or valid JSON with 'no_results' or 'no_close'.
    """
    bar = get("bars", 0)
    outcome = (
        when(bar["c"].isNotNull(), "usable")
        .when(col("http_status") == HTTP_THROTTLED, "throttled")
        .when(~col("http_status").eqNullSafe(HTTP_OK), "failed")
        .when(~col("is_json"), "malformed")
        .when(array_size("bars") > 0, "no_close")
        .otherwise("no_results")
    )
    return with_bars(responses, ["c", *extra_fields]).select(
        *responses.columns,
        bar["c"].alias("close"),
        *[bar[name].alias(name) for name in extra_fields],
        outcome.alias("outcome"),
    )


def is_usable() -> Column:
    """Return a predicate for ``read_quotes`` rows that have a close."""
    return col("close").isNotNull()


def compact_quotes(responses: DataFrame) -> DataFrame:
    """Compact ``read_quotes`` output for storage, keeping the body only for unusable responses."""
    return read_quotes(responses).withColumn("body", when(~is_usable(), col("body")))


def get_latest_closes(quotes: DataFrame, by: str = "ticker") -> DataFrame:
    """Return the latest usable ``price``, to the cent, per ``by`` and ``price_date``."""
    closes = quotes.filter(is_usable()).select(
        by, col("request_date").alias("price_date"), *FETCH_ORDER, "close"
    )
    latest = get_latest_per_key(closes, [by, "price_date"], FETCH_ORDER)
    return latest.withColumn("price", to_cents("close")).drop("close")


def with_symbol(responses: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each response's current ``symbol``, mapping a renamed ticker's history to its new name.

    The lookup may scan its input twice, so apply it before parsing or after materializing.
    """
    return apply_renames(responses, changes, "ticker", "request_date")


def get_request_prices(quotes: DataFrame) -> DataFrame:
    """Return the latest ``price`` per requested ticker and date, or null if no attempt had one."""
    return quotes.groupBy(*REQUEST_KEY).agg(_latest_price().alias("price"))


def price_instruments(
    instruments: DataFrame, changes: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Build price table rows by joining instruments to closes on the ticker valid on each date."""
    periods = build_ticker_periods(instruments, changes)
    listings = materialize(
        join_salted(instruments, periods, ["symbol"], deal_by="company_name")
    )
    priced = join_salted(
        listings, get_latest_closes(quotes), ["ticker"], deal_by="company_name"
    )
    return priced.filter(period_covers("price_date")).select(PRICES.names)


def resolve_request_outcomes(
    instruments: DataFrame,
    changes: DataFrame,
    responses: DataFrame,
    dates: Sequence[date],
) -> DataFrame:
    """Return a row per instrument and date, with its ``price`` or the ``reason`` it is missing."""
    days = [date_literal(day) for day in sorted(set(dates))]

    def explode_dates(df: DataFrame) -> DataFrame:
        return df.withColumn("request_date", explode(array(days).cast("array<date>")))

    requests = explode_dates(build_ticker_periods(instruments, changes)).filter(
        period_covers("request_date")
    )
    attempts = _summarize_attempts(
        read_quotes(responses.filter(col("request_date").isin(days)))
    )
    outcomes = join_salted(
        explode_dates(instruments),
        requests.join(attempts, list(REQUEST_KEY), "left"),
        ["symbol", "request_date"],
        "left",
        deal_by="company_name",
    )
    reason = (
        when(col("price").isNotNull(), None)
        .when(col("symbol").isNull(), "no_symbol")
        .when(col("attempts").isNull(), "no_response")
        .when(col("last_outcome") == "no_results", "no_close")
        .otherwise(col("last_outcome"))
    )
    return outcomes.select(
        *instruments.columns,
        "request_date",
        "ticker",
        coalesce("attempts", lit(0)).alias("attempts"),
        "price",
        reason.alias("reason"),
    )


def _summarize_attempts(quotes: DataFrame) -> DataFrame:
    attempts = quotes.select(*REQUEST_KEY, *FETCH_ORDER, "close", "outcome").distinct()
    return attempts.groupBy(*REQUEST_KEY).agg(
        count("*").alias("attempts"),
        _latest_price().alias("price"),
        max_by("outcome", struct(*FETCH_ORDER)).alias("last_outcome"),
    )


def _latest_price() -> Column:
    return to_cents(max_by("close", when(is_usable(), struct(*FETCH_ORDER))))
