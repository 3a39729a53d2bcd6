"""Quote feed metrics: response outcomes, retries, coverage and monthly bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_format,
    desc,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    xxhash64,
)

from stakeline.functions.dates import epoch_seconds, month_start
from stakeline.functions.payloads import HTTP_THROTTLED
from stakeline.operators.joins import join_lookup, join_salted
from stakeline.operators.latest import get_latest_per_key
from stakeline.operators.quotes import (
    FETCH_ORDER,
    OUTCOMES,
    REQUEST_KEY,
    is_usable,
    read_quotes,
)
from stakeline.workspace import materialize

# 2^14 registers give a standard error under 1%.
_SKETCH_BITS = 14


def count_outcomes(responses: DataFrame) -> DataFrame:
    """Count responses, tickers and tickers with no usable close, per date and outcome."""
    attempts = (
        read_quotes(responses).select(*REQUEST_KEY, "response_id", "outcome").distinct()
    )
    requests = attempts.groupBy(*REQUEST_KEY).agg(
        *[count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES]
    )
    return (
        requests.withColumn("unresolved", col("usable") == 0)
        .unpivot(["request_date", "unresolved"], list(OUTCOMES), "outcome", "responses")
        .filter(col("responses") > 0)
        .groupBy("request_date", "outcome")
        .agg(
            F.sum("responses").alias("responses"),
            count("*").alias("tickers"),
            count_if("unresolved").alias("unresolved_tickers"),
        )
    )


def roll_up_months(responses: DataFrame) -> DataFrame:
    """Aggregate each day's latest bar into monthly OHLCV bars per ticker."""
    fields = ("o", "h", "l", "v")
    usable_quotes = read_quotes(responses, fields).filter(is_usable())
    bars = usable_quotes.select(*REQUEST_KEY, *FETCH_ORDER, "close", *fields)
    return (
        get_latest_per_key(bars, REQUEST_KEY, FETCH_ORDER)
        .groupBy("ticker", month_start("request_date").alias("month_start"))
        .agg(
            count("*").alias("bars"),
            min_by("o", "request_date").alias("open_price"),
            F.max("h").alias("high_price"),
            F.min("l").alias("low_price"),
            max_by("close", "request_date").alias("close_price"),
            F.sum("v").alias("volume"),
        )
    )


def estimate_distinct_counts(responses: DataFrame) -> DataFrame:
    """Estimate distinct tickers and ticker-days per month and overall (labeled 'all').

    Tasks shuffle one HyperLogLog sketch per month and metric. Overall estimates come from the
    union of the monthly sketches.
    """
    months = responses.groupBy(month_start("request_date").alias("month_start")).agg(
        count("*").alias("response_rows"),
        hll_sketch_agg(xxhash64("ticker"), _SKETCH_BITS).alias("tickers"),
        hll_sketch_agg(xxhash64(*REQUEST_KEY), _SKETCH_BITS).alias("ticker_days"),
    )
    overall = months.agg(
        coalesce(F.sum("response_rows"), lit(0)).alias("response_rows"),
        hll_union_agg("tickers").alias("tickers"),
        hll_union_agg("ticker_days").alias("ticker_days"),
    )
    return months.unionByName(overall, allowMissingColumns=True).select(
        coalesce(date_format("month_start", "yyyy-MM"), lit("all")).alias(
            "period_label"
        ),
        "response_rows",
        hll_sketch_estimate("tickers").alias("tickers"),
        hll_sketch_estimate("ticker_days").alias("ticker_days"),
    )


def top_tickers_by_responses(responses: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` tickers by response count.

    ``estimated_rows`` is exact: counting is cheap because tasks shuffle only one count per ticker.
    """
    counts = responses.groupBy("ticker").agg(count("*").alias("estimated_rows"))
    top_tickers = counts.orderBy(desc("estimated_rows"), "ticker").limit(limit)
    return top_tickers.withColumn("total_rows", responses.agg(count("*")).scalar())


def to_attempts(responses: DataFrame) -> DataFrame:
    """Drop the response bodies and add ``throttled`` and ``usable`` flags."""
    return read_quotes(responses).select(
        "response_id",
        *REQUEST_KEY,
        "fetched_at",
        col("http_status").eqNullSafe(HTTP_THROTTLED).alias("throttled"),
        is_usable().alias("usable"),
    )


def match_retries(
    attempts: DataFrame, min_wait: int = 60, max_wait: int = 120
) -> DataFrame:
    """Match each throttled attempt to the first retry of the same request.

    A retry is an attempt made ``min_wait`` to ``max_wait`` seconds later. Throttled attempts with
    the same request key and timestamp share a retry, so they are deduplicated before the lookup.
    """
    join_keys = [*REQUEST_KEY, "fetched_at"]
    throttled = materialize(
        attempts.filter("throttled").select("response_id", *join_keys).distinct()
    )
    throttle_events = materialize(throttled.select(join_keys).distinct())
    retries = _match_next_retry(throttle_events, attempts, min_wait, max_wait)
    return join_salted(
        throttled, retries, join_keys, "left", deal_by="response_id"
    ).select(
        "response_id",
        *REQUEST_KEY,
        col("retry.response_id").alias("retry_id"),
        coalesce("retry.usable", lit(False)).alias("recovered"),
    )


def _match_next_retry(
    throttle_events: DataFrame, attempts: DataFrame, min_wait: int, max_wait: int
) -> DataFrame:
    """Find each throttle event's next ``retry``, if any, using a forward as-of join.

    Each event is sorted together with the attempts in the time buckets that its retry interval
    overlaps. This scales linearly with the attempts and splits a continuously polled ticker
    across partitions.
    """

    def to_time_bucket(timestamp: Column) -> Column:
        return floor(epoch_seconds(timestamp) / max(max_wait, 1))

    earliest, deadline = (
        col("fetched_at") + expr(f"INTERVAL {wait:d} SECONDS")
        for wait in (min_wait, max_wait)
    )
    buckets = explode(sequence(to_time_bucket(earliest), to_time_bucket(deadline)))
    retry_intervals = throttle_events.select(
        "*", earliest.alias("at"), buckets.alias("slot")
    )

    bucket_keys = [*REQUEST_KEY, "slot"]
    bucketed_attempts = attempts.withColumn("slot", to_time_bucket(col("fetched_at")))
    candidates = (
        join_lookup(
            bucketed_attempts,
            retry_intervals.select(bucket_keys),
            bucket_keys,
            "left_semi",
        )
        .groupBy(*bucket_keys, col("fetched_at").alias("at"))
        .agg(F.min(struct("fetched_at", "response_id", "usable")).alias("retry"))
    )
    lookahead_window = Window.partitionBy(bucket_keys).orderBy(desc("at"))
    return (
        retry_intervals.unionByName(candidates, allowMissingColumns=True)
        .withColumn("retry", F.min("retry").over(lookahead_window))
        .filter(col("retry.fetched_at") <= deadline)
        .groupBy(throttle_events.columns)
        .agg(F.min("retry").alias("retry"))
    )
