"""Version history of closing prices revised by the quote service."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from stakeline.functions.dates import epoch_seconds
from stakeline.functions.money import percent_change, to_cents
from stakeline.operators.calendar import Span
from stakeline.operators.joins import join_salted
from stakeline.operators.quotes import FETCH_ORDER, REQUEST_KEY, is_usable, read_quotes
from stakeline.operators.ranges import (
    compute_quantile_cuts,
    build_range_edges,
    with_range,
)
from stakeline.operators.ranking import rank_descending
from stakeline.operators.skew import estimate_hot_key_shards
from stakeline.operators.tickers import period_covers, build_ticker_periods
from stakeline.workspace import materialize

_SLICE_KEY = (*REQUEST_KEY, "slice")
_VERSION_COLUMNS = (*REQUEST_KEY, "version", "price", "valid_from", "valid_to")


def build_close_versions(responses: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of the close for each ticker and date.

    Each run of consecutive equal closes becomes one row with its validity interval. A frequently
    polled ticker can have too many responses on one date for a single task. For these hot keys,
    runs are found within time slices and then merged using one summary row per slice.
    """
    observations = materialize(
        read_quotes(responses)
        .filter(is_usable())
        .groupBy(*REQUEST_KEY, col("fetched_at").alias("valid_from"))
        .agg(max_by("close", "response_id").alias("price"))
    )
    shard_count = estimate_hot_key_shards(observations, REQUEST_KEY)
    if shard_count is None:
        return _build_unsliced_versions(observations)
    hot_key_versions = _build_sliced_versions(observations.filter(shard_count > 1))
    return _build_unsliced_versions(observations.filter(shard_count == 1)).unionByName(
        hot_key_versions
    )


def _build_unsliced_versions(observations: DataFrame) -> DataFrame:
    return (
        _find_price_runs(observations, REQUEST_KEY)
        .withColumnRenamed("run_no", "version")
        .select(*_VERSION_COLUMNS)
    )


def _build_sliced_versions(observations: DataFrame) -> DataFrame:
    fetch_time = epoch_seconds(col("valid_from"))
    edges = build_range_edges(compute_quantile_cuts(observations, fetch_time))
    runs = _find_price_runs(
        with_range(observations, fetch_time, edges, "slice"), _SLICE_KEY
    )
    runs_with_boundaries = runs.join(
        _compute_slice_boundaries(runs), list(_SLICE_KEY), "left"
    )
    version = col("runs_before") + col("run_no") - col("carried")
    return (
        runs_with_boundaries.filter(col("run_no") > col("carried"))
        .withColumn("version", version.cast("int"))
        .withColumn("valid_to", coalesce("valid_to", "next_change"))
        .select(*_VERSION_COLUMNS)
    )


def _find_price_runs(
    observations: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Find runs of consecutive equal prices, treating each window partition independently."""
    window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    starts_run = ~col("price").eqNullSafe(lag("price").over(window))
    run_starts = observations.withColumn("starts_run", starts_run).filter("starts_run")
    return run_starts.withColumns(
        {
            "run_no": row_number().over(window),
            "valid_to": lead("valid_from").over(window),
        }
    )


def _compute_slice_boundaries(runs: DataFrame) -> DataFrame:
    """Compute each slice's version offset and next price change, to merge runs across slices.

    ``carried`` is 1 if the slice's first run continues the last run of the previous slice.
    """
    slices = runs.groupBy(*_SLICE_KEY).agg(
        count("*").alias("runs"),
        min_by("price", "run_no").alias("first_price"),
        max_by("price", "run_no").alias("last_price"),
        F.min("valid_from").alias("first_start"),
        F.min("valid_to").alias("second_start"),
    )
    by_request = Window.partitionBy(*REQUEST_KEY)
    continues_run = col("first_price").eqNullSafe(
        lag("last_price").over(by_request.orderBy("slice"))
    )
    preceding_window = by_request.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = by_request.orderBy(desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = col("carried")
    first_change = when(carried == 1, col("second_start")).otherwise(col("first_start"))
    return slices.withColumn("carried", continues_run.cast("int")).select(
        *_SLICE_KEY,
        "carried",
        coalesce(F.sum(col("runs") - carried).over(preceding_window), lit(0)).alias(
            "runs_before"
        ),
        F.min(first_change).over(following_window).alias("next_change"),
    )


def compare_revisions(
    instruments: DataFrame, ticker_changes: DataFrame, responses: DataFrame, span: Span
) -> DataFrame:
    """Compute each instrument's price change and rank over ``span`` from first and latest quotes.

    The difference shows how reliable a comparison based on the first available closes is. Only
    instruments with a close on both dates are included. The latest ranks match the daily job's.
    """
    start, end = span.literals()
    quotes = read_quotes(responses.filter(col("request_date").isin(start, end))).filter(
        is_usable()
    )
    closes = quotes.groupBy(*REQUEST_KEY).agg(
        to_cents(min_by("close", struct(*FETCH_ORDER))).alias("first"),
        to_cents(max_by("close", struct(*FETCH_ORDER))).alias("latest"),
    )

    def build_change_struct(revision: str) -> Column:
        start_price, end_price = (
            F.max(when(col("request_date") == day, col(revision)))
            for day in (start, end)
        )
        change = percent_change(start_price, end_price)
        return struct(lit(revision).alias("answers"), change.alias("change"))

    price_changes = (
        closes.join(build_ticker_periods(instruments, ticker_changes), "ticker")
        .filter(period_covers("request_date"))
        .groupBy("symbol")
        .agg(
            array(build_change_struct("first"), build_change_struct("latest")).alias(
                "readings"
            )
        )
        .select("symbol", inline("readings"))
        .dropna()
    )
    instrument_changes = join_salted(
        instruments, price_changes, ["symbol"], deal_by="company_name"
    )
    return (
        rank_descending(instrument_changes, "change", ["answers"])
        .groupBy("company_name", "symbol")
        .pivot("answers", ["first", "latest"])
        .agg(F.max("change").alias("change_percentage"), F.max("rank").alias("rank"))
    )
