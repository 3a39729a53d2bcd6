"""Pivot, preview and index the price table for display and export."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, when

from stakeline.functions.dates import date_literal
from stakeline.operators.joins import join_lookup
from stakeline.workspace import materialize


def pivot_dates(
    prices: DataFrame,
    keys: Sequence[str],
    dates: Sequence[date],
    value: Column,
    agg_fn: Callable[[Column], Column] = F.sum,
) -> DataFrame:
    """Pivot to one row per key and one ``d_yyyy_MM_dd`` column per date, null where missing.

    Conditional aggregation needs a single shuffle with one row per key. ``pivot`` needs two, and
    the first includes a row for every date in the table.
    """

    def aggregate_date(day: date) -> Column:
        value_on_date = when(col("price_date") == date_literal(day), value)
        return agg_fn(value_on_date).alias(f"d_{day:%Y_%m_%d}")

    return prices.groupBy(*keys).agg(*map(aggregate_date, dates))


def get_first_rows(
    df: DataFrame, order_by: Sequence[str], limit: int = 20
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, numbered from 1, without a global sort."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def preview_prices(prices: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` rows of a price table, ordered by company."""
    order_by = ("company_name", "price_date", "symbol", "initial_investment", "price")
    return get_first_rows(prices, order_by, limit)


def with_row_index(parquet_scan: DataFrame) -> DataFrame:
    """Prepend a contiguous, zero-based ``row_index`` column to a Parquet scan.

    The index is the row's position in its file plus the row count of all preceding files. This
    avoids shuffling the rows and is deterministic across task retries.
    """
    with_metadata = parquet_scan.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.row_index").alias("_position"),
    )
    file_offset = F.sum("count").over(Window.orderBy("_file")) - col("count")
    offsets = (
        with_metadata.groupBy("_file")
        .count()
        .select("_file", file_offset.alias("_offset"))
    )
    return join_lookup(with_metadata, materialize(offsets), ["_file"]).select(
        (col("_offset") + col("_position")).alias("row_index"), *parquet_scan.columns
    )
