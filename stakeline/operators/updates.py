"""Validation, deduplication and parsing of incoming update batches and price file lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from stakeline.functions.text import parse_date, parse_number
from stakeline.operators.calendar import Span
from stakeline.operators.latest import get_latest_per_key
from stakeline.schemas import PRICES

UPDATE_KEY = ("symbol", "price_date")
UPDATE_ORDER = ("batch_no", "issued_at", "update_id")


def is_complete_update() -> Column:
    """Check whether an update has the non-null symbol and price required for a merge."""
    return col("symbol").isNotNull() & col("price").isNotNull()


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each symbol and date, in the price table schema."""
    return get_latest_per_key(updates, UPDATE_KEY, UPDATE_ORDER).select(PRICES.names)


def filter_outside_span(df: DataFrame, stored_span: Span) -> DataFrame:
    """Return the rows dated outside ``stored_span``, or all rows if the span is empty."""
    if stored_span.first is None:
        return df
    return df.filter(~col("price_date").between(*stored_span.literals()))


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Parse price file fields into typed columns; ``status`` is a line's first error, or ``ok``."""
    parsed = lines.withColumns(
        {
            "initial_investment": parse_number(col("initial_investment")),
            "price_date": parse_date(col("date")),
            "price": parse_number(col("price")),
        }
    )
    status = (
        when(~col("well_formed"), "bad_shape")
        .when(col("initial_investment").isNull(), "bad_stake")
        .when(col("price_date").isNull(), "bad_date")
        .when(col("price").isNull(), "bad_price")
        .otherwise("ok")
    )
    return parsed.select("file_name", *PRICES.names, status.alias("status"), "line")
