"""Date and time expressions that do not depend on the session's time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    lit,
    month,
    trunc,
    when,
    year,
)

DAYS_PER_YEAR = 365

# Maximum lookback supported by the quote service.
HISTORY_YEARS = 2

_MILLIS_PER_DAY = 86_400_000
_EPOCH = date(1970, 1, 1)


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a null of date type if ``day`` is None."""
    return lit(day.isoformat() if day else None).cast("date")


def is_in_dates(column: str, dates: Iterable[date | None]) -> Column:
    """Check whether a date column is in ``dates``, in a form that allows predicate pushdown."""
    return col(column).isin([date_literal(day) for day in dates])


def window_start(run_day: Column) -> Column:
    """Return the earliest date a run requests; 29 February falls back to the 28th."""
    return add_months(run_day, -12 * HISTORY_YEARS)


def window_end(run_day: Column) -> Column:
    """Return the latest date a run requests: the previous day, whose closing price is final."""
    return date_sub(run_day, 1)


def month_start(day: Column | str) -> Column:
    """Truncate ``day`` to the first day of its month."""
    return trunc(day, "month")


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def utc_date(epoch_millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, or null outside the years 1 to 9999."""
    epoch_days = floor(epoch_millis / _MILLIS_PER_DAY)
    in_range = epoch_days.between((date.min - _EPOCH).days, (date.max - _EPOCH).days)
    return when(in_range, date_from_unix_date(epoch_days.try_cast("int")))


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to fractional seconds since the Unix epoch."""
    since_epoch = timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return since_epoch.cast("decimal(18, 6)").cast("double")
