"""Investment arithmetic. A null operand or a zero divisor returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, try_subtract, try_sum, when

# Default amount invested in each instrument.
DEFAULT_STAKE = 10_000.0

# Up to 10^12 amounts below this limit can be summed without overflowing decimal(38, 8).
_EXACT_AMOUNT_LIMIT = 1e18


def _to_column(value: Column | str | float) -> Column:
    return col(value) if isinstance(value, str) else lit(value)


def to_cents(amount: Column | str) -> Column:
    """Round the decimal representation to two places, half away from zero: 2.675 becomes 2.68."""
    return F.round(amount, 2)


def shares_bought(stake: Column | str | float, price: Column | str) -> Column:
    """Return the fractional number of shares that ``stake`` buys at ``price``."""
    return try_divide(_to_column(stake), price)


def stake_value(
    stake: Column | str | float, start: Column | str, end: Column | str
) -> Column:
    """Return the value at price ``end`` of a stake bought at price ``start``."""
    return shares_bought(stake, start) * _to_column(end)


def percent_change(start: Column | str, end: Column | str) -> Column:
    """Return the percentage change from ``start`` to ``end``."""
    return try_divide(try_subtract(end, start), start) * 100


def sum_money(amount: Column | str) -> Column:
    """Sum amounts as decimals so that the result does not depend on row order."""
    amount = _to_column(amount)
    exact_sum = try_sum(amount.try_cast("decimal(38, 8)")).cast("double")
    return when(F.max(F.abs(amount)) < _EXACT_AMOUNT_LIMIT, exact_sum).otherwise(
        F.sum(amount)
    )
