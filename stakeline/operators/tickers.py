"""Ticker renames: map old tickers to symbols, and symbols to their ticker as of a date.

Tickers are matched exactly, so one that contains a renamed ticker as a substring is unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from stakeline.operators.joins import join_lookup
from stakeline.workspace import materialize


def apply_renames(
    df: DataFrame,
    ticker_changes: DataFrame,
    ticker_col: str = "symbol",
    as_of: str | None = None,
) -> DataFrame:
    """Set ``symbol`` to the value of ``ticker_col`` after applying at most one rename.

    If the ``as_of`` date column is given, only rows dated before the change are renamed: from that
    day on, the old ticker may belong to another company.
    """
    return (
        with_ticker_change(df, ticker_changes, ticker_col)
        .withColumn("symbol", renamed_symbol(ticker_col, as_of))
        .select(*dict.fromkeys([*df.columns, "symbol"]))
    )


def with_ticker_change(
    df: DataFrame, ticker_changes: DataFrame, ticker_col: str
) -> DataFrame:
    """Add ``renamed_to`` and ``renamed_on`` for ``ticker_col``; both are null if never renamed."""
    renames = ticker_changes.select(
        col("old_symbol").alias(ticker_col),
        col("symbol").alias("renamed_to"),
        col("changed_on").alias("renamed_on"),
    )
    return join_lookup(df, renames, [ticker_col], "left")


def renamed_symbol(ticker_col: str, as_of: str | None = None) -> Column:
    """Build the symbol expression for ``apply_renames`` from ``with_ticker_change`` columns."""
    rename_applies = (
        col(as_of) < col("renamed_on") if as_of else col("renamed_on").isNotNull()
    )
    return when(rename_applies, col("renamed_to")).otherwise(col(ticker_col))


def build_ticker_periods(df: DataFrame, ticker_changes: DataFrame) -> DataFrame:
    """Return one row for every ``ticker`` that each distinct ``symbol`` in ``df`` has traded under.

    Periods run from ``valid_from`` (inclusive) to ``valid_until`` (exclusive); null means
    unbounded. A symbol's periods cover every date exactly once.
    """
    former_tickers = ticker_changes.groupBy(
        "symbol", col("changed_on").alias("valid_until")
    ).agg(F.min("old_symbol").alias("ticker"))
    by_date = Window.partitionBy("symbol").orderBy("valid_until")
    former_periods = former_tickers.withColumns(
        {
            "valid_from": lag("valid_until").over(by_date),
            "is_last": lead("valid_until").over(by_date).isNull(),
        }
    )
    prior_period = struct("ticker", "valid_from", "valid_until")
    current_period = struct(
        col("symbol").alias("ticker"),
        col("valid_until").alias("valid_from"),
        lit(None).cast("date").alias("valid_until"),
    )
    last_change_periods = when(col("is_last"), array(prior_period, current_period))
    periods = former_periods.select(
        "symbol", inline(last_change_periods.otherwise(array(prior_period)))
    )
    symbols = df.select("symbol").dropna().distinct()
    return symbols.join(periods, "symbol", "left").withColumn(
        "ticker", coalesce("ticker", "symbol")
    )


def period_covers(date_col: str) -> Column:
    """Check whether ``date_col`` falls within the row's period from ``build_ticker_periods``."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= col(date_col))
    return has_started & (
        col("valid_until").isNull() | (col(date_col) < col("valid_until"))
    )


def resolve_chains(ticker_changes: DataFrame) -> DataFrame:
    """Resolve each old ticker through all later renames to its ``current_symbol``."""
    return _build_rename_chains(ticker_changes).select(
        "old_symbol", "current_symbol", "renames", "last_changed_on"
    )


def flatten_ticker_changes(ticker_changes: DataFrame) -> DataFrame:
    """Return ticker changes that map each old ticker directly to the last symbol in its chain."""
    resolved = _build_rename_chains(ticker_changes).withColumnRenamed(
        "current_symbol", "symbol"
    )
    return resolved.select("old_symbol", "symbol", "changed_on")


def _build_rename_chains(ticker_changes: DataFrame) -> DataFrame:
    """Resolve the full rename path of each old ticker by pointer jumping.

    Each iteration joins every path to the path that starts at its end, so the longest chain takes
    log2(length) iterations. Dates must strictly increase along a path, which breaks cycles.
    """
    paths = ticker_changes.select(
        "old_symbol",
        "changed_on",
        col("symbol").alias("current_symbol"),
        lit(1).alias("renames"),
        col("changed_on").alias("last_changed_on"),
        lit(True).alias("growing"),
    )
    while not paths.filter("growing").isEmpty():
        paths = materialize(_extend_paths(paths))
    return paths


def _extend_paths(paths: DataFrame) -> DataFrame:
    next_paths = paths.select(
        col("old_symbol").alias("current_symbol"),
        struct(
            "changed_on", "current_symbol", "renames", "last_changed_on", "growing"
        ).alias("onward"),
    )
    can_extend = col("onward.changed_on") > col("last_changed_on")

    def get_next_field(name: str, default: Column) -> Column:
        return when(can_extend, col("onward")[name]).otherwise(default)

    return join_lookup(paths, next_paths, ["current_symbol"], "left").select(
        "old_symbol",
        "changed_on",
        get_next_field("current_symbol", col("current_symbol")).alias("current_symbol"),
        (col("renames") + get_next_field("renames", lit(0))).alias("renames"),
        get_next_field("last_changed_on", col("last_changed_on")).alias(
            "last_changed_on"
        ),
        get_next_field("growing", lit(False)).alias("growing"),
    )
