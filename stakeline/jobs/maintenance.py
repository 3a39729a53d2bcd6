"""Maintenance operations on the price table. Each rewrites only the affected date partitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stakeline.errors import DuplicateRowsError
from stakeline.functions.dates import date_literal
from stakeline.operators.calendar import distinct_dates, join_per_date
from stakeline.operators.comparison import POSITION
from stakeline.operators.joins import join_lookup
from stakeline.operators.quality import (
    UNIQUE_KEY,
    find_duplicate_keys,
    check_uniqueness_by_date,
)
from stakeline.operators.tickers import apply_renames, flatten_ticker_changes
from stakeline.operators.updates import (
    UPDATE_KEY,
    is_complete_update,
    get_latest_updates,
)
from stakeline.sources import files
from stakeline.sources.dated_table import DatePartitionedTable
from stakeline.sources.tables import overwrite_table
from stakeline.workspace import materialize, get_shared_root


def overwrite_dates_by_batch(table: DatePartitionedTable, updates: DataFrame) -> None:
    """Apply update batches in order, each fully overwriting the date partitions it contains."""
    spark = table.spark
    staging = files.StagingFolder(spark, get_shared_root(spark))
    updates.distinct().write.partitionBy("batch_no").parquet(staging.path)
    batches = [name for name in files.list_names(spark, staging.path) if "=" in name]
    for batch in sorted(batches, key=lambda name: int(name.partition("=")[2])):
        table.replace_dates(
            spark.read.schema(table.schema).parquet(f"{staging.path}/{batch}")
        )
    staging.discard()


def upsert_prices(
    table: DatePartitionedTable, updates: DataFrame, rejects_path: str
) -> None:
    """Upsert the latest update for each symbol and date, leaving other keys unchanged."""
    overwrite_table(updates.filter(~is_complete_update()), rejects_path)
    latest = materialize(get_latest_updates(updates.filter(is_complete_update())))

    def merge(existing: DataFrame) -> DataFrame:
        unchanged = join_lookup(
            existing, latest.select(*UPDATE_KEY), UPDATE_KEY, "left_anti"
        )
        return unchanged.unionByName(latest)

    table.rewrite_dates(distinct_dates(latest), merge)


def remove_duplicates(table: DatePartitionedTable) -> None:
    """Deduplicate by position and date, keeping the highest price."""
    table.recover()
    table.rewrite_dates(
        distinct_dates(find_duplicate_keys(table.read(), POSITION)),
        lambda df: df.groupBy(*POSITION, "price_date").agg(
            F.max("price").alias("price")
        ),
    )


def restate_symbols(table: DatePartitionedTable, ticker_changes: DataFrame) -> None:
    """Update rows that predate a ticker change to the final symbol after all later renames."""
    table.recover()
    ticker_changes = flatten_ticker_changes(ticker_changes)
    keys = table.read().select(col("symbol").alias("ticker"), "price_date")
    renamed = apply_renames(keys, ticker_changes, "ticker", "price_date")
    table.rewrite_dates(
        distinct_dates(renamed.filter(col("symbol") != col("ticker"))),
        lambda df: apply_renames(df, ticker_changes, as_of="price_date"),
    )


def move_date(table: DatePartitionedTable, wrong: date, right: date) -> None:
    """Move rows from the ``wrong`` date partition to ``right``, keeping the rows already there."""
    is_wrong = col("price_date") == date_literal(wrong)
    corrected_date = when(is_wrong, date_literal(right)).otherwise(col("price_date"))
    table.rewrite_dates(
        [wrong, right], lambda df: df.withColumn("price_date", corrected_date)
    )


def publish_unique_dates(
    prices: DataFrame,
    table: DatePartitionedTable,
    key: Sequence[str] = UNIQUE_KEY,
    strict: bool = False,
) -> DataFrame:
    """Publish the dates on which ``key`` is unique and return the check result for every date.

    A previously published partition that now fails the check is cleared. With ``strict``, a
    duplicate on any date fails the job and leaves the table unchanged.
    """
    check_results = materialize(check_uniqueness_by_date(prices, key))
    failed_dates = distinct_dates(check_results.filter("NOT passed"))
    if strict and failed_dates:
        raise DuplicateRowsError(
            f"{len(failed_dates)} dates hold duplicates, the first is {failed_dates[0]}"
        )
    valid_prices = join_per_date(
        prices, check_results.filter("passed"), how="left_semi"
    )
    table.replace_dates(valid_prices, or_clear=failed_dates)
    return table.with_row_counts(check_results, "price_date", "published_rows")
