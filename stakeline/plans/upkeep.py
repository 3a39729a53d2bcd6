"""Price table maintenance plans. Each plan modifies a copy of the table and reads it back."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from stakeline.jobs import compaction, csv_store, maintenance
from stakeline.operators.calendar import join_per_date
from stakeline.plans.inputs import stage_price_table_in_two_loads, stage_price_table
from stakeline.sources.csv_files import write_csv
from stakeline.sources.tables import read_table, repartition_small_scan
from stakeline.workspace import materialize, new_scratch_path


def date_batch_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the update batches in order, overwriting the date partitions in each batch."""
    table = stage_price_table(spark, data_dir, new_scratch_path(spark, "batch-replace"))
    maintenance.overwrite_dates_by_batch(
        table, read_table(spark, data_dir, "price_updates")
    )
    return table.read()


def price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the price updates by symbol and date, preserving other rows in those partitions."""
    scratch_dir = new_scratch_path(spark, "upsert")
    table = stage_price_table(spark, data_dir, f"{scratch_dir}/prices")
    updates = read_table(spark, data_dir, "price_updates")
    maintenance.upsert_prices(table, updates, f"{scratch_dir}/rejects")
    return table.read()


def price_table_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates from repeated loads so that comparisons do not double-count prices."""
    table = stage_price_table(spark, data_dir, new_scratch_path(spark, "dedup"))
    maintenance.remove_duplicates(table)
    return table.read()


def price_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small files and return all rows with per-partition file counts before and after."""
    table = stage_price_table_in_two_loads(
        spark, data_dir, new_scratch_path(spark, "compaction")
    )

    def count_files(alias: str) -> DataFrame:
        return materialize(
            table.data_files().groupBy("price_date").agg(count("*").alias(alias))
        )

    counts_before = count_files("files_before")
    compaction.compact(table)
    with_counts = join_per_date(
        join_per_date(table.read(), counts_before), count_files("files_after")
    )
    return with_counts.select(*table.schema.names, "files_before", "files_after")


def restate_renamed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate each renamed company's full price history under its new symbol."""
    table = stage_price_table(spark, data_dir, new_scratch_path(spark, "restate"))
    maintenance.restate_symbols(table, read_table(spark, data_dir, "ticker_changes"))
    return table.read()


def redate_latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct a load dated one day late by moving the latest partition back one day."""
    table = stage_price_table(spark, data_dir, new_scratch_path(spark, "redate"))
    if latest_date := table.span().last:
        maintenance.move_date(table, latest_date, latest_date - timedelta(days=1))
    return table.read()


def csv_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store prices as CSV, add updates outside their date range, and export with a row index."""
    scratch_dir = new_scratch_path(spark, "csv-store")
    write_csv(
        repartition_small_scan(read_table(spark, data_dir, "daily_prices")),
        f"{scratch_dir}/store",
    )
    updates = read_table(spark, data_dir, "price_updates")
    csv_store.refresh_csv_store(
        f"{scratch_dir}/store",
        updates,
        f"{scratch_dir}/parquet",
        f"{scratch_dir}/export",
    )
    return csv_store.read_export(spark, f"{scratch_dir}/export")
