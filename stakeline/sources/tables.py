"""Helpers for plain Parquet tables and small DataFrames built from Python records."""

import math
from collections.abc import Iterable, Mapping
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stakeline import schemas
from stakeline.sources import files

_MIN_SPLIT_BYTES = 4 * 2**20
_MAX_FILES_TO_MEASURE = 32

INPUT_SCHEMAS = {
    "instruments": schemas.INSTRUMENTS,
    "list_files": schemas.RAW_FILES,
    "ticker_changes": schemas.TICKER_CHANGES,
    "bar_responses": schemas.BAR_RESPONSES,
    "history_responses": schemas.HISTORY_RESPONSES,
    "daily_prices": schemas.PRICES,
    "price_updates": schemas.PRICE_UPDATES,
    "price_files": schemas.RAW_FILES,
    "holdings": schemas.HOLDINGS,
    "market_days": schemas.MARKET_DAYS,
}

# Ticker changes among the largest US companies, for users without their own ticker changes table.
KNOWN_CHANGES = (
    {"old_symbol": "FB", "symbol": "META", "changed_on": date(2022, 6, 9)},
    {"old_symbol": "ANTM", "symbol": "ELV", "changed_on": date(2022, 6, 28)},
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet`` with its declared schema."""
    return read_records(spark, f"{data_dir}/{name}.parquet", INPUT_SCHEMAS[name])


def read_records(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet or JSON Lines with ``schema``, failing on any record that does not match it."""
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .format(file_format)
        .load(path)
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioning it if small to parallelize per-row text parsing."""
    return repartition_small_scan(read_table(spark, data_dir, name))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle, ahead of expensive per-row work.

    Larger inputs are returned unchanged to avoid a shuffle.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    uris = df.inputFiles()
    if not 0 < len(uris) <= _MAX_FILES_TO_MEASURE:
        return df
    num_splits = sum(
        math.ceil(files.size(spark, uri) / _MIN_SPLIT_BYTES) for uri in uris
    )
    return df.repartition(num_cores) if 2 * num_splits <= num_cores else df


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if ``path`` does not exist."""
    if not files.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with an unpartitioned Parquet table and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as an empty relation."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from dictionaries; missing keys become null."""
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)


def load_known_changes(spark: SparkSession) -> DataFrame:
    """Return ``KNOWN_CHANGES`` as a DataFrame of ticker changes."""
    return from_records(spark, KNOWN_CHANGES, schemas.TICKER_CHANGES)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    return df.select([col(field.name).cast(field.dataType) for field in schema])
