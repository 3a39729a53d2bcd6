"""Ingest delivered CSV files: instrument lists and historical prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stakeline.functions.money import DEFAULT_STAKE
from stakeline.operators.instruments import merge_lists, with_stake
from stakeline.operators.tickers import apply_renames
from stakeline.operators.updates import parse_price_lines
from stakeline.schemas import INSTRUMENTS, PRICE_FILE_FIELDS
from stakeline.sources.csv_files import read_landed_files
from stakeline.sources.dated_table import DatePartitionedTable
from stakeline.sources.files import pack_small_text_files
from stakeline.sources.tables import overwrite_table
from stakeline.workspace import materialize


def read_list_files(
    spark: SparkSession, input_dir: str, rejects_path: str
) -> DataFrame:
    """Read the instrument lists in ``input_dir``, writing malformed lines to ``rejects_path``."""
    lines = materialize(read_landed_files(spark, input_dir, INSTRUMENTS))
    overwrite_table(
        lines.filter("NOT well_formed").select("file_name", "line"), rejects_path
    )
    return lines.filter("well_formed").select("file_name", *INSTRUMENTS.names)


def load_lists(
    input_dir: str,
    ticker_changes: DataFrame,
    rejects_path: str,
    stake: float = DEFAULT_STAKE,
) -> DataFrame:
    """Return every entry in the delivered lists with its current symbol and stake."""
    entries = read_list_files(ticker_changes.sparkSession, input_dir, rejects_path)
    instruments = entries.withColumnRenamed("symbol", "listed_symbol")
    return with_stake(
        apply_renames(instruments, ticker_changes, "listed_symbol"), stake
    )


def merge_delivered_lists(
    existing: DataFrame,
    input_dir: str,
    ticker_changes: DataFrame,
    merged_path: str,
    rejects_path: str,
) -> DataFrame:
    """Merge all lists in ``input_dir`` into the existing instrument list and write the result.

    ``existing`` may be the output of a previous merge, read from ``merged_path``.
    """
    incoming = read_list_files(existing.sparkSession, input_dir, rejects_path)
    return overwrite_table(
        materialize(merge_lists(existing, incoming, ticker_changes)), merged_path
    )


def load_price_files(
    input_dir: str, table: DatePartitionedTable, quarantine_path: str
) -> DataFrame:
    """Load the valid lines of price files into ``table`` and quarantine the rest.

    Returns every line with its ``status``.
    """
    with pack_small_text_files(table.spark):
        raw_lines = read_landed_files(table.spark, input_dir, PRICE_FILE_FIELDS)
        lines = materialize(parse_price_lines(raw_lines))
    is_valid = col("status") == "ok"
    overwrite_table(
        lines.filter(~is_valid).select("file_name", "line", "status"), quarantine_path
    )
    table.replace_dates(lines.filter(is_valid))
    return lines.drop("line")
