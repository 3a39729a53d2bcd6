"""CSV readers and writers for lossless table copies and landed files that may be malformed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    shiftleft,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from stakeline.functions.text import is_csv_record
from stakeline.operators.joins import join_lookup
from stakeline.operators.skew import spread
from stakeline.schemas import INSTRUMENTS
from stakeline.sources.files import exists, limit_listing_parallelism
from stakeline.workspace import materialize

_QUOTE_OPTIONS = {"quote": '"', "escape": '"'}
_NO_TRIM_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TABLE_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    **_QUOTE_OPTIONS,
    **_NO_TRIM_OPTIONS,
}

# A Unicode non-character, for options that should never match any text.
_SENTINEL_CHAR = "\ufdd0"

_FILE_MANIFEST_PATH = "_landed/names"
_PART_FILE_PATTERN = r"\Apart-([0-9]+)-.*-c([0-9]+)\."


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with UTF-8 CSV files with a header, preserving any sort order."""
    df.write.mode("overwrite").options(**_TABLE_DIALECT).csv(path)


def _table_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**_TABLE_DIALECT, multiLine="true")


def read_instrument_list(spark: SparkSession, path: str) -> DataFrame:
    """Read an instrument CSV verbatim; a quoted empty field is an empty string, not null.

    The job fails if the header's column names or order do not match the schema.
    """
    reader = _table_reader(spark).schema(INSTRUMENTS)
    return reader.options(nullValue=_SENTINEL_CHAR, enforceSchema=False).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read CSV with a header, loading values as untrimmed strings and empty fields as null."""
    schema = StructType([_text_field(name) for name in columns])
    return _table_reader(spark).schema(schema).csv(path)


def read_csv_inferred(
    spark: SparkSession, path: str, string_columns: Sequence[str]
) -> DataFrame:
    """Read CSV with a header and an inferred schema.

    ``string_columns`` are always read as strings, since inference would turn 0700 into 700.
    """
    inferred_schema = _table_reader(spark).option("inferSchema", True).csv(path).schema
    fields = [
        _text_field(f.name) if f.name in string_columns else f for f in inferred_schema
    ]
    return _table_reader(spark).schema(StructType(fields)).csv(path)


def _text_field(name: str) -> StructField:
    return StructField(name, StringType())


def land_files(raw_files: DataFrame, landing_dir: str) -> None:
    """Write each (file_name, content) row to a separate file in a new ``landing_dir``.

    Tasks write and commit numbered part files, so a manifest records the original file names.
    """
    repartitioned = spread(raw_files.select("file_name", "content"))
    numbered_files = materialize(
        repartitioned.withColumn("file_number", monotonically_increasing_id())
    )
    writer = numbered_files.select("content").write.option("maxRecordsPerFile", 1)
    writer.option("mapreduce.fileoutputcommitter.algorithm.version", 2).text(
        landing_dir
    )
    numbered_files.drop("content").write.parquet(f"{landing_dir}/{_FILE_MANIFEST_PATH}")


def read_landed_files(
    spark: SparkSession, landing_dir: str, schema: StructType
) -> DataFrame:
    """Read a directory of landed CSV files with one record per line.

    Each non-empty line after the header yields its ``file_name``, the raw ``line``, a
    ``well_formed`` flag and the string fields of ``schema``, which are null for malformed lines.
    Lines are validated before parsing because Spark's CSV reader tolerates invalid quoting.
    """
    lines = _read_landed_lines(spark, landing_dir)
    flagged_lines = lines.withColumn(
        "well_formed", is_csv_record(col("line"), len(schema))
    )
    fields = from_csv(
        "line", lit(schema.simpleString()), {**_QUOTE_OPTIONS, **_NO_TRIM_OPTIONS}
    )
    return flagged_lines.select("*", inline(array(when(col("well_formed"), fields))))


def _read_landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    # The CSV reader preserves whitespace-only lines only in multiLine mode.
    raw_line_options = {
        "sep": _SENTINEL_CHAR,
        "quote": _SENTINEL_CHAR,
        "lineSep": "\n",
        "multiLine": "true",
        **_NO_TRIM_OPTIONS,
    }
    reader = spark.read.schema("value string").options(
        header=True, recursiveFileLookup=True
    )
    with limit_listing_parallelism(spark):
        records = reader.options(**raw_line_options).csv(landing_dir)
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    line = regexp_replace("value", r"\r\z", "")
    lines = records.select(file_name.alias("file_name"), line.alias("line")).filter(
        col("line") != ""
    )
    manifest_path = f"{landing_dir}/{_FILE_MANIFEST_PATH}"
    if not exists(spark, manifest_path):
        return lines

    # Rebuild the row ID from the part file name: partition ID above a 33-bit row offset.
    partition_id, row_offset = (
        regexp_extract("file_name", _PART_FILE_PATTERN, group).cast("long")
        for group in (1, 2)
    )
    numbered_lines = lines.select(
        (shiftleft(partition_id, 33) + row_offset).alias("file_number"), "line"
    )
    manifest = spark.read.schema("file_name string, file_number long").parquet(
        manifest_path
    )
    return join_lookup(numbered_lines, manifest, ["file_number"], "left").select(
        "file_name", "line"
    )
