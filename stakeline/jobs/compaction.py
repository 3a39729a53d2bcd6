"""Compact a date-partitioned table into evenly sized files without changing its data."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    least,
    struct,
    to_json,
    xxhash64,
)

from stakeline.errors import DataQualityError
from stakeline.operators.calendar import distinct_dates, join_per_date
from stakeline.operators.joins import join_lookup
from stakeline.session import session_settings
from stakeline.sources.dated_table import DatePartitionedTable
from stakeline.workspace import materialize

TARGET_FILE_BYTES = 128 * 2**20

# Split a file when its row count exceeds this multiple of the partition's target rows per file.
_OVERSIZE_FACTOR = 1.5

# A session-level record limit would split the compacted files again and cause an infinite loop.
_NO_RECORD_LIMIT_CONF = {"spark.sql.files.maxRecordsPerFile": 0}


def compact(
    table: DatePartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> list[date]:
    """Compact partitions into files of about ``target_bytes`` and return the rewritten dates.

    A partition is rewritten if it has more files than its size requires or an oversized file.
    Merged files compress better, so a large partition may shrink enough to need another pass.
    Passes repeat until no partition qualifies, which makes a rerun a no-op.
    """
    if target_bytes < 1:
        raise ValueError("the target file size must be positive")
    table.recover()
    rewritten_dates, dates = set(), None
    while True:
        file_stats = materialize(table.data_files(dates))
        candidates = materialize(
            _find_dates_to_compact(file_stats, table.date_column, target_bytes)
        )
        dates = distinct_dates(candidates, table.date_column)
        if not dates:
            return sorted(rewritten_dates)
        _rewrite_files(table, dates, file_stats, candidates)
        rewritten_dates.update(dates)


def _find_dates_to_compact(
    file_stats: DataFrame, date_column: str, target_bytes: int
) -> DataFrame:
    """Return dates to compact with row count (``date_rows``) and target file count (``needed``)."""
    row_count = F.sum("rows")
    num_files = least(ceil(F.sum("bytes") / target_bytes), row_count)
    is_uneven = (count("*") > num_files) | (
        F.max("rows") > _OVERSIZE_FACTOR * ceil(row_count / num_files)
    )
    partition_stats = file_stats.groupBy(date_column).agg(
        row_count.alias("date_rows"),
        num_files.alias("needed"),
        is_uneven.alias("is_uneven"),
    )
    return partition_stats.filter("is_uneven").drop("is_uneven")


def _rewrite_files(
    table: DatePartitionedTable,
    dates: list[date],
    file_stats: DataFrame,
    candidates: DataFrame,
) -> None:
    """Split each partition's rows, in file order, into ``needed`` equal files, one per task."""
    # These windows are small: one row per date, and one row per file within a date.
    file_offset = F.sum("needed").over(Window.orderBy(table.date_column)) - col(
        "needed"
    )
    file_window = Window.partitionBy(table.date_column).orderBy("file")
    partition_offsets = candidates.withColumn("earlier_files", file_offset)
    plan = join_per_date(file_stats, partition_offsets, table.date_column).withColumn(
        "earlier_rows", F.sum("rows").over(file_window) - col("rows")
    )
    joined = join_lookup(
        table.read_located(dates), materialize(plan), [table.date_column, "file"]
    )
    file_id = expr("earlier_files + (earlier_rows + file_row) * needed DIV date_rows")
    total_files = candidates.agg(F.sum("needed")).first()[0]

    def verify_checksums(staged: DataFrame) -> None:
        if _compute_checksums(staged, table.date_column) != _compute_checksums(
            table.read(dates), table.date_column
        ):
            raise DataQualityError(
                "the merged files do not hold the rows of the old ones"
            )

    with session_settings(table.spark, _NO_RECORD_LIMIT_CONF):
        table.swap_in(
            dates,
            joined.repartitionById(total_files, file_id.cast("int")),
            verify_checksums,
        )


def _compute_checksums(df: DataFrame, date_column: str) -> set[tuple]:
    row_hash = xxhash64(to_json(struct(*df.columns))).cast("decimal(20, 0)")
    return set(df.groupBy(date_column).agg(count("*"), F.sum(row_hash)).collect())
