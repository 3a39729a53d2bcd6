from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from stakeline.errors import DataQualityError
from stakeline.jobs.compaction import compact
from stakeline.plans.upkeep import price_table_compaction
from stakeline.schemas import PRICES
from stakeline.session import session_settings
from stakeline.sources.dated_table import DatePartitionedTable
from stakeline.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_changed_dates,
    day,
    list_files_by_date,
    price,
    series,
)


@pytest.fixture
def table(spark, frame, tmp_path):
    """Create a price table with two files in the day 1 partition and one in day 2."""
    price_table = DatePartitionedTable(spark, str(tmp_path / "prices"))
    price_table.append(frame(series("A", 1, 2)))
    price_table.append(frame([*series("A", 1), price(None, day(1), None)]))
    return price_table


def test_compacts_only_fragmented_partitions_to_target_file_size(frame, table):
    for batch in range(8):
        table.append(
            frame([price(f"{batch}-{n}", day(3), n / 7 + batch) for n in range(2_000)])
        )
    rows = table.read().collect()
    files_before = list_files_by_date(table.path)

    assert compact(table, target_bytes=100_000) == [day(1), day(3)]
    assert get_changed_dates(files_before, table.path) == [day(1), day(3)]
    assert len(list_files_by_date(table.path)[day(1)]) == 1
    file_sizes = [
        file.stat().st_size for file in Path(table.path).glob("*=2024-01-03/*.parquet")
    ]
    assert 1 < len(file_sizes) < 8
    assert all(50_000 < size < 110_000 for size in file_sizes)
    assert_same_rows(table.read(), rows)
    assert compact(table, target_bytes=100_000) == []


def test_splits_oversized_file_evenly_despite_duplicate_rows(frame, table):
    distinct_rows = [price(f"S{n}", day(3), n / 7) for n in range(16_000)]
    table.append(frame(distinct_rows + [price("SAME", day(3), 1.0)] * 8_000))
    rows = table.read().collect()
    assert len(list_files_by_date(table.path)[day(3)]) == 1

    assert compact(table, target_bytes=80_000) == [day(1), day(3)]
    row_counts = [file.rows for file in table.data_files([day(3)]).collect()]
    assert len(row_counts) > 2
    assert max(row_counts) - min(row_counts) <= 1
    assert_same_rows(table.read(), rows)
    assert compact(table, target_bytes=80_000) == []


def test_target_below_minimum_file_size_writes_one_row_per_file(table):
    assert compact(table, target_bytes=1) == [day(1)]
    assert [file.rows for file in table.data_files().collect()] == [1] * 4


def test_compaction_ignores_session_max_records_per_file(spark, table):
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": 1}):
        assert compact(table) == [day(1)]
    assert len(list_files_by_date(table.path)[day(1)]) == 1


def test_compacting_missing_table_is_noop(spark, tmp_path):
    assert compact(DatePartitionedTable(spark, str(tmp_path / "absent"))) == []


def test_corrupt_output_fails_validation_and_keeps_original_files(table, monkeypatch):
    files_before = list_files_by_date(table.path)
    original_write = DatePartitionedTable._write

    def write_corrupted(self, df, mode):
        original_write(self, df.withColumn("price", col("price") + 1), mode)

    monkeypatch.setattr(DatePartitionedTable, "_write", write_corrupted)
    with pytest.raises(DataQualityError):
        compact(table)
    assert get_changed_dates(files_before, table.path) == []


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_compaction_plan_preserves_rows_with_one_file_per_partition(
    spark, data_dirs, tables
):
    stored_rows = (
        read_table(spark, data_dirs[tables], "daily_prices")
        .select(PRICES.names)
        .collect()
    )
    row_counts_by_date = Counter(row.price_date for row in stored_rows)
    assert_same_rows(
        price_table_compaction(spark, data_dirs[tables]),
        [(*row, min(row_counts_by_date[row.price_date], 2), 1) for row in stored_rows],
    )
