"""Test that table maintenance rewrites only affected partitions and is recoverable and idempotent."""

from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from stakeline.errors import DuplicateRowsError
from stakeline.jobs import maintenance
from stakeline.schemas import PRICE_UPDATES, PRICES, TICKER_CHANGES
from stakeline.sources import files
from stakeline.sources.dated_table import DatePartitionedTable
from stakeline.sources.tables import overwrite_table
from tests.support import (
    NOON,
    assert_same_rows,
    get_changed_dates,
    day,
    list_files_by_date,
    price,
    collect_sorted_rows,
)

STORED_PRICES = [
    price("A", day(1), 1.0),
    price("B", day(1), 2.0),
    price("A", day(2), 3.0),
    price("A", day(2), 4.0),
    price("B", day(3), 5.0),
]


@pytest.fixture
def table(spark, frame, tmp_path):
    price_table = DatePartitionedTable(spark, str(tmp_path / "prices"))
    price_table.append(frame(STORED_PRICES))
    return price_table


@pytest.fixture
def before(table):
    return list_files_by_date(table.path)


def test_missing_table_has_no_dates_or_rows(spark, tmp_path):
    missing_table = DatePartitionedTable(spark, str(tmp_path / "absent"))
    assert (missing_table.exists(), missing_table.span()) == (False, (None, None))
    assert (missing_table.read().columns, missing_table.read().count()) == (
        PRICES.names,
        0,
    )


def test_read_by_date_prunes_other_partitions(table):
    pruned_df = table.read([day(3), day(7)])
    assert [Path(file).parent.name for file in pruned_df.inputFiles()] == [
        "price_date=2024-01-03"
    ]
    assert_same_rows(pruned_df, STORED_PRICES[4:])


def test_latest_batch_overwrites_entire_partition(frame, table, before):
    latest_update = (7, 2, NOON, *price("C", day(1), 9.0))
    updates = frame(
        [latest_update, latest_update, (8, 1, NOON, *price("A", day(1), 8.0))],
        PRICE_UPDATES,
    )
    for _ in range(2):
        maintenance.overwrite_dates_by_batch(table, updates)
        assert_same_rows(table.read(), [latest_update[3:], *STORED_PRICES[2:]])
    assert get_changed_dates(before, table.path) == [day(1)]


def test_upsert_preserves_unmatched_rows_and_rejects_incomplete_updates(
    spark, frame, table, before, tmp_path
):
    rows = [price("A", day(1), 8.0), price("A", day(1), 9.0), price("B", day(3), None)]
    updates = frame(
        [(update_id, 1, NOON, *row) for update_id, row in enumerate(rows)],
        PRICE_UPDATES,
    )
    for _ in range(2):
        maintenance.upsert_prices(table, updates, str(tmp_path / "rejects"))
        assert_same_rows(table.read(), [rows[1], *STORED_PRICES[1:]])
    assert get_changed_dates(before, table.path) == [day(1)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejects")), "update_id"
    ) == [(2,)]


def test_deduplication_rewrites_only_affected_partitions_and_is_idempotent(
    table, before
):
    maintenance.remove_duplicates(table)
    assert_same_rows(table.read(), STORED_PRICES[:2] + STORED_PRICES[3:])
    assert get_changed_dates(before, table.path) == [day(2)]

    files_after_dedup = list_files_by_date(table.path)
    maintenance.remove_duplicates(table)
    assert get_changed_dates(files_after_dedup, table.path) == []


def test_restate_symbols_rewrites_only_dates_before_ticker_change(frame, table, before):
    maintenance.restate_symbols(table, frame([("B", "NEW", day(3))], TICKER_CHANGES))
    renamed_df = table.read().filter("company_name = 'B Inc.'")
    assert collect_sorted_rows(renamed_df, "price_date", "symbol") == [
        (day(1), "NEW"),
        (day(3), "B"),
    ]
    assert get_changed_dates(before, table.path) == [day(1)]


def test_move_date_drops_source_partition(table, before):
    maintenance.move_date(table, wrong=day(3), right=day(2))
    assert_same_rows(table.read(), [*STORED_PRICES[:4], price("B", day(2), 5.0)])
    assert table.dates() == [day(1), day(2)]
    assert get_changed_dates(before, table.path) == [day(2), day(3)]


def test_failed_rewrite_leaves_table_unchanged(table, before):
    def failing_transform(df):
        return df.withColumn("price", raise_error(lit("stopped")))

    with pytest.raises(PySparkException, match="stopped"):
        table.rewrite_dates([day(1)], failing_transform)
    assert get_changed_dates(before, table.path) == []
    assert_same_rows(table.read(), STORED_PRICES)


def test_rewrite_rejects_rows_outside_requested_partitions(table, before):
    with pytest.raises(ValueError, match="2024-01-02"):
        table.rewrite_dates(
            [day(1)], lambda df: df.withColumn("price_date", lit(day(2)))
        )
    assert get_changed_dates(before, table.path) == []


@pytest.mark.parametrize("moves_done", range(6))
def test_rewrite_interrupted_between_renames_recovers_without_data_loss(
    table, monkeypatch, moves_done
):
    original_move, attempts = files.move, count()

    def move_or_interrupt(*args):
        if next(attempts) == moves_done:
            raise InterruptedError
        return original_move(*args)

    def transform(df):
        return df.filter(col("price") < 5).withColumn("price", col("price") * 10)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_or_interrupt)
        table.rewrite_dates([day(1), day(2), day(3)], transform)

    table.recover()
    assert_same_rows(
        table.read(), [(*row[:-1], row[-1] * 10) for row in STORED_PRICES[:4]]
    )


def test_rewrite_writes_once_and_backs_up_replaced_files(table, before, monkeypatch):
    write_spy = Mock(side_effect=DatePartitionedTable._write)
    monkeypatch.setattr(DatePartitionedTable, "_write", lambda *args: write_spy(*args))
    table.rewrite_dates([day(1)], lambda df: df)
    assert write_spy.call_count == 1
    (backup_dir,) = Path(table.path, "_replaced").iterdir()
    assert list_files_by_date(backup_dir) == {day(1): before[day(1)]}


def test_batches_run_in_numeric_order_and_read_only_their_own_partition(
    frame, table, monkeypatch
):
    input_partitions = []

    def record_input_partitions(_, df):
        input_partitions.append({Path(file).parent.name for file in df.inputFiles()})

    monkeypatch.setattr(DatePartitionedTable, "replace_dates", record_input_partitions)
    updates = frame([(n, n, NOON, *STORED_PRICES[0]) for n in (10, 9)], PRICE_UPDATES)
    maintenance.overwrite_dates_by_batch(table, updates)
    assert input_partitions == [{"batch_no=9"}, {"batch_no=10"}]


def test_restate_symbols_resolves_rename_chains_and_is_idempotent(frame, table, before):
    rename_chains = [
        ("B", "C", day(2)),
        ("C", "D", day(3)),
        ("A", "Z", day(5)),
        ("Z", "A", day(6)),
    ]
    for _ in range(2):
        maintenance.restate_symbols(table, frame(rename_chains, TICKER_CHANGES))
        assert [
            symbol
            for _, symbol in collect_sorted_rows(table.read(), "price_date", "symbol")
        ] == [*"ADAAB"]
    assert get_changed_dates(before, table.path) == [day(1)]


def test_drops_published_partition_that_later_fails_uniqueness_check(
    spark, frame, tmp_path
):
    published_table = DatePartitionedTable(spark, str(tmp_path / "published"))
    maintenance.publish_unique_dates(frame(STORED_PRICES[:3]), published_table)
    check_results = maintenance.publish_unique_dates(
        frame(STORED_PRICES[:4]), published_table
    )
    assert collect_sorted_rows(
        check_results, "price_date", "passed", "published_rows"
    ) == [
        (day(1), True, 2),
        (day(2), False, 0),
    ]
    assert published_table.dates() == [day(1)]


def test_publish_skips_dates_with_duplicates_or_aborts_in_strict_mode(
    spark, frame, tmp_path
):
    published_table = DatePartitionedTable(spark, str(tmp_path / "published"))
    with pytest.raises(DuplicateRowsError, match="2024-01-02"):
        maintenance.publish_unique_dates(
            frame(STORED_PRICES), published_table, strict=True
        )
    assert not published_table.exists()

    maintenance.publish_unique_dates(frame(STORED_PRICES), published_table)
    assert published_table.dates() == [day(1), day(3)]


def test_overwrite_table_replaces_entire_previous_snapshot(frame, tmp_path):
    overwrite_table(frame(STORED_PRICES), str(tmp_path / "snapshot"))
    assert_same_rows(
        overwrite_table(frame(STORED_PRICES[:1]), str(tmp_path / "snapshot")),
        STORED_PRICES[:1],
    )
