import pytest
from py4j.protocol import Py4JJavaError

from stakeline.jobs import deliveries
from stakeline.plans.upkeep import csv_store_refresh
from stakeline.plans.upkeep_sql import CSV_STORE_ROWS
from stakeline.schemas import INSTRUMENTS, PRICE_UPDATES, RAW_FILES, TICKER_CHANGES
from stakeline.session import session_settings
from stakeline.sources.csv_files import (
    land_files,
    read_landed_files,
    read_instrument_list,
    write_csv,
)
from stakeline.sources.dated_table import DatePartitionedTable
from tests.odd_tables import COMPANY_SYMBOLS
from tests.support import assert_matches_sql, assert_same_rows, day, collect_sorted_rows


def write_csv_files(csv_dir, **contents):
    csv_dir.mkdir()
    for name, content in contents.items():
        (csv_dir / f"{name}.csv").write_bytes(content.encode())
    return str(csv_dir)


def test_instrument_list_round_trips_through_csv(spark, frame, tmp_path):
    csv_dir = str(tmp_path / "list")
    write_csv(frame(COMPANY_SYMBOLS, INSTRUMENTS), csv_dir)
    assert_same_rows(read_instrument_list(spark, csv_dir), COMPANY_SYMBOLS)


def test_read_instrument_list_accepts_bom_and_rejects_swapped_columns(spark, tmp_path):
    bom_dir = write_csv_files(
        tmp_path / "marked", list="\ufeffcompany_name,symbol\r\nA Inc.,A"
    )
    assert collect_sorted_rows(read_instrument_list(spark, bom_dir)) == [
        ("A Inc.", "A")
    ]
    swapped_dir = write_csv_files(
        tmp_path / "swapped", list="symbol,company_name\nA,A Inc."
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_instrument_list(spark, swapped_dir).collect()


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_csv_export_has_all_rows_and_contiguous_index(spark, data_dirs, tables):
    export = csv_store_refresh(spark, data_dirs[tables])
    assert_matches_sql(export.drop("row_index"), CSV_STORE_ROWS, data_dirs[tables])
    indexes = [index for (index,) in collect_sorted_rows(export, "row_index")]
    assert indexes == list(range(len(indexes)))


def test_merging_instrument_lists_is_idempotent(spark, frame, tmp_path):
    # Synthetic data, including the line with an unclosed quote.
    csv_dir = write_csv_files(
        tmp_path / "lists",
        first='\ufeffcompany_name,symbol\r\nEarly,A\r\n"Open,B\r\n\r\nNew,OLD',
        second='company_name,symbol\n"Late, ""Ltd""",A\n',
    )
    instruments = frame([("Listed", "A"), ("Stays", "S")], INSTRUMENTS)
    ticker_changes = frame([("OLD", "N", day(1))], TICKER_CHANGES)
    paths = str(tmp_path / "merged"), str(tmp_path / "rejects")

    for _ in range(2):
        assert collect_sorted_rows(
            deliveries.merge_delivered_lists(
                instruments, csv_dir, ticker_changes, *paths
            )
        ) == [
            ("A", 'Late, "Ltd"', "Listed", "updated"),
            ("N", "New", None, "inserted"),
            ("S", "Stays", "Stays", "kept"),
        ]
    assert collect_sorted_rows(spark.read.parquet(paths[1])) == [
        ("first.csv", '"Open,B')
    ]

    rerun_result = deliveries.merge_delivered_lists(
        spark.read.parquet(paths[0]), csv_dir, ticker_changes, *paths
    )
    assert collect_sorted_rows(rerun_result, "symbol", "action") == [
        ("A", "kept"),
        ("N", "kept"),
        ("S", "kept"),
    ]


def test_loads_valid_price_lines_and_quarantines_invalid_lines_with_raw_text(
    spark, tmp_path
):
    # Synthetic data: one line per error type.
    invalid_lines = {
        "A,A,1,2024-01-01": "bad_shape",
        "A,A,10k,01/02/2024,1": "bad_stake",
        "A,A,1,2024-02-30,n/a": "bad_date",
        'A,A,1,2024-01-01,"12,5"': "bad_price",
    }
    lines = [
        "company_name,symbol,initial_investment,date,price",
        ",A,5,2024-01-01,1.234",
        *invalid_lines,
    ]
    csv_dir = write_csv_files(tmp_path / "files", prices="\n".join(lines))
    table = DatePartitionedTable(spark, str(tmp_path / "prices"))
    quarantine_path = str(tmp_path / "quarantine")

    deliveries.load_price_files(csv_dir, table, quarantine_path)

    assert_same_rows(table.read(), [(None, "A", 5.0, day(1), 1.234)])
    assert (
        dict(collect_sorted_rows(spark.read.parquet(quarantine_path), "line", "status"))
        == invalid_lines
    )


def test_small_price_files_share_partitions_and_preserve_edge_case_lines(
    spark, tmp_path
):
    # Synthetic data: a duplicate line, empty fields, a blank line and an unclosed quote.
    header = "\ufeffcompany_name,symbol,initial_investment,date,price"
    content = "\r\n".join(
        [header, *[",,5,2024-01-01,1.5"] * 2, "", ",,,,", '"Open,A,5']
    )
    names = [f"prices{n}" for n in range(60)]
    csv_dir = write_csv_files(
        tmp_path / "files", empty="", bare=header, **dict.fromkeys(names, content)
    )
    table = DatePartitionedTable(spark, str(tmp_path / "prices"))
    quarantine_path = tmp_path / "quarantine"
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": "4m",
        "spark.sql.files.minPartitionNum": 1,
    }

    with session_settings(spark, partition_conf):
        lines = deliveries.load_price_files(csv_dir, table, str(quarantine_path))

    valid_row = (None, None, 5.0, day(1), 1.5)
    expected_per_file = [(*valid_row, "ok")] * 2 + [
        (*[None] * 5, status) for status in ("bad_stake", "bad_shape")
    ]
    assert_same_rows(
        lines, [(f"{name}.csv", *line) for name in names for line in expected_per_file]
    )
    assert_same_rows(table.read(), [valid_row] * 120)
    assert spark.read.parquet(str(quarantine_path)).count() == 120
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
    assert (
        lines.rdd.getNumPartitions() == len(list(quarantine_path.glob("part-*"))) == 2
    )


def test_landed_files_share_directory_preserve_names_and_are_scanned_once(
    spark, frame, tmp_path
):
    contents = [
        (f"list {n}.csv", f"company_name,symbol\nName,S{n}\n \t\n") for n in range(40)
    ]
    land_files(frame([*contents, ("empty.csv", "")], RAW_FILES), f"{tmp_path}/landed")
    assert len(list(tmp_path.glob("landed/part-*"))) == 41

    lines = read_landed_files(spark, f"{tmp_path}/landed", INSTRUMENTS)
    assert_same_rows(
        lines.select("file_name", "line", "well_formed"),
        [
            (f"list {n}.csv", line, "," in line)
            for n in range(40)
            for line in (f"Name,S{n}", " \t")
        ],
    )
    assert lines._jdf.queryExecution().sparkPlan().toString().count("FileScan csv") == 1
