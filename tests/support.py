"""Helpers for building test data and comparing results."""

import importlib.util
import json
import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from stakeline.plans.catalog import Plan
from stakeline.sources.tables import INPUT_SCHEMAS

NOON = datetime(2025, 3, 13, 12)

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2023, 12, 31) + timedelta(days=day_number)


def price(
    symbol: str | None, price_date: date, close: float | None, stake: float = 10000.0
) -> tuple:
    """Build a price table row, deriving the company name from the symbol."""
    return (f"{symbol} Inc.", symbol, stake, price_date, close)


def series(symbol: str, *closes: float | None) -> list[tuple]:
    """Build daily price rows starting at day 1, skipping days whose close is None."""
    daily_closes = enumerate(closes, start=1)
    return [
        price(symbol, day(number), float(close))
        for number, close in daily_closes
        if close is not None
    ]


def make_bar_response(
    response_id: int,
    ticker: str,
    request_date: date,
    close: float | None,
    second: float = 0,
    status: int = 200,
) -> tuple:
    """Build a response fetched ``second`` seconds after noon; a None close gives empty results."""
    body = json.dumps({"results": [] if close is None else [{"c": close}]})
    return (
        response_id,
        ticker,
        request_date,
        NOON + timedelta(seconds=second),
        status,
        body,
    )


def list_files_by_date(table_path: Path | str) -> dict[date, set[str]]:
    """Return the data file names per date partition. The names change on every write."""
    return {
        date.fromisoformat(partition_dir.name[-10:]): {
            file.name for file in partition_dir.glob("*.parquet")
        }
        for partition_dir in Path(table_path).glob("*=*")
    }


def get_changed_dates(
    files_before: dict[date, set[str]], table_path: Path | str
) -> list[date]:
    """Return the dates written or dropped since the given ``list_files_by_date`` snapshot."""
    files_after = list_files_by_date(table_path)
    return sorted(
        day
        for day in files_before.keys() | files_after.keys()
        if files_before.get(day) != files_after.get(day)
    )


def read_csv_lines(csv_dir: Path | str) -> list[str]:
    """Return the header followed by the data lines of every CSV file, in file name order."""
    parts = [
        part.read_text("utf-8").splitlines()
        for part in sorted(Path(csv_dir).glob("*.csv"))
    ]
    return [parts[0][0], *[line for part in parts for line in part[1:]]]


def get_reference_sql(plan: Plan) -> str | None:
    """Return the reference SQL for a plan, or None if it has none."""
    if importlib.util.find_spec(f"{plan.__module__}_sql") is None:
        return None
    return getattr(
        importlib.import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None
    )


def run_sql(query: str, data_dir: Path | str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection.sql(query)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting only ``columns`` if given."""
    return _sort_rows(df.select(*(columns or df.columns)).collect())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by non-float columns first, so that floating-point error cannot reorder rows."""
    rows = [tuple(row) for row in rows]
    float_indexes = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }
    sort_indexes = sorted(
        range(len(rows[0]) if rows else 0), key=float_indexes.__contains__
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indexes]
    )


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match within floating-point tolerance, ignoring order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_table(table: pa.Table) -> pa.Table:
    sort_columns = sorted(
        table.column_names, key=lambda name: table[name].type == pa.float64()
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])


def assert_matches_sql(actual: DataFrame, query: str, data_dir: Path | str) -> None:
    """Assert that schema and rows match the query, comparing by column for speed on large results."""
    expected = run_sql(query, data_dir)
    actual_schema = [
        (name, _DUCKDB_TYPES[type_name]) for name, type_name in actual.dtypes
    ]
    expected_schema = list(zip(expected.columns, map(str, expected.types), strict=True))
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"

    actual_table = _sort_table(actual.toArrow())
    expected_table = _sort_table(expected.to_arrow_table())
    assert len(actual_table) == len(
        expected_table
    ), f"{len(actual_table)} rows instead of {len(expected_table)}"
    for name in actual_table.column_names:
        if len(
            mismatches := np.flatnonzero(
                ~_compute_match_mask(actual_table[name], expected_table[name])
            )
        ):
            rows = [
                table.slice(mismatches[0], 1).to_pylist()[0]
                for table in (actual_table, expected_table)
            ]
            raise AssertionError(
                f"{len(mismatches)} rows differ in {name}: {rows[0]} != {rows[1]}"
            )


def _compute_match_mask(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(left.is_null(), right.is_null()).to_numpy()
    if left.type == pa.float64():
        return both_null | np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9
        )
    return both_null | pc.equal(left, right.cast(left.type)).fill_null(False).to_numpy()


def get_largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task in the DataFrame's final stage."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return np.bincount(partition_ids.to_numpy()).max() / len(partition_ids)
