import logging

import pytest

from stakeline.jobs.uniqueness import report_duplicates
from stakeline.sources import files
from stakeline.sources.dated_table import DatePartitionedTable
from tests.support import day, price, collect_sorted_rows


@pytest.fixture
def table(spark, frame, tmp_path):
    """Return a price table with duplicate rows for symbol A on the first three of four days."""
    price_table = DatePartitionedTable(spark, str(tmp_path / "prices"))
    price_table.append(frame([price("A", day(n), 1.0) for n in (1, 1, 2, 2, 3, 3, 4)]))
    return price_table


@pytest.fixture
def report(table, tmp_path, caplog):
    """Provide a function that updates the report and returns its daily counts and log message."""
    caplog.set_level(logging.INFO, "stakeline.jobs.uniqueness")

    def update_report(dates=None):
        duplicates = report_duplicates(table, str(tmp_path / "duplicates"), dates)
        counts = [
            (price_date.day, count)
            for price_date, count in collect_sorted_rows(
                duplicates, "price_date", "row_count"
            )
        ]
        return counts, caplog.messages[-1].removesuffix(" dates for duplicates")

    return update_report


def test_report_reads_only_changed_dates_and_stays_complete(frame, table, report):
    assert report() == ([(1, 2), (2, 2), (3, 2)], "checking 4 of 4")
    assert report() == ([(1, 2), (2, 2), (3, 2)], "checking 0 of 4")

    table.rewrite_dates([day(2), day(3)], lambda _: frame([price("A", day(2), 1.0)]))
    table.append(frame([price("A", day(4), 1.0)] * 2))
    assert report() == ([(1, 2), (4, 3)], "checking 2 of 3")


def test_next_run_checks_dates_skipped_by_partial_run(report):
    assert report([day(1), day(4), day(9)]) == ([(1, 2)], "checking 2 of 2")
    assert report() == ([(1, 2), (2, 2), (3, 2)], "checking 2 of 4")


def test_interrupted_report_is_rebuilt(report, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    report()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", raise_interrupted)
        report([day(4)])
    assert report() == ([(1, 2), (2, 2), (3, 2)], "checking 4 of 4")


def test_empty_table_has_no_duplicates(spark, frame, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "empty"))
    assert report_duplicates(table, str(tmp_path / "duplicates")).count() == 0
    table.append(frame([]))
    assert report_duplicates(table, str(tmp_path / "duplicates")).count() == 0
