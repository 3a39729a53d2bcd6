import json
from dataclasses import replace

import pytest

from stakeline.jobs import ingest
from stakeline.jobs.reporting import report_full_history
from stakeline.schemas import (
    BAR_RESPONSES,
    CLOSES,
    HISTORY_RESPONSES,
    INSTRUMENTS,
    MARKET_DAYS,
    TICKER_CHANGES,
)
from stakeline.sources.dated_table import DatePartitionedTable
from tests.support import (
    NOON,
    assert_same_rows,
    get_changed_dates,
    day,
    list_files_by_date,
    price,
    make_bar_response,
    collect_sorted_rows,
)

RESPONSES = [
    *[make_bar_response(number, "A", day(number), number) for number in range(1, 7)],
    make_bar_response(10, "B", day(2), None, status=429),
]


@pytest.fixture
def feed(frame):
    return ingest.QuoteFeed(
        frame([("A Inc.", "A"), ("B Inc.", "B")], INSTRUMENTS),
        frame([], TICKER_CHANGES),
        frame(RESPONSES, BAR_RESPONSES),
    )


def test_load_all_is_idempotent(spark, feed, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "prices"))
    rejects_path = str(tmp_path / "rejects")
    for _ in range(2):
        ingest.load_all(feed, table, rejects_path)
    assert_same_rows(table.read(), [price("A", day(n), float(n)) for n in range(1, 7)])
    assert_same_rows(spark.read.parquet(rejects_path), [(*RESPONSES[-1], "throttled")])


def test_restarted_catch_up_skips_processed_and_existing_dates(
    spark, frame, feed, tmp_path
):
    table = DatePartitionedTable(spark, str(tmp_path / "prices"))
    table.append(frame([price("A", day(1), 99.0), price("A", day(4), 99.0)]))
    calendar = frame(
        [(day(number), number != 3) for number in range(-3, 12)], MARKET_DAYS
    )
    args = (feed, calendar, day(6), table, str(tmp_path / "quarantine"))

    assert ingest.catch_up(*args, stop_after=1) == [day(2)]
    files_before_restart = list_files_by_date(table.path)
    assert ingest.catch_up(*args, dates_per_load=1) == [day(5), day(6)]

    assert get_changed_dates(files_before_restart, table.path) == [day(5), day(6)]
    assert [
        close for _, close in collect_sorted_rows(table.read(), "price_date", "price")
    ] == [99, 2, 99, 5, 6]
    assert ingest.catch_up(*args) == []


def test_retrying_date_does_not_duplicate_quarantine_rows(spark, feed, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "prices"))
    quarantine_path = str(tmp_path / "quarantine")
    ingest.load_dates(feed, [day(6), day(7)], table, quarantine_path)
    ingest.load_dates(feed, [day(7)], table, quarantine_path)
    assert collect_sorted_rows(
        ingest.read_quarantine(spark, quarantine_path), "request_date", "symbol"
    ) == [
        (day(6), "B"),
        (day(7), "A"),
        (day(7), "B"),
    ]


def test_late_arriving_closes_clear_quarantine(spark, frame, feed, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "prices"))
    quarantine_path = str(tmp_path / "quarantine")
    ingest.load_dates(feed, [day(2)], table, quarantine_path)
    responses_with_retry = frame(
        [*RESPONSES, make_bar_response(11, "B", day(2), 8)], BAR_RESPONSES
    )
    ingest.load_dates(
        replace(feed, responses=responses_with_retry), [day(2)], table, quarantine_path
    )
    assert collect_sorted_rows(table.read(), "symbol") == [("A",), ("B",)]
    assert ingest.read_quarantine(spark, quarantine_path).isEmpty()


def test_skips_entire_date_when_one_ticker_fails(spark, feed, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "closes"), CLOSES)
    load_results = ingest.load_complete_dates(feed.responses, table)
    assert collect_sorted_rows(load_results.filter("NOT written")) == [
        (day(2), 2, 1, "B", False, 0)
    ]
    assert table.dates() == [day(1), day(3), day(4), day(5), day(6)]


def test_drops_partition_when_loaded_date_becomes_incomplete(spark, feed, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "closes"), CLOSES)
    ingest.load_complete_dates(feed.responses.filter("ticker = 'A'"), table)
    assert day(2) in table.dates()
    load_results = ingest.load_complete_dates(feed.responses, table)
    assert collect_sorted_rows(load_results.filter("NOT written")) == [
        (day(2), 2, 1, "B", False, 0)
    ]
    assert day(2) not in table.dates()


def test_incremental_catch_up_advances_past_date_without_closes(
    spark, frame, feed, tmp_path
):
    table = DatePartitionedTable(spark, str(tmp_path / "prices"))
    table.append(frame([price("A", day(-1), 99.0)]))
    calendar = frame([(day(0), True), (day(1), True)], MARKET_DAYS)
    args = (feed, calendar, day(1), table, str(tmp_path / "quarantine"))
    assert [ingest.catch_up(*args, stop_after=1) for _ in range(2)] == [
        [day(0)],
        [day(1)],
    ]
    assert table.dates() == [day(-1), day(1)]


def test_backfill_rejects_invalid_bars_and_is_idempotent(spark, frame, tmp_path):
    # Synthetic data: a history response with two invalid bars, and a truncated body.
    first_day_ms = 1_704_067_200_000
    bars = [{"t": first_day_ms, "c": "7"}, {"t": first_day_ms, "c": 2.675}, {"c": 1}]
    bodies = [json.dumps({"results": bars}), '{"results":[', "{}"]
    responses = [
        (n, "OLD", day(1), day(9), NOON, 200, body) for n, body in enumerate(bodies)
    ]
    ticker_changes = frame([("OLD", "NEW", day(2))], TICKER_CHANGES)
    table = DatePartitionedTable(spark, str(tmp_path / "closes"), CLOSES)
    rejects_path = str(tmp_path / "rejects")

    for _ in range(2):
        ingest.backfill_history(
            frame(responses, HISTORY_RESPONSES), ticker_changes, table, rejects_path
        )

    assert_same_rows(table.read(), [("NEW", day(1), 2.68)])
    assert collect_sorted_rows(
        spark.read.parquet(rejects_path), "history_id", "position", "fault", "body"
    ) == [
        (0, 0, "bad_close", None),
        (0, 2, "bad_time", None),
        (1, None, "unreadable", bodies[1]),
        (2, None, "no_results", bodies[2]),
    ]


def test_full_history_report_includes_unpriced_stake_and_breaks_ties_by_symbol(
    frame, tmp_path
):
    def make_response(history_id, ticker, *closes):
        bars = [
            {"t": 1_704_067_200_000 + 86_400_000 * n, "c": c}
            for n, c in enumerate(closes)
        ]
        return (
            history_id,
            ticker,
            day(1),
            day(2),
            NOON,
            200,
            json.dumps({"results": bars}),
        )

    responses = [
        make_response(1, "B", 2, 4),
        make_response(2, "A", 1, 9),
        make_response(3, "A", 1, 2),
        make_response(4, "C", 5),
    ]
    tables = frame(responses, HISTORY_RESPONSES), frame([], TICKER_CHANGES)
    summary = report_full_history(*tables, str(tmp_path / "report.txt"), stake=10)
    summary_columns = (
        "winner_symbol",
        "growth_percentage",
        "initial_total",
        "current_total",
    )
    assert collect_sorted_rows(summary, *summary_columns) == [("A", 100.0, 30.0, 40.0)]
