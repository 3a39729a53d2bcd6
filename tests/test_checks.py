"""Test price table and feed quality checks against hand-calculated values."""

import json
from datetime import timedelta

from pyspark.sql.functions import col, lit

from stakeline.operators import feed, quality
from stakeline.operators.coverage import check_coverage
from stakeline.operators.layout import pivot_dates
from stakeline.plans.feed import revision_impact
from stakeline.plans.quality import list_coverage
from stakeline.schemas import BAR_RESPONSES, INSTRUMENTS, MARKET_DAYS, TICKER_CHANGES
from tests.support import (
    NOON,
    assert_same_rows,
    day,
    price,
    make_bar_response,
    collect_sorted_rows,
    series,
)

CALENDAR = [(day(number), number not in (3, 4)) for number in range(1, 9)]


def test_coverage_reports_reason_for_each_missing_result(frame):
    expected = {
        "FINE": "compared",
        "NEW": "split_by_ticker",
        "STAKE": "split_by_stake",
        "NAME": "split_by_name",
        "ZERO": "zero_price",
        "NULL": "null_price",
        "LATE": "starts_late",
        "EARLY": "ends_early",
        "NONE": "never_priced",
    }
    rows = [
        *series("FINE", 1, 0),
        *series("UNLISTED", 1, 2),
        *series("OLD", 1),
        *series("NEW", None, 2),
        *series("STAKE", 1),
        price("STAKE", day(2), 2.0, stake=20000.0),
        *series("NAME", 1),
        ("Renamed Inc.", "NAME", 10000.0, day(2), 2.0),
        *series("ZERO", 0, 2),
        *series("NULL", 1),
        price("NULL", day(2), None),
        *series("LATE", None, 2),
        *series("EARLY", 1),
    ]
    instruments = frame(
        [(None, symbol.replace("NEW", "OLD")) for symbol in expected], INSTRUMENTS
    )
    coverage = check_coverage(
        instruments, frame(rows), frame([("OLD", "NEW", day(2))], TICKER_CHANGES)
    )
    assert_same_rows(
        coverage.select("symbol", "status", "is_listed"),
        [
            *[(symbol, status, True) for symbol, status in expected.items()],
            ("UNLISTED", "compared", False),
            ("OLD", "split_by_ticker", False),
        ],
    )


def test_pivot_sums_duplicates_and_leaves_missing_cells_null(frame):
    rows = [
        *series("A", 1, 2),
        *series("A", 1),
        price(None, day(2), None),
        price("B", day(3), 1.0),
    ]
    dates = [day(1), day(2)]
    sums = pivot_dates(frame(rows), ["symbol"], dates, col("price"))
    assert sums.columns == ["symbol", "d_2024_01_01", "d_2024_01_02"]
    assert_same_rows(sums, [("A", 2.0, 2.0), (None, None, None), ("B", None, None)])
    counts = pivot_dates(frame(rows), ["symbol"], dates, lit(1))
    assert_same_rows(counts, [("A", 2, 1), (None, None, 1), ("B", None, None)])


def test_find_gaps_ignores_non_trading_days_and_treats_zero_price_as_missing(frame):
    prices = frame(
        [*series("A", 1, 0, None, None, None, 1), *series("B", None, 1, None, None, 1)]
    )
    gaps = quality.find_gaps(prices, frame(CALENDAR, MARKET_DAYS))
    assert_same_rows(gaps, [("A", day(2), day(5), 2)])


def test_forward_fill_uses_non_trading_day_close_and_stops_at_last_close(frame):
    prices = frame(series("A", None, 1, 2, None, None, 3))
    assert_same_rows(
        quality.forward_fill(prices, frame(CALENDAR, MARKET_DAYS)),
        [
            ("A", day(2), 1.0, day(2), False),
            ("A", day(5), 2.0, day(3), True),
            ("A", day(6), 3.0, day(6), False),
        ],
    )


def test_spike_must_exceed_threshold_against_both_adjacent_closes(frame):
    rows = [
        *series("EDGE", 2, 3, 2),
        *series("UP", 2, 4, 2),
        *series("DOWN", 4, 2, None, 4),
    ]
    spikes = quality.find_spikes(frame([*rows, *series("STEP", 9, 2, 2, 9)]))
    assert collect_sorted_rows(spikes, "symbol", "price_date", "direction") == [
        ("DOWN", day(2), "down"),
        ("UP", day(2), "up"),
    ]


def test_stale_run_spans_gaps_and_ends_on_price_change(frame):
    prices = frame(series("A", 7, 7, None, 7, 8, 7, 7) * 2)
    assert_same_rows(
        quality.find_stale_runs(prices, 3), [("A", day(1), day(4), 3, 7.0)]
    )


def test_reconcile_uses_latest_response_for_stored_dates_only(frame):
    stored_prices = frame([*series("OLD", 5), *series("B", 5), *series("C", 5)])
    responses = [
        make_bar_response(1, "OLD", day(1), 5.004),
        make_bar_response(2, "B", day(1), 5),
        make_bar_response(3, "B", day(1), 5.01),
        make_bar_response(4, "C", day(1), None),
        make_bar_response(5, "D", day(1), 7),
        make_bar_response(6, "D", day(2), 7),
    ]
    ticker_changes = frame([("OLD", "A", day(2))], TICKER_CHANGES)
    assert_same_rows(
        quality.reconcile(
            stored_prices, frame(responses, BAR_RESPONSES), ticker_changes
        ),
        [
            ("B", day(1), 5.0, 5.01, "price_differs"),
            ("C", day(1), 5.0, None, "missing_in_source"),
            ("D", day(1), None, 7.0, "missing_in_store"),
        ],
    )


def test_count_outcomes_deduplicates_responses_and_reports_recovered_failures(frame):
    # Synthetic data, including the truncated body.
    responses = [
        *[make_bar_response(1, "A", day(1), None, status=429)] * 2,
        make_bar_response(2, "A", day(1), 5, status=502),
        make_bar_response(3, "B", day(1), None, status=429),
        make_bar_response(4, "B", day(1), None, status=None),
        make_bar_response(5, "B", day(1), None),
        (6, "A", day(1), NOON, 200, '{"results":['),
        (7, "B", day(1), NOON, 200, '{"results":[{}]}'),
    ]
    assert_same_rows(
        feed.count_outcomes(frame(responses, BAR_RESPONSES)).drop("request_date"),
        [
            ("usable", 1, 1, 0),
            ("throttled", 2, 2, 1),
            ("failed", 1, 1, 1),
            ("no_results", 1, 1, 1),
            ("malformed", 1, 1, 0),
            ("no_close", 1, 1, 1),
        ],
    )


def test_monthly_rollup_uses_latest_valid_response_per_day(frame):
    def make_response(response_id, day_number, **bar):
        fetched_at = NOON + timedelta(seconds=response_id)
        return (
            response_id,
            "A",
            day(day_number),
            fetched_at,
            200,
            json.dumps({"results": [bar]}),
        )

    responses = [
        make_response(1, 1, o=9, h=99, l=0, c=9, v=999),
        make_response(2, 1, o=2, h=5, l=2, c=3, v=10),
        make_response(3, 31, o=3, h=4, l=1, c=4),
        make_response(4, 31, o=8),
        make_response(5, 32, c=6),
    ]
    assert_same_rows(
        feed.roll_up_months(frame(responses, BAR_RESPONSES)),
        [
            ("A", day(1), 2, 2.0, 5.0, 1.0, 4.0, 10.0),
            ("A", day(32), 1, *[None] * 3, 6.0, None),
        ],
    )
