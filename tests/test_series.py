"""Test price series analyses against hand-computed values, covering ties and boundary cases."""

import math
from datetime import date

import pytest

from stakeline.operators import curves, periods, trends
from stakeline.operators.calendar import Span
from tests.support import assert_same_rows, day, price, series

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))

# Rows with a null symbol, zero price or null price are not valid closes.
INVALID_PRICES = [
    price(None, day(-9), 5.0),
    price("A", day(-9), 0.0),
    price("A", day(999), None),
]


@pytest.fixture
def table(frame):
    return lambda *rows: frame([*rows, *INVALID_PRICES])


def test_best_holding_period_picks_earliest_on_ties_and_allows_losses(table):
    prices = table(*series("A", 2, 2, 4, 1, 2), *series("B", 8, 4, 3), *series("C", 1))
    assert_same_rows(
        trends.find_best_holding_periods(prices),
        [
            ("A", day(1), 2.0, day(3), 4.0, 100.0),
            ("B", day(2), 4.0, day(3), 3.0, -25.0),
        ],
    )


def test_drawdown_starts_at_first_peak_and_ends_on_recovery(table):
    prices = table(
        *series("A", 4, 4, 2, 3, 4, 2), *series("B", 5, 4), *series("C", 1, 1, 2)
    )
    assert_same_rows(
        trends.compute_max_drawdowns(prices),
        [
            ("A", day(1), day(3), day(5), 50.0),
            ("B", day(1), day(2), None, 20.0),
            ("C", None, None, None, 0.0),
        ],
    )


def test_crossovers_treat_equal_averages_as_below_and_skip_first_full_window(table):
    prices = table(*series("A", 1, 3, 3, 5, 7, 1))
    assert_same_rows(
        trends.find_moving_average_crossovers(prices, short=1, long=2),
        [
            ("A", day(3), 3.0, 3.0, "down"),
            ("A", day(4), 5.0, 4.0, "up"),
            ("A", day(6), 1.0, 4.0, "down"),
        ],
    )


def test_volatility_requires_full_window_and_skips_returns_across_gaps(table):
    prices = table(*series("A", 100, 110, None, 10, 9), *series("B", None, 1, 1, 1))
    assert_same_rows(
        trends.compute_rolling_volatility(prices, changes=2),
        [("A", day(5), math.sqrt(200)), ("B", day(4), 0.0)],
    )


def test_flat_price_has_zero_beta_and_null_correlation(table):
    prices = table(*series("A", 1, 2, 1), *series("B", 1, 1, 1))
    assert_same_rows(
        trends.compute_market_betas(prices, 2),
        [("A", 2, 2.0, 1.0), ("B", 2, 0.0, None)],
    )
    assert trends.compute_market_betas(prices, 3).isEmpty()


def test_trend_requires_three_closes_and_has_null_r_squared_for_flat_price(table):
    doubling_rows = [price("A", day(1 + 365 * year), 2.0**year) for year in range(3)]
    assert_same_rows(
        trends.fit_growth_trends(
            table(*doubling_rows, *series("B", 7, 7, 7), *series("C", 1, 2))
        ),
        [("A", 3, 2.0, 4.0, 1.0), ("B", 3, 1.0, 7.0, None)],
    )


def test_buy_and_hold_forward_fills_closes_and_excludes_late_listings(table):
    prices = table(
        *series("A", 1, None, 3), *series("B", 2, 4), *series("C", None, 9, None, 9)
    )
    assert_same_rows(
        curves.buy_and_hold_curve(prices, stake=10),
        [
            (day(1), 2, 2, 20.0),
            (day(2), 2, 1, 30.0),
            (day(3), 2, 1, 50.0),
            (day(4), 2, 0, 50.0),
        ],
    )


def test_start_date_outcomes_require_end_price_and_break_ties_by_symbol(table):
    prices = table(*series("B", 2, 1, 4), *series("A", 1, None, 2), *series("C", 1, 9))
    assert_same_rows(
        curves.outcomes_by_start_date(prices, stake=10),
        [(day(1), 2, 20.0, 40.0, "A", 100.0), (day(2), 1, 10.0, 40.0, "B", 300.0)],
    )


@pytest.fixture
def months(table):
    closes_by_symbol = {
        "A": (1, 2, 1),
        "B": (2, 4, 6),
        "C": (4, 2, 2),
        "GAP": (1, None, 9),
    }
    rows = [
        price(symbol, month.replace(day=20), float(close))
        for symbol, closes in closes_by_symbol.items()
        for month, close in zip((JANUARY, FEBRUARY, MARCH), closes, strict=True)
        if close
    ]
    return table(*rows, price("A", FEBRUARY, 99.0))


def test_rebalanced_curve_compounds_mean_month_over_month_return(months):
    assert_same_rows(
        curves.rebalanced_curve(months, capital=100.0),
        [(JANUARY, 0, 1.0, 100.0), (FEBRUARY, 3, 1.5, 150.0), (MARCH, 3, 1.0, 150.0)],
    )


def test_monthly_comparison_uses_last_close_and_skips_ranks_after_ties(months):
    comparison = periods.compare_months(months, stake=10)
    assert_same_rows(
        comparison.select("month_start", "symbol", "current_value", "rank"),
        [
            (FEBRUARY, "A", 20.0, 1),
            (FEBRUARY, "B", 20.0, 1),
            (FEBRUARY, "C", 5.0, 3),
            (MARCH, "A", 5.0, 3),
            (MARCH, "B", 15.0, 1),
            (MARCH, "C", 10.0, 2),
        ],
    )


def test_tied_symbols_share_starting_quintile(months):
    assert_same_rows(
        periods.compute_quintile_transitions(months),
        [(1, 1, 1, 0.5, 1.5), (1, 4, 1, 0.5, 0.5), (4, 2, 1, 1.0, 1.0)],
    )


def test_trailing_period_uses_last_close_on_or_before_start_date(table):
    rows = [
        price("A", MARCH, 1.0),
        price("A", date(2024, 3, 2), 9.0),
        price("B", JANUARY, 4.0),
    ]
    rows += [price("A", APRIL, 2.0), price("B", APRIL, 2.0), price("GONE", MARCH, 1.0)]
    assert_same_rows(
        periods.compare_trailing(table(*rows)),
        [
            ("A", 1, MARCH, 1.0, 2.0, 100.0, 1),
            ("B", 1, JANUARY, 4.0, 2.0, -50.0, 2),
            ("B", 3, JANUARY, 4.0, 2.0, -50.0, 1),
        ],
    )


def test_missing_endpoint_ranks_last_and_duplicates_use_max_price(table):
    prices = table(*series("A", 1, 3), *series("A", 2), *series("B", None, 3))
    assert_same_rows(
        periods.compare_closes(prices, Span(day(1), day(2)), stake=10),
        [("A", 2.0, 3.0, 15.0, 50.0, 1), ("B", None, 3.0, None, None, 2)],
    )


def test_per_symbol_span_requires_thirty_days_to_annualise(table):
    end_rows = [price("A", day(31), 2.0), price("B", day(31), 2.0)]
    assert_same_rows(
        periods.compare_own_spans(
            table(*series("A", 1), *series("B", None, 1), *end_rows)
        ),
        [
            ("A", day(1), 1.0, day(31), 2.0, 2, 100.0, 2 ** (365 / 30), True),
            ("B", day(2), 1.0, day(31), 2.0, 2, 100.0, None, False),
        ],
    )


@pytest.fixture
def race(table):
    return table(
        *series("A", 1, 2, 2),
        *series("B", 2, 4, 1),
        *series("C", 2, None, 8),
        *series("D", 2, 3)
    )


def test_leaders_include_ties(race):
    assert_same_rows(
        periods.find_leaders_since_start(race),
        [(day(2), "A", 100.0, 3), (day(2), "B", 100.0, 3), (day(3), "C", 300.0, 3)],
    )


def test_top_movers_include_ties_and_exclude_flat_days_and_gaps(race):
    assert_same_rows(
        periods.find_top_movers(race, places=1).select(
            "price_date", "symbol", "side", "rank"
        ),
        [
            (day(2), "A", "gainer", 1),
            (day(2), "B", "gainer", 1),
            (day(3), "B", "loser", 1),
        ],
    )


def test_rank_all_moves_includes_moves_across_gaps(race):
    assert_same_rows(
        periods.rank_all_moves(race).select("symbol", "previous_date", "rank"),
        [
            ("C", day(1), 1),
            ("A", day(1), 2),
            ("B", day(1), 2),
            ("D", day(1), 4),
            ("A", day(2), 5),
            ("B", day(2), 6),
        ],
    )
