from datetime import date

from pyspark.sql.functions import explode, lit, sequence

from stakeline.operators.requests import plan_gap_requests
from stakeline.operators.tickers import (
    apply_renames,
    period_covers,
    resolve_chains,
    build_ticker_periods,
)
from stakeline.schemas import MARKET_DAYS, TICKER_CHANGES
from stakeline.sources.tables import load_known_changes
from tests.support import assert_same_rows, day, price, collect_sorted_rows


def test_rename_requires_exact_ticker_match(spark, frame):
    df = frame([("FB",), ("FBHS",), ("fb",), ("ANTM",), (None,)], "symbol string")
    renamed_df = apply_renames(df, load_known_changes(spark))
    assert_same_rows(renamed_df, [("META",), ("FBHS",), ("fb",), ("ELV",), (None,)])


def test_rename_applies_only_to_rows_before_change_date(spark, frame):
    df = frame(
        [("FB", date(2022, 6, 8)), ("FB", date(2022, 6, 9))], "symbol string, day date"
    )
    renamed_df = apply_renames(df, load_known_changes(spark), as_of="day")
    assert_same_rows(renamed_df, [("META", date(2022, 6, 8)), ("FB", date(2022, 6, 9))])


def test_every_date_has_exactly_one_ticker(frame):
    changes = frame(
        [("Z", "S", day(2)), ("Y", "S", day(2)), ("X", "S", day(4))], TICKER_CHANGES
    )
    periods = build_ticker_periods(
        frame([("S",), ("S",), (None,)], "symbol string"), changes
    )
    days = periods.withColumn("day", explode(sequence(lit(day(1)), lit(day(4)))))
    assert collect_sorted_rows(days.filter(period_covers("day")), "day", "ticker") == [
        (day(1), "Y"),
        (day(2), "X"),
        (day(3), "X"),
        (day(4), "S"),
    ]


def build_gap_requests(frame, last_symbol, *changes):
    prices = frame([price("OLD", day(1), 1.0), price(last_symbol, day(10), 1.0)])
    calendar = frame([(day(i), True) for i in range(1, 11)], MARKET_DAYS)
    return plan_gap_requests(prices, calendar, frame(changes, TICKER_CHANGES))


def test_gap_requests_are_split_at_ticker_changes(frame):
    assert collect_sorted_rows(
        build_gap_requests(frame, "NEW", ("OLD", "NEW", day(5))), "request_path"
    ) == [
        ("/v2/aggs/ticker/NEW/range/1/day/2024-01-05/2024-01-09",),
        ("/v2/aggs/ticker/OLD/range/1/day/2024-01-02/2024-01-04",),
    ]
    two_rename_requests = build_gap_requests(
        frame, "NEW", ("OLD", "MID", day(3)), ("MID", "NEW", day(6))
    )
    assert collect_sorted_rows(
        two_rename_requests, "from_date", "to_date", "ticker", "symbol"
    ) == [
        (day(2), day(2), "OLD", "NEW"),
        (day(3), day(5), "MID", "NEW"),
        (day(6), day(9), "NEW", "NEW"),
    ]


def test_reused_ticker_is_not_requested_for_former_company(frame):
    assert build_gap_requests(frame, "OLD", ("OLD", "NEW", day(5))).isEmpty()


def test_long_rename_chain_resolves_to_final_ticker(frame):
    length = 70
    chain = [(f"T{step}", f"T{step + 1}", day(step)) for step in range(length)]
    assert_same_rows(
        resolve_chains(frame(chain, TICKER_CHANGES)),
        [
            (f"T{step}", f"T{length}", length - step, day(length - 1))
            for step in range(length)
        ],
    )


def test_rename_cycle_terminates_when_dates_stop_increasing(frame):
    cycle = [("A", "B", day(1)), ("B", "A", day(2)), ("SELF", "SELF", day(1))]
    assert_same_rows(
        resolve_chains(frame(cycle, TICKER_CHANGES)),
        [("A", "A", 2, day(2)), ("B", "A", 1, day(2)), ("SELF", "SELF", 1, day(1))],
    )
