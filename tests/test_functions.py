import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, lit

from stakeline.functions import dates, money, payloads
from tests.odd_tables import EDGE_CASE_RESPONSE_BODIES


@pytest.fixture
def evaluate(frame):
    """Return a helper that applies a column function and maps each input value to its result."""

    def apply_to_values(column_func, type_name, values):
        df = frame([(value,) for value in values], f"value {type_name}")
        return dict(df.select("value", column_func(col("value"))).collect())

    return apply_to_values


def test_to_cents_rounds_decimal_value_half_away_from_zero(evaluate):
    expected = {
        2.675: 2.68,
        -2.675: -2.68,
        1.005: 1.01,
        0.004: 0.0,
        1e300: 1e300,
        None: None,
    }
    assert evaluate(money.to_cents, "double", expected) == expected


def test_zero_or_null_start_price_returns_null(evaluate):
    def compute_metrics(start_price):
        return array(
            money.stake_value(100, start_price, 3.0),
            money.percent_change(start_price, lit(3.0)),
        )

    expected = {2.0: [150.0, 50.0], 0.0: [None, None], None: [None, None]}
    assert evaluate(compute_metrics, "double", expected) == expected


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.1] * 10, 1.0),
        ([1e15, 0.01, -1e15], 0.01),
        ([1e40, 1e40], 2e40),
        ([None], None),
    ],
)
def test_sum_money_preserves_cent_precision(frame, amounts, total):
    df = frame([(amount,) for amount in amounts], "amount double")
    assert df.agg(money.sum_money("amount")).first()[0] == total


def test_run_window_spans_two_years_ago_to_previous_day(evaluate):
    expected = {
        date(2024, 2, 29): [date(2022, 2, 28), date(2024, 2, 28)],
        date(2025, 1, 1): [date(2023, 1, 1), date(2024, 12, 31)],
    }

    def get_window_bounds(run_day):
        return array(dates.window_start(run_day), dates.window_end(run_day))

    assert evaluate(get_window_bounds, "date", expected) == expected


def test_converts_epoch_millis_to_utc_date(evaluate):
    expected = {
        -1: date(1969, 12, 31),
        86_399_999: date(1970, 1, 1),
        86_400_000: date(1970, 1, 2),
        2**63 - 1: None,
    }
    assert evaluate(dates.utc_date, "long", expected) == expected


def test_epoch_seconds_preserves_fractional_seconds(evaluate):
    expected = {
        datetime(1970, 1, 1, 0, 1, 0, 250_000): 60.25,
        datetime(1969, 12, 31): -86_400.0,
    }
    assert evaluate(dates.epoch_seconds, "timestamp_ntz", expected) == expected


def parse_in_python(body):
    try:
        document = json.loads(body)
    except (TypeError, ValueError):
        return False, None
    results = document.get("results") if isinstance(document, dict) else None
    if not isinstance(results, list):
        return True, None

    def get_typed_field(bar, name, allowed_types):
        value = bar.get(name) if isinstance(bar, dict) else None
        return value if type(value) in allowed_types else None

    return True, [
        (
            None
            if bar is None
            else (
                get_typed_field(bar, "t", [int]),
                get_typed_field(bar, "c", [int, float]),
            )
        )
        for bar in results
    ]


def test_parse_body_matches_strict_json_parser(evaluate):
    # Synthetic data: a valid body truncated at every length, and fields with invalid types.
    valid_body = (
        '{"status":"OK","results":[{"t":5,"c":1.25},{"t":6,"c":3}],"next":null}'
    )
    edge_case_values = [
        '"1"',
        '""',
        '"NaN"',
        "true",
        "[1]",
        '{"c":1}',
        "1.5",
        "-2e2",
        "01",
        "1.",
        "+1",
    ]
    bodies = [
        *EDGE_CASE_RESPONSE_BODIES,
        *[valid_body[:length] for length in range(len(valid_body) + 1)],
        *[valid_body.replace("1.25", value) for value in edge_case_values],
        *[valid_body.replace('"t":5', f'"t":{value}') for value in edge_case_values],
    ]
    parsed = evaluate(
        lambda body: payloads.parse_body(body, ["t", "c"]), "string", bodies
    )
    assert parsed == {body: parse_in_python(body) for body in bodies}
