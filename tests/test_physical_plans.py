"""Test the scans and shuffles in Spark's physical plans."""

import re

import pytest

from stakeline.plans import feed, performance, quality


@pytest.fixture
def explain(spark, data_dirs, capsys):
    def get_physical_plan(plan) -> str:
        plan(spark, data_dirs["small"]).explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_series_plan_prunes_columns_and_deduplicates_before_shuffle(explain):
    physical_plan = explain(performance.max_drawdown)
    assert (
        "ReadSchema: struct<symbol:string,price_date:date,price:double>"
        in physical_plan
    )
    assert re.search(r"PushedFilters: .*GreaterThan\(price,0.0\)", physical_plan)
    operators = re.findall(r"^\(\d+\) (\w+)", physical_plan, re.MULTILINE)
    assert operators.index("HashAggregate") < operators.index("Exchange")


def test_pivot_uses_single_shuffle(explain):
    assert len(re.findall(r"\) Exchange", explain(quality.price_pivot_by_date))) == 1


@pytest.mark.parametrize("plan", [feed.monthly_bars, feed.response_outcomes])
def test_response_body_is_parsed_once_in_jvm(explain, plan):
    physical_plan = explain(plan)
    assert physical_plan.count("from_json(StructField(parts,ArrayType(StructType") == 1
    assert "Python" not in physical_plan


def test_ticker_count_prunes_body_column(explain):
    assert "body" not in explain(feed.distinct_tickers_approx)
