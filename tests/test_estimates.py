"""Test approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from stakeline.plans.feed import distinct_tickers_approx
from stakeline.plans.feed_sql import EXACT_COVERAGE
from stakeline.plans.performance import change_quantiles_approx
from stakeline.plans.performance_sql import SORTED_MONTHLY_CHANGES
from tests.support import collect_sorted_rows, run_sql

pytestmark = pytest.mark.parametrize("tables", ["medium", "odd", "empty"])


def test_distinct_counts_are_within_five_percent(spark, data_dirs, tables):
    approx_rows = collect_sorted_rows(distinct_tickers_approx(spark, data_dirs[tables]))
    exact_rows = sorted(run_sql(EXACT_COVERAGE, data_dirs[tables]).fetchall())
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_dirs, tables
):
    changes_by_month = dict(
        run_sql(SORTED_MONTHLY_CHANGES, data_dirs[tables]).fetchall()
    )
    approx_rows = collect_sorted_rows(change_quantiles_approx(spark, data_dirs[tables]))
    assert len(approx_rows) == 7 * len(changes_by_month)
    for month, percentile, count, value in approx_rows:
        changes = changes_by_month[month]
        min_rank = bisect_left(changes, value) + 1
        max_rank = bisect_right(changes, value)
        rank_tolerance = 0.001 * count + 1
        assert count == len(changes)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= count * percentile / 100
            <= max_rank + rank_tolerance
        )
