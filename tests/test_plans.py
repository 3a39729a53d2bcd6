"""Test every plan on generated, edge-case and empty tables, against reference SQL if available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stakeline.operators.joins import BROADCAST_LIMIT_SETTING
from stakeline.plans.catalog import get_all_plans
from tests.support import assert_matches_sql, get_reference_sql

PLANS = get_all_plans()

# The edge-case dataset also exercises the non-broadcast join paths and a non-default time zone.
SETTINGS = {
    "small": {},
    "odd": {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty": {},
}

# Each of these plans is covered by a brute-force, round-trip or holdout test in another module.
PLANS_WITHOUT_SQL = {
    "change_quantiles_approx",
    "distinct_tickers_approx",
    "drift_rebalancing",
    "next_month_rank_forecast",
    "price_table_compaction",
    "return_factors",
    "risk_return_clusters",
    "similar_instruments_approx",
    "suspect_price_scores",
    "volatility_forecast",
}


def check_plan(spark, name: str, data_dir: str, settings: dict[str, str]) -> None:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    result_df = PLANS[name](session, data_dir)
    if reference_sql := get_reference_sql(PLANS[name]):
        assert_matches_sql(result_df, reference_sql, data_dir)
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def checks(request, spark, data_dirs):
    """Run the selected plan checks concurrently, since query planning is single-threaded."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_plan_gives_its_stated_result
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, tables): pool.submit(
            check_plan, spark, name, data_dirs[tables], SETTINGS[tables]
        )
        for name, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS)
@pytest.mark.parametrize("name", PLANS)
def test_plan_gives_its_stated_result(checks, name, tables):
    checks[name, tables].result()
