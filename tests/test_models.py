"""Test models against brute-force NumPy results, injected patterns and holdout months."""

from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, dayofmonth, when

from stakeline.models.anomalies import score_price_anomalies
from stakeline.models.clusters import cluster_by_risk_and_return
from stakeline.models.factors import compute_principal_factors
from stakeline.models.forecasts import forecast_ranks, forecast_swings
from stakeline.models.regression import fit_ridge_regression
from stakeline.models.similarity import Banding, find_correlated_pairs
from stakeline.plans.inputs import HOLDOUT_START_DATE
from stakeline.plans.shared_sql import DAILY_MOVES_CTE
from stakeline.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    price,
    collect_sorted_rows,
    run_sql,
)

MONTHS = [date(2020 + offset // 12, offset % 12 + 1, 28) for offset in range(16)]
DAYS = [day(offset) for offset in range(120)]
TRAINING_SCHEMA = "usual double, square double, rest double, outcome double"


def make_price_rows(log_returns: np.ndarray, dates: list[date]) -> list[tuple]:
    """Build prices from log returns (one row per symbol), adding duplicate and invalid rows."""
    closes = 100 * np.exp(np.cumsum(np.insert(log_returns, 0, 0, axis=1), axis=1))
    rows = [
        price(f"S{i:03}", price_date, close)
        for i, series in enumerate(closes.tolist())
        for price_date, close in zip(dates, series, strict=True)
    ]
    invalid_rows = [
        price(None, dates[1], 5.0),
        price("S000", dates[2], None),
        price("S001", dates[2], 0.0),
    ]
    return rows + rows[:5] + invalid_rows


@pytest.fixture(scope="module")
def monthly_returns():
    rng = np.random.default_rng(1)
    drift = rng.normal(0, 0.05, (150, 1))
    volatility = rng.uniform(0.02, 0.1, (150, 1))
    return drift + volatility * rng.standard_normal((150, len(MONTHS) - 1))


@pytest.mark.parametrize("block_size", [2, 1_000])
def test_correlated_pairs_match_full_correlation_matrix(frame, block_size):
    rng = np.random.default_rng(2)
    returns = rng.normal(0, 0.02, (60, len(DAYS) - 1))
    returns[10:18] = returns[10] + rng.normal(0, 0.002, (8, len(DAYS) - 1))
    returns[20:26] = returns[10]
    returns[30] = -returns[31]
    returns[40] = returns[41] + rng.normal(0, 0.009, len(DAYS) - 1)
    flat_rows = [
        price(symbol, price_date, 5.0)
        for symbol in ("FLAT", "STILL")
        for price_date in DAYS
    ]
    corr_matrix = np.corrcoef(returns)

    prices = frame(make_price_rows(returns, DAYS) + flat_rows)
    assert_same_rows(
        find_correlated_pairs(prices, min_returns=100, block_size=block_size),
        [
            (f"S{a:03}", f"S{b:03}", float(corr_matrix[a, b]))
            for a, b in combinations(range(len(returns)), 2)
            if corr_matrix[a, b] >= 0.95
        ],
    )


def test_lsh_bits_and_bands_increase_with_series_count():
    small, large = (
        Banding.choose(num_series, 0.95, 0.002) for num_series in (1_000, 100_000_000)
    )
    assert small.bits < large.bits
    assert small.bands < large.bands


def test_factors_match_leading_eigenvectors(frame, monthly_returns):
    incomplete_rows = [
        price("LATE", price_date, 1.0 + i) for i, price_date in enumerate(MONTHS[3:])
    ]
    factors = compute_principal_factors(
        frame(make_price_rows(monthly_returns, MONTHS) + incomplete_rows)
    ).toPandas()
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(monthly_returns.T))
    for k in (1, 2, 3):
        factor = factors[factors.factor == k].sort_values("month_start")
        assert abs(factor.weight @ eigenvectors[:, -k]) == pytest.approx(1)
        assert factor.explained_share.to_numpy() == pytest.approx(
            eigenvalues[-k] / eigenvalues.sum()
        )


def test_factors_are_empty_with_too_few_symbols(frame, monthly_returns):
    assert compute_principal_factors(
        frame(make_price_rows(monthly_returns[:3], MONTHS))
    ).isEmpty()


def test_clusters_converge_with_lower_inertia_than_quantile_bins(
    frame, monthly_returns
):
    clusters = cluster_by_risk_and_return(
        frame(make_price_rows(monthly_returns, MONTHS))
    )
    clusters = clusters.toPandas().sort_values("symbol")
    assert clusters.mean_return.to_numpy() == pytest.approx(
        monthly_returns.mean(axis=1)
    )
    assert clusters.risk.to_numpy() == pytest.approx(
        monthly_returns.std(axis=1, ddof=1)
    )

    points = clusters[["mean_return", "risk"]] / clusters[["mean_return", "risk"]].std()
    centroids = points.groupby(clusters.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == clusters.cluster).mean() >= 0.98

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(clusters.cluster) <= 0.75 * compute_inertia(
        pd.qcut(clusters.mean_return, 5, labels=False)
    )


def test_swing_forecast_beats_previous_month_baseline(spark, data_dirs):
    prices = read_table(spark, data_dirs["medium"], "daily_prices")
    forecast = forecast_swings(prices, HOLDOUT_START_DATE)
    swings_sql = f"""
        WITH {DAILY_MOVES_CTE},
        swings AS (
            SELECT symbol, date_trunc('month', price_date)::DATE AS month_start,
                   median(abs(change_percentage)) AS swing
            FROM daily_moves GROUP BY ALL HAVING count(*) >= 10
        )
        SELECT s.symbol, s.month_start, s.swing AS actual_swing, b.swing AS swing_before
        FROM swings s JOIN swings b
          ON b.symbol = s.symbol AND b.month_start + INTERVAL 1 MONTH = s.month_start
        WHERE s.month_start >= DATE '{HOLDOUT_START_DATE}'"""
    actuals_sql = f"SELECT * EXCLUDE (swing_before) FROM ({swings_sql})"
    assert_matches_sql(
        forecast.drop("predicted_swing"), actuals_sql, data_dirs["medium"]
    )

    baseline_mae_sql = (
        f"SELECT avg(abs(actual_swing - swing_before)) FROM ({swings_sql})"
    )
    forecast_mae = forecast.agg(
        avg(F.abs(col("actual_swing") - col("predicted_swing")))
    )
    assert (
        forecast_mae.first()[0]
        < run_sql(baseline_mae_sql, data_dirs["medium"]).fetchall()[0][0]
    )


def test_swing_forecast_has_no_lookahead_bias(spark, data_dirs):
    prices = read_table(spark, data_dirs["medium"], "daily_prices")
    perturbation = when(
        col("price_date") >= HOLDOUT_START_DATE, dayofmonth("price_date")
    ).otherwise(1)

    def predict_first_month(df):
        forecast = forecast_swings(df, HOLDOUT_START_DATE)
        return forecast.where(col("month_start") == HOLDOUT_START_DATE).drop(
            "actual_swing"
        )

    expected = predict_first_month(prices).collect()
    assert expected
    assert_same_rows(
        predict_first_month(prices.withColumn("price", col("price") * perturbation)),
        expected,
    )


def test_rank_forecast_detects_persistent_drift_and_no_signal_in_noise(
    frame, monthly_returns
):
    forecast = forecast_ranks(
        frame(make_price_rows(monthly_returns, MONTHS))
    ).toPandas()
    ranks = forecast.sort_values("symbol").predicted_rank
    assert set(forecast.month_start) == {date(2021, 5, 1)}
    assert sorted(ranks) == list(range(1, len(monthly_returns) + 1))
    assert np.corrcoef(ranks, monthly_returns.mean(axis=1))[0, 1] < -0.9
    assert forecast.holdout_correlation.min() > 0.4

    noise = np.random.default_rng(3).normal(0, 0.05, monthly_returns.shape)
    assert (
        abs(
            forecast_ranks(frame(make_price_rows(noise, MONTHS)))
            .first()
            .holdout_correlation
        )
        < 0.15
    )


def test_flags_injected_anomalies_but_not_market_crashes_or_level_shifts(frame):
    rng = np.random.default_rng(4)
    market_returns = rng.normal(0, 0.01, len(DAYS) - 1)
    market_returns[30:32] = -0.2, 0.2
    returns = market_returns + rng.normal(0, 0.01, (30, len(DAYS) - 1))
    returns[5, 49:51] += 0.3, -0.3
    returns[6, 60] += 0.5
    returns[7, 70:80] = 0

    scores = score_price_anomalies(frame(make_price_rows(returns, DAYS)))
    anomalies = collect_sorted_rows(
        scores.where("score >= 0.5"), "symbol", "reason", "price_date"
    )

    assert scores.where("score BETWEEN 0 AND 1").count() == 30 * len(DAYS) + 2
    assert anomalies[:3] == [
        ("S000", "not_a_price", DAYS[2]),
        ("S001", "not_a_price", DAYS[2]),
        ("S005", "spike", DAYS[50]),
    ]
    assert len(anomalies[3:]) >= 5
    assert set(anomalies[3:]) <= {
        ("S007", "frozen", price_date) for price_date in DAYS[71:81]
    }


@pytest.mark.parametrize("count", [1, 3, 14, 15])
def test_ridge_regression_fits_any_training_set_size(frame, count):
    training_df = frame(
        [(n, n * n, n % 3, n + 2) for n in range(count)], TRAINING_SCHEMA
    )
    prediction = fit_ridge_regression(
        training_df, ["usual", "square", "rest"], "outcome", baseline="usual"
    )
    assert_same_rows(
        training_df.select(prediction.alias("outcome")),
        collect_sorted_rows(training_df, "outcome"),
    )


def test_ridge_regression_warns_and_falls_back_to_baseline_without_labels(
    frame, caplog
):
    unlabelled_df = frame([(7, 0, 0, None)], TRAINING_SCHEMA)
    prediction = fit_ridge_regression(
        unlabelled_df, ["usual"], "outcome", baseline="usual"
    )
    assert collect_sorted_rows(unlabelled_df.select(prediction)) == [(7.0,)]
    assert "no example to learn outcome from" in caplog.text
