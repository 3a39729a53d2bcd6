"""DuckDB SQL equivalents of the plans in ``plans.performance``."""

from stakeline.plans.shared_sql import (
    CLOSES_CTE,
    DAILY_MOVES_CTE,
    MONTHLY_MOVES_CTE,
    MOVES_CTE,
)

MONTHLY_COMPARISON = f"""
WITH {MONTHLY_MOVES_CTE}
SELECT *, 10000 / start_price * end_price AS current_value,
       (end_price - start_price) / start_price * 100 AS change_percentage,
       CAST(rank() OVER (PARTITION BY month_start ORDER BY change_percentage DESC) AS INT) AS rank
FROM monthly_moves"""

TRAILING_CHANGES = f"""
WITH {CLOSES_CTE},
horizons AS (
    SELECT symbol, price_date AS end_date, price AS end_price, unnest([1, 3, 6, 12]) AS months_back
    FROM closes WHERE price_date = (SELECT max(price_date) FROM closes)
),
periods AS (
    SELECT symbol, months_back, max(price_date) AS start_date,
           arg_max(price, price_date) AS start_price, end_price
    FROM horizons JOIN closes USING (symbol)
    WHERE price_date <= end_date - to_months(months_back) GROUP BY ALL
)
SELECT *, (end_price - start_price) / start_price * 100 AS change_percentage,
       CAST(rank() OVER (PARTITION BY months_back ORDER BY change_percentage DESC) AS INT) AS rank
FROM periods"""

OWN_SPAN_COMPARISON = f"""
WITH {CLOSES_CTE},
spans AS (
    SELECT symbol, min(price_date) AS first_date, arg_min(price, price_date) AS first_price,
           max(price_date) AS last_date, arg_max(price, price_date) AS last_price,
           count(*) AS closes
    FROM closes GROUP BY symbol
)
SELECT *, (last_price - first_price) / first_price * 100 AS change_percentage,
       CASE WHEN last_date - first_date >= 30
            THEN pow(last_price / first_price, 365 / (last_date - first_date)) END AS annual_factor,
       first_date = min(first_date) OVER () AND last_date = max(last_date) OVER () AS full_span
FROM spans"""

DAILY_LEADER = f"""
WITH {CLOSES_CTE}
SELECT c.price_date, c.symbol, (c.price - s.price) / s.price * 100 AS change_percentage,
       count(*) OVER (PARTITION BY c.price_date) AS contenders
FROM closes c JOIN closes s ON s.symbol = c.symbol AND s.price_date < c.price_date
WHERE s.price_date = (SELECT min(price_date) FROM closes)
QUALIFY rank() OVER (PARTITION BY c.price_date ORDER BY change_percentage DESC) = 1"""

DAILY_TOP_MOVERS = f"""
WITH {DAILY_MOVES_CTE}
SELECT price_date, symbol, if(change_percentage > 0, 'gainer', 'loser') AS side, change_percentage,
       CAST(rank() OVER (
           PARTITION BY price_date, side ORDER BY abs(change_percentage) DESC
       ) AS INTEGER) AS rank
FROM daily_moves WHERE change_percentage <> 0 QUALIFY rank <= 10"""

GLOBAL_MOVE_RANK = f"""
WITH {MOVES_CTE}
SELECT symbol, price_date, previous_date, change_percentage,
       rank() OVER (ORDER BY change_percentage DESC) AS rank
FROM moves"""

# Each month's close-to-close returns, sorted ascending, for validating the approximate percentiles.
SORTED_MONTHLY_CHANGES = f"""
WITH {MOVES_CTE}
SELECT date_trunc('month', price_date)::DATE AS month_start,
       list(change_percentage ORDER BY change_percentage) AS changes
FROM moves GROUP BY 1"""

QUINTILE_TRANSITIONS = f"""
WITH {MONTHLY_MOVES_CTE},
quintiles AS (
    SELECT symbol, month_start, end_price / start_price AS ratio,
           CAST(1 + 5 * (rank() OVER (PARTITION BY month_start ORDER BY ratio DESC) - 1)
                    // count(*) OVER (PARTITION BY month_start) AS INTEGER) AS quintile
    FROM monthly_moves
)
SELECT a.quintile AS from_quintile, b.quintile AS to_quintile, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY a.quintile) AS share,
       avg(b.ratio) AS mean_next_ratio
FROM quintiles a
JOIN quintiles b ON b.symbol = a.symbol AND b.month_start = a.month_start + INTERVAL 1 MONTH
GROUP BY a.quintile, b.quintile"""

BEST_HOLDING_PERIOD = f"""
WITH {CLOSES_CTE},
trades AS (
    SELECT s.symbol, b.price_date AS buy_date, b.price AS buy_price, s.price_date AS sell_date,
           s.price AS sell_price
    FROM (
        SELECT *, min(price) OVER (
            PARTITION BY symbol ORDER BY price_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS lowest FROM closes
    ) s
    JOIN (SELECT symbol, price, min(price_date) AS price_date FROM closes GROUP BY ALL) b
      ON b.symbol = s.symbol AND b.price = s.lowest
)
SELECT *, (sell_price - buy_price) / buy_price * 100 AS change_percentage FROM trades
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY sell_price / buy_price DESC, sell_date) = 1
"""

MAX_DRAWDOWN = f"""
WITH {CLOSES_CTE},
peaks AS (
    SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY price_date) AS peak FROM closes
),
troughs AS (
    SELECT *, price < peak AS fell FROM peaks
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY price / peak, price_date) = 1
)
SELECT t.symbol, min(c.price_date) FILTER (fell AND c.price = peak) AS peak_date,
       min(t.price_date) FILTER (fell) AS trough_date,
       min(c.price_date) FILTER (fell AND c.price >= peak AND c.price_date > t.price_date)
           AS recovery_date,
       min((peak - t.price) / peak * 100) AS drawdown_percentage
FROM troughs t JOIN closes c ON c.symbol = t.symbol GROUP BY t.symbol"""

MOVING_AVERAGE_CROSSOVERS = f"""
WITH {CLOSES_CTE},
averages AS (
    SELECT symbol, price_date, avg(price) OVER (history ROWS 19 PRECEDING) AS short_average,
           avg(price) OVER (history ROWS 49 PRECEDING) AS long_average,
           if(short_average - long_average > 0.000001, 'up', 'down') AS direction
    FROM closes WINDOW history AS (PARTITION BY symbol ORDER BY price_date)
    QUALIFY row_number() OVER history >= 50
)
SELECT * FROM averages
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY price_date)"""

ROLLING_VOLATILITY = f"""
WITH {DAILY_MOVES_CTE}
SELECT symbol, price_date,
       stddev_samp(change_percentage) OVER (history ROWS 19 PRECEDING) AS volatility
FROM daily_moves WINDOW history AS (PARTITION BY symbol ORDER BY price_date)
QUALIFY row_number() OVER history >= 20"""

MARKET_BETA = f"""
WITH {DAILY_MOVES_CTE},
returns AS (
    SELECT symbol, price / previous - 1 AS own, avg(own) OVER (PARTITION BY price_date) AS market
    FROM daily_moves
)
SELECT symbol, count(*) AS observations,
       covar_samp(own, market) / nullif(var_samp(market), 0) AS beta,
       covar_samp(own, market) / nullif(stddev_samp(own) * stddev_samp(market), 0) AS correlation
FROM returns GROUP BY symbol HAVING count(*) >= 30"""

PRICE_TREND_FIT = f"""
WITH {CLOSES_CTE},
points AS (
    SELECT symbol, ln(price) AS y,
           (price_date - min(price_date) OVER (PARTITION BY symbol)) / 365 AS x
    FROM closes
)
SELECT symbol, count(*) AS closes, exp(regr_slope(y, x)) AS annual_factor,
       exp(regr_intercept(y, x) + regr_slope(y, x) * max(x)) AS fitted_last_price,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM points GROUP BY symbol HAVING count(*) >= 3"""
