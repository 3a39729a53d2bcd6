"""DuckDB SQL equivalents of the plans in ``plans.valuation``."""

from stakeline.plans.shared_sql import CLOSES_CTE, LOTS_CTE, MONTHLY_MOVES_CTE

EQUAL_STAKE_VALUE_CURVE = f"""
WITH {CLOSES_CTE},
held AS (
    SELECT symbol, 10000 / price AS shares,
           unnest((SELECT list(DISTINCT price_date) FROM closes)) AS valued_on
    FROM closes WHERE price_date = (SELECT min(price_date) FROM closes)
)
SELECT valued_on AS price_date, count(*) AS positions,
       count(*) FILTER (c.price_date = valued_on) AS quoted_positions,
       sum(shares * price) AS total_value
FROM held h ASOF JOIN closes c ON c.symbol = h.symbol AND valued_on >= c.price_date
GROUP BY valued_on"""

VALUE_BY_START_DATE = f"""
WITH {CLOSES_CTE},
stakes AS (
    SELECT s.price_date AS start_date, s.symbol, 10000 / s.price * e.price AS value,
           (e.price - s.price) / s.price * 100 AS change
    FROM closes s JOIN closes e ON e.symbol = s.symbol AND e.price_date > s.price_date
    WHERE e.price_date = (SELECT max(price_date) FROM closes)
)
SELECT start_date, count(*) AS positions, count(*) * 10000::DOUBLE AS initial_total,
       sum(value) AS current_total, first(symbol ORDER BY change DESC, symbol) AS winner_symbol,
       max(change) AS winner_change_percentage
FROM stakes GROUP BY start_date"""

REBALANCED_VALUE_CURVE = f"""
WITH {MONTHLY_MOVES_CTE},
factors AS (
    SELECT month_start, count(end_price) AS positions,
           coalesce(avg(end_price / start_price), 1) AS growth_factor
    FROM month_closes LEFT JOIN monthly_moves USING (symbol, month_start) GROUP BY month_start
)
SELECT *, 1000000 * product(growth_factor) OVER (ORDER BY month_start) AS total_value FROM factors
"""

PORTFOLIO_VALUATION = f"""
WITH {LOTS_CTE}
SELECT h.portfolio_id, count(shares) AS priced_holdings,
       count(*) - count(shares) AS unpriced_holdings,
       coalesce(sum(l.initial_investment), 0) AS initial_total,
       coalesce(sum(shares * last_price), 0) AS current_total,
       sum(shares * last_price) / sum(l.initial_investment) AS growth_factor
FROM holdings h LEFT JOIN lots l USING (holding_id) GROUP BY h.portfolio_id"""

PORTFOLIO_MONTH_END_VALUES = f"""
WITH {LOTS_CTE},
statements AS (
    SELECT *, unnest((SELECT list(DISTINCT last_day(price_date)) FROM closes)) AS month_end
    FROM lots
)
SELECT portfolio_id, month_end, count(*) AS held, sum(initial_investment) AS invested,
       sum(shares * price) AS total_value
FROM statements s ASOF JOIN closes c ON c.symbol = s.symbol AND month_end >= c.price_date
WHERE purchase_date <= month_end GROUP BY ALL"""

PORTFOLIO_ANNUAL_YIELD = f"""
WITH RECURSIVE {LOTS_CTE},
flows AS (
    SELECT portfolio_id, initial_investment AS stake, shares * last_price AS value,
           ((SELECT max(price_date) FROM closes) - purchase_date) / 365 AS age
    FROM lots
),
totals AS (
    SELECT portfolio_id, sum(value) AS current_total,
           max(age) > 0 AND sum(value)
               BETWEEN sum(stake * pow(0.01, age)) AND sum(stake * pow(100, age)) AS solvable
    FROM flows GROUP BY portfolio_id
),
bisection AS (
    SELECT portfolio_id, current_total, 0 AS step, 0.01::DOUBLE AS low, 100::DOUBLE AS high
    FROM totals WHERE solvable
    UNION ALL
    SELECT portfolio_id, current_total, step + 1,
           if(sum(stake * pow((low + high) / 2, age)) < current_total, (low + high) / 2, low),
           if(sum(stake * pow((low + high) / 2, age)) < current_total, high, (low + high) / 2)
    FROM bisection JOIN flows USING (portfolio_id) WHERE step < 60
    GROUP BY portfolio_id, current_total, step, low, high
)
SELECT t.portfolio_id, t.current_total, low AS annual_factor
FROM totals t LEFT JOIN bisection b ON b.portfolio_id = t.portfolio_id AND step = 60"""

PORTFOLIO_VALUE_AT_RISK = f"""
WITH {LOTS_CTE},
days AS (
    SELECT DISTINCT price_date FROM closes WHERE price_date > (SELECT min(price_date) FROM closes)
),
gains AS (
    SELECT *, price / lag(price) OVER (PARTITION BY symbol ORDER BY price_date) - 1 AS gain
    FROM closes
),
replayed AS (SELECT *, unnest((SELECT list(price_date) FROM days)) AS price_date FROM lots),
worst AS (
    SELECT portfolio_id, -sum(shares * last_price * coalesce(gain, 0)) AS loss
    FROM replayed LEFT JOIN gains USING (symbol, price_date) GROUP BY portfolio_id, price_date
    QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY loss DESC)
            <= ceil(count(*) OVER (PARTITION BY portfolio_id) / 100)
),
totals AS (SELECT portfolio_id, sum(shares * last_price) AS current_total FROM lots GROUP BY ALL)
SELECT portfolio_id, current_total, (SELECT count(*) FROM days) AS scenarios,
       min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
FROM totals LEFT JOIN worst USING (portfolio_id) GROUP BY portfolio_id, current_total"""
