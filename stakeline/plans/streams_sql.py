"""DuckDB SQL queries that reproduce the final output of the plans in ``plans.streams``."""

from stakeline.plans.shared_sql import (
    CLOSES_CTE,
    LOTS_CTE,
    QUOTES_CTE,
    SYMBOL_CLOSES_CTE,
)

STREAM_CLOSE_INGEST = f"WITH {SYMBOL_CLOSES_CTE} SELECT * FROM symbol_closes"

STREAM_FETCH_HEALTH = f"""
WITH {QUOTES_CTE}
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
       count(*) FILTER (http_status = 429) AS throttled, count(close) AS usable
FROM quotes GROUP BY 1"""

STREAM_RETRY_MATCHING = f"""
WITH {QUOTES_CTE}
SELECT t.response_id, t.ticker, t.request_date, r.response_id AS retry_id,
       r.close IS NOT NULL AS recovered
FROM quotes t
LEFT JOIN quotes r ON r.ticker = t.ticker AND r.request_date = t.request_date
 AND r.fetched_at BETWEEN t.fetched_at + INTERVAL 60 SECOND AND t.fetched_at + INTERVAL 120 SECOND
WHERE t.http_status = 429
QUALIFY row_number() OVER (PARTITION BY t.response_id ORDER BY r.fetched_at, r.response_id) = 1"""

STREAM_DUPLICATE_ALERTS = """
SELECT batch_no, price_date, company_name, count(DISTINCT update_id) AS updates,
       min(price) AS low_price, max(price) AS high_price, max(issued_at) AS last_issued_at
FROM price_updates GROUP BY ALL HAVING updates > 1"""

STREAM_RUNNING_COMPARISON = f"""
WITH {CLOSES_CTE},
starts AS (
    SELECT symbol, price AS start_price FROM closes QUALIFY price_date = min(price_date) OVER ()
),
ends AS (SELECT symbol, price AS end_price FROM closes QUALIFY price_date = max(price_date) OVER ())
SELECT *, 10000 / start_price * end_price AS current_value,
       (end_price - start_price) / start_price * 100 AS change_percentage,
       CAST(rank() OVER (ORDER BY change_percentage DESC NULLS LAST) AS INTEGER) AS rank
FROM starts FULL JOIN ends USING (symbol)"""

STREAM_PORTFOLIO_VALUE = f"""
WITH {LOTS_CTE},
newest AS (
    SELECT symbol, price FROM price_updates JOIN last_closes USING (symbol)
    WHERE price > 0 AND price_date >= last_date
    QUALIFY row_number() OVER (
        PARTITION BY symbol ORDER BY price_date DESC, batch_no DESC, issued_at DESC, update_id DESC
    ) = 1
)
SELECT portfolio_id, sum(initial_investment) AS initial_total,
       sum(shares * coalesce(price, last_price)) AS current_total
FROM lots LEFT JOIN newest USING (symbol) GROUP BY portfolio_id"""
