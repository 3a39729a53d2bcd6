"""DuckDB reference queries for ``plans.feed``."""

from stakeline.plans.shared_sql import (
    RESOLVED_INSTRUMENTS_CTE,
    QUOTES_CTE,
    round_to_cents,
    extract_json_number,
    ticker_as_of,
)

RESPONSE_OUTCOMES = f"""
WITH {QUOTES_CTE},
outcomes AS (
    SELECT *, count(close) OVER (PARTITION BY ticker, request_date) = 0 AS unresolved,
           CASE WHEN close IS NOT NULL THEN 'usable'
                WHEN http_status = 429 THEN 'throttled'
                WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
                WHEN document IS NULL THEN 'malformed'
                WHEN json_array_length(document, '$.results') > 0 THEN 'no_close'
                ELSE 'no_results' END AS outcome
    FROM quotes
)
SELECT request_date, outcome, count(*) AS responses, count(DISTINCT ticker) AS tickers,
       count(DISTINCT ticker) FILTER (unresolved) AS unresolved_tickers
FROM outcomes GROUP BY ALL"""

CLOSE_REVISION_HISTORY = f"""
WITH {QUOTES_CTE},
instants AS (
    SELECT ticker, request_date, fetched_at, arg_max(close, response_id) AS price
    FROM quotes WHERE close IS NOT NULL GROUP BY ALL
),
changes AS (
    SELECT * FROM instants
    QUALIFY price IS DISTINCT FROM lag(price) OVER (
        PARTITION BY ticker, request_date ORDER BY fetched_at
    )
)
SELECT ticker, request_date, CAST(row_number() OVER request AS INTEGER) AS version, price,
       fetched_at AS valid_from, lead(fetched_at) OVER request AS valid_to
FROM changes WINDOW request AS (PARTITION BY ticker, request_date ORDER BY fetched_at)"""

REVISION_IMPACT = f"""
WITH {QUOTES_CTE}, {RESOLVED_INSTRUMENTS_CTE},
answers AS (
    SELECT ticker, request_date, first({round_to_cents("close")} ORDER BY fetched_at, response_id) AS early,
           last({round_to_cents("close")} ORDER BY fetched_at, response_id) AS late
    FROM quotes WHERE close IS NOT NULL GROUP BY ALL
),
asked AS (
    SELECT *, {ticker_as_of("f.symbol", "DATE '2023-03-13'")} AS start_ticker,
           {ticker_as_of("f.symbol", "DATE '2025-03-12'")} AS end_ticker
    FROM followed f
),
changes AS (
    SELECT company_name, symbol, (e.early - s.early) / nullif(s.early, 0) * 100 AS early,
           (e.late - s.late) / nullif(s.late, 0) * 100 AS late
    FROM asked JOIN answers s ON s.ticker = start_ticker JOIN answers e ON e.ticker = end_ticker
    WHERE s.request_date = DATE '2023-03-13' AND e.request_date = DATE '2025-03-12'
)
SELECT company_name, symbol, early AS first_change_percentage,
       if(early IS NULL, NULL, rank() OVER (ORDER BY early DESC NULLS LAST)) AS first_rank,
       late AS latest_change_percentage,
       if(late IS NULL, NULL, rank() OVER (ORDER BY late DESC NULLS LAST)) AS latest_rank
FROM changes WHERE coalesce(early, late) IS NOT NULL"""

MONTHLY_BARS = f"""
WITH {QUOTES_CTE}
SELECT ticker, date_trunc('month', request_date)::DATE AS month_start, count(*) AS bars,
       first({extract_json_number("document", "$.results[0].o")} ORDER BY request_date) AS open_price,
       max({extract_json_number("document", "$.results[0].h")}) AS high_price,
       min({extract_json_number("document", "$.results[0].l")}) AS low_price,
       arg_max(close, request_date) AS close_price,
       sum({extract_json_number("document", "$.results[0].v")}) AS volume
FROM latest_quotes GROUP BY 1, 2"""

# Exact counts for validating the approximate distinct ticker counts.
EXACT_COVERAGE = """
SELECT coalesce(strftime(request_date, '%Y-%m'), 'all') AS period_label, count(*) AS response_rows,
       count(DISTINCT ticker) AS tickers, count(DISTINCT (ticker, request_date)) AS ticker_days
FROM bar_responses GROUP BY ROLLUP (strftime(request_date, '%Y-%m'))"""

BUSIEST_TICKERS_APPROX = """
SELECT ticker, count(*) AS estimated_rows, (SELECT count(*) FROM bar_responses) AS total_rows
FROM bar_responses GROUP BY ticker ORDER BY estimated_rows DESC, ticker LIMIT 20"""
