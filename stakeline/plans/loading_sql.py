"""DuckDB SQL equivalents of the plans in ``plans.loading``."""

from string import ascii_lowercase, ascii_uppercase

from stakeline.plans.quality_sql import PRICE_GAPS
from stakeline.plans.shared_sql import (
    FLATTENED_CHANGES_SUBQUERY,
    RESOLVED_INSTRUMENTS_CTE,
    LOADED_PRICES_CTE,
    PRICE_COLUMNS,
    QUOTES_CTE,
    RESTATED_PRICES_CTE,
    round_to_cents,
    build_csv_lines_cte,
    extract_json_number,
    resolve_symbol,
    ticker_as_of,
)

_LIST_LINES_CTE = build_csv_lines_cte("list_files", ["company_name", "symbol"])

INSTRUMENT_LIST_LOAD = f"""
WITH {_LIST_LINES_CTE}
SELECT file_name, company_name, l.symbol AS listed_symbol, coalesce(c.symbol, l.symbol) AS symbol,
       10000::DOUBLE AS initial_investment
FROM lines l LEFT JOIN ticker_changes c ON c.old_symbol = l.symbol WHERE well_formed"""

INSTRUMENT_LIST_MERGE = f"""
WITH {RESOLVED_INSTRUMENTS_CTE},
listed AS (
    SELECT symbol, max(company_name) AS name FROM followed WHERE symbol IS NOT NULL GROUP BY symbol
),
delivered AS (
    SELECT symbol, first(company_name ORDER BY file_name DESC, company_name DESC)
           FILTER (company_name IS NOT NULL) AS name
    FROM ({INSTRUMENT_LIST_LOAD}) WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT coalesce(l.symbol, d.symbol) AS symbol, coalesce(d.name, l.name) AS company_name,
       l.name AS previous_name,
       CASE WHEN l.symbol IS NULL THEN 'inserted'
            WHEN company_name IS DISTINCT FROM previous_name THEN 'updated'
            ELSE 'kept' END AS action
FROM listed l FULL JOIN delivered d ON d.symbol = l.symbol"""

RENAME_CHAIN_RESOLUTION = """
WITH RECURSIVE paths AS (
    SELECT old_symbol, symbol AS current_symbol, 1 AS renames, changed_on AS last_changed_on
    FROM ticker_changes
    UNION ALL
    SELECT p.old_symbol, c.symbol, renames + 1, c.changed_on
    FROM paths p
    JOIN ticker_changes c ON c.old_symbol = p.current_symbol AND c.changed_on > p.last_changed_on
)
SELECT * FROM paths QUALIFY renames = max(renames) OVER (PARTITION BY old_symbol)"""

REFRESH_PLAN = """
WITH runs AS (
    SELECT calendar_date AS run_day, (calendar_date - INTERVAL 2 YEAR)::DATE AS start_date,
           calendar_date - 1 AS end_date,
           (SELECT min(price_date) FROM daily_prices) AS stored_from,
           (SELECT max(price_date) FROM daily_prices) AS stored_to
    FROM market_days
)
SELECT *, coalesce(end_date > stored_to, true) AS needs_newer,
       coalesce(start_date < stored_from, true) AS needs_older,
       (SELECT is_open FROM market_days WHERE calendar_date = start_date) AS start_is_open,
       (SELECT is_open FROM market_days WHERE calendar_date = end_date) AS end_is_open
FROM runs"""

REQUEST_PLAN = f"""
WITH {RESOLVED_INSTRUMENTS_CTE},
wanted AS (
    SELECT DISTINCT symbol, unnest((
        SELECT list(calendar_date) FROM market_days
        WHERE is_open AND calendar_date BETWEEN DATE '2023-03-13' AND DATE '2025-03-12'
    )) AS request_date
    FROM followed WHERE symbol IS NOT NULL
),
requests AS (SELECT *, {ticker_as_of("w.symbol", "w.request_date")} AS ticker FROM wanted w)
SELECT *, '/v2/aggs/ticker/' || ticker || '/range/1/day/' || request_date || '/' || request_date
       AS request_path
FROM requests"""

GAP_REQUEST_PLAN = f"""
WITH {RESTATED_PRICES_CTE},
missing AS (
    SELECT symbol, gap_from, gap_from + unnest(range(gap_to - gap_from + 1))::INT AS missed
    FROM ({PRICE_GAPS.replace("daily_prices", "restated")})
),
named AS (SELECT *, {ticker_as_of("m.symbol", "m.missed", "direct")} AS ticker FROM missing m),
periods AS (
    SELECT *, (
        SELECT min(changed_on) FROM direct t
        WHERE t.symbol = n.symbol AND changed_on > missed
    ) AS next_change
    FROM named n
)
SELECT symbol, ticker, min(missed) AS from_date, max(missed) AS to_date,
       '/v2/aggs/ticker/' || ticker || '/range/1/day/' || from_date || '/' || to_date
       AS request_path
FROM periods GROUP BY symbol, gap_from, next_change, ticker"""

CLOSING_PRICE_INGEST = f"""
WITH due AS (SELECT DISTINCT request_date AS price_date FROM bar_responses), {LOADED_PRICES_CTE}
SELECT * FROM loaded"""

PRICE_TABLE_REFRESH = f"""
WITH due AS (
    SELECT DATE '2025-03-12' AS price_date
    WHERE DATE '2025-03-12' > ALL (SELECT price_date FROM daily_prices)
    UNION ALL
    SELECT DATE '2023-03-13' WHERE DATE '2023-03-13' < ALL (SELECT price_date FROM daily_prices)
), {LOADED_PRICES_CTE}
SELECT {PRICE_COLUMNS} FROM daily_prices UNION ALL SELECT * FROM loaded"""

MISSING_BAR_QUARANTINE = f"""
WITH due(price_date) AS (VALUES (DATE '2023-03-13'), (DATE '2025-03-12')), {LOADED_PRICES_CTE},
last_attempts AS (
    SELECT *, count(*) OVER request AS attempts, count(close) OVER request AS usable
    FROM quotes WINDOW request AS (PARTITION BY ticker, request_date)
    QUALIFY row_number() OVER (request ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT company_name, symbol, price_date AS request_date, e.ticker,
       coalesce(attempts, 0) AS attempts,
       CASE WHEN symbol IS NULL THEN 'no_symbol'
            WHEN a.ticker IS NULL THEN 'no_response'
            WHEN http_status = 429 THEN 'throttled'
            WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN document IS NULL THEN 'malformed'
            ELSE 'no_close' END AS reason
FROM expected e LEFT JOIN last_attempts a ON a.ticker = e.ticker AND a.request_date = e.price_date
WHERE coalesce(usable, 0) = 0"""

MISSED_DATES_CATCH_UP = f"""
WITH due AS (
    SELECT calendar_date AS price_date FROM market_days
    WHERE is_open AND calendar_date NOT IN (SELECT price_date FROM daily_prices)
      AND calendar_date BETWEEN (SELECT min(price_date) FROM daily_prices) AND DATE '2025-03-20'
), {LOADED_PRICES_CTE}
SELECT * FROM loaded"""

ALL_OR_NOTHING_LOAD = f"""
WITH {QUOTES_CTE},
requests AS (SELECT request_date, ticker, count(close) = 0 AS failed FROM quotes GROUP BY ALL)
SELECT request_date, count(*) AS tickers, count(*) FILTER (failed) AS failed_tickers,
       min(ticker) FILTER (failed) AS first_failed, NOT bool_or(failed) AS written,
       if(bool_or(failed), 0, count(*)) AS stored_rows
FROM requests GROUP BY request_date"""

HISTORY_BACKFILL = f"""
WITH ranges AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.results[*]') AS bars
    FROM history_responses
),
elements AS (
    SELECT history_id, ticker, fetched_at, unnest(bars) AS bar,
           generate_subscripts(bars, 1) AS place
    FROM ranges
),
bars AS (
    SELECT *, {extract_json_number("bar", "$.c")} AS close,
           TRY(epoch_ms(TRY_CAST(json_extract_string(bar, '$.t') AS BIGINT))::DATE) AS price_date
    FROM elements WHERE json_type(bar, '$.t') IN ('BIGINT', 'UBIGINT')
),
renamed AS (
    SELECT *, {resolve_symbol("b.ticker", "b.price_date")} AS symbol FROM bars b
    WHERE close IS NOT NULL AND price_date BETWEEN DATE '2019-01-01' AND DATE '9999-12-31'
)
SELECT symbol, price_date, {round_to_cents("close")} AS price FROM renamed
QUALIFY row_number() OVER (
    PARTITION BY symbol, price_date ORDER BY fetched_at DESC, history_id DESC, place
) = 1"""


def _parse_plain_number(column: str) -> str:
    is_plain_number = rf"regexp_full_match({column}, '-?[0-9]+(\.[0-9]+)?')"
    return f"if({is_plain_number}, TRY_CAST({column} AS DOUBLE), NULL)"


TYPED_CSV_LOAD = f"""
WITH {build_csv_lines_cte("price_files", ["company_name", "symbol", "stake", "dated", "amount"])},
typed AS (
    SELECT file_name, well_formed, company_name, symbol,
           {_parse_plain_number("stake")} AS initial_investment,
           if(strftime(TRY_CAST(dated AS DATE), '%Y-%m-%d') = dated AND dated >= '0001'
              AND length(dated) = 10, TRY_CAST(dated AS DATE), NULL) AS price_date,
           {_parse_plain_number("amount")} AS price
    FROM lines
)
SELECT * EXCLUDE (well_formed),
       CASE WHEN NOT well_formed THEN 'bad_shape'
            WHEN initial_investment IS NULL THEN 'bad_stake'
            WHEN price_date IS NULL THEN 'bad_date'
            WHEN price IS NULL THEN 'bad_price'
            ELSE 'ok' END AS status
FROM typed"""


def _normalize_text(column: str) -> str:
    return f"nullif(translate(trim({column}, ' '), '{ascii_lowercase}', '{ascii_uppercase}'), '')"


COMPANY_IDENTITY_RESOLUTION = f"""
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT row_number() OVER () AS entry, i.*, {_normalize_text("company_name")} AS tidy_name,
           coalesce(d.symbol, {_normalize_text("i.symbol")}) AS current_symbol
    FROM (SELECT company_name, symbol, count(*) AS listed_rows FROM instruments GROUP BY ALL) i
    LEFT JOIN {FLATTENED_CHANGES_SUBQUERY} d ON d.old_symbol = {_normalize_text("i.symbol")}
),
links AS (
    SELECT a.entry, b.entry AS other FROM entries a JOIN entries b USING (current_symbol)
    UNION
    SELECT a.entry, b.entry FROM entries a JOIN entries b USING (tidy_name)
),
reached AS (
    SELECT entry, entry AS other FROM entries
    UNION
    SELECT r.entry, l.other FROM reached r JOIN links l ON l.entry = r.other
)
SELECT e.company_name, e.symbol, e.listed_rows, e.current_symbol,
       min(o.current_symbol) AS company_symbol, count(*) AS company_entries
FROM entries e JOIN reached r USING (entry) JOIN entries o ON o.entry = r.other GROUP BY ALL"""
