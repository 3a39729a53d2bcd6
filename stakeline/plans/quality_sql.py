"""DuckDB SQL equivalents of the plans in ``plans.quality``."""

from stakeline.plans.inputs import REPORTING_DATES
from stakeline.plans.shared_sql import (
    CLOSES_CTE,
    FLATTENED_CHANGES_SUBQUERY,
    RESOLVED_INSTRUMENTS_CTE,
    MOVES_CTE,
    PRICE_COLUMNS,
    SYMBOL_CLOSES_CTE,
    compared,
    resolve_symbol,
)


def _pivot_date_columns(agg_template: str) -> str:
    return ", ".join(
        agg_template.format(on=f"FILTER (price_date = DATE '{day}')")
        + f" AS d_{day:%Y_%m_%d}"
        for day in REPORTING_DATES
    )


TABLE_PREVIEW = f"""
SELECT CAST(row_number() OVER (
    ORDER BY company_name NULLS FIRST, price_date, symbol NULLS FIRST, initial_investment,
             price NULLS FIRST
) AS INTEGER) AS row_no, {PRICE_COLUMNS}
FROM daily_prices QUALIFY row_no <= 20"""

PRICE_PIVOT_BY_DATE = f"""
SELECT company_name, symbol, initial_investment, {_pivot_date_columns("sum(price) {on}")}
FROM daily_prices GROUP BY ALL"""

ROW_COUNT_PIVOT = f"""
SELECT company_name, {_pivot_date_columns("nullif(count(*) {on}, 0)")}
FROM daily_prices GROUP BY company_name"""

DUPLICATE_GROUPS = """
SELECT price_date, company_name, count(*) AS row_count, count(DISTINCT symbol) AS symbols,
       count(DISTINCT price) AS prices
FROM daily_prices GROUP BY ALL HAVING count(*) > 1"""

UNIQUENESS_GATE = """
SELECT price_date, sum(n)::BIGINT AS total_rows, count(*) FILTER (n > 1) AS duplicate_groups,
       sum(n - 1)::BIGINT AS surplus_rows, max(n) = 1 AS passed,
       if(max(n) = 1, count(*), 0) AS published_rows
FROM (SELECT price_date, company_name, count(*) AS n FROM daily_prices GROUP BY ALL)
GROUP BY price_date"""

STORE_RECONCILIATION = f"""
WITH {SYMBOL_CLOSES_CTE},
restated AS (
    SELECT {resolve_symbol("p.symbol", "p.price_date")} AS symbol, price_date, price
    FROM daily_prices p WHERE p.symbol IS NOT NULL AND price IS NOT NULL
),
kept AS (SELECT symbol, price_date, max(price) AS stored_price FROM restated GROUP BY ALL),
answered AS (
    SELECT symbol, price_date, price AS source_price
    FROM symbol_closes SEMI JOIN daily_prices USING (price_date)
)
SELECT *, CASE WHEN stored_price IS NULL THEN 'missing_in_store'
               WHEN source_price IS NULL THEN 'missing_in_source'
               ELSE 'price_differs' END AS finding
FROM kept FULL JOIN answered USING (symbol, price_date)
WHERE coalesce(abs(stored_price - source_price) > 0.001, true)"""

LIST_COVERAGE = f"""
WITH {RESOLVED_INSTRUMENTS_CTE}, {compared("daily_prices")},
listed AS (SELECT DISTINCT symbol, true AS is_listed FROM followed),
kept AS (
    SELECT symbol, min(price_date) AS first_date, max(price_date) AS last_date
    FROM daily_prices GROUP BY symbol
),
outcomes AS (
    SELECT symbol,
           CASE WHEN count(change_percentage) > 0 THEN 'compared'
                WHEN count(start_price + end_price) > 0 THEN 'zero_price'
                WHEN count(DISTINCT initial_investment) > 1 THEN 'split_by_stake'
                ELSE 'split_by_name' END AS outcome
    FROM compared WHERE coalesce(start_price, end_price) IS NOT NULL
    GROUP BY symbol HAVING count(start_price) > 0 AND count(end_price) > 0
),
tickers AS (
    SELECT s.*, coalesce(d.symbol, s.symbol) AS company,
           (SELECT start_date FROM ends) AS start_date, (SELECT end_date FROM ends) AS end_date
    FROM (FROM listed FULL JOIN kept USING (symbol) LEFT JOIN outcomes USING (symbol)) s
    LEFT JOIN {FLATTENED_CHANGES_SUBQUERY} d ON d.old_symbol = s.symbol
    WHERE s.symbol IS NOT NULL
)
SELECT symbol, first_date, last_date, is_listed IS NOT NULL AS is_listed,
       CASE WHEN outcome IS NOT NULL THEN outcome
            WHEN first_date = start_date AND last_date = end_date THEN 'null_price'
            WHEN count(first_date) OVER family = 0 THEN 'never_priced'
            WHEN min(first_date) OVER family > start_date THEN 'starts_late'
            WHEN max(last_date) OVER family < end_date THEN 'ends_early'
            ELSE 'split_by_ticker' END AS status
FROM tickers WINDOW family AS (PARTITION BY company)"""

PRICE_GAPS = f"""
WITH {MOVES_CTE}
SELECT symbol, min(calendar_date) AS gap_from, max(calendar_date) AS gap_to,
       count(*) AS missing_days
FROM moves JOIN market_days ON calendar_date > previous_date AND calendar_date < price_date
WHERE is_open GROUP BY symbol, price_date"""

FORWARD_FILLED_PRICES = f"""
WITH {CLOSES_CTE},
lives AS (SELECT symbol, min(price_date) AS born, max(price_date) AS gone FROM closes GROUP BY 1),
trading AS (
    SELECT symbol, calendar_date FROM lives
    JOIN market_days ON calendar_date BETWEEN born AND gone WHERE is_open
)
SELECT t.symbol, calendar_date AS price_date, price, c.price_date AS quoted_on,
       c.price_date < calendar_date AS is_filled
FROM trading t ASOF JOIN closes c ON c.symbol = t.symbol AND calendar_date >= c.price_date"""

PRICE_SPIKES = f"""
WITH {CLOSES_CTE},
neighbours AS (
    SELECT *, lag(price) OVER history AS previous_price, lead(price) OVER history AS next_price
    FROM closes WINDOW history AS (PARTITION BY symbol ORDER BY price_date)
)
SELECT *, CASE WHEN price > 1.5 * previous_price AND price > 1.5 * next_price THEN 'up'
               WHEN previous_price > 1.5 * price AND next_price > 1.5 * price THEN 'down'
          END AS direction
FROM neighbours WHERE direction IS NOT NULL"""

STALE_PRICE_RUNS = f"""
WITH {CLOSES_CTE},
islands AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY price_date)
              - row_number() OVER (PARTITION BY symbol, price ORDER BY price_date) AS island
    FROM closes
)
SELECT symbol, min(price_date) AS run_from, max(price_date) AS run_to, count(*) AS closes, price
FROM islands GROUP BY symbol, price, island HAVING count(*) >= 5"""
