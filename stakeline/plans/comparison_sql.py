"""DuckDB reference queries for ``plans.comparison``."""

from stakeline.plans.loading_sql import HISTORY_BACKFILL
from stakeline.plans.shared_sql import (
    RESOLVED_INSTRUMENTS_CTE,
    LOADED_PRICES_CTE,
    PRICE_COLUMNS,
    RANKED_POSITIONS_CTE,
    round_to_cents,
    compared,
)

_AMOUNT_COLUMNS = (
    "initial_investment",
    "start_price",
    "end_price",
    "no_shares",
    "current_value",
    "change_percentage",
)
_PUBLISHED_CTE = f"""
published AS (
    SELECT * REPLACE ({", ".join(f"{round_to_cents(name)} AS {name}" for name in _AMOUNT_COLUMNS)}) FROM compared
)"""

FIRST_RUN_COMPARISON = f"""
WITH due(price_date) AS (VALUES (DATE '2023-03-13'), (DATE '2025-03-12')), {LOADED_PRICES_CTE},
positions AS (
    SELECT company_name, symbol, initial_investment,
           max(price) FILTER (price_date = DATE '2023-03-13') AS start_price,
           max(price) FILTER (price_date = DATE '2025-03-12') AS end_price
    FROM loaded GROUP BY ALL
), {RANKED_POSITIONS_CTE}, {_PUBLISHED_CTE}
SELECT * FROM published"""

RERUN_COMPARISON = f"""
WITH due AS (
    SELECT DATE '2025-03-20' AS price_date
    WHERE DATE '2025-03-20' > ALL (SELECT price_date FROM daily_prices)
    UNION ALL
    SELECT DATE '2023-03-21' WHERE DATE '2023-03-21' < ALL (SELECT price_date FROM daily_prices)
), {LOADED_PRICES_CTE},
extended AS (SELECT {PRICE_COLUMNS} FROM daily_prices UNION ALL SELECT * FROM loaded),
{compared("extended")}, {_PUBLISHED_CTE}
SELECT * EXCLUDE (start_date, end_date, no_shares) FROM published"""

ENDPOINT_COMPARISON = (
    f"WITH {compared('daily_prices')}, {_PUBLISHED_CTE} SELECT * FROM published"
)

GREATEST_INCREASE = f"""
WITH {compared("daily_prices")}
SELECT company_name, symbol, initial_investment,
       {round_to_cents("change_percentage")} AS change_percentage,
       {round_to_cents("current_value")} AS current_value,
       {round_to_cents("current_value")} - initial_investment AS gross_profit
FROM compared WHERE rank = 1"""

INVESTMENT_TOTAL = f"""
WITH {compared("daily_prices")}
SELECT start_date, end_date, count(*) AS positions, count(*) - count(current_value) AS unpriced,
       sum(initial_investment) AS initial_total,
       {round_to_cents(f"sum({round_to_cents('current_value')})")} AS current_total
FROM compared GROUP BY start_date, end_date"""

PROFIT_CONTRIBUTIONS = f"""
WITH {compared("daily_prices")},
gains AS (
    SELECT company_name, symbol, initial_investment,
           {round_to_cents(round_to_cents("current_value") + " - initial_investment")} AS gross_profit
    FROM compared WHERE gross_profit > 0
)
SELECT *, gross_profit / sum(gross_profit) OVER () AS gain_share,
       coalesce(sum(gross_profit) OVER (
           ORDER BY gross_profit DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
       ), 0) / sum(gross_profit) OVER () AS share_above
FROM gains"""

COMPARISON_COLUMN_TOTALS = f"WITH {compared('daily_prices')}, {_PUBLISHED_CTE} " + " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, sum({name})::DOUBLE AS total, count({name}) AS value_count "
    "FROM published"
    for name in (*_AMOUNT_COLUMNS, "rank")
)


def _format_amount(amount: str) -> str:
    return f"coalesce(regexp_replace(printf('%.2f', {round_to_cents(amount)}), '0$', ''), 'None')"


RESULTS_REPORT = f"""
WITH {compared("daily_prices")},
winner AS (
    SELECT *, sum(initial_investment) OVER () AS initial_total,
           sum({round_to_cents("current_value")}) OVER () AS current_total
    FROM compared
    ORDER BY change_percentage DESC NULLS LAST, symbol NULLS LAST, company_name NULLS LAST,
             initial_investment
    LIMIT 1
)
SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS line_no, unnest([
    'Current date: ' || end_date,
    'Start date: ' || start_date,
    'Greatest relative increase:  ' || coalesce(company_name, 'None')
        || ' (' || coalesce(symbol, 'None') || ')',
    'Growth %:  ' || {_format_amount("change_percentage")},
    'Gross profit: $ ' || {_format_amount(round_to_cents("current_value") + " - initial_investment")} || ' ',
    'Initial total investment:  ' || {_format_amount("initial_total")},
    'Current total investment (growth):  ' || {_format_amount("current_total")}
]) AS line
FROM winner"""

FULL_HISTORY_ANSWERS = f"""
WITH history AS ({HISTORY_BACKFILL}),
symbols AS (
    SELECT symbol,
           nullif(max(price) FILTER (price_date = (SELECT min(price_date) FROM history)), 0) AS s,
           max(price) FILTER (price_date = (SELECT max(price_date) FROM history)) AS e
    FROM history GROUP BY symbol
),
valued AS (
    SELECT symbol, (e - s) / s * 100 AS change, {round_to_cents("10000 / s * e")} AS value FROM symbols
),
winner AS (SELECT * FROM valued WHERE change IS NOT NULL ORDER BY change DESC, symbol LIMIT 1)
SELECT (SELECT min(price_date) FROM history) AS start_date,
       (SELECT max(price_date) FROM history) AS end_date,
       count(*) AS symbols, count(*) * 10000::DOUBLE AS initial_total,
       {round_to_cents("sum(value)")} AS current_total,
       (SELECT symbol FROM winner) AS winner_symbol,
       (SELECT {round_to_cents("change")} FROM winner) AS growth_percentage,
       (SELECT value - 10000 FROM winner) AS gross_profit
FROM valued"""

ENDPOINT_SNAPSHOT = f"""
SELECT 'start' AS endpoint, {PRICE_COLUMNS} FROM daily_prices
WHERE price_date = (SELECT min(price_date) FROM daily_prices)
UNION ALL
SELECT 'end', {PRICE_COLUMNS} FROM daily_prices
WHERE price_date = (SELECT max(price_date) FROM daily_prices)"""

BACKFILLED_COMPARISON = f"""
WITH {RESOLVED_INSTRUMENTS_CTE},
missing AS (FROM ({HISTORY_BACKFILL}) h ANTI JOIN daily_prices USING (symbol, price_date)),
filled AS (
    SELECT {PRICE_COLUMNS} FROM daily_prices
    UNION ALL
    SELECT company_name, symbol, 10000, price_date, price FROM followed JOIN missing USING (symbol)
),
counted AS (
    SELECT company_name, symbol, initial_investment, count(*) AS table_rows FROM filled GROUP BY ALL
),
{compared("filled")}, {_PUBLISHED_CTE}
SELECT c.*, start_price, end_price, current_value, change_percentage, rank
FROM published p JOIN counted c
  ON c.company_name IS NOT DISTINCT FROM p.company_name AND c.symbol IS NOT DISTINCT FROM p.symbol
 AND c.initial_investment = p.initial_investment"""
