"""DuckDB SQL equivalents of the plans in ``plans.upkeep``."""

from stakeline.plans.shared_sql import PRICE_COLUMNS, RESTATED_PRICES_CTE

_IS_LATEST_UPDATE = """row_number() OVER (
    PARTITION BY symbol, price_date ORDER BY batch_no DESC, issued_at DESC, update_id DESC
) = 1"""

DATE_BATCH_REPLACE = f"""
SELECT {PRICE_COLUMNS} FROM daily_prices ANTI JOIN price_updates USING (price_date)
UNION ALL
SELECT {PRICE_COLUMNS} FROM (SELECT DISTINCT * FROM price_updates)
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY price_date)"""

PRICE_UPSERT = f"""
WITH winners AS (
    SELECT {PRICE_COLUMNS} FROM price_updates WHERE symbol IS NOT NULL AND price IS NOT NULL
    QUALIFY {_IS_LATEST_UPDATE}
)
SELECT {PRICE_COLUMNS} FROM daily_prices ANTI JOIN winners USING (symbol, price_date)
UNION ALL
SELECT * FROM winners"""

PRICE_TABLE_DEDUP = """
SELECT company_name, symbol, initial_investment, price_date, max(price) AS price
FROM daily_prices GROUP BY ALL"""

RESTATE_RENAMED_SYMBOLS = f"WITH {RESTATED_PRICES_CTE} SELECT * FROM restated"

REDATE_LATEST_DAY = """
SELECT company_name, symbol, initial_investment,
       if(price_date = max(price_date) OVER (), price_date - 1, price_date) AS price_date, price
FROM daily_prices"""

# The CSV store export, excluding the row index because its order is unspecified.
CSV_STORE_ROWS = f"""
SELECT * REPLACE (nullif(company_name, '') AS company_name, nullif(symbol, '') AS symbol) FROM (
    SELECT {PRICE_COLUMNS} FROM daily_prices
    UNION ALL
    SELECT {PRICE_COLUMNS} FROM price_updates
    WHERE price_date > ALL (SELECT price_date FROM daily_prices)
       OR price_date < ALL (SELECT price_date FROM daily_prices)
    QUALIFY {_IS_LATEST_UPDATE}
)"""
