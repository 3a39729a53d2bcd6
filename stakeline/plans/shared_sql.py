"""Shared DuckDB SQL fragments, mostly common table expressions (CTEs)."""


def round_to_cents(amount: str) -> str:
    """Build SQL to round ``amount`` to two decimals, half away from zero, via its string form."""
    return (
        f"CAST(round(CAST(CAST({amount} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"
    )


def extract_json_number(json_col: str, path: str) -> str:
    """Build SQL to extract the JSON number at ``path``, or null if missing or non-numeric."""
    return (
        f"CASE WHEN json_type({json_col}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN TRY_CAST(json_extract_string({json_col}, '{path}') AS DOUBLE) END"
    )


def ticker_as_of(symbol: str, day: str, changes: str = "ticker_changes") -> str:
    """Build SQL to look up the ticker in effect for ``symbol`` on ``day``."""
    return f"""coalesce((
        SELECT min({{'on': t.changed_on, 'ticker': t.old_symbol}}).ticker FROM {changes} t
        WHERE t.symbol = {symbol} AND t.changed_on > {day}
    ), {symbol})"""


def resolve_symbol(ticker: str, day: str, changes: str = "ticker_changes") -> str:
    """Build SQL to map ``ticker`` to its new symbol if it was renamed after ``day``."""
    return f"""coalesce((
        SELECT t.symbol FROM {changes} t WHERE t.old_symbol = {ticker} AND t.changed_on > {day}
    ), {ticker})"""


def compared(prices_table: str) -> str:
    """Build the ``compared`` CTE: ranked positions from ``prices_table`` with unrounded values."""
    return f"""
ends AS (SELECT min(price_date) AS start_date, max(price_date) AS end_date FROM {prices_table}),
positions AS (
    SELECT company_name, symbol, initial_investment, start_date, end_date,
           sum(price) FILTER (price_date = start_date) AS start_price,
           sum(price) FILTER (price_date = end_date) AS end_price
    FROM {prices_table} JOIN ends ON price_date IN (start_date, end_date)
    GROUP BY ALL
), {RANKED_POSITIONS_CTE}"""


def build_csv_lines_cte(files_table: str, fields: list[str]) -> str:
    """Build the ``lines`` CTE: parsed CSV from ``files_table``, without headers or empty lines."""
    pattern = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(fields))

    def extract_field(index: int, name: str) -> str:
        raw = f"regexp_extract(line, '^{pattern}$', {index})"
        unquoted = f"""if({raw} LIKE '"%', replace({raw}[2:-2], '""', '"'), {raw})"""
        return f"nullif({unquoted}, '') AS {name}"

    return f"""
raw_lines AS (
    SELECT file_name, regexp_replace(unnest(string_split(content, chr(10))[2:]), '\\r$', '') AS line
    FROM {files_table}
),
lines AS (
    SELECT file_name, regexp_full_match(line, '{pattern}') AS well_formed,
           {", ".join(extract_field(index, name) for index, name in enumerate(fields, start=1))}
    FROM raw_lines WHERE line <> ''
)"""


PRICE_COLUMNS = "company_name, symbol, initial_investment, price_date, price"

RANKED_POSITIONS_CTE = """
valued AS (
    SELECT *, initial_investment / nullif(start_price, 0) AS no_shares,
           initial_investment / nullif(start_price, 0) * end_price AS current_value,
           (end_price - start_price) / nullif(start_price, 0) * 100 AS change_percentage
    FROM positions
),
compared AS (
    SELECT *, CAST(rank() OVER (
        PARTITION BY initial_investment ORDER BY change_percentage DESC NULLS LAST
    ) AS INTEGER) AS rank
    FROM valued
)"""

QUOTES_CTE = f"""
documents_read AS (
    SELECT DISTINCT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS document
    FROM bar_responses
),
quotes AS (SELECT *, {extract_json_number("document", "$.results[0].c")} AS close FROM documents_read),
latest_quotes AS (
    SELECT * FROM quotes WHERE close IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, request_date ORDER BY fetched_at DESC, response_id DESC
    ) = 1
)"""

SYMBOL_CLOSES_CTE = f"""{QUOTES_CTE},
renamed_quotes AS (
    SELECT *, {resolve_symbol("q.ticker", "q.request_date")} AS symbol FROM latest_quotes q
),
symbol_closes AS (
    SELECT symbol, request_date AS price_date, {round_to_cents("close")} AS price, response_id
    FROM renamed_quotes
    QUALIFY row_number() OVER (
        PARTITION BY symbol, request_date ORDER BY fetched_at DESC, response_id DESC
    ) = 1
)"""

# Maps each old ticker to the final symbol in its rename chain, with the ``ticker_changes`` schema.
FLATTENED_CHANGES_SUBQUERY = """(
    WITH RECURSIVE walked AS (
        SELECT old_symbol, symbol, changed_on, changed_on AS reached_on FROM ticker_changes
        UNION ALL
        SELECT w.old_symbol, c.symbol, w.changed_on, c.changed_on
        FROM walked w JOIN ticker_changes c ON c.old_symbol = w.symbol AND c.changed_on > reached_on
    )
    SELECT old_symbol, arg_max(symbol, reached_on) AS symbol, changed_on FROM walked GROUP BY ALL
)"""

RESTATED_PRICES_CTE = f"""
direct AS MATERIALIZED {FLATTENED_CHANGES_SUBQUERY},
restated AS (
    SELECT company_name, {resolve_symbol("p.symbol", "p.price_date", "direct")} AS symbol,
           initial_investment, price_date, price
    FROM daily_prices p
)"""

RESOLVED_INSTRUMENTS_CTE = """
followed AS (
    SELECT DISTINCT company_name, coalesce(c.symbol, i.symbol) AS symbol
    FROM instruments i LEFT JOIN ticker_changes c ON c.old_symbol = i.symbol
)"""

# Requires a preceding ``due(price_date)`` CTE containing the dates to load.
LOADED_PRICES_CTE = f"""{QUOTES_CTE}, {RESOLVED_INSTRUMENTS_CTE},
wanted AS (SELECT *, unnest((SELECT list(price_date) FROM due)) AS price_date FROM followed),
expected AS (SELECT *, {ticker_as_of("w.symbol", "w.price_date")} AS ticker FROM wanted w),
loaded AS (
    SELECT company_name, symbol, 10000::DOUBLE AS initial_investment, price_date,
           {round_to_cents("close")} AS price
    FROM expected e JOIN latest_quotes q ON q.ticker = e.ticker AND q.request_date = e.price_date
)"""

CLOSES_CTE = """
closes AS (
    SELECT symbol, price_date, max(price) AS price FROM daily_prices
    WHERE symbol IS NOT NULL AND price > 0 GROUP BY ALL
)"""

MOVES_CTE = f"""{CLOSES_CTE},
moves AS (
    SELECT *, lag(price_date) OVER history AS previous_date, lag(price) OVER history AS previous,
           (price - previous) / previous * 100 AS change_percentage
    FROM closes WINDOW history AS (PARTITION BY symbol ORDER BY price_date)
    QUALIFY previous IS NOT NULL
)"""

DAILY_MOVES_CTE = f"""{MOVES_CTE},
steps AS (
    SELECT price_date, lag(price_date) OVER (ORDER BY price_date) AS previous_date
    FROM (SELECT DISTINCT price_date FROM closes)
),
daily_moves AS (SELECT * FROM moves JOIN steps USING (price_date, previous_date))"""

MONTHLY_MOVES_CTE = f"""{CLOSES_CTE},
month_closes AS (
    SELECT symbol, date_trunc('month', price_date)::DATE AS month_start,
           arg_max(price, price_date) AS price
    FROM closes GROUP BY ALL
),
monthly_moves AS (
    SELECT e.month_start, e.symbol, s.price AS start_price, e.price AS end_price
    FROM month_closes e
    JOIN month_closes s ON s.symbol = e.symbol AND s.month_start + INTERVAL 1 MONTH = e.month_start
)"""

LOTS_CTE = f"""{CLOSES_CTE},
last_closes AS (
    SELECT symbol, max(price_date) AS last_date, arg_max(price, price_date) AS last_price
    FROM closes GROUP BY symbol
),
lots AS (
    SELECT h.*, c.price_date AS purchase_date, h.initial_investment / c.price AS shares,
           last_date, last_price
    FROM holdings h
    ASOF JOIN closes c ON c.symbol = h.symbol AND h.bought_on <= c.price_date
    JOIN last_closes l ON l.symbol = h.symbol
    WHERE h.initial_investment > 0
)"""
