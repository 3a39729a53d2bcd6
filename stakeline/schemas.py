"""Declared schemas of the tables that the library reads and writes."""

from pyspark.sql.types import StructType


def build_schema(**column_types: str) -> StructType:
    """Build a schema of nullable columns from ``name=type`` pairs."""
    schema = StructType()
    for name, type_name in column_types.items():
        schema.add(name, type_name)
    return schema


INSTRUMENTS = build_schema(company_name="string", symbol="string")

TICKER_CHANGES = build_schema(old_symbol="string", symbol="string", changed_on="date")

MARKET_DAYS = build_schema(calendar_date="date", is_open="boolean")

RAW_FILES = build_schema(file_name="string", content="string")

BAR_RESPONSES = build_schema(
    response_id="long",
    ticker="string",
    request_date="date",
    fetched_at="timestamp_ntz",
    http_status="integer",
    body="string",
)

HISTORY_RESPONSES = build_schema(
    history_id="long",
    ticker="string",
    from_date="date",
    to_date="date",
    fetched_at="timestamp_ntz",
    http_status="integer",
    body="string",
)

PRICES = build_schema(
    company_name="string",
    symbol="string",
    initial_investment="double",
    price_date="date",
    price="double",
)

PRICE_FILE_FIELDS = build_schema(
    company_name="string",
    symbol="string",
    initial_investment="string",
    date="string",
    price="string",
)

CLOSES = build_schema(symbol="string", price_date="date", price="double")

PRICE_UPDATES = StructType(
    build_schema(update_id="long", batch_no="integer", issued_at="timestamp_ntz").fields
    + PRICES.fields
)

HOLDINGS = build_schema(
    holding_id="long",
    portfolio_id="long",
    symbol="string",
    initial_investment="double",
    bought_on="date",
)
