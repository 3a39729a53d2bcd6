"""Small input tables covering the edge cases that the schemas allow.

All companies, tickers and malformed payloads are synthetic.
"""

import json
import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stakeline.sources.tables import INPUT_SCHEMAS

COMPANY_SYMBOLS = [
    ("Plain Works", "AAA"),
    ("Plain Works", "AAA.B"),
    ('Comma, "Quote" & Co.', "OLD"),
    ('Comma, "Quote" & Co.', "NEW"),
    ("Contains an old ticker", "OLDER"),
    ("Line\nbreak", "MID"),
    ("Carriage\r\nreturn\rinside", "BACK"),
    ("  padded  ", " pad "),
    ("back\\slash\\", "aaa"),
    ("#hash", "0700"),
    ("株式会社 😀", "TWIN"),
    ("ﬁ sorts before an emoji", "TWO"),
    ("", ""),
    (None, "ANON"),
    ("No symbol", None),
    (None, None),
]

TICKER_CHANGES = [
    ("OLD", "NEW", date(2024, 1, 31)),
    ("FIRST", "MID", date(2023, 3, 20)),
    ("MID", "LAST", date(2025, 3, 12)),
    ("BACK", "AWAY", date(2023, 6, 1)),
    ("AWAY", "BACK", date(2024, 6, 1)),
    ("ONE", "TWIN", date(2024, 2, 1)),
    ("TWO", "TWIN", date(2024, 2, 1)),
    ("TWIN", "SAME.DAY", date(2024, 2, 1)),
    ("ANON", "ANON", date(2024, 1, 1)),
]

STORED_DATES = [
    date(2023, 3, 20),
    date(2023, 3, 21),
    date(2023, 3, 25),
    date(2023, 4, 28),
    date(2023, 5, 31),
    date(2023, 6, 30),
    date(2024, 1, 30),
    date(2024, 1, 31),
    date(2024, 2, 29),
    date(2025, 1, 31),
    date(2025, 2, 27),
    date(2025, 2, 28),
]
REQUEST_DATES = [
    date(2023, 3, 13),
    *STORED_DATES[::2],
    date(2025, 3, 12),
    date(2025, 3, 20),
]

EDGE_CASE_RESPONSE_BODIES = [
    None,
    "",
    "null",
    "17",
    "<html>\n<p>Gateway fault</p></html>",
    '{"status":"ERROR"}',
    '{"results":[]}',
    '{"results":null}',
    '{"results":"none"}',
    '{"results":{"c":4}}',
    '{"results":[null]}',
    '{"results":[7,{"c":4}]}',
    '{"results":[{"o":4}]}',
    '{"results":[{"c":null}]}',
    '{"results":[{"c":"12.5"}]}',
    '{"results":[{"c":true}]}',
    '{"results":[{"C":4}]}',
    '{"results":[{"c":4}]',
    '{"results":[{"c":4}]}}',
    '{"results":[{"c":4}]} and more',
    "{'results':[{'c':4}]}",
    '[{"results":[{"c":4}]}]',
    '{"results":[{"c":2.675,"o":"1","h":null,"v":1e3},"junk"]}',
    '\n {"results" : [ {"c" : 0} ] }\n',
    '{"results":[{"c":-1.005,"t":"soon"}],"resultsCount":"one"}',
    '{"results":[{"c":1.5}]},"x":1',
    '{"results":[{"c":1.5}]},"whole":true} <html>',
    '{"a":1,"a":2,"results":[{"c":1.5},{"c":"x"}]}',
    '{"results":[{"c":1.5}]},{"seal":0}]} <html>',
    '1],"parts":[{},{"results":[{"c":1.5}]}',
    '{"results":[{"c":1.5}]},{}',
    '{"seal":"own","corrupt":1,"results":[{"c":1.5}]}',
    r'{"results":["{\"c\":4}"],"path":"c:\\"}',
    r'"{\"results\":[{\"c\":4}]}"',
]

EDGE_CASE_CSV_LINES = [
    '"Open quote,A',
    '"Closed"early,A',
    'Inner"quote,A',
    "  ",
    "\t",
    ",",
    '"",""',
    "#a,B",
]

# Just before the hour skipped by the North American daylight saving time transition.
_BASE_TIMESTAMP = datetime(2025, 3, 9, 1, 58)


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {
        "instruments": COMPANY_SYMBOLS + COMPANY_SYMBOLS[:3],
        "ticker_changes": TICKER_CHANGES,
        "market_days": _generate_market_days(),
        "list_files": _generate_company_list_files(),
        "price_files": _generate_price_files(),
        "daily_prices": _add_duplicates(rng, _generate_prices(rng, STORED_DATES)),
        "price_updates": _add_duplicates(rng, _generate_price_updates(rng)),
        "bar_responses": _add_duplicates(rng, _generate_bar_responses(rng)),
        "history_responses": _add_duplicates(rng, _generate_history_responses(rng)),
        "holdings": _generate_holdings(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 10)


def _get_all_tickers() -> list[str]:
    listed_symbols = {symbol for _, symbol in COMPANY_SYMBOLS if symbol is not None}
    return sorted(listed_symbols.union(*[change[:2] for change in TICKER_CHANGES]))


def _generate_market_days() -> list[tuple]:
    """Return a calendar, open on weekdays, that starts after the first price and omits most months."""
    days = [date(2023, 3, 21) + timedelta(offset) for offset in range(735)]
    return [(day, day.weekday() < 5) for day in days if day.month == 3 or day.day > 29]


def _generate_prices(rng: random.Random, dates: list[date]) -> list[tuple]:
    prices = [None, 0.0, -3.0, 2.675, 10.0, 10.0, 10.0, 10.0, 10.01, 15.0, 20.0, 99.99]
    return [
        (name, symbol, rng.choice([10000.0] * 8 + [2500.5]), day, rng.choice(prices))
        for name, symbol in COMPANY_SYMBOLS
        for day in dates
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2]))
    ] + [("Frozen", "ICE", 10000.0, day, 5.0) for day in dates]


def _generate_price_updates(rng: random.Random) -> list[tuple]:
    dates = [
        date(2023, 3, 17),
        date(2023, 4, 3),
        *STORED_DATES[-2:],
        date(2025, 3, 3),
    ] * 3
    return [
        (
            update_id,
            rng.randint(1, 3),
            _BASE_TIMESTAMP + timedelta(hours=rng.randint(0, 2)),
            *row,
        )
        for update_id, row in enumerate(_generate_prices(rng, dates))
    ]


def _generate_bar_responses(rng: random.Random) -> list[tuple]:
    def random_body() -> str | None:
        close = rng.choice([1.005, 8, 8.0, 12.3456, 40.5])
        bar = {"o": close - 1, "h": close + 2, "l": close - 2, "c": close, "v": 100}
        is_edge_case = rng.random() < 0.4
        return (
            rng.choice(EDGE_CASE_RESPONSE_BODIES)
            if is_edge_case
            else json.dumps({"results": [bar]})
        )

    offset_seconds = [0, 0, 59.999999, 60, 61, 120, 120.000001, 180, 1900, 400_000]
    attempts = [
        (
            ticker,
            day,
            _BASE_TIMESTAMP + timedelta(seconds=rng.choice(offset_seconds)),
            rng.choice([200, 200, 200, 429, 429, 502, None]),
            random_body(),
        )
        for ticker in _get_all_tickers()
        for day in REQUEST_DATES
        for _ in range(rng.choice([0, 1, 1, 2, 3, 12]))
    ]
    attempts.append(
        ("AAA", date(2024, 3, 4), _BASE_TIMESTAMP, 200, '{"results":[{"c":3}]}')
    )
    return [(index - 5, *attempt) for index, attempt in enumerate(attempts)]


def _generate_history_responses(rng: random.Random) -> list[tuple]:
    def random_bar(day: date) -> object:
        bar_time = datetime.combine(day, rng.choice([time.min, time(23, 59, 59)]), UTC)
        valid_bar = {
            "t": int(bar_time.timestamp()) * 1000,
            "c": rng.choice([0.004, 2.675, 7, 9.5]),
        }
        malformed_bars = [
            None,
            5,
            {"c": 1},
            {**valid_bar, "c": "1"},
            {**valid_bar, "t": str(valid_bar["t"])},
        ]
        return rng.choice(
            [valid_bar] * 20
            + malformed_bars
            + [{**valid_bar, "t": 1.5}, {**valid_bar, "t": 10**17}]
        )

    days = [date(2018, 12, 31), date(2019, 1, 1), date(2019, 1, 1), *STORED_DATES[6:9]]
    responses = [
        (ticker, json.dumps({"results": [random_bar(day) for day in days]}))
        for ticker in _get_all_tickers() * 2
    ] + [("AAA", body) for body in EDGE_CASE_RESPONSE_BODIES]
    return [
        (
            response_id,
            ticker,
            days[1],
            days[-1],
            _BASE_TIMESTAMP + timedelta(rng.randint(0, 1)),
            200,
            body,
        )
        for response_id, (ticker, body) in enumerate(responses)
    ]


def _generate_holdings(rng: random.Random) -> list[tuple]:
    days = [date(2020, 1, 1), date(2023, 3, 22), *STORED_DATES, date(2026, 1, 1)]
    symbols = (
        [symbol for _, symbol in COMPANY_SYMBOLS] + ["AAA"] * 8 + ["UNKNOWN", "ICE"]
    )
    stakes = [None, 0.0, -5.0, 100.0, 250.5, 10000.0, 10000.0]
    return [
        (
            holding_id,
            rng.choice([1, rng.randint(2, 50)]),
            rng.choice(symbols),
            rng.choice(stakes),
            rng.choice(days),
        )
        for holding_id in range(240)
    ]


def _generate_company_list_files() -> list[tuple]:
    header = "company_name,symbol"
    edge_case_lines = [
        header,
        *EDGE_CASE_CSV_LINES,
        header,
        "a,b,c",
        "single",
        "Renamed,AAA\n",
    ]
    return [
        (
            "a.csv",
            f'\ufeff{header}\r\n"Comma, ""Quote""",OLD\r\n\r\n Spaced , pad \r\nLast,OLDER',
        ),
        ("b +%20=é.csv", "\n".join(edge_case_lines)),
        (
            "_c/d.csv",
            f"{header}\nback\\slash\\,BRAND\nback\\slash\\,BRAND\n,AAA\nNameless,\n",
        ),
        ("only header.csv", header),
        ("empty.csv", ""),
        ("007", f"{header}\nEarly name,AAA\nNamed at last,ANON\n"),
    ]


def _generate_price_files() -> list[tuple]:
    header = "company_name,symbol,initial_investment,date,price"
    numbers = [
        "",
        "n/a",
        '"12,5"',
        "10k",
        "1e3",
        "NaN",
        "+1",
        "1.",
        ".5",
        " 1",
        "-0.125",
        '"7"',
    ]
    days = [
        "",
        "2022-02-30",
        "31/03/2022",
        "2022-3-31",
        "0000-01-01",
        "2022-03-31 ",
        "2020-02-29",
    ]
    lines = [
        *[f"A,B,{number},2022-03-31,1" for number in numbers],
        *[f",,1,2022-03-31,{number}" for number in numbers],
        *[f'"A, Inc.",B,1,{day},x' for day in days],
        *[f"{line},1,2022-04-29,2" for line in EDGE_CASE_CSV_LINES],
        "   ",
        "A,B,1,2022-03-31",
        "A,B,1,2022-03-31,1,",
    ]
    return [
        ("p.csv", "\n".join([header, *lines])),
        ("q.csv", "\r\n".join([header, *lines, ""])),
    ]
