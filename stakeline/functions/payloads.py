"""The quote service's wire format: request paths and JSON bodies."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    transform,
    when,
    xxhash64,
)

from stakeline.functions.binding import let

HTTP_OK = 200
HTTP_THROTTLED = 429

# OHLCV bar fields: start time in epoch milliseconds, open, high, low, close and volume.
BAR_FIELDS = {
    "t": "bigint",
    "o": "double",
    "h": "double",
    "l": "double",
    "c": "double",
    "v": "double",
}

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def request_path(ticker_col: str, start_date_col: str, end_date_col: str) -> Column:
    """Build the API path for a ticker's daily bars from the named columns."""
    dates = [col(name).cast("string") for name in (start_date_col, end_date_col)]
    return concat_ws(
        "/", lit("/v2/aggs/ticker"), ticker_col, lit("range/1/day"), *dates
    )


def parse_body(body: Column, fields: Sequence[str]) -> Column:
    """Parse ``body`` into a struct of ``is_json`` and ``bars`` with the requested ``BAR_FIELDS``.

    ``bars`` is null unless the whole body is valid JSON with a results array. A field of the
    wrong JSON type, such as a quoted number, becomes null without affecting other fields or bars.

    Nearly all bodies match the declared schema and are parsed once. The rest fall back to parsing
    as strings, one nesting level at a time, to distinguish schema mismatches from malformed JSON.
    """
    # Spark's JSON reader ignores text after the first value, so wrap the body in two sentinels.
    # They contain the body's own hash, so its content cannot forge them.
    digest = xxhash64(body)
    sentinel = concat(lit('{"seal":'), digest.cast("string"), lit("}"))

    def parse_with_sentinels(text: Column, part_type: str) -> Column:
        parts = concat_ws(",", sentinel, text, sentinel)
        envelope = concat(lit('{"parts":['), parts, lit("]}"))
        return from_json(
            envelope, f"parts array<{part_type}>, corrupt string", _STRICT_JSON
        )

    def is_fully_parsed(parsed: Column, sentinels: Column, expected: Column) -> Column:
        sentinels_match = (get(sentinels, 0) == expected) & (
            get(sentinels, 2) == expected
        )
        is_valid = (
            parsed["corrupt"].isNull() & (array_size(sentinels) == 3) & sentinels_match
        )
        return coalesce(is_valid, lit(False))

    def build_payload(is_json: Column, bars: Column) -> Column:
        return struct(is_json.alias("is_json"), bars.alias("bars"))

    def extract_from_text(parsed: Column) -> Column:
        is_json = is_fully_parsed(parsed, parsed["parts"], sentinel)
        bars = transform(
            _parse_json_field(get(parsed["parts"], 1), "results", "array<string>"),
            lambda item: struct(
                [_parse_json_field(item, name, BAR_FIELDS[name]) for name in fields]
            ),
        )
        return build_payload(is_json, when(is_json, bars))

    def extract_from_struct(parsed: Column) -> Column:
        matches_schema = is_fully_parsed(parsed, parsed["parts"]["seal"], digest)
        # Replace escaped quotes so that a string value read as text is not mistaken for an object.
        sanitized = regexp_replace(body, r'\\(\\|"|u0022)', r"\\/")
        fallback = let(parse_with_sentinels(sanitized, "string"), extract_from_text)
        results = get(parsed["parts"], 1)["results"]
        return when(matches_schema, build_payload(lit(True), results)).otherwise(
            fallback
        )

    bar_schema = ", ".join(f"{name}: {BAR_FIELDS[name]}" for name in fields)
    part_schema = f"struct<seal: bigint, results: array<struct<{bar_schema}>>>"
    return let(parse_with_sentinels(body, part_schema), extract_from_struct)


def _parse_json_field(document: Column, name: str, type_name: str) -> Column:
    return from_json(document, f"{name} {type_name}", _STRICT_JSON)[name].alias(name)
