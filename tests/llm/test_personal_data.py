"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql.functions import lit

from stakeline.llm.personal_data import detect_pii, mask_spans, find_pii_spans
from stakeline.llm.queries import personal_data_report
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    conflicting_columns_preserved,
    document,
    make_edge_case_documents,
    load_records,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    def is_valid(kind, candidate):
        digits = re.sub("[^0-9]", "", candidate)
        luhn_digits = "".join(
            str(int(digit) * (1 + n % 2)) for n, digit in enumerate(digits[::-1])
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def test_unobfuscated_spans_match_reference_patterns():
    rng = random.Random(0)
    fragments = [
        *"@@...  -+_()ab019é",
        "a.b",
        "255",
        "256",
        "1.2.3",
        "4111111111111111",
        "+1 555 0100",
    ]
    fragments += [
        " at ",
        " dot ",
        "one ",
        "\U0001f600",
        "\N{ZERO WIDTH SPACE}",
        "&#64;",
        "%40",
    ]
    for _ in range(5_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert [
            span[:3] for span in find_pii_spans(text) if not span.disguised
        ] == reference_spans(text)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo [at] example [dot] com"),
        ("email", "jo dot doe AT mail dot example DOT org"),
        ("email", "jo(at)example.com"),
        ("email", "jo @ example[.]com"),
        ("email", "jo AT example.com"),
        ("email", "jo_doe_at_mail_dot_example_dot_com"),
        ("email", "jo (arroba) example (punto) com"),
        ("email", "jo [ät] example [Punkt] com"),
        ("email", "jo%40example.com"),
        ("email", "&#106;o&#x40;exam&#8203;ple&period;co&#109;"),
        (
            "email",
            "j\N{CYRILLIC SMALL LETTER O}＠ex\N{GREEK SMALL LETTER ALPHA}mple．com",
        ),
        ("email", "jo\N{ZERO WIDTH SPACE}@exam\N{SOFT HYPHEN}ple.com"),
        ("ip", "one nine two dot zero dot 2 dot seven"),
        ("ip", "𝟏𝟗𝟐.０.٢.１"),
        ("card", "four one one one 1111 1111 eins, eins un uno"),
        ("phone", "plus one (five five five) 555–0100"),
    ],
)
def test_detects_obfuscated_pii_at_original_offsets(kind, disguise):
    prefix = "\U0001f600 one two; a [dot] b\N{ZERO WIDTH SPACE}: "
    text = f"{prefix}{disguise}\N{ZERO WIDTH SPACE}; three"
    assert find_pii_spans(text) == [
        (kind, len(prefix), len(prefix) + len(disguise), True)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "we meet at noon. Then one or two dots",
        "shop at example.com",
        "SHOP AT example.com",
        "saved as taken_at_noon.txt",
        "3 apples @ 1.50 each, lunch (at) 12.30",
        "&#0;&#55296;&#9999999; &amp; so on",
        "un 411111111111111 surplus 1",
    ],
)
def test_no_false_positives_in_ordinary_text(text):
    assert find_pii_spans(text) == []


def test_nested_plain_and_obfuscated_spans_are_both_reported_and_masked_once():
    text = "to jo dot doe@example.com, 192.0.2.1"
    spans = find_pii_spans(text)
    assert spans == [
        ("email", 3, 25, True),
        ("email", 10, 25, False),
        ("ip", 27, 36, False),
    ]
    assert mask_spans(text, spans) == "to <EMAIL>, <IP>"


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1.", "a@", "+1 ", "one ", " at a", "( ", "_at_a", "&#64;", "a @ 1.1 "],
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_pii_spans(unit * 100_000 + "@")
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(frame):
    rows = (
        make_edge_case_documents()
        + [document(20, "ka " * 200_000 + "jo@example.com")] * 2
    )
    documents_df = with_conflicting_columns(frame(rows, DOCUMENTS_SCHEMA)).withColumn(
        "spans", lit(0)
    )
    actual = detect_pii(documents_df).collect()
    assert len(actual) == len(rows)
    assert conflicting_columns_preserved(actual)
    for row in actual:
        assert row.spans == (
            [("email", 600_000, 600_014, False)] if row.doc_id == 20 else []
        )
        assert row.masked_text == (
            "ka " * 200_000 + "<EMAIL>" if row.doc_id == 20 else None
        )
    assert detect_pii(frame([], DOCUMENTS_SCHEMA)).count() == 0


def test_report_counts_and_hashes_unobfuscated_spans(spark, data_dirs):
    expected = []
    for row in load_records(data_dirs["medium"], "documents"):
        spans = reference_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((row["doc_id"], *counts, digest, serialized_spans, 0))
    assert_same_rows(personal_data_report(spark, data_dirs["medium"]), expected)
