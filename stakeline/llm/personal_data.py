"""Detect and mask plain or obfuscated PII: email and IP addresses, card and phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from stakeline.llm.batches import make_text_udf
from stakeline.llm.disguises import deobfuscate
from stakeline.llm.rows import with_struct_fields

_LOCAL_PART_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Anchoring at a number's first digit gives the same matches, in linear time on long digit runs.
_IPV4_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_GROUPS_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# With spaces removed, "apples @ 1.50" looks like an email address. A real domain ends in letters.
_ALPHA_DOMAIN_PATTERN = re.compile(r"@.*\.[A-Za-z]{2}")


class Span(NamedTuple):
    """A PII match, with code point offsets ``start`` (inclusive) and ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    disguised: bool


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    last_end = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _LOCAL_PART_CHARACTERS:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield start, last_end


def _find_ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for match in _IPV4_PATTERN.finditer(text):
        if all(float(octet) <= 255 for octet in match[0].split(".")):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[tuple[int, int]]:
    for match in _DIGIT_GROUPS_PATTERN.finditer(text):
        digits = _extract_digits(match[0])
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _PHONE_PATTERN.finditer(text)
        if 9 <= len(_extract_digits(match[0])) <= 15
    )


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(digits[-1::-2])) % 10 == 0


_DETECTORS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}
PII_TYPES = tuple(_DETECTORS)


def find_pii_spans(text: str) -> list[Span]:
    """Return the PII spans in ``text``, in ``PII_TYPES`` order and then by start offset."""
    deobfuscated = deobfuscate(text)
    spans = []
    for kind, detect in _DETECTORS.items():
        is_obfuscated = dict.fromkeys(detect(text), False)
        if deobfuscated.text != text:
            for start, end in detect(deobfuscated.text):
                if kind != "email" or _ALPHA_DOMAIN_PATTERN.search(
                    deobfuscated.text, start, end
                ):
                    is_obfuscated.setdefault(deobfuscated.source_span(start, end), True)
        spans += [
            Span(kind, *offsets, is_obfuscated[offsets])
            for offsets in sorted(is_obfuscated)
        ]
    return spans


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with a placeholder such as ``<EMAIL>``, merging overlaps into the first."""
    parts, last_end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= last_end:
            parts += [text[last_end : span.start], f"<{span.kind.upper()}>"]
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]])


def detect_pii(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Scan each full text and add its PII ``spans`` and ``masked_text`` (null if it has no PII).

    IP addresses have four octets of at most 255, card numbers have 13 to 19 digits and pass the
    Luhn check, and phone numbers have a ``+`` and 9 to 15 digits. Each type is matched left to
    right without overlaps, first in the original text and then in the deobfuscated text. Matches
    found only in the second pass are flagged ``disguised``. All offsets are in code points of the
    original text.

    Null or empty texts have no spans, and runtime is linear in text length. All rows are preserved,
    including duplicates, and empty input gives empty output. Output columns overwrite input columns
    of the same name.
    """
    schema = (
        "spans array<struct<kind: string, start: long, end: long, disguised: boolean>>, "
        "masked_text string"
    )
    pii_udf = make_text_udf(documents.sparkSession, schema, lambda: _detect_pii_batch)
    return with_struct_fields(documents, pii_udf(text_column))


def _detect_pii_batch(texts: list[str]) -> dict[str, list]:
    spans_per_text = [find_pii_spans(text) for text in texts]
    pairs = zip(texts, spans_per_text, strict=True)
    masked_texts = [mask_spans(text, spans) if spans else None for text, spans in pairs]
    return {"spans": spans_per_text, "masked_text": masked_texts}
