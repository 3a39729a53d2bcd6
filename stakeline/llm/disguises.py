"""Transducers that deobfuscate identifiers and track character offsets into the original text."""

import html
import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from operator import attrgetter
from typing import NamedTuple

# Cyrillic and Greek letters, dashes and dots, paired with the ASCII characters they resemble.
_HOMOGLYPHS = (
    ("авекморстухѕіј", "abekmopctyxsij"),
    ("АВЕКМНОРСТУХЅІЈ", "ABEKMHOPCTYXSIJ"),
    ("αικνορυ", "aikvopu"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX"),
    ("‐‑‒–—−", "------"),
    ("·。｡", "..."),
)

# Words for the digits 0 to 9 in English, German, French and Spanish.
_ENGLISH_DIGIT_WORDS = "zero one two three four five six seven eight nine"
_NON_ENGLISH_DIGIT_WORDS = (
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_WORD_TO_DIGIT = {
    word: str(value)
    for words in (_ENGLISH_DIGIT_WORDS, *_NON_ENGLISH_DIGIT_WORDS)
    for value, word in enumerate(words.split())
}


class Edit(NamedTuple):
    """Maps a span of a transducer's output to the input span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Replaces every match of a pattern."""

    pattern: re.Pattern[str]
    replace: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits applied."""
        edits = []

        def replace_match(match: re.Match[str]) -> str:
            replacement = self.replace(match[0])
            start = match.start() + (
                edits[-1].end - edits[-1].source_end if edits else 0
            )
            edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_match, text), edits


@dataclass(frozen=True)
class NormalizedText:
    """Deobfuscated text and each transducer's edits, in the order they were applied."""

    text: str
    trail: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of ``text`` back to its offsets in the original text."""
        for edits in reversed(self.trail):
            start = _get_source_span(start, edits)[0]
            end = _get_source_span(end - 1, edits)[1]
        return start, end


def _get_source_span(position: int, edits: list[Edit]) -> tuple[int, int]:
    index = bisect_right(edits, position, key=attrgetter("start"))
    if index:
        edit = edits[index - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


def _words_to_digits(words: str) -> str:
    return "".join(
        _WORD_TO_DIGIT.get(word, word) for word in re.findall(r"\w+", words.lower())
    )


def _bracketed_pattern(words: str) -> str:
    return rf"(?: [\[({{<]|[\[({{<]) ?(?:{words}) ?[\])}}>] ?"


_DIGIT_WORD_PATTERN = "|".join(_WORD_TO_DIGIT)
_ENGLISH_DIGIT_WORD_PATTERN = "|".join(_ENGLISH_DIGIT_WORDS.split())
# Inside brackets, also match the English, German, French and Spanish words for "." and "@".
_DOT_PATTERN = (
    rf"{_bracketed_pattern(r'dot|punkt|point|punto|\.')}| dot (?=\w)|_dot_(?=\w)"
)
_UNAMBIGUOUS_AT_PATTERN = rf"{_bracketed_pattern('at|ät|arobase|arroba|@')}| @ |%40"
# Treat a bare "at" as prose unless an obfuscated dot follows or it is uppercase in lowercase text.
_BARE_AT_PATTERN = rf"(?: at |_at_)(?=[a-z0-9.-]++(?:{_DOT_PATTERN}))| (?-i:AT(?<=[a-z0-9] AT) (?=[a-z]))"

# Soft hyphen and zero-width characters.
_INVISIBLE_CHAR_PATTERN = r"[\u00ad\u200b-\u200f\u2060\ufeff]"

_HTML_ENTITY_PATTERN = "&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|commat|period|plus);"

_TRANSDUCERS = (
    Transducer(re.compile(_HTML_ENTITY_PATTERN), html.unescape),
    Transducer(re.compile(_INVISIBLE_CHAR_PATTERN), lambda _: ""),
    # Words such as "un" and "null" are too common to count as digits on their own.
    Transducer(
        re.compile(
            rf"\b(?=(?:{_DIGIT_WORD_PATTERN})\b)(?:\w+(?:[ ,-]{{1,2}}(?:{_DIGIT_WORD_PATTERN})\b)+|{_ENGLISH_DIGIT_WORD_PATTERN})",
            re.IGNORECASE,
        ),
        _words_to_digits,
    ),
    Transducer(re.compile(r"(?:plus|Plus|PLUS)(?<!\w{5}) (?=[0-9])"), lambda _: "+"),
    Transducer(
        re.compile(f"{_UNAMBIGUOUS_AT_PATTERN}|{_BARE_AT_PATTERN}", re.IGNORECASE),
        lambda _: "@",
    ),
    Transducer(re.compile(_DOT_PATTERN, re.IGNORECASE), lambda _: "."),
)

_NON_LATIN_PATTERN = re.compile("[^\x00-\x7f\xc0-\xff]+")


@cache
def _build_ascii_translation_table() -> dict[int, str]:
    """Map homoglyphs, Unicode decimal digits and NFKC compatibility characters to ASCII."""
    table = {}
    for character in map(chr, range(0x80, sys.maxunicode + 1)):
        if character.isdecimal():
            table[ord(character)] = str(unicodedata.decimal(character))
        elif (
            len(folded := unicodedata.normalize("NFKC", character)) == 1
            and folded.isascii()
        ):
            table[ord(character)] = folded
    for homoglyphs, folded in _HOMOGLYPHS:
        table.update(zip(map(ord, homoglyphs), folded, strict=True))
    return table


def deobfuscate(text: str) -> NormalizedText:
    """Normalize homoglyphs, HTML entities, invisible characters, and spelled digits and symbols."""
    # Homoglyph replacement is one-to-one, so offsets are unchanged.
    text = _NON_LATIN_PATTERN.sub(
        lambda match: match[0].translate(_build_ascii_translation_table()), text
    )
    edit_history = []
    for transducer in _TRANSDUCERS:
        text, edits = transducer.apply(text)
        edit_history.append(edits)
    return NormalizedText(text, edit_history)
