"""Test documents and helpers for the corpus operators. All text is synthetic."""

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stakeline.workspace import store

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "na", "pu", "ri", "so", "ta", "ku", "me", "ni", "ro"),
    "bb": ("schw", "ör", "ung", "zt", "ech", "pf", "äh", "ck", "eit", "br", "üb", "gl"),
}

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "id",
    "count",
    "size",
    "node",
    "best",
    "lane",
    "draw",
    "pile",
    "place",
    "sender",
    "number",
    "item",
    "seed",
    "site",
    "label",
    "features",
    "list",
    "vector",
    "a.b",
    "with space",
)


def generate_words(seed: int, num_words: int, language: str = "aa") -> list[str]:
    """Generate words in a synthetic language, deterministically for a given ``seed``."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def replace_words(
    words: Sequence[str], indices: Sequence[int], tag: object = ""
) -> list[str]:
    """Return a copy of ``words`` with new tokens at the given ``indices``."""
    return [
        f"new{tag}x{index}" if index in indices else word
        for index, word in enumerate(words)
    ]


def document(
    doc_id: int | None,
    text: str | Sequence[str] | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> tuple:
    """Build a row of the documents table from a string or a sequence of words."""
    text = text if text is None or isinstance(text, str) else " ".join(text)
    return (doc_id, text, lang, source, None if text is None else len(text))


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, and duplicate rows and IDs."""
    return [
        document(1, None),
        document(2, ""),
        document(3, " \t\n"),
        document(4, "12 34 !?"),
        document(5, generate_words(5, 60_000)),
        document(6, "ka" * 100_000),
        document(7, generate_words(7, 40), lang=None),
        document(8, generate_words(8, 40), source=None),
        document(None, generate_words(9, 40)),
        document(None, None, None, None),
        document(10, generate_words(10, 40, "bb"), "bb"),
        document(10, generate_words(10, 40, "bb"), "bb"),
        document(11, generate_words(11, 40)),
        document(11, generate_words(12, 40)),
        document(12, "KaLo\x00mi \U0001f600 \U00010400nata\xa0ri İSO"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, with its own name as its value."""
    return store(
        df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])
    )


def conflicting_columns_preserved(rows: Sequence) -> bool:
    """Return whether the columns added by ``with_conflicting_columns`` are unchanged."""
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def load_records(data_dir: str, table_name: str) -> list[dict]:
    """Read a generated Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
