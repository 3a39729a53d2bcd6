"""URL allowlist and blocklist matching by host and path, without joining or shuffling pages."""

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    inline,
    least,
    left,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

from stakeline.llm.bloom import build_cascade, is_listed
from stakeline.llm.rows import expand_struct, pack_rows, unpack_rows
from stakeline.workspace import materialize, store

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` up to the next ``/``, ``?`` or ``#``.
    """
    return _ascii_lower(
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def url_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    default: str = "allow",
    rules_per_pass: int = 1_000_000,
) -> DataFrame:
    """Add each page's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has a ``host``, a ``path`` and a ``verdict`` of 'allow' or 'block'. A rule matches its
    host and all subdomains when its path is a prefix of the page's path. The longest match takes
    precedence, with ties broken by the longer host and then in favor of 'block'. If no rule
    matches, ``rule`` is null and the verdict is ``default``.

    The candidate rules of all pages form the universe of a Bloom filter cascade, which gives exact
    membership tests for them. The cascade is shipped with the tasks and takes about 4 MB for
    ``rules_per_pass`` rules. Larger rule sets are applied in multiple passes, with the same result.

    All rows are preserved, including duplicates, and empty input yields empty output. A URL that is
    null, empty or lacks ``://`` has an empty host and path and matches no rule. URL length is
    unlimited. A null rule path matches all paths. Rules with a missing host, an invalid verdict or
    a non-empty path that does not start with ``/`` are ignored. The four output columns overwrite
    input columns with the same names.
    """
    normalized_rules = materialize(_normalize_rules(rules))
    num_passes = math.ceil(normalized_rules.count() / rules_per_pass)
    no_match = lit(None).cast(
        "struct<length:int, labels:int, verdict:string, rule:string>"
    )
    packed_df = pack_rows(
        pages, host=url_host(url_column), path=url_path(url_column), best=no_match
    )
    for pass_idx in range(num_passes):
        rule_batch = normalized_rules.filter(
            pmod(xxhash64("key"), num_passes) == pass_idx
        )
        packed_df = _apply_rules(
            store(packed_df) if pass_idx else packed_df, rule_batch
        )
    classified_df = packed_df.withColumns(
        {"rule": col("best.rule"), "verdict": coalesce("best.verdict", lit(default))}
    )
    return unpack_rows(classified_df, "host", "path", "rule", "verdict")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
        & col("verdict").isin(*VERDICTS)
    )
    normalized_rules = rules.filter(is_valid).select(
        _rule_key(col("verdict"), concat(host, path)).alias("key"),
        array_size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )
    return normalized_rules.distinct()


def _apply_rules(packed_df: DataFrame, rules: DataFrame) -> DataFrame:
    candidates = _candidate_rules(
        rules.select("labels", "path_length").distinct().collect()
    )
    universe_df = packed_df.select(inline(candidates)).select(
        _rule_key(col("verdict"), col("rule")).alias("key")
    )
    cascade = build_cascade(rules.select("key"), universe_df)
    matches = F.filter(
        candidates, lambda x: is_listed(cascade, _rule_key(x.verdict, x.rule))
    )
    best_match = greatest("best", array_max(matches)).alias("best")
    return packed_df.select("row", "host", "path", expand_struct(struct(best_match)))


def _candidate_rules(rule_shapes: Sequence[tuple[int, int]]) -> Column:
    """Build the rules that would match a page, for each (host label count, path length) pair."""
    templates_sql = ", ".join(
        f"({labels}, {length}, '{verdict}')"
        for labels, length in rule_shapes
        for verdict in VERDICTS
    )
    templates = expr(f"array({templates_sql})").cast(
        "array<struct<labels:int, length:int, verdict:string>>"
    )

    def build_candidate(template: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -template.labels)
        rule = concat(host, left("path", template.length))
        return struct(
            F.length(rule).alias("length"),
            least(template.labels, regexp_count("host", lit(r"\.")) + 1).alias(
                "labels"
            ),
            template.verdict.alias("verdict"),
            rule.alias("rule"),
        )

    return transform(templates, build_candidate)


def _rule_key(verdict: Column, rule: Column) -> Column:
    return concat(verdict, lit(" "), rule)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
