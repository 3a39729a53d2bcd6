import random
import re

from pyspark.sql.functions import col, lit

from stakeline.llm.bloom import build_cascade, is_listed
from stakeline.llm.queries import url_verdicts
from stakeline.llm.urls import classify_urls
from tests.llm.support import (
    conflicting_columns_preserved,
    get_physical_plan,
    load_records,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id long, url string"
STANDARD_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def reference_verdict(url, rules):
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    path = re.split("[?#]", without_scheme[len(host) :])[0]
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return host, path, rule, verdict


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(20_000).select(col("id").cast("string").alias("key"))
    is_member = col("key").cast("long") % 50 == 0
    cascade = build_cascade(universe_df.filter(is_member), universe_df)
    assert universe_df.filter(cascade[0].holds(col("key")) & ~is_member).count() > 50
    assert universe_df.filter(is_listed(cascade, col("key")) != is_member).count() == 0
    assert len(cascade) >= 3
    assert sum(level.bits for level in cascade) < 20 * 400


def test_multi_pass_classification_matches_linear_search(frame):
    rng = random.Random(1)

    def random_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "cc"], k=rng.randint(1, max_labels))
        )

    def random_path():
        return rng.choice(["", "/", "/a", "/a/", "/ab", "/a/b", "/b"])

    rules = [
        (random_host(3), random_path(), rng.choice(["allow", "block"]))
        for _ in range(120)
    ]
    pages = [
        (n, f"http://{random_host(4)}{random_path()}{rng.choice(['', '?/a', '#'])}")
        for n in range(600)
    ]
    classified_df = classify_urls(
        frame(pages, PAGES_SCHEMA), frame(rules, RULES_SCHEMA), rules_per_pass=70
    )
    assert_same_rows(
        classified_df, [(n, url, *reference_verdict(url, rules)) for n, url in pages]
    )


def test_handles_edge_case_urls_duplicates_and_conflicting_columns(frame):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "https://a.net",
        "https://a.net?/x",
        "https://A.Example.NET/en/1#/de/",
        "https://a.example.net/EN/1",
        "https://notexample.net/en/1",
        "https://example.com:80/de/",
        "https://İ.ORG/fr/\nx",
        "a://b://c.net/",
        "https://" + "a." * 100_000 + "net/" + "x" * 100_000,
    ]
    pages = [*enumerate(urls), (None, urls[6]), (6, urls[6])]
    pages_df = with_conflicting_columns(frame(pages, PAGES_SCHEMA)).withColumn(
        "Verdict", lit(1)
    )
    classified_df = classify_urls(pages_df, frame(STANDARD_RULES, RULES_SCHEMA))
    assert_same_rows(
        classified_df.select("page_id", "host", "path", "rule", "verdict"),
        [(page_id, *reference_verdict(url, STANDARD_RULES)) for page_id, url in pages],
    )
    assert conflicting_columns_preserved(classified_df.collect())


def test_ties_prefer_longer_host_then_block_and_invalid_rules_are_ignored(frame):
    rules = [
        ("B.c", "/", "allow"),
        ("c", "/xy", "block"),
        ("d", None, "allow"),
        ("d", "", "block"),
        (None, "/", "allow"),
        ("e", "/", None),
        ("e", "e", "allow"),
    ]
    pages_df = frame(
        enumerate(["x://b.c/xy", "x://d", "x://e/", "x://ee"]), PAGES_SCHEMA
    )
    classified_df = classify_urls(pages_df, frame(rules, RULES_SCHEMA), default="block")
    assert_same_rows(
        classified_df.select("page_id", "rule", "verdict"),
        [
            (0, "b.c/", "allow"),
            (1, "d", "block"),
            (2, None, "block"),
            (3, None, "block"),
        ],
    )


def test_handles_empty_pages_or_rules(frame):
    assert (
        classify_urls(
            frame([], PAGES_SCHEMA), frame(STANDARD_RULES, RULES_SCHEMA)
        ).count()
        == 0
    )
    unmatched_df = classify_urls(
        frame([(1, "x://a.net/")], PAGES_SCHEMA), frame([], RULES_SCHEMA)
    )
    assert_same_rows(unmatched_df.drop("url"), [(1, "a.net", "/", None, "allow")])


def test_query_classifies_every_page_without_joins_shuffles_or_python_udfs(
    spark, data_dirs
):
    classified_df = url_verdicts(spark, data_dirs["medium"])
    pages = load_records(data_dirs["medium"], "pages")
    assert_same_rows(
        classified_df,
        [(p["page_id"], *reference_verdict(p["url"], STANDARD_RULES)) for p in pages],
    )
    assert not re.search("Join|Exchange|Python|html", get_physical_plan(classified_df))
