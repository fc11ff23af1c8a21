"""Test that digest-based rule lookup matches checking every rule against every URL."""

import random

import numpy as np
import pyarrow as pa
import pytest

from perkwise.llm import url_filter
from perkwise.llm.queries import URL_RULES
from perkwise.llm.url_filter import UrlRules, find_rule_indices
from tests.llm.support import to_multiset, with_conflicting_columns

RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id bigint, url string"
# Synthetic URLs, each with its expected host, path, rule and verdict.
EDGE_CASE_URLS = [
    (None, "", "", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("://", "", "", None, "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com?x=/en/", "example.com", "", None, "allow"),
    (
        "HTTP://Blog.EXAMPLE.com/en/1#x",
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("x://É.net/es/\né?u=http://com/", "É.net", "/es/\né", "net/es/", "block"),
    ("http://net/fr", "net", "/fr", None, "allow"),
    (f"x://{'a.' * 50_000}net/fr/", f"{'a.' * 50_000}net", "/fr/", "net/fr/", "block"),
]


def test_handles_edge_case_urls(spark):
    expected = [
        (i or None, *result) for i, (_, *result) in enumerate(EDGE_CASE_URLS)
    ] * 2
    rows = [(i or None, url) for i, (url, *_) in enumerate(EDGE_CASE_URLS)] * 2
    rules = UrlRules.of(spark.createDataFrame(URL_RULES, RULES_SCHEMA))
    assert to_multiset(
        rules.judge(with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA)))
    ) == to_multiset(expected)


def test_multi_file_index_matches_brute_force(shuffling_spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BYTES_PER_FILE", 2_000)
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/é"], k=rng.randint(0, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = [generate_host_and_path() for _ in range(2_000)]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            x
            for x in rules
            if f".{host}".endswith(f".{x[0]}") and path.startswith(x[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda x: (len(x[0] + x[1]), len(x[0]), x[2]),
            default=None,
        )
        result = (
            (best_rule[0] + best_rule[1], best_rule[2]) if best_rule else (None, "?")
        )
        expected.append((page_id, host, path, *result))

    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("a", "", None),
        ("a", "", "maybe"),
    ]
    raw_rules = [
        (host.replace("a", "A"), path or None, verdict) for host, path, verdict in rules
    ]
    index = UrlRules.of(
        shuffling_spark.createDataFrame(raw_rules + invalid_rules, RULES_SCHEMA)
    )
    pages = [(i, f"https://{host}{path}") for i, (host, path) in enumerate(urls)]
    assert len(index.files) > 1
    assert to_multiset(
        index.judge(shuffling_spark.createDataFrame(pages, PAGES_SCHEMA), "?")
    ) == to_multiset(expected)


def test_uses_default_verdict_without_rules(spark):
    pages = spark.createDataFrame([(1, "http://a/b")], PAGES_SCHEMA)
    verdicts = UrlRules.of(spark.createDataFrame([], RULES_SCHEMA)).judge(
        pages, default="block"
    )
    assert to_multiset(verdicts) == to_multiset([(1, "a", "/b", None, "block")])


def test_resolves_digest_collisions_by_string_comparison():
    entries = pa.record_batch({"digest": [1, 5, 5, 5], "rule": ["a", "b", "c", "d"]})
    indices = find_rule_indices(
        entries, np.array([5, 5, 1, 1, 9, 0]), pa.array(list("dxabzz"))
    )
    assert indices.tolist() == [3, -1, 0, -1, -1, -1]


def test_rejects_rules_exceeding_index_size_limit(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_INDEX_BYTES", 10)
    with pytest.raises(ValueError, match="bytes"):
        UrlRules.of(spark.createDataFrame(URL_RULES, RULES_SCHEMA))
