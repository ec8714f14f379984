"""Tests for Bloom filter cascade membership and the URL filtering rules built on it."""

from collections import Counter

import pyarrow as pa
import pytest

from flagfall.llm import url_filter
from flagfall.llm.bloom_cascade import BloomCascade
from flagfall.llm.queries import URL_RULES
from flagfall.llm.url_filter import classify_urls, find_suspect_hosts
from tests.llm.corpus import preserves_clashing_columns, table, with_clashing_columns
from tests.support import get_physical_plan

RULES_SCHEMA = "verdict string, host string, path string"
LONG_HOST = "a." * 50_000 + "net"
VERDICT_CASES = [
    (None, "", "", None, "allow"),
    ("example.com/en/1", "", "", None, "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com?next=/en/", "example.com", "", None, "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    (
        "HTTP://M.Example.COM/en/a?b#c",
        "m.example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
    ("http://É.net/fr/http://x.com/", "É.net", "/fr/http://x.com/", "net/fr/", "block"),
    (f"http://{LONG_HOST}/es/", LONG_HOST, "/es/", "net/es/", "block"),
    ("http://tie.test/", "tie.test", "/", "tie.test/", "block"),
    *[("http://www.listed.test/a", "www.listed.test", "/a", None, "block")] * 2,
    ("http://unlisted.test/a", "unlisted.test", "/a", None, "allow"),
    ("http://listed.com/a", "listed.com", "/a", "com/", "allow"),
]


def test_cascade_eliminates_first_level_false_positives(spark):
    universe = [f"host{i}" for i in range(30_000)]
    members = set(universe[::10]) | {"never seen"}
    cascade = BloomCascade.build(
        table(spark, "key string", zip(members)),
        table(spark, "key string", zip(universe * 2)),
    )
    assert cascade.contains(pa.array(universe)).tolist() == [
        key in members for key in universe
    ]
    assert cascade.filters[0].contains(pa.array(universe)).sum() > len(members) + 100
    assert len(cascade.filters) >= 3
    assert sum(level.words.nbytes for level in cascade.filters) < 2 * len(members)


@pytest.mark.parametrize("keys_per_cascade", [1000, 5])
def test_uses_longest_matching_rule_with_blocklist_fallback(
    spark, monkeypatch, keys_per_cascade
):
    monkeypatch.setattr(url_filter, "KEYS_PER_CASCADE", keys_per_cascade)
    conflicting_rules = [("allow", "tie.test", "/"), ("block", "TIE.test", "/")]
    invalid_rules = [
        (None, "test", "/"),
        ("block", None, "/"),
        ("block", "test", None),
        ("block", "", ""),
    ]
    rules = table(
        spark,
        RULES_SCHEMA,
        [*URL_RULES, *URL_RULES[:1], *conflicting_rules, *invalid_rules],
    )
    blocklist = table(spark, "host string", zip(["listed.test", "listed.com", None]))
    pages = with_clashing_columns(
        table(spark, "url string", [case[:1] for case in VERDICT_CASES])
    )
    classified = classify_urls(pages, rules, blocklist)
    rows = classified.collect()
    assert Counter(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    ) == Counter(VERDICT_CASES)
    assert preserves_clashing_columns(rows)
    assert "Join" not in get_physical_plan(classified)


def test_empty_tables(spark):
    assert classify_urls(
        table(spark, "url string", []), table(spark, RULES_SCHEMA, URL_RULES)
    ).isEmpty()
    unmatched = classify_urls(
        table(spark, "url string", [("http://a.net/es/",)]),
        table(spark, RULES_SCHEMA, []),
    )
    assert unmatched.first().verdict == "allow"


def test_suspect_hosts_match_whole_words_only(spark):
    pages = table(
        spark,
        "url string",
        zip(["http://Best-Casino7.test/", "http://alphabet.test/casino", None]),
    )
    assert find_suspect_hosts(pages).collect() == [("best-casino7.test",)]
