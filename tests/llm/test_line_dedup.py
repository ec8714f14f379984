"""Tests for per-site boilerplate line removal."""

from collections import Counter

import pytest

from flagfall.llm.line_dedup import find_boilerplate, remove_boilerplate
from tests.llm.corpus import preserves_clashing_columns, table, with_clashing_columns
from tests.support import get_physical_plan

DOCS_SCHEMA = "doc_id long, source string, text string"

# (source, text, expected text). A line is removed if it is on more than half of a source's pages, and on at least two.
CASES = [
    ("shop", "menu\nhats\n\nsale\nmenu", "hats\n\nsale"),
    ("shop", " menu\r\ncoats \n\nsale", "coats \n\nsale"),
    ("shop", "menu", ""),
    ("shop", "Menu\n\nshoes\nshoes\nshoes\n", "Menu\n\nshoes\nshoes\nshoes\n"),
    *[("shop", None, None)] * 3,
    ("blog", "menu\nsoup", "menu\nsoup"),
    ("blog", "menu\nstew", "menu\nstew"),
    *[("blog", "a much copied post", "a much copied post")] * 20,
    ("blog", "", ""),
    ("tiny", "the only page", "the only page"),
    (None, "footer\nfirst", "first"),
    (None, "second\nfooter", "second"),
]


@pytest.mark.parametrize("joined_by", ["broadcast", "shuffle"])
def test_removes_boilerplate_per_source(spark, request, joined_by):
    if joined_by == "shuffle":
        request.getfixturevalue("no_broadcasts")
    input_rows = [(i % 9 or None, *case[:2]) for i, case in enumerate(CASES)]
    docs = with_clashing_columns(table(spark, DOCS_SCHEMA, input_rows))
    cleaned = remove_boilerplate(docs, "source", ratio=0.5, least_pages=2)
    rows = cleaned.collect()
    assert cleaned.columns == [*docs.columns, "removed_lines"]
    assert Counter((row.source, row.text) for row in rows) == Counter(
        (source, text) for source, _, text in CASES
    )
    assert sum(row.removed_lines for row in rows) == 6
    assert preserves_clashing_columns(rows)
    assert ("BroadcastHashJoin" in get_physical_plan(cleaned)) == (
        joined_by == "broadcast"
    )


def test_repeated_lines_count_once_per_page(spark):
    docs = table(spark, DOCS_SCHEMA, [(0, *case[:2]) for case in CASES])
    boilerplate = find_boilerplate(docs, "source", ratio=0.5, least_pages=2)
    assert sorted(boilerplate.select("pages", "site_pages").collect()) == [
        (2, 2),
        (3, 4),
    ]


def test_removes_majority_lines_from_small_sites(spark):
    removed_cases = [(2, 2), (2, 3), (3, 5), (4, 4), (4, 7), (5, 20)]
    retained_cases = [(1, 1), (2, 4), (4, 8), (4, 20)]
    rows = [
        (page, f"{pages} of {site_pages}", f"page {page}" + "\nmenu" * (page < pages))
        for pages, site_pages in removed_cases + retained_cases
        for page in range(site_pages)
    ]
    cleaned = remove_boilerplate(table(spark, DOCS_SCHEMA, rows), "source").collect()
    menu_counts = Counter(row.source for row in cleaned if "menu" in row.text)
    assert menu_counts == {
        f"{pages} of {site_pages}": pages for pages, site_pages in retained_cases
    }
    assert all(row.text.startswith("page") for row in cleaned)


def test_removes_boilerplate_from_very_long_pages(spark):
    boilerplate = "\n".join(f"clause {i}" for i in range(50_000))
    docs = table(
        spark,
        DOCS_SCHEMA,
        [(i, "terms", f"{boilerplate}\nsigned {i}") for i in range(5)],
    )
    cleaned = remove_boilerplate(docs, "source").select("text", "removed_lines")
    assert sorted(cleaned.collect()) == [(f"signed {i}", 50_000) for i in range(5)]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_boilerplate(table(spark, DOCS_SCHEMA, []), "source").isEmpty()
