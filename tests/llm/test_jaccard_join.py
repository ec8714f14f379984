"""Tests for the Jaccard join and its DivideSkip search, checked against brute-force pairwise comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.llm import jaccard_join, shared_shingles
from flagfall.llm.divide_skip import InvertedIndex
from flagfall.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    table,
    with_clashing_columns,
    split_words,
)

SETS = st.sets(st.integers(0, 70), min_size=1)


def brute_force_jaccard(texts, width=5, threshold=Fraction(3, 4)):
    """Return the shingle sets, the similarity of each matching pair, and each text's connected component."""
    tokenized = [split_words(text and text.encode().lower().decode()) for text in texts]
    sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in tokenized
    ]
    pairs = ((a, b) for a, b in combinations(range(len(texts)), 2) if sets[a])
    scores = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    edges = {pair: float(score) for pair, score in scores.items() if score >= threshold}
    components = list(range(len(texts)))
    for a, b in edges:
        min_id, max_id = sorted((components[a], components[b]))
        components = [
            min_id if component == max_id else component for component in components
        ]
    return sets, edges, components


def make_near_duplicate_texts(generator):
    """Generate clusters near the threshold, a long transitive chain, shared passages, duplicates and edge cases."""
    texts = [
        None,
        "",
        " \n",
        "one two",
        "ONE  two",
        "two one",
        "É b c d e",
        "é b c d e",
    ]
    for _ in range(12):
        original = generator.prose(generator.randint(20, 120))
        texts += [
            generator.edited(original, generator.randrange(5))
            for _ in range(generator.randint(2, 20))
        ]
    chain = generator.words(300)
    passage = generator.prose(60)
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 240, 6)]
    texts += [
        f"{passage} {generator.prose(generator.randrange(30))}" for _ in range(30)
    ]
    generator.shuffle(texts)
    return texts


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the size limits to produce many blocks, and shards of about five documents each."""
    monkeypatch.setattr(shared_shingles, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(jaccard_join, "SHARD_WEIGHT", 10_000)


@settings(deadline=None, database=None)
@given(st.lists(SETS, min_size=1, max_size=25), SETS, st.integers(1, 30), st.randoms())
def test_divide_skip_finds_candidates_meeting_overlap_threshold(
    sets, query, threshold, rng
):
    candidate_mask = np.array([rng.random() < 0.8 for _ in sets])
    index = InvertedIndex([np.array(list(members)) for members in sets])
    matches = index.search(np.array(list(query)), threshold, candidate_mask)
    overlaps = [
        (set_id, len(members & query))
        for set_id, members in enumerate(sets)
        if candidate_mask[set_id]
    ]
    assert list(matches) == [
        (set_id, overlap) for set_id, overlap in overlaps if overlap >= threshold
    ]


def test_groups_pairs_and_members_match_brute_force(spark, small_tasks):
    texts = make_near_duplicate_texts(TextGenerator(1))
    sets, edges, components = brute_force_jaccard(texts)
    join = JaccardJoin(make_documents(spark, texts))
    groups = sorted(
        join.groups().select("doc_id", "n_shingles", "component_id").collect()
    )
    assert groups == [
        (doc_id, len(sets[doc_id]), components[doc_id]) for doc_id in range(len(texts))
    ]
    representatives = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    assert sorted(
        join.members().select("doc_id", "representative_id").collect()
    ) == list(enumerate(representatives))
    expected = sorted(
        (*pair, score)
        for pair, score in edges.items()
        if set(pair) <= set(representatives)
    )
    assert sorted(join.pairs().collect()) == expected


def test_custom_width_and_threshold_match_brute_force_without_broadcasts(
    spark, small_tasks, no_broadcasts
):
    texts = make_near_duplicate_texts(TextGenerator(2))
    groups_df = JaccardJoin(
        make_documents(spark, texts), width=3, similarity=0.85
    ).groups()
    _, _, components = brute_force_jaccard(texts, 3, Fraction(17, 20))
    assert sorted(groups_df.select("doc_id", "component_id").collect()) == list(
        enumerate(components)
    )


def test_large_near_duplicate_group_needs_fewer_cross_shard_probes_than_documents(
    spark, monkeypatch
):
    generator = TextGenerator(3)
    probe_counts = []
    original_search = JaccardJoin._search_abroad
    original = generator.prose(150)
    texts = [f"{generator.edited(original, 1)} {doc_id}" for doc_id in range(3000)]

    def counting_search(join, routed_df, *args, **kwargs):
        probe_counts.append(routed_df.distinct().count())
        return original_search(join, routed_df, *args, **kwargs)

    monkeypatch.setattr(JaccardJoin, "_search_abroad", counting_search)
    assert JaccardJoin(make_documents(spark, texts)).groups().groupBy(
        "component_id"
    ).count().collect() == [(0, 3000)]
    assert 0 < sum(probe_counts) < len(texts)


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    generator = TextGenerator(4)
    words = generator.words(12)
    other_words = generator.words(13)
    long_text = generator.prose(100_000)
    expected_rows = [
        (1, " ".join(words[:11])),
        (3, " ".join(other_words[:11])),
        (4, " ".join(other_words[1:])),
        (5, long_text),
        (7, "said twice"),
        (7, "another text under the same id"),
        *[(8, None), (9, None), (10, ""), (11, ""), (None, long_text)],
    ]
    at_threshold = (2, " ".join(words[1:]))
    duplicate_rows = [
        at_threshold,
        (6, generator.edited(long_text, 100)),
        (7, "said twice"),
        (12, "Said  twice"),
    ]
    docs_df = with_clashing_columns(
        table(spark, "doc_id long, text string", expected_rows + duplicate_rows)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        expected_rows
    )


def test_empty_corpus_has_no_groups(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
