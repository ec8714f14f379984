"""Tests for the containment search, checked against brute-force set intersection."""

from collections import Counter
from functools import partial

import numpy as np
import pytest

from flagfall.llm import decontamination
from flagfall.llm.decontamination import (
    Containment,
    MinHashEnsemble,
    drop_contaminated,
    find_contamination,
    signature_bits,
    signature_depths,
)
from tests.llm.corpus import TextGenerator, make_documents, table, with_clashing_columns

ITEMS_SCHEMA = "item_id long, text string"


def shingles_of(text):
    words = text.split()
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def random_hash_set(rng, size):
    return np.unique(rng.integers(0, 2**64, size, np.uint64))


@pytest.mark.parametrize("bits", [0, 3, 9, 64])
def test_signature_is_minimum_hash_per_bin(bits):
    shingles = random_hash_set(np.random.default_rng(1), 300)
    min_hash_by_bin = {
        value >> (64 - bits): value for value in reversed(shingles.tolist())
    }
    assert shingles[signature_depths(shingles) <= bits].tolist() == sorted(
        min_hash_by_bin.values()
    )


def test_signature_grows_with_document_size_and_shrinks_with_item_size():
    bits = partial(signature_bits, Containment())
    assert bits(4, 15) > bits(4, 9) > bits(8, 9)
    assert 2 ** bits(12, 12) <= 256


def test_false_negative_rate_is_within_configured_bound():
    rng = np.random.default_rng(2)
    items = [random_hash_set(rng, 4) for _ in range(2000)]
    ensemble = MinHashEnsemble(items, Containment(threshold=0.5, miss_chance=0.3))
    documents = (
        np.union1d(rng.choice(item, 2, replace=False), random_hash_set(rng, 250))
        for item in items
    )
    detected = [
        list(ensemble.contained_in(document)) == [(item_id, 2)]
        for item_id, document in enumerate(documents)
    ]
    assert 0.7 < np.mean(detected) < 1


@pytest.mark.parametrize("block_bytes", [2**20, 5000])
def test_find_contamination_matches_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    generator = TextGenerator(3)
    items = [
        generator.prose(num_words)
        for num_words in (5, 6, 9, 14, 30, 60, 200, 700)
        for _ in range(2)
    ]
    texts = [
        f"{generator.prose(generator.choice([0, 40, 1500]))} {generator.edited(item, generator.randrange(len(item) // 25 + 2))}"
        for item in items * 10
    ]
    item_words = items[9].split()
    texts.append(
        " ".join(
            [*item_words[:15], *generator.words(200_000), *item_words[15:], items[0]]
        )
    )
    item_sets = list(map(shingles_of, items))
    expected = [
        (doc_id, item_id, len(item & document), len(item))
        for doc_id, document in enumerate(map(shingles_of, texts))
        for item_id, item in enumerate(item_sets)
        if 2 * len(item & document) >= len(item)
    ]
    matches_df = find_contamination(
        make_documents(spark, texts), table(spark, ITEMS_SCHEMA, enumerate(items))
    )
    assert sorted(matches_df.drop("text_hash", "containment").collect()) == expected
    assert 50 < len(expected) < len(texts)


def test_drops_contaminated_rows_and_keeps_clean_null_and_empty_texts(
    spark, no_broadcasts
):
    item = "Which of these, if any, is a prime?"
    benchmark_df = table(
        spark,
        ITEMS_SCHEMA,
        [(1, item), (1, item), (2, None), (3, ""), (None, "yes or no")],
    )
    at_threshold = "which of these if any is"
    below_threshold = "which of these if any"
    contaminated_rows = [
        *[(1, f"Quiz: “{item.upper()}”")] * 5,
        (None, at_threshold),
        (2, "Yes, or no?"),
        (None, "say yes or no to me"),
    ]
    clean_rows = [
        (1, below_threshold),
        (None, "say no or yes to me"),
        (3, None),
        (4, ""),
        (5, "?"),
    ]
    docs_df = with_clashing_columns(
        table(spark, "doc_id long, text string", contaminated_rows + clean_rows)
    )
    assert find_contamination(
        docs_df, with_clashing_columns(benchmark_df)
    ).count() == len(contaminated_rows)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(clean_rows)


def test_items_shorter_than_a_shingle_are_found_inside_documents(spark):
    items = [
        "zyx",
        "red fox",
        "yes or no",
        "one two three four",
        "one two three four five",
        "?",
    ]
    texts = [
        "A red fox, Zyx, said: yes or no?",
        "so one two three four five six",
        "one two three",
        "fox red zyxes",
    ]
    matches_df = find_contamination(
        make_documents(spark, texts), table(spark, ITEMS_SCHEMA, enumerate(items))
    )
    expected = [
        (doc_id, item_id, 1, 1, 1.0) for item_id, doc_id in enumerate([0, 0, 0, 1, 1])
    ]
    assert sorted(matches_df.drop("text_hash").collect()) == expected


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents(spark, ["a b c d e"]), table(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )
    assert find_contamination(
        make_documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, "a b c d e")])
    ).isEmpty()
