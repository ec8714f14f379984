"""Tests for the array expressions and shingling helpers shared by the operators."""

import operator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql.functions import greatest

from flagfall.llm.expressions import contains_sorted, prefix_scan
from flagfall.llm.shingles import fold_case_and_punctuation, shingle_sets
from flagfall.llm.workers import chunk_slices
from tests.llm.corpus import TextGenerator, table


def compute_shingle_sets(texts, *args):
    return [
        set(shingles.tolist())
        for shingles in shingle_sets(pa.array(texts, pa.string()), 3, *args)
    ]


def test_prefix_scan_matches_accumulate_for_varying_lengths(spark):
    arrays = [
        [TextGenerator(length * 100 + index).randrange(50) for index in range(length)]
        for length in range(20)
    ]
    df = table(spark, "numbers array<int>", zip(arrays))
    result_df = df.select(
        "*", prefix_scan(df[0], operator.add), prefix_scan(df[0], greatest)
    )
    for numbers, running_sums, running_maxima in result_df.collect():
        assert running_sums == list(accumulate(numbers))
        assert running_maxima == list(accumulate(numbers, max))


def test_binary_search_matches_list_membership(spark):
    cases = [
        (list(range(0, 2 * length, 2)), value)
        for length in range(10)
        for value in range(-1, 2 * length + 1)
    ]
    df = table(spark, "numbers array<int>, value int", cases)
    for numbers, value, found in df.select(
        "*", contains_sorted(df[0], df[1])
    ).collect():
        assert found == (value in numbers)


def test_shingles_depend_on_word_order_but_not_case_or_whitespace():
    plain, spaced, reordered, repeated, short, blank, missing = compute_shingle_sets(
        [
            "a b c d",
            " A\tb\n\nc\x0b\x0c\rD ",
            "b a c d",
            "a b c a b c a b c",
            "a b",
            " \n",
            None,
        ]
    )
    assert plain == spaced and len(plain) == 2
    assert not plain & reordered
    assert (len(repeated), len(short), blank, missing) == (3, 1, set(), set())


def test_unicode_case_and_punctuation_folding_is_opt_in():
    texts = ["été est là", "Été est là", "«Été», est\N{NO-BREAK SPACE}là…"]
    assert len({frozenset(shingles) for shingles in compute_shingle_sets(texts)}) == 3
    assert (
        len(
            {
                frozenset(shingles)
                for shingles in compute_shingle_sets(texts, fold_case_and_punctuation)
            }
        )
        == 1
    )


def test_chunks_cover_all_texts_without_splitting_any():
    texts = pa.array(["x" * 25, None, "", "x" * 4, "x" * 4, "x" * 4])
    assert [(chunk.start, chunk.stop) for chunk in chunk_slices(texts, 10)] == [
        (0, 1),
        (1, 5),
        (5, 6),
    ]
    assert list(chunk_slices(texts[:0])) == []
