"""Per-row quality signals for distinguishing prose from low-quality text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from flagfall.llm.expressions import WORD, let, index_range

REPEAT_WINDOW = 8
SYMBOL = "[#*$%&|<>]"


def text_signals(text: Column) -> Column:
    """Return a struct of counts over the whole text. All counts are zero for null text.

    ``word_chars`` counts the code points in words, and ``n_non_letters`` counts those that are not letters.
    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once.
    ``n_echo_words`` counts words equal to the previous word.
    """
    text = coalesce(text, lit(""))

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_echo_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        struct(all_words.alias("words"), non_blank_lines.alias("lines")), compute_counts
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows, which are found by sorting and comparing neighbours.

    Most texts have no duplicate window hashes and skip the sort.
    """
    starts = index_range(size(words) - (REPEAT_WINDOW - 1))

    def get_window(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(ordered, i - 1)["window"], get(ordered, i + 1)["window"]
            )

        return sort_array(
            transform(F.filter(ordered, is_duplicate), lambda entry: entry["start"])
        )

    def count_covered_words(sorted_starts: Column) -> Column:
        strides = transform(
            sorted_starts, lambda start, i: start - get(sorted_starts, i - 1)
        )
        return aggregate(
            strides,
            lit(0),
            lambda total, stride: total + least(stride, lit(REPEAT_WINDOW)),
        )

    def build_entry(start: Column) -> Column:
        return struct(
            array_join(get_window(start), " ").alias("window"), start.alias("start")
        )

    def has_duplicate_hashes(hashes: Column) -> Column:
        window_hashes = transform(
            starts, lambda start: xxhash64(F.slice(hashes, start + 1, REPEAT_WINDOW))
        )
        return size(array_distinct(window_hashes)) < size(words) - (REPEAT_WINDOW - 1)

    may_have_duplicates = let(
        transform(words, lambda word: xxhash64(word)), has_duplicate_hashes
    )
    exact_count = let(
        let(sort_array(transform(starts, build_entry)), find_duplicate_starts),
        count_covered_words,
    )
    return when(may_have_duplicates, exact_count).otherwise(0)
