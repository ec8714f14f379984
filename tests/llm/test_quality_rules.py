"""Check quality signals against a Python reference and verify the risk bound of the calibrated cutoffs."""

import math
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from flagfall.llm import queries
from flagfall.llm.binomial import lower_tail_p_value
from flagfall.llm.quality_rules import QualityFilter, RiskConfig, Rule
from flagfall.llm.text_signals import text_signals
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    read_sample_rows,
    table,
    with_clashing_columns,
    split_words,
)

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"
SYMBOL_RULES = [Rule("symbols", "try_divide(n_symbols, n_words)")]


def reference_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def binomial_tail(errors, trials, rate):
    rate = Fraction(rate).limit_denominator()
    return float(
        sum(
            math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n)
            for n in range(errors + 1)
        )
    )


def make_text_with_symbols(generator, num_symbols):
    return generator.prose(40) + "#" * max(0, round(num_symbols))


def test_signals_match_reference(spark):
    generator = TextGenerator(1)
    texts = [
        None,
        "",
        " \n\t",
        "a\na\n a\n\n\n \n \nb\r\nb",
        "x " * 8,
        "x " * 9,
        "😀 é\N{NO-BREAK SPACE}<b> #1",
    ]
    texts += [
        "".join(generator.choices(["a ", "b ", "a\n"], k=generator.randrange(90)))
        for _ in range(150)
    ]
    texts.append(
        generator.prose(30_000) + " one two three four five six seven eight" * 2
    )
    for text, signals in (
        make_documents(spark, texts).select("text", text_signals(col("text"))).collect()
    ):
        assert reference_signals(text).items() <= signals.asDict().items()
        assert signals.n_echo_words == sum(
            first == second for first, second in pairwise(split_words(text))
        )


def test_binomial_tail_is_exact(spark):
    cases = [
        (errors, trials)
        for trials in (0, 1, 19, 21, 59, 400, 3000)
        for errors in (0, 1, 2, 19, 21, 110, 149)
    ]
    df = table(
        spark,
        "errors long, trials long",
        [case for case in cases if case[0] <= case[1]],
    )
    for errors, trials, p_value in df.select(
        "*", lower_tail_p_value(df[0], df[1], 0.05)
    ).collect():
        expected = binomial_tail(errors, trials, 0.05) if errors < 0.05 * trials else 1
        assert p_value == pytest.approx(expected, rel=1e-9, abs=0)


def test_relaxes_cutoffs_per_stratum_until_risk_bound_holds(spark):
    generator, rows, labels = TextGenerator(2), [], []
    good_means = {"overlapping": 30, None: 10, "scarce": 10}
    for lang, count in (("overlapping", 4000), (None, 1200), ("scarce", 60)):
        for i in range(count):
            is_good = i % 4 < 2
            text = make_text_with_symbols(
                generator, generator.gauss(good_means[lang] if is_good else 40, 6)
            )
            rows.append((len(rows), text, lang, is_good))
            if i % 2:
                labels.append((rows[-1][0], int(is_good)))
    docs = table(spark, f"{DOCS}, good boolean", rows)
    quality_filter = QualityFilter(
        docs,
        table(spark, LABELS, labels),
        rules=SYMBOL_RULES,
        risk=RiskConfig(0.05, 0.95, good_weight=1),
    )
    kept_by_id = {row.doc_id: row.kept for row in quality_filter.verdicts().collect()}

    def rejection_rate(lang, is_good):
        unlabelled_rejections = [
            not kept_by_id[row[0]] for row in rows[::2] if row[2:] == (lang, is_good)
        ]
        return sum(unlabelled_rejections) / len(unlabelled_rejections)

    assert 0 < rejection_rate("overlapping", True) <= 0.05
    assert 0.2 < rejection_rate("overlapping", False) < 0.6
    assert rejection_rate(None, True) <= 0.05 and rejection_rate(None, False) > 0.9
    assert rejection_rate("scarce", False) == 0
    cutoffs = {row.stratum: row for row in quality_filter.cutoffs().collect()}
    assert cutoffs.keys() == {"overlapping", None}
    for cutoff in cutoffs.values():
        assert cutoff.p_value == pytest.approx(
            binomial_tail(cutoff.rejected, cutoff.holdout, 0.05)
        )
        assert cutoff.p_value <= 0.05 / 3
    for doc_id, text, lang, _ in rows[:5200]:
        assert kept_by_id[doc_id] == (text.count("#") / 40 <= cutoffs[lang].cutoff)


def test_duplicates_and_conflicting_labels_yield_no_cutoffs(spark):
    generator = TextGenerator(3)
    good_texts, bad_texts = (
        [make_text_with_symbols(generator, num_symbols) for _ in range(12)]
        for num_symbols in (0, 80)
    )
    texts = (good_texts + bad_texts) * 30 + [
        make_text_with_symbols(generator, 0) for _ in range(300)
    ]
    labels = [(doc_id, int("#" not in text)) for doc_id, text in enumerate(texts)]
    labels += [(doc_id, 0) for doc_id in range(720, 1020)] + [(0, None), (None, 1)]
    docs = table(
        spark, DOCS, [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    )
    assert (
        QualityFilter(docs, table(spark, LABELS, labels), rules=SYMBOL_RULES)
        .cutoffs()
        .isEmpty()
    )


def test_applies_base_rules_to_edge_case_rows(spark, no_broadcasts):
    generator = TextGenerator(4)
    passage = generator.prose(15)
    at_limit, over_limit = (
        f"{passage} {generator.prose(num_words)} {passage}" for num_words in (70, 69)
    )
    valid_rows = [
        (1, generator.prose(20), None),
        (None, generator.prose(30), "en"),
        *[(2, at_limit, "en")] * 6,
    ]
    invalid_rows = [
        (1, generator.prose(19), None),
        (None, None, None),
        (3, "", "en"),
        *[(4, over_limit, "en")] * 6,
    ]
    docs = with_clashing_columns(table(spark, DOCS, valid_rows + invalid_rows))
    filtered = QualityFilter(docs, table(spark, LABELS, [])).kept()
    assert filtered.columns == docs.columns
    assert Counter(row[:3] for row in filtered.collect()) == Counter(valid_rows)


def test_empty_corpus_has_no_verdicts(spark):
    assert (
        QualityFilter(table(spark, DOCS, []), table(spark, LABELS, [(1, 1)]))
        .verdicts()
        .isEmpty()
    )


def test_rejects_low_quality_sample_documents_with_few_false_positives(spark, samples):
    data_dir = str(samples / "sf0.1")
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, data_dir).collect()
    }
    for doc in read_sample_rows(data_dir, "documents")[::10]:
        assert (
            reference_signals(doc["text"]).items()
            <= verdicts[doc["doc_id"]].asDict().items()
        )
    labelled = [
        (label["quality"], verdicts[label["doc_id"]])
        for label in read_sample_rows(data_dir, "labels")
    ]
    outcomes = Counter(
        (quality, verdict.kept)
        for quality, verdict in labelled
        if not verdict.base_failed
    )
    assert outcomes[1, False] < 0.02 * outcomes[1, True]
    assert outcomes[0, False] > 4 * outcomes[0, True]
