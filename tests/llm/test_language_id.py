"""Tests for language identification on mixtures with known proportions and on held-out documents."""

import numpy as np
import pytest

from flagfall.llm import language_id, queries
from flagfall.llm.language_id import LanguageModel, fit_shares, identify_languages
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    preserves_clashing_columns,
    read_sample_rows,
    table,
    with_clashing_columns,
)

# Three synthetic languages, two of which share some syllables.
SYLLABLES = {
    "ka": ["ka", "ki", "to", "ru", "ne"],
    "lo": ["lo", "mi", "to", "ru", "sha"],
    "жу": ["жу", "да", "ми", "ро"],
}


def generate_language_text(generator, lang, num_bytes):
    words = [
        "".join(generator.choices(SYLLABLES[lang], k=generator.randint(1, 4)))
        for _ in range(num_bytes)
    ]
    return " ".join(words).encode()[:num_bytes].decode(errors="ignore")


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(1)
    rows = [
        (generate_language_text(generator, lang, 2000), lang)
        for lang in ["ka"] * 20 + ["lo"] * 40 + ["жу"] * 5
    ]
    edge_case_rows = [(None, "ka"), ("123", "digits"), ("zzz", None)]
    return LanguageModel.train(
        table(spark, "text string, lang string", rows + edge_case_rows)
    )


def test_expectation_maximisation_converges_to_maximum_likelihood():
    rng = np.random.default_rng(1)
    likelihoods = rng.dirichlet(np.ones(30), 2)
    weights = rng.integers(1, 50, 30).astype(float)
    max_log_likelihood = max(
        weights @ np.log(np.array([share, 1 - share]) @ likelihoods)
        for share in np.linspace(0, 1, 2001)
    )
    assert fit_shares(likelihoods, weights)[1] == pytest.approx(
        max_log_likelihood, abs=0.05
    )


@pytest.mark.parametrize(
    "shares", [{"ka": 1}, {"lo": 0.7, "ka": 0.3}, {"жу": 0.5, "ka": 0.4, "lo": 0.1}]
)
def test_mixture_recovers_languages_and_proportions(model, shares):
    text = " ".join(
        generate_language_text(TextGenerator(2), lang, round(6000 * share))
        for lang, share in shares.items()
    )
    mixture = dict(model.mixture(text))
    assert list(mixture) == list(shares)
    assert mixture == pytest.approx(shares, abs=0.04)


def test_language_cost_controls_detection_of_secondary_language(model):
    text = f"{generate_language_text(TextGenerator(3), 'ka', 3000)} {generate_language_text(TextGenerator(3), 'жу', 150)}"
    assert len(model.mixture(text)) == 2
    assert model.mixture(text, language_cost=50) == [("ka", 1.0)]


def test_identify_languages_handles_edge_case_texts(spark, model):
    majority_last_text = f"{generate_language_text(TextGenerator(4), 'lo', 100_000)} {generate_language_text(TextGenerator(4), 'ka', 200_000)}"
    texts = [None, "", "12 + 3 …", "語", "KAKI", "KAKI", majority_last_text]
    rows = sorted(
        identify_languages(
            with_clashing_columns(make_documents(spark, texts)), model
        ).collect()
    )
    assert model.languages == ["lo", "ka", "жу"]
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "lo",
        "ka",
        "ka",
        "ka",
    ]
    assert [row.score for row in rows] == pytest.approx(
        [0, 0, 0, 1 / 3, 1, 1, 2 / 3], abs=0.02
    )
    assert preserves_clashing_columns(rows)


def test_empty_tables(spark, model):
    empty_model = LanguageModel.train(table(spark, "text string, lang string", []))
    assert (
        identify_languages(make_documents(spark, ["kaki"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_documents(spark, []), model).isEmpty()


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_LANGUAGES", 1)
    with pytest.raises(ValueError, match="too many"):
        LanguageModel.train(
            table(spark, "text string, lang string", [("kaki", "ka"), ("lomi", "lo")])
        )


def test_accuracy_on_held_out_documents(spark, sample):
    lang_by_doc_id = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample, "documents")
    }
    rows = queries.document_languages(spark, sample).collect()
    is_correct = [
        row.lang_pred == lang_by_doc_id[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(lang_by_doc_id) and 0.25 < len(is_correct) / len(rows) < 0.4
    assert sum(is_correct) / len(is_correct) > 0.97
    assert all(0 <= row.score <= 1 for row in rows)
