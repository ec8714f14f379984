"""Language identification for documents that may contain several languages.

Each language is modelled as a distribution over byte 4-grams, estimated from all labelled documents, and a document
as a mixture of these distributions. Expectation-maximisation fits the mixture proportions, and a language is
assigned to the document only if it improves the likelihood by more than a penalty.

Training shuffles only counts that are pre-aggregated within each task. Prediction needs no shuffle.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    make_valid_utf8,
)

from flagfall.llm.workers import chunk_slices, ship_package
from flagfall.operators.shapes import unique_column_name

UNDETERMINED = "und"
NGRAM_BYTES = 4

# N-grams are hashed into buckets, so each language takes 1 MiB of the broadcast model regardless of corpus size.
BUCKET_BITS = 18
MOST_LANGUAGES = 256

_BUCKETS = 2**BUCKET_BITS
_BACKGROUND_SHARE = 0.01
_TOLERANCE = 0.05
_MAX_ITERATIONS = 1000
_SEPARATORS = (string.punctuation + string.digits + string.whitespace).encode()
_SEPARATORS_TO_SPACE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_MIXTURE_TYPE = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))


@dataclass(frozen=True)
class LanguageModel:
    """Probabilities by n-gram bucket (rows) and language (columns, in descending order of training data size)."""

    languages: list[str]
    likelihoods: np.ndarray

    @classmethod
    def train(cls, docs: DataFrame) -> Self:
        """Train on the full ``text`` of every row that has a non-null ``lang`` and contains at least one letter."""
        if (
            num_labels := docs.select("lang").dropna().distinct().count()
        ) > MOST_LANGUAGES:
            raise ValueError(
                f"{num_labels} different labels are too many to be languages"
            )
        ship_package(docs.sparkSession)
        labelled = docs.select(
            col("lang").cast("string"), make_valid_utf8("text").alias("text")
        ).dropna()
        partial_counts = labelled.mapInArrow(
            _count_ngrams, "lang string, bucket long, count long"
        )
        totals = partial_counts.groupBy("lang", "bucket").agg(
            F.sum("count").alias("count")
        )
        aggs = (
            F.sum("count").alias("total"),
            collect_list(array("bucket", "count")).alias("counts"),
        )
        table = (
            totals.groupBy("lang")
            .agg(*aggs)
            .toArrow()
            .sort_by([("total", "descending"), ("lang", "ascending")])
        )
        frequencies = np.zeros((_BUCKETS, len(table)), np.float32)
        for language_index, profile in enumerate(table["counts"]):
            buckets, counts = profile.values.flatten().to_numpy().reshape(-1, 2).T
            frequencies[buckets, language_index] = counts / counts.sum()
        # Smooth towards the unweighted mean of all languages, so training data size does not bias the result.
        background = frequencies.sum(axis=1, keepdims=True) / max(len(table), 1)
        return cls(
            table["lang"].to_pylist(),
            (1 - _BACKGROUND_SHARE) * frequencies + _BACKGROUND_SHARE * background,
        )

    def mixture(
        self, text: str | None, language_cost: float = 1.0
    ) -> list[tuple[str, float]]:
        """Return the languages of a text with their shares, in descending order of share.

        Each language incurs a penalty of ``language_cost`` times the log of the sample size, as in the Bayesian
        information criterion.
        """
        if not (self.languages and _has_letter(text)):
            return []
        buckets, counts = np.unique(_ngram_buckets(text), return_counts=True)
        likelihoods = self.likelihoods.take(buckets, axis=0)
        is_known = likelihoods[:, 0] > 0
        if not is_known.any():
            return [(self.languages[0], 1 / len(self.languages))]
        # Each byte appears in several overlapping n-grams, so an n-gram counts as a fractional observation.
        weights = counts[is_known] / NGRAM_BYTES
        penalty = language_cost * math.log1p(weights.sum())
        by_language = likelihoods.compress(is_known, axis=0).T.astype(
            np.float64, order="C"
        )
        selected, shares = select_mixture(by_language, weights, penalty)
        return [
            (self.languages[selected[i]], float(shares[i]))
            for i in np.argsort(-shares, stable=True)
        ]


def identify_languages(
    docs: DataFrame, model: LanguageModel, language_cost: float = 1.0
) -> DataFrame:
    """Add the detected ``languages``, the dominant language as ``lang_pred`` and its share as ``score``.

    Existing columns with these names are replaced. The prediction is ``und`` with a score of 0 if the text is null or
    has no letters, or if the model is empty. Ties go to the language with more training data. A text with no known
    n-grams gets the language with the most training data and a uniform-probability score. Texts are never truncated,
    duplicate rows get the same prediction, and empty input produces empty output.
    """
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("array<struct<lang: string, share: double>>")
    def predict_mixtures(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                broadcast_model.value.mixture(text, language_cost)
                for text in _iter_strings(texts)
            ],
            _MIXTURE_TYPE,
        )

    mixture_col = unique_column_name(docs, "languages")
    top_language = get(mixture_col, 0)
    output_columns = {
        "lang_pred": coalesce(top_language["lang"], lit(UNDETERMINED)),
        "score": coalesce(top_language["share"], lit(0.0)),
        "languages": col(mixture_col),
    }
    return (
        docs.withColumn(mixture_col, predict_mixtures(make_valid_utf8("text")))
        .withColumns(output_columns)
        .drop(mixture_col)
    )


def select_mixture(
    likelihoods: np.ndarray, weights: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``likelihoods`` row indices and shares of the mixture with the best penalised likelihood.

    Languages are added in descending order of their share in the full mixture, whose likelihood is an upper bound
    for any subset.
    """
    all_shares, upper_bound = fit_shares(likelihoods, weights)
    order = np.argsort(-all_shares, stable=True)
    best_shares, best_score = all_shares, -math.inf
    for size in range(1, len(order) + 1):
        if upper_bound + _TOLERANCE - size * penalty <= best_score:
            break
        shares, log_likelihood = fit_shares(likelihoods[order[:size]], weights)
        if log_likelihood - size * penalty > best_score:
            best_shares = shares
            best_score = log_likelihood - size * penalty
    return order[: len(best_shares)], best_shares


def fit_shares(
    likelihoods: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a mixture of the rows by expectation-maximisation and return its shares and log-likelihood.

    The log-likelihood is concave, so the largest gradient component bounds the remaining improvement and serves as
    the stopping criterion. The iteration limit is only reached when rows are nearly indistinguishable.
    """
    total = weights.sum()
    shares = np.full(len(likelihoods), 1 / len(likelihoods))
    frequencies = weights / total
    for _ in range(_MAX_ITERATIONS):
        mixture_probs = shares @ likelihoods
        gradient = likelihoods @ (frequencies / mixture_probs)
        if total * math.log(gradient.max()) <= _TOLERANCE:
            break
        shares *= gradient
    return shares / shares.sum(), float(weights @ np.log(mixture_probs))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for batch in batches:
        for language, text in zip(
            batch["lang"].to_pylist(), _iter_strings(batch["text"]), strict=True
        ):
            if _has_letter(text):
                np.add.at(totals[language], _ngram_buckets(text), 1)
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "count": counts[buckets],
            }
        )


def _ngram_buckets(text: str) -> np.ndarray:
    """Map each n-gram of the lower-cased words to a bucket using multiplicative hashing."""
    normalised = f" {text.lower()}  ".encode().translate(_SEPARATORS_TO_SPACE)
    ngrams = np.ndarray(
        len(normalised) - NGRAM_BYTES + 1, "<u4", normalised, strides=(1,)
    ).copy()
    non_blank = ngrams[ngrams != int.from_bytes(b" " * NGRAM_BYTES)]
    return (non_blank * np.uint32(0x9E3779B1)) >> (32 - BUCKET_BITS)


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _iter_strings(texts: pa.Array) -> Iterator[str | None]:
    for chunk in chunk_slices(texts):
        yield from texts[chunk].to_pylist()
