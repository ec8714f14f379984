"""Compute word shingles as 64-bit hashes, vectorized over batches of texts within a task."""

import string
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flagfall.llm.hashing import mix64
from flagfall.llm.workers import chunk_slices

Normaliser = Callable[[pa.StringArray], pa.StringArray]

_POSITION_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_ASCII_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_TYPOGRAPHIC_PUNCTUATION = "[ «»¡¿ -⁯]"


def fold_ascii_case(texts: pa.StringArray) -> pa.StringArray:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return pc.ascii_lower(texts)


def fold_case_and_punctuation(texts: pa.StringArray) -> pa.StringArray:
    """Lowercase all letters and replace punctuation with spaces so that it separates words."""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), _TYPOGRAPHIC_PUNCTUATION, " "
    )
    validity, offsets, data = lowered.buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(_ASCII_PUNCTUATION_TO_SPACE))
    return pa.Array.from_buffers(
        lowered.type,
        len(lowered),
        [validity, offsets, translated],
        offset=lowered.offset,
    )


def shingle_sets(
    texts: pa.StringArray, width: int, normalise: Normaliser = fold_ascii_case
) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's ``width``-word shingles.

    Words are split on ASCII whitespace. A text with fewer than ``width`` words produces a single shingle of all its
    words. A null text or a text with no words produces none.
    """
    return (sets[width] for sets in shingle_sets_by_width(texts, [width], normalise))


def shingle_sets_by_width(
    texts: pa.StringArray, widths: Sequence[int], normalise: Normaliser
) -> Iterator[dict[int, np.ndarray]]:
    """Yield each text's ``shingle_sets`` keyed by width, tokenizing and hashing the words only once."""
    for chunk in chunk_slices(texts):
        hashes, offsets = _hash_words(normalise(texts[chunk].fill_null("")))
        windows = {width: _hash_windows(hashes, width) for width in widths}
        for start, end in pairwise(offsets):
            yield {
                width: _shingle_set(hashes[start:end], windows[width][start:], width)
                for width in widths
            }


def word_counts(texts: pa.StringArray, normalise: Normaliser) -> Iterator[int]:
    """Yield each text's word count, using the same tokenization as shingling."""
    for chunk in chunk_slices(texts):
        _, offsets = _hash_words(normalise(texts[chunk].fill_null("")))
        yield from (end - start for start, end in pairwise(offsets))


def _shingle_set(
    word_hashes: np.ndarray, window_hashes: np.ndarray, width: int
) -> np.ndarray:
    if len(word_hashes) < width:
        return _hash_windows(word_hashes, max(len(word_hashes), 1))
    sorted_hashes = np.sort(window_hashes[: len(word_hashes) - width + 1])
    return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]


def _hash_words(texts: pa.StringArray) -> tuple[np.ndarray, list[int]]:
    """Return all word hashes in order and each text's offset into them. Each distinct word is hashed once."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.binary())
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Drop the empty tokens produced by leading or trailing whitespace.
    valid = np.flatnonzero(pc.binary_length(words).to_numpy())
    return (
        hashes[encoded.indices.to_numpy()[valid]],
        np.searchsorted(valid, word_lists.offsets.to_numpy()).tolist(),
    )


def _hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    num_windows = max(len(word_hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined *= _POSITION_FACTOR
        combined += word_hashes[offset : offset + num_windows]
    return mix64(combined)
