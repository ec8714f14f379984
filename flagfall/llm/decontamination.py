"""Detect benchmark contamination with a size-partitioned MinHash search (LSH Ensemble, Zhu et al., 2016).

A document contains a benchmark item if it has a large enough fraction of the item's shingles. MinHash estimates Jaccard
similarity instead, which is tiny between a short item and a long document. Items and documents are therefore
partitioned by size, in powers of two. For each pair of partitions, the size bounds convert the containment threshold
into a minimum Jaccard similarity (minimum overlap / maximum union), which determines the signature length. Each LSH
band has one value, so a single collision produces a candidate. Every candidate is verified against the full sets.

Signatures use one-permutation hashing: the hash range is split into bins, and a signature holds the minimum hash
of each bin. A signature of any length takes one pass over the set, and empty bins add no cost.

Items shorter than the shingle width get one index per word count, which is probed with n-grams of that length.

The item index is broadcast and probed map-side, so the corpus is never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, pmod, xxhash64

from flagfall.llm.documents import text_hash, anti_join_documents
from flagfall.llm.hashing import find_sorted
from flagfall.llm.shingles import (
    fold_case_and_punctuation,
    shingle_sets,
    shingle_sets_by_width,
    word_counts,
)
from flagfall.llm.workers import ship_package
from flagfall.operators.shapes import union_all
from flagfall.runtime.scratch import materialize
from flagfall.runtime.sizes import MEBIBYTE

# Limit on the benchmark text indexed at once. Larger benchmarks need one corpus scan per block.
BLOCK_BYTES = 16 * MEBIBYTE

_ITEM_BYTES = 64
_POWERS_OF_TWO = np.uint64(1) << np.arange(64, dtype=np.uint64)
_MATCHES_SCHEMA = "doc_id long, text_hash long, item_id long, shared_shingles long, item_shingles long"


@dataclass(frozen=True)
class Containment:
    """Match settings: a document must have at least a ``threshold`` fraction of an item's ``width``-word shingles.

    ``miss_chance`` bounds the false negative probability, i.e. that such a pair has no signature collision.
    """

    width: int = 5
    threshold: float = 0.5
    miss_chance: float = 1e-9

    def __post_init__(self) -> None:
        if self.width < 1 or not (0 < self.threshold <= 1 and 0 < self.miss_chance < 1):
            raise ValueError(
                "shingles need a word, the threshold must lie in (0, 1] and the chance in (0, 1)"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, containment: Containment = Containment()
) -> DataFrame:
    """Return one row per document and matching benchmark item (``item_id``, ``text``), with the exact ``containment``.

    Case and punctuation are ignored, and shingles may occur anywhere in a text of any length. Null texts and texts
    without words never match. An item shorter than the shingle width matches if all its words appear consecutively.
    The threshold is inclusive. Duplicate documents each produce their own rows, items are deduplicated, and null ids
    are preserved. The result is empty if either input is empty.
    """
    ship_package(docs.sparkSession)
    valid_text = make_valid_utf8("text").alias("text")
    texts = docs.select(col("doc_id").cast("long"), text_hash(), valid_text)
    items = (
        benchmark.select(col("item_id").cast("long"), valid_text)
        .filter("text IS NOT NULL")
        .distinct()
    )
    (total_bytes,) = items.selectExpr(
        f"sum(octet_length(text) + {_ITEM_BYTES}L)"
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / BLOCK_BYTES)
    block_col = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    matches = union_all(
        _search_block(texts, items.filter(block_col == block_id), containment)
        for block_id in range(num_blocks)
    )
    return matches.selectExpr("*", "shared_shingles / item_shingles AS containment")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, containment: Containment = Containment()
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, leaving all columns unchanged."""
    return anti_join_documents(docs, find_contamination(docs, benchmark, containment))


@cache
def signature_bits(
    containment: Containment, item_partition: int, document_partition: int
) -> int:
    """Return log2 of the minimum bin count for a pair of size partitions. Partition p has sizes below 2 ** p.

    Two signatures collide in a bin if the minimum hash of the union in that bin belongs to both sets. A false negative
    therefore occurs only if every shared shingle is masked by a smaller hash in its bin.
    """
    min_overlap = math.ceil(containment.threshold * 2 ** (item_partition - 1))
    max_union = 2**item_partition + 2**document_partition - min_overlap
    for bits in range(64):
        hashes_per_bin = max_union / 2**bits
        masked_fraction = 1 + math.expm1(-hashes_per_bin) / hashes_per_bin
        if masked_fraction**min_overlap <= containment.miss_chance:
            return bits
    return 64


def signature_depths(shingles: np.ndarray) -> np.ndarray:
    """Return the depth of each hash in a sorted set: the fewest prefix bits at which it is the minimum of its bin.

    The signature with ``2 ** bits`` bins consists of the hashes whose depth is at most ``bits``.
    """
    depths = np.zeros(len(shingles), np.uint8)
    depths[1:] = 65 - _POWERS_OF_TWO.searchsorted(
        shingles[1:] ^ shingles[:-1], side="right"
    )
    return depths


class MinHashEnsemble:
    """A MinHash index of benchmark items, with one lookup table per size partition."""

    def __init__(self, items: Sequence[np.ndarray], containment: Containment) -> None:
        self.items = items
        self._containment = containment
        partitions: dict[int, list[int]] = {}
        for item_idx, shingles in enumerate(items):
            if len(shingles):
                partitions.setdefault(len(shingles).bit_length(), []).append(item_idx)
        self._tables = {
            partition: self._table(item_indices)
            for partition, item_indices in partitions.items()
        }

    def contained_in(self, doc_shingles: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (item index, shared shingle count) for each item contained in the document."""
        for item_idx in self._candidates(doc_shingles):
            found, _ = find_sorted(doc_shingles, self.items[item_idx])
            if found.mean() >= self._containment.threshold:
                yield item_idx, int(found.sum())

    def _candidates(self, doc_shingles: np.ndarray) -> list[int]:
        candidates = set()
        doc_depths = signature_depths(doc_shingles)
        for partition, (hashes, postings, item_depths) in self._tables.items():
            bits = signature_bits(
                self._containment, partition, len(doc_shingles).bit_length()
            )
            _, bucket_starts = find_sorted(hashes, doc_shingles[doc_depths <= bits])
            for start in bucket_starts:
                bucket = slice(start, hashes.searchsorted(hashes[start], side="right"))
                candidates.update(
                    postings[bucket][item_depths[bucket] <= bits].tolist()
                )
        return sorted(candidates)

    def _table(
        self, item_indices: list[int]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build one lookup table for all signature lengths: sorted hashes with their item indices and depths."""
        item_shingles = [self.items[item_idx] for item_idx in item_indices]
        hashes = np.concatenate(item_shingles)
        postings = np.repeat(
            np.array(item_indices, np.int32),
            [len(shingles) for shingles in item_shingles],
        )
        depths = np.concatenate(
            [signature_depths(shingles) for shingles in item_shingles]
        )
        order = hashes.argsort()
        return hashes[order], postings[order], depths[order]


def _index_by_width(
    items: pa.Table, containment: Containment
) -> dict[int, tuple[list[int | None], MinHashEnsemble]]:
    """Group items by shingle width and return each group's item ids and MinHash index."""
    texts = items["text"].combine_chunks()
    indexes = {}
    widths = np.fromiter(word_counts(texts, fold_case_and_punctuation), np.int64).clip(
        max=containment.width
    )
    for width in np.unique(widths[widths > 0]).tolist():
        item_indices = np.flatnonzero(widths == width)
        item_shingles = list(
            shingle_sets(texts.take(item_indices), width, fold_case_and_punctuation)
        )
        indexes[width] = items["item_id"].take(
            item_indices
        ).to_pylist(), MinHashEnsemble(item_shingles, containment)
    return indexes


def _search_block(
    texts: DataFrame, block: DataFrame, containment: Containment
) -> DataFrame:
    broadcast_indexes = texts.sparkSession.sparkContext.broadcast(
        _index_by_width(block.toArrow(), containment)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = broadcast_indexes.value
        for batch in batches:
            shingled_docs = shingle_sets_by_width(
                batch["text"], list(indexes), fold_case_and_punctuation
            )
            matches = [
                (row_idx, item_ids[item_idx], overlap, len(ensemble.items[item_idx]))
                for row_idx, shingles_by_width in enumerate(shingled_docs)
                for width, (item_ids, ensemble) in indexes.items()
                for item_idx, overlap in ensemble.contained_in(shingles_by_width[width])
            ]
            if matches:
                row_indices, *match_columns = (
                    pa.array(column, pa.int64())
                    for column in zip(*matches, strict=True)
                )
                doc_keys = batch.select(["doc_id", "text_hash"]).take(row_indices)
                column_names = [
                    *doc_keys.schema.names,
                    "item_id",
                    "shared_shingles",
                    "item_shingles",
                ]
                yield pa.record_batch([*doc_keys.columns, *match_columns], column_names)

    matches = materialize(texts.mapInArrow(search_partition, _MATCHES_SCHEMA))
    broadcast_indexes.destroy()
    return matches
