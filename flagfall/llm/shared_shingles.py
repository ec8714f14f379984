"""Reduce each document to the shingles it shares with other documents, ordered by ascending frequency.

Most shingles occur in only one document and cannot contribute to any overlap. Documents are hash-partitioned into
blocks. Each block pre-aggregates its shingle counts and sends them, packed, to buckets. The buckets sum the counts
and return a one-byte, log-scaled frequency grade. Even a shingle that occurs in a billion documents adds only one
entry per block to its bucket.

Counters are keyed by bucket and 32 more bits of the hash. Key collisions can only overestimate a shingle's
frequency, so no overlap is missed.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64

from flagfall.llm.documents import text_hash
from flagfall.llm.hashing import find_sorted
from flagfall.llm.shingles import shingle_sets
from flagfall.llm.workers import ship_package, to_lists
from flagfall.runtime.sizes import MEBIBYTE

BLOCK_BYTES = 6 * MEBIBYTE

_ROW_BYTES = 256
_GRADES_PER_DOUBLING = 6
_COUNTS = "bucket long, block long, counters binary, counts binary"
_ANSWERS = "bucket long, block long, grades binary"
_SETS = "doc_id long, text_hash long, size long, digest binary, shingles array<long>"


def shared_shingles(docs: DataFrame, width: int, similarity: Fraction) -> DataFrame:
    """Return the ``doc_id``, ``text_hash`` and shingle set ``size`` of each row.

    Documents with enough shared shingles to reach the similarity threshold also get a ``digest`` of their set. For
    each digest, at least the document with the lowest id has the shared ``shingles``, ordered by grade, then hash.
    """
    ship_package(docs.sparkSession)
    (total_bytes,) = docs.selectExpr(
        f"sum(coalesce(octet_length(text), 0L) + {_ROW_BYTES})"
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / BLOCK_BYTES)
    block = pmod(xxhash64("doc_id", "text", spark_partition_id()), lit(num_blocks))
    by_block = docs.select(
        block.alias("block"), col("doc_id").cast("long"), text_hash(), "text"
    ).groupBy("block")

    def count_block(texts: pa.Table) -> pa.Table:
        return _count_block(texts, width, num_blocks)

    def rank_block(texts: pa.Table, grade_table: pa.Table) -> pa.Table:
        return _rank_block(
            texts.sort_by("doc_id"), grade_table, width, num_blocks, similarity
        )

    grades = (
        by_block.applyInArrow(count_block, _COUNTS)
        .groupBy("bucket")
        .applyInArrow(_add_up_bucket, _ANSWERS)
    )
    return by_block.cogroup(grades.groupBy("block")).applyInArrow(rank_block, _SETS)


def _count_block(texts: pa.Table, width: int, num_buckets: int) -> pa.Table:
    shingles = np.concatenate(list(_sets_of(texts, width)))
    counter_keys, counts = np.unique(
        _counters(shingles, num_buckets), return_counts=True
    )
    bucket_ids, starts = np.unique(counter_keys >> 32, return_index=True)
    offsets = [*starts, len(counter_keys)]
    return pa.table(
        {
            "bucket": bucket_ids.astype(np.int64),
            "block": np.full(len(bucket_ids), texts["block"][0].as_py()),
            "counters": _pack(counter_keys.astype(np.uint32), offsets),
            "counts": _pack(counts.astype(np.uint32), offsets),
        }
    )


def _add_up_bucket(partial_counts: pa.Table) -> pa.Table:
    counter_keys, offsets = _unpack(partial_counts["counters"], np.uint32)
    counts, _ = _unpack(partial_counts["counts"], np.uint32)
    indices = pa.array(counter_keys).dictionary_encode().indices.to_numpy()
    grades = np.ceil(
        np.log2(np.bincount(indices, counts)) * _GRADES_PER_DOUBLING
    ).astype(np.uint8)[indices]
    grade_table = partial_counts.select(["bucket", "block"]).append_column(
        "grades", _pack(grades, offsets)
    )
    return grade_table.filter(np.maximum.reduceat(grades, offsets[:-1]) > 0)


def _graded_sets(
    texts: pa.Table, lookup: pa.Table, width: int, num_buckets: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Return each text's shingles and their grades. ``lookup`` lists grades in the block's counter key order."""
    sets = list(_sets_of(texts, width))
    counter_keys, indices = np.unique(
        _counters(np.concatenate(sets), num_buckets), return_inverse=True
    )
    has_grade, _ = find_sorted(
        lookup["bucket"].to_numpy().astype(np.uint64), counter_keys >> 32
    )
    grades = np.zeros(len(counter_keys), np.uint8)
    grades[has_grade], _ = _unpack(lookup["grades"], np.uint8)
    return zip(
        sets,
        np.split(grades[indices], np.cumsum([len(shingles) for shingles in sets])[:-1]),
        strict=True,
    )


def _rank_block(
    texts: pa.Table,
    grade_table: pa.Table,
    width: int,
    num_buckets: int,
    similarity: Fraction,
) -> pa.Table:
    graded_sets = _graded_sets(texts, grade_table.sort_by("bucket"), width, num_buckets)
    sizes, digests, ranked, seen = [], [], [], {None}
    for has_id, (shingles, grades) in zip(
        texts["doc_id"].is_valid().to_pylist(), graded_sets, strict=True
    ):
        shared = np.flatnonzero(grades)
        is_candidate = (
            has_id
            and 0
            < len(shingles) * similarity.numerator
            <= len(shared) * similarity.denominator
        )
        digest = xxhash.xxh3_128_digest(shingles) if is_candidate else None
        rarest_first = (
            shared[:0]
            if digest in seen
            else shared[grades[shared].argsort(stable=True)]
        )
        seen.add(digest)
        sizes.append(len(shingles))
        digests.append(digest)
        ranked.append(shingles[rarest_first].astype(np.int64))
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "text_hash": texts["text_hash"],
            "size": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "shingles": to_lists(ranked, np.int64),
        }
    )


def _sets_of(texts: pa.Table, width: int) -> Iterator[np.ndarray]:
    return shingle_sets(texts["text"].combine_chunks(), width)


def _counters(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return each shingle's counter key: its bucket in the high 32 bits, followed by the low 32 bits of its hash."""
    return (((shingles >> 32) % num_buckets) << 32) | (shingles & 0xFFFFFFFF)


def _pack(values: np.ndarray, offsets: list[int] | np.ndarray) -> pa.BinaryArray:
    """Serialize each slice between consecutive offsets as a byte string."""
    return pa.array(
        [values[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
    )


def _unpack(packed: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of ``_pack`` into its values and offsets."""
    segments = packed.to_pylist()
    offsets = np.cumsum([0, *map(len, segments)]) // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(segments), dtype), offsets
