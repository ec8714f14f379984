"""Bloom filter cascade (Larisch et al., 2017): exact membership tests over a known universe, in a few bits per key.

The first filter stores the member keys. The second stores the first filter's false positives among the remaining keys
in the universe, the third stores the second's false positives among the members, and so on until a filter has no false
positives. A key is a member if it matches an odd number of consecutive filters, starting from the first.

Bits are set and false positives are found on the executors; only the bit arrays are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    bit_or,
    explode,
)

from flagfall.llm.hashing import mix64
from flagfall.llm.workers import ship_package
from flagfall.runtime.scratch import materialize

ERROR_RATE = 1 / 32


@dataclass(frozen=True)
class _BitLayout:
    """Maps keys to bit positions for one cascade level. Each level uses independent hash functions."""

    level: int
    hash_count: int
    word_count: int

    @classmethod
    def fitting(cls, level: int, key_count: int, error_rate: float) -> Self:
        hash_count = math.ceil(-math.log2(error_rate))
        return cls(
            level, hash_count, math.ceil(key_count * hash_count / math.log(2) / 64)
        )

    def places(self, keys: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the keys' word indices and bit masks for each hash function."""
        digests = b"".join(
            xxhash.xxh3_128_digest(key, self.level)
            for key in keys.cast(pa.binary()).to_pylist()
        )
        hash1, hash2 = np.frombuffer(digests, "<u8").reshape(-1, 2).T
        for i in range(self.hash_count):
            bit_positions = mix64(hash1 + i * hash2) % (64 * self.word_count)
            yield bit_positions >> 6, 1 << (bit_positions & 63)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set that can return false positives but never false negatives."""

    shape: _BitLayout
    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, layout: _BitLayout) -> Self:
        def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_words = np.zeros(layout.word_count, np.uint64)
            for batch in batches:
                for word_indices, bit_masks in layout.places(batch["key"]):
                    np.bitwise_or.at(partition_words, word_indices, bit_masks)
            nonzero_indices = np.flatnonzero(partition_words)
            yield pa.record_batch(
                {
                    "word": nonzero_indices,
                    "bits": partition_words[nonzero_indices].view(np.int64),
                }
            )

        merged = (
            keys.mapInArrow(set_bits, "word long, bits long")
            .groupBy("word")
            .agg(bit_or("bits"))
            .toArrow()
        )
        words = np.zeros(layout.word_count, np.int64)
        words[merged[0].to_numpy()] = merged[1].to_numpy()
        return cls(layout, words.view(np.uint64))

    def contains(self, keys: pa.Array) -> np.ndarray:
        return np.all(
            [
                self.words[word_indices] & bit_masks
                for word_indices, bit_masks in self.shape.places(keys)
            ],
            axis=0,
        )


@dataclass(frozen=True)
class BloomCascade:
    """An exact membership test for keys in the universe it was built from. Other keys may be false positives."""

    filters: list[BloomFilter]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, error_rate: float = ERROR_RATE
    ) -> Self:
        """Build a cascade from two DataFrames with a non-null string ``key`` column. Duplicate keys are allowed.

        The first filter is sized to produce fewer false positives than it has keys. The cascade's size therefore
        grows with the number of members, and only logarithmically with the size of the universe.
        """
        ship_package(members.sparkSession)
        (universe_size,) = universe.select(approx_count_distinct("key")).first()
        included_df = materialize(members.select("key").distinct())
        excluded_df = universe.select("key")
        filters = []
        while key_count := included_df.count():
            level_error_rate = (
                error_rate
                if filters
                else min(error_rate, key_count / (2 * universe_size + 1))
            )
            filters.append(
                BloomFilter.of(
                    included_df,
                    _BitLayout.fitting(len(filters), key_count, level_error_rate),
                )
            )
            matched_keys = cls(filters[-1:]).listed_among(
                members.sparkSession, array("key")
            )
            false_positives = (
                excluded_df.select(explode(matched_keys).alias("key"))
                .distinct()
                .join(included_df, "key", "left_anti")
            )
            included_df, excluded_df = materialize(false_positives), included_df
        return cls(filters)

    def contains(self, keys: pa.Array) -> np.ndarray:
        encoded = keys.dictionary_encode()
        is_member = np.zeros(len(encoded.dictionary), bool)
        candidates = np.arange(len(encoded.dictionary))
        for bloom_filter in self.filters:
            candidates = candidates[
                bloom_filter.contains(encoded.dictionary.take(candidates))
            ]
            is_member[candidates] ^= True
        return is_member[encoded.indices.to_numpy()]

    def listed_among(self, spark: SparkSession, keys: Column) -> Column:
        """Filter an array column to its member keys. The cascade is broadcast to avoid a shuffle."""
        broadcast_cascade = spark.sparkContext.broadcast(self)

        @arrow_udf("array<string>")
        def filter_members(key_arrays: pa.Array) -> pa.Array:
            all_keys = key_arrays.flatten()
            member_indices = np.flatnonzero(broadcast_cascade.value.contains(all_keys))
            offsets = np.cumsum(
                [0, *key_arrays.value_lengths().fill_null(0).to_numpy()]
            )
            return pa.ListArray.from_arrays(
                member_indices.searchsorted(offsets).astype(np.int32),
                all_keys.take(member_indices),
            )

        return filter_members(keys)
