"""Tests for the Feistel permutation, shard assignment and shard output files."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from flagfall.llm import queries, sharding
from flagfall.llm.feistel import FeistelPermutation
from flagfall.llm.sharding import ShardPlan, assign_shards, write_shards
from tests.llm.corpus import (
    make_documents,
    preserves_clashing_columns,
    read_sample_rows,
    table,
    with_clashing_columns,
)

EDGE_CASE_ROWS = [
    (None, "a"),
    (None, None),
    *[(1, "twin")] * 40,
    (1, "same id"),
    (2, ""),
    (3, None),
    (4, "x" * 3_000_000),
]


def fills_shards_evenly(rows, num_shards):
    return sorted((row.slot, row.shard) for row in rows) == [
        divmod(position, num_shards) for position in range(len(rows))
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 64, 65, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=7)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert sorted(positions) == list(indices)
    assert list(permutation.backward(positions)) == list(indices)


def test_large_permutation_supports_random_access():
    permutation = FeistelPermutation(10**18 + 3, seed=-1)
    indices = np.array([0, 12345, 10**18 + 2])
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)
    with pytest.raises(ValueError, match="only the numbers"):
        permutation.forward(indices + 1)


def test_positions_are_uncorrelated_across_seeds_and_neighbours():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    correlations = np.corrcoef([indices, first, second, np.roll(first, 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.03


def test_assignment_is_independent_of_partitioning_and_join_strategy(spark, request):
    rows = [*EDGE_CASE_ROWS, *((i * 7 - 100, f"text {i}") for i in range(20, 300))]
    baseline = assign_shards(
        with_clashing_columns(table(spark, "doc_id long, text string", rows)), 7, seed=3
    ).collect()
    request.getfixturevalue("no_broadcasts")
    repartitioned = with_clashing_columns(
        table(spark, "doc_id long, text string", reversed(rows))
    ).repartition(5)
    assert Counter(baseline) == Counter(
        assign_shards(repartitioned, 7, seed=3).collect()
    )
    assert Counter(row[:2] for row in baseline) == Counter(rows)
    assert fills_shards_evenly(baseline, 7) and preserves_clashing_columns(baseline)


@pytest.mark.parametrize("slots_per_task", [10, 1000])
def test_written_files_match_shard_plan(spark, tmp_path, monkeypatch, slots_per_task):
    monkeypatch.setattr(sharding, "_SLOTS_WORTH_A_TASK", slots_per_task)
    write_shards(
        assign_shards(make_documents(spark, map(str, range(500))), 3, seed=5),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        ids = [
            doc_id
            for file in files
            for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
        ]
        assert ids == list(
            ShardPlan(500, 3, seed=5).row_numbers(shard, np.arange(167 - shard // 2))
        )


def test_empty_corpus_has_no_shards(spark, tmp_path):
    assert write_shards(
        assign_shards(make_documents(spark, []), 3), str(tmp_path / "shards")
    ).isEmpty()


def test_sample_is_evenly_distributed_across_shards(spark, sample):
    rows = queries.shuffled_shards(spark, sample).collect()
    expected_sizes = {
        doc["doc_id"]: len(doc["text"].encode()) + 16
        for doc in read_sample_rows(sample, "documents")
    }
    assert {row.doc_id: row.size for row in rows} == expected_sizes
    assert fills_shards_evenly(rows, queries.SHARDS)
