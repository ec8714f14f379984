"""Deterministically shuffle a corpus into evenly sized shards.

Rows are numbered in ID order, and a Feistel permutation maps each row number to a shuffled position. Positions are
assigned to shards round-robin, so shard sizes differ by at most one row. The mapping between a row number and its shard
and slot can be computed in either direction, which lets a training run resume from any position without an index.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    monotonically_increasing_id,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
)

from flagfall.llm.feistel import FeistelPermutation
from flagfall.llm.workers import ship_package
from flagfall.operators.joins import join_lookup_salted, with_keys
from flagfall.operators.shapes import unique_column_name
from flagfall.runtime.scratch import materialize
from flagfall.runtime.sizes import get_shuffle_partitions

# Spark's monotonically_increasing_id stores the row index in this many low bits and the partition ID in the upper bits.
_TASK_BITS = 33
_SLOTS_WORTH_A_TASK = 10_000


@dataclass(frozen=True)
class ShardPlan:
    """Invertible mapping from each of ``row_count`` row numbers to a shard and a slot within it."""

    row_count: int
    shards: int
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shards < 1:
            raise ValueError("there must be at least one shard")

    def locate(self, row_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and slot for each row number."""
        slots, shard_ids = np.divmod(
            FeistelPermutation(self.row_count, self.seed).forward(row_numbers),
            self.shards,
        )
        return shard_ids, slots

    def row_numbers(self, shard: int, slots: np.ndarray) -> np.ndarray:
        """Return the row numbers assigned to the given slots of a shard."""
        return FeistelPermutation(self.row_count, self.seed).backward(
            np.asarray(slots) * self.shards + shard
        )


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to every row, replacing any existing columns with those names.

    The result depends on the data and the seed, not on input order or partitioning. Rows with a null or duplicate
    ``doc_id`` are numbered last, with a content hash as the tiebreaker, and each gets a unique slot.
    Text is otherwise unused, so it may be null, empty or of any length. Empty input produces empty output.
    """
    number_col, position_col, hash_col = (
        unique_column_name(docs, name) for name in ("row_number", "place", "content")
    )
    id_counts = materialize(docs.groupBy("doc_id").count())
    plan = ShardPlan(
        id_counts.selectExpr("coalesce(sum(count), 0)").first()[0], num_shards, seed
    )
    is_unique_id = expr("count = 1 AND doc_id IS NOT NULL")
    # For unique IDs, sort only the IDs and join the row numbers back to avoid sorting wide rows.
    number_lookup = materialize(
        number_rows(
            id_counts.filter(is_unique_id).drop("count"), ["doc_id"], number_col
        )
    )
    numbered = join_lookup_salted(docs, number_lookup, ["doc_id"], "doc_id", "inner")
    if (num_unique := number_lookup.count()) < plan.row_count:
        unmatched = with_keys(
            docs, id_counts.filter(~is_unique_id), ["doc_id"], nulls_match=True
        )
        unmatched = unmatched.withColumn(hash_col, sha2(to_json(struct("*")), 256))
        numbered = numbered.union(
            number_rows(
                unmatched, ["doc_id", hash_col], number_col, first=num_unique
            ).drop(hash_col)
        )
    ship_package(docs.sparkSession)

    @arrow_udf("struct<shard: int, slot: long>")
    def locate(row_numbers: pa.Array) -> pa.Array:
        shard, slot = plan.locate(row_numbers.to_numpy())
        return pa.StructArray.from_arrays(
            [shard.astype(np.int32), slot], ["shard", "slot"]
        )

    columns = {
        "row_number": col(number_col),
        "shard": col(position_col)["shard"],
        "slot": col(position_col)["slot"],
    }
    return (
        numbered.withColumn(position_col, locate(number_col))
        .withColumns(columns)
        .drop(number_col, position_col)
    )


def write_shards(df: DataFrame, output_dir: str) -> DataFrame:
    """Write Parquet to a new directory, partitioned by shard, and read it back. Files and their rows are in slot order.

    Slots are contiguous, so equal partition ranges are computed directly. Sampling for bounds would read every text twice.
    """
    num_shards, num_slots = df.selectExpr(
        "coalesce(max(shard), 0) + 1", "coalesce(max(slot), 0) + 1"
    ).first()
    num_tasks = min(
        get_shuffle_partitions(df),
        num_shards * math.ceil(num_slots / _SLOTS_WORTH_A_TASK),
    )
    partition_id = expr(
        f"int((shard * {num_slots}L + slot) DIV {math.ceil(num_shards * num_slots / num_tasks)})"
    )
    sorted_df = df.repartitionById(num_tasks, partition_id).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


def number_rows(
    rows: DataFrame, order: Sequence[str], name: str, first: int = 0
) -> DataFrame:
    """Assign consecutive row numbers without a single-partition sort.

    Each range partition is numbered independently, then offset by the row counts of the preceding partitions. Rows
    with equal sort keys are distributed across ranges by their source partition ID.
    """
    source_col = unique_column_name(rows, "origin")
    keys = [*order, source_col]
    sorted_df = (
        rows.withColumn(source_col, spark_partition_id())
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
    )
    indexed_df = materialize(
        sorted_df.withColumn(name, monotonically_increasing_id()).drop(source_col)
    )
    partition_id = shiftright(name, _TASK_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [
            first,
            *(
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0))
            ),
        ]
    )
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return indexed_df.withColumn(name, offset + col(name) % 2**_TASK_BITS)
