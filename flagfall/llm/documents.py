"""Read the corpus and filter its wide rows by joining against narrow tables of document keys.

Ids may be null or duplicated, so the join key is the id combined with a hash of the text.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from flagfall.operators.joins import with_keys, without_keys
from flagfall.operators.shapes import unique_column_name
from flagfall.runtime.scratch import materialize


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def semi_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Keep the documents that match ``doc_keys`` on ``doc_id`` and ``text_hash``."""
    return _filter_documents(with_keys, docs, doc_keys, ())


def anti_join_documents(
    docs: DataFrame, doc_keys: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Drop the documents that match ``doc_keys`` on ``doc_id``, ``text_hash`` and any extra join keys in ``also``."""
    return _filter_documents(without_keys, docs, doc_keys, also)


def _filter_documents(
    join_fn: Callable[..., DataFrame],
    docs: DataFrame,
    doc_keys: DataFrame,
    also: Sequence[str],
) -> DataFrame:
    hash_col = unique_column_name(docs, "text_hash")
    keys_df = materialize(
        doc_keys.select("doc_id", col("text_hash").alias(hash_col), *also)
    )
    return join_fn(
        docs.withColumn(hash_col, text_hash()),
        keys_df,
        ["doc_id", hash_col, *also],
        nulls_match=True,
    ).drop(hash_col)
