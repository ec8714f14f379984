"""Pipeline that converts raw documents into token ids for training.

Each stage takes a session, the previous stage's output, and the source table directory. Its result is materialized
to shared storage, so losing an executor never recomputes more than one stage. With a work directory, the results
also persist as checkpoints across applications, and an interrupted run resumes after its last completed stage.

    spark-submit corpus_pipeline.py TABLES OUTPUT [--work FOLDER]
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from flagfall.llm.decontamination import drop_contaminated
from flagfall.llm.documents import read_table
from flagfall.llm.jaccard_join import drop_near_duplicates
from flagfall.llm.line_dedup import remove_boilerplate
from flagfall.llm.pieces.tokenizer import Tokenizer
from flagfall.llm.quality_rules import QualityFilter
from flagfall.llm.stage_store import StageStore
from flagfall.operators.shapes import unique_column_name
from flagfall.runtime.scratch import release_shuffles, materialize
from flagfall.runtime.session import start_session


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or their language's calibrated thresholds."""
    return QualityFilter(docs, read_table(spark, data_dir, "labels")).kept()


def strip_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines repeated across a source and recompute ``n_chars`` for the affected documents."""
    removed_count_col = unique_column_name(docs, "removed_lines")
    cleaned_df = remove_boilerplate(docs, host="source", count_as=removed_count_col)
    n_chars = when(col(removed_count_col) > 0, length("text")).otherwise(col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).drop(removed_count_col)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token ids decode back to the original text."""
    return Tokenizer(spark).encode(docs, keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the tables in ``data_dir`` and return the token ids of the remaining documents."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        release_shuffles(spark)
    return docs


def run_with_checkpoints(
    spark: SparkSession, data_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Like ``run``, but checkpoint each stage's result and reuse it while the source files are unchanged."""
    docs, *reference_dfs = (
        read_table(spark, data_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    store = StageStore(spark, checkpoint_dir, [docs, *reference_dfs])
    for name, stage in STAGES:
        docs = store.result(name, partial(stage, spark, docs, data_dir))
        release_shuffles(spark)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and tokenize a corpus."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    parser.add_argument(
        "--work",
        help="shared folder that keeps each stage's result, so that a run can be resumed",
    )
    options = parser.parse_args()
    spark = start_session()
    token_ids = (
        run_with_checkpoints(spark, options.tables, options.work)
        if options.work
        else run(spark, options.tables)
    )
    token_ids.write.parquet(options.output)


if __name__ == "__main__":
    main()
