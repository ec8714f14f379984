"""End-to-end pipeline tests on a corpus seeded with one case per stage."""

import pytest

import corpus_pipeline
from flagfall.llm.pieces.tokenizer import Tokenizer
from tests.llm.corpus import TextGenerator, table, with_clashing_columns
from tests.support import values

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Subscribe to our letter"


def write_tables(spark, data_dir, texts, labels=(), benchmark_items=()):
    rows = [
        (doc_id, text, "en" if text else None, "site", text and len(text) or 0)
        for doc_id, text in texts
    ]
    with_clashing_columns(table(spark, DOCS_SCHEMA, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id long, text string", enumerate(benchmark_items)).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_applies_each_stage_and_retains_clean_documents(spark, tmp_path):
    generator = TextGenerator(1)
    clean = {doc_id: generator.prose(120) for doc_id in range(400)}
    benchmark_item = generator.prose(25)
    low_quality = {
        doc_id: generator.prose(120).replace(" ", "$$$ ") for doc_id in range(400, 430)
    }
    with_footer = {doc_id: f"{clean[doc_id]}\n{FOOTER}" for doc_id in range(0, 400, 3)}
    stage_cases = {
        500: None,
        501: "too short",
        502: generator.edited(clean[1], 2),
        503: f"{generator.prose(100)} {benchmark_item}",
    }
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(420)]
    write_tables(
        spark,
        tmp_path,
        [*(clean | with_footer | low_quality | stage_cases).items(), (2, clean[2])],
        labels,
        [benchmark_item],
    )

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        input_docs = docs
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == input_docs.dtypes
        removed_ids[name] = sorted(
            values(input_docs, "doc_id") - values(docs, "doc_id")
        )
    assert list(removed_ids.values()) == [[*low_quality, 500, 501], [], [2, 502], [503]]
    assert docs.filter("n_chars != length(text)").isEmpty()
    encoded = corpus_pipeline.tokenize(spark, docs, str(tmp_path))
    assert sorted(Tokenizer(spark).decode(encoded).collect()) == list(clean.items())


def test_empty_corpus_runs_through_all_stages(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_resumes_from_checkpoint_unless_input_changed(spark, tmp_path, monkeypatch):
    started_stages = []
    conditions = iter(["assert_true(doc_id < 2, 'stopped') IS NULL", "true", "true"])

    def first_stage(spark, docs, data_dir):
        started_stages.append("first")
        return docs

    def second_stage(spark, docs, data_dir):
        started_stages.append("second")
        return docs.filter(next(conditions))

    def run_pipeline():
        result = corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path), f"{tmp_path}/work"
        )
        return sorted(row.doc_id for row in result.collect())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    write_tables(spark, tmp_path, [(1, "one"), (2, "two")])
    with pytest.raises(Exception, match="stopped"):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == [1, 2]
    assert started_stages == ["first", "second", "second"]
    table(spark, "doc_id long, quality int", [(1, 1)]).write.parquet(
        f"{tmp_path}/labels.parquet", mode="append"
    )
    assert run_pipeline() == [1, 2]
    assert started_stages[3:] == ["first", "second"]
