"""Tests for JVM-only execution of corpus queries and for the query CLI."""

import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from flagfall.llm import queries
from flagfall.llm.__main__ import main
from tests.llm.corpus import TextGenerator
from tests.support import get_physical_plan

TABLES = ("documents", "pages", "labels", "benchmark")
DEFINED = [
    "near_duplicate_groups",
    "url_verdicts",
    "benchmark_leaks",
    "texts_without_boilerplate",
]


@pytest.fixture(scope="module")
def corpus_with_nulls(samples, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    generator = TextGenerator(1)
    for name in TABLES:
        source = pq.read_table(samples / "sf0.01" / f"{name}.parquet")
        rows = source.to_pylist()
        for row in generator.sample(rows, len(rows) // 10):
            row[generator.choice(source.column_names[1:])] = None
        pq.write_table(
            pa.Table.from_pylist(rows, source.schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["quality_verdicts", "texts_without_boilerplate", "personal_data"]
)
def test_no_step_runs_python_on_executors(
    spark, corpus_with_nulls, written_plans, name
):
    final_plan = get_physical_plan(getattr(queries, name)(spark, corpus_with_nulls))
    assert written_plans
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join([*written_plans, final_plan]),
    )


def test_cli_writes_all_result_rows(spark, corpus_with_nulls, tmp_path):
    main(
        [
            "archived_pages",
            "--data",
            corpus_with_nulls,
            "--output",
            f"{tmp_path}/records",
        ]
    )
    assert len(pq.read_table(f"{tmp_path}/records")) == len(
        pq.read_table(f"{corpus_with_nulls}/pages.parquet")
    )
