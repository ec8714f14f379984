"""Tests for external tables with inferred schemas."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flagfall import cli
from flagfall.plans.external_tables import (
    PROFILE_SCHEMA,
    discover_tables,
    create_external_table,
)
from flagfall.tables.table import Table
from tests.support import multiset, make_df, values


def write(path, **columns):
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_discovery_merges_schemas_and_computes_exact_sums(namespace, tmp_path):
    write(
        tmp_path / "a_1.parquet",
        fare=[0.0005, 1e20, None],
        seats=[2**62] * 3,
        fee=pa.nulls(3, pa.float64()),
    )
    write(
        tmp_path / "a_2.parquet" / "part-0.parquet", fare=[1.0005], seats=[1], note=[""]
    )
    write(tmp_path / "b_1.parquet", seats=[1.5])
    profile_df = discover_tables(
        namespace, {name: f"{tmp_path}/{name}_*.parquet" for name in "abc"}
    )
    assert dict(profile_df.dtypes) == PROFILE_SCHEMA
    assert values(profile_df) == multiset(
        ("a", "fare", 1, "double", 3, Decimal("100000000000000000001.002")),
        ("a", "seats", 2, "bigint", 4, 3 * 2**62 + 1),
        ("a", "fee", 3, "double", 0, None),
        ("a", "note", 4, "string", 1, None),
        ("b", "seats", 1, "double", 1, Decimal("1.5")),
    )
    assert all(str(tmp_path) in file for file in namespace.read("a").inputFiles())


def test_rejected_pattern_preserves_existing_table(namespace, tmp_path):
    write(tmp_path / "a_1.parquet", seats=[1])
    write(tmp_path / "a_2.parquet", seats=[2.5])
    command = f"expose-files --namespace {namespace.name} --table a --pattern".split()
    assert cli.main([*command, f"{tmp_path}/a_1.parquet"]) == 0
    assert cli.main([*command, f"{tmp_path}/absent.parquet"]) == 2
    with pytest.raises(Exception, match="CANNOT_MERGE"):
        create_external_table(namespace, "a", f"{tmp_path}/a_*")
    assert values(namespace.read("a")) == multiset(1)
    create_external_table(namespace, "a", f"{tmp_path}/a_2*")
    assert values(namespace.read("a")) == multiset(2.5)
    assert (tmp_path / "a_1.parquet").exists()


def test_external_table_does_not_replace_stored_table(spark, namespace, tmp_path):
    write(tmp_path / "a_1.parquet", seats=[1])
    Table(namespace, "a").replace(make_df(spark, "seats int", (7,)))
    with pytest.raises(ValueError, match="stored table"):
        create_external_table(namespace, "a", f"{tmp_path}/a_*")
    assert values(namespace.read("a")) == multiset(7)
