"""Tests for table writes: stored results, preservation of unaffected data, and crash recovery."""

import os
import random
import time
from contextlib import suppress
from datetime import datetime
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr, lit, udf

from flagfall.functions.times import Interval
from flagfall.operators.dedup import SurvivorshipRule
from flagfall.runtime.folders import Folder
from flagfall.runtime.threads import run_concurrently
from flagfall.tables import merges
from flagfall.tables.layout import Layout
from flagfall.tables.lease import Lease, LeaseTimeouts, TableBusy
from flagfall.tables.namespace import Namespace
from flagfall.tables.table import GRAIN_SETTING, Table
from tests.support import multiset, make_df, values

JANUARY = "2022-01-10 00:00:00"
FEBRUARY = "2022-02-10 00:00:00"
MARCH = "2022-03-10 00:00:00"


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


@pytest.fixture
def table(namespace):
    return Table(namespace, "events", Layout("at"))


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(
        spark, "id int, at timestamp_ntz, note string", *records
    )


def make_interval(start, end):
    return Interval(datetime.fromisoformat(start), datetime.fromisoformat(end))


def get_partition_files(table, month):
    return {path for path in table.read().inputFiles() if f"={month}-01/" in path}


def test_replace_overwrites_rows_and_schema_and_can_read_from_target(table, rows):
    table.replace(rows((1, JANUARY, "a"), (2, None, "b")))
    table.replace(table.read().filter("id = 2"))
    assert values(table.read()) == multiset((2, None, "b"))
    table.replace(table.read().drop("note"))
    assert values(table.read()) == multiset((2, None))


def test_table_keeps_original_partition_grain(namespace, settings, rows):
    for grain, row in (("day", (1, JANUARY, "old")), ("month", (1, JANUARY, "new"))):
        settings({GRAIN_SETTING: grain})
        table = Table(namespace, "events", Layout("at"))
        merges.upsert(table, rows(row), ["id", "at"])
    assert table.partitions() == ["2022-01-10"]
    assert values(table.read(), "note") == multiset("new")


def test_partitioned_table_rejects_write_without_layout(namespace, table, rows):
    table.append(rows((1, JANUARY, "a")))
    with pytest.raises(ValueError, match="created with a layout"):
        Table(namespace, "events").append(rows((2, JANUARY, "b")))


def test_failed_replace_preserves_existing_data(table, rows):
    table.replace(rows((1, JANUARY, "a")))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            table.read().withColumn(
                "note", expr("if(id = 1, raise_error('broken'), note)")
            )
        )
    assert values(table.read(), "note") == multiset("a")


def test_reload_preserves_schema(spark, namespace):
    table = Table(namespace, "plain")
    table.reload(make_df(spark, "id bigint, note string", (1, "a")))
    table.reload(make_df(spark, "id int", (2,)))
    assert table.columns() == {"id": "bigint", "note": "string"}
    assert values(table.read()) == multiset((2, None))


def test_schema_evolution_is_opt_in_and_does_not_rewrite_files(spark, table, rows):
    table.append(rows((1, JANUARY, "a")))
    files_before = get_partition_files(table, "2022-01")
    evolved_df = make_df(spark, "fee double, at timestamp_ntz", (1.5, JANUARY))
    with pytest.raises(ValueError, match="no column fee"):
        table.append(evolved_df)
    table.append(evolved_df, new_columns=True)
    assert values(table.read(), "id", "note", "fee") == multiset(
        (1, "a", None), (None, None, 1.5)
    )
    assert files_before < get_partition_files(table, "2022-01")


def test_external_table_files_are_never_modified(namespace, rows, tmp_path):
    rows((1, JANUARY, "a")).write.parquet(str(tmp_path / "theirs"))
    namespace.publish_external("theirs", {"id": "int"}, str(tmp_path / "theirs"))
    with pytest.raises(ValueError, match="not a managed table"):
        Table(namespace, "theirs").reload(rows().select("id"))
    assert values(namespace.read("theirs")) == multiset(1)


def test_namespace_name_rejects_sql_injection(spark):
    with pytest.raises(ValueError, match="not a plain name"):
        Namespace(spark, "trips; DROP DATABASE other")


def test_insert_missing_keeps_duplicates_within_batch_and_never_updates(table, rows):
    merges.insert_missing(table, rows((1, JANUARY, "a"), (1, JANUARY, "a")), ["id"])
    merges.insert_missing(table, rows((1, MARCH, "amended"), (2, MARCH, "b")), ["id"])
    assert values(table.read(), "note") == multiset("a", "a", "b")


def test_upsert_moves_key_to_another_partition(table, rows):
    merges.upsert(table, rows((1, JANUARY, "a"), (2, None, "b")), ["id"])
    merges.upsert(table, rows((1, MARCH, None), (2, MARCH, "dated")), ["id"])
    assert values(table.read(), "id", "note") == multiset((1, None), (2, "dated"))
    assert table.partitions() == ["2022-03-01"]


def test_upsert_rewrites_only_partitions_with_replaced_rows(table, rows):
    merges.upsert(
        table,
        rows((1, JANUARY, "a"), (2, FEBRUARY, "b"), (3, MARCH, "c"), (4, MARCH, "d")),
        ["id", "at"],
    )
    january_files, february_files, march_files = (
        get_partition_files(table, month) for month in ("2022-01", "2022-02", "2022-03")
    )
    merges.upsert(
        table, rows((5, FEBRUARY, "new"), (3, MARCH, "changed")), ["id", "at"]
    )
    assert values(table.read(), "note") == multiset("a", "b", "new", "changed", "d")
    assert get_partition_files(table, "2022-01") == january_files
    assert get_partition_files(table, "2022-02") > february_files
    assert not get_partition_files(table, "2022-03") & march_files


def test_upsert_rejects_duplicate_keys(table, rows):
    merges.upsert(table, rows((1, JANUARY, "a")), ["id"])
    with pytest.raises(merges.BatchRejectedError, match="repeats the key"):
        merges.upsert(table, rows((1, JANUARY, "b"), (1, MARCH, "c")), ["id"])
    assert values(table.read(), "note") == multiset("a")


def test_delete_insert_replaces_all_matching_rows_and_accumulates_null_keys(
    table, rows
):
    merges.delete_insert(
        table,
        rows((1, JANUARY, "charge"), (1, JANUARY, "reversal"), (None, JANUARY, "x")),
        ["id"],
    )
    merges.delete_insert(
        table,
        rows((1, JANUARY, "again"), (1, JANUARY, "again"), (None, JANUARY, "x")),
        ["id"],
    )
    assert values(table.read(), "note") == multiset("again", "again", "x", "x")


@pytest.mark.parametrize("step", [1, -1])
def test_upsert_deduplicated_is_order_independent_and_idempotent(table, rows, step):
    rule = SurvivorshipRule(["id", "at"], order=["note"])
    batches = [
        rows((1, JANUARY, "b"), (None, None, "a")),
        rows((1, JANUARY, "a"), (None, None, None)),
    ][::step]
    for batch_df in batches:
        merges.upsert_deduplicated(table, batch_df, rule)
    files_before = set(table.read().inputFiles())
    merges.upsert_deduplicated(table, batches[0], rule)
    assert values(table.read(), "id", "note") == multiset((1, "a"), (None, "a"))
    assert set(table.read().inputFiles()) == files_before


@pytest.mark.parametrize("grain", ["month", "day"])
def test_replace_interval_is_half_open_and_preserves_other_rows_in_boundary_partitions(
    namespace, rows, grain
):
    table = Table(namespace, "events", Layout("at", grain))
    in_range = ["2022-01-10 12:00:00", FEBRUARY, "2022-03-09 23:59:59"]
    out_of_range = ["2022-01-10 11:59:59", MARCH, None, "9999-12-31 23:59:59"]
    table.replace(
        rows(
            *((0, ts, "gone") for ts in in_range),
            *((0, ts, "kept") for ts in out_of_range),
        )
    )
    merges.replace_interval(
        table,
        rows((1, in_range[0], "new")),
        make_interval("2022-01-10 12:00", "2022-03-10"),
    )
    assert values(table.read(), "note") == multiset("new", *["kept"] * 4)


def test_replace_interval_with_empty_batch_deletes_rows_in_range(table, rows):
    table.replace(rows((1, JANUARY, "a"), (2, "2022-02-01 00:00:00", "b")))
    february_files = get_partition_files(table, "2022-02")
    merges.replace_interval(table, rows(), make_interval("2022-01-01", "2022-02-01"))
    assert set(table.read().inputFiles()) == february_files


@pytest.mark.parametrize("stray", [None, "2022-02-01 00:00:00"])
def test_replace_interval_rejects_out_of_range_rows(table, rows, stray):
    table.replace(rows((1, JANUARY, "a")))
    with pytest.raises(merges.BatchRejectedError, match="outside"):
        merges.replace_interval(
            table, rows((2, stray, "b")), make_interval("2022-01-01", "2022-02-01")
        )
    assert values(table.read(), "note") == multiset("a")


def test_merge_can_be_retried_after_crash_at_any_publish_step(
    namespace, rows, monkeypatch
):
    existing_df = rows((1, JANUARY, "old"), (2, JANUARY, "kept"), (3, FEBRUARY, "kept"))
    batch_df = rows((1, JANUARY, "new"), (4, FEBRUARY, "new"))

    def crash_before_step(crash_step, patch):
        step_counter = count()
        for cls, method_name in ((Table, "_alter"), (Folder, "move")):

            def call_or_crash(*args, original=getattr(cls, method_name), **kwargs):
                if next(step_counter) == crash_step:
                    raise SimulatedCrash
                return original(*args, **kwargs)

            patch.setattr(cls, method_name, call_or_crash)

    for crash_step in count():
        Table(namespace, "events", Layout("at")).replace(existing_df)
        try:
            with monkeypatch.context() as patch:
                crash_before_step(crash_step, patch)
                merges.upsert(
                    Table(namespace, "events", Layout("at")), batch_df, ["id"]
                )
            break
        except SimulatedCrash:
            merges.upsert(Table(namespace, "events", Layout("at")), batch_df, ["id"])
        assert values(namespace.read("events"), "id", "note") == multiset(
            (1, "new"), (2, "kept"), (3, "kept"), (4, "new")
        )
    assert crash_step >= 7


@pytest.mark.parametrize("layout", [None, Layout("at")], ids=["plain", "partitioned"])
def test_table_is_recoverable_after_crash_at_any_schema_change_step(
    spark, namespace, rows, monkeypatch, layout
):
    old_df = rows((1, JANUARY, "old"))
    new_df = rows((2, JANUARY, "new"), (3, MARCH, "new")).withColumn("extra", lit(1))

    def crash_before_step(crash_step, patch):
        step_counter, original_sql = count(), spark.sql

        def run_sql_or_crash(statement, *args):
            if (
                statement.startswith(("CREATE", "DROP", "ALTER"))
                and next(step_counter) == crash_step
            ):
                raise SimulatedCrash
            return original_sql(statement, *args)

        patch.setattr(spark, "sql", run_sql_or_crash)

    for crash_step in count():
        Table(namespace, "events", layout).replace(old_df)
        try:
            with monkeypatch.context() as patch:
                crash_before_step(crash_step, patch)
                Table(namespace, "events", layout).replace(new_df)
            break
        except SimulatedCrash:
            expected = multiset("new", "new") if crash_step else multiset("old")
        with suppress(TableBusy, AnalysisException):
            assert values(namespace.read("events"), "note") == multiset("old")
        reopened_table = Table(namespace, "events", layout)
        reopened_table.create_if_absent(dict(old_df.dtypes))
        with reopened_table.exclusive():
            assert values(reopened_table.read(), "note") == expected
    assert crash_step >= 4


def test_partially_published_table_is_unreadable_until_recovered(
    spark, namespace, rows, tmp_path, monkeypatch
):
    """The path contains words that Spark would redact in a table property."""

    def simulate_crash(*_args):
        raise SimulatedCrash

    other_namespace = Namespace(
        spark, f"{namespace.name}_other", str(tmp_path / "secret token folder")
    )
    Table(other_namespace, "hourly").append(rows((1, JANUARY, "old")))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move", simulate_crash)
        Table(other_namespace, "hourly").reload(rows((2, JANUARY, "reloaded")))
    with pytest.raises(TableBusy, match="run that job again"):
        other_namespace.read("hourly")
    Table(other_namespace, "hourly").append(rows((3, JANUARY, "appended")))
    assert values(other_namespace.read("hourly"), "note") == multiset(
        "reloaded", "appended"
    )


def test_task_retries_during_write_do_not_create_duplicates(spark, namespace):
    @udf("bigint")
    def fail_first_attempt(row_id):
        if row_id % 5000 == 4000 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return row_id

    Table(namespace, "numbers").append(
        spark.range(0, 10_000, 1, 2).select(fail_first_attempt("id").alias("id"))
    )
    assert values(namespace.read("numbers")) == multiset(*range(10_000))


def test_replacing_adjacent_intervals_matches_replacing_combined_interval(
    namespace, rows
):
    existing_df = rows((1, JANUARY, "old"), (2, MARCH, "old"))
    batch_df = rows((3, JANUARY, "new"), (4, FEBRUARY, "new"))
    combined_table, split_table = (
        Table(namespace, name, Layout("at")) for name in ("wide", "narrow")
    )
    for table in (combined_table, split_table):
        table.replace(existing_df)
    merges.replace_interval(combined_table, batch_df, make_interval(JANUARY, MARCH))
    for interval in (
        make_interval(JANUARY, FEBRUARY),
        make_interval(FEBRUARY, MARCH),
        make_interval(JANUARY, FEBRUARY),
    ):
        merges.replace_interval(
            split_table, batch_df.filter(interval.holds("at")), interval
        )
    assert (
        values(split_table.read(), "id")
        == values(combined_table.read(), "id")
        == multiset(2, 3, 4)
    )


def test_random_merges_match_in_memory_reference(table, rows):
    rng, expected = random.Random(0), []
    for step in range(8):
        batch = [
            (
                rng.choice([None, *range(9)]),
                rng.choice([None, JANUARY, MARCH]),
                str(step),
            )
            for _ in range(5)
        ]
        existing_ids, batch_ids = (
            {row[0] for row in records} - {None} for records in (expected, batch)
        )
        if rng.random() < 0.5:
            merges.insert_missing(table, rows(*batch), ["id"])
            expected += [row for row in batch if row[0] not in existing_ids]
        else:
            merges.delete_insert(table, rows(*batch), ["id"])
            expected = [row for row in expected if row[0] not in batch_ids] + batch
        assert values(table.read(), "id", "string(at)", "note") == multiset(*expected)


def test_concurrent_writes_are_serialized(spark, namespace, rows):
    namespace.lease_terms = LeaseTimeouts(lifetime=20)
    batch_df = rows((1, JANUARY, "a"))
    run_concurrently(
        spark,
        [
            lambda: merges.insert_missing(
                Table(namespace, "events", Layout("at")), batch_df, ["id"]
            )
        ]
        * 3,
    )
    assert values(namespace.read("events"), "id") == multiset(1)


def test_held_lease_is_renewed_and_rejects_other_writers(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    timeouts = LeaseTimeouts(lifetime=2, patience=0)
    with Lease(folder, timeouts) as lease:
        time.sleep(2.5)
        lease.confirm()
        with pytest.raises(TableBusy), Lease(folder, timeouts):
            pass
    assert folder.names() == []


def test_stale_lease_file_is_ignored_and_not_deleted(namespace, table, rows):
    lease_file = Path(
        urlparse(namespace.folder.path).path, "_writes/events/leases/writer_killed"
    )
    lease_file.parent.mkdir(parents=True)
    lease_file.touch()
    os.utime(lease_file, (0, time.time() - 2 * LeaseTimeouts().lifetime))
    table.append(rows((1, JANUARY, "a")))
    assert values(table.read(), "id") == multiset(1)
    assert lease_file.exists()


def test_writer_with_expired_lease_does_not_publish(namespace, rows, monkeypatch):
    monkeypatch.setattr(Lease, "_keep_fresh", lambda lease: None)
    namespace.lease_terms = LeaseTimeouts(lifetime=0.01)
    with pytest.raises(TableBusy, match="lapsed"):
        Table(namespace, "events").append(rows((1, JANUARY, "a")))
    assert namespace.read("events").isEmpty()
