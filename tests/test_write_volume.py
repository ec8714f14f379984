"""Shuffle volume tests for jobs that write tables: full rows are shuffled at most once. All trip data is synthetic."""

from dataclasses import replace
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import broadcast, expr, lit, spark_partition_id

from flagfall.operators import dedup, joins
from flagfall.operators.hot_keys import MAX_HOT_KEYS
from flagfall.plans import fact_updates, raw_load, star_build
from flagfall.plans.star_models import (
    TRIP_DEDUP_RULE,
    build_fact_trips,
    build_trips_unioned,
)
from flagfall.quality import checks
from flagfall.runtime.jobs import tracked_jobs
from flagfall.runtime.scratch import materialize
from flagfall.runtime.session import SORTABLE_SPLIT, SPLIT_SETTING, sortable_splits
from flagfall.services import ALL_SERVICES, YELLOW
from flagfall.streaming import trip_tables
from flagfall.streaming.runner import read_table_stream
from flagfall.tables.table import Table
from tests.support import (
    FakeSourceTables,
    multiset,
    make_csv_line,
    write_csv_delivery,
    make_df,
    trips,
    values,
)

NUM_TRIPS = 40_000


@pytest.fixture(scope="module")
def yellow(spark):
    """Return distinct, unsorted yellow trips spanning five months."""
    generated_columns = {
        YELLOW.pickup: expr(
            f"TIMESTAMP_NTZ '2019-01-01' + make_dt_interval(0, 0, int(id * 7919 % {NUM_TRIPS}) * 5)"
        ),
        **{
            name: expr(f"pmod(xxhash64(id, '{name}'), 9999) / 100")
            for name in ("fare_amount", "total_amount")
        },
    }
    template_df = broadcast(trips(spark, YELLOW.raw_table, {}))
    return materialize(
        spark.range(0, NUM_TRIPS, 1, 4)
        .crossJoin(template_df)
        .withColumns(generated_columns)
        .drop("id")
    )


@pytest.fixture
def small_broadcasts(settings, monkeypatch):
    """Lower the broadcast limit so that lookup tables and a few hundred keys fit, but the full set of trip keys does not."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_LIMIT", 20_000)


def make_sources(yellow_df):
    default_sources = FakeSourceTables(yellow_df.sparkSession)
    return SimpleNamespace(
        read=lambda name: (
            yellow_df if name == YELLOW.raw_table else default_sources.read(name)
        )
    )


def count_wide_shuffles(jobs):
    """Count shuffles that wrote a large fraction of the trips with rows wider than a hash and a count."""
    shuffle_writes = [
        (stage.shuffleWriteRecords(), stage.shuffleWriteBytes())
        for stage in jobs.stages()
    ]
    return sum(
        num_rows > NUM_TRIPS / 4 and num_bytes > 25 * num_rows
        for num_rows, num_bytes in shuffle_writes
    )


def count_input_records(jobs):
    return sum(stage.inputRecords() for stage in jobs.stages())


def digest(df):
    return df.selectExpr("count(*)", "bit_xor(xxhash64(*))").first()


def build_models(namespace, sources):
    for name in (
        *(service.raw_table for service in ALL_SERVICES),
        *star_build.LOOKUP_TABLES,
    ):
        Table(namespace, name).replace(sources.read(name))
    star_build.publish_models(namespace, raw=namespace)


def test_bulk_load_partitions_out_of_month_trips_by_pickup_without_shuffle(
    namespace, tmp_path, written_plans
):
    pickup_times = (
        "2019-01-10 10:00:00",
        "2009-03-08 02:30:00",
        None,
        "2019-01-11 10:00:00",
    )
    write_csv_delivery(
        tmp_path,
        YELLOW,
        "2019-01",
        *(make_csv_line(YELLOW, pickup_datetime=ts) for ts in pickup_times),
    )
    raw_load.bulk_load(namespace, str(tmp_path), [YELLOW])
    table = raw_load.raw_table(namespace, YELLOW)
    assert [
        table.read_partitions([partition]).count() for partition in table.partitions()
    ] == [1, 2, 1]
    assert [plan.count("Exchange") for plan in written_plans] == [0]


def test_enriched_trips_are_deduplicated_and_written_in_one_shuffle(
    namespace, yellow, written_plans
):
    sources = make_sources(yellow)
    build_models(namespace, sources)
    [plan] = [plan for plan in written_plans if "row_number" in plan]
    assert plan.count("- Exchange") == 1
    assert digest(namespace.read("fct_trips")) == digest(build_fact_trips(sources))


def test_range_dedup_matches_plain_dedup_and_avoids_skew_from_duplicates(
    spark, yellow, monkeypatch
):
    monkeypatch.setattr(dedup, "ROWS_PER_RANGE", 4000)
    versions_df = trips(
        spark,
        YELLOW.raw_table,
        *({"pickup_datetime": None, "total_amount": total} for total in (1, 2)),
    )
    duplicates_df = (
        spark.range(NUM_TRIPS // 4).crossJoin(broadcast(versions_df)).drop("id")
    )
    rule = replace(TRIP_DEDUP_RULE, order=["total_amount"])
    df = materialize(
        build_trips_unioned(make_sources(yellow.union(duplicates_df))).select(
            *rule.key, *rule.order
        )
    )
    with tracked_jobs(spark) as jobs:
        deduped_df = materialize(
            dedup.keep_best_in_ranges(df, rule).withColumn("task", spark_partition_id())
        )
    assert digest(deduped_df.drop("task")) == digest(dedup.keep_best(df, rule))
    assert values(
        deduped_df.filter("pickup_datetime IS NULL"), "total_amount"
    ) == multiset(2)
    assert max(values(deduped_df, "task").values()) <= 4000
    assert (
        max(stage.shuffleWriteRecords() for stage in jobs.stages()) < NUM_TRIPS * 1.01
    )


def test_range_dedup_scans_input_once_to_count_and_once_to_shuffle(spark, yellow):
    df = materialize(build_trips_unioned(make_sources(yellow)))
    with tracked_jobs(spark) as jobs:
        deduped_df = materialize(
            dedup.keep_best_in_ranges(df, TRIP_DEDUP_RULE).withColumn(
                "task", spark_partition_id()
            )
        )
    assert count_input_records(jobs) == 2 * NUM_TRIPS
    assert sum(stage.shuffleWriteRecords() for stage in jobs.stages()) < NUM_TRIPS * 1.1
    assert digest(deduped_df.drop("task")) == digest(df)
    tasks_by_day = [
        task
        for _day, task in sorted(values(deduped_df, "date(pickup_datetime)", "task"))
    ]
    assert tasks_by_day == sorted(tasks_by_day)


@pytest.mark.parametrize(
    "rush",
    ["NULL", "TIMESTAMP_NTZ '2019-01-20 08:00:00'"],
    ids=["no time", "one moment"],
)
def test_range_dedup_splits_skewed_day_with_distinct_keys_across_tasks(
    spark, monkeypatch, rush
):
    monkeypatch.setattr(dedup, "ROWS_PER_RANGE", 4000)
    timestamp_expr = f"if(id % 2 = 0, {rush}, TIMESTAMP_NTZ '2019-01-01' + make_dt_interval(0, 0, int(id) * 5)) AS at"
    df = spark.range(NUM_TRIPS // 2).selectExpr(
        timestamp_expr, "id", "explode(array(1, 2)) AS version"
    )
    deduped_df = dedup.keep_best_in_ranges(
        df, dedup.SurvivorshipRule(["at", "id"], ["version"])
    )
    assert digest(deduped_df) == digest(df.filter("version = 1"))
    assert 2 * max(values(deduped_df, "spark_partition_id()").values()) <= 4000


@pytest.mark.parametrize(
    "key",
    [["at", "_day", "_task"], ["_task", "at", "_day"]],
    ids=["time first", "text first"],
)
def test_range_dedup_matches_plain_dedup_on_edge_cases_and_empty_input(
    spark, monkeypatch, key
):
    monkeypatch.setattr(dedup, "ROWS_PER_RANGE", 20)
    timestamps = (
        None,
        "0001-01-01 00:00:00",
        "1969-12-31 23:59:59",
        "2019-03-10 02:30:00",
        "+12019-01-01 00:00:00",
    )
    edge_cases = product(
        timestamps, (None, 0.0, -0.0), (None, "", "a", "A"), (None, 1, 1)
    )
    df = make_df(
        spark, "at timestamp_ntz, _day double, _task string, version int", *edge_cases
    )
    df = df.withColumn("_task", expr("_task COLLATE UTF8_LCASE"))
    rule = dedup.SurvivorshipRule(key, ["version"])
    columns = ("string(at)", "_day", "lower(_task)", "version")
    for input_df in (df, df.limit(0)):
        deduped_df = dedup.keep_best_in_ranges(input_df, rule)
        assert deduped_df.schema == df.schema
        assert values(deduped_df, *columns) == values(
            dedup.keep_best(input_df, rule), *columns
        )
    merged_df = dedup.keep_best_in_ranges(df.limit(0), rule, rivals=df)
    assert values(merged_df, *columns) == values(dedup.keep_best(df, rule), *columns)


def test_split_size_is_restored_after_last_overlapping_write(spark, settings):
    settings({SPLIT_SETTING: "200m"})
    first_context = sortable_splits(spark)
    first_context.__enter__()
    with pytest.raises(InterruptedError), sortable_splits(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(SPLIT_SETTING) == SORTABLE_SPLIT
        raise InterruptedError
    assert spark.conf.get(SPLIT_SETTING) == "200m"


@pytest.mark.usefixtures("small_broadcasts")
def test_large_micro_batch_is_shuffled_once_without_shuffling_existing_trips(
    spark, namespace, yellow, tmp_path
):
    (tmp_path / "green").mkdir()
    first_batch_df = yellow.filter(f"minute({YELLOW.pickup}) < 30")
    corrections_df = first_batch_df.filter("total_amount < 1").withColumn(
        "total_amount", lit(0.5)
    )
    for batch_df in (
        first_batch_df,
        yellow.filter(f"minute({YELLOW.pickup}) >= 30").union(corrections_df),
    ):
        batch_df.write.parquet(str(tmp_path / "yellow"), mode="append")
        streams = [
            read_table_stream(spark, f"{name}_tripdata", str(tmp_path / name))
            for name in ("green", "yellow")
        ]
        with tracked_jobs(spark) as jobs:
            trip_tables.maintain_fact(
                namespace, *streams, FakeSourceTables(spark)
            ).awaitTermination()
        assert count_wide_shuffles(jobs) == 1
    assert digest(trip_tables.read_live_fact(namespace)) == digest(
        build_fact_trips(make_sources(yellow.union(corrections_df)))
    )


@pytest.mark.usefixtures("small_broadcasts")
def test_narrowed_keys_retains_nulls_and_matches_across_types_and_collations(spark):
    df = spark.range(9999).selectExpr(
        "nullif(id, 0) AS id", "('a' || id) COLLATE UTF8_LCASE AS name"
    )
    keys_df = spark.range(9998, 20_000).selectExpr(
        "int(nullif(id, 15000)) AS id", "'A' || id AS name"
    )
    with joins.narrowed_keys(keys_df.select("id"), df) as filtered_keys_df:
        assert values(filtered_keys_df) == multiset(None, 9998)
    with joins.narrowed_keys(keys_df.select("name"), df) as filtered_keys_df:
        assert "A9998" in values(filtered_keys_df)


@pytest.mark.usefixtures("small_broadcasts")
def test_initial_incremental_and_full_refresh_fact_writes_each_shuffle_once(
    namespace, yellow, written_plans
):
    table = fact_updates.fact_table(namespace)
    sources = make_sources(yellow)
    fact_updates.update_fact_from_sources(
        table, make_sources(yellow.filter(f"month({YELLOW.pickup}) = 2"))
    )
    fact_updates.update_fact_from_sources(table, sources)
    assert digest(table.read()) == digest(
        build_fact_trips(sources).filter("month(pickup_datetime) >= 2")
    )
    fact_updates.update_fact_from_sources(table, sources, full_refresh=True)
    assert digest(table.read()) == digest(build_fact_trips(sources))
    assert [
        plan.count("- Exchange") for plan in written_plans if "row_number" in plan
    ] == [1, 1, 1]


def test_fact_update_without_new_data_reads_watermark_and_raw_trips_once(
    spark, namespace, yellow
):
    table = fact_updates.fact_table(namespace)
    sources = make_sources(yellow)
    fact_updates.update_fact_from_sources(table, sources)
    files = set(table.read().inputFiles())
    last_month_count = table.read_partitions([max(table.partitions())]).count()
    with tracked_jobs(spark) as jobs:
        fact_updates.update_fact_from_sources(table, sources)
    assert count_input_records(jobs) == last_month_count + NUM_TRIPS
    assert set(table.read().inputFiles()) == files


def test_fact_update_respects_watermark_with_empty_input_null_pickups_and_duplicates(
    spark, namespace
):
    table = fact_updates.fact_table(namespace)
    watermark = "2019-02-01 00:00:00"

    def update_and_read_pickups(*pickup_times, full_refresh=False):
        sources = FakeSourceTables(
            spark, yellow_tripdata=[{"pickup_datetime": ts} for ts in pickup_times]
        )
        fact_updates.update_fact_from_sources(table, sources, full_refresh)
        return values(table.read(), "string(pickup_datetime)")

    assert update_and_read_pickups() == multiset()
    assert update_and_read_pickups(None, None) == multiset(None)
    assert update_and_read_pickups(watermark, watermark) == multiset(watermark)
    assert (
        update_and_read_pickups(None, "2019-01-31 23:59:59", watermark)
        == update_and_read_pickups()
        == multiset(watermark)
    )
    # Trip IDs use second precision, so this later trip has the same ID and replaces the existing row.
    assert update_and_read_pickups(f"{watermark}.5") == multiset(f"{watermark}.5")
    assert update_and_read_pickups(full_refresh=True) == multiset()


def test_full_build_shuffles_trips_once(spark, namespace, yellow):
    with tracked_jobs(spark) as jobs:
        build_models(namespace, make_sources(yellow))
    assert count_wide_shuffles(jobs) == 1
    fact_df = namespace.read("fct_trips")
    enriched_df = namespace.read("trips_enriched")
    assert digest(fact_df.select(*enriched_df.columns)) == digest(enriched_df)
    assert len(fact_df.inputFiles()) <= len(enriched_df.inputFiles())


def generate_trip_ids(spark, num_duplicates):
    return spark.range(NUM_TRIPS + num_duplicates).selectExpr(
        f"md5(string(id % {NUM_TRIPS})) AS trip_id"
    )


@pytest.mark.usefixtures("small_broadcasts")
@pytest.mark.parametrize("repeats", [0, 3])
def test_uniqueness_check_shuffles_hashes_instead_of_ids(spark, repeats):
    with tracked_jobs(spark) as jobs:
        violations_df = checks.unique("trip_id").violations(
            generate_trip_ids(spark, repeats), None
        )
        assert values(violations_df, "count") == multiset(*[2] * repeats)
    assert count_wide_shuffles(jobs) == 0


@pytest.mark.usefixtures("no_broadcasts")
def test_uniqueness_check_finds_all_duplicates_and_ignores_hash_collisions(spark):
    num_duplicates = 2 * MAX_HOT_KEYS
    assert (
        checks.unique("trip_id")
        .violations(generate_trip_ids(spark, num_duplicates), None)
        .count()
        == num_duplicates
    )
    collisions_df = make_df(
        spark, "a int, b int", (1, None), (None, 1), (None, None), (None, None)
    )
    assert values(
        checks.unique_combination("a", "b").violations(collisions_df, None)
    ) == multiset((None, None, 2))
