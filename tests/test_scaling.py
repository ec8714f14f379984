"""Scalability tests for query plans: shuffle counts, column pruning, broadcast size checks and skew handling."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, spark_partition_id

from flagfall.operators import joins
from flagfall.plans.monthly_load import MonthlyLoad
from flagfall.plans.staging import STG_GREEN
from flagfall.plans.star_models import build_fact_trips, monthly_zone_revenue
from flagfall.quality import identity_audits
from flagfall.reports.queries import best_revenue_zone
from flagfall.runtime.jobs import tracked_jobs
from flagfall.runtime.scratch import get_shared_folder, materialize, temporary_snapshot
from flagfall.schemas import SOURCE_TABLES
from flagfall.services import YELLOW
from flagfall.sources.dataset import Dataset
from flagfall.tables import merges
from flagfall.tables.layout import Layout
from flagfall.tables.table import Table
from tests.support import get_physical_plan, trips

NUM_ROWS = 1_200_000
# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
COMPILED_METHOD_BYTES = 8000


@pytest.fixture(autouse=True)
def small_cluster(settings):
    """Lower Spark's size thresholds so that small datasets are planned like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )


def test_fact_build_partially_deduplicates_before_its_single_shuffle(spark, sample):
    plan = get_physical_plan(build_fact_trips(Dataset(spark, sample)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("BroadcastHashJoin") == 3
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_report_scans_one_service_with_filter_pushdown_and_column_pruning(
    spark, sample
):
    [scan] = re.findall(
        r"FileScan .*_tripdata.*", get_physical_plan(best_revenue_zone(spark, sample))
    )
    assert "GreaterThanOrEqual(lpep_pickup_datetime,2020-01-01" in scan
    assert re.search(r"ReadSchema: struct<(.*)>", scan)[1].count(":") == 5


def test_codegen_methods_stay_below_jit_size_limit(spark, settings, sample, capsys):
    settings({"spark.sql.adaptive.enabled": "false"})
    dataset = Dataset(spark, sample)
    for df in (
        STG_GREEN.rows(dataset),
        build_fact_trips(dataset),
        monthly_zone_revenue(build_fact_trips(dataset)),
    ):
        df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < COMPILED_METHOD_BYTES


def test_large_lookup_is_not_broadcast(spark, skewed):
    small_df, large_df = (spark.range(size).toDF("key") for size in (1000, 10**9))
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.join_lookup(skewed, small_df, "key")
    )
    assert "Broadcast" not in get_physical_plan(
        joins.join_lookup(skewed, large_df, "key")
    )


@pytest.mark.parametrize(
    "payload", ["payload", "xxhash64(key) AS payload"], ids=["different rows", "copies"]
)
def test_join_key_skewed_on_both_sides_is_split_across_partitions(skewed, payload):
    by_partition = joins.with_keys(
        skewed.selectExpr("key", payload), skewed, ["key"]
    ).groupBy(spark_partition_id())
    partition_sizes = [
        row.size
        for row in by_partition.agg(
            count("*").alias("size"), F.max("payload")
        ).collect()
    ]
    assert sum(partition_sizes) == NUM_ROWS
    assert max(partition_sizes) < NUM_ROWS / 5


@pytest.fixture
def many_tasks(settings, no_broadcasts):
    """Use 32 shuffle partitions and prevent AQE from coalescing or splitting them."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
        }
    )
    settings(
        {
            f"spark.sql.adaptive.{feature}.enabled": "false"
            for feature in ("coalescePartitions", "skewJoin")
        }
    )


@pytest.fixture
def trips_with_copies(spark):
    """Return 60,000 distinct trips over two years, plus 30,000 duplicates of another trip in a single partition."""
    ids_df = spark.range(1, 60_001, 1, 4).union(
        spark.range(0, 30_000, 1, 1).selectExpr("0L")
    )
    trip = trips(spark, "yellow_tripdata", {}).first().asDict()
    pickup = expr("TIMESTAMP_NTZ '2019-01-01' + make_dt_interval(0, 0, int(id) * 17)")
    literals = {
        name: lit(value).cast(SOURCE_TABLES["yellow_tripdata"][name])
        for name, value in trip.items()
    }
    return materialize(
        ids_df.withColumns(literals | {YELLOW.pickup: pickup}).drop("id")
    )


def max_shuffle_skew(spark, jobs):
    """Return the highest max-to-median ratio of rows read per task across all large shuffles."""
    store = spark.sparkContext._jsc.sc().statusStore()
    gateway = spark.sparkContext._gateway
    quantiles = gateway.new_array(gateway.jvm.double, 2)
    quantiles[0], quantiles[1] = 0.5, 1.0
    large_stages = [
        stage for stage in jobs.stages() if stage.shuffleReadRecords() >= 20_000
    ]
    summaries = [
        store.taskSummary(stage.stageId(), stage.attemptId(), quantiles).get()
        for stage in large_stages
    ]
    read_quantiles = [
        summary.shuffleReadMetrics().readRecords() for summary in summaries
    ]
    return max(counts.apply(1) / max(counts.apply(0), 1) for counts in read_quantiles)


@pytest.mark.usefixtures("many_tasks")
def test_duplicates_do_not_skew_merge_or_write(spark, namespace, trips_with_copies):
    loader = MonthlyLoad(namespace, "yellow", YELLOW.columns)
    with tracked_jobs(spark) as jobs:
        loader.backfill(trips_with_copies)
        assert loader.table.read().count() == 90_000
        loader.backfill(trips_with_copies)
        for day in (1, 2):
            redelivered_df = loader.table.read().filter(f"day({YELLOW.pickup}) = {day}")
            merges.delete_insert(loader.table, redelivered_df, ["unique_row_id"])
    assert loader.table.read().count() == 90_000
    assert max_shuffle_skew(spark, jobs) <= 3


@pytest.mark.usefixtures("many_tasks")
def test_duplicates_do_not_skew_identity_audits(spark, trips_with_copies):
    with tracked_jobs(spark) as jobs:
        assert (
            identity_audits.repeated_trip_keys(trips_with_copies, YELLOW)
            .collect()[0]
            .row_count
            == 30_000
        )
        assert (
            identity_audits.fingerprint_collisions(trips_with_copies, YELLOW).collect()
            == []
        )
    assert max_shuffle_skew(spark, jobs) <= 3


@pytest.mark.usefixtures("many_tasks")
def test_salting_reduces_lookup_join_skew(spark, skewed):
    lookup_df = spark.range(NUM_ROWS).selectExpr("int(id) AS key", "id AS found")
    skew_ratios = []
    for joined_df in (
        joins.join_lookup(skewed, lookup_df, "key"),
        joins.join_lookup_salted(skewed, lookup_df, ["key"], "payload"),
    ):
        with tracked_jobs(spark) as jobs:
            assert joined_df.selectExpr(
                "count(*)", "count_if(key = found)"
            ).first() == (NUM_ROWS, NUM_ROWS)
        assert joined_df.columns == ["key", "payload", "found"]
        skew_ratios.append(max_shuffle_skew(spark, jobs))
    assert skew_ratios[0] > 7 and skew_ratios[1] <= 3


def test_extraction_comparison_uses_three_shuffles(spark, sample):
    changes_df = identity_audits.count_changes_by_extraction(
        Dataset(spark, sample).read("trip_extracts")
    )
    assert get_physical_plan(changes_df).count("Exchange") == 3


@pytest.mark.parametrize(
    "payload", ["payload", "xxhash64(key) AS payload"], ids=["different rows", "copies"]
)
def test_skewed_month_partition_is_written_by_multiple_tasks(
    namespace, skewed, payload
):
    table = Table(namespace, "events", Layout("day"))
    table.replace(
        skewed.selectExpr(
            payload, "add_months(DATE '2020-01-01', int(key % 24)) AS day"
        )
    )
    assert sum("=2020-01-01/" in path for path in table.read().inputFiles()) > 4


def test_snapshots_are_written_to_shared_folder(spark):
    shared_folder = get_shared_folder(spark)
    assert all(
        shared_folder.path.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )
    with temporary_snapshot(spark.range(3), spark) as snapshot_df:
        name = snapshot_df.inputFiles()[0].split("/")[-2]
        assert name in shared_folder.names()
    assert name not in shared_folder.names()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
