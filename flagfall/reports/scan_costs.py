"""Compare how much data the same queries scan in each warehouse layout, using their execution metrics."""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import product

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from flagfall.functions.times import Interval
from flagfall.operators.shapes import literal_frame
from flagfall.plans.warehouse import TABLE_KINDS, YearTables
from flagfall.reports import trips
from flagfall.runtime.jobs import tracked_jobs
from flagfall.runtime.threads import run_concurrently
from flagfall.tables.namespace import Namespace


@dataclass(frozen=True)
class ScanCost:
    """Scan metrics for one query. ``bytes_read`` is what the tasks read from storage. ``file_bytes`` is the total file
    size after partition pruning, and ``rows_scanned`` is the row count after row group skipping. ``column_bytes`` is
    ``rows_scanned`` times the width of the columns read, which is how columnar warehouses bill queries.
    """

    bytes_read: int
    files_read: int
    file_bytes: int
    rows_scanned: int
    columns_read: int
    column_bytes: int


def measure_scan_cost(query: DataFrame) -> ScanCost:
    """Run a single-table query and return its scan metrics. The result is collected, so it must be small."""
    with tracked_jobs(query.sparkSession) as jobs:
        query.collect()
    scan = next(_iter_file_scans(query._jdf.queryExecution().executedPlan()), None)
    if scan is None:
        return ScanCost(0, 0, 0, 0, 0, 0)
    num_files, file_bytes, num_rows = (
        scan.metrics().apply(name).value()
        for name in ("numFiles", "filesSize", "numOutputRows")
    )
    read_schema = scan.requiredSchema()
    return ScanCost(
        jobs.input_bytes(),
        num_files,
        file_bytes,
        num_rows,
        read_schema.size(),
        num_rows * read_schema.defaultSize(),
    )


def compare_layouts(tables: YearTables, dropoff_interval: Interval) -> DataFrame:
    """Return one row of scan metrics per benchmark query and table kind."""
    queries = {
        "total_trip_count": (trips.trip_count, None),
        "distinct_pickup_locations": (trips.distinct_pickup_locations, None),
        "zero_fare_count": (trips.zero_fare_count, None),
        "vendors_between": (trips.vendors, dropoff_interval),
    }
    # Task metrics miss bytes read by Parquet's background threads, so disable vectored I/O in a separate session.
    metrics_session = tables.namespace.spark.newSession()
    metrics_session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    benchmark_tables = YearTables(
        Namespace(metrics_session, tables.namespace.name), tables.year
    )

    def measure_query(query_name: str, table_kind: str) -> tuple:
        build_query, interval = queries[query_name]
        return (
            query_name,
            table_kind,
            *astuple(
                measure_scan_cost(
                    build_query(benchmark_tables.read(table_kind, interval))
                )
            ),
        )

    spark = tables.namespace.spark
    costs = run_concurrently(
        spark,
        [
            partial(measure_query, name, kind)
            for name, kind in product(queries, TABLE_KINDS)
        ],
    )
    label_schema = {"query_name": "string", "table_kind": "string"}
    return literal_frame(
        spark, costs, label_schema | dict.fromkeys(ScanCost.__annotations__, "bigint")
    )


def _iter_file_scans(node: JavaObject) -> Iterator[JavaObject]:
    node_type = node.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        yield node
    elif node_type == "AdaptiveSparkPlanExec":
        yield from _iter_file_scans(node.executedPlan())
        # AQE drops stages that ran but returned no rows from the final plan, so also search the stage cache.
        stages = node.context().stageCache().valuesIterator()
        while stages.hasNext():
            yield from _iter_file_scans(stages.next())
    elif node_type.endswith("QueryStageExec"):
        yield from _iter_file_scans(node.plan())
    else:
        for index in range(node.children().size()):
            yield from _iter_file_scans(node.children().apply(index))
