"""Streaming aggregations that maintain running totals.

State holds one entry per hour and zone, or per file, so it grows with the date range rather than the trip count.
Each micro-batch emits updated totals for the affected groups, which replace the stored rows.

Every micro-batch commits every state store, and there is one store per shuffle partition. On a large cluster, set
``state_partitions`` to a small value. The number is fixed when the query first starts.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flagfall.quality.value_audits import count_failures_by_file
from flagfall.reports.demand import hourly_zone_demand
from flagfall.runtime.scratch import temporary_snapshot
from flagfall.services import Service
from flagfall.streaming.runner import start
from flagfall.tables.layout import Layout
from flagfall.tables.merges import delete_insert
from flagfall.tables.namespace import Namespace
from flagfall.tables.table import Table


def maintain_hourly_demand(
    namespace: Namespace,
    trips: DataFrame,
    zones: DataFrame,
    service: Service,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain ``<service>_hourly_demand`` with pickups and revenue per wall-clock hour and zone."""
    totals_df = hourly_zone_demand(trips, zones, service)
    with _override_state_partitions(namespace.spark, state_partitions):
        return _start_totals_stream(
            namespace,
            f"{service.name}_hourly_demand",
            totals_df,
            ["hour_start", "pulocationid"],
            every,
        )


def maintain_file_checks(
    namespace: Namespace,
    trips: DataFrame,
    zones: DataFrame,
    service: Service,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain ``<service>_file_checks`` with running failure counts for each monthly file."""
    totals_df = count_failures_by_file(trips, zones, service)
    with _override_state_partitions(namespace.spark, state_partitions):
        return _start_totals_stream(
            namespace, f"{service.name}_file_checks", totals_df, ["file_month"], every
        )


def _start_totals_stream(
    namespace: Namespace,
    name: str,
    totals_df: DataFrame,
    merge_key: Sequence[str],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that upserts totals. ``merge_key`` must begin with the time column that partitions the table."""
    table = Table(namespace, name, Layout(merge_key[0], "month"))
    table.create_if_absent(dict(totals_df.dtypes))

    def upsert_batch(batch_df: DataFrame) -> None:
        with temporary_snapshot(batch_df, namespace.spark) as updates_df:
            delete_insert(
                table, updates_df, merge_key, nulls_match=True, may_repeat=False
            )

    return start(totals_df, namespace, name, upsert_batch, trigger_interval)


@contextmanager
def _override_state_partitions(
    spark: SparkSession, state_partitions: int | None
) -> Iterator[None]:
    """Temporarily override the shuffle partition count. A query copies the session configuration when it starts."""
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, state_partitions or original_value)
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)
