"""Three warehouse tables over one year of yellow taxi Parquet files, for comparing query cost across layouts."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from flagfall.functions import aliased_columns
from flagfall.functions.amounts import sum_as_money
from flagfall.functions.times import Interval, day_of
from flagfall.operators.shapes import conform_expressions, union_labelled
from flagfall.runtime.threads import run_concurrently
from flagfall.schemas import YELLOW_FEED
from flagfall.services import YELLOW
from flagfall.sources.deliveries import list_deliveries
from flagfall.sources.parquet_files import group_by_schema
from flagfall.tables.layout import Layout
from flagfall.tables.namespace import Namespace
from flagfall.tables.table import Table

TABLE_KINDS = ("external", "native", "partitioned")


class YearTables:
    """Builds and queries the ``yellow_<year>_<kind>`` tables.

    ``external`` reads the source files in place, ``native`` is a materialized copy, and ``partitioned`` is
    a copy partitioned by dropoff date and clustered by vendor.
    """

    def __init__(self, namespace: Namespace, year: int) -> None:
        self.namespace = namespace
        self.year = year
        dropoff_layout = Layout(YELLOW.dropoff, grain="day", cluster_by=["vendorid"])
        self._copies = {
            "native": Table(namespace, self.name("native")),
            "partitioned": Table(namespace, self.name("partitioned"), dropoff_layout),
        }

    def name(self, kind: str) -> str:
        return f"yellow_{self.year}_{kind}"

    def build(
        self, source_dir: str, copy_kinds: Iterable[str] = ("native", "partitioned")
    ) -> None:
        """Create or replace the external table over the year's files, then materialize the requested copies."""
        self._publish_files(source_dir)
        external_df = self.read("external")
        run_concurrently(
            self.namespace.spark,
            [partial(self._copies[kind].replace, external_df) for kind in copy_kinds],
        )

    def read(self, kind: str, dropoff_interval: Interval | None = None) -> DataFrame:
        """Read a table, optionally filtered by dropoff time. On ``partitioned``, the filter prunes partitions."""
        if dropoff_interval and kind == "partitioned":
            return self._copies[kind].read_interval(dropoff_interval)
        df = self.namespace.read(self.name(kind))
        return (
            df.filter(dropoff_interval.holds(YELLOW.dropoff))
            if dropoff_interval
            else df
        )

    def ask_each(
        self,
        kinds: Iterable[str],
        query: Callable[[DataFrame], DataFrame],
        dropoff_interval: Interval | None = None,
    ) -> DataFrame:
        """Run ``query`` against each table in ``kinds`` and union the results, with a leading ``table_kind`` column."""
        return union_labelled(
            "table_kind",
            {kind: query(self.read(kind, dropoff_interval)) for kind in kinds},
        )

    def _publish_files(self, source_dir: str) -> None:
        """Register one external table per file schema, and a view that casts them to the feed schema and unions them."""
        spark = self.namespace.spark
        view_name = self.name("external")
        files = [
            file
            for file in list_deliveries(spark, source_dir, YELLOW, "parquet")
            if file.month.year == self.year
        ]
        selects = [
            f"SELECT {', '.join(conform_expressions({}, YELLOW_FEED))} WHERE false"
        ]
        for index, (schema, schema_files) in enumerate(
            group_by_schema(spark, files), 1
        ):
            table_name = f"{view_name}_{index}"
            pattern = ",".join(file.name for file in schema_files)
            self.namespace.publish_external(
                table_name, schema, f"{source_dir}/{{{pattern}}}"
            )
            selects.append(
                f"SELECT {', '.join(conform_expressions(schema, YELLOW_FEED))} FROM {self.namespace.qualify(table_name)}"
            )
        self.namespace.publish_view(view_name, " UNION ALL ".join(selects))


def aggregate_by_day_and_vendor(trips: DataFrame) -> DataFrame:
    groups = trips.groupBy(
        *aliased_columns(dropoff_date=day_of(YELLOW.dropoff)), "vendorid"
    )
    return groups.agg(
        *aliased_columns(
            trip_count="count(*)", total_revenue=sum_as_money("total_amount")
        )
    )
