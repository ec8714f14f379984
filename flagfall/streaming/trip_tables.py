"""Streaming queries that maintain trip tables.

The queries are stateless, since a state store would have to retain every trip indefinitely, duplicating the table.
Instead, each micro-batch is compared with the stored partitions that cover its pickup times.

Correcting a trip rewrites its partition, so a query with small batches should create its table with a daily
``grain``. If ``grain`` is omitted, the table uses the default partition grain.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flagfall.functions.times import Interval, day_of
from flagfall.operators.dedup import SurvivorshipRule
from flagfall.operators.shapes import empty_frame
from flagfall.plans import star_models, window_models
from flagfall.plans.monthly_load import MonthlyLoad
from flagfall.plans.staging import STG_GREEN, STG_YELLOW
from flagfall.runtime.scratch import temporary_snapshot
from flagfall.schemas import LANDING
from flagfall.sources.csv_files import number_lines, read_lines_stream
from flagfall.streaming.runner import start
from flagfall.tables.layout import Grain, Layout
from flagfall.tables.merges import delete_insert, upsert_deduplicated
from flagfall.tables.namespace import Namespace, TableProvider
from flagfall.tables.table import Table

# The fact table maps a null payment code to 0, but the two rank differently during deduplication. The streaming
# table therefore also stores the original payment code.
_STREAMED_FACT_COLUMNS = star_models.FACT_COLUMNS | {"reported_payment_type": "bigint"}
_STREAMED_TRIP_DEDUP_RULE = SurvivorshipRule(
    star_models.TRIP_DEDUP_RULE.key,
    [
        f"reported_{name}" if name == "payment_type" else name
        for name in star_models.TRIP_DEDUP_RULE.order
    ],
    star_models.TRIP_DEDUP_RULE.greatest,
)


def load_monthly_files(
    loader: MonthlyLoad, folder: str, every: str | None = None
) -> StreamingQuery:
    """Run a monthly load on each CSV delivery that arrives in a folder.

    As in any monthly load, a malformed file is rejected and does not block later files. It is retried at startup
    and with each micro-batch, so it loads once corrected. Deliveries must arrive atomically, by being renamed
    into the folder.
    """

    def load_batch(batch_df: DataFrame) -> None:
        loader.retry_refused(folder)
        loader.load_lines(number_lines(batch_df))

    loader.retry_refused(folder)
    lines_df = read_lines_stream(
        loader.spark,
        f"{folder}/{loader.service.raw_table}_????-??.{{csv,csv.gz}}",
        loader.line_end,
    )
    return start(
        lines_df, loader.namespace, f"{loader.service.name}_trips", load_batch, every
    )


def maintain_fact(
    namespace: Namespace,
    green: DataFrame,
    yellow: DataFrame,
    lookups: TableProvider,
    every: str | None = None,
    grain: Grain | None = None,
) -> StreamingQuery:
    """Maintain ``fct_trips_live`` to match a full rebuild of the fact table, including late-arriving trips."""
    table = Table(
        namespace, "fct_trips_live", replace(star_models.TRIP_LAYOUT, grain=grain)
    )
    table.create_if_absent(_STREAMED_FACT_COLUMNS)

    def upsert_batch(batch_df: DataFrame) -> None:
        enrich = partial(
            star_models.derive_fact_columns,
            lookups=lookups,
            columns=_STREAMED_FACT_COLUMNS,
        )
        with temporary_snapshot(batch_df, namespace.spark) as updates_df:
            upsert_deduplicated(table, updates_df, _STREAMED_TRIP_DEDUP_RULE, enrich)

    unioned_df = star_models.trips_unioned(
        STG_GREEN.apply(green), STG_YELLOW.apply(yellow)
    )
    trips_df = unioned_df.selectExpr("*", "payment_type AS reported_payment_type")
    return start(trips_df, namespace, "fct_trips_live", upsert_batch, every)


def read_live_fact(namespace: Namespace) -> DataFrame:
    """Read the table written by ``maintain_fact``, selecting only the declared fact columns."""
    return namespace.read("fct_trips_live").selectExpr(*star_models.FACT_COLUMNS)


def maintain_clean_trips(
    namespace: Namespace,
    landing_df: DataFrame,
    payments: DataFrame,
    window: Interval,
    every: str | None = None,
    grain: Grain | None = None,
) -> StreamingQuery:
    """Maintain ``clean_trips`` with the latest extraction of each trip, regardless of arrival order."""
    sink = _CleanTripsSink(namespace, payments, grain)

    def upsert_batch(batch_df: DataFrame) -> None:
        with temporary_snapshot(batch_df, namespace.spark) as updates_df:
            sink.merge(updates_df)

    return start(
        sink.candidates(landing_df, window),
        namespace,
        "clean_trips",
        upsert_batch,
        every,
    )


def maintain_daily_report(
    namespace: Namespace,
    landing_df: DataFrame,
    payments: DataFrame,
    window: Interval,
    every: str | None = None,
    grain: Grain | None = None,
) -> StreamingQuery:
    """Maintain ``clean_trips`` and the downstream ``daily_trips_report``.

    Days affected by a micro-batch are recomputed from the clean table, so a corrected trip is removed from its
    previous group and a replayed batch is not double-counted.
    """
    sink = _CleanTripsSink(namespace, payments, grain)
    report_table = Table(
        namespace, "daily_trips_report", Layout("pickup_date", "month")
    )
    empty_trips_df = empty_frame(namespace.spark, sink.table.columns())
    report_table.create_if_absent(
        dict(window_models.daily_trips_report(empty_trips_df).dtypes)
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        with temporary_snapshot(
            batch_df, namespace.spark
        ) as updates_df, sink.table.exclusive():
            sink.merge(updates_df)
            if days := [
                day
                for (day,) in updates_df.selectExpr(day_of("pickup_datetime"))
                .distinct()
                .collect()
            ]:
                totals_df = window_models.daily_trips_report(sink.table.read_days(days))
                delete_insert(
                    report_table, totals_df, ["pickup_date"], may_repeat=False
                )

    return start(
        sink.candidates(landing_df, window),
        namespace,
        "daily_trips_report",
        upsert_batch,
        every,
    )


class _CleanTripsSink:
    """Sink for ``clean_trips``, shared by the two queries that read the landing table."""

    def __init__(
        self, namespace: Namespace, payments: DataFrame, grain: Grain | None
    ) -> None:
        self._name_payments = partial(window_models.name_payments, payments=payments)
        self.table = Table(namespace, "clean_trips", Layout("pickup_datetime", grain))
        self.table.create_if_absent(
            dict(self._name_payments(empty_frame(namespace.spark, LANDING)).dtypes)
        )

    def candidates(self, landing_df: DataFrame, window: Interval) -> DataFrame:
        rule = window_models.LATEST_EXTRACTION_RULE
        return window_models.filter_valid_trips(landing_df, window).selectExpr(
            *rule.key, *rule.order
        )

    def merge(self, updates_df: DataFrame) -> None:
        upsert_deduplicated(
            self.table,
            updates_df,
            window_models.LATEST_EXTRACTION_RULE,
            self._name_payments,
        )
