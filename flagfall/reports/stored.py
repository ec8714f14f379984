"""Run named reports against the tables that the jobs have written. Reports are read-only and rebuild nothing."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.catalogue import REPORTS
from flagfall.functions import aliased_columns
from flagfall.functions.amounts import MONEY_SUM
from flagfall.operators.shapes import conform_to_schema, union_labelled
from flagfall.tables.namespace import SearchPath

_HEADLINE_COLUMNS = {
    "pickup_zone": "string",
    "total_revenue": MONEY_SUM,
    "trip_count": "bigint",
}

# Each of these reports returns at most one row. Aggregating turns an empty result into a single row of nulls.
_HEADLINE_AGGREGATES = {
    "best_revenue_zone": {
        "pickup_zone": "max(pickup_zone)",
        "total_revenue": "max(total_revenue)",
    },
    "monthly_trip_total": {"trip_count": "max(total_trips)"},
    "fhv_trip_count": {"trip_count": "max(trip_count)"},
}


def run_report(spark: SparkSession, name: str, *namespaces: str) -> DataFrame:
    """Run the named report against existing namespaces, searching them in order for each table."""
    if name not in REPORTS:
        raise ValueError(f"{name} is no report, and needs the source tables")
    return REPORTS[name](spark, SearchPath(spark, namespaces))


def headline_figures(spark: SparkSession, star_namespace: str) -> DataFrame:
    """Return one row for each of the star schema's three headline reports, with nulls in columns that do not apply."""
    results = {
        name: run_report(spark, name, star_namespace).agg(*aliased_columns(**agg_exprs))
        for name, agg_exprs in _HEADLINE_AGGREGATES.items()
    }
    return union_labelled(
        "report",
        {
            name: conform_to_schema(df, _HEADLINE_COLUMNS)
            for name, df in results.items()
        },
    )
