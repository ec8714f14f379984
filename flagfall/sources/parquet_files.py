"""Read monthly Parquet files with schema drift."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flagfall.operators.shapes import conform_to_schema, empty_frame, union_all
from flagfall.runtime.threads import run_concurrently
from flagfall.schemas import Columns, to_ddl
from flagfall.sources.deliveries import (
    Delivery,
    delivery_entry_expr,
    delivery_month_expr,
)


def group_by_schema(
    spark: SparkSession, deliveries: Sequence[Delivery]
) -> list[tuple[Columns, list[Delivery]]]:
    """Group deliveries by the schema in their Parquet footers.

    A single scan cannot read a column as integers from one file and doubles from another, so each group needs its own.
    """

    def read_schema(delivery: Delivery) -> tuple:
        return tuple(spark.read.parquet(delivery.path).dtypes)

    schemas = run_concurrently(
        spark, [partial(read_schema, delivery) for delivery in deliveries]
    )
    groups = defaultdict(list)
    for delivery, schema in zip(deliveries, schemas, strict=True):
        groups[schema].append(delivery)
    return [(dict(schema), files) for schema, files in groups.items()]


def read_conformed(
    spark: SparkSession, deliveries: Sequence[Delivery], columns: Columns
) -> DataFrame:
    """Read the deliveries and conform their column types, names and order to the declared schema.

    If the schema includes ``file_month``, it is derived from the delivery name.
    """
    if not deliveries:
        return empty_frame(spark, columns)
    file_month = expr(delivery_month_expr(delivery_entry_expr("_metadata.file_path")))
    scans = (
        spark.read.schema(to_ddl(schema)).parquet(*(file.path for file in files))
        for schema, files in group_by_schema(spark, deliveries)
    )
    return union_all(
        conform_to_schema(df.withColumn("file_month", file_month), columns)
        for df in scans
    )


def count_rows(spark: SparkSession, deliveries: Sequence[Delivery]) -> dict[str, int]:
    """Return row counts by delivery name. No data columns are read, so schema differences do not matter."""
    counts = {delivery.name: 0 for delivery in deliveries}
    if deliveries:
        df = spark.read.schema("_absent int").parquet(
            *(delivery.path for delivery in deliveries)
        )
        file_counts_df = df.groupBy("_metadata.file_path").count()
        counts.update(
            file_counts_df.groupBy(expr(delivery_entry_expr("file_path")))
            .sum("count")
            .collect()
        )
    return counts
