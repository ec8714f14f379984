"""Read CSV files with Spark's CSV reader, or line by line with strict validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.csv_fields import line_error_code, split_fields
from flagfall.operators.shapes import empty_frame
from flagfall.schemas import LOOKUPS, Columns, to_ddl
from flagfall.services import Service
from flagfall.sources.deliveries import delivery_name_expr, name_of

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "mode": "FAILFAST",
    # By default, a quoted empty field would be read as null, like an unquoted one.
    # U+FFFF is a Unicode noncharacter, so this sentinel does not collide with real text.
    "nullValue": "\uffff",
}


def read_csv(
    spark: SparkSession, paths: Sequence[str], columns: Columns, multi_line: bool = True
) -> DataFrame:
    """Read plain or gzipped files with headers, mapping columns by position. A malformed record fails the job."""
    if not paths:
        return empty_frame(spark, columns)
    return (
        spark.read.options(**CSV_OPTIONS)
        .schema(to_ddl(columns))
        .csv(list(paths), multiLine=multi_line)
    )


def read_deliveries(
    spark: SparkSession, paths: Sequence[str], columns: Columns
) -> DataFrame:
    """Read large CSV deliveries, splitting uncompressed ones across tasks unless they have multiline fields."""
    uncompressed_paths = [path for path in paths if not path.endswith(".gz")]
    multiline_names = (
        _find_multiline_deliveries(spark, uncompressed_paths)
        if uncompressed_paths
        else set()
    )
    splittable_paths = [
        path for path in uncompressed_paths if name_of(path) not in multiline_names
    ]
    unsplittable_df = read_csv(
        spark, [path for path in paths if path not in splittable_paths], columns
    )
    return unsplittable_df.union(
        read_csv(spark, splittable_paths, columns, multi_line=False)
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with a header and infer its schema, which requires an extra pass over the data."""
    return spark.read.options(**CSV_OPTIONS).csv(path, inferSchema=True)


def read_lookup(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the lookup file ``<name>.csv`` with its declared schema."""
    return read_csv(spark, [f"{folder}/{name}.csv"], LOOKUPS[name])


def get_csv_columns(service: Service) -> Columns:
    """Return the taxi CSV schema used by the monthly load, which preserves IDs as raw strings."""
    id_columns = dict.fromkeys(
        ("vendorid", "ratecodeid", "pulocationid", "dolocationid"), "string"
    )
    return {**service.columns, **id_columns, "payment_type": "int"}


def read_lines(
    spark: SparkSession, paths: Sequence[str], line_sep: str = "\n"
) -> DataFrame:
    """Read every line, including headers and empty lines, as ``line_text`` with its source file's ``path``.

    A file's header is the line with the lowest ``position`` in ``block`` 0.
    """
    return number_lines(
        _with_file_metadata(spark.read.text(list(paths), lineSep=line_sep))
    )


def read_lines_stream(
    spark: SparkSession, path_glob: str, line_sep: str = "\n"
) -> DataFrame:
    """Stream lines from files matching a glob. The caller must apply ``number_lines`` to each micro-batch."""
    return _with_file_metadata(spark.readStream.text(path_glob, lineSep=line_sep))


def number_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.selectExpr("*", "monotonically_increasing_id() AS position")


def validate_lines(lines_df: DataFrame, columns: Columns) -> DataFrame:
    """Add each line's ``fields`` and a ``fault`` error code, which is null if the line matches the schema."""
    # Exploding a one-element array stops the optimizer from re-evaluating the split at every reference.
    split_df = lines_df.selectExpr(
        "*", f"explode(array({split_fields('line_text')})) AS fields"
    )
    return split_df.selectExpr(
        "*", f"{line_error_code('line_text', 'fields', columns)} AS fault"
    )


def parse_lines(lines_df: DataFrame, columns: Columns) -> DataFrame:
    """Replace ``line_text`` with ``fault`` and typed columns, which are reliable only where ``fault`` is null."""
    cast_exprs = (
        f"try_cast(get(fields, {position}) AS {data_type}) AS {name}"
        for position, (name, data_type) in enumerate(columns.items())
    )
    return (
        validate_lines(lines_df, columns)
        .selectExpr("*", *cast_exprs)
        .drop("line_text", "fields")
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "value AS line_text",
    )


def _find_multiline_deliveries(spark: SparkSession, paths: Sequence[str]) -> set[str]:
    """Return the names of deliveries with a line that ends inside a quoted field."""
    unclosed_df = spark.read.text(list(paths)).filter(
        """contains(value, '"') AND regexp_count(value, '"') % 2 = 1"""
    )
    return {
        name
        for (name,) in unclosed_df.selectExpr(delivery_name_expr("_metadata.file_path"))
        .distinct()
        .collect()
    }
