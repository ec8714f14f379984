"""Load, model, validate and analyse trip records. Each subcommand runs one schedulable job."""

import argparse
import logging
import sys
from argparse import Namespace as Options
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Row, SparkSession

from flagfall.catalogue import QUERIES
from flagfall.functions.times import Interval
from flagfall.plans import (
    database_load,
    external_tables,
    raw_load,
    star_build,
    window_job,
)
from flagfall.plans.monthly_load import MonthlyLoad
from flagfall.plans.warehouse import YearTables
from flagfall.quality import file_audits, value_audits
from flagfall.quality.checks import run_and_log_checks
from flagfall.quality.freshness import check_raw_freshness
from flagfall.quality.suites import STAR_SCHEMA_CHECKS, WINDOW_CHECKS
from flagfall.reports.scan_costs import compare_layouts
from flagfall.reports.stored import run_report
from flagfall.runtime.session import start_session
from flagfall.services import ALL_SERVICES, GREEN, TAXI_SERVICES, get_taxi_service
from flagfall.sources.database import Database
from flagfall.sources.dataset import Dataset
from flagfall.sources.deliveries import list_deliveries
from flagfall.streaming import running_totals, trip_tables
from flagfall.streaming.runner import read_table_stream
from flagfall.tables.lease import TableBusy
from flagfall.tables.namespace import Namespace

SUITES = {"star": STAR_SCHEMA_CHECKS, "window": WINDOW_CHECKS}
TAXI_NAMES = [service.name for service in TAXI_SERVICES]
MAX_DISPLAY_ROWS = 100

# A command returns True if it found a problem that should fail the run.
Command = Callable[[SparkSession, Options], bool | None]


def query(spark: SparkSession, options: Options) -> None:
    """Run a named query on a source table directory, or a report on catalog tables, and show or save the result."""
    if bool(options.data) == bool(options.stored):
        raise ValueError("give either --data or --stored")
    if options.stored:
        _show_or_save(run_report(spark, options.name, *options.stored), options.output)
    else:
        _show_or_save(QUERIES[options.name](spark, options.data), options.output)


def audit_files(spark: SparkSession, options: Options) -> None:
    """Show the row count and uncompressed size of each source CSV file."""
    files = [
        file
        for service in ALL_SERVICES
        for file in list_deliveries(spark, options.files, service, "csv")
    ]
    _show_or_save(
        file_audits.audit_files(spark, [file.path for file in files]).orderBy(
            "file_name"
        ),
        options.output,
    )


def audit_codes(spark: SparkSession, options: Options) -> None:
    """Show how staging casts each code in the raw green table, listing values lost in the cast first."""
    audit_df = value_audits.audit_code_casts(
        Namespace(spark, options.namespace).read(GREEN.raw_table)
    )
    _show_or_save(
        audit_df.orderBy(["lost", "row_count"], ascending=False), options.output
    )


def load_months(spark: SparkSession, options: Options) -> bool:
    """Merge the CSV files for one or more months into a service's table. Fails if a file is rejected."""
    loader = MonthlyLoad(
        Namespace(spark, options.namespace), options.service, line_end=options.line_end
    )
    if options.through:
        reports = loader.load_months(options.files, options.month, options.through)
    else:
        reports = [loader.load_month(options.files, options.month)]
    for report in reports:
        status = (
            f"refused, {report.malformed_lines} malformed"
            if report.refused
            else "loaded"
        )
        print(f"{report.filename}: {report.data_lines} lines, {status}")
    return any(report.refused for report in reports)


def bulk_load(spark: SparkSession, options: Options) -> None:
    """Fully reload the three raw tables from all source CSV files."""
    raw_namespace = Namespace(spark, options.namespace)
    raw_load.bulk_load(raw_namespace, options.files, allow_empty=options.allow_empty)
    _show_or_save(
        raw_load.summarize_raw_tables(raw_namespace).orderBy("service", "pickup_month"),
        options.output,
    )


def load_database(spark: SparkSession, options: Options) -> None:
    """Overwrite the trip and zone tables in a relational database."""
    database = Database(options.url)
    database_load.load_to_database(spark, database, options.trips, options.zones)
    pickups = database_load.pickups_by_zone(
        spark, database, get_taxi_service(options.service)
    )
    _show_or_save(pickups.orderBy("pulocationid"), options.output)


def expose_files(spark: SparkSession, options: Options) -> None:
    """Create and profile an external table over the Parquet files matching a glob, using the files' schema."""
    namespace = Namespace(spark, options.namespace)
    external_tables.create_external_table(namespace, options.table, options.pattern)
    _show_or_save(
        external_tables.profile_table(namespace, options.table), options.output
    )


def build_warehouse(spark: SparkSession, options: Options) -> None:
    """Publish a year of yellow Parquet files as an external, a native and a partitioned table."""
    YearTables(Namespace(spark, options.namespace), options.year).build(options.files)


def compare_scans(spark: SparkSession, options: Options) -> None:
    """Compare how much data the same queries scan in each of a year's warehouse tables."""
    _show_or_save(
        compare_layouts(
            YearTables(Namespace(spark, options.namespace), options.year),
            _window(options),
        )
    )


def build_star(spark: SparkSession, options: Options) -> None:
    """Build the star schema from the raw tables and lookup files. Check failures are reported but not fatal."""
    star_schema, check_results = star_build.build_star_schema(
        Namespace(spark, options.raw),
        options.files,
        options.namespace,
        options.target,
        None,
        options.full_refresh,
    )
    _show_or_save(star_build.describe_models(star_schema))
    _print_failures(check_results)


def run_window(spark: SparkSession, options: Options) -> None:
    """Ingest, clean and report on one time window. Check failures are reported but not fatal."""
    job = window_job.WindowJob(Namespace(spark, options.namespace), options.files)
    _print_failures(
        job.run(
            _window(options), options.services, options.full_refresh, options.from_stage
        )
    )


def run_months(spark: SparkSession, options: Options) -> None:
    """Run one window per month. Rerun the same command to resume after an interruption."""
    job = window_job.WindowJob(Namespace(spark, options.namespace), options.files)
    _print_failures(
        job.run_months(
            options.month, options.through or options.month, options.services
        )
    )


def record_history(spark: SparkSession, options: Options) -> None:
    """Store the version history of a window's clean trips across all ingested extracts."""
    window_job.WindowJob(Namespace(spark, options.namespace)).record_history(
        _window(options)
    )


def check(spark: SparkSession, options: Options) -> bool:
    """Run a job's data quality checks on its existing tables. Fails if any check fails."""
    return _print_failures(
        run_and_log_checks(Namespace(spark, options.namespace), SUITES[options.suite])
    )


def freshness(spark: SparkSession, options: Options) -> bool:
    """Show each raw table's freshness status and latest pickup. Fails if any table is too stale."""
    results = check_raw_freshness(
        Namespace(spark, options.namespace), options.now or datetime.now()
    ).collect()
    for result in results:
        print(
            f"{result.source_table}: {result.status}, newest pickup {result.latest_pickup}"
        )
    return any(result.status == "error" for result in results)


def watch_files(spark: SparkSession, options: Options) -> bool:
    """Load new and corrected monthly CSV files. Fails if any file is still rejected."""
    loader = MonthlyLoad(
        Namespace(spark, options.namespace), options.service, line_end=options.line_end
    )
    trip_tables.load_monthly_files(
        loader, options.files, options.every
    ).awaitTermination()
    rejected_files = loader.refused_files()
    for name in rejected_files:
        print(f"{name}: refused")
    return bool(rejected_files)


def maintain(spark: SparkSession, options: Options) -> None:
    """Incrementally update a table as Parquet files arrive in the source table directories."""
    dataset = Dataset(spark, options.data)
    namespace = Namespace(spark, options.namespace)
    service = get_taxi_service(options.service)

    def read_stream(name: str) -> DataFrame:
        return read_table_stream(
            spark, name, dataset.path(name), options.files_per_batch
        )

    job_kwargs = {"grain": options.grain}
    if options.table == "fact":
        job = trip_tables.maintain_fact
        inputs = (
            read_stream("green_tripdata"),
            read_stream("yellow_tripdata"),
            dataset,
        )
    elif options.table in ("clean-trips", "daily-report"):
        job = (
            trip_tables.maintain_clean_trips
            if options.table == "clean-trips"
            else trip_tables.maintain_daily_report
        )
        inputs = (
            read_stream("trip_extracts"),
            dataset.read("payment_lookup"),
            Interval(options.since, date.max),
        )
    else:
        is_hourly = options.table == "hourly-demand"
        job_kwargs = {"state_partitions": options.state_partitions}
        job = (
            running_totals.maintain_hourly_demand
            if is_hourly
            else running_totals.maintain_file_checks
        )
        inputs = (
            read_stream(service.raw_table),
            dataset.read("taxi_zone_lookup"),
            service,
        )
    job(namespace, *inputs, options.every, **job_kwargs).awaitTermination()


def month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


ARGUMENTS = {
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of the queries below"},
    "suite": {"choices": SUITES},
    "table": {
        "choices": [
            "fact",
            "clean-trips",
            "daily-report",
            "hourly-demand",
            "file-checks",
        ]
    },
    "--data": {
        "required": True,
        "help": "folder with the source tables as <table>.parquet",
    },
    "--stored": {
        "nargs": "+",
        "metavar": "NAMESPACE",
        "help": "catalog databases that a report reads instead",
    },
    "--files": {
        "required": True,
        "help": "folder with the delivered monthly and lookup files",
    },
    "--namespace": {
        "required": True,
        "help": "catalog database that holds the job's tables",
    },
    "--raw": {"required": True, "help": "catalog database that holds the raw tables"},
    "--table": {"required": True, "help": "name of the table"},
    "--pattern": {
        "required": True,
        "help": "path with wildcards, such as 'files/green_tripdata_2022-*.parquet'",
    },
    "--output": {"help": "new folder for the whole result as Parquet"},
    "--service": {"choices": TAXI_NAMES, "default": "yellow"},
    "--services": {
        "choices": TAXI_NAMES,
        "nargs": "+",
        "default": window_job.DEFAULT_SERVICES,
    },
    "--month": {"type": month, "required": True, "metavar": "YYYY-MM"},
    "--through": {"type": month, "metavar": "YYYY-MM", "help": "last month of a range"},
    "--year": {"type": int, "required": True},
    "--start": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "date or time, included",
    },
    "--end": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "date or time, excluded",
    },
    "--since": {
        "type": date.fromisoformat,
        "default": window_job.FULL_HISTORY.start,
        "help": "first pickup day kept",
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "time of the check; by default this machine's clock",
    },
    "--target": {"choices": star_build.TARGETS, "default": "prod"},
    "--full-refresh": {"action": "store_true", "help": "rebuild instead of updating"},
    "--from-stage": {
        "choices": window_job.STAGES,
        "default": window_job.STAGES[0],
        "help": "first stage to run",
    },
    "--allow-empty": {
        "action": "store_true",
        "help": "empty the table of a service that has no files",
    },
    "--files-per-batch": {
        "type": int,
        "help": "most new files in one batch; by default all",
    },
    "--grain": {
        "choices": ["day", "month"],
        "default": "day",
        "help": "partitions of a new table of trips",
    },
    "--state-partitions": {
        "type": int,
        "help": "state stores of a new stream; by default the shuffle partitions",
    },
    "--crlf": {
        "dest": "line_end",
        "action": "store_const",
        "const": "\r\n",
        "default": "\n",
        "help": "CR LF lines",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep watching, such as '5 minutes'; by default stop when caught up",
    },
    "--url": {"required": True, "help": "JDBC URL"},
    "--trips": {"required": True, "help": "Parquet file or folder"},
    "--zones": {"required": True, "help": "headed CSV file"},
}

# Brackets make a normally required argument optional for that command.
COMMANDS: dict[Command, str] = {
    query: "name [--data] --stored --output",
    audit_files: "--files --output",
    audit_codes: "--namespace --output",
    load_months: "--namespace --files --service --month --through --crlf",
    bulk_load: "--namespace --files --allow-empty --output",
    load_database: "--url --trips --zones --service --output",
    expose_files: "--namespace --table --pattern --output",
    build_warehouse: "--namespace --files --year",
    compare_scans: "--namespace --year --start --end",
    build_star: "--namespace --raw --files --target --full-refresh",
    run_window: "--namespace [--files] --start --end --services --full-refresh --from-stage",
    run_months: "--namespace --files --month --through --services",
    record_history: "--namespace --start --end",
    check: "suite --namespace",
    freshness: "--namespace --now",
    watch_files: "--namespace --files --service --crlf --every",
    maintain: "table --namespace --data --service --since --every --files-per-batch --grain --state-partitions",
}


def parse_arguments(argv: Sequence[str] | None = None) -> Options:
    parser = argparse.ArgumentParser(prog="flagfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arg_specs in COMMANDS.items():
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        if command is query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{name}\n    {function.__doc__}" for name, function in QUERIES.items()
            )
        for arg_spec in arg_specs.split():
            name = arg_spec.strip("[]")
            subparser.add_argument(
                name,
                **ARGUMENTS[name] | ({} if name == arg_spec else {"required": False}),
            )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 for a data problem, 2 if the command was rejected."""
    options = parse_arguments(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("flagfall").setLevel(logging.INFO)
    # Tables must persist after the process exits, so commands with a namespace use a metastore.
    uses_catalog = "namespace" in options or getattr(options, "stored", None)
    spark_conf = {"spark.sql.catalogImplementation": "hive"} if uses_catalog else {}
    spark = SparkSession.getActiveSession() or start_session(spark_conf)
    try:
        return 1 if options.command(spark, options) else 0
    except (FileNotFoundError, TableBusy, ValueError) as error:
        print(f"flagfall: {error}", file=sys.stderr)
        return 2


def _window(options: Options) -> Interval:
    return Interval(options.start, options.end)


def _show_or_save(df: DataFrame, output_path: str | None = None) -> None:
    """Write the DataFrame as Parquet if an output path is given, otherwise show its first rows."""
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=60)


def _print_failures(results: list[Row]) -> bool:
    failed = [result for result in results if result.failures]
    for result in failed:
        print(
            f"FAIL {result.check_name} on {result.model}.{result.column_name}: {result.failures}"
        )
    print(f"{len(results) - len(failed)} of {len(results)} checks passed")
    return bool(failed)
