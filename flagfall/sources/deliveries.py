"""Discover the monthly files delivered to a folder.

A delivery is named ``<service>_tripdata_<yyyy-MM>`` plus ``.csv``, ``.csv.gz`` or ``.parquet``. It is either a
single file or a folder of ``part-*`` files, each with its own header. Gzip is not splittable, so a month that is
too large for one task should be delivered as part files.
"""

import re
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import SparkSession

from flagfall.functions import Sql
from flagfall.runtime.folders import Folder
from flagfall.services import Service


@dataclass(frozen=True)
class Delivery:
    """A monthly delivery. ``name`` is its base name without ``.gz``, as recorded in tables."""

    name: str
    month: date
    path: str


def list_deliveries(
    spark: SparkSession,
    folder: str,
    service: Service,
    file_format: Literal["csv", "parquet"],
) -> list[Delivery]:
    """List a service's deliveries, oldest first, deduplicating uncompressed and gzipped copies of a month.

    Raise ``FileNotFoundError`` if the folder is missing, so a mistyped path is not treated as having no deliveries.
    """
    source_folder = Folder(spark, folder)
    if not source_folder.exists():
        raise FileNotFoundError(f"there is no folder {folder}")
    pattern = re.compile(
        rf"({service.raw_table}_(\d{{4}})-(0[1-9]|1[0-2])\.{file_format})(?:\.gz)?"
    )
    deliveries_by_name = {
        match[1]: Delivery(
            match[1], date(int(match[2]), int(match[3]), 1), source_folder / match[0]
        )
        for match in map(pattern.fullmatch, source_folder.names())
        if match
    }
    return list(deliveries_by_name.values())


def name_of(path: str) -> str:
    """Extract the delivery ``name`` from a path."""
    return path.rstrip("/").rpartition("/")[2].removesuffix(".gz")


def delivery_entry_expr(path: Sql) -> Sql:
    """Build an expression that extracts the delivery's file or folder name from an input file URI."""
    file_name = f"substring_index({path}, '/', -1)"
    folder_name = f"substring_index(substring_index({path}, '/', -2), '/', 1)"
    return f"url_decode(replace(if(startswith({file_name}, 'part-'), {folder_name}, {file_name}), '+', '%2B'))"


def delivery_name_expr(path: Sql) -> Sql:
    """Like ``delivery_entry_expr``, but strip the ``.gz`` suffix."""
    return rf"regexp_replace({delivery_entry_expr(path)}, r'\.gz$', '')"


def delivery_month_expr(name: Sql) -> Sql:
    """Build an expression for the first day of the month in a delivery name."""
    return f"date(left(substring_index({name}, '_', -1), 7))"


def csv_name_expr(service: Service, month: Sql) -> Sql:
    """Build an expression for the name of a service's CSV delivery for the given month."""
    return f"concat('{service.raw_table}_', left(string({month}), 7), '.csv')"
