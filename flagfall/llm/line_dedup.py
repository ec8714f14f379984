"""Boilerplate removal: drop lines that appear on too large a fraction of a site's pages.

Only line hashes are counted and shuffled. A site's boilerplate fits in one small array, because the number of lines
that can exceed the ratio is at most the mean lines per page divided by that ratio. Texts are rewritten row by row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    col,
    collect_list,
    explode_outer,
    expr,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from flagfall.functions import aliased_columns
from flagfall.llm.documents import text_hash
from flagfall.llm.expressions import WHITE_SPACE, contains_sorted, let
from flagfall.operators.joins import join_lookup_salted
from flagfall.operators.shapes import unique_column_name
from flagfall.runtime.scratch import materialize

BOILERPLATE_RATIO = 0.01
MIN_PAGES = 5


def find_boilerplate(
    docs: DataFrame,
    host: Column | str,
    ratio: float = BOILERPLATE_RATIO,
    least_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return ``site`` and ``line`` hashes and both page counts for lines on more than ``ratio`` of a site's pages.

    To avoid flagging every line of a small site, a line must also appear on at least ``least_pages`` pages, or on two
    or more pages that make up over half of the site. Pages with identical text count once, so a heavily duplicated
    article is left for document deduplication instead of being erased.
    """
    line_hashes = array_distinct(
        array_compact(transform(split("text", "\n"), _line_hash))
    )
    hash_columns = (
        xxhash64(host).alias("site"),
        text_hash(),
        line_hashes.alias("lines"),
    )
    pages = materialize(
        docs.filter("text IS NOT NULL").select(*hash_columns).distinct()
    )
    site_totals = materialize(
        pages.groupBy("site").agg(*aliased_columns(site_pages="count(*)"))
    )
    line_counts = (
        pages.selectExpr("site", "explode(lines) AS line")
        .groupBy("site", "line")
        .agg(*aliased_columns(pages="count(*)"))
    )
    repeated = materialize(line_counts.filter(col("pages") >= min(least_pages, 2)))
    frequent = join_lookup_salted(
        repeated, site_totals, ["site"], "line", "inner"
    ).filter(expr("pages / site_pages") > ratio)
    return frequent.filter(
        (col("pages") >= least_pages) | expr("2 * pages > site_pages")
    )


def remove_boilerplate(
    docs: DataFrame,
    host: Column | str,
    ratio: float = BOILERPLATE_RATIO,
    least_pages: int = MIN_PAGES,
    count_as: str = "removed_lines",
) -> DataFrame:
    """Remove site boilerplate from ``text``, adding or replacing ``count_as`` with the number of lines removed.

    Lines are split on line feeds and trimmed for comparison; retained lines keep their order and exact content. Blank
    lines and lines exactly at the ratio are kept. A null text stays null and does not count as a page; a text that is
    all boilerplate becomes empty. Rows with a null host are treated as one site. No rows are dropped, duplicate rows
    get the same result, texts are never truncated, and empty input produces empty output.
    """
    site_col, hashes_col, result_col = (
        unique_column_name(docs, name) for name in ("site", "boilerplate", "outcome")
    )
    boilerplate = find_boilerplate(docs, host, ratio, least_pages)
    per_site = boilerplate.groupBy(col("site").alias(site_col)).agg(
        sort_array(collect_list("line")).alias(hashes_col)
    )
    joined = join_lookup_salted(
        docs.withColumn(site_col, xxhash64(host)),
        materialize(per_site),
        [site_col],
        "doc_id",
    )
    cleaned = joined.withColumn(
        result_col, explode_outer(array(_remove_lines(col("text"), col(hashes_col))))
    )
    rewritten = cleaned.withColumns(
        {"text": col(result_col)["text"], count_as: col(result_col)["removed"]}
    )
    return rewritten.drop(site_col, hashes_col, result_col)


def _remove_lines(text: Column, boilerplate_hashes: Column) -> Column:
    def should_keep(line: Column) -> Column:
        return let(
            _line_hash(line),
            lambda line_hash: line_hash.isNull()
            | ~contains_sorted(boilerplate_hashes, line_hash),
        )

    def build_result(new_text: Column, removed_count: Column) -> Column:
        return struct(
            new_text.alias("text"), removed_count.cast("long").alias("removed")
        )

    def filter_lines(lines: Column) -> Column:
        return let(
            F.filter(lines, should_keep),
            lambda retained: build_result(
                array_join(retained, "\n"), size(lines) - size(retained)
            ),
        )

    skip_filtering = text.isNull() | boilerplate_hashes.isNull()
    return when(skip_filtering, build_result(text, lit(0))).otherwise(
        let(split(text, "\n"), filter_lines)
    )


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if the line is blank."""
    return let(
        btrim(line, lit(WHITE_SPACE)),
        lambda trimmed: when(trimmed != "", xxhash64(trimmed)),
    )
