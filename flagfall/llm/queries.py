"""Queries that run the corpus operators with production settings. Each takes a SparkSession and a folder of tables.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url, html), each stored as ``<table>.parquet``.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flagfall.functions import Sql
from flagfall.llm.decontamination import find_contamination
from flagfall.llm.documents import read_table
from flagfall.llm.jaccard_join import JaccardJoin
from flagfall.llm.language_id import LanguageModel, identify_languages
from flagfall.llm.line_dedup import remove_boilerplate
from flagfall.llm.pieces.tokenizer import Tokenizer
from flagfall.llm.pii.identifiers import IDENTIFIERS
from flagfall.llm.pii.sanitisation import TERM_KIND, sanitise
from flagfall.llm.quality_rules import QualityFilter
from flagfall.llm.sharding import assign_shards, write_shards
from flagfall.llm.url_filter import classify_urls, find_suspect_hosts
from flagfall.llm.warc.reader import read_archives
from flagfall.llm.warc.writer import PAGE_ID, REFERS_TO_PAGE_ID, write_archives
from flagfall.operators.shapes import literal_frame
from flagfall.runtime.scratch import create_scratch_folder

SHARDS = 40

# Static URL allow/block rules as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the cutoffs calibrated for its language."""
    verdicts = QualityFilter(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    ).verdicts()
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts.select(
        "doc_id", *signal_cols, "base_failed", "kept", "broken_rules"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by the smallest id in the group."""
    return (
        JaccardJoin(read_table(spark, folder, "documents")).groups().drop("text_hash")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's languages. A third of the documents is marked ``held_out`` and not used for training."""
    held_out = expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    model = LanguageModel.train(docs.filter("NOT held_out"))
    return identify_languages(docs.drop("lang"), model).drop("text")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the static rules, falling back to the suspect host list if no rule matches."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = literal_frame(
        spark, URL_RULES, {"verdict": "string", "host": "string", "path": "string"}
    )
    return classify_urls(pages, rules, find_suspect_hosts(pages)).drop("url")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents contaminated by a benchmark item, with the item and how much of it they contain."""
    leaks = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return leaks.drop("text_hash")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, then read back and return each page's record."""
    archive_path = create_scratch_folder(spark, "archives").path
    write_archives(read_table(spark, folder, "pages"), archive_path, datetime.now(UTC))
    content_length = "bigint(regexp_extract(http_head, 'Content-Length: ([0-9]+)'))"
    integrity_check = "assert_true(fault IS NULL, concat('a new archive is damaged: ', path, ': ', fault)) IS NULL"
    records = read_archives(spark, archive_path).filter(integrity_check)
    return records.selectExpr(
        f"bigint(fields['{PAGE_ID.lower()}']) AS page_id",
        f"if(fields['warc-type'] = 'revisit', {content_length}, length(payload)) AS payload_bytes",
        "substring_index(fields['warc-payload-digest'], ':', -1) AS payload_digest",
        "fields['warc-type'] AS record_type",
        f"bigint(fields['{REFERS_TO_PAGE_ID.lower()}']) AS refers_to",
    )


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without the boilerplate lines repeated across its source."""
    cleaned = remove_boilerplate(read_table(spark, folder, "documents"), host="source")
    return cleaned.select("doc_id", "source", "text", "removed_lines")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write shuffled shards, then read back and return each document's shard, slot, size and checksum."""
    sharded_docs = assign_shards(read_table(spark, folder, "documents"), SHARDS)
    return write_shards(
        sharded_docs, f"{create_scratch_folder(spark, 'corpus').path}/shards"
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "row_number",
    )


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return Tokenizer(spark).encode(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's identifiers and revealing terms as ``kind:start:end``, along with its sanitised text."""

    def format_spans(spans: Sql) -> Sql:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    kinds = [identifier.kind for identifier in IDENTIFIERS]
    counts = (
        f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in kinds
    )
    identifier_spans = f"filter(spans, span -> span.kind != '{TERM_KIND}')"
    return sanitise(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        *counts,
        f"sha2({format_spans(identifier_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        "text AS sanitised_text",
    )
