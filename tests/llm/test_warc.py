"""Tests for WARC round trips and record recovery from deliberately corrupted archives."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import Counter
from datetime import UTC, datetime
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, udf

from flagfall.llm import queries
from flagfall.llm.warc import salvage as salvaging
from flagfall.llm.warc.reader import filter_gaps, read_archives, filter_records
from flagfall.llm.warc.records import format_record
from flagfall.llm.warc.salvage import Gap, Record, recover_records
from flagfall.llm.warc.writer import write_archives
from tests.llm.corpus import TextGenerator, table, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 5, 1, tzinfo=UTC)
BLOCKS = [TextGenerator(i).prose(30 + 10 * i).encode() for i in range(6)]


def record_of(block):
    return format_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": "<urn:x:1>",
            "WARC-Date": "2024-05-01",
        },
        block,
    )


def read(content):
    """Parse archive bytes and return the recovered blocks and the gaps."""
    entries = list(recover_records(io.BytesIO(content)))
    blocks = [entry.block for entry in entries if isinstance(entry, Record)]
    return blocks, [entry for entry in entries if isinstance(entry, Gap)]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.booleans(),
    st.integers(0, 5),
    st.floats(0, 0.999),
    st.sampled_from(["flip", "cut", "insert"]),
)
def test_corrupt_record_does_not_affect_other_records(
    compressed, corrupt_index, relative_offset, corruption
):
    parts = [
        gzip.compress(record_of(block)) if compressed else record_of(block)
        for block in BLOCKS
    ]
    part = parts[corrupt_index]
    offset = 1 + int(relative_offset * (len(parts[corrupt_index]) - 1))
    suffixes = {
        "flip": bytes([part[offset] ^ 0x55]) + part[offset + 1 :],
        "cut": b"",
        "insert": b"\x1f\x8b\x08junk" + part[offset:],
    }
    parts[corrupt_index] = part[:offset] + suffixes[corruption]
    blocks, gaps = read(b"".join(parts))
    assert [block for block in blocks if block != BLOCKS[corrupt_index]] == BLOCKS[
        :corrupt_index
    ] + BLOCKS[corrupt_index + 1 :]
    if BLOCKS[corrupt_index] not in blocks:
        bounds = [0, *accumulate(map(len, parts))]
        assert [(gap.start, gap.end) for gap in gaps] == [
            (bounds[corrupt_index], bounds[corrupt_index + 1])
        ]


@pytest.mark.parametrize(
    ("old", "new", "fault"),
    [
        (b"WARC/1.1", b"WARC/9.9", "no version line"),
        (b"WARC-Type: ", b"WARC Type ", "malformed header line"),
        (b"WARC-Date", b"WARC-Gate", "missing warc-date"),
        (b"Content-Length: ", b"Content-Length: -", "malformed content-length"),
        (
            b"Content-Length: ",
            b"Content-Length: 99999999",
            "record does not end at its stated length",
        ),
        (BLOCKS[0][:9], b"corrupted", "block digest mismatch"),
    ],
)
def test_gap_reports_failed_check(old, new, fault):
    corrupted = record_of(BLOCKS[0]).replace(old, new)
    assert read(corrupted + record_of(BLOCKS[1])) == (
        [BLOCKS[1]],
        [Gap(0, len(corrupted), fault)],
    )


def test_nested_archive_in_valid_record_is_read_as_payload():
    nested_archive = record_of(BLOCKS[0]) + gzip.compress(record_of(BLOCKS[1]))
    assert read(record_of(nested_archive)) == ([nested_archive], [])


def test_reads_legacy_records_with_folded_headers_and_no_digest():
    header = b"WARC/1.0\r\nwarc-type: metadata\r\nWARC-Date: 2009\r\nWARC-Record-ID:\r\n <urn:x:2>\r\nContent-Length: 2"
    (record,) = recover_records(io.BytesIO(header + b"\r\n\r\nhi\r\n\r\n"))
    assert (record.fields["warc-record-id"], record.block, record.digest_verified) == (
        "<urn:x:2>",
        b"hi",
        False,
    )


def test_recovers_multi_record_gzip_member_with_small_chunks(monkeypatch):
    monkeypatch.setattr(salvaging, "CHUNK_BYTES", 256)
    blocks = [TextGenerator(seed).prose(3000).encode() for seed in range(8)]
    records = list(map(record_of, blocks))
    recovered, (gap,) = read(
        gzip.compress(b"".join([*records[:3], bytes(50_000), *records[3:]]))
    )
    assert recovered == blocks and "inflated bytes" in gap.fault
    member = gzip.compress(b"".join(records))
    recovered, (gap,) = read(member[: len(member) * 9 // 16])
    assert recovered == blocks[:4] and gap.fault == "truncated gzip member"


def test_peak_memory_is_bounded_by_record_size():
    archive = io.BytesIO(
        gzip.compress(record_of(bytes(1_000_000))) * 100 + bytes(50_000_000)
    )
    tracemalloc.start()
    try:
        assert sum(1 for _ in recover_records(archive)) == 101
        assert tracemalloc.get_traced_memory()[1] < 15_000_000
    finally:
        tracemalloc.stop()


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, no_broadcasts):
    long_page = "é" * 3_000_000
    pages = [
        (9, "http://a.test/", "same"),
        *[(4, "http://b.test/", "same")] * 2,
        (None, "http://c.test/", "same"),
    ]
    pages += [
        (5, None, None),
        (6, "http://d.test/a b\r\nWARC-Type: forged", ""),
        (7, "http://e.test/", long_page),
    ]
    with_clashing_columns(table(spark, PAGES_SCHEMA, pages)).write.parquet(
        str(tmp_path / "pages.parquet")
    )

    def make_row(page_id, html, refers_to=None):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        return (
            page_id,
            len(html.encode()),
            digest,
            "response" if refers_to is None else "revisit",
            refers_to,
        )

    expected = [
        make_row(9, "same", 4),
        *[make_row(4, "same")] * 2,
        make_row(None, "same", 4),
    ]
    expected += [make_row(5, ""), make_row(6, "", 5), make_row(7, long_page)]
    assert Counter(
        map(tuple, queries.archived_pages(spark, str(tmp_path)).collect())
    ) == Counter(expected)


def test_revisit_references_original_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    pages = table(
        spark,
        PAGES_SCHEMA,
        [
            (1, "u1", "long enough"),
            (2, "u2", "long enough"),
            (3, "u3", "no"),
            (4, "u4", "no"),
        ],
    )
    archive_dir = str(tmp_path / "my archives")
    write_archives(pages, archive_dir, CAPTURED_AT, least_revisit_bytes=11)
    by_url = {
        row.fields["warc-target-uri"]: row
        for row in filter_records(read_archives(spark, archive_dir)).collect()
    }
    assert [by_url[url].payload for url in ("u1", "u2", "u3", "u4")] == [
        b"long enough",
        b"",
        b"no",
        b"no",
    ]
    assert (
        by_url["u2"].fields["warc-refers-to"] == by_url["u1"].fields["warc-record-id"]
    )


def test_task_retries_do_not_duplicate_records(spark, tmp_path, settings):
    @udf("string")
    def fail_first_attempt(page_id):
        if page_id % 100 == 90 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return f"page {page_id}"

    settings(
        {
            f"spark.sql.execution.{path}.maxRecordsPerBatch": "5"
            for path in ("arrow", "python.udf")
        }
    )
    pages = spark.range(200, numPartitions=2).select(
        col("id").alias("page_id"), lit("u").alias("url")
    )
    filenames = write_archives(
        pages.withColumn("html", fail_first_attempt("page_id")),
        str(tmp_path),
        CAPTURED_AT,
        archive_bytes=5000,
    )
    assert len(filenames) > 10 and filenames == sorted(
        path.name for path in tmp_path.iterdir()
    )
    assert (
        sum(
            gzip.decompress((tmp_path / name).read_bytes()).count(b"WARC/1.1")
            for name in filenames
        )
        == 200
    )


def test_reading_corrupt_archives_returns_records_and_gaps(spark, tmp_path):
    first, second, third = (gzip.compress(record_of(block)) for block in BLOCKS[:3])
    (tmp_path / "damaged.warc.gz").write_bytes(first + second[:-8] + bytes(8) + third)
    (tmp_path / "plain.warc").write_bytes(record_of(BLOCKS[3]))
    (tmp_path / "empty.warc").touch()
    entries = read_archives(spark, str(tmp_path))
    assert {bytes(row.payload) for row in filter_records(entries).collect()} == {
        BLOCKS[0],
        BLOCKS[2],
        BLOCKS[3],
    }
    assert filter_gaps(entries).drop("path").collect() == [
        (len(first), len(first + second), "corrupt gzip member")
    ]


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        write_archives(table(spark, PAGES_SCHEMA, []), str(tmp_path), CAPTURED_AT) == []
    )
    assert read_archives(spark, str(tmp_path)).isEmpty()
