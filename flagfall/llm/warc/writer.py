"""Write pages to WARC archives, deduplicating identical payloads.

Tasks stream their pages to files in a staging folder, one gzip member per record. Only files from successful task
attempts are moved to the target folder, so retries leave no duplicate or partial files.
"""

import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame

from flagfall.functions import aliased_columns
from flagfall.llm.warc.locations import resolve_filesystem
from flagfall.llm.warc.records import format_record, sha1_digest
from flagfall.llm.workers import chunk_slices, ship_package
from flagfall.operators.joins import join_lookup_salted
from flagfall.runtime.folders import Folder, ManagedPath
from flagfall.runtime.scratch import materialize
from flagfall.runtime.sizes import MEBIBYTE

ARCHIVE_BYTES = 128 * MEBIBYTE
COMPRESSION_LEVEL = 3

# Extension fields that link records back to the source table.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

# The standard WARC profile URI for a revisit record whose payload is identical to an earlier one.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x1f\x7f\s]")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    least_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> list[str]:
    """Write one record per row (``page_id``, ``url``, ``html``) to new archives in a folder and return their names.

    Among pages with identical payloads of at least ``least_revisit_bytes``, the lowest id is written as a response
    record and the rest as revisit records. Duplicate rows with that id and payload are all written as responses. A
    page with a null id is never referenced. A null ``html`` becomes an empty payload, a null URL becomes
    ``about:blank``, and whitespace in URLs is percent-encoded. Payloads may be of any length. Other columns are
    ignored, and an empty DataFrame produces no archives.
    """
    ship_package(pages.sparkSession)
    payloads = pages.selectExpr(
        "page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    payloads = payloads.selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    by_content = payloads.filter(
        f"length(payload) >= {int(least_revisit_bytes)}"
    ).groupBy("content")
    aggs = aliased_columns(
        original="min(struct(page_id, url)) FILTER (WHERE page_id IS NOT NULL)",
        copies="count(*)",
    )
    originals = materialize(by_content.agg(*aggs).filter("copies > 1").drop("copies"))
    captures = join_lookup_salted(payloads, originals, ["content"], "page_id").drop(
        "content"
    )

    target = Folder(pages.sparkSession, folder)
    staging = ManagedPath(target, "_staging")
    staging_folder = target.subfolder(staging.name)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    staging_folder.create()
    path = staging_folder.absolute()
    try:
        written = captures.mapInArrow(
            lambda batches: _write_files(batches, path, date, archive_bytes),
            "name string",
        )
        names = sorted(name for (name,) in written.collect())
        staging_folder.move_all(names, target)
    finally:
        staging.remove()
    return names


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, fs_path = resolve_filesystem(folder)
    pages = (
        page
        for batch in batches
        for chunk in chunk_slices(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    members = (
        zlib.compress(_record(date, **page), COMPRESSION_LEVEL, 16 + zlib.MAX_WBITS)
        for page in pages
    )
    for first_member in members:
        name = f"{uuid4().hex}.warc.gz"
        with fs.open_output_stream(
            f"{fs_path}/{name}", compression=None, buffer_size=MEBIBYTE
        ) as file:
            for member in chain([first_member], members):
                file.write(member)
                if file.tell() >= archive_bytes:
                    break
        yield pa.record_batch({"name": [name]})


def _record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = sha1_digest(payload)
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        PAGE_ID: page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == page_id:
        return format_record(fields, http_head.encode() + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD,
        "WARC-Refers-To": _record_id(date, digest, **original),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID: original["page_id"],
    }
    return format_record(fields | revisit_fields, http_head.encode())


def _record_id(date: str, digest: str, page_id: int | None, url: str | None) -> str:
    """Derive a deterministic record id so that a revisit can reference a record written by another task."""
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{date} {digest} {page_id} {url}')}>"


def _target_uri(url: str | None) -> str:
    return _UNSAFE_IN_FIELD.sub(lambda match: quote(match[0]), url or "about:blank")
