"""Serialize, parse and validate individual WARC records."""

import base64
import hashlib
import re
from collections.abc import Mapping

VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
BLANK_LINE = b"\r\n\r\n"
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):([^\r\n]*)")
_CONTINUATION = re.compile(r"\r\n[ \t]+")
_LENGTH = re.compile(r"[0-9]{1,18}")


class CorruptDataError(Exception):
    """Raised when archive data fails validation."""


def sha1_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest and omitting null fields."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_fields.items()
            if value is not None
        ),
    ]
    return b"".join(("\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE))


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the version line into a dict keyed by lowercase name."""
    fields: dict[str, str] = {}
    for line in _CONTINUATION.sub(" ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]:
        if not (field := _FIELD.fullmatch(line)):
            raise CorruptDataError("malformed header line")
        name, value = field[1].lower(), field[2].strip()
        # A truncated header runs into the next record's header, which shows up as duplicate mandatory fields.
        if name in fields and name in MANDATORY_FIELDS:
            raise CorruptDataError(f"repeated {name}")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if missing := [name for name in MANDATORY_FIELDS if name not in fields]:
        raise CorruptDataError(f"missing {missing[0]}")
    if not _LENGTH.fullmatch(fields["content-length"]):
        raise CorruptDataError("malformed content-length")
    return fields


def verify_block(fields: Mapping[str, str], block: bytes) -> bool:
    """Return whether a base32 or hex digest verifies the block. Raise ``CorruptDataError`` on a mismatch."""
    algorithm, _, expected = fields.get("warc-block-digest", "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, block).digest()
    if expected.rstrip("=") not in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    ):
        raise CorruptDataError("block digest mismatch")
    return True
