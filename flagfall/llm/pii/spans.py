"""Find and replace text spans. Offsets are zero-based code point positions, and end offsets are exclusive."""

import operator
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    concat,
    decode,
    element_at,
    encode,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from flagfall.llm.expressions import let, prefix_scan

Slicer = Callable[[Column, Column], Column]

_UTF32_BOM = b"\x00\x00\xfe\xff"


def find_matches(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` of the leftmost non-overlapping matches. Matches must be non-empty."""

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(
            split(when(size(values) > 0, text).otherwise(""), pattern), 1, size(values)
        )
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)),
            operator.add,
        )
        return zip_with(values, ends, build_span)

    def build_span(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def with_slicer(text: Column, body: Callable[[Slicer], Column]) -> Column:
    """Return ``body(slicer)``, where ``slicer(start, end)`` extracts a substring of ``text``.

    Slicing UTF-8 requires a scan from the start. UTF-32 is fixed-width, so each slice costs only its own length.
    """

    def make_slicer(utf32_bytes: Column) -> Slicer:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(_UTF32_BOM),
                    utf32_bytes.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        return slice_text

    return let(
        encode(text, "UTF-32"), lambda utf32_bytes: body(make_slicer(utf32_bytes))
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``replacement(span, length)``. The span structs must sort by start offset.

    When spans overlap, ``length`` covers only the remainder of the later span. Fully covered spans are skipped.
    """

    def assemble_text(sorted_spans: Column, max_ends: Column, slicer: Slicer) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            remaining = span["end"] - greatest(span["start"], max_ends[index])
            return when(
                remaining > 0,
                concat(
                    slicer(max_ends[index], span["start"]), replacement(span, remaining)
                ),
            )

        return concat(
            array_join(transform(sorted_spans, build_segment), ""),
            slicer(element_at(max_ends, -1), length(text)),
        )

    def replace_in_order(sorted_spans: Column) -> Column:
        ends = array_prepend(transform(sorted_spans, lambda span: span["end"]), 0)
        return let(
            prefix_scan(ends, greatest),
            lambda max_ends: with_slicer(
                text, partial(assemble_text, sorted_spans, max_ends)
            ),
        )

    return let(sort_array(spans), replace_in_order)
