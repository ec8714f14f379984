"""Pattern-based detection of identifiers: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    forall,
    length,
    lit,
    regexp_replace,
    split,
    transform,
    when,
)

from flagfall.llm.expressions import let
from flagfall.llm.pii.spans import find_matches

LETTERS = r"\p{L}\p{M}\p{N}"


@dataclass(frozen=True)
class IdentifierPattern:
    """Detects one kind of identifier. Texts without the ``clue`` substring are skipped; matches must pass ``valid``."""

    kind: str
    clue: str
    pattern: str
    valid: Callable[[Column], Column]

    @classmethod
    def listed(cls, kind: str, names: Iterable[str]) -> Self:
        """Build a case-insensitive, whole-word pattern from known names (e.g. people or diagnoses), longest first."""
        longest_first = sorted(set(names) - {""}, key=lambda name: (-len(name), name))
        if not longest_first:
            raise ValueError(f"no name is listed for {kind}")
        pattern = f"(?iu)(?<![{LETTERS}])(?:{'|'.join(map(re.escape, longest_first))})(?![{LETTERS}])"
        return cls(kind, "", pattern, lambda value: lit(True))

    def mentions(self, text: Column) -> Column:
        candidate_text = when(text.contains(self.clue), text).otherwise("")
        valid_matches = F.filter(
            find_matches(candidate_text, self.pattern),
            lambda span: self.valid(span["value"]),
        )
        return transform(
            valid_matches, lambda span: span.withField("kind", lit(self.kind))
        )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, "[.]"),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: length(digits).between(13, 19)
        & call_function("luhn_check", digits),
    )


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear and avoid deep
# recursion in Java's regex engine on long runs of letters or digits.
IDENTIFIERS = (
    IdentifierPattern(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    IdentifierPattern(
        "ip",
        ".",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4_address,
    ),
    IdentifierPattern("card", "", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    IdentifierPattern("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)


def find_identifiers(
    text: Column, identifiers: Sequence[IdentifierPattern] = IDENTIFIERS
) -> Column:
    """Return all mentions (``start``, ``end``, ``value``, ``kind``) ordered by kind, then start. Null text has none.

    Kinds are matched independently and may overlap. Matches that fail validation are dropped and not rescanned.
    """
    return concat(*(identifier.mentions(text) for identifier in identifiers))
