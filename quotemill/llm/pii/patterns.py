"""Regex-based detection of fixed-format PII: emails, IP addresses, card and phone numbers."""

from __future__ import annotations

import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "name")
CARD_DIGITS = range(14, 20)
PHONE_DIGITS = range(10, 16)


class Span(NamedTuple):
    """A half-open ``[start, end)`` text span, with offsets in code points."""

    kind: str
    start: int
    end: int


def reading_order(span: Span) -> tuple[int, int]:
    """Return a sort key that orders spans by start offset, then by position in ``PII_KINDS``."""
    return span.start, PII_KINDS.index(span.kind)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    undoubled = map(int, digits[::-2])
    doubled = map(int, digits[-2::-2])
    return (
        sum(undoubled) + sum(2 * digit - 9 * (digit > 4) for digit in doubled)
    ) % 10 == 0


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def is_card_number(text: str) -> bool:
    """Return whether the digits in ``text`` have a valid card length and Luhn checksum."""
    return len(digits := _extract_digits(text)) in CARD_DIGITS and passes_luhn(digits)


def _is_ipv4_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return len(octets) == 4 and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )


# Each rule is (kind, pattern, validator). The email and IP patterns also consume partial matches,
# which their validators reject; retrying from every character of those would take quadratic time.
_EMAIL_RULE = (
    "email",
    re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    lambda text: "@" in text,
)
_NUMERIC_RULES = (
    ("ip", re.compile(r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]++)?"), _is_ipv4_address),
    ("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), is_card_number),
    (
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda t: len(_extract_digits(t)) in PHONE_DIGITS,
    ),
)


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, in text order."""
    rules = [_EMAIL_RULE] * ("@" in text) + [*_NUMERIC_RULES] * any(
        digit in text for digit in "0123456789"
    )
    spans = (
        Span(kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    return sorted(spans, key=reading_order)
