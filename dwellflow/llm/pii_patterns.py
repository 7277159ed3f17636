"""Rule-based PII detection using a regex and a validator for each PII type."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import regex

CARD_DIGITS = range(14, 20)


class Span(NamedTuple):
    """A labelled text span with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: list[int]) -> bool:
    """Return whether the digits pass the Luhn checksum used by card numbers."""
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in match.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    return len(digits) in CARD_DIGITS and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15


# Regex and validator per PII type. An email match can only begin at the start of a run of email characters or at the
# end of the previous match. This gives the same matches as an unanchored search, in linear time on very long words.
_RULES: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
PII_TYPES = tuple(_RULES)


def find_rule_based_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII type that pass validation.

    Spans are sorted by start, then in ``PII_TYPES`` order. A match that fails validation is discarded entirely.
    Spans of different types may overlap.
    """
    spans = (
        Span(pii_type, *match.span())
        for pii_type, (pattern, is_valid) in _RULES.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    return sorted(spans, key=lambda span: span.start)
