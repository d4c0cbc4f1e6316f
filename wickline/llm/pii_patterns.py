"""The personal data that its form alone gives away: e-mail and IP addresses, card and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTER = r"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(_MAILBOX_CHARACTER + r"+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A match that starts inside a character run could also start at the beginning of that run. Anchoring there with a
# negative lookbehind keeps the search linear on texts with very long runs.
_EMAIL_AT_RUN_START = re.compile(f"(?<!{_MAILBOX_CHARACTER}){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation.

    A match that fails validation is not retried as a shorter match.
    """
    matches_by_kind = {
        "email": _find_emails(text),
        "ip": (
            match
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        "card": (
            match
            for match in _CARD.finditer(text)
            if _is_card(_extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE.finditer(text)
            if 8 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return [
        Span(kind, *match.span()) for kind in KINDS for match in matches_by_kind[kind]
    ]


def _find_emails(text: str) -> Iterator[re.Match]:
    match = "@" in text and _EMAIL_AT_RUN_START.search(text)
    while match:
        yield match
        match = _EMAIL.match(text, match.end()) or _EMAIL_AT_RUN_START.search(
            text, match.end()
        )


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_octet(digits: str) -> bool:
    return not digits[:-3].strip("0") and int(digits[-3:]) <= 255


def _is_card(digits: list[int]) -> bool:
    """Return whether there are 16 to 19 digits and they pass the Luhn check."""
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])) % 10
        == 0
    )
