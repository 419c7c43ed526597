"""Rule-based PII detection with regex patterns and checksums. Every search runs in linear time."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

# Patterns for the four base kinds. Emails are matched by domain, then extended to the left.
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Two additional patterns, used only to label training examples.
_NATIONAL_PHONE = re.compile(r"\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}\b")
_ASSIGNED_SECRET = re.compile(
    r"(?i)(?:token|key|secret|password) ?[=:] ?[\"']?(?=[a-z]*+[0-9])([a-z0-9]{16,}+)"
)


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def passes_luhn(digits: list[int]) -> bool:
    doubled = (2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def fits_byte(number: str) -> bool:
    significant = number.lstrip("0")
    return (len(significant), significant) <= (3, "255")


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start, then by kind: ``BASE_KINDS`` in order, followed by others by name."""
    ranks = {kind: rank for rank, kind in enumerate(BASE_KINDS)}
    return sorted(
        spans, key=lambda span: (span.start, ranks.get(span.kind, len(ranks)), span)
    )


def find_base_spans(text: str) -> list[Span]:
    """Find each base kind's leftmost non-overlapping matches and drop those that fail validation."""
    rules = (
        ("ip", _IP, lambda value: all(map(fits_byte, value.split(".")))),
        ("card", _CARD, lambda value: _is_card(extract_digits(value))),
        ("phone", _PHONE, lambda value: 9 <= len(extract_digits(value)) <= 15),
    )
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in rules:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sort_spans(spans)


def weak_labels(text: str) -> list[Span]:
    """Generate rule-based training spans for unlabelled text, keeping the first of any that overlap."""
    spans = find_base_spans(text)
    spans += [Span("phone", *match.span()) for match in _NATIONAL_PHONE.finditer(text)]
    spans += [
        Span("secret", *match.span(1)) for match in _ASSIGNED_SECRET.finditer(text)
    ]
    non_overlapping = []
    for span in sort_spans(spans):
        if not non_overlapping or span.start >= non_overlapping[-1].end:
            non_overlapping.append(span)
    return non_overlapping


def _is_card(digits: list[int]) -> bool:
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _find_emails(text: str) -> Iterator[Span]:
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        at_sign_pos, end = domain.span()
        start = min_start + len(text[min_start:at_sign_pos].rstrip(_MAILBOX_CHARACTERS))
        min_start = end if start < at_sign_pos else at_sign_pos + 1
        if start < at_sign_pos:
            yield Span("email", start, end)
