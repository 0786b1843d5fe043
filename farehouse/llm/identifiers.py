"""Linear-time detection of email addresses, IP addresses, card numbers and phone numbers in text."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

EMAIL_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# The lookbehind is only an optimisation: it avoids retrying the match from every digit of a long number.
IP_ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9]+)+")
PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NON_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return identifier spans sorted by start offset, then by kind in the order email, ip, card, phone.

    Matches are leftmost and non-overlapping within each kind, but spans of different kinds may overlap.
    A match that fails validation is discarded entirely.
    """
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in NUMERIC_KINDS:
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span.start)


def canonical_value(text: str, span: Span) -> str:
    """Normalise an identifier to `kind:value`, so that formatting variants compare equal."""
    value = text[span.start : span.end]
    return f"{span.kind}:{NON_DIGITS.sub('', value) if span.kind in ('card', 'phone') else value.lower()}"


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backwards from each `@`, since a forward search is quadratic on long words."""
    min_start = 0
    for domain in EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(EMAIL_LOCAL_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    """Return whether the value has 14 to 19 digits and passes the Luhn check."""
    digits = NON_DIGITS.sub("", value)
    luhn_terms = (
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone_number(value: str) -> bool:
    return 10 <= len(NON_DIGITS.sub("", value)) <= 15


NUMERIC_KINDS = (
    ("ip", IP_ADDRESS, _is_ip_address),
    ("card", CARD_NUMBER, _is_card_number),
    ("phone", PHONE_NUMBER, _is_phone_number),
)
