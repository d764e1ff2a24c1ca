"""Regex patterns for fixed-format PII: email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

Span = tuple[str, int, int]


def _extract_digits(found: str) -> list[int]:
    return [int(char) for char in found if char.isdigit()]


def _is_ip_address(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(found: str) -> bool:
    """Return whether the match has 16 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(found)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= len(_extract_digits(found)) <= 15


class PiiPattern(NamedTuple):
    """A regex (``form``), a match validator (``valid``) and a required substring used as a prefilter (``sign``).

    If the regex starts with a repeated character class, ``run`` holds that class.
    """

    form: str
    valid: Callable[[str], bool]
    sign: str = ""
    run: str = ""

    def matches(self, text: str) -> Iterator[re.Match]:
        """Yield the same matches as ``finditer`` in linear time, skipping runs that failed to match at their start."""
        regex = re.compile(self.form)
        run_start_regex = (
            re.compile(f"(?<!{self.run}){self.form}") if self.run else regex
        )
        end = 0
        while match := regex.match(text, end) or run_start_regex.search(text, end):
            yield match
            end = match.end()


PATTERNS = {
    "email": PiiPattern(
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        "@",
        "[A-Za-z0-9._%+-]",
    ),
    "ip": PiiPattern(
        r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+", _is_ip_address, ".", "[0-9]"
    ),
    "card": PiiPattern(r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": PiiPattern(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, "+"),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return (kind, start, end) for each pattern's leftmost non-overlapping matches that pass validation."""
    if not any(char in text for char in "@0123456789"):
        return []
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if pattern.sign in text
        for match in pattern.matches(text)
        if pattern.valid(match[0])
    ]
