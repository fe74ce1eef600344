"""Match fixed-format PII and other candidate identifiers in a single text.

Every regular expression here runs in linear time on any input.
"""

import re
import string
from collections.abc import Iterator

Span = tuple[int, int]

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_OCTET = re.compile(r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# The digit sum of each doubled digit, for the Luhn check.
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

# A word containing a digit, @ or _, plus any digit groups that follow it.
_IDENTIFIER = re.compile(
    r"(?<![\w.@+/-])(?=[\w.@+/-]*?[0-9@_])[\w.@+/-]++"
    r"(?:(?<=[0-9])\)? \(?[0-9][0-9-]*+(?![\w@]|\.[0-9]))*+"
)
# Dates, decimal numbers and year ranges are not treated as PII.
_NON_PII_NUMBER = re.compile(
    r"\d{4}([-/.])\d\d?\1\d\d?(?:[ T]\d\d?)?|\d\d?([-/.])\d\d?\2\d{1,4}|\d+\.\d+|\d{4}[-/]\d{4}"
)
_MIN_IDENTIFIER_LENGTH = 6
_WORD = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARACTERS = 64


def emails(text: str) -> Iterator[Span]:
    """Yield email address spans by matching the @domain and extending left over the local part."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield start, domain.end()


def ips(text: str) -> Iterator[Span]:
    """Yield IPv4 address spans: four dot-separated octets of at most 255."""
    for match in _IP.finditer(text):
        if all(map(_OCTET.fullmatch, match[0].split("."))):
            yield match.span()


def cards(text: str) -> Iterator[Span]:
    """Yield card number spans: 13 to 19 digits that pass the Luhn check."""
    for match in _CARD.finditer(text):
        digits = _extract_digits(match[0])
        checksum = sum(digits[::-2]) + sum(
            _LUHN_DOUBLED[digit] for digit in digits[-2::-2]
        )
        if 13 <= len(digits) <= 19 and checksum % 10 == 0:
            yield match.span()


def phones(text: str) -> Iterator[Span]:
    """Yield spans of international phone numbers with 9 to 15 digits."""
    return (
        match.span()
        for match in _PHONE.finditer(text)
        if 9 <= len(_extract_digits(match[0])) <= 15
    )


RULES = {"email": emails, "ip": ips, "card": cards, "phone": phones}


def find_identifier_candidates(text: str, excluded_spans: list[Span]) -> Iterator[Span]:
    """Yield spans of candidate identifiers outside `excluded_spans`."""
    gap_start = 0
    for gap_end, next_gap_start in sorted([*excluded_spans, (len(text), len(text))]):
        for match in _IDENTIFIER.finditer(text, gap_start, gap_end):
            value = match[0].strip("./-_")
            if len(value) >= _MIN_IDENTIFIER_LENGTH and not _is_non_pii(value):
                start = match.start() + match[0].index(value)
                yield start, start + len(value)
        gap_start = max(gap_start, next_gap_start)


def extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's same-line patterns: the previous two words, previous word and next word."""
    left = text[max(start - _CONTEXT_CHARACTERS, 0) : start].rpartition("\n")[2]
    right = text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0]
    before = _WORD.findall(left.lower())[-2:]
    after = _WORD.findall(right.lower())[:1]
    left_patterns = [" ".join([*before[i:], "_"]) for i in range(len(before))]
    return left_patterns + [f"_ {word}" for word in after]


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _is_non_pii(value: str) -> bool:
    return value.isalpha() or bool(_NON_PII_NUMBER.fullmatch(value))
