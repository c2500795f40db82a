"""High-precision, linear-time PII detection using regular expressions and check digits."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
# The lookbehind prevents the match from being retried at every digit of a long number.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OBFUSCATED_EMAIL_PATTERN = re.compile(
    r"[\w.%+-]++ ?(?:@|[\[(]at[\])]) ?[\w-]++(?:\.[\w-]+)++", re.IGNORECASE
)
_DIGIT_PATTERN = re.compile("[0-9]")


class Span(NamedTuple):
    """A range of code points in a text. `end` is exclusive."""

    kind: str
    start: int
    end: int


def _find_emails(text: str) -> Iterator[Span]:
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield Span("email", start, domain.end())


def _is_valid_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card(found: str, fewest_digits: int = 16) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT_PATTERN.findall(found))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return fewest_digits <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_valid_phone(found: str) -> bool:
    return 8 <= len(_DIGIT_PATTERN.findall(found)) <= 15


_NUMERIC_RULES = (
    ("ip", _IP_PATTERN, _is_valid_ip),
    ("card", _CARD_PATTERN, _is_valid_card),
    ("phone", _PHONE_PATTERN, _is_valid_phone),
)


def rule_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, ordered by kind and start.

    An IP address has four octets up to 255, a card has 16 to 19 digits and a valid Luhn checksum,
    and a phone number has a plus sign and 8 to 15 digits. Substrings of a match that fails
    validation are not retried.
    """
    spans = list(_find_emails(text))
    if _DIGIT_PATTERN.search(text):
        for kind, pattern, is_valid in _NUMERIC_RULES:
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def is_plausible_span(span: Span, text: str) -> bool:
    """Return whether a predicted span passes the validation checks that the model cannot learn."""
    span_text = text[span.start : span.end]
    adjacent_chars = (
        text[max(span.start - 1, 0) : span.start] + text[span.end : span.end + 1]
    )
    if any(map(str.isalnum, adjacent_chars)):
        return False
    match span.kind:
        case "email":
            return _OBFUSCATED_EMAIL_PATTERN.fullmatch(span_text) is not None
        case "ip":
            octets = re.findall("[0-9]+", span_text)
            return (
                len(octets) == 4
                and span_text.count(".") == 3
                and _is_valid_ip(".".join(octets))
            )
        case "card":
            return _is_valid_card(span_text, fewest_digits=13)
    return _is_valid_phone(span_text)
