"""Rule-based PII detection using regexes and validators. Every scan runs in linear time."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = f"{ascii_letters}{digits}._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Digit sum of 2 * d for each digit d, which the Luhn algorithm uses for every second digit.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points and `end` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Find the leftmost non-overlapping matches per PII kind, dropping any that fail validation."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return spans


def luhn_sum(number: str) -> int:
    """Compute the Luhn sum of a digit string. It is a multiple of ten for a valid card number."""
    return sum(map(int, number[::-2])) + sum(
        _LUHN_DOUBLED_DIGITS[int(digit)] for digit in number[-2::-2]
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backwards from each domain, as trying every start is quadratic."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = start + 1


def _extract_digits(match: str) -> str:
    return "".join(filter(str.isdigit, match))


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(match: str) -> bool:
    number = _extract_digits(match)
    return 14 <= len(number) <= 19 and luhn_sum(number) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15
