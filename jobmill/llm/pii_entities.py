"""Detection of PII and credentials in a single text."""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

from jobmill.llm.pii_names import GIVEN_NAMES, TITLES

# Access key prefixes used by common services.
KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[opsu]_|sk-|xox[abp]-)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"

# Patterns for each entity kind. Group `x` is the span to replace. Earlier patterns win on overlap.
_ENTITY_PATTERNS = [
    (kind, regex.compile(pattern.replace(r"\d", "[0-9]"), regex.V1))
    for kind, pattern in (
        ("email", r"(?<![\w.%+\-])(?P<x>[\w.%+\-]++@(?:[\w\-]++\.)+\p{L}{2,})"),
        ("secret", rf"\b(?P<x>{KEY_PREFIX}[\w\-]{{16,}})"),
        (
            "secret",
            r"(?i:password|passwd|secret|token|api[_\-]?key)[\"']? ?[=:] ?[\"']?"
            r"(?=[^\s\"']*\d)(?P<x>[^\s\"']{5,}[^\s\"'.,;])",
        ),
        ("iban", r"\b(?P<x>[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)\b"),
        (
            "card",
            r"\b(?P<x>[2-6]\d{3}(?:\d{9,15}|(?:[ \-]\d{4}){3}|[ \-]\d{6}[ \-]\d{5}))\b",
        ),
        ("ssn", r"\b(?P<x>\d{3}-\d{2}-\d{4})\b"),
        ("ipv4", rf"(?<!\w|\d\.)(?P<x>{_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.\d)"),
        ("ipv6", r"(?<![\w:])(?P<x>[\dA-Fa-f]{4}(?::[\dA-Fa-f]{0,4}){2,7})(?![\w:])"),
        (
            "phone",
            r"(?<!\w)(?P<x>(?:\+?1[ .\-]?)?(?:\(\d{3}\) ?|\d{3}[.\-])\d{3}[ .\-]\d{4})\b",
        ),
        ("phone", r"(?<!\w)(?P<x>\+\d(?:[ .\-]?\(?\d\)?){6,13}\d)\b"),
    )
]
# Cheap prefilter: every structured entity match contains one of these, and most lines do not.
_PREFILTER_PATTERN = re.compile(r"[0-9@:_\-]|A[KSI][Iz]")

_GENDER_BY_NAME = {
    name: kind
    for kind, lists in GIVEN_NAMES.items()
    for names in lists
    for name in names
}
_NAME = r"\p{Lu}\p{Ll}*(?:['’\-]?\p{Lu})?\p{Ll}+"
_AFTER_FIRST_WORD = regex.compile(rf"\.? ({_NAME})(?: \p{{Lu}}\.)?(?: ({_NAME}))?\b")
_CAPITALIZED = regex.compile(r"\b\p{Lu}\p{L}*(?:['’\-]\p{Lu}\p{L}+)?")
_NAME_START_WORDS = {*TITLES, *(name.capitalize() for name in _GENDER_BY_NAME)}


class Mention(NamedTuple):
    """An entity at `text[start:end]`, with its normalized `value` and original `written` form."""

    start: int
    end: int
    kind: str
    value: str
    written: str


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping entity mentions in a text, sorted by position."""
    covered, mentions = bytearray(len(text)), []
    for kind, start, end in (*_find_structured_entities(text), *_find_names(text)):
        value = _normalize_value(kind, text[start:end])
        if _is_valid(kind, value) and not any(covered[start:end]):
            covered[start:end] = b"\1" * (end - start)
            mentions.append(Mention(start, end, kind, value, text[start:end]))
    return sorted(mentions)


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit that completes a card number."""
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two mod-97 check digits of an IBAN."""
    remainder = (
        int("".join(str(int(char, 36)) for char in f"{account}{country}00")) % 97
    )
    return f"{98 - remainder:02}"


def _find_structured_entities(text: str) -> Iterator[tuple[str, int, int]]:
    line_end = 0
    while prefilter_match := _PREFILTER_PATTERN.search(text, line_end):
        line_start = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.start()) + 1 or len(text)
        for kind, pattern in _ENTITY_PATTERNS:
            for match in pattern.finditer(text, line_start, line_end):
                yield kind, *match.span("x")


def _find_names(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield every mention of a part of a name that follows a title or starts with a given name."""
    if _NAME_START_WORDS.isdisjoint(_CAPITALIZED.findall(text)):
        return
    words = list(_CAPITALIZED.finditer(text))
    name_parts = set()
    for word in words:
        match = (
            _AFTER_FIRST_WORD.match(text, word.end())
            if word[0] in _NAME_START_WORDS
            else None
        )
        if match and (word[0] in TITLES or match[0].startswith(" ")):
            names = [
                name
                for name in (word[0], *match.groups())
                if name and name not in TITLES
            ]
            name_parts.update(name.lower() for name in names)
    for word in words:
        if word[0].lower() in name_parts:
            yield _GENDER_BY_NAME.get(word[0].lower(), "name"), *word.span()


def _normalize_value(kind: str, original: str) -> str:
    if kind in ("card", "iban", "ssn", "phone"):
        stripped = "".join(filter(str.isalnum, original))
        # Treat phone numbers with and without the North American country code as equal.
        return (
            stripped.removeprefix("1")
            if kind == "phone" and len(stripped) == 11
            else stripped
        )
    return original if kind == "secret" else original.lower()


def _is_valid(kind: str, value: str) -> bool:
    if kind == "card":
        return luhn_check_digit(value[:-1]) == value[-1]
    if kind == "iban":
        return iban_check_digits(value[:2], value[4:]) == value[2:4]
    if kind == "ipv6":
        try:
            ipaddress.IPv6Address(value)
        except ValueError:
            return False
    return True
