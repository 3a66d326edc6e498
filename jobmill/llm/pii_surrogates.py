"""Format-preserving surrogate generation for a single entity, seeded by a secret key."""

import hmac
import random
import re
import string
import unicodedata

from jobmill.llm.pii_entities import KEY_PREFIX, iban_check_digits, luhn_check_digit
from jobmill.llm.pii_names import GENDERED_ENDINGS, GIVEN_NAMES

# Lengthen the surrogate after this many collisions, so that unused values never run out.
ATTEMPTS_PER_LENGTH = 8

# Classes of interchangeable characters: digits, then Latin, Cyrillic and Greek vowels and consonants.
_CHAR_CLASSES = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρτφχψ",
)
_HEX_CHAR_CLASSES = (string.digits, "abcdef")


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a surrogate of the same kind, script and format, reseeding on each attempt."""
    if kind in GIVEN_NAMES:
        return _next_given_name(key, kind, value)
    rng = random.Random(
        hmac.digest(key, f"{kind}\0{value}\0{attempt}".encode(), "sha256")
    )
    extra_length = attempt // ATTEMPTS_PER_LENGTH

    def randomize(part: str, padding: str = "0") -> str:
        is_hex = kind in ("secret", "ipv6") and set(part) <= set(string.hexdigits + ":")
        classes = _HEX_CHAR_CLASSES if is_hex else _CHAR_CLASSES
        return "".join(
            _substitute_char(char, classes, rng)
            for char in part + padding * extra_length
        )

    if kind == "name":
        suffix = next(
            (ending for ending in GENDERED_ENDINGS if value[2:].endswith(ending)), ""
        )
        return randomize(value.removesuffix(suffix), "an") + suffix
    if kind == "email":
        address, _, tld = value.rpartition(".")
        return f"{randomize(address)}.{tld}"
    if kind == "card":
        digits = value[0] + randomize(value[1:-1])
        return digits + luhn_check_digit(digits)
    if kind == "iban":
        account = randomize(value[4:])
        return value[:2] + iban_check_digits(value[:2], account) + account
    if kind == "phone":
        prefix_length = max(len(value) - 10, 1)
        return value[:prefix_length] + randomize(value[prefix_length:])
    if kind == "ipv4":
        return _generate_ipv4_surrogate(value, extra_length, rng)
    prefix = re.match(f"{KEY_PREFIX}?", value)[0]
    return prefix + randomize(value.removeprefix(prefix))


def format_surrogate(kind: str, surrogate: str, original: str) -> str:
    """Format a surrogate with the separators and case of the original mention."""
    if kind in ("card", "iban", "ssn", "phone"):
        remaining = list(surrogate)
        filled = [
            remaining.pop() if remaining and char.isalnum() else char
            for char in reversed(original)
        ]
        return "".join([*remaining, *reversed(filled)])
    if kind == "secret":
        return surrogate
    if original.isupper():
        return surrogate.upper()
    if len(surrogate) != len(original):
        return surrogate.capitalize() if original[0].isupper() else surrogate
    pairs = zip(surrogate, original, strict=True)
    return "".join(new.upper() if old.isupper() else new for new, old in pairs)


def _next_given_name(key: bytes, kind: str, name: str) -> str:
    """Map a name to another of the same gender and script, using a keyed cyclic permutation."""
    names = next(
        script_names for script_names in GIVEN_NAMES[kind] if name in script_names
    )
    cycle = sorted(
        names, key=lambda candidate: hmac.digest(key, candidate.encode(), "sha256")
    )
    return cycle[cycle.index(name) - 1]


def _substitute_char(char: str, classes: tuple[str, ...], rng: random.Random) -> str:
    if not char.isalnum():
        return char
    base_char = unicodedata.normalize("NFD", char.lower())[0]
    choice = rng.choice(
        next((chars for chars in classes if base_char in chars), "")
        or _get_script_chars(char)
    )
    return choice.upper() if char.isupper() else choice


def _get_script_chars(char: str) -> list[str]:
    """Return the characters with the same script and category in `char`'s 256-code-point block."""

    def get_category_and_script(candidate: str) -> tuple[str, str]:
        return (
            unicodedata.category(candidate),
            unicodedata.name(candidate, "").partition(" ")[0],
        )

    block_start = ord(char) & ~0xFF
    block_chars = map(chr, range(block_start, block_start + 256))
    return [
        c
        for c in block_chars
        if get_category_and_script(c) == get_category_and_script(char)
    ]


def _generate_ipv4_surrogate(
    value: str, fallback_level: int, rng: random.Random
) -> str:
    """Generate same-width octets, falling back to any width and then to IPv6 as values run out."""
    if fallback_level > 1:
        return ":".join(["fd00", *(f"{rng.getrandbits(16):x}" for _ in range(7))])
    range_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
    choices = [
        range(256) if fallback_level else range_by_width[len(octet)]
        for octet in value.split(".")
    ]
    return ".".join(str(rng.choice(octets)) for octets in choices)
