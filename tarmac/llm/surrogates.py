"""Keyed pseudonymization of PII, with surrogates that preserve type, gender, script and format."""

import hashlib
import hmac
import random
import string
import unicodedata
from functools import cache

from tarmac.llm.entities import iban_remainder, luhn_remainder
from tarmac.llm.person_names import GENDERED_SUFFIXES, GIVEN_NAMES

ATTEMPTS_PER_LENGTH = 4

# Classes of interchangeable letters: the vowels and the consonants of each alphabet.
_LETTER_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρτφχψ",
)
_NAME_TO_GROUP = {
    name.lower(): group for group, names in GIVEN_NAMES.items() for name in names
}
_NUMERIC_KINDS = ("card", "phone", "ssn")
# Valid area numbers for social security numbers.
_SSN_AREAS = [area for area in range(1, 900) if area != 666]


def propose_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Generate a candidate surrogate that does not reveal the original value without the key.

    Each attempt produces an independent candidate. The format is relaxed by one character every
    ``ATTEMPTS_PER_LENGTH`` attempts, so retries find an unused value even in a small value space.
    """
    rng = _create_keyed_rng(key, kind, value, attempt)
    extra_length = attempt // ATTEMPTS_PER_LENGTH
    if kind == "name":
        return _generate_name(key, value, rng, extra_length)
    if kind == "email":
        local_part, _, domain = value.rpartition("@")
        host, _, tld = domain.rpartition(".")
        host = _randomize_characters(host, _create_keyed_rng(key, "host", domain, 0))
        return f"{_randomize_characters(local_part + '0' * extra_length, rng)}@{host}.{tld}"
    if kind == "ipv4":
        return _generate_ipv4(value, rng, extra_length)
    if kind == "ipv6":
        return ":".join(
            _generate_hex_group(group, rng, extra_length) for group in value.split(":")
        )
    if kind == "mac":
        template = value + "0" * extra_length
        return "".join(
            rng.choice("abcdef" if char.isalpha() else string.digits)
            for char in template
        )
    if kind == "iban":
        account = _randomize_characters(
            value[4:].lower() + "0" * extra_length, rng
        ).upper()
        return (
            f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02d}{account}"
        )
    if kind == "card":
        number = value[0] + _randomize_characters(value[2:] + "0" * extra_length, rng)
        return number + str(-luhn_remainder(number + "0") % 10)
    if kind == "ssn":
        area = rng.choice(_SSN_AREAS)
        group = rng.randint(1, 99)
        serial = rng.randint(1, 9999)
        return f"{area:03d}{group:02d}{serial:04d}{_randomize_characters('0' * extra_length, rng)}"
    # A leading 0 or 1 in a phone number is a dialing prefix: preserve it, and never introduce one.
    first_digit = value[0] if value[0] in "01" else rng.choice(string.digits[2:])
    return first_digit + _randomize_characters(value[1:] + "0" * extra_length, rng)


def is_listed_name(kind: str, value: str) -> bool:
    """Check for a listed given name. These are permuted among themselves, so cannot collide."""
    return kind == "name" and value in _NAME_TO_GROUP


def format_like_mention(mention: str, kind: str, surrogate: str) -> str:
    """Format the surrogate to match the mention's case, digit script and punctuation."""
    if kind == "ipv4":
        return surrogate
    if kind == "ipv6":
        return _match_ipv6_format(mention, surrogate)
    if kind in ("name", "email"):
        case_template = mention.ljust(len(surrogate), mention[-1])
        return "".join(
            _match_case(old, new)
            for old, new in zip(case_template, surrogate, strict=False)
        )
    surrogate_chars, formatted = iter(surrogate), []
    for old in mention:
        new = next(surrogate_chars) if old.isalnum() else old
        if kind in _NUMERIC_KINDS and old.isdecimal():
            new = chr(ord(old) - unicodedata.decimal(old) + int(new))
        formatted.append(_match_case(old, new))
    return "".join([*formatted, *surrogate_chars])


def _create_keyed_rng(key: bytes, kind: str, value: str, attempt: int) -> random.Random:
    return random.Random(
        hmac.digest(key, f"{kind}:{attempt}:{value}".encode(), hashlib.sha256)
    )


def _generate_name(
    key: bytes, value: str, rng: random.Random, extra_length: int
) -> str:
    if value in _NAME_TO_GROUP:
        return _build_name_permutation(key, _NAME_TO_GROUP[value])[value]
    matching_suffixes = (
        suffix for suffix in GENDERED_SUFFIXES if value[2:].endswith(suffix)
    )
    suffix = max(matching_suffixes, key=len, default="")
    stem = value[: len(value) - len(suffix)]
    while (
        name := _randomize_characters(stem + stem[-1] * extra_length, rng) + suffix
    ) in _NAME_TO_GROUP:
        continue
    return name


@cache
def _build_name_permutation(key: bytes, group: tuple[str, str]) -> dict[str, str]:
    """Map each name to the next in a keyed shuffle, so none collide or map to themselves."""
    names = [name.lower() for name in GIVEN_NAMES[group]]
    _create_keyed_rng(key, "names", ":".join(group), 0).shuffle(names)
    return dict(zip(names, names[1:] + names[:1], strict=True))


def _generate_ipv4(value: str, rng: random.Random, extra_length: int) -> str:
    """Generate octets of the same lengths, falling back to any octets and then to extra octets."""
    if extra_length:
        return ".".join(str(rng.randrange(256)) for _ in range(max(4, extra_length)))
    bounds = {1: (0, 10), 2: (10, 100), 3: (100, 256)}
    return ".".join(
        str(rng.randrange(*bounds[len(octet)])) for octet in value.split(".")
    )


def _generate_hex_group(group: str, rng: random.Random, extra_length: int) -> str:
    """Randomize a nonzero group, keeping its digit count unless ``extra_length`` allows more."""
    if not (n_digits := len(group.lstrip("0"))):
        return group
    return f"{rng.randrange(16 ** (n_digits - 1), 16 ** min(n_digits + extra_length, 4)):04x}"


def _match_ipv6_format(mention: str, address: str) -> str:
    """Format an IPv6 address with the same zero compression and case as the mention."""
    nonzero_groups = iter(
        group.lstrip("0") for group in address.split(":") if group != "0000"
    )
    groups = (
        next(nonzero_groups).zfill(len(old)) if old.strip("0") else old
        for old in mention.split(":")
    )
    return _match_case(mention, ":".join(groups))


def _randomize_characters(text: str, rng: random.Random) -> str:
    return "".join(rng.choice(_get_replacement_characters(char)) for char in text)


@cache
def _get_replacement_characters(sign: str) -> str:
    """Return the characters in the same class: digits, vowels, consonants or same-script letters."""
    if sign.isdecimal():
        return string.digits
    if not sign.isalpha():
        return sign
    base_letter = unicodedata.normalize("NFD", sign)[0]
    script = _get_unicode_script(sign)
    script_classes = [
        letters
        for letters in _LETTER_CLASSES
        if _get_unicode_script(letters[0]) == script
    ]
    if script_classes:
        return next(
            (letters for letters in script_classes if base_letter in letters),
            script_classes[-1],
        )
    nearby_chars = map(chr, range(ord(sign) & ~0x7F, (ord(sign) | 0x7F) + 1))
    return "".join(
        c
        for c in nearby_chars
        if c.isalpha() and c == c.lower() and _get_unicode_script(c) == script
    )


def _get_unicode_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]


def _match_case(old: str, new: str) -> str:
    return new.upper() if old.isupper() else new
