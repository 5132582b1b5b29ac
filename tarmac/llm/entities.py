"""Detect PII in text and normalize all mentions of an entity to one canonical value."""

import ipaddress
import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tarmac.llm.person_names import (
    ABBREVIATED_TITLES,
    GIVEN_NAMES,
    INTRODUCTION_PHRASES,
    SURNAME_PARTICLES,
    UNABBREVIATED_TITLES,
)


class Mention(NamedTuple):
    """A code point span and its entity, with ``value`` normalized for case and punctuation."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(number - 9 * (number > 9) for number in weighted) % 10


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _extract_digits(found: str) -> str:
    return "".join(str(unicodedata.decimal(char)) for char in found if char.isdecimal())


def _parse_iban(found: str) -> str | None:
    iban = found.replace(" ", "")
    return iban if iban_remainder(iban) == 1 else None


def _parse_card(found: str) -> str | None:
    return (
        _extract_digits(found) if luhn_remainder(_extract_digits(found)) == 0 else None
    )


def _parse_ipv4(found: str) -> str | None:
    octets = [int(octet) for octet in found.split(".")]
    return ".".join(map(str, octets)) if max(octets) < 256 else None


def _parse_ipv6(found: str) -> str | None:
    """Return the expanded address, or None if it is invalid or has under three non-zero groups.

    Such short matches are well-known addresses or ``::`` scope operators in source code.
    """
    try:
        groups = ipaddress.IPv6Address(found).exploded.split(":")
    except ValueError:
        return None
    return ":".join(groups) if groups.count("0000") <= 5 else None


def _parse_mac(found: str) -> str:
    return found.replace(found[2], "").lower()


def _parse_phone(found: str) -> str | None:
    return _extract_digits(found) if 7 <= len(_extract_digits(found)) <= 14 else None


class _Detector(NamedTuple):
    """A PII detector. ``hint`` is a cheap batch-level prefilter regex with no false negatives."""

    kind: str
    hint: str
    pattern: regex.Pattern
    value: Callable[[str], str | None]


def _build_detector(
    kind: str, hint: str, pattern: str, normalize: Callable
) -> _Detector:
    return _Detector(kind, hint, regex.compile(pattern), normalize)


_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_TITLE_PATTERN = (
    rf"(?:{'|'.join(ABBREVIATED_TITLES)})\.?|{'|'.join(UNABBREVIATED_TITLES)}"
)
_NAME_PATTERN = r"\p{Lu}\p{L}{0,40}(?:['’-]\p{Lu}\p{L}{1,40})?(?<=\p{L}{2})"
_INTRODUCTION_PATTERN = f"(?i:{'|'.join(INTRODUCTION_PHRASES)})"
_NAME_CONNECTOR_PATTERN = (
    rf"(?:\p{{Lu}}\. ?){{0,3}}(?:(?:{'|'.join(SURNAME_PARTICLES)}) ){{0,2}}"
)
_NAME_WORD_REGEX = regex.compile(r"\b\p{Lu}\p{L}+\b")
_HEX_PAIR = "[0-9A-Fa-f]{2}"
_HEX_GROUP = "[0-9A-Fa-f]{0,4}"

# Earlier detectors take precedence when mentions overlap. Phone mentions exclude the country code.
_DETECTORS = (
    _build_detector(
        "email",
        "@",
        r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24}\b",
        str.lower,
    ),
    _build_detector(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        _parse_iban,
    ),
    _build_detector(
        "card",
        r"\p{Nd}{4}",
        r"(?<![\w+])(?:\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5}))\b",
        _parse_card,
    ),
    _build_detector(
        "ipv4",
        r"[0-9]\.[0-9]+\.[0-9]",
        r"(?<!\w|\d\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.\d)",
        _parse_ipv4,
    ),
    _build_detector(
        "ipv6",
        f":{_HEX_GROUP}:",
        rf"(?<![\w:]){_HEX_GROUP}(?::{_HEX_GROUP}){{2,7}}(?<![^:]:)(?!:?\w)",
        _parse_ipv6,
    ),
    _build_detector(
        "mac",
        f"[:-]{_HEX_PAIR}[:-]",
        rf"(?<!\w|\b{_HEX_PAIR}[:-]){_HEX_PAIR}([:-])(?:{_HEX_PAIR}\1){{4}}{_HEX_PAIR}(?![:-]?\w)",
        _parse_mac,
    ),
    _build_detector(
        "ssn", r"-\p{Nd}{2}-", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?!\w|-\d)", _extract_digits
    ),
    _build_detector(
        "phone",
        r"\p{Nd}[ .-]\p{Nd}{4}",
        r"(?:\(\d{3}\) ?|\b\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w|[.-]\d)",
        _parse_phone,
    ),
    _build_detector(
        "phone",
        r"\+\p{Nd}",
        r"(?<!\w)\+(?:\d{1,3}[ .-]|[17]|\d\d)\K(?:\(\d{1,4}\) ?)?\d{1,12}(?:[ .-]\d{2,8}){0,4}\b",
        _parse_phone,
    ),
    _build_detector(
        "name",
        rf"(?:{_TITLE_PATTERN}|{_INTRODUCTION_PATTERN}|{_GIVEN_NAME_PATTERN}) ",
        rf"\b(?:(?:{_TITLE_PATTERN}|{_INTRODUCTION_PATTERN}) )+\K{_NAME_CONNECTOR_PATTERN}{_NAME_PATTERN}(?: {_NAME_CONNECTOR_PATTERN}{_NAME_PATTERN}){{0,2}}"
        rf"|\b(?:{_GIVEN_NAME_PATTERN})(?: {_NAME_CONNECTOR_PATTERN}{_NAME_PATTERN}){{1,2}}",
        str.lower,
    ),
)


def find_mentions(texts: pa.Array) -> Iterator[list[Mention]]:
    """Yield the non-overlapping mentions in each text, sorted by position.

    A person name is detected from a known given name, a title or a phrase such as "my name is",
    followed by capitalised words. Initials and particles such as "van" may appear in between but
    are not reported. Each word of the name is a separate entity that is then matched throughout the
    text, so "Ms. Keller", a bare "Keller" and "Anna Keller" all share the same surname entity.
    """
    texts = texts.fill_null("")
    hint_masks = np.array(
        [pc.match_substring_regex(texts, d.hint) for d in _DETECTORS], bool
    ).T
    for text, hint_mask in zip(texts, hint_masks, strict=True):
        detectors = [_DETECTORS[i] for i in np.flatnonzero(hint_mask)]
        yield _detect_mentions(text.as_py(), detectors) if detectors else []


def _detect_mentions(text: str, detectors: list[_Detector]) -> list[Mention]:
    mentions, covered = [], bytearray(len(text))
    for detector in detectors:
        matches = detector.pattern.finditer(text)
        if detector.kind == "name":
            names = {
                word.lower()
                for match in matches
                for word in _NAME_WORD_REGEX.findall(match[0])
            }
            words = _NAME_WORD_REGEX.finditer(text) if names else ()
            matches = (word for word in words if word[0].lower() in names)
        for match in matches:
            (start, end), value = match.span(), detector.value(match[0])
            if value and not any(covered[start:end]):
                covered[start:end] = b"\1" * (end - start)
                mentions.append(Mention(start, end, detector.kind, value))
    return sorted(mentions)
