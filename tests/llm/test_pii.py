"""All names, addresses and numbers in this file are synthetic test data."""

import random
import re
from ipaddress import IPv6Address

import pyarrow as pa
import pytest

from tarmac.llm import queries
from tarmac.llm.entities import find_mentions
from tarmac.llm.person_names import GIVEN_NAMES
from tarmac.llm.pii import assign_surrogates, replace_personal_data
from tarmac.llm.surrogates import format_like_mention, propose_surrogate
from tests.helpers import create_df, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
)

SECRET_KEY = b"made-up key"
PII_EXAMPLES = [
    ("email", "Jo.Doe7@mail.example.com"),
    ("card", "4111 1111 1111 1111"),
    ("card", "378282246310005"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("ipv4", "192.0.2.17"),
    ("mac", "00:00:5E:00:53:af"),
    ("ssn", "078-05-1120"),
    ("phone", "(212) 555-0187"),
    ("phone", "٢١٢-٥٥٥-٠١٨٧"),
]


def detect_pii(text):
    return [
        (m.kind, text[m.start : m.end]) for m in next(find_mentions(pa.array([text])))
    ]


def shape(text):
    for pattern, placeholder in [
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[0-9]", "9"),
        ("[٠-٩]", "٩"),
    ]:
        text = re.sub(pattern, placeholder, text)
    return text


def run_pii_replacement(spark, rows, key=SECRET_KEY):
    return rows_of(replace_personal_data(documents(spark, rows), key))


@pytest.mark.parametrize("kind, original", PII_EXAMPLES)
def test_surrogate_is_valid_format_preserving_and_key_dependent(kind, original):
    assert detect_pii(f"See {original}.") == [(kind, original)]
    value = next(find_mentions(pa.array([original])))[0].value
    surrogate, other_surrogate = (
        format_like_mention(original, kind, propose_surrogate(k, kind, value))
        for k in (SECRET_KEY, b"other")
    )
    assert len({original, surrogate, other_surrogate}) == 3
    assert shape(surrogate) == shape(original) and detect_pii(surrogate) == [
        (kind, surrogate)
    ]


def test_ignores_non_pii_lookalikes():
    assert (
        detect_pii(
            "4111111111111112 v1.2.3.4.5 300.1.1.1 2025-01-06 Anna went. Dr. who"
        )
        == []
    )


def test_times_scope_operators_and_key_fingerprints_are_not_detected_as_addresses():
    assert (
        detect_pii("12:34:56 add::bad ::1 std::vector 0a:1b:2c:3d:4e:5f:60:71:82:93")
        == []
    )


@pytest.mark.parametrize(
    "text, names",
    [
        ("John F. Quillby spoke.", ["John", "Quillby"]),
        ("Ask Dr. J.R. Quillby.", ["Quillby"]),
        ("Anna van der Quill wrote", ["Anna", "Quill"]),
        ("My name is Zorba Quillby. Call me ZORBA.", ["Zorba", "Quillby", "ZORBA"]),
        ("Меня зовут Зорина", ["Зорина"]),
        ("my name is not known, said Anna de facto", []),
    ],
)
def test_detects_names_with_initials_particles_and_introductions(text, names):
    assert detect_pii(text) == [("name", name) for name in names]


def test_ssn_and_phone_surrogates_follow_numbering_rules():
    for key in (bytes([n]) for n in range(256)):
        ssn = propose_surrogate(key, "ssn", "078051120")
        assert re.fullmatch(r"(?!000|666|9)\d{3}(?!00)\d{2}(?!0000)\d{4}", ssn)
        assert propose_surrogate(key, "phone", "2125550187")[0] not in "01"
        assert propose_surrogate(key, "phone", "02079460958")[0] == "0"


def test_equivalent_network_addresses_share_a_surrogate(spark):
    addresses = ["2001:db8::a:17", "2001:0DB8:0:0:0000:0:000A:17", "00:00:5e:00:53:af"]
    addresses += ["00-00-5E-00-53-AF"]
    ((_, text, count, _),) = run_pii_replacement(spark, [(1, ": ".join(addresses))])
    ipv6_short, ipv6_long, mac_colons, mac_dashes = surrogates = text.split(": ")
    assert count == 4 and list(map(len, surrogates)) == list(map(len, addresses))
    assert (
        IPv6Address(ipv6_short) == IPv6Address(ipv6_long) != IPv6Address(addresses[0])
    )
    assert mac_colons == mac_dashes.lower().replace("-", ":") != addresses[2]


def test_phone_mentions_exclude_country_code():
    assert detect_pii("+44 20 7946 0958, +12125550187") == [
        ("phone", "20 7946 0958"),
        ("phone", "2125550187"),
    ]


def test_surrogates_are_consistent_across_formats_and_documents(spark):
    texts = [
        "Anna Keller|Ms. Keller|KELLER|+1 (212) 555-0187|Jo@example.com",
        "Peter Keller|Ольга Петрова|Иван Петров|212.555.0187|jo@example.com",
    ]
    first, second = (
        row[1].split("|")
        for row in sorted(run_pii_replacement(spark, enumerate(texts)))
    )
    given_name, surname = first[0].split()
    assert first[1:3] == [f"Ms. {surname}", surname.upper()] and surname != "Keller"
    assert given_name in GIVEN_NAMES["latin", "female"] and given_name != "Anna"
    assert second[0].split()[0] in GIVEN_NAMES["latin", "male"] and second[0].endswith(
        surname
    )
    assert second[1].split()[0] in GIVEN_NAMES["cyrillic", "female"]
    assert re.fullmatch(r"\w+ [А-Я][а-я]{3}ова", second[1]) and second[2].endswith("ов")
    assert re.sub(r"\D", "", first[3]) == "1" + second[3].replace(".", "")
    assert first[4].lower() == second[4] != "jo@example.com"


def test_surrogates_are_unique_and_avoid_real_values_in_dense_value_space(spark):
    values = [f"{letter}{vowel}" for letter in "bcdfghjklmnp" for vowel in "aeiou"]
    entities = create_df(
        spark, [("name", v) for v in values * 2], "kind string, value string"
    )
    assignments = rows_of(assign_surrogates(entities, SECRET_KEY))
    assert sorted(row[1] for row in assignments) == values
    assert len({row[2] for row in assignments} - set(values)) == len(values)
    assert all(
        propose_surrogate(SECRET_KEY, kind, value, n) == surrogate
        for kind, value, surrogate, n in assignments
    )


def test_retries_when_surrogate_collides_with_real_value(spark):
    colliding_value = propose_surrogate(SECRET_KEY, "ipv4", "192.0.2.17")
    texts = dict(
        row[:2]
        for row in run_pii_replacement(
            spark, [(1, "192.0.2.17"), (None, colliding_value)]
        )
    )
    assert (
        texts[1]
        == propose_surrogate(SECRET_KEY, "ipv4", "192.0.2.17", attempt=1)
        != colliding_value
    )


def test_handles_edge_case_rows_and_pii_at_end_of_long_text(spark):
    long_text = f"😀 {generate_text(random.Random(8), 100_000)} "
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (4, "x")]
    rows = run_pii_replacement(spark, [*clean_rows, (99, long_text + "192.0.2.17")])
    *other_rows, (_, text, count, spans) = sorted(rows)
    assert other_rows == [(*row, 0, []) for row in sorted(clean_rows)]
    assert text.startswith(long_text) and not text.endswith("192.0.2.17") and count == 1
    assert spans == [{"kind": "ipv4", "start": len(long_text), "end": len(text)}]


def test_empty_input_returns_no_rows(spark):
    assert run_pii_replacement(spark, []) == []


def test_query_replaces_only_pii(spark, data_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b(?:\d+\.){3}\d+\b"
    )
    originals = dict(read_sample_texts(data_dir))
    rows = rows_of(queries.surrogate_texts(spark, data_dir))
    assert len(rows) == len(originals) and any(row[2] for row in rows)
    for doc_id, text, count, _ in rows:
        assert not set(pii_pattern.findall(originals[doc_id])) & set(
            pii_pattern.findall(text)
        )
        assert (text == originals[doc_id]) == (count == 0)
