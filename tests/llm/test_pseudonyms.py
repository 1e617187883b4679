"""Pseudonyms keep formats and links; every personal value here is made up for the test."""

from __future__ import annotations

import re

import pytest

from trialstar.llm.pseudonyms import Pseudonyms, iban_digits, luhn_digit, pseudonymise

NAMES = Pseudonyms(b"test key")
VALUES = {
    "email": ["ann.34@mail7.example.com", "X_9+a@a-b.example.org"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "ssn": ["123-45-6789"],
    "ip": ["192.0.2.17", "8.8.8.8"],
    "phone": ["+1 (017) 555-7713", "212-555-0100", "+49 30 1234567", "(020) 7946 0958"],
    "iso_date": ["1999-02-28"],
    "local_date": ["3/4/1999", "25/12/2001", "31.01.1980"],
}
LEFT_ALONE = ["4111111111111112", "DE88370400440532013000", "000-45-6789", "666-45-6789", "256.1.1.1", "1.2.3",
              "1999-02-30", "13/13/1999", "1850-01-01", "version 3.0.1", "12 345", "a@b", "token4111111111111111",
              "0a4111111111111111ff", "", "no digits"]


@pytest.mark.parametrize(("kind", "value"), [(k, v) for k, values in VALUES.items() for v in values])
def test_values_change_within_their_format(kind, value):
    text = f"é {value}, and {value}!! x"
    new, found = NAMES.replace(text)
    first, second = re.fullmatch(r"é (.*), and (.*)!! x", new).groups()
    assert first == second != value
    assert [(f["kind"], text[f["start"]:f["end"]]) for f in found] == [(kind, value)] * 2
    assert NAMES.replace(new)[1], "the pseudonym is a valid value itself"
    assert Pseudonyms(b"other").replace(text)[0] != new
    if kind not in ("ip", "local_date"):
        assert re.sub("[A-Za-z]", "a", re.sub(r"\d", "9", first)) == re.sub("[A-Za-z]", "a", re.sub(r"\d", "9", value))


@pytest.mark.parametrize("text", LEFT_ALONE)
def test_invalid_values_stay(text):
    assert NAMES.replace(text) == (text, [])


@pytest.mark.parametrize(("day", "formats"), [
    ("2001-12-25", ["25/12/2001", "12/25/2001", "25.12.2001"]),
    ("1999-03-04", ["3/4/1999", "03/04/1999", "4.3.1999"]),
])
def test_a_day_has_one_pseudonym_in_every_format(day, formats):
    year, month, number = NAMES.replace(day)[0].split("-")
    for text in formats:
        assert sorted(map(int, re.findall(r"\d+", NAMES.replace(text)[0]))) == sorted(map(int, (year, month, number)))


def test_permutation_and_check_digits():
    for size in (1, 2, 10, 257):
        assert sorted(NAMES.permute(i, size, "x") for i in range(size)) == list(range(size))
    even = {NAMES.permute(i, 100, "y", lambda v: v % 2 == 0) for i in range(0, 100, 2)}
    assert even == set(range(0, 100, 2))
    assert luhn_digit("7992739871") == "3"
    assert iban_digits("GB", "WEST12345698765432") == "82"


def test_tables(spark):
    rows = [(1, "call 212-555-0100", 17), (None, None, None), (2, "", 0), (3, "212-555-0100", 12),
            (3, "212-555-0100", 12), (4, "x " * 50_000 + "8.8.8.8", 1)]
    docs = spark.createDataFrame(rows, "found long, text string, n_chars long")
    got = pseudonymise(docs, b"k", found_col="spans").collect()
    assert len(got) == len(rows)
    by_id = {r.found: r for r in got}
    assert by_id[1].text == "call " + by_id[3].text != rows[0][1]
    assert by_id[None].text is None and by_id[2].text == "" and len(by_id[4].spans) == 1
    assert pseudonymise(docs, b"k").columns == docs.columns
    assert pseudonymise(docs.limit(0), b"k").collect() == []
