"""Pseudonyms keep format and validity, link equal values and can be undone with the key.

All personal data and access tokens in this file are made up for the tests.
"""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeload.llm import pseudonyms as ps

KEY = b"test key"
VALUES = {"email": "ann.lee42@mail7.example.com", "card": "4539 1488 0343 6467", "date": "1984-02-29",
          "ip": "192.168.10.7", "phone": "+1 (212) 555-0199", "ssn": "219-09-9999",
          "iban": "GB82 WEST 1234 5698 7654 32", "token": "9233A8ECF7C5B09FE5949719B6B82BC4"}


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 10**20), st.data())
def test_permutation_has_an_inverse(size, data):
    x = data.draw(st.integers(0, size - 1))
    y = ps.permute(x, size, KEY, "t")
    assert 0 <= y < size and ps.permute(y, size, KEY, "t", back=True) == x


def test_small_domain_is_a_permutation():
    assert sorted(ps.permute(x, 97, KEY, "t") for x in range(97)) == list(range(97))


def test_every_kind_keeps_its_format():
    for kind, value in VALUES.items():
        new = ps.replacement(kind, value, KEY)
        assert new != value and re.sub(r"[A-Za-z0-9]", "x", new).count("x") >= 4
        if kind != "ip":
            assert re.sub(r"\d", "0", re.sub("[A-Za-z]", "a", new)).replace("a", "0") == \
                re.sub(r"\d", "0", re.sub("[A-Za-z]", "a", value)).replace("a", "0")
        assert ps.replacement(kind, new, KEY, back=True) == value, kind
    assert ps.luhn("".join(filter(str.isdigit, ps.replacement("card", VALUES["card"], KEY)))) == 0


def made_up(rng, kind):
    """A random valid value of a kind."""
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    if kind == "token":
        letters = rng.choice(["0123456789abcdef", "0123456789ABCDEF", "abcdef", "abcxyz", "aB3-_x/9"])
        return "".join(rng.choice(letters) for _ in range(rng.randrange(8, 14)))
    if kind == "email":
        return f"{rng.choice(['a', 'fee', 'J.Doe', 'x_9'])}{digits(2)}@{rng.choice(['cafe', 'b-1', 'Mail'])}.example.org"
    if kind == "date":
        y, m, d = rng.randrange(1900, 2100), rng.randrange(1, 13), rng.randrange(1, 29)
        return rng.choice([f"{y}-{m:02d}-{d:02d}", f"{d}/{m}/{y}", f"{d:02d}.{m:02d}.{y}", f"{m}/{d}/{y}", f"{m:02d}/{d}/{y}"])
    if kind == "ip":
        return ".".join(str(rng.randrange(256)) for _ in range(4))
    if kind == "card":
        body = digits(rng.choice([12, 15]))
        return body + str(-ps.luhn(body + "0") % 10)
    if kind == "iban":
        body = digits(rng.randrange(11, 18)) if rng.random() < 0.5 else "WEST" + digits(14)
        text = f"GB{98 - ps._iban_rest('GB00' + body):02d}{body}"
        return text.lower() if rng.random() < 0.3 else text
    return digits(3) + "-" + digits(2) + "-" + digits(4) if kind == "ssn" else rng.choice(
        [f"+49 30 {digits(4)} {digits(3)}", f"+4930{digits(6)}", f"({digits(3)}) {digits(3)}-{digits(4)}"])


@pytest.mark.parametrize("kind", ps.KINDS)
def test_values_of_a_kind_never_share_a_pseudonym(kind):
    rng = random.Random(kind)
    values = {made_up(rng, kind) for _ in range(2000)}
    new = {v: ps.replacement(kind, v, KEY) for v in values}
    assert None not in new.values() and all(len(v) == len(n) or kind == "ip" for v, n in new.items())
    assert len(set(new.values())) == len(values)
    assert all(ps.replacement(kind, n, KEY, back=True) == v for v, n in new.items())


def test_values_that_are_easy_to_miss():
    for text, value in (("password: correcthorsebattery", "correcthorsebattery"), ("born 5/7/1984", "5/7/1984"),
                        ("to de89370400440532013000 now", "de89370400440532013000"), ("call +493012345678", "3012345678")):
        new, found = ps.pseudonymise(text, KEY)
        assert value not in new and sum(found.values()) == 1 and len(new) == len(text), text
    upper, lower = (ps.replacement("iban", v, KEY) for v in ("DE89370400440532013000", "de89370400440532013000"))
    assert upper.lower() == lower


def test_invalid_values_stay():
    text = "order 4539148803436468, day 1984-02-30, host 999.1.1.1, version 1.2.3, year 2024"
    assert ps.pseudonymise(text, KEY) == (text, {})


def test_values_beside_other_numbers():
    card, iban = "4111 1111 1111 1111", "AT611904300234573201"
    for text, value in ((f"{card} 123", card), (f"{card} 12/26", card), (f"123 {card}", card),
                        ("4111111111111111 123", "4111111111111111"), (f"{iban} BIC GIBAATWWXXX", iban),
                        ("AT61 1904 3002 3457 3201 BIC", "AT61 1904 3002 3457 3201"),
                        ("password: somebody@example.com", "somebody@example.com")):
        new, found = ps.pseudonymise(text, KEY)
        assert value not in new and sum(found.values()) == 1, text
        assert len(new) == len(text)


def test_dates_with_the_month_first():
    for value in ("12/31/2023", "02/29/1984"):
        new, found = ps.pseudonymise(f"born {value}.", KEY)
        assert value not in new and found == {"date": 1}
        assert ps.pseudonymise(new, KEY, back=True)[0] == f"born {value}."
    assert ps.pseudonymise("02/30/2023 and 13/13/2023", KEY)[1] == {}


def test_documents(spark):
    text = "Mail {email}, card {card}; born {date}; from {ip}. Call {phone}! SSN {ssn}, token = \"{token}\"".format(**VALUES)
    rows = [(1, text, "a"), (2, "again " + text, "b"), (2, None, None), (None, "", "c"), (4, "plain", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Replaced string")
    got = ps.with_pseudonyms(docs, "k").collect()
    assert got[1]["text"] == "again " + got[0]["text"]
    assert not any(v in got[0]["text"] for v in VALUES.values()) and sum(got[0]["replaced"].values()) == 7
    assert [r["text"] for r in got[2:]] == [None, "", "plain"] and got[2]["replaced"] == {}
    assert ps.with_pseudonyms(docs.limit(0), "k").count() == 0
