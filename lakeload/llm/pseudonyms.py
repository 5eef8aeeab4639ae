"""Format-preserving pseudonyms for personal data.

Numbers, dates, addresses and access tokens are found by pattern and validated (check digits,
calendar, octets), then replaced by another valid value of the same format. The replacement is a
keyed permutation of all values of that format: a Feistel network over the number of values, with
cycle walking where the two halves span more than that. So equal values get equal pseudonyms in
every document, different values stay different, and with the key the original can be restored.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
KINDS = ("email", "token", "iban", "date", "ip", "phone", "ssn", "card")
_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Characters of an account number by country, its check digits included.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27,
    "BR": 29, "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28,
    "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23,
    "GL": 18, "GR": 27, "GT": 28, "HN": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21,
    "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28,
    "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22,
    "RU": 33, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25,
    "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20, "YE": 30}
# How card numbers are usually grouped in print.
CARD_GROUPS = ([4, 4, 4, 4], [4, 6, 5], [4, 6, 4])
_FIRST_DAY, _LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

PATTERN = re.compile(r"""
  (?P<email>[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
| (?:(?i:token|secret|password|passwd|pwd|api[ _-]?key|access[ _-]?key)\s*[:=]\s*["']?)
  (?P<token>[A-Za-z0-9+/_-]{8,})
| (?P<iban>\b(?i:[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)\b)
| (?<![0-9.])(?P<ip>[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![0-9]|\.[0-9])
| (?<![0-9-])(?P<date>[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9-])
| (?<![0-9-])(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])
| (?P<phone>\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?){2,5}(?![0-9])
   |(?<![0-9])(?:\([0-9]{3}\)[ ]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9]))
| (?<![0-9])(?P<card>[0-9](?:[ -]?[0-9]){12,18})(?![0-9])
""", re.VERBOSE)


def permute(value: int, size: int, key: bytes, tweak: str, back: bool = False) -> int:
    """The keyed permutation of ``range(size)`` named ``tweak``, or its inverse."""
    if size < 2:
        return value
    half = isqrt(size - 1) + 1
    width = (half.bit_length() + 7) // 8 + 8

    def noise(turn: int, x: int) -> int:
        text = f"{tweak}|{size}|{turn}|{x}".encode()
        out = b"".join(blake2b(text + bytes([i]), key=key, digest_size=64).digest()
                       for i in range(-(-width // 64)))
        return int.from_bytes(out[:width], "big") % half

    while True:
        left, right = divmod(value, half)
        for turn in (reversed(range(ROUNDS)) if back else range(ROUNDS)):
            if back:
                left, right = (right - noise(turn, left)) % half, left
            else:
                left, right = right, (left + noise(turn, right)) % half
        value = left * half + right
        if value < size:
            return value


def permute_characters(text: str, key: bytes, tweak: str, back: bool) -> str:
    """Replace letters and digits by others of their alphabets, as one number of mixed radix.

    The alphabets follow from the text. So the permutation is repeated until they follow from the result as
    well: texts of one class are permuted among themselves, and the way back reads the same alphabets.
    """
    alphabets = by_class(text)
    while True:
        value, size = 0, 1
        for c, letters in zip(text, alphabets):
            if letters:
                value, size = value * len(letters) + letters.index(c), size * len(letters)
        value = permute(value, size, key, tweak, back)
        out = []
        for c, letters in zip(reversed(text), reversed(alphabets)):
            if letters:
                value, at = divmod(value, len(letters))
                c = letters[at]
            out.append(c)
        text = "".join(reversed(out))
        if by_class(text) == alphabets:
            return text


def by_class(text: str) -> list[str]:
    """An alphabet for every letter and digit: hexadecimal digits if the whole text has no others."""
    for letters in (_DIGITS + "abcdef", _DIGITS + "ABCDEF"):
        if set(text) <= set(letters) and not text.isdigit():
            return [letters] * len(text)
    return [next((a for a in (_DIGITS, _UPPER, _LOWER) if c in a), "") for c in text]


def luhn(digits: str) -> int:
    """Luhn sum modulo ten of a number with its check digit; zero if it is valid."""
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10


def _iban_rest(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def _refill(form: str, plain: str) -> str:
    """Put the letters and digits of ``plain`` in the places they have in ``form``."""
    left = iter(plain)
    return "".join(next(left) if c.isalnum() else c for c in form)


def replacement(kind: str, text: str, key: bytes, back: bool = False) -> str | None:
    """The pseudonym of a value (``back``: the value of a pseudonym); null if it is not valid."""
    plain = "".join(c for c in text if c.isalnum())
    if kind == "email":
        # The last label stays, so the result is an address under an existing top-level name.
        head, dot, top = text.rpartition(".")
        return permute_characters(head, key, kind, back) + dot + top
    if kind == "token":
        return permute_characters(text, key, kind, back)
    if kind == "ip":
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in text.split(".")):
            return None
        number = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, kind, back)
        return ".".join(map(str, number.to_bytes(4, "big")))
    if kind == "date":
        return _other_date(text, key, back)
    if kind == "iban":
        body = plain[4:].upper()
        # One number can be written in either case; its pseudonym is the same but for the case.
        lower = plain[4:] != body
        if (lower and plain[4:] != body.lower()) or _iban_rest(plain) != 1 or not 2 <= int(plain[2:4]) <= 98:
            return None
        country = plain[:2].upper()
        body = permute_characters(body, key, kind + country, back)
        check = 98 - _iban_rest(country + "00" + body)
        return _refill(text, f"{plain[:2]}{check:02d}{body.lower() if lower else body}")
    if kind == "card":
        if luhn(plain) or len(set(plain)) == 1:
            return None
        while True:
            body = permute_characters(plain[:-1], key, kind, back)
            plain = body + str(-luhn(body + "0") % 10)
            if len(set(plain)) > 1:
                return _refill(text, plain)
    # Phone numbers keep their country code, which no sign may part from the rest.
    run = len(re.match(r"\+?[0-9]*", text)[0]) - 1 if text[0] == "+" else 0
    keep = run if run <= 3 else 2
    if kind == "phone" and len(plain) - keep < 6:
        return None
    return _refill(text, plain[:keep] + permute_characters(plain[keep:], key, kind, back))


def _other_date(text: str, key: bytes, back: bool) -> str | None:
    """Another day in the same form: order, signs and number of digits."""
    signs = re.findall("[^0-9]", text)
    numbers = text.split(signs[0]) if signs[0] == signs[1] else re.split("[^0-9]", text)
    widths = [len(n) for n in numbers]
    # The month leads where the second number can only be a day.
    month_first = signs[0] != "-" and int(numbers[1]) > 12
    order = (0, 1, 2) if signs[0] == "-" else (2, 0, 1) if month_first else (2, 1, 0)
    try:
        day = dt.date(*[int(numbers[i]) for i in order]).toordinal()
    except ValueError:
        return None
    if not _FIRST_DAY <= day <= _LAST_DAY:
        return None
    while True:
        day = permute(day - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, key, "date", back) + _FIRST_DAY
        new = dt.date.fromordinal(day)
        parts = dict(zip(order, (new.year, new.month, new.day)))
        out = [f"{parts[i]:0{widths[i]}d}" for i in range(3)]
        # So that the pseudonym is read in the same order again, and is as long.
        if [len(n) for n in out] == widths and (not month_first or new.day > 12):
            return out[0] + signs[0] + out[1] + signs[1] + out[2]


def parts_to_try(kind: str, text: str) -> list[tuple[int, int]]:
    """Spans of a match that can be the value, likely ones first: numbers behind or before it, such as
    a card's expiry date, may have been taken for a part of it."""
    spans = [(0, len(text))]
    if kind == "iban":
        ends = [i + 1 for i, c in enumerate(text) if c.isalnum()]
        length = IBAN_LENGTHS.get(text[:2].upper(), len(ends))
        spans += [(0, ends[length - 1])] if length < len(ends) else []
    if kind == "card":
        groups = [m.span() for m in re.finditer("[0-9]+", text)]
        sizes = [b - a for a, b in groups]
        inner = [(sizes[i:j] not in CARD_GROUPS and j - i > 1, i, -j) for i in range(len(groups))
                 for j in range(i + 1, len(groups) + 1) if 13 <= sum(sizes[i:j]) <= 19]
        spans += [(groups[i][0], groups[-j - 1][1]) for _, i, j in sorted(inner)]
    return spans


def pseudonymise(text: str, key: bytes, back: bool = False) -> tuple[str, dict[str, int]]:
    """The text with every valid value replaced, and the number of replacements by kind.

    Where a match is not valid, its parts are tried, and the search goes on behind its first
    character. ``back`` restores values; where other digits adjoin a number, its borders can be read
    differently then.
    """
    found: dict[str, int] = {}
    # Every kind has a digit, an at sign or the sign before a secret.
    match = PATTERN.search(text) if _ANY.search(text) else None
    out, done = [], 0
    while match:
        kind, next_at = match.lastgroup, match.start() + 1
        for a, b in parts_to_try(kind, match[kind]):
            new = replacement(kind, match[kind][a:b], key, back)
            if new is not None:
                found[kind] = found.get(kind, 0) + 1
                out += [text[done:match.start(kind) + a], new]
                done = next_at = match.start(kind) + b
                break
        match = PATTERN.search(text, next_at)
    return "".join([*out, text[done:]]), found


_ANY = re.compile(r"[0-9@:=]")


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``replaced``: counts by kind (a map).

    Other columns pass unchanged (``replaced`` takes the place of one of that name, in any case).
    A null text stays null and an empty one empty, both with an empty map; repeated rows give
    equal results; an empty table gives no rows.
    """
    secret = blake2b(key.encode(), digest_size=32).digest()
    rest = [c for c in docs.columns if c.lower() not in ("text", "replaced")]
    names = [*rest, "text", "replaced"]
    rows = docs.select(*[F.col(f"`{c}`") for c in rest], F.col("text").cast("string").alias("text"))
    schema = rows.withColumn("replaced", F.lit(None).cast("map<string,int>")).schema

    def swap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text in batch.column(len(rest)):
                text = text.as_py()
                new, found = (None, {}) if text is None else pseudonymise(text, secret)
                texts.append(new)
                counts.append(list(found.items()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()),
                 pa.array(counts, pa.map_(pa.string(), pa.int32()))], names=names)

    return rows.mapInArrow(swap, schema)
