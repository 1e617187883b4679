"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

Each kind of value has a format with a known number of members: all card
numbers of 16 digits with a right check digit, all days of two centuries, and so
on.  A value that passes its kind's validation is turned into its number within
the format, that number is permuted by a keyed Feistel network, and the result
is written in the same format again.  A permutation never maps two values to
one, and the same key always maps a value alike, so equal values stay linked
across documents while nobody without the key can tell what they were.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import blake2b
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialstar.llm.tables import slices, with_columns

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

EMAIL = r"(?P<email>(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}+)"
#: Numbers and dates; each is validated further by the function of its name in ``Pseudonyms``.
NUMBERS = r"""
    (?P<iban>(?<!\w)[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?:[ ][A-Z0-9]{4}){2,7}(?:[ ][A-Z0-9]{1,3})?)(?!\w))
  | (?P<iso_date>(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-]))
  | (?P<local_date>(?<![\w./])\d{1,2}(?P<mark>[./])\d{1,2}(?P=mark)\d{4}(?![\w/]))
  | (?P<card>(?<![\w-])(?:\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-]))
  | (?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))
  | (?P<ip>(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d))
  | (?P<phone>(?<![\w-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]\d{3,4}(?![\w-])
      | (?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?![\w-]))
"""
_NUMBERS = re.compile(NUMBERS, re.VERBOSE | re.ASCII)
_ALL = re.compile(EMAIL + "|" + NUMBERS, re.VERBOSE | re.ASCII)
_HINT = re.compile("[0-9@]")
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def luhn_digit(payload: str) -> str:
    """The check digit that completes a card number."""
    digits = [int(c) for c in reversed(payload)]
    doubled = sum(d * 2 - 9 * (d > 4) for d in digits[::2])
    return str(-(doubled + sum(digits[1::2])) % 10)


def iban_digits(country: str, account: str) -> str:
    """The two check digits of an account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def refill(shape: str, characters: str) -> str:
    """``shape`` with its letters and digits replaced by ``characters`` in order."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in shape)


class Pseudonyms:
    """Maps values under one key; a method gives None for what is no valid value of its kind."""

    def __init__(self, key: bytes):
        self.key = blake2b(key).digest()

    def permute(self, value: int, size: int, kind: str, allowed: Callable[[int], bool] = lambda _: True) -> int:
        """Another number below ``size`` (a permutation of the allowed numbers)."""
        half = max(1, -(-(size - 1).bit_length() // 2))
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for turn in range(ROUNDS):
                digest = blake2b(f"{kind}/{size}/{turn}/{right}".encode(), key=self.key).digest()
                left, right = right, left ^ int.from_bytes(digest, "little") & mask
            value = left << half | right
            # Results outside the format go round again until one is inside.
            if value < size and allowed(value):
                return value

    def characters(self, text: str, kind: str) -> str:
        """Digits to digits, small letters to small ones, capitals to capitals; the rest stays."""
        alphabets = [next((a for a in _ALPHABETS if c in a), c) for c in text]
        value, size = 0, 1
        for c, alphabet in zip(text, alphabets, strict=True):
            value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
        value = self.permute(value, size, kind) if size > 1 else 0
        out = []
        for alphabet in reversed(alphabets):
            value, at = divmod(value, len(alphabet))
            out.append(alphabet[at])
        return "".join(reversed(out))

    def email(self, text: str) -> str:
        """Name and domain change separately, so addresses of one domain keep a common one."""
        name, _, domain = text.partition("@")
        host, _, top = domain.rpartition(".")
        return f"{self.characters(name, 'name')}@{self.characters(host.lower(), 'host')}.{top}"

    def card(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if luhn_digit(digits[:-1]) != digits[-1] or not int(digits):
            return None
        payload = self.characters(digits[:-1], "card")
        return refill(text, payload + luhn_digit(payload))

    def iban(self, text: str) -> str | None:
        plain = text.replace(" ", "")
        if not 15 <= len(plain) <= 34 or iban_digits(plain[:2], plain[4:]) != plain[2:4]:
            return None
        account = self.characters(plain[4:], "iban")
        return refill(text, plain[:2] + iban_digits(plain[:2], account) + account)

    def ssn(self, text: str) -> str | None:
        area, group, serial = map(int, text.split("-"))
        valid = lambda v: 0 < v // 10**6 < 900 and v // 10**6 != 666 and v // 10**4 % 100 > 0 and v % 10**4 > 0
        value = area * 10**6 + group * 10**4 + serial
        return refill(text, f"{self.permute(value, 9 * 10**8, 'ssn', valid):09d}") if valid(value) else None

    def ip(self, text: str) -> str | None:
        parts = text.split(".")
        if any(int(p) > 255 or len(p) > 1 and p[0] == "0" for p in parts):
            return None
        value = self.permute(int.from_bytes(map(int, parts)), 1 << 32, "ip")
        return ".".join(map(str, value.to_bytes(4)))

    def phone(self, text: str) -> str | None:
        """The country code stays."""
        if not 9 <= sum(c.isdigit() for c in text) <= 15:
            return None
        code = re.match(r"\+\d{1,3}(?=\D)|\+\d\d|", text)[0]
        digits = re.sub(r"\D", "", text[len(code):])
        return code + refill(text[len(code):], self.characters(digits, "phone"))

    def _day(self, year: int, month: int, day: int) -> date | None:
        """The day's pseudonym, the same in every format.

        A day after the 12th, which no format takes for a month, gets another such day.
        """
        try:
            value = date(year, month, day).toordinal() - FIRST_DAY
        except ValueError:
            return None
        size = LAST_DAY - FIRST_DAY + 1
        if not 0 <= value < size:
            return None
        alike = lambda v: (date.fromordinal(v + FIRST_DAY).day > 12) == (day > 12)
        return date.fromordinal(self.permute(value, size, "day", alike) + FIRST_DAY)

    def iso_date(self, text: str) -> str | None:
        found = self._day(*map(int, text.split("-")))
        return found and found.isoformat()

    def local_date(self, text: str) -> str | None:
        """Day first with dots; with slashes month first, unless the first number is no month."""
        mark = "." if "." in text else "/"
        parts = text.split(mark)
        first, second, year = map(int, parts)
        day_first = mark == "." or first > 12
        found = self._day(year, *((second, first) if day_first else (first, second)))
        if found is None:
            return None
        width = min(len(parts[0]), len(parts[1]))
        order = (found.day, found.month) if day_first else (found.month, found.day)
        return mark.join([*(f"{n:0{width}d}" for n in order), str(found.year)])

    def replace(self, text: str | None) -> tuple[str | None, list[dict]]:
        """The text with pseudonyms, and the kind and offsets of each value in the given text."""
        if not text or not _HINT.search(text):
            return text, []
        ends, parts, found = [0], [], []
        for match in (_ALL if "@" in text else _NUMBERS).finditer(text):
            kind = next(k for k, v in match.groupdict().items() if v is not None and k not in ("mark", "gap"))
            new = getattr(self, kind)(match[0])
            if new is not None:
                found.append({"kind": kind, "start": match.start(), "end": match.end()})
                parts.append(new)
                ends += match.span()
        kept = [text[a:b] for a, b in pairwise([*ends, len(text)])][::2]
        return "".join(x for pair in zip(kept, [*parts, ""], strict=True) for x in pair), found


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text", found_col: str | None = None) -> DataFrame:
    """``docs``, all columns and rows, with the personal values in ``text_col`` replaced.

    Covers e-mail and IPv4 addresses, telephone, card, bank account and social security
    numbers, and dates.  Numbers that fail their check digits or ranges stay as
    they are, and so do null and empty texts.  ``found_col`` adds a list of what was
    replaced: ``kind`` and the character offsets ``start`` and ``end`` in the given text;
    a column of that name is replaced.
    """
    docs = docs.drop(found_col) if found_col else docs
    at = docs.columns.index(text_col)
    rows = docs.withColumn(text_col, F.col(text_col).cast("string"))
    extra = f"`{found_col}` array<struct<kind:string,start:long,end:long>>" if found_col else ""
    schema = with_columns(rows, extra) if extra else rows.schema
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Pseudonyms(key)
        for batch in slices(batches):
            new = [names.replace(t) for t in batch.column(at).to_pylist()]
            columns, titles = list(batch.columns), list(batch.schema.names)
            columns[at] = pa.array([t for t, _ in new], columns[at].type)
            if found_col:
                columns.append(pa.array([f for _, f in new], span))
                titles.append(found_col)
            yield pa.RecordBatch.from_arrays(columns, titles)

    return rows.mapInArrow(run, schema)
