"""Personal data replaced by pseudonyms of the same format.

E-mail and IPv4 addresses, phone, card, bank account and social security
numbers and birth-style dates are found by pattern and checked: card numbers by
their check digit, account numbers by their remainder, dates by the calendar.
Digits beside a card number, such as its expiry date, are told apart by the
check digit.
Each is then permuted within its format by a Feistel network with a secret
key: a card number becomes another valid card number, a date another date.
Equal values give equal pseudonyms in every document, so records stay linked,
and different values never meet.
"""

from __future__ import annotations

import datetime
import hashlib
import math
import os
import re
import secrets
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labflow.sources.tables import table_path

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

# Looked for in this order at each place of the text.
PATTERN = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<account>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<date>(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?![\d/-]|\.\d))"
    r"|(?P<address>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))"
    r"|(?P<social>(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-]))"
    r"|(?P<card>(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-]))"
    r"|(?P<phone>(?<![\w+])(?:\+\d(?:[ .-]?\(?\d\)?){7,14}(?![\d-])|(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}(?![\d-])"
    r"|0\d(?: \d\d){4}(?! ?\d)|0\d{2,4}[ /-]\d{5,8}(?![\d-])))",
    re.ASCII,
)
_CARD = re.compile(r"\d(?:[ -]?\d){12,18}(?![\d-])", re.ASCII)
# After other digits, a card number begins with a group of four or more.
_CARD_START = re.compile(r"(?<= )\d{4}", re.ASCII)
_GROUP_END = re.compile(r"\d(?!\d)", re.ASCII)
# Country codes of one and two digits; all others have three.
_COUNTRY = re.compile(
    r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
)
# Every match holds one of these; texts and stretches without them are passed over.
_TELLTALE = re.compile(r"[0-9@]")


def permuted(value: int, size: int, key: bytes, valid: Callable[[int], bool] = lambda _: True) -> int:
    """A keyed permutation of the valid numbers below ``size``.

    The network works on pairs of digits in a base whose square reaches
    ``size``. Results outside the valid numbers are permuted again until one
    is valid, which keeps the mapping one to one.
    """
    base = max(2, math.isqrt(size - 1) + 1)
    while True:
        left, right = divmod(value, base)
        for i in range(ROUNDS):
            digest = hashlib.blake2b(b"%d:%d:%d" % (i, size, right), key=key, digest_size=16).digest()
            left, right = right, (left + int.from_bytes(digest, "big")) % base
        value = left * base + right
        if value < size and valid(value):
            return value


def check_digit(digits: str) -> str:
    """The digit that completes a card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-1::-2])
    return str(-(doubled + sum(map(int, digits[-2::-2]))) % 10)


def _account_remainder(account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _fill(pattern: str, characters: str, where: Callable[[str], bool]) -> str:
    """``pattern`` with the characters that ``where`` accepts replaced in turn."""
    rest = iter(characters)
    return "".join(next(rest) if where(c) else c for c in pattern)


def _permuted_characters(text: str, key: bytes) -> str:
    """Digits become digits, small letters small letters and capitals capitals; all others stay."""
    kinds = {"0": 10, "a": 26, "A": 26}
    kind = lambda c: "0" if "0" <= c <= "9" else "a" if "a" <= c <= "z" else "A" if "A" <= c <= "Z" else None
    changing = [(c, kind(c)) for c in text if kind(c)]
    size = math.prod(kinds[k] for _, k in changing)
    if size == 1:
        return text
    value = 0
    for c, k in changing:
        value = value * kinds[k] + ord(c) - ord(k)
    shape = "".join(k for _, k in changing).encode()
    value = permuted(value, size, hashlib.blake2b(shape, key=key, digest_size=32).digest())
    out = []
    for _, k in reversed(changing):
        value, c = divmod(value, kinds[k])
        out.append(chr(ord(k) + c))
    return _fill(text, "".join(reversed(out)), kind)


def _email(text: str, key: bytes) -> str:
    # The top-level domain stays, so the result still reads as an address.
    name, _, top = text.rpartition(".")
    return f"{_permuted_characters(name, key)}.{top}"


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if check_digit(digits[:-1]) != digits[-1]:
        return None
    body = len(digits) - 1
    # The first digit names the kind of card.
    new = digits[0] + str(permuted(int(digits[1:-1]), 10 ** (body - 1), key)).zfill(body - 1)
    return _fill(text, new + check_digit(new), str.isdigit)


def _number(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    return _fill(text, str(permuted(int(digits), 10 ** len(digits), key)).zfill(len(digits)), str.isdigit)


def _phone(text: str, key: bytes) -> str:
    """The country code stays, and the number after it begins with 0 or 1 only if it did before.

    A number gets the same pseudonym however its digits are grouped.
    """
    digits = re.sub(r"\D", "", text)
    country = _COUNTRY.match(digits).group() if text[0] == "+" else ""
    digits = digits[len(country):]
    dials = digits[0] >= "2"
    valid = lambda v: (v >= 2 * 10 ** (len(digits) - 1)) == dials
    new = str(permuted(int(digits), 10 ** len(digits), key, valid)).zfill(len(digits))
    return _fill(text, country + new, str.isdigit)


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    new = permuted(int.from_bytes(bytes(parts), "big"), 2**32, key)
    return ".".join(map(str, new.to_bytes(4, "big")))


def _date(text: str, key: bytes) -> str | None:
    sign = re.search(r"\D", text).group()
    form = "%Y-%m-%d" if sign == "-" else f"%d{sign}%m{sign}%Y"
    for form in (form, form.replace("%d", "%_").replace("%m", "%d").replace("%_", "%m")):
        try:
            day = datetime.datetime.strptime(text, form).toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            new = datetime.date.fromordinal(FIRST_DAY + permuted(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key))
            return new.strftime(form)
    return None


def _account(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    if not 15 <= len(plain) <= 34 or _account_remainder(plain) != 1:
        return None
    body = _permuted_characters(plain[4:], key)
    check = 98 - _account_remainder(plain[:2] + "00" + body)
    return _fill(text, f"{plain[:2]}{check:02d}{body}", str.isalnum)


REPLACE = {
    "email": _email, "account": _account, "date": _date, "address": _address,
    "social": _number, "card": _card, "phone": _phone,
}


def _card_among_digits(text: str, start: int, end: int, key: bytes) -> tuple[int, int, str] | None:
    """Start, end and pseudonym of the first card number that begins in ``text[start:end]`` and is made of whole groups.

    The longest one is preferred. A last group that goes on as an address or a
    date is no part of it, unless nothing shorter fits.
    """
    for first in (start, *(m.start() for m in _CARD_START.finditer(text, start + 1, end))):
        if not (digits := _CARD.match(text, first)):
            continue
        ends = [m.end() for m in _GROUP_END.finditer(text, first, digits.end())][::-1]
        if _goes_on(text, digits.end()):
            ends = ends[1:] + ends[:1]
        for last in ends:
            if _CARD.fullmatch(text, first, last) and (new := _card(text[first:last], key)):
                return first, last, new
    return None


def _goes_on(text: str, end: int) -> bool:
    return text[end : end + 1] in (".", "/") and text[end + 1 : end + 2].isdigit()


def pseudonymised(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with pseudonyms in place of personal data, and the kinds replaced, in order."""
    kinds: list[str] = []
    if not _TELLTALE.search(text):
        return text, kinds
    keys = {kind: hashlib.blake2b(kind.encode(), key=key, digest_size=32).digest() for kind in REPLACE}

    parts, done, at = [], 0, 0
    while match := PATTERN.search(text, at):
        kind, (start, at) = match.lastgroup, match.span()
        if kind == "card":
            found = _card_among_digits(text, start, at, keys[kind])
            if found is None:
                # The last group may begin an address or a date.
                if _goes_on(text, at) and " " in match.group():
                    at = text.rindex(" ", start, at)
                continue
            start, at, new = found
        else:
            new = REPLACE[kind](match.group(), keys[kind])
            if new is None:
                continue
        parts += text[done:start], new
        done = at
        kinds.append(kind)
    return "".join([*parts, text[done:]]), kinds


def with_pseudonyms(text: Column, key: str) -> Column:
    """A struct of the new ``text`` and the ``kinds`` of data replaced in it. A null text stays null, without kinds.

    ``key`` is the secret of at most 64 bytes; the same key gives the same
    pseudonyms in every run.
    """
    secret = key.encode()

    @F.arrow_udf("text string, kinds array<string>")
    def replaced(texts: pa.Array) -> pa.Array:
        rows = [(None, []) if t is None else pseudonymised(t, secret) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(pa.string()))], ["text", "kinds"]
        )

    return replaced(text.cast("string"))


def secret_key() -> str:
    """The secret in the environment variable PSEUDONYM_KEY, or a random one.

    A random one serves for one run alone: nobody can undo its pseudonyms, but
    those of two runs have nothing in common.
    """
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, sf_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by linked pseudonyms, and what was replaced."""
    key = key or secret_key()
    documents = spark.read.parquet(table_path(sf_dir, "documents"))
    done = documents.select("doc_id", with_pseudonyms(F.col("text"), key).alias("new"))
    return done.select("doc_id", "new.text", F.size("new.kinds").cast("long").alias("n_replaced"), F.array_distinct("new.kinds").alias("kinds"))
