"""Keyed pseudonyms for personal data, in the format of what they replace.

A value's digits or letters are read as one number below the count of values of that format, and a Feistel
network under the key permutes those numbers. So a value has one pseudonym in all documents, different values
have different ones, and check digits and calendar dates stay valid.
"""

from __future__ import annotations

import re
import secrets
import string
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from ipaddress import IPv6Address
from unicodedata import category

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm.batches import chunks, passed_on, with_carried

BATCH_BYTES = 8_000_000
ROUNDS = 8
_KINDS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
#: Characters of an IBAN by country.
_IBAN_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_FIRST_DAY, _DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()


def permuted(value: int, size: int, key: bytes, format_name: str) -> int:
    """The keyed permutation of the numbers below `size`, one for each format name."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1
    while True:  # numbers beyond the size are permuted again until one falls below it
        left, right = value >> half, value & mask
        for step in range(ROUNDS):
            data = f"{format_name}:{step}:{right}".encode()
            left, right = right, left ^ int.from_bytes(blake2b(data, key=key, digest_size=64).digest(), "little") & mask
        value = left << half | right
        if value < size:
            return value


@lru_cache(maxsize=10_000)
def _letters_like(c: str) -> str:
    """Beyond ASCII: the letters or digits of the same script and case, by blocks of 256 characters; the sign itself for others."""
    if c.isascii() or not c.isalnum():
        return c
    block = (chr(n) for n in range(max(128, ord(c) & ~255), (ord(c) | 255) + 1))
    return "".join(other for other in block if category(other) == category(c))


def _characters(text: str, key: bytes, format_name: str, kinds: tuple[str, ...] = _KINDS) -> str:
    """Each character replaced by one of its kind, letters of any script included; signs stay."""
    own = [next((s for s in kinds if c in s), None) or _letters_like(c) for c in text]
    value, size = 0, 1
    for c, s in zip(text, own, strict=True):
        value, size = value * len(s) + s.index(c), size * len(s)
    value = permuted(value, size, key, f"{format_name}:{'.'.join(s[0] if len(s) > 62 or not s.isascii() else str(len(s)) for s in own)}")
    found = []
    for s in reversed(own):
        value, at = divmod(value, len(s))
        found.append(s[at])
    return "".join(reversed(found))


def _into(template: str, digits: str) -> str:
    """The template with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in template)


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def _luhn_digit(digits: str) -> str:
    """The check digit that payment card numbers end in."""
    doubled = (int(d) * 2 if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = _digits(text)
    if _luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    own = _characters(digits[:-1], key, "card")
    return _into(text, own + _luhn_digit(own))


def _iban_rest(country: str, checks: str, account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account + country + checks)) % 97


def _is_iban(plain: str) -> bool:
    return _iban_rest(plain[:2], plain[2:4], plain[4:]) == 1


def _iban_end(text: str) -> int:
    """Where the IBAN that the text starts with ends, as words in capitals or numbers may follow it."""
    size = _IBAN_SIZES.get(text[:2])
    for end in sorted((m.end() for m in re.finditer(r"\w+", text)), reverse=True):
        plain = text[:end].replace(" ", "")
        if len(plain) == size or (size is None and len(plain) >= 12 and _is_iban(plain)):
            return end
    return len(text)


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    if not _is_iban(plain):
        return None
    account = _characters(plain[4:], key, "iban" + plain[:2])
    rest = iter(f"{plain[:2]}{98 - _iban_rest(plain[:2], '00', account):02d}{account}")
    return "".join(c if c == " " else next(rest) for c in text)


def _social(text: str, key: bytes) -> str | None:
    valid = lambda d: d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"
    digits = _digits(text)
    if not valid(digits):
        return None
    digits = _characters(digits, key, "social")
    while not valid(digits):
        digits = _characters(digits, key, "social")
    return _into(text, digits)


def _phone(text: str, key: bytes) -> str | None:
    code = re.match(r"\+\d{1,3}(?=\D)|", text)[0]  # the country stays
    return code + _into(text[len(code) :], _characters(_digits(text[len(code) :]), key, "phone"))


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    value = permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _long_address(text: str, key: bytes) -> str | None:
    if sum(map(bool, text.split(":"))) < 3:  # too short to tell from other uses of colons
        return None
    try:
        value = int(IPv6Address(text))
    except ValueError:
        return None
    return str(IPv6Address(permuted(value, 1 << 128, key, "ip6")))


def _date(text: str, key: bytes) -> str | None:
    numbers = [int(n) for n in re.findall(r"\d+", text)]
    for year, month, day in ((0, 1, 2),) if numbers[0] > 99 else ((2, 1, 0), (2, 0, 1)):
        try:
            at = date(numbers[year], numbers[month], numbers[day]).toordinal() - _FIRST_DAY
        except ValueError:
            continue
        if 0 <= at < _DAYS:
            new = date.fromordinal(_FIRST_DAY + permuted(at, _DAYS, key, "date"))
            parts = {year: f"{new.year:04d}", month: f"{new.month:02d}", day: f"{new.day:02d}"}
            return _into(re.sub(r"\d+", lambda m: "0" * max(2, len(m[0])), text), parts[0] + parts[1] + parts[2])
    return None


def _email(text: str, key: bytes) -> str | None:
    name, _, host = text.rpartition("@")
    return f"{_characters(name, key, 'email')}@{host}"


def _secret(text: str, key: bytes) -> str | None:
    hexadecimal = next((h for h in ("0123456789abcdef", "0123456789ABCDEF") if set(text) <= set(h)), None)
    return _characters(text, key, "secret", (hexadecimal,) if hexadecimal else _KINDS)


#: What is looked for, in this order; what one finds, later ones leave alone.
FORMATS: dict[str, tuple[re.Pattern[str], Callable[[str, bytes], str | None]]] = {
    "secret": (re.compile(r"(?i)(?:token|secret|password|api[_-]?key)\"?\s?[=:]\s?[\"']?([\w+/-]{16,}|(?=[\w+/-]*\d)[\w+/-]{8,})"), _secret),
    # Access keys of well-known services, by how they begin.
    "access key": (re.compile(r"(?<!\w)(?:AKIA|gh[pousr]_|sk-|xox[bp]-)([\w-]{16,})", re.ASCII), _secret),
    "email": (re.compile(r"([\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"), _email),
    "iban": (re.compile(r"\b(?=([A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b)"), _iban),
    "card": (re.compile(r"(?<![\w.-])(\d{13,19}|\d{4}([ -])\d{4}\2\d{4}\2\d{4}|\d{4}([ -])\d{6}\3\d{5})(?![\w-]|\.\d)", re.ASCII), _card),
    "phone": (
        re.compile(
            r"(?<![\w.-])((?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d{1,3}(?:[ .-]?\(?\d{1,4}\)?){2,5}|0\d{2,4}[ /-]\d{6,8})(?![\w-]|\.\d)",
            re.ASCII,
        ),
        _phone,
    ),
    "social": (re.compile(r"(?<![\w.-])(\d{3}-\d{2}-\d{4})(?![\w-])", re.ASCII), _social),
    "ip": (re.compile(r"(?<![\w.])((?:\d{1,3}\.){3}\d{1,3})(?!\w|\.\d)", re.ASCII), _address),
    "ip6": (re.compile(r"(?<![\w:.])([0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7})(?![\w:])", re.ASCII), _long_address),
    "date": (re.compile(r"(?<![\w./-])(\d{4}-\d{2}-\d{2}|\d{1,2}([./])\d{1,2}\2\d{4})(?![\w/-]|\.\d)", re.ASCII), _date),
}
_NUMBER = re.compile(r"[0-9@]")


def replace_personal_data(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms, and how many values they replaced."""
    found: list[tuple[int, int, str]] = []
    numbers, named = _NUMBER.search(text), "=" in text or ":" in text
    for name, (pattern, pseudonym) in FORMATS.items():
        needed = {"secret": named, "email": "@" in text, "access key": "_" in text or "-" in text or "AKIA" in text, "ip6": ":" in text}
        if not needed.get(name, numbers):  # characters that the format needs
            continue
        for match in pattern.finditer(text):
            first, past = match.span(1)
            if name == "iban":
                past = first + _iban_end(match[1])
            if all(past <= a or b <= first for a, b, _ in found) and (new := pseudonym(text[first:past], key)) is not None:
                found.append((first, past, new))
    parts, at = [], 0
    for first, past, new in sorted(found):
        parts += [text[at:first], new]
        at = past
    return "".join([*parts, text[at:]]), len(found)


def pseudonymise(documents: DataFrame, key: bytes, carry: str | None = None) -> DataFrame:
    """doc_id, text with pseudonyms, and replaced, the number of values that they stand for; a row for each input row.

    `documents` has doc_id and text; of the other columns, the one named by `carry` is returned too. Replaced are payment cards, IBANs, social security
    numbers, phone numbers, IP addresses, dates, e-mail names and credentials, in letters of any script; numbers that fail their format's
    check (digits, ranges, calendar) stay as they are. Null texts stay null. The key, of up to 64 bytes, links
    equal values for as long as it is used.
    """

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", BATCH_BYTES):
            rows = [(None, 0) if t is None else replace_personal_data(t, key) for t in batch.column("text").to_pylist()]
            texts, counts = zip(*rows, strict=True)
            columns, names = passed_on(batch)
            columns += [pa.array(texts, pa.string()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "text", "replaced"])

    rows, schema = with_carried(documents, carry)
    return rows.mapInArrow(replace, schema + "text string, replaced long")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms under a new key, which links equal values within this result only."""
    return pseudonymise(spark.read.parquet(f"{folder}/documents.parquet"), secrets.token_bytes(32))
