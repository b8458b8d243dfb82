"""Pseudonyms for personal data that keep the format and the links.

Card, bank account, social security and phone numbers, IP addresses, dates, mail
addresses and access keys are found by their form and checked; what fails its check (a card number
with a wrong check digit, a date that does not exist) is no personal value and stays.
Each value is permuted within its own format by a keyed Feistel network: a card
number becomes another valid card number of that length, a date another date. The
permutation depends on the key alone, so equal values get equal pseudonyms in all
documents, and different values different ones.
"""

from __future__ import annotations

import hashlib
import re
from calendar import isleap
from collections import Counter
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10
KINDS = ("card", "phone", "ip", "date", "mail", "key", "iban", "ssn")

# The parts of a mail address after the @, and before it from right to left.
_MAIL_SERVER = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
_MAIL_NAME_BACKWARDS = re.compile(r"[A-Za-z0-9._%+-]*[A-Za-z0-9]")
_NUMBERS = re.compile(
    r"""(?<![\w.@-])(?:
      (?P<key>(?=[0-9a-fA-F]*[0-9])[0-9a-fA-F]{32,128})
    | (?P<iban>[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)
    | (?P<ssn>\d{3}-\d{2}-\d{4})
    | (?P<date>\d{4}-\d{2}-\d{2} | \d{1,2}(?P<dot>[./])\d{1,2}(?P=dot)\d{4})
    | (?P<ip>\d{1,3}(?:\.\d{1,3}){3})
    | (?P<card>\d{13,19} | \d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7} | 3\d{3}[ -]\d{6}[ -]\d{5})
    | (?P<phone>(?:\+\d{1,3}[ .-]?)(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}
        | \(\d{3}\)[ ]?\d{3}-\d{4} | \d{3}-\d{3}-\d{4})
    )(?!\w|[.-]\d)""",
    re.VERBOSE,
)
_RADIX = {c: (10, "0123456789", i) for i, c in enumerate("0123456789")} | {
    c: (26, letters, i) for letters in ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") for i, c in enumerate(letters)
}
_FIRST_YEAR, _YEARS = 1900, 200
# Country calling codes of two digits; those that begin with 1 or 7 have one, and all others three.
_TWO_DIGIT_CODES = frozenset(
    "20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 "
    "81 82 84 86 90 91 92 93 94 95 98".split()
)


def permuted(symbols: list[int], radices: list[int], key: bytes, kind: str) -> list[int]:
    """A keyed permutation of all symbol lists with these radices (at most 65536 each)."""
    half = len(symbols) // 2
    symbols = list(symbols)
    for turn in range(ROUNDS):
        changed, fixed = (slice(0, half), slice(half, None)) if turn % 2 else (slice(half, None), slice(0, half))
        message = f"{kind}|{radices}|{turn}|{symbols[fixed]}".encode()
        noise = hashlib.shake_256(len(key).to_bytes(4, "big") + key + message).digest(4 * len(symbols[changed]))
        symbols[changed] = [
            (s + int.from_bytes(noise[4 * i : 4 * i + 4], "big")) % radix
            for i, (s, radix) in enumerate(zip(symbols[changed], radices[changed]))
        ]
    return symbols


def _permuted_characters(text: str, key: bytes, kind: str) -> str:
    """Digits become digits and letters letters of the same case; the rest stays."""
    at = [i for i, c in enumerate(text) if c in _RADIX]
    own = [_RADIX[text[i]] for i in at]
    out = list(text)
    for i, (_, letters, _), symbol in zip(at, own, permuted([s for _, _, s in own], [r for r, _, _ in own], key, kind)):
        out[i] = letters[symbol]
    return "".join(out)


def check_digit(digits: str) -> str:
    """The digit that completes a card number (Luhn's formula)."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    number = _permuted_characters(digits[:-1], key, "card")
    number = iter(number + check_digit(number))
    return re.sub(r"\d", lambda _: next(number), text)


def _phone(text: str, key: bytes) -> str | None:
    """Keeps the country code; a number without one is North American, as its form says."""
    digits = re.sub(r"\D", "", text)
    if not 7 <= len(digits) <= 15:
        return None
    code, cut = "1", 0
    if text[0] == "+":
        code = digits[: 1 if digits[0] in "17" else 2 if digits[:2] in _TWO_DIGIT_CODES else 3]
        cut = re.match(r"\+" + r"\D*".join(code), text).end()
    return text[:cut] + _permuted_characters(text[cut:], key, "phone" + code)


def _iban_check(country: str, account: str) -> str:
    """The two check digits of a bank account number: the rest modulo 97 makes one."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02}"


def _iban(text: str, key: bytes) -> str | None:
    number = text.replace(" ", "")
    country, account = number[:2], number[4:]
    if _iban_check(country, account) != number[2:4]:
        # perhaps a short word follows the number
        head, space, tail = text.rpartition(" ")
        new = _iban(head, key) if len(head) >= 12 else None
        return new and new + space + tail
    account = _permuted_characters(account, key, "iban" + country)
    new = iter(country + _iban_check(country, account) + account)
    return re.sub(r"\w", lambda _: next(new), text)


def _ssn(text: str, key: bytes) -> str | None:
    """Areas 000, 666 and from 900 on, group 00 and serial 0000 are never given out."""
    valid = lambda parts: parts[0] not in (0, 666) and parts[0] < 900 and parts[1] > 0 and parts[2] > 0
    parts = [int(part) for part in text.split("-")]
    if not valid(parts):
        return None
    while True:
        parts = permuted(parts, [1000, 100, 10000], key, "ssn")
        if valid(parts):
            return "{:03}-{:02}-{:04}".format(*parts)


def _ip(text: str, key: bytes) -> str | None:
    octets = [int(part) for part in text.split(".")]
    return ".".join(map(str, permuted(octets, [256] * 4, key, "ip"))) if max(octets) < 256 else None


def _date(text: str, key: bytes) -> str | None:
    parts = re.split(r"\D", text)
    year, month, day = map(int, parts if len(parts[0]) == 4 else reversed(parts))
    month_first = month > 12 and len(parts[0]) < 3
    if month_first:
        month, day = day, month
    try:
        when = date(year, month, day)
    except ValueError:
        return None
    if not 0 <= year - _FIRST_YEAR < _YEARS:
        return None
    place = [year - _FIRST_YEAR, when.timetuple().tm_yday - 1]
    while True:  # on to the next one, until the day exists in its year
        place = permuted(place, [_YEARS, 366], key, "date")
        if place[1] < 365 + isleap(_FIRST_YEAR + place[0]):
            break
    new = date(_FIRST_YEAR + place[0], 1, 1) + timedelta(place[1])
    if len(parts[0]) == 4:
        return new.isoformat()
    order = (new.month, new.day) if month_first else (new.day, new.month)
    mark = re.search(r"\D", text)[0]
    return mark.join([*(str(n).zfill(len(p)) for n, p in zip(order, parts)), str(new.year)])


def _key(text: str, key: bytes) -> str:
    digits = "0123456789ABCDEF" if text.upper() == text else "0123456789abcdef"
    return "".join(digits[s] for s in permuted([int(c, 16) for c in text], [16] * len(text), key, "key"))


def _mail(text: str, key: bytes) -> str:
    name, _, ending = text.rpartition(".")
    return f"{_permuted_characters(name, key, 'mail')}.{ending}"


_PSEUDONYMS = {"card": _card, "phone": _phone, "ip": _ip, "date": _date, "key": _key, "iban": _iban, "ssn": _ssn}


def _mail_addresses(text: str) -> list[tuple[int, int]]:
    """Where mail addresses lie, found from each @ on, so that the time grows with the text only."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        server = _MAIL_SERVER.match(text, at)
        name = _MAIL_NAME_BACKWARDS.match(text[free:at][::-1]) if server else None
        free = at + 1
        if name:
            found.append((at - name.end(), server.end()))
            free = server.end()
        at = text.find("@", free)
    return found


def pseudonymised(text: str, key: bytes) -> tuple[str, Counter]:
    """The text with pseudonyms in place of personal values, and their number by kind."""
    found = Counter()

    def number(match: re.Match) -> str:
        kind = next(k for k in _PSEUDONYMS if match[k])
        new = _PSEUDONYMS[kind](match[0], key)
        found[kind] += new is not None
        return match[0] if new is None else new

    text = _NUMBERS.sub(number, text)
    parts, last = [], 0
    for start, end in _mail_addresses(text):
        parts += [text[last:start], _mail(text[start:end], key)]
        found["mail"], last = found["mail"] + 1, end
    return "".join([*parts, text[last:]]), found


def pseudonyms(text: Column, key: bytes) -> Column:
    """A struct for each text: ``text`` with pseudonyms, and their number as ``n_<kind>``.

    A null text stays null, with no values found. Without the key nobody can undo
    or repeat the permutation, so keep it secret, and use one key for all data
    that is to stay linked.
    """
    fields = ["text string", *(f"n_{kind} int" for kind in KINDS)]

    @F.arrow_udf(", ".join(fields))
    def of_texts(texts: pa.Array) -> pa.Array:
        rows = [(None, Counter()) if t is None else pseudonymised(t, key) for t in texts.to_pylist()]
        columns = [pa.array([t for t, _ in rows], pa.string())]
        columns += [pa.array([found[kind] for _, found in rows], pa.int32()) for kind in KINDS]
        return pa.StructArray.from_arrays(columns, [field.split()[0] for field in fields])

    return of_texts(text)
