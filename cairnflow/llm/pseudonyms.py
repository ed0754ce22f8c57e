"""Replace personal numbers and dates by keyed pseudonyms of the same format.

Each value is validated (check digits, calendar, address ranges), permuted by a
Feistel network over exactly the values its format allows, and written back in
its own layout. The permutation depends on the key alone, so a value keeps one
pseudonym across all documents, however it is spaced, and two values never share one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cairnflow.llm.batches import add_columns

ROUNDS = 8
DEFAULT_KEY = "change-me"
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def permute(values: Sequence[int], radices: Sequence[int], key: bytes) -> list[int]:
    """A keyed permutation of the tuples with ``0 <= values[i] < radices[i]``."""
    half = len(values) // 2
    sides, sizes = [0, 0], [1, 1]
    for i, (v, r) in enumerate(zip(values, radices)):
        side = int(i >= half)
        sides[side], sizes[side] = sides[side] * r + v, sizes[side] * r
    shape = repr(tuple(radices)).encode()
    for i in range(ROUNDS):
        side = i % 2
        mix = hashlib.blake2b(b"%d|%d|" % (i, sides[1 - side]) + shape, key=key, digest_size=24).digest()
        sides[side] = (sides[side] + int.from_bytes(mix)) % sizes[side]
    out = []
    for i in reversed(range(len(radices))):
        side = int(i >= half)
        sides[side], v = divmod(sides[side], radices[i])
        out.append(v)
    return out[::-1]


def walk(values: list[int], radices: list[int], key: bytes, valid: Callable[[list[int]], bool]) -> list[int]:
    """Permute until the result is valid again: a permutation of the valid tuples alone."""
    values = permute(values, radices, key)
    while not valid(values):
        values = permute(values, radices, key)
    return values


def fill(layout: str, chars: str) -> str:
    """``layout`` with its letters and digits replaced, in order, by ``chars``."""
    it = iter(chars)
    return "".join(next(it) if c.isalnum() else c for c in layout)


def check_digit(payload: str) -> int:
    """The last digit that makes ``payload`` plus it pass the Luhn check."""
    total = sum(d if i % 2 else (2 * d - 9 * (d > 4)) for i, d in enumerate(map(int, reversed(payload))))
    return -total % 10


def card(m: re.Match, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", m[0])
    if digits[0] == "0" or check_digit(digits[:-1]) != int(digits[-1]):
        return None
    new = walk(list(map(int, digits[:-1])), [10] * (len(digits) - 1), key + b"card", lambda v: v[0] > 0)
    payload = "".join(map(str, new))
    return fill(m[0], payload + str(check_digit(payload)))


def phone(m: re.Match, key: bytes) -> str | None:
    """A ten-digit number of the shared North American plan, with or without its country code.

    Numbers that the plan does not assign count only where a plus or brackets
    mark a phone number. They are permuted among themselves.
    """
    digits = re.sub(r"\D", "", m[0])
    assigned = lambda v: v[0] > 1 and v[3] > 1
    code, number = digits[:-10], list(map(int, digits[-10:]))
    known = assigned(number)
    if not known and m[0][0] != "+" and not re.search(r"\(\d{3}\)", m[0]):
        return None
    return fill(m[0], code + "".join(map(str, walk(number, [10] * 10, key + b"phone", lambda v: assigned(v) == known))))


def foreign_phone(m: re.Match, key: bytes) -> str | None:
    """Another country's number: its leading two digits stay, as they hold the country code."""
    digits = re.sub(r"\D", "", m[0])
    if not 8 <= len(digits) <= 15:
        return None
    return fill(m[0], digits[:2] + "".join(map(str, permute(list(map(int, digits[2:])), [10] * (len(digits) - 2), key + b"tel"))))


def social(m: re.Match, key: bytes) -> str | None:
    def valid(v: list[int]) -> bool:
        area = v[0] * 100 + v[1] * 10 + v[2]
        return 0 < area < 900 and area != 666 and v[3] + v[4] > 0 and sum(v[5:]) > 0
    number = [int(c) for c in m[0] if c.isdigit()]
    return fill(m[0], "".join(map(str, walk(number, [10] * 9, key + b"social", valid)))) if valid(number) else None


def address(m: re.Match, key: bytes) -> str | None:
    """A network address. Host addresses and reserved ones are permuted apart; network masks name nobody and stay."""
    def kind(v: list[int]) -> str:
        if 0 < v[0] < 224:
            return "host"
        bits = int.from_bytes(bytes(v))
        rest = bits ^ 0xFFFFFFFF
        return "reserved" if bits & (bits + 1) and rest & (rest + 1) else "mask"
    octets = list(map(int, m[0].split(".")))
    if max(octets) > 255 or any(len(o) > 1 and o[0] == "0" for o in m[0].split(".")) or (own := kind(octets)) == "mask":
        return None
    return ".".join(map(str, walk(octets, [256] * 4, key + b"address", lambda v: kind(v) == own)))


def account(m: re.Match, key: bytes) -> str | None:
    """An international bank account number; its country stays and its two check digits are made anew."""
    def remainder(text: str) -> int:
        return int("".join(str(int(c, 36)) for c in text)) % 97
    plain = m[0].replace(" ", "")
    if not 15 <= len(plain) <= 34 or remainder(plain[4:] + plain[:4]) != 1:
        return None
    body = scramble(plain[4:], key + b"account")
    return fill(m[0], f"{plain[:2]}{98 - remainder(body + plain[:2] + '00'):02d}{body}")


def date(m: re.Match, key: bytes) -> str | None:
    """A calendar date from 1900 to 2099. Year last is read day first where both orders are possible."""
    parts = list(map(int, re.findall(r"\d+", m[0])))
    year_first = parts[0] > 31
    orders = [(0, 1, 2)] if year_first else [(2, 1, 0), (2, 0, 1)]
    for order in orders:
        try:
            day = dt.date(*(parts[i] for i in order)).toordinal()
        except ValueError:
            continue
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        # Days are spread over a grid a little wider than the span, which leaves the network two sides to mix.
        value = divmod(day - FIRST_DAY, 271)
        new = walk(list(value), [270, 271], key + b"date", lambda v: v[0] * 271 + v[1] <= LAST_DAY - FIRST_DAY)
        moved = dt.date.fromordinal(FIRST_DAY + new[0] * 271 + new[1])
        fields = {order[0]: f"{moved.year:04d}", order[1]: f"{moved.month:02d}", order[2]: f"{moved.day:02d}"}
        gap = re.search(r"\D", m[0])[0]
        return gap.join(fields[i] for i in range(3))
    return None


def scramble(text: str, key: bytes) -> str:
    """Permute letters among letters of their case and digits among digits; other characters stay."""
    sets = [next((s for s in (DIGITS, LOWER, UPPER) if c in s), None) for c in text]
    moved = [(s, s.index(c)) for s, c in zip(sets, text) if s]
    if not moved:
        return text
    new = iter(zip([s for s, _ in moved], permute([v for _, v in moved], [len(s) for s, _ in moved], key)))
    return "".join((lambda p: p[0][p[1]])(next(new)) if s else c for s, c in zip(sets, text))


def mailbox(m: re.Match, key: bytes) -> str:
    """The part before the @ is the person; the provider stays."""
    name, provider = m[0].split("@")
    lowered = name.lower()
    new = scramble(lowered, key + b"mailbox")
    return (new if name == lowered else "".join(n.upper() if c.isupper() else n for n, c in zip(new, name))) + "@" + provider


# Tried in this order where a number starts; the first whose value is valid wins.
NUMBERS = [(re.compile(p, re.ASCII), f) for p, f in (
    (r"\d{4}([-/.])\d{1,2}\1\d{1,2}(?!\d)", date),
    (r"\d{1,2}([-/.])\d{1,2}\1\d{4}(?!\d)", date),
    (r"\d{3}-\d{2}-\d{4}(?![\d-])", social),
    (r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", address),
    (r"\d(?:[ -]?\d){12,18}(?![ -]?\d)", card),
    (r"\d{13,19}(?!\d)", card),
    (r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?!\d)", card),
    (r"(?:\+?1[ .-]?)?\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4}(?!\d)", phone),
    (r"\+1\d{10}(?!\d)", phone),
    (r"\+[2-9]\d{0,2}(?:[ .-]?\(?\d{1,5}\)?){2,6}(?!\d)", foreign_phone),
    (r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", account),
)]
DIGIT = re.compile(r"[0-9]")
DIGIT_RUN = re.compile(r"[0-9]+")
MAILBOX = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with its personal values replaced, and how many there were."""
    parts, done, at, found = [], 0, 0, 0
    while m := DIGIT.search(text, at):
        first = m.start()
        at = DIGIT_RUN.match(text, first).end()
        before = text[max(first - 2, done):first]
        # A number may open with a plus, a bracket or a country's two letters.
        opening = 2 if before == "+(" or re.fullmatch("[A-Z]{2}", before) else int(before[-1:] in ("+", "("))
        for start in {first - opening: None, first: None}:
            if start and (text[start - 1].isalnum() or text[start - 1] in "_@"):
                continue
            hits = ((hit, change(hit, key)) for pattern, change in NUMBERS if (hit := pattern.match(text, start)))
            if found_here := next(((hit, new) for hit, new in hits if new is not None), None):
                parts += [text[done:start], found_here[1]]
                done = at = found_here[0].end()
                found += 1
                break
    text = "".join(parts) + text[done:] if parts else text
    if "@" in text:
        text, mailboxes = MAILBOX.subn(lambda m: mailbox(m, key), text)
        found += mailboxes
    return text, found


def pseudonymise_text(docs: DataFrame, text: str = "text", key: str = DEFAULT_KEY) -> DataFrame:
    """Replace ``text`` by its pseudonymised form and add ``n_pseudonyms``.

    Card, phone, social security and bank account numbers, network addresses,
    dates and mailbox names are covered. A text without any is returned as it
    is, NULL stays NULL with count 0, repeated rows stay equal, and other columns pass
    through. Keep ``key`` secret and stable: it links equal values across runs.
    """
    secret = key.encode()[:32]

    def make():
        def change(texts):
            out = [pseudonymise(t, secret) if t else (t, 0) for t in texts.to_pylist()]
            return [[t for t, _ in out], [n for _, n in out]]
        return change
    return add_columns(docs, text, make, f"`{text}` string, n_pseudonyms bigint")
