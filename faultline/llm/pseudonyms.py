"""Keyed pseudonyms for personal data that keep the format of each value.

Payment card numbers (Luhn), IBANs (mod 97), phone numbers, US social
security numbers, IP addresses, calendar dates and e-mail addresses are found in the text and
checked.  A valid value is read as a number within its format, permuted by a
keyed Feistel network over exactly that format's range, and written back in
the same layout.  The same value always gets the same pseudonym, so documents
stay linked, and no value is its own pseudonym.  Secrets (access keys,
passwords, long hexadecimal tokens) are permuted character by character class.
"""

from __future__ import annotations

import datetime as dt
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from hashlib import blake2b
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# Longer values are permuted in blocks of about this many characters.
BLOCK = 100
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()


class Permutation:
    """A keyed permutation of ``0 .. size - 1`` for any size, by Feistel rounds."""

    def __init__(self, key: bytes):
        self.key = key

    def _mix(self, kind: str, size: int, step: int, half: int, modulus: int) -> int:
        text = f"{kind}|{size}|{step}|{half}".encode()
        width = modulus.bit_length() // 8 + 8
        return int.from_bytes(blake2b(text, key=self.key, digest_size=min(64, width)).digest()) % modulus

    def _walk(self, value: int, size: int, kind: str, back: bool) -> int:
        a = isqrt(size - 1) + 1
        b = -(-size // a)
        while True:  # values of the a x b grid beyond the format are walked past
            left, right = divmod(value, b)
            for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
                sign = -1 if back else 1
                if step % 2:
                    right = (right + sign * self._mix(kind, size, step, left, b)) % b
                else:
                    left = (left + sign * self._mix(kind, size, step, right, a)) % a
            value = left * b + right
            if value < size:
                return value

    def __call__(self, value: int, size: int, kind: str) -> int:
        """One step round a keyed cycle through all values, so nothing maps to itself."""
        if size < 2:
            return value
        place = self._walk(value, size, kind, False)
        return self._walk((place + 1) % size, size, kind, True)


def luhn_sum(digits: str) -> int:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10


def _refill(layout: str, digits: str) -> str:
    """``digits`` in the places that hold digits in ``layout``."""
    each = iter(digits)
    return "".join(next(each) if c.isdigit() else c for c in layout)


def _card(m: re.Match, permute: Permutation) -> str | None:
    digits = re.sub(r"\D", "", m[0])
    if not 13 <= len(digits) <= 19 or luhn_sum(digits):
        return None
    body = f"{permute(int(digits[:-1]), 10 ** (len(digits) - 1), 'card'):0{len(digits) - 1}d}"
    return _refill(m[0], body + str(-luhn_sum(body + "0") % 10))


def _iban(m: re.Match, permute: Permutation) -> str | None:
    plain = m[0].replace(" ", "")
    number = lambda s: int("".join(str(int(c, 36)) for c in s))
    if not 15 <= len(plain) <= 34 or number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    body = _characters(plain[4:], permute, "iban")
    check = 98 - number(body + plain[:2] + "00") % 97
    each = iter(f"{plain[:2]}{check:02d}{body}")
    return "".join(c if c == " " else next(each) for c in m[0])


def _phone(m: re.Match, permute: Permutation) -> str | None:
    digits = re.sub(r"\D", "", m[0])
    if not 8 <= len(digits) <= 15:
        return None
    keep = len(digits) - min(10, len(digits) - 1)  # country code
    rest = len(digits) - keep
    return _refill(m[0], digits[:keep] + f"{permute(int(digits[keep:]), 10 ** rest, 'phone'):0{rest}d}")


def _ssn(m: re.Match, permute: Permutation) -> str | None:
    area, group, serial = map(int, m[0].split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    place = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(permute(place, 898 * 99 * 9999, "ssn"), 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _ip(m: re.Match, permute: Permutation) -> str | None:
    parts = [int(x) for x in m[0].split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts)), 2**32, "ip")
    return ".".join(map(str, value.to_bytes(4)))


def _date(m: re.Match, permute: Permutation) -> str | None:
    first, sep, middle, last = m["a"], m["sep"], m["b"], m["c"]
    order = "ymd" if len(first) == 4 else "dmy"
    parts = dict(zip(order, map(int, (first, middle, last))))
    if order == "dmy" and parts["m"] > 12 >= parts["d"]:
        order, parts = "mdy", {**parts, "m": parts["d"], "d": parts["m"]}
    try:
        day = dt.date(parts["y"], parts["m"], parts["d"]).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    # Days up to the 12th read the same either way round in a day-first layout,
    # so each layout's reading is permuted within itself.
    new = dt.date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date"))
    text = {"y": f"{new.year:04d}", "m": f"{new.month:02d}", "d": f"{new.day:02d}"}
    return sep.join(text[k] for k in order)


def _in_blocks(text: str, kind: str, permuted: Callable[[str, str], str]) -> str:
    """``permuted(block, kind)`` of even blocks; each also depends on the text before it."""
    count = -(-len(text) // BLOCK)
    if count < 2:
        return permuted(text, kind)
    before, out = blake2b(digest_size=16), []
    for i in range(count):
        block = text[i * len(text) // count:(i + 1) * len(text) // count]
        out.append(permuted(block, f"{kind}|{before.hexdigest()}"))
        before.update(block.encode())
    return "".join(out)


def _characters(text: str, permute: Permutation, kind: str) -> str:
    """Letters to letters of the same case and digits to digits."""
    return _in_blocks(text, kind, lambda block, kind: _block(block, permute, kind))


def _block(text: str, permute: Permutation, kind: str) -> str:
    """All characters that can change, as one number."""
    bases = [(c, 10, "0") if "0" <= c <= "9" else (c, 26, "a") if "a" <= c <= "z"
             else (c, 26, "A") if "A" <= c <= "Z" else (c, 1, c) for c in text]
    value, size = 0, 1
    for c, base, zero in bases:
        value, size = value * base + ord(c) - ord(zero), size * base
    value, out = permute(value, size, kind), []
    for c, base, zero in reversed(bases):
        value, digit = divmod(value, base)
        out.append(chr(ord(zero) + digit))
    return "".join(reversed(out))


def _email(m: re.Match, permute: Permutation) -> str | None:
    return _characters(m["user"], permute, "email") + "@" + m["host"]


def _secret(m: re.Match, permute: Permutation) -> str | None:
    secret = m["secret"]
    if re.fullmatch("[0-9a-f]+", secret):
        return m["label"] + _in_blocks(secret, "hex", lambda block, kind: (
            f"{permute(int(block, 16), 16 ** len(block), kind):0{len(block)}x}"))
    return m["label"] + _characters(secret, permute, "secret")


IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU"}.items() for country in countries.split()}
IBAN_START = re.compile(r"\b[A-Z]{2}\d{2}(?= ?[A-Z0-9]{4})")
IBAN_OF_LENGTH = {n: re.compile(r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){%d}%s\b" % (
    n // 4 - 1, " ?[A-Z0-9]{%d}" % (n % 4) if n % 4 else "")) for n in set(IBAN_LENGTHS.values())}
DIGIT_RUN = re.compile(r"(?<!\d)\d(?:[ -]?\d){12,}")
# As cards are written: only the last group may have fewer than four digits.
CARD_IN_RUN = re.compile(r"(?:\d{4,}[ -])*\d+")


def _ibans(text: str) -> Iterator[re.Match]:
    """Candidates as long as their country's IBANs are, whatever words stand beside them."""
    for m in IBAN_START.finditer(text):
        length = IBAN_LENGTHS.get(m[0][:2])
        found = length and IBAN_OF_LENGTH[length].match(text, m.start())
        if found:
            yield found


def _cards_in_runs(text: str) -> Iterator[re.Match]:
    """Groups of 13 to 19 digits within longer runs, from the left, the longest first."""
    for run in DIGIT_RUN.finditer(text):
        groups = [(run.start() + g.start(), run.start() + g.end()) for g in re.finditer(r"\d+", run[0])]
        for i, (start, _) in enumerate(groups):
            ends, digits = [], 0
            for a, b in groups[i:]:
                digits += b - a
                if digits > 19:
                    break
                if digits >= 13:
                    ends.append(b)
            for end in reversed(ends):
                found = CARD_IN_RUN.fullmatch(text, start, end)
                if found:
                    yield found


EMAIL = re.compile(r"(?P<user>[A-Za-z0-9._%+-]+)@(?P<host>[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)")
USER_BEFORE = re.compile(r"[A-Za-z0-9._%+-]*")


def _emails(text: str) -> Iterator[re.Match]:
    """Addresses found from their ``@``, so a long text without blanks is read once."""
    done = 0
    for piece in re.finditer("@", text):
        at = piece.start()
        if at > done:
            user = USER_BEFORE.match(text[done:at][::-1])
            found = EMAIL.match(text, at - user.end())
            if found:
                yield found
                done = found.end()
            else:
                done = at


# Tried in this order at each place of the text; a value already replaced is
# not looked at again.  A format is a pattern or a search for candidates.
FORMATS: list[tuple[str, str | Callable[[str], Iterator[re.Match]], Callable]] = [
    ("email", _emails, _email),
    ("secret", r"(?P<label>\b(?:AKIA|ghp_|(?i:password|passwd|secret|api_key|token)\s*[=:]\s*[\"']?))"
               r"(?P<secret>[A-Za-z0-9_+/-]{8,}(?:\.[A-Za-z0-9_-]{8,}){0,2})", _secret),
    # Signed web tokens: two parts of encoded JSON and a signature.
    ("secret", r"(?P<label>\b)(?P<secret>eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,})", _secret),
    ("secret", r"(?P<label>(?<![A-Za-z0-9]))(?P<secret>(?=[0-9a-f]*[a-f])(?=[0-9a-f]*[0-9])[0-9a-f]{32,})(?![A-Za-z0-9])", _secret),
    ("iban", _ibans, _iban),
    ("iban", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _iban),
    ("ip", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)", _ip),
    ("date", r"(?<!\d)(?P<a>\d{4})(?P<sep>[-/.])(?P<b>\d{2})(?P=sep)(?P<c>\d{2})(?!\d)", _date),
    ("date", r"(?<!\d)(?P<a>\d{2})(?P<sep>[-/.])(?P<b>\d{2})(?P=sep)(?P<c>\d{4})(?!\d)", _date),
    ("ssn", r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", _ssn),
    ("card", r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)", _card),
    ("phone", r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)", _phone),
    ("phone", r"(?<![\w.])\+\d(?:[ .-]?\d){7,14}(?!\d)", _phone),
    ("card", _cards_in_runs, _card),
]
# Every format needs one of these.
HINT = re.compile(r"[0-9@=:]")


_COMPILED = [(re.compile(find).finditer if isinstance(find, str) else find, replace)
             for _, find, replace in FORMATS]


def pseudonymise(text: str | None, permute: Permutation) -> tuple[str | None, int]:
    """The text with every personal value replaced, and how many there were."""
    if not text or not HINT.search(text):
        return text, 0
    taken: list[tuple[int, int, str]] = []  # in order, without overlaps
    for find, replace in _COMPILED:
        added = []
        for m in find(text):
            i = bisect_left(taken, (m.end(),))
            if (i and taken[i - 1][1] > m.start()) or (added and added[-1][1] > m.start()):
                continue
            new = replace(m, permute)
            if new is not None:
                added.append((m.start(), m.end(), new))
        if added:
            taken = sorted(taken + added)
    out, at = [], 0
    for a, b, new in taken:
        out += [text[at:a], new]
        at = b
    return "".join([*out, text[at:]]), len(taken)


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text",
                  count_col: str = "n_pseudonyms") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and their number.

    All other columns and rows pass through; NULL and empty texts stay as they
    are.  Whoever holds ``key`` can reverse the pseudonyms; use a secret one.
    """

    @F.pandas_udf("new string, n int")
    def replace(texts: pd.Series) -> pd.DataFrame:
        permute = Permutation(key.encode()[:64])
        return pd.DataFrame([pseudonymise(t, permute) for t in texts], columns=["new", "n"])

    done = docs.withColumn("_pseudonymised", replace(F.col(text_col)))
    return done.select(*[F.col("_pseudonymised.new").alias(c) if c == text_col else F.col(f"`{c}`")
                         for c in docs.columns if c != count_col],
                       F.col("_pseudonymised.n").alias(count_col))
