"""Pseudonyms for personal data that keep its format.

Each validated value is permuted within the set of values of its own format by
a keyed Feistel network: a card number becomes another valid card number, a
date another date.  The permutation depends on the key and the format alone,
so equal values stay equal across all documents and two values never become
one.  Numbers that fail their check (a card number's last digit, an address's
range) are ordinary text and stay as they are.  Where other numbers stand beside
a value, its own format tells where it ends.
"""

from __future__ import annotations

import datetime as dt
import re
import secrets
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.tables import slices

ROUNDS = 8
KEY_SETTING = "spark.tidemark.pseudonymKey"
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
#: What a value of each kind looks like; the checks come after.
PATTERNS = {
    "email": r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}\b",
    "credential": r"(?i:\b(?:token|secret|password|passwd|api[_-]?key)\b[\"']?\s*[=:]\s*[\"']?)(?P<value>[A-Za-z0-9_+/-]{16,})",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    "date": r"(?<![\w.-])(?:\d{4}-\d\d-\d\d|\d{1,2}[./]\d{1,2}[./]\d{4})(?![\w-]|\.\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)",
    "social": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w]|-\d|\.\d)",
}
VALUE = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
EACH = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}
#: Card numbers as they are printed; the shorter of two layouts comes first, as a security code can follow.
PRINTED = re.compile(r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}(?:[ -]\d{4}){3}[ -]\d{3}")
#: Where a run of digits can end, and digits after the country code where all numbers of a country have equally many.
END = re.compile(r"\d(?!\w|[.-]\d)")
NATIONAL = {"1": 10, "7": 10, "27": 9, "31": 9, "33": 9, "34": 9, "41": 9, "44": 10, "45": 8, "47": 8, "48": 9, "61": 9, "91": 10, "351": 9, "420": 9}
#: Country codes of one and two digits; all others have three.
COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
#: Letters and digits that an exchanged name has at least; with fewer, too few values could stand for it.
NAME_LENGTH = 6
CANDIDATE = re.compile(r"[0-9@]|(?i:token|secret|passw|key)")
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def check_digit(digits: str) -> int:
    """The digit that makes `digits` and it a valid card number."""
    doubled = (int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(digits)))
    return -sum(x // 10 + x % 10 for x in doubled) % 10


class Pseudonymizer:
    def __init__(self, key: bytes):
        self.key = blake2b(key, digest_size=32).digest()
        self.known: dict[tuple[str, str], str | None] = {}

    def permuted(self, value: int, size: int, kind: str) -> int:
        """The number below `size` that `value` is exchanged for."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask, n_bytes = (1 << half) - 1, (half + 7) // 8
        while True:
            left, right = value >> half, value & mask
            for i in range(ROUNDS):
                data = f"{kind}:{size}:{i}:{right}".encode()
                mixed = b"".join(blake2b(data, key=self.key, salt=j.to_bytes(4, "big")).digest() for j in range(n_bytes // 64 + 1))
                left, right = right, left ^ int.from_bytes(mixed[:n_bytes], "big") & mask
            value = left << half | right
            if value < size:  # else go on: the walk returns into the range, still one to one
                return value

    def spelled(self, text: str, kind: str) -> str:
        """Each letter and digit exchanged for one of its own alphabet; other characters stay."""
        hexadecimal = re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text) and not text.isdigit()
        digits = "0123456789ABCDEF" if text.isupper() else "0123456789abcdef"
        sets = [digits if hexadecimal else next((a for a in ALPHABETS if c in a), "") for c in text]
        number, size = 0, 1
        for c, alphabet in zip(text, sets):
            if alphabet:
                number, size = number * len(alphabet) + alphabet.index(c), size * len(alphabet)
        number, out = self.permuted(number, size, kind), []
        for c, alphabet in zip(reversed(text), reversed(sets)):
            if alphabet:
                number, i = divmod(number, len(alphabet))
                c = alphabet[i]
            out.append(c)
        return "".join(reversed(out))

    def pseudonym(self, kind: str, text: str) -> str | None:
        """What stands for a value, or None if it fails its check."""
        digits = re.sub(r"\D", "", text)
        refill = lambda new: re.sub(r"\d", lambda _, d=iter(new): next(d), text)
        if kind == "email":
            name, _, domain = text.partition("@")
            missing = NAME_LENGTH - sum(c.isalnum() for c in name)
            kind = f"{kind} of {len(name)}" if missing > 0 else kind
            return f"{self.spelled(name + 'a' * missing, kind)}@{domain}"
        if kind == "credential":
            return self.spelled(text, kind)
        if kind == "address":
            parts = [int(p) for p in text.split(".")]
            if max(parts) > 255:
                return None
            return ".".join(map(str, self.permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, kind).to_bytes(4, "big")))
        if kind == "date":
            parts, marks = re.split("[./-]", text), re.findall("[./-]", text)
            # Where year, month and day stand: the year first, else the day first, or the month if that gives no date.
            for order in [(0, 1, 2)] if len(parts[0]) == 4 else [(2, 1, 0), (2, 0, 1)]:
                try:
                    day = dt.date(*(int(parts[i]) for i in order)).toordinal()
                    break
                except ValueError:
                    continue
            else:
                return None
            if not FIRST_DAY <= day <= LAST_DAY:
                return None
            new = dt.date.fromordinal(FIRST_DAY + self.permuted(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, kind))
            width = 2 if all(len(p) > 1 for p in parts) else 1
            numbers = dict(zip(order, (f"{new.year}", f"{new.month:0{width}}", f"{new.day:0{width}}")))
            return f"{numbers[0]}{marks[0]}{numbers[1]}{marks[1]}{numbers[2]}"
        if kind == "phone":
            kept = COUNTRY.match(digits).end() if text[0] == "+" else 0  # the country stays
            return refill(digits[:kept] + self.spelled(digits[kept:], kind)) if 7 <= len(digits) <= 15 else None
        if kind == "social":
            area, group, serial = text.split("-")
            if area in ("000", "666") or area[0] == "9" or group == "00" or serial == "0000":
                return None
            areas = [a for a in range(1, 900) if a != 666]
            number = (areas.index(int(area)) * 99 + int(group) - 1) * 9999 + int(serial) - 1
            rest, serial = divmod(self.permuted(number, len(areas) * 99 * 9999, kind), 9999)
            return f"{areas[rest // 99]:03}-{rest % 99 + 1:02}-{serial + 1:04}"
        if check_digit(digits[:-1]) != int(digits[-1]) or len(set(digits)) == 1:
            return None
        new = self.spelled(digits[:-1], kind)
        return refill(new + str(check_digit(new)))

    def checked(self, kind: str, value: str) -> str | None:
        """The pseudonym of a value, computed once."""
        if (kind, value) not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[kind, value] = self.pseudonym(kind, value)
        return self.known[kind, value]

    def next_value(self, text: str, start: int, end: int) -> int:
        """Where the first value that is no loose row of digits begins between `start` and `end`, or `end`."""
        for at in range(start, end):
            if text[at - 1] == " ":
                for kind in ("email", "address", "date", "social", "card"):
                    found = EACH[kind].match(text, at)
                    if found and any(self.checked(kind, text[at:e]) for e in self.ends(text, kind, at, found.end(), False)):
                        return at
        return end

    def ends(self, text: str, kind: str, start: int, end: int, whole: bool = True) -> Iterator[int]:
        """Where a value that begins at `start` may end, the likeliest first; `end` is that of the longest match.

        Without `whole`, card numbers must have a printed layout.
        """
        if kind not in ("phone", "card"):
            yield end
            return
        ends = [x.end() for x in END.finditer(text, start, end)][::-1]
        if kind == "card":
            yield from (e for e in reversed(ends) if PRINTED.fullmatch(text, start, e))
            if whole and self.next_value(text, start + 1, end) == end:
                yield end
            return
        if text[start] == "+":
            for e in ends:
                digits = re.sub(r"\D", "", text[start:e].replace("(0)", ""))
                if any(digits.startswith(code) and len(digits) == len(code) + n for code, n in NATIONAL.items()):
                    yield e
            following = self.next_value(text, start + 1, end)
            yield from (e for e in ends if e <= following)
        yield from ends

    def replace(self, text: str) -> tuple[str, int]:
        """The text with every value exchanged, and how many there were.

        Where a match fails its checks, other kinds are tried at the same place
        and the search goes on from inside it.
        """
        if not CANDIDATE.search(text):
            return text, 0
        out, n, done, at, refused = [], 0, 0, 0, 0
        while found := VALUE.search(text, at):
            start = found.start()
            at = start + 1
            for kind, pattern in EACH.items():
                if not (match := pattern.match(text, start)):
                    continue
                first = match.start("value") if kind == "credential" else start
                ends = self.ends(text, kind, first, match.end(), start >= refused)
                if kind == "card":
                    refused = max(refused, match.end())  # any digits would pass if all parts of a long row were tried
                new, end = next(((x, e) for e in ends if (x := self.checked(kind, text[first:e])) is not None), (None, 0))
                if new is not None:
                    out += [text[done:first], new]
                    n, done, at = n + 1, end, end
                    break
        return "".join([*out, text[done:]]), n


def session_key(spark: SparkSession) -> str:
    """The secret key in `spark.tidemark.pseudonymKey`.

    Where it isn't set, the session gets a random one: values stay linked
    within the session, and nobody can undo or repeat the exchange later.
    """
    if not (key := spark.conf.get(KEY_SETTING, None)):
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """All columns of `docs`, personal data in `text` exchanged, and `replaced`, the number of values.

    Null texts stay null with 0 values.  A column named replaced is replaced.
    Whoever has the key can compute which pseudonym a value has, so it must be
    kept as safe as the original texts.  An empty key is refused.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    names = [c for c in docs.columns if c != "replaced"]
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names)

    def run(batches):
        names_of = Pseudonymizer(key.encode())
        for batch in batches:
            for part in slices(batch, "text"):
                done = [(None, 0) if t is None else names_of.replace(t) for t in part.column("text").to_pylist()]
                columns = dict(zip(names, part.columns)) | {"text": pa.array([t for t, _ in done], pa.string())}
                yield pa.RecordBatch.from_arrays([*columns.values(), pa.array([n for _, n in done], pa.int64())], [*names, "replaced"])

    return docs.select(*names).mapInArrow(run, f"{schema}, replaced bigint")
