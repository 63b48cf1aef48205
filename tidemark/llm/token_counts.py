"""Exact token counts at every prefix of every text.

How many tokens does the text have if it is cut after n characters?  For
byte-pair encoding the answer follows from shorter prefixes: exactly one
vocabulary entry can end the prefix, the one that survives encoding together
with the last token of the prefix before it.  One pass over a word thus gives
the count at each of its prefixes; a text's counts are those of its words, one
after the other.  Stored counts answer truncation and budget questions without
encoding anything again.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable
from functools import lru_cache
from itertools import accumulate
from os.path import commonprefix
from struct import pack, unpack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidemark.llm.tables import slices
from tidemark.llm.words import Remembered, byte_level, distinct, latin_word, load_tokenizer, pieces, put_together

#: Distinct words in each half of what a worker process remembers.
REMEMBERED_PIECES = 300_000
NEVER = 1 << 40
#: The counts of an empty word: only that for the space behind it.
NOTHING = bytes(4)


class Followers(dict):
    """Whether each vocabulary entry can follow `token`, or begin a word if that is None; found out when asked for."""

    def __init__(self, counter: PrefixTokens, token: str | None):
        self.counter, self.token = counter, token

    def __missing__(self, token: str) -> bool:
        fits = self.counter.stays_apart(self.token, token) if self.token else bool(self.counter.edge_parts(token)[0])
        self[token] = fits
        return fits


class PrefixTokens:
    """Token counts of all prefixes of single words, for one tokenizer."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        model = described["model"]
        if model["type"] != "BPE":
            raise ValueError(f"{path}: prefix counts need a byte-pair encoding")
        self.end = model.get("end_of_word_suffix") or ""
        self.vocabulary = model["vocab"].keys()
        self.longest = max(map(len, self.vocabulary))
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {(a, b): i for i, (a, b) in enumerate(pairs)}
        special = [re.escape(t["content"]) for t in described["added_tokens"]]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.closing = {t.removesuffix(self.end): t for t in self.vocabulary if t.endswith(self.end)}
        self.edges: dict[str, tuple[list, list]] = {}
        self.known_followers: dict[str, Followers] = {}
        self.before, self.last, self.count, self.closed, self.begins = "", [Followers(self, None)], [0], [], [0]
        self.known = Remembered(REMEMBERED_PIECES)

    def followers(self, token: str) -> Followers:
        if (found := self.known_followers.get(token)) is None:
            found = self.known_followers[token] = Followers(self, token)
        return found

    def edge_parts(self, token: str) -> tuple[list, list]:
        """How the token's first and last part grow while it is merged: (part, rank of the merge that takes it up)."""
        if token not in self.edges:
            body = token[: -len(self.end)] if self.end and token.endswith(self.end) and token != self.end else token
            parts = list(body)
            parts[-1] += token[len(body) :]
            first, last = [], []
            while len(parts) > 1:
                best = min(zip(parts, parts[1:]), key=lambda p: self.rank.get(p, NEVER))
                rank = self.rank.get(best, NEVER)
                if rank == NEVER:
                    break
                merged, i = [], 0
                while i < len(parts):
                    joined = tuple(parts[i : i + 2]) == best
                    merged.append("".join(parts[i : i + 2]) if joined else parts[i])
                    i += 1 + joined
                first += [(parts[0], rank)] if merged[0] != parts[0] else []
                last += [(parts[-1], rank)] if merged[-1] != parts[-1] else []
                parts = merged
            whole = [(token, NEVER)] if len(parts) == 1 else []  # an entry that its own characters don't give is never used
            self.edges[token] = (first + whole, last + whole) if whole else ([], [])
        return self.edges[token]

    def stays_apart(self, left: str, right: str) -> bool:
        """Whether the characters of both tokens, encoded together, give these two tokens.

        They do unless, at some time, the parts that touch have a merge that
        comes before those that take them up into their own tokens.
        """
        ends, starts = self.edge_parts(left)[1], self.edge_parts(right)[0]
        if not ends or not starts:
            return False
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], starts[j]
            rank = self.rank.get((a, b), NEVER)
            if rank < a_until and rank <= b_until:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def of_symbols(self, text: str) -> list[int]:
        """Counts for each prefix of one pre-token in the vocabulary's alphabet; -1 where no entry fits.

        For each prefix, `last` has the entries that can follow its last token
        if the word goes on, `count` the count for that, and `closed` the count
        if the word ends there.  The beginning that the text shares with the one
        before it isn't done again.  As one entry at most fits, the order of
        trying them is free: that which begins where the last token did is first.
        """
        vocabulary, closing, longest = self.vocabulary, self.closing, self.longest
        same = len(commonprefix((text, self.before)))
        last, count, closed, begins = self.last, self.count, self.closed, self.begins
        del last[same + 1 :], count[same + 1 :], closed[same:], begins[same + 1 :]
        self.before = text
        for k in range(same + 1, len(text) + 1):
            found, n, whole, begin = None, -1, -1, begins[-1]
            for j in (begin, *range(k - 1, max(0, k - longest) - 1, -1)):
                if (follows := last[j]) is None:
                    continue
                token = text[j:k]
                if found is None and token in vocabulary and follows[token]:
                    found, n, begin = token, count[j] + 1, j
                if whole < 0 and token in closing and follows[closing[token]]:
                    whole = count[j] + 1
                if found is not None and whole >= 0:
                    break
            last.append(found and self.followers(found))
            count.append(n)
            closed.append(whole)
            begins.append(begin)
        return closed.copy()

    def of_letters(self, word: str) -> list[int]:
        """Counts at each character of a lower-case word of Latin letters."""
        counts = self.of_symbols(byte_level(word))
        return counts if len(counts) == len(word) else [counts[i - 1] for i in accumulate(len(c.encode()) for c in word)]

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def of_plain(self, text: str) -> list[int]:
        """Counts at each character of a text without special strings."""
        # Characters that normalisation joins into one are never cut apart: inside such a sequence the count is that at its end.
        joined = [0]
        for i in range(1, len(text)):
            pair = text[i - 1 : i + 1]
            if not (unicodedata.combining(text[i]) or unicodedata.normalize("NFC", pair) != "".join(unicodedata.normalize("NFC", c) for c in pair)):
                joined.append(i)
        ends = [*joined[1:], len(text)]
        normal = [self.tokenizer.normalizer.normalize_str(text[a:b]) for a, b in zip(joined, ends)]
        at = np.cumsum([len(x) for x in normal])  # where each sequence ends in the normal form
        whole = "".join(normal)
        counts, before = np.zeros(len(whole) + 1, np.int64), 0
        reached = 0
        for piece, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(whole):
            counts[reached + 1 : a + 1] = before
            byte_ends = np.cumsum([len(c.encode()) for c in whole[a:b]]) - 1
            inside = np.array(self.of_symbols(piece))[byte_ends]
            if whole[a] == "'":  # a cut inside 's, 're, ... leaves an apostrophe and letters; none is longer than three characters
                inside[:3] = [self.encoded(whole[a:i]) for i in range(a + 1, min(a + 3, b) + 1)]
            counts[a + 1 : b + 1] = np.where(inside < 0, -1, before + inside)
            before, reached = int(counts[b]), b
        counts[reached + 1 :] = before
        return np.repeat(counts[at], np.subtract(ends, joined)).tolist()

    def of_word(self, word: str) -> list[int]:
        """Counts at each character of a word that isn't just Latin letters and marks."""
        counts: list[int] = []
        start = before = 0
        for found in self.special.finditer(word):
            counts += [before + n for n in self.of_plain(word[start : found.start()])] if found.start() > start else []
            counts += [before + self.encoded(word[start:i]) for i in range(found.start() + 1, found.end() + 1)]
            start, before = found.end(), counts[-1]
        return counts + ([before + n for n in self.of_plain(word[start:])] if start < len(word) else [])

    def checked(self, text: str, counts: list[int], expected: int) -> bytes:
        """The counts, with the last one once more for the space behind the text.

        The library's own count of the whole text must agree; where it doesn't,
        the library counts every prefix.
        """
        if counts[-1] != expected or min(counts) < 0:
            counts = [self.encoded(text[:i]) for i in range(1, len(text) + 1)]
        return pack(f"<{len(counts) + 1}I", *counts, counts[-1])

    def learn(self, words: Iterable[str]) -> dict[str, bytes]:
        """Counts for new words, and for new parts of them."""
        out, joined, others = {"": NOTHING}, [], []
        for word in words:
            if parts := latin_word(word):
                joined.append((*parts, word))
            elif word:
                others.append(word)
        model = self.tokenizer.model

        def part(text: str) -> bytes:
            counts = out.get(text) or self.known.get(text)
            if counts is None:
                expected = len(model.tokenize(byte_level(text)))
                counts = out[text] = self.checked(text, self.of_letters(text), expected)
            return counts

        for letters, marks, word in sorted(joined):  # neighbours share their beginnings
            counts = part(letters)
            if marks:
                total = int.from_bytes(counts[-4:], "little")
                behind = part(marks)
                counts = counts[:-4] + pack(f"<{len(behind) // 4}I", *(total + n for n in unpack(f"<{len(behind) // 4}I", behind)))
            out[word] = counts
        for word, e in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            out[word] = self.checked(word, self.of_word(word), len(e.ids))
        return out

    def of_texts(self, texts: list[str]) -> list[np.ndarray]:
        """For each text, the counts after 1, 2, ... characters; the last is the text's token count."""
        if self.known.full():
            self.known_followers = {}
        words, at, texts_at = distinct(pieces(texts))
        joined, ends = put_together(pa.array(self.known.look_up(words, self.learn), pa.large_binary()), at)
        joined, ends = np.frombuffer(joined, "<u4"), ends // 4
        before = np.append(0, np.cumsum(joined[ends[1:] - 1], dtype=np.int64))  # tokens of all words before each
        before = before[:-1] - np.repeat(before[texts_at[:-1]], np.diff(texts_at))
        counts = joined + np.repeat(before.astype("<u4"), np.diff(ends))
        cuts = ends[texts_at].tolist()
        return [counts[i : j - 1] for i, j in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def prefix_tokens(path: str) -> PrefixTokens:
    return PrefixTokens(path)


def count_prefix_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, prefix_tokens) for every document.

    `prefix_tokens` holds one little-endian 32-bit count for each character of
    the text.  A null text counts as empty: no bytes, no tokens, no counts.
    Repeated rows give repeated results, and other columns are not read.
    """

    def run(batches):
        counter = prefix_tokens(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [t or "" for t in part.column("text").to_pylist()]
                counts = counter.of_texts(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(t.encode()) for t in texts], pa.int64()),
                        pa.array([int(c[-1]) if len(c) else 0 for c in counts], pa.int64()),
                        pa.array([c.tobytes() for c in counts], pa.binary()),
                    ],
                    ["doc_id", "n_bytes", "n_tokens", "prefix_tokens"],
                )

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint, prefix_tokens binary"
    )


@F.pandas_udf(LongType())
def _longest(counts, budget):
    import pandas as pd

    def cut(c, b):
        fits = np.flatnonzero(np.frombuffer(c, "<u4") <= b)
        return int(fits[-1]) + 1 if len(fits) else 0

    return pd.Series([None if c is None else cut(c, b) for c, b in zip(counts, budget)], dtype="Int64")


def longest_prefix(counts: Column | str, budget: int) -> Column:
    """Characters of the longest prefix that has at most `budget` tokens."""
    return _longest(counts, F.lit(budget))


def tokens_before(counts: Column | str, characters: Column | int) -> Column:
    """Token count of the first `characters` characters; beyond the end, of the whole text."""
    counts = F.col(counts) if isinstance(counts, str) else counts
    characters = F.lit(characters) if isinstance(characters, int) else characters
    at = F.least(characters, (F.length(counts) / 4).cast("int")).cast("int")
    swapped = [F.hex(F.substring(counts, at * 4 - i, F.lit(1))) for i in range(4)]
    return F.when(at <= 0, F.lit(0)).otherwise(F.conv(F.concat(*swapped), 16, 10).cast("bigint"))
