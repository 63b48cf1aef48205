"""Aligning the tokens of two tokenizers over the same bytes.

Both tokenizers cut the same bytes into intervals.  All intervals are sorted by
their start; where one starts at or beyond the largest end so far, a group of
tokens ends that nothing spans.  Within a group, tokens whose intervals overlap
are linked.  How often two tokens are linked in the whole corpus tells usual
counterparts from chance ones.

Neither tokenizer joins anything across the space before a word, so a task
aligns each distinct word once.  Pairs of tokens are counted where they are
found; the most frequent ones, of which there is a fixed number, then go to all
tasks, and only the rare rest meets its counts in a shuffle.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import release_memory, slices, stored
from tidemark.llm.words import BYTES, Remembered, distinct, put_together

#: A space between two characters that are certainly no white space for either tokenizer.
BEFORE_WORD = re.compile(r"(?<=[\w!-/:-@\[-`{-~]) (?=[\w!-/:-@\[-`{-~])")
#: Distinct words in each half of what a worker process remembers.
REMEMBERED = 150_000
#: Text that is cut into words at once.
SLICE_BYTES = 1_000_000
#: Pairs of tokens whose counts every task gets, and distinct pairs that a task counts before it passes them on.
FREQUENT, COUNTED = 1 << 19, 1 << 20
#: Links that are sorted at once to count them.
LINKS_AT_ONCE = 1 << 20


#: The tokens of a word: its groups as text, codes of its links as 64-bit numbers, and the number of A's tokens.
Aligned = tuple[bytes, bytes, int]
#: Stands for a word that the tokens of either side don't spell.
UNSPELLED: Aligned = (b"", b"", -1)


def tables_of(path: str):
    """A byte-level tokenizer (.json) or a sentencepiece model: a function from texts to id lists, and the bytes of each id."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        own = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        return lambda words: model.encode(words, num_threads=1), own
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    with open(path, encoding="utf-8") as f:
        described = json.load(f)
        if described["normalizer"] or "ByteLevel" not in json.dumps(described["pre_tokenizer"]):
            raise ValueError(f"{path}: not a byte-level tokenizer")
    byte = {c: i for i, c in enumerate(BYTES)}
    own = [b""] * tokenizer.get_vocab_size(with_added_tokens=True)
    for token, i in tokenizer.get_vocab(with_added_tokens=True).items():
        own[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    encode = lambda words: [e.ids for e in tokenizer.encode_batch_fast([f" {w}" for w in words], add_special_tokens=False)]
    return encode, own


class Aligner:
    """Aligns words by two tokenizers; both see a space before each word."""

    def __init__(self, a: str, b: str):
        (self.encode_a, self.bytes_a), (self.encode_b, self.bytes_b) = tables_of(a), tables_of(b)
        self.length_a, self.length_b = (np.array([len(x) for x in own]) for own in (self.bytes_a, self.bytes_b))
        # Each token as text, with the mark that stands before it: one at the begin of its side of a group, another inside.
        sides = ((";", self.bytes_a), (",", self.bytes_a), ("|", self.bytes_b), (",", self.bytes_b))
        self.marked = pa.array([f"{mark}{i}" for mark, own in sides for i in range(len(own))], pa.large_binary())
        self.known = Remembered(REMEMBERED)

    def spelled(self, words: list[str], a: list[list[int]], b: list[list[int]]) -> list[bool]:
        """Whether the tokens of both sides spell a space and the word; nearly always they all do, which one look tells."""
        whole = [f" {w}".encode() for w in words]
        ends, joined = np.cumsum([len(w) for w in whole]), b"".join(whole)

        def spells_all(own: list[bytes], lengths: np.ndarray, ids: list[list[int]]) -> bool:
            flat = list(chain.from_iterable(ids))
            at = np.append(0, np.cumsum(lengths[flat]))[np.cumsum([len(x) for x in ids])]
            return np.array_equal(at, ends) and b"".join(map(own.__getitem__, flat)) == joined

        if words and spells_all(self.bytes_a, self.length_a, a) and spells_all(self.bytes_b, self.length_b, b):
            return [True] * len(words)
        spell = lambda own, ids: b"".join([own[i] for i in ids])
        return [spell(self.bytes_a, x) == w == spell(self.bytes_b, y) for w, x, y in zip(whole, a, b)]

    def align(self, words: list[str]) -> dict[str, Aligned]:
        out = dict.fromkeys(words, UNSPELLED)
        a, b = self.encode_a(words), self.encode_b(words)
        fits = self.spelled(words, a, b)
        if not all(fits):
            words, a, b = ([x for x, fit in zip(column, fits) if fit] for column in (words, a, b))
        if not words:
            return out
        ids_a, ids_b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        end_a, end_b = np.cumsum(self.length_a[ids_a]), np.cumsum(self.length_b[ids_b])
        start_a, start_b = end_a - self.length_a[ids_a], end_b - self.length_b[ids_b]

        # Groups break where a start reaches the largest end before it.
        start, end = np.concatenate([start_a, start_b]), np.concatenate([end_a, end_b])
        order = np.lexsort((end, start))
        reached = np.maximum.accumulate(end[order])
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(np.append(True, start[order][1:] >= reached[:-1])) - 1
        group_a, group_b = group[: len(ids_a)], group[len(ids_a) :]

        # Each token of A overlaps a run of B's tokens.
        first, last = np.searchsorted(end_b, start_a, "right"), np.searchsorted(start_b, end_a, "left")
        n = last - first
        of_a = np.repeat(np.arange(len(ids_a)), n)
        of_b = np.arange(len(of_a)) - np.repeat(np.cumsum(n) - n - first, n)
        links = (ids_a[of_a] * len(self.bytes_b) + ids_b[of_b]).tobytes()

        # Groups as text.
        inside_a, inside_b = np.diff(group_a, prepend=-1) == 0, np.diff(group_b, prepend=-1) == 0
        size_a, size_b = len(self.bytes_a), len(self.bytes_b)
        marked = np.concatenate([ids_a + size_a * inside_a, ids_b + 2 * size_a + size_b * inside_b])
        texts, ends = put_together(self.marked, pa.array(marked[np.argsort(group, kind="stable")]))
        counts_a, counts = np.array([len(x) for x in a]), np.array([len(x) + len(y) for x, y in zip(a, b)])
        links_at = (8 * np.append(0, np.cumsum(n))[np.append(0, np.cumsum(counts_a))]).tolist()
        texts_at = ends[np.append(0, np.cumsum(counts))].tolist()
        for word, i, j, k, m, n_a in zip(words, texts_at, texts_at[1:], links_at, links_at[1:], counts_a.tolist()):
            out[word] = (bytes(texts[i:j]), links[k:m], n_a)
        return out

    def of_texts(self, texts: list[str]) -> list[Aligned | None]:
        """The alignment of each whole text; None if it is empty or not spelled by the tokens."""
        words, at, texts_at = distinct(pa.array([BEFORE_WORD.split(t) if t else [] for t in texts], pa.list_(pa.large_string())))
        if not words:
            return [None] * len(texts)
        *parts, n_a = zip(*self.known.look_up(words, self.align))
        (groups, groups_at), (links, links_at) = (put_together(pa.array(x, pa.large_binary()), at) for x in parts)
        n_a = np.array(n_a)[at.to_numpy()]
        tokens, unspelled = (np.append(0, np.cumsum(x))[texts_at] for x in (n_a, n_a < 0))
        usable = (np.diff(texts_at) > 0) & (np.diff(unspelled) == 0)
        groups_at, links_at = groups_at[texts_at].tolist(), links_at[texts_at].tolist()
        return [
            (bytes(groups[i + 1 : j]), bytes(links[k:m]), n) if use else None
            for use, i, j, k, m, n in zip(usable, groups_at, groups_at[1:], links_at, links_at[1:], np.diff(tokens).tolist())
        ]


@lru_cache(maxsize=1)
def aligner(a: str, b: str) -> Aligner:
    return Aligner(a, b)


def forget_words() -> None:
    """Free what this worker process remembers of words that it aligned."""
    aligner.cache_clear()
    release_memory()


def aligned_documents(docs: DataFrame, a: str, b: str) -> DataFrame:
    """(row, doc_id, n_a, n_b, n_groups, n_links, groups_sha256, links) for each document; `row` tells repeated rows apart."""

    def run(batches):
        from pyspark import TaskContext

        release_memory()
        row, known = TaskContext.get().partitionId() << 40, aligner(a, b)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found = known.of_texts([t or "" for t in part.column("text").to_pylist()])
                groups, links, n_a = zip(*(x or (b"", b"", 0) for x in found))
                n_groups = [g.count(b"|") for g in groups]
                n_b = [g.count(b",") + 2 * n - a for g, n, a in zip(groups, n_groups, n_a)]
                columns = {
                    "row": pa.array(np.arange(row, row + len(found))), "doc_id": part.column("doc_id"),
                    "n_a": pa.array(n_a, pa.int64()), "n_b": pa.array(n_b, pa.int64()), "n_groups": pa.array(n_groups, pa.int64()),
                    "n_links": pa.array([len(x) // 8 for x in links], pa.int64()),
                    "groups_sha256": pa.array([sha256(g).hexdigest() if g else "" for g in groups], pa.string()),
                    "links": pa.array(links, pa.binary()),
                }
                row += len(found)
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run,
        "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, links binary",
    )


def summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    pairs, at = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
    return pairs, np.bincount(at, np.concatenate([n for _, n in held])).astype(np.int64)


def counted_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pair, n) for the links of many documents, of which LINKS_AT_ONCE are looked at together; a pair can come again."""
    held, size = [], 0
    for batch in batches:
        for part in slices(batch, "links", 8 * LINKS_AT_ONCE):
            links = np.frombuffer(b"".join(part.column("links").to_pylist()), "<i8")
            for i in range(0, len(links), LINKS_AT_ONCE):
                held.append(np.unique(links[i : i + LINKS_AT_ONCE], return_counts=True))
                size += len(held[-1][0])
                if size > 2 * COUNTED:
                    held = [summed(held)]
                    size = len(held[0][0])
                    if size > COUNTED:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], ["pair", "n"])
                        held, size = [], 0
    if size:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in summed(held)], ["pair", "n"])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n): how many links of the corpus join each pair of tokens."""

    def count(batches):
        forget_words()  # a worker process that aligned texts before still holds them
        yield from counted_links(batches)

    return aligned.select("links").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))


def frequent_pairs(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent pairs in order, at most FREQUENT, and their counts."""
    level = F.floor(F.log2("n") * 8)  # a few hundred levels, whatever the counts are
    levels = counts.groupBy(level.alias("level")).count().collect()
    least, total = 1 << 20, 0
    for r in sorted(levels, key=lambda r: -r["level"]):
        total += r["count"]
        if total > FREQUENT:
            break
        least = r["level"]
    found = counts.where(level >= least).toPandas()
    order = np.argsort(found["pair"].to_numpy(np.int64))
    return found["pair"].to_numpy(np.int64)[order], found["n"].to_numpy(np.int64)[order]


def align_tokens(docs: DataFrame, a: str, b: str) -> DataFrame:
    """Align the tokens of tokenizers `a` (byte-level, .json) and `b` (sentencepiece, .model) in every document.

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links that are
    the most frequent of their B token), count_sum (how often the pair of each
    link is linked in all documents), groups_sha256 and links (the pairs, a * size
    of B's vocabulary + b, as little-endian 64-bit numbers).  Texts that are null
    or empty, or that either tokenizer's tokens don't spell, have no tokens.
    Repeated rows count each time; very long texts take the memory of one text.
    """
    size_b = len(aligner(a, b).bytes_b)
    aligned = stored(aligned_documents(docs, a, b), "aligned", "zstd")
    counts = stored(pair_counts(aligned), "pairs", "zstd")
    best = np.zeros(size_b, np.int64)  # one number for each token of B
    for r in counts.groupBy((F.col("pair") % size_b).alias("b")).agg(F.max("n").alias("n")).toLocalIterator():
        best[r["b"]] = r["n"]
    shared = docs.sparkSession.sparkContext.broadcast((*frequent_pairs(counts), best))

    def score(batches):
        forget_words()
        pairs, n, best = shared.value
        for batch in batches:
            columns = [[], [], [], []]
            for links in batch.column("links"):
                own, times = np.unique(np.frombuffer(links.as_buffer(), "<i8"), return_counts=True)
                at = np.minimum(np.searchsorted(pairs, own), max(len(pairs) - 1, 0))
                known = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
                count, usual = n[at[known]], best[own[known] % size_b]
                for column, value in zip(
                    columns, (times[known] @ count, times[known][count == usual].sum(), own[~known], times[~known])
                ):
                    column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["row", "count_sum", "n_best", "rare", "times"]
            )

    scored = aligned.select("row", "links").mapInArrow(
        score, "row bigint, count_sum bigint, n_best bigint, rare array<bigint>, times array<bigint>"
    )
    scored = stored(scored, "scored", "zstd")
    usual = docs.sparkSession.createDataFrame(pa.table({"b": np.arange(size_b), "usual": best}))
    rare = scored.select("row", F.explode(F.arrays_zip(F.col("rare").alias("pair"), "times")).alias("x")).select("row", "x.*")
    rare = rare.join(counts, "pair").join(usual, F.col("pair") % size_b == F.col("b"))
    rare = rare.groupBy("row").agg(
        F.sum(F.col("times") * F.col("n")).alias("rare_sum"), F.sum(F.when(F.col("n") == F.col("usual"), F.col("times")).otherwise(0)).alias("rare_best")
    )
    sums = scored.select("row", "count_sum", "n_best").join(rare, "row", "left").select(
        "row",
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
    )
    return aligned.join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "links"
    )
