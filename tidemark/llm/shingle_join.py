"""Exact similarity join of documents by the words they share.

A document is the set of its distinct runs of `words` words.  Two documents
link when their sets' Jaccard similarity reaches the threshold.

* Equal sets are one set from the start, however many documents have it.
* All tasks use one order of shingles, common ones last.  Similar sets must
  share a shingle among the first few of each, and small sets even several.
  So small sets are found by fixed-size subsets of their first shingles, large
  sets by scanning the inverted list of each one; a cost estimate for these
  data says which sets are small.  Passages that many documents contain are at
  the end of the order and bring nothing together.
* Where a few sets meet under a key, each pair is a candidate.  Each set is
  compared with one partner first; pairs that this connects need no comparison,
  so what is sent between machines follows the number of sets, not of pairs.
* Where many sets meet, they are compared with one of them, the hub, first.
  Those that link to it need no comparison with each other; only the loose rest
  is compared with all.
* Sizes and parity bits, which bound the difference of two sets from below,
  rule out most candidates before whole sets are compared.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.graph import connected_components
from tidemark.llm.tables import if_small, slices, stored

#: Counters of the sketch that tells common shingles from others; its size doesn't depend on the corpus.
COUNTERS = 1 << 20
#: Counters that are added up at once.
BLOCK = 1 << 14
#: What one comparison within an inverted list costs, against one more key for a set.
COMPARISON_COST = 0.02
#: Parity bits of a set with SHORT shingles; larger and smaller sets have more and fewer, always a power of two.
SHORT_BITS, SHORT = 512, 700
#: Sets under one key up to which every pair of them is a candidate.
FEW = 50
MIX = np.uint64(0xFF51AFD7ED558CCD)
#: Text that is hashed at once.
SLICE_BYTES = 500_000

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: An odd factor for polynomial hashes, and its inverse modulo 2^64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


class Shingler:
    """Sorted distinct 64-bit hashes of the shingles of texts, all texts of a list at once."""

    def __init__(self, words: int):
        self.words = words
        self.powers = self.inverses = np.ones(1, np.uint64)

    def word_hashes(self, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word starts, and its hash: the difference of two running sums, moved to the power 0."""
        if len(raw) > len(self.powers):
            n = len(raw) + len(raw) // 4
            self.powers = np.cumprod(np.append(np.uint64(1), np.full(n, FACTOR, np.uint64)))
            self.inverses = np.cumprod(np.append(np.uint64(1), np.full(n, INVERSE, np.uint64)))
        edge = np.diff(~SPACE[raw], prepend=False, append=False)
        at = np.flatnonzero(edge)
        starts, ends = at[::2], at[1::2]
        running = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * self.powers[: len(raw)], out=running[1:])
        h = (running[ends] - running[starts]) * self.inverses[starts]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return starts, h ^ (h >> np.uint64(32))

    def joined(self, h: np.ndarray, words: int) -> np.ndarray:
        """The hash of each run of `words` words."""
        n = max(0, len(h) - words + 1)
        out = np.zeros(n, np.uint64)
        for i in range(words):
            out = (out ^ h[i : i + n]) * MIX
            out ^= out >> np.uint64(29)
        return out

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        # On bytes, lower() changes A-Z only.
        whole = b"\n".join(texts).lower()
        starts, h = self.word_hashes(np.frombuffer(whole, np.uint8))
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)])).tolist()
        runs = self.joined(h, self.words)
        out = []
        for a, b in zip(bounds, bounds[1:]):
            n = b - a
            out.append(np.unique(runs[a : b - self.words + 1]) if n >= self.words else self.joined(h[a:b], n) if n else h[:0])
        return out


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def identified(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_id) for each row; set_id is a hash of the whole set, null if it is empty.

    Each task adds rows with nothing but `block` and `counts`: how many of its shingles fall on each counter of a block.
    """

    def run(batches):
        shingle, counts = Shingler(words), np.zeros(COUNTERS, np.int64)
        kinds = {"doc_id": pa.int64(), "n_shingles": pa.int64(), "set_id": pa.int64(), "block": pa.int64(), "counts": pa.list_(pa.int64())}
        rows = lambda *columns: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                sets = shingle(texts(part))
                found = np.concatenate(sets) & np.uint64(COUNTERS - 1)
                counts += np.bincount(found.astype(np.int64), minlength=COUNTERS)
                none = [None] * len(sets)
                yield rows(part.column("doc_id"), [len(s) for s in sets], list(map(set_id, sets)), none, none)
        blocks = counts.reshape(-1, BLOCK)
        none = [None] * len(blocks)
        yield rows(none, none, none, range(len(blocks)), list(blocks))

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_id bigint, block bigint, counts array<bigint>"
    )


def set_id(shingles: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def common_shingles(counts: DataFrame) -> tuple[np.ndarray, float]:
    """How common each counter's shingles are (0: not), and the mean length of the other inverted lists.

    Every shingle of every document is counted.  A counter that stands out from
    the rest holds a shingle that many documents share.
    """

    def add(table: pa.Table) -> pa.Table:
        total = sum(row.values.to_numpy() for row in table.column("counts"))
        return pa.table({"block": table.column("block")[:1], "counts": pa.array([total], pa.list_(pa.int64()))})

    blocks = counts.select("block", "counts").groupBy("block").applyInArrow(add, "block bigint, counts array<bigint>").toPandas()
    counts = np.zeros((COUNTERS // BLOCK, BLOCK))
    for block, total in zip(blocks["block"], blocks["counts"]):
        counts[block] = total
    counts = counts.ravel()
    usual = np.median(counts)
    above = counts - usual - 6 * math.sqrt(usual + 1)
    common = np.where(above > 0, 1 + np.log2(np.maximum(above, 1)), 0).astype(np.uint8)
    rest = counts[common == 0]
    return common, float(rest.var() / max(rest.mean(), 1)) if len(rest) else 1.0


class Keys:
    """Keys under which any two linked sets meet.

    A linked set lacks at most `missing(n)` of its n shingles in the other one.
    So the first k common shingles are among the first missing(n) + k of each.
    """

    def __init__(self, similarity: Fraction, common: np.ndarray, small: int):
        self.similarity, self.common, self.small = similarity, common, small
        self.overlap = math.ceil(similarity * (small + 1))  # from this size on, a set can link to a large one

    def missing(self, n: int) -> int:
        return n - math.ceil(self.similarity * n)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        n = len(shingles)
        if n < 2:
            return np.empty(0, np.uint64)  # links to equal sets only
        rank = self.common[(shingles & np.uint64(COUNTERS - 1)).astype(np.int64)]
        first = shingles[np.lexsort((shingles, rank))[: self.missing(n) + 2]]
        lists = first[: self.missing(n) + 1] if n >= self.overlap else first[:0]
        if n > self.small:
            return lists
        i, j = np.triu_indices(len(first), 1)
        return np.concatenate([lists, (first[i] * MIX) ^ (first[j] + MIX)])


def small_sizes(similarity: Fraction, list_length: float) -> int:
    """The largest size at which enumerating pairs of shingles costs no more than scanning inverted lists."""
    n = 1
    while True:
        missing = n + 1 - math.ceil(similarity * (n + 1))
        if (missing + 2) / 2 > 1 + COMPARISON_COST * list_length:
            return n
        n += 1


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    n = 128
    while n * SHORT < SHORT_BITS * len(shingles):
        n *= 2
    odd = np.bincount((shingles >> np.uint64(16)).astype(np.int64) & (n - 1), minlength=n) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def described(docs: DataFrame, words: int, keys: Keys) -> DataFrame:
    """(doc_id, n_shingles, set_id, bits, keys) for each row."""

    def run(batches):
        shingle = Shingler(words)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                sets = shingle(texts(part))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(list(map(set_id, sets)), pa.int64()),
                        pa.array(list(map(parity_bits, sets)), pa.list_(pa.int64())),
                        pa.array([keys(s).view(np.int64) for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_id", "bits", "keys"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_id bigint, bits array<bigint>, keys array<bigint>"
    )


def sizes_fit(a: str, b: str, similarity: Fraction) -> Column:
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return F.least(n, m) * similarity.denominator >= F.greatest(n, m) * similarity.numerator


def may_link(a: str, b: str, similarity: Fraction) -> Column:
    """False only for pairs whose sizes or parity bits rule a link out."""
    p, q = similarity.numerator, similarity.denominator
    total = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    x, y = F.col(f"{a}.bits"), F.col(f"{b}.bits")
    n = F.least(F.size(x), F.size(y))
    xor = lambda u, v: u.bitwiseXOR(v)
    # The halves of twice as many bits add up to the bits that a smaller set has.
    folded = lambda bits: F.when(F.size(bits) == n, bits).otherwise(F.zip_with(F.slice(bits, 1, n), F.slice(bits, n + 1, n), xor))
    odd = F.aggregate(F.zip_with(folded(x), folded(y), xor), F.lit(0), lambda found, word: found + F.bit_count(word))
    comparable = F.greatest(F.size(x), F.size(y)) <= 2 * n
    # Linked sets differ in (n + m) * (q - p) / (q + p) shingles at most.
    return sizes_fit(a, b, similarity) & (~comparable | (odd * (q + p) <= total * (q - p)))


def in_order(a: Column | str, b: Column | str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def pairs_of_few(met: DataFrame, slim: DataFrame, similarity: Fraction) -> DataFrame:
    """Candidates (a, b) that meet under a key of at most FEW sets.

    `reach` is how many shingles a set can share if the key is the first that
    it shares; linked sets share enough of them under their first key.
    """
    few = met.where(F.col("members") <= FEW)
    x, y = few.alias("x"), few.alias("y")
    p, q = similarity.numerator, similarity.denominator
    enough = F.least("x.reach", "y.reach") * (p + q) >= (F.col("x.n_shingles") + F.col("y.n_shingles")) * p
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.set_id") < F.col("y.set_id")) & sizes_fit("x", "y", similarity) & enough)
    pairs = pairs.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct().alias("pair")
    both = pairs.join(slim.alias("x"), F.col("pair.a") == F.col("x.set_id")).join(slim.alias("y"), F.col("pair.b") == F.col("y.set_id"))
    return both.where(may_link("x", "y", similarity)).select("pair.a", "pair.b")


def partners(pairs: DataFrame) -> DataFrame:
    """(set_id, partner): for every set of the pairs (a, b), the one with most pairs among those that it is paired with."""
    both = pairs.union(pairs.select("b", "a"))
    weight = both.groupBy(F.col("a").alias("b")).agg(F.count("*").alias("weight"))
    best = both.join(weight, "b").groupBy("a").agg(F.max(F.struct("weight", "b")).alias("best"))
    return best.select(F.col("a").alias("set_id"), F.col("best.b").alias("partner"))


def unconnected(pairs: DataFrame, chosen: DataFrame, known: DataFrame) -> DataFrame:
    """Those pairs (a, b) that links to partners don't connect; `known` has each link (set_id, hub) in both directions."""
    to = chosen.join(known.select("set_id", F.col("hub").alias("partner")), ["set_id", "partner"], "left_semi")
    a, b = to.toDF("a", "of_a"), to.toDF("b", "of_b")
    connected = (F.col("of_a") == F.col("of_b")) | (F.col("of_a") == F.col("b")) | (F.col("of_b") == F.col("a"))
    return pairs.join(a, "a", "left").join(b, "b", "left").where(~F.coalesce(connected, F.lit(False))).select("a", "b")


def similar_pairs(docs: DataFrame, sets: DataFrame, words: int, keys: Keys) -> DataFrame:
    """Links (a, b) between different sets; enough of them to connect all that are connected.

    `sets` has one row (set_id, n_shingles, bits, keys, doc_id) for each distinct set.
    """
    similarity, size = keys.similarity, F.col("n_shingles")
    slim = sets.select("set_id", "n_shingles", "bits")
    listed = sets.select("set_id", "n_shingles", F.posexplode("keys").alias("at", "key"))
    # The keys of large sets are their first shingles in the common order.
    listed = listed.select("key", "set_id", "n_shingles", F.when(size > keys.small, size - F.col("at")).otherwise(size).alias("reach"))
    members = F.count("*").over(Window.partitionBy("key")).alias("members")
    met = stored(listed.select("*", members).where("members > 1"), "met")

    crowded = met.where(F.col("members") > FEW).select("key", "set_id", "members")
    # The hub of a key is the member that meets most others: of edited copies, the original.
    weight = crowded.groupBy("set_id").agg(F.sum("members").alias("weight"))
    hubs = crowded.join(weight, "set_id").groupBy("key").agg(F.max(F.struct("weight", "set_id")).alias("hub"))
    groups = crowded.join(hubs, "key").select(F.col("hub.set_id").alias("hub"), "set_id").where("hub <> set_id").distinct()
    groups = stored(groups.join(slim, "set_id"), "groups")

    to_hub = groups.alias("a").join(slim.alias("b"), F.col("a.hub") == F.col("b.set_id"))
    to_hub = to_hub.where(may_link("a", "b", similarity)).select(*in_order("a.set_id", "a.hub"))
    few = stored(pairs_of_few(met, slim, similarity), "few")
    chosen = stored(partners(few), "partners")
    first = to_hub.union(chosen.select(*in_order("set_id", "partner")))
    first = stored(first.distinct(), "candidates")
    linked = verified(first, docs, sets, words, similarity)

    known = linked.union(linked.select("b", "a")).select(F.col("a").alias("set_id"), F.col("b").alias("hub"), F.lit(True).alias("linked"))
    members = groups.join(known, ["hub", "set_id"], "left").withColumn("linked", F.coalesce("linked", F.lit(False)))
    members = stored(members, "members")
    a, b = members.where("not linked").alias("a"), members.alias("b")
    rest = a.join(
        b,
        (F.col("a.hub") == F.col("b.hub"))
        & (F.col("b.linked") | (F.col("a.set_id") < F.col("b.set_id")))
        & may_link("a", "b", similarity),
    ).select(*in_order("a.set_id", "b.set_id"))
    rest = rest.union(unconnected(few, chosen, known)).distinct().join(first, ["a", "b"], "left_anti")
    return linked.union(verified(stored(rest, "candidates"), docs, sets, words, similarity))


def whole_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(set_id, shingles) of the sets in `wanted`, taken from the text of a document that has each."""

    def run(batches):
        shingle = Shingler(words)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                sets = shingle(texts(part))
                ids = list(map(set_id, sets))
                yield pa.RecordBatch.from_arrays(
                    [part.column("set_id"), pa.array(ids, pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["set_id", "found", "shingles"],
                )

    found = docs.join(if_small(wanted), "doc_id").select("set_id", "text").mapInArrow(
        run, "set_id bigint, found bigint, shingles array<bigint>"
    )
    # A repeated doc_id can have other texts too.
    return found.where("set_id = found").select("set_id", "shingles")


def verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, similarity: Fraction) -> DataFrame:
    """Those of some written pairs (a, b) whose whole sets reach the similarity."""
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    wanted = stored(wanted.join(sets.select("set_id", "doc_id"), "set_id"), "wanted")
    whole = stored(whole_sets(docs, wanted, words), "sets")
    a = whole.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    b = whole.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    either = F.size("of_a") + F.size("of_b") - both
    near = both * similarity.denominator >= either * similarity.numerator
    return stored(pairs.join(a, "a").join(b, "b").where(near).select("a", "b").distinct(), "linked")


def link_documents(
    docs: DataFrame, words: int = 5, similarity: Fraction = Fraction(4, 5), small: int | None = None
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs`.

    component_id is the smallest doc_id that can be reached by links, the
    document's own included.  A text with fewer than `words` words is one
    shingle; a null text, or one without words, is empty and links to nothing.
    Rows without a doc_id link like others and have the component's id, null if
    no member has one.  `small` sets the largest size whose sets are found by
    subsets; by default, a cost estimate does.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    found = stored(identified(docs, words), "shingled")
    rows = found.where("counts is null").select("doc_id", "n_shingles", "set_id")
    common, list_length = common_shingles(found.where("counts is not null"))
    keys = Keys(similarity, common, small_sizes(similarity, list_length) if small is None else small)
    sets = stored(described(docs, words, keys).where("set_id is not null and doc_id is not null").dropDuplicates(["set_id"]), "distinct-sets")
    components = connected_components(similar_pairs(docs, sets, words, keys)).withColumnRenamed("id", "set_id")
    smallest = rows.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("smallest"))
    smallest = smallest.join(components, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    of_component = smallest.groupBy("component").agg(F.min("smallest").alias("component_id"))
    labels = smallest.join(of_component, "component").select("set_id", "component_id")
    return rows.join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
