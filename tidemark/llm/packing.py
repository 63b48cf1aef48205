"""Packing documents into fixed windows next to their lexical neighbours.

Every document is tokenized once and routed to a shard by its rarest token, so
documents that share rare vocabulary meet.  A shard builds a BM25 inverted
index over its documents.  Each window starts from a seed document; the index
returns the seed's best neighbours that no window has used yet, and they fill
the window in score order.  A document that crosses the end of a window is cut
there, and its rest seeds the next one, so windows have no padding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import map_batches, release_memory, slices, stored
from tidemark.llm.words import forget_words, load_tokenizer, word_encoder

#: Tokens that one inverted index covers.  A task builds one index after the
#: other, so its memory doesn't depend on how many rows its partition has.
SHARD_TOKENS = 4_000_000
#: Tokens in more than this share of a shard's documents have a weight for each document instead of a list.
COMMON = 1 / 8
#: Neighbours that one look-up returns; the next look-up returns the next ones.
AT_ONCE = 32
#: BM25's saturation of repeated tokens and its length correction.
K1, B = 1.2, 0.75

PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, ids): little-endian 32-bit ids of each whole text, then `end_id`."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        release_memory()
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [x + end for x in encoder.encode(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, ids binary"
    )


def document_frequencies(tokens: DataFrame, vocabulary: int) -> tuple[np.ndarray, int]:
    """In how many documents each token occurs, and the number of documents.

    The result has one number for each entry of the vocabulary, however many
    documents there are, so it fits the driver and every task.
    """

    def count(batches):
        forget_words()  # a worker process that encoded texts before still holds them
        seen = np.zeros(vocabulary + 1, np.int64)  # the last entry counts documents
        last = np.zeros(vocabulary, np.int64)  # where each token was seen last in its document
        for batch in batches:
            for ids in batch.column("ids"):
                x = np.frombuffer(ids.as_buffer(), "<u4")
                at = np.arange(len(x))
                last[x] = at
                seen[x[last[x] == at]] += 1  # each distinct token once, without sorting
            seen[-1] += batch.num_rows
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["token", "n"])

    rows = (
        tokens.select("ids").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    ).toPandas()
    out = np.zeros(vocabulary + 1, np.int64)
    out[rows["token"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out[:-1], int(out[-1])


class Shard:
    """A BM25 inverted index over one shard's documents."""

    def __init__(self, ids: list[np.ndarray], idf: np.ndarray):
        terms, counts, owners = [], [], []
        for i, x in enumerate(ids):
            t, c = np.unique(x, return_counts=True)
            terms.append(t)
            counts.append(c)
            owners.append(np.full(len(t), i, np.int32))
        self.of = terms
        term, tf, doc = np.concatenate(terms), np.concatenate(counts).astype(np.float32), np.concatenate(owners)
        length = np.array([len(x) for x in ids], np.float32)
        order = np.argsort(term, kind="stable")
        self.doc = doc[order]
        norm = K1 * (1 - B + B * length / length.mean())
        self.weight = (idf[term] * tf * (K1 + 1) / (tf + norm[doc])).astype(np.float32)[order]
        self.starts = np.searchsorted(term[order], np.arange(len(idf) + 1))
        self.free = np.ones(len(ids), bool)
        self.at = np.arange(len(ids))  # the documents that are still in the index
        common = np.flatnonzero(np.diff(self.starts) > COMMON * len(ids))
        self.row = np.full(len(idf), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), len(ids)), np.float32)
        listed = np.ones(len(term), bool)
        for row, t in zip(self.rows, common):
            span = slice(self.starts[t], self.starts[t + 1])
            row[self.doc[span]], listed[span] = self.weight[span], False
        self.keep(listed)

    def keep(self, listed: np.ndarray) -> None:
        """Drop all other entries of the lists."""
        self.starts = np.concatenate([[0], np.cumsum(listed)])[self.starts]
        self.doc, self.weight = self.doc[listed], self.weight[listed]

    def drop_used(self) -> None:
        """Leave only unused documents in the index."""
        free = self.free[self.at]
        self.keep(free[self.doc])
        self.doc = (np.cumsum(free) - 1)[self.doc]
        self.rows, self.at = self.rows[:, free], self.at[free]

    def neighbours(self, seed: int) -> np.ndarray:
        """The best unused documents by BM25 score for all distinct tokens of the seed; ties by position."""
        free = self.free[self.at]
        if free.sum() < 0.8 * len(free):
            self.drop_used()
            free = self.free[self.at]
        terms = self.of[seed]
        rows = self.row[terms]
        asked = np.zeros(len(self.rows), np.float32)
        asked[rows[rows >= 0]] = 1
        spans = [slice(a, b) for a, b in zip(self.starts[terms], self.starts[terms + 1]) if a < b]
        score = (asked @ self.rows).astype(np.float64)
        if spans:
            hit = np.concatenate([self.doc[s] for s in spans])
            score += np.bincount(hit, np.concatenate([self.weight[s] for s in spans]), len(free))
        score[~free] = 0
        found = np.flatnonzero(score)
        if len(found) > AT_ONCE:
            found = np.sort(found[np.argpartition(-score[found], AT_ONCE)[:AT_ONCE]])
        return self.at[found[np.argsort(-score[found], kind="stable")]]


class Packer:
    """Fills the windows of one partition, shard after shard."""

    def __init__(self, window: int, idf: np.ndarray, first_sequence: int):
        self.window, self.idf, self.sequence = window, idf, first_sequence
        self.room, self.rows, self.open = window, [], []

    def add(self, doc_id, ids: np.ndarray) -> bool:
        """Put a document into the current window and, while it lasts, the next ones; True if one was begun."""
        start, begun = 0, False
        while start < len(ids):
            n = min(self.room, len(ids) - start)
            self.open.append((doc_id, start, n, ids[start : start + n].tobytes(), len(ids)))
            start, self.room = start + n, self.room - n
            if not self.room:
                self.close()
                begun = True
        return begun

    def close(self) -> None:
        offset = 0
        for piece in self.open:
            self.rows.append((*piece, self.sequence, offset))
            offset += piece[2]
        self.sequence, self.room, self.open = self.sequence + 1, self.window, []

    def pack(self, docs: list[tuple[int, np.ndarray]]) -> None:
        """Place every document of a shard."""
        shard = Shard([ids for _, ids in docs], self.idf)
        seed = None
        for first in range(len(docs)):
            while seed is not None or shard.free[first]:
                if seed is None:
                    seed = first
                    shard.free[seed] = False
                    self.add(*docs[seed])
                near = shard.neighbours(seed)
                if not len(near):
                    seed = None
                for i in near:
                    shard.free[i] = False
                    if self.add(*docs[i]):  # what is left of it opens the next window, so its neighbours follow
                        seed = i
                        break

    def finish(self) -> None:
        """Cut what is left into sequences whose lengths are powers of two, which need no padding."""
        left, self.open, self.room = self.open, [], self.window
        total = sum(p[2] for p in left)
        for doc_id, start, n, ids, doc_tokens in left:
            done = 0
            while done < n:
                if not self.open:
                    self.room = 1 << (total.bit_length() - 1)
                take = min(self.room, n - done)
                self.open.append((doc_id, start + done, take, ids[4 * done : 4 * (done + take)], doc_tokens))
                done, self.room, total = done + take, self.room - take, total - take
                if not self.room:
                    self.close()

    def batch(self) -> pa.RecordBatch:
        names = [x.split()[0] for x in PIECES.split(", ")]
        columns = list(zip(*self.rows)) or [[]] * len(names)
        self.rows = []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for c, n in zip(columns, names)], names
        )


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of at most `window` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before it),
    length, ids (little-endian 32-bit), doc_tokens, sequence_id and offset in
    the sequence.  A null or empty text is the end token alone.  Repeated rows
    and rows without a doc_id are packed like any others.  Sequences are full,
    except the last ones of a partition, whose lengths are powers of two.
    """
    if window & (window - 1):
        raise ValueError("the window must be a power of two")
    vocabulary = max(load_tokenizer(tokenizer).get_vocab_size(with_added_tokens=True), end_id + 1)
    tokens = stored(tokenized(docs, tokenizer, end_id), "tokens")
    frequency, n_docs = document_frequencies(tokens, vocabulary)
    idf = np.log1p((n_docs - frequency + 0.5) / (frequency + 0.5)).astype(np.float32)

    def route(batch):
        rarest = []
        for ids in batch.column("ids"):
            x = np.frombuffer(ids.as_buffer(), "<u4")
            rarest.append(int(x[np.argmax(idf[x])]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rarest, pa.int64())], ["doc_id", "ids", "rarest"])

    def pack(batches):
        from pyspark import TaskContext

        forget_words()
        packer = Packer(window, idf, TaskContext.get().partitionId() << 40)
        docs, held = [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                docs.append((doc_id, np.frombuffer(ids.as_py(), "<u4")))
                held += len(docs[-1][1])
                if held >= SHARD_TOKENS:
                    packer.pack(docs)
                    docs, held = [], 0
                    yield packer.batch()
        if docs:
            packer.pack(docs)
        packer.finish()
        yield packer.batch()

    routed = map_batches(tokens, route, "doc_id bigint, ids binary, rarest bigint")
    # The document id splits a token that very many documents share.
    return (
        routed.repartitionByRange("rarest", F.xxhash64("doc_id", "ids"))
        .sortWithinPartitions("rarest", "doc_id", "ids")
        .select("doc_id", "ids")
        .mapInArrow(pack, PIECES)
    )
