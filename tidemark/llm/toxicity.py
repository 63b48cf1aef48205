"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Nobody confirms that a document is harmless, so the classifier never sees a
negative example.  It sees confirmed toxic documents and documents of unknown
kind, of which a known share (the class prior) is toxic.  The loss on toxic
documents, weighted by the prior, is taken off the loss that unlabelled ones
would have as negatives; what remains estimates the loss on true negatives.  It
can't be below zero, so when it falls there, the fit is undone by a step back
instead of driven on.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import slices

#: Confirmed toxic and unlabelled documents that the classifier is fitted on, each at most.
SAMPLE = 8000
#: Hashed features counted, and those kept: the ones most typical of confirmed documents.
HASHED, KEPT = 1 << 20, 4096
#: Lengths of the beginnings of longer words that are features besides the whole words, for inflected forms.
STEMS = (3, 4, 5, 6, 7, 8)
WORD = re.compile(r"[^\W\d_]+")
REMEMBERED_WORDS = 80_000


def word_features(word: str) -> list[int]:
    parts = {word, *(word[:n] + "*" for n in STEMS if len(word) > n)}
    return [xxhash.xxh3_64_intdigest(p) & (HASHED - 1) for p in sorted(parts)]


class Features:
    """The distinct features of texts, of those in `kept` if it is given (then as positions in it)."""

    def __init__(self, kept: np.ndarray | None = None):
        self.position = None if kept is None else {int(f): i for i, f in enumerate(kept)}
        self.known: dict[str, tuple[int, ...]] = {}

    def of_word(self, word: str) -> tuple[int, ...]:
        found = word_features(word)
        return tuple(found if self.position is None else (self.position[f] for f in found if f in self.position))

    def __call__(self, text: str | None) -> np.ndarray:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        out: set[int] = set()
        known = self.known
        for word in set(WORD.findall((text or "").lower())):
            found = known.get(word)
            if found is None:
                found = known[word] = self.of_word(word)
            if found:
                out.update(found)
        return np.fromiter(sorted(out), np.int64, len(out))


class Classifier:
    """A linear model on kept features."""

    def __init__(self, kept: np.ndarray, weights: np.ndarray, bias: float):
        self.kept, self.weights, self.bias = kept, weights, bias

    def probability(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[found].sum() + self.bias, -30, 30))))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], kept: np.ndarray, prior: float, steps: int = 400) -> Classifier:
    """Minimise the non-negative risk with Adam; a step back replaces the step where the negatives' risk is below zero."""
    rows = toxic + unlabelled
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.concatenate(rows) if rows else np.empty(0, np.int64)
    is_toxic = np.arange(len(rows)) < len(toxic)
    n_toxic, n_unlabelled = max(1, len(toxic)), max(1, len(unlabelled))
    w = np.zeros(len(kept) + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        g = np.bincount(owner, w[feature], len(rows)) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(g, -30, 30)))
        as_negative = np.logaddexp(0, g)  # loss if the document were harmless
        rest = as_negative[~is_toxic].sum() / n_unlabelled - prior * as_negative[is_toxic].sum() / n_toxic
        of_rest = np.where(is_toxic, -prior * p / n_toxic, p / n_unlabelled)
        slope = np.where(is_toxic, prior * (p - 1) / n_toxic, 0) + of_rest if rest >= 0 else -of_rest
        grad = np.append(np.bincount(feature, slope[owner], len(kept)), slope.sum())
        grad[:-1] += 2e-4 * w[:-1]
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Classifier(kept, w[:-1], float(w[-1]))


def learn(docs: DataFrame, confirmed: DataFrame, prior: float, may_learn: Column) -> Classifier:
    """Fit on at most SAMPLE documents whose doc_id is in `confirmed`, and as many others.

    `may_learn` says which documents may be used at all.  Both samples are
    drawn by a hash of the doc_id.  Without a confirmed document, the score of
    every text is the prior.
    """
    draw = F.xxhash64("doc_id")
    positive = confirmed.select(F.col("doc_id").cast("bigint")).distinct().orderBy(draw, "doc_id").limit(SAMPLE)
    ids = [r[0] for r in positive.collect()]  # at most SAMPLE numbers
    texts = docs.where(may_learn & F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    share = min(1.0, SAMPLE / max(1, texts.count()))
    drawn = F.pmod(draw, F.lit(1 << 30)) < int(share * (1 << 30))
    chosen = docs.sparkSession.createDataFrame([(i,) for i in ids], "doc_id bigint").withColumn("toxic", F.lit(True))
    sample = texts.join(F.broadcast(chosen), "doc_id", "left").where(drawn | F.col("toxic"))
    sample = sample.select("text", F.coalesce("toxic", F.lit(False)).alias("toxic"), drawn.alias("drawn"))

    def count(batches):
        features, counts, n = Features(), np.zeros((2, HASHED), np.int32), [0, 0]
        for batch in batches:
            for text, toxic, drawn in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic", "drawn"))):
                found = features(text)
                for k in [0] * toxic + [1] * drawn:
                    counts[k][found] += 1
        seen = np.flatnonzero(counts.sum(0) > 0)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0][seen], pa.int64()), pa.array(counts[1][seen], pa.int64())], ["feature", "toxic", "drawn"])

    n_toxic, n_drawn = max(1, len(ids)), max(1, round(share * texts.count()))
    counted = sample.mapInArrow(count, "feature bigint, toxic bigint, drawn bigint").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("drawn").alias("drawn")
    )
    rate, usual = F.col("toxic") / n_toxic, F.col("drawn") / n_drawn
    typical = (rate - usual) / F.sqrt((rate + usual + 2 / n_toxic) / n_toxic)
    best = counted.where(F.col("toxic") >= 3).withColumn("typical", typical).where("typical > 3")
    kept = np.array(sorted(r["feature"] for r in best.orderBy(F.desc("typical"), "feature").limit(KEPT).collect()), np.int64)

    def describe(batches):
        features = Features(kept)
        for batch in batches:
            found = [features(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64())), batch.column("toxic"), batch.column("drawn")], ["found", "toxic", "drawn"])

    rows = sample.mapInArrow(describe, "found array<bigint>, toxic boolean, drawn boolean").collect()
    as_array = lambda r: np.array(r["found"], np.int64)
    return fit([as_array(r) for r in rows if r["toxic"]], [as_array(r) for r in rows if r["drawn"]], kept, prior)


def score_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """All columns of `docs` and `toxicity`, the probability (0 to 1) that the whole text is toxic.

    A null text counts as empty; an empty one has the score of a text without
    any known feature.  A column named toxicity is replaced.
    """
    names = [c for c in docs.columns if c != "toxicity"]
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names)

    def run(batches):
        features = Features(classifier.kept)
        for batch in batches:
            for part in slices(batch, "text"):
                scores = [classifier.probability(features(t)) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], [*names, "toxicity"])

    return docs.select(*names).mapInArrow(run, f"{schema}, toxicity double")


def toxic_share(labels: DataFrame) -> float:
    """The class prior: the share of confirmed documents among all that were looked at, between 0.1 % and 50 %."""
    toxic, n = labels.agg(F.sum((F.col("toxic") == 1).cast("int")), F.count("toxic")).first()
    return min(0.5, max(0.001, (toxic or 0) / max(1, n)))
