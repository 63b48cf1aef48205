"""Language identification by interpolated Kneser-Ney character models.

Each language has a model of which letter follows the last three.  Frequent
continuations keep their counts less a discount; the discounted mass goes to
the next shorter context, where a letter counts by how many contexts it
follows, not by how often.  A model is a few sorted arrays: hashes of letter
sequences and their log-probabilities.  A text gets the language whose model
needs the fewest bits a letter; it is rejected when even that is more than
nearly all texts of that language need.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import slices

ORDER = 4
#: Labelled documents of each language that its model is fitted on, at most, and those that set its rejection limit.
SAMPLE, CALIBRATION = 600, 200
#: Share of a language's own texts that may be rejected.
REJECTED = 0.005
DISCOUNT = 0.75
START, GAP = 1, 32


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)])


def sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The last ORDER characters at each letter or gap of the texts, 16 bits each, and which text each belongs to.

    Letters are lower-case; whatever stands between words is one gap.
    """
    lowered = [chr(START) * (ORDER - 1) + t.lower() for t in texts]
    code = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), "<u4")
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    starts = np.zeros(len(code), bool)
    first = np.cumsum([0, *(len(t) for t in lowered[:-1])]) if lowered else np.empty(0, int)
    for i in range(ORDER - 1):
        starts[first + i] = True
    is_letter = letters()[code]
    code = np.where(starts, START, np.where(is_letter, code & 0xFFFF, GAP)).astype(np.uint64)
    keep = starts | is_letter | np.append(True, code[:-1] != GAP)
    code, owner, starts = code[keep], owner[keep], starts[keep]
    key = np.zeros(len(code), np.uint64)
    for back in range(ORDER - 1, -1, -1):
        key = (key << np.uint64(16)) | np.concatenate([np.zeros(back, np.uint64), code[: len(code) - back]])
    return key[~starts], owner[~starts]


def shorter(key: np.ndarray, n: int) -> np.ndarray:
    """The last n characters of each sequence."""
    return key & np.uint64((1 << 16 * n) - 1)


class Model:
    """Log-probabilities of sequences of 1 to ORDER characters, and of falling back from each context."""

    def __init__(self, key: np.ndarray):
        grams, counts = np.unique(key, return_counts=True)
        levels = {ORDER: (grams, counts.astype(float))}
        for n in range(ORDER - 1, 0, -1):  # a shorter sequence counts once for each character before it
            grams, counts = np.unique(shorter(levels[n + 1][0], n), return_counts=True)
            levels[n] = (grams, counts.astype(float))
        grams, counts = levels[1]
        self.floor = np.log(1 / (len(grams) + 1000))  # a letter that the language doesn't have
        self.seen, self.back = {1: (grams, np.log(counts / counts.sum() * 0.999))}, {}
        for n in range(2, ORDER + 1):
            grams, counts = levels[n]
            contexts, of = np.unique(grams >> np.uint64(16), return_inverse=True)
            total, kinds = np.bincount(of, counts), np.bincount(of)
            left = DISCOUNT * kinds / total
            p = (counts - DISCOUNT) / total[of] + left[of] * np.exp(self.log_probability(shorter(grams, n - 1), n - 1))
            self.seen[n], self.back[n] = (grams, np.log(p)), (contexts, np.log(left))

    def log_probability(self, key: np.ndarray, n: int = ORDER) -> np.ndarray:
        grams, value = self.seen[n]
        at = np.minimum(np.searchsorted(grams, key), len(grams) - 1)
        known = grams[at] == key
        out = np.where(known, value[at], self.floor)
        if n > 1 and not known.all():
            rest = key[~known]
            contexts, left = self.back[n]
            at = np.minimum(np.searchsorted(contexts, rest >> np.uint64(16)), len(contexts) - 1)
            fall = np.where(contexts[at] == rest >> np.uint64(16), left[at], 0.0)
            out[~known] = fall + self.log_probability(shorter(rest, n - 1), n - 1)
        return out


def entropies(texts: list[str], models: list[Model]) -> tuple[np.ndarray, np.ndarray]:
    """Nats a character of each text under each model, and how many letters and gaps each text has."""
    key, owner = sequences(texts)
    grams, at = np.unique(key, return_inverse=True)
    length = np.bincount(owner, minlength=len(texts))
    total = [np.bincount(owner, m.log_probability(grams)[at], len(texts)) for m in models]
    return -np.array(total).T / np.maximum(length, 1)[:, None], length


def learn_languages(labelled: DataFrame) -> dict[str, tuple[Model, float]]:
    """A model and a rejection limit for each non-null `lang` of `labelled` (doc_id, text, lang).

    Documents are drawn by a hash of their doc_id; SAMPLE and CALIBRATION
    bound how many of each language are read into its one task.
    """
    draw = F.xxhash64("doc_id", F.lit("language"))
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text", F.lit(0).alias("n"), draw.alias("draw"))
    counts = labelled.groupBy("lang").agg(F.count("*").alias("of"))
    share = F.least(F.lit(1.0), F.lit((SAMPLE + CALIBRATION) * 1.25) / F.col("of"))
    drawn = labelled.join(F.broadcast(counts), "lang").where(F.pmod("draw", F.lit(1 << 30)) < share * (1 << 30))

    def fit(table: pa.Table) -> pa.Table:
        import pickle

        texts = table.sort_by("draw")["text"].to_pylist()[: SAMPLE + CALIBRATION]
        held = max(1, len(texts) * CALIBRATION // (SAMPLE + CALIBRATION))
        key, _ = sequences(texts[held:] or texts)
        if not len(key):
            return pa.table({"lang": pa.array([], pa.string()), "model": pa.array([], pa.binary())})
        model = Model(key)
        limit = float(np.quantile(entropies(texts[:held], [model])[0], 1 - REJECTED)) * 1.1
        return pa.table({"lang": [table["lang"][0].as_py()], "model": pa.array([pickle.dumps((model, limit))], pa.binary())})

    import pickle

    rows = drawn.select("lang", "text", "draw").groupBy("lang").applyInArrow(fit, "lang string, model binary").collect()
    return {r["lang"]: pickle.loads(r["model"]) for r in sorted(rows, key=lambda r: r["lang"])}


def identify_languages(docs: DataFrame, models: dict[str, tuple[Model, float]]) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for the whole text of every document.

    score is the share of the best language against all others, given the
    evidence of up to 64 characters.  A null text or one without a letter is
    `und`, with score 0, and rejected.
    """
    names, limits = list(models), np.array([limit for _, limit in models.values()])

    def run(batches):
        known = [m for m, _ in models.values()]
        for batch in batches:
            for part in slices(batch, "text", 2_000_000):
                texts = [t or "" for t in part.column("text").to_pylist()]
                has_letter = np.array([any(map(str.isalpha, t)) for t in texts], bool) & bool(names)
                best, score, rejected = np.zeros(len(texts), int), np.zeros(len(texts)), np.ones(len(texts), bool)
                if names:
                    nats, length = entropies(texts, known)
                    best = nats.argmin(1)
                    weight = np.exp((nats.min(1)[:, None] - nats) * np.minimum(length, 64)[:, None])
                    score, rejected = 1 / weight.sum(1), nats.min(1) > limits[best]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([names[b] if ok else "und" for b, ok in zip(best, has_letter)], pa.string()),
                        pa.array(np.where(has_letter, score, 0.0)),
                        pa.array(rejected | ~has_letter),
                    ],
                    ["doc_id", "lang_pred", "score", "rejected"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, lang_pred string, score double, rejected boolean"
    )
