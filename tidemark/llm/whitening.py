"""Whitening of vectors: directions without correlation, each with variance 1.

Every task reduces its centred rows to one triangular factor by QR, block after
block, and the factors of several tasks are reduced to one in the same way, so
no covariance is formed from large sums.  What remains is one triangle R of the
vectors' dimension, whatever the number of rows.  Householder reflections make
it bidiagonal, the differential qd algorithm with shifts finds its singular
values to high relative accuracy, and a twisted factorisation gives the
direction of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.llm.vectors import is_finite

#: Triangular factors that are reduced to one at a time.
FAN_IN = 8
#: Scaled components are whole numbers of at most this size, so that sums of them are exact.
LARGEST = 1 << 40
EPS = np.finfo(float).eps


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The diagonal and upper diagonal of B, and P, where r = Q B P^T with orthogonal Q and P."""
    a, n = r.copy(), len(r)
    p = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            p[:, k + 1 :] -= 2 * np.outer(p[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), p


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transform, which lowers all eigenvalues by `shift`; also its inner values, positive if that was too little."""
    d, new_q, new_e, inner = q[0] - shift, [], [], []
    for next_q, own_e in zip(q[1:], e):
        inner.append(d)
        top = d + own_e
        new_q.append(top)
        if top:
            new_e.append(own_e * (next_q / top))
            d = d * (next_q / top) - shift
        else:
            new_e.append(0.0)
            d = next_q - shift
    return [*new_q, d], new_e, [*inner, d]


def squared_singular_values(q: list[float], e: list[float]) -> list[float]:
    """Eigenvalues of B^T B from the squares of B's diagonal and upper diagonal, in no order."""
    out, shift = [], 0.0
    while q:
        # An entry that has vanished cuts the matrix in two.
        cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS**2 * (shift + q[i + 1]) or e[i] <= EPS**2 * (shift + q[i])), None)
        if cut is not None and cut < len(e) - 1:
            out += [shift + x for x in squared_singular_values(q[cut + 1 :], e[cut + 1 :])]
            q, e = q[: cut + 1], e[:cut]
            continue
        if cut is not None or len(q) == 1:
            out.append(q.pop() + shift)
            del e[-1:]
            continue
        q, e, inner = qd_step(q, e, 0.0)
        if min(inner) <= 0:
            continue
        # The reciprocals' sum bounds the smallest eigenvalue from below, so this shift is never too large.
        step = (1 - 8 * EPS * len(q)) / sum(1 / d for d in inner)
        while step > EPS * (shift + min(q)) * 1e-2:
            new_q, new_e, inner = qd_step(q, e, step)
            if min(inner) >= 0:
                q, e, shift = new_q, new_e, shift + step
                break
            step /= 2
    return out


def twisted_vector(diagonal: np.ndarray, beside: np.ndarray, value: float) -> np.ndarray:
    """The unit eigenvector of a symmetric tridiagonal matrix for one of its eigenvalues.

    The matrix less the eigenvalue is factorised from both ends; the two meet at
    the row where the rest is smallest, and the vector grows from there.
    """
    n = len(diagonal)
    least = EPS**2 * (np.abs(diagonal).max() + 1e-300)
    down, up = (diagonal - value), (diagonal - value)
    for i in range(n - 1):
        down[i] = down[i] if abs(down[i]) > least else least
        down[i + 1] -= beside[i] ** 2 / down[i]
    for i in range(n - 1, 0, -1):
        up[i] = up[i] if abs(up[i]) > least else least
        up[i - 1] -= beside[i - 1] ** 2 / up[i]
    k = int(np.abs(down + up - (diagonal - value)).argmin())
    z = np.zeros(n)
    z[k] = 1
    for i in range(k - 1, -1, -1):
        z[i] = -beside[i] / down[i] * z[i + 1]
    for i in range(k, n - 1):
        z[i + 1] = -beside[i] / up[i + 1] * z[i]
    return z / np.linalg.norm(z)


def tridiagonal_vectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Orthonormal eigenvectors, as columns, for all eigenvalues in falling order."""
    n, found = len(values), np.zeros((len(values), 0))
    bounds = [0, *(np.flatnonzero(values[:-1] - values[1:] > 1e-8 * values[:-1] + 1e-13 * values[0]) + 1).tolist(), n]
    for start, end in zip(bounds, bounds[1:]):
        close = found[:, values[:start] - values[start] < 0.1 * values[0]]
        if end - start == 1:
            new = twisted_vector(diagonal, beside, values[start])[:, None]
        else:  # the values are the same but for rounding: any basis of their common space serves
            new = np.random.default_rng(start).normal(size=(n, end - start))
            beyond = values[start] + 1e-9 * values[start] + 1e-14 * values[0]
            matrix = np.diag(diagonal - beyond) + np.diag(beside, 1) + np.diag(beside, -1)
            for _ in range(8):
                new = np.linalg.qr(np.linalg.solve(matrix, new - close @ (close.T @ new)))[0]
        for _ in range(2):
            new = np.linalg.qr(new - close @ (close.T @ new))[0]
        found = np.hstack([found, new])
    return found


def right_singular(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of `r` in falling order, and its right singular vectors as columns."""
    a, b, p = bidiagonal(r)
    n, scale = len(a), np.abs(a).max(initial=0) + np.abs(b).max(initial=0)
    if not scale:
        return np.zeros(n), p
    a, b = a / scale, b / scale
    # Entries that are zero beside their neighbours divide the matrix into independent parts.
    cuts = [0, *(i + 1 for i in range(n - 1) if abs(b[i]) <= EPS * (abs(a[i]) + abs(a[i + 1]))), n]
    values, vectors = np.zeros(n), np.zeros((n, n))
    for start, end in zip(cuts, cuts[1:]):
        q, e = a[start:end] ** 2, b[start : end - 1] ** 2
        own = np.sort(squared_singular_values(q.tolist(), e.tolist()))[::-1]
        values[start:end] = own
        vectors[start:end, start:end] = tridiagonal_vectors(q + np.append(0, e), a[start : end - 1] * b[start : end - 1], own)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale**2, p @ vectors[:, order]


class Whitening(NamedTuple):
    """What is known of all vectors of one length."""

    n: int
    sums: np.ndarray
    #: One column for each component: centred vectors times it have variance 1.
    directions: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """The sum of (n * x - sums)^2 of each row; None where 64 bits don't hold it."""
        apart = self.n * x - self.sums
        large = (apart.astype(float) ** 2).sum(1) >= 2.0**63 * (1 - 1e-9)
        return [None if too else d for d, too in zip((apart**2).sum(1).tolist(), large.tolist())]


def of_one_length(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length of the lists: the length, the rows that have it, and their values as a matrix."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for size in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == size)
        yield size, rows, column.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size)


def summed(vectors: DataFrame, function, entries: str) -> dict[int, np.ndarray]:
    """For each length, the sum over all tasks of an array that `function(length, matrix)` gives for a block of rows."""

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, x in of_one_length(batch.column("x")):
                totals[size] = totals.get(size, 0) + function(size, x)
        for size, total in totals.items():
            yield pa.RecordBatch.from_pydict({"size": np.full(len(total), size), "entry": np.arange(len(total)), "value": total})

    rows = vectors.select("x").mapInArrow(add, f"size bigint, entry bigint, value {entries}").groupBy("size", "entry").agg(F.sum("value").alias("value"))
    out = {}
    for size, own in rows.toPandas().groupby("size"):  # one number for each entry
        out[int(size)] = own.sort_values("entry")["value"].to_numpy()
    return out


def triangular_factors(vectors: DataFrame, centre: dict[int, tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """For each length, R with R^T R = X^T X, where X holds the centred vectors."""

    def reduce_rows(batches):
        from pyspark import TaskContext

        block, factors = TaskContext.get().partitionId(), {}
        for batch in batches:
            for size, _, x in of_one_length(batch.column("x")):
                n, sums = centre[size]
                rows = (n * x - sums) / n
                factors[size] = np.linalg.qr(np.vstack([factors[size], rows]) if size in factors else rows, mode="r")
        for size, r in factors.items():
            yield pa.RecordBatch.from_arrays([pa.array([size]), pa.array([block], pa.int64()), pa.array([r.ravel()])], ["size", "block", "r"])

    def reduce_factors(group: pa.Table) -> pa.Table:
        size = group["size"][0].as_py()
        r = np.linalg.qr(np.vstack([np.array(x).reshape(-1, size) for x in group["r"].to_pylist()]), mode="r")
        return pa.table({"size": [size], "block": group["block"][:1], "r": [r.ravel()]})

    schema = "size bigint, block bigint, r array<double>"
    factors = stored(vectors.select("x").mapInArrow(reduce_rows, schema), "factors")
    while (factors.agg(F.max("block")).first()[0] or 0) >= FAN_IN:
        fewer = factors.withColumn("block", F.floor(F.col("block") / FAN_IN))
        factors = stored(fewer.groupBy("size", "block").applyInArrow(reduce_factors, schema), "factors")
    found: dict[int, list[np.ndarray]] = {}
    for row in factors.toLocalIterator():  # at most FAN_IN for each length
        found.setdefault(row["size"], []).append(np.array(row["r"]).reshape(-1, row["size"]))
    return {size: np.linalg.qr(np.vstack([*own, np.zeros((size, size))]), mode="r") for size, own in found.items()}


def whiten_vectors(vectors: DataFrame, components: int = 16, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Whiten all vectors (vec_id, embedding) along their directions of largest variance.

    Components become x = floor(scale * c) + offset.  Means and covariances are
    those of the distinct vectors, each taken once, with divisor n.  Returns one
    row for each vector and component: vec_id, component (from 1, by falling
    variance), n, deviation (the exact sum of (n * x - sum)^2, null beyond 64
    bits), whitened, explained (the component's share of the variance) and
    identity_error (the largest deviation of the whitened covariance from the
    identity).  Vectors that are null, empty or hold a null or non-finite number
    are dropped.  Vectors of different lengths are whitened apart.  Where all
    vectors agree in a direction, whitened and explained are 0.  Repeated rows
    and rows without a vec_id are kept.
    """
    whole = lambda c: F.least(F.greatest(F.floor(F.lit(float(scale)) * c.cast("double")), F.lit(-LARGEST)), F.lit(LARGEST)) + F.lit(offset)
    valid = vectors.where(is_finite(F.col("embedding"))).select(F.col("vec_id").cast("bigint"), F.transform("embedding", whole).alias("x"))
    distinct = stored(valid.select("x").distinct(), "distinct-vectors")

    totals = summed(distinct, lambda size, x: np.append(x.sum(0), len(x)), "bigint")
    centre = {size: (int(t[-1]), t[:-1]) for size, t in totals.items()}
    found: dict[int, Whitening] = {}
    for size, r in triangular_factors(distinct, centre).items():
        n, sums = centre[size]
        values, directions = right_singular(r / n**0.5)
        values, directions, total = values[:components], directions[:, :components], float((r**2).sum() / n)
        varies = values > size * EPS**2 * 1e4 * total
        spread = np.where(varies, values, 1) ** 0.5
        found[size] = Whitening(n, sums, np.where(varies, directions / spread, 0), np.where(varies, values / total if total else 0, 0))

    def products(size: int, x: np.ndarray) -> np.ndarray:
        y = found[size].centred(x) @ found[size].directions
        return (y.T @ y).ravel()

    errors = {}
    for size, t in summed(distinct, products, "double").items():
        k = found[size].directions.shape[1]
        varies = found[size].explained > 0
        errors[size] = float(np.abs(t.reshape(k, k) / found[size].n - np.diag(varies)).max(initial=0))

    def whiten(batches):
        for batch in batches:
            for size, rows, x in of_one_length(batch.column("x")):
                own = found[size]
                y = own.centred(x) @ own.directions
                k = y.shape[1]
                each = pa.array(np.repeat(np.arange(len(rows)), k))
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_id": batch.column("vec_id").take(pa.array(rows)).take(each),
                        "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows)),
                        "n": np.full(len(rows) * k, own.n),
                        "deviation": pa.array(own.deviation(x), pa.int64()).take(each),
                        "whitened": y.ravel(),
                        "explained": np.tile(own.explained, len(rows)),
                        "identity_error": np.full(len(rows) * k, errors[size]),
                    }
                )

    return valid.mapInArrow(
        whiten,
        "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double",
    )
