"""Whitening against numpy's decompositions of the whole matrix."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm import whitening


def cases():
    rng = np.random.default_rng(1)
    turned = lambda n: np.linalg.qr(rng.normal(size=(n, n)))[0]
    yield "normal", rng.normal(size=(300, 24))
    yield "falling", rng.normal(size=(300, 24)) * np.exp(-np.arange(24.0))
    yield "few directions", rng.normal(size=(300, 4)) @ rng.normal(size=(4, 24))
    yield "equal variances", (turned(24) * np.repeat([3, 2, 2, 1], 6)) @ turned(24)
    yield "identity", np.eye(9)
    yield "zero", np.zeros((5, 6))
    yield "one column", rng.normal(size=(9, 1))


@pytest.mark.parametrize("name,x", list(cases()), ids=lambda x: x if isinstance(x, str) else "")
def test_singular_vectors(name, x):
    r = np.linalg.qr(np.vstack([x, np.zeros((x.shape[1], x.shape[1]))]), mode="r")
    values, vectors = whitening.right_singular(r)
    true = np.linalg.svd(r, compute_uv=False) ** 2
    largest = max(true[0], 1e-300)
    assert np.abs(values - true).max() < 1e-13 * largest
    assert np.abs(vectors.T @ vectors - np.eye(len(r))).max() < 1e-12
    assert np.abs(r.T @ r @ vectors - vectors * values).max() < 1e-12 * largest


def test_singular_values_of_very_different_size():
    # Singular values from 1 to 1e-12, whose squares a covariance in double precision would lose.
    a, b = np.logspace(0, -12, 7), np.full(6, 1e-14)
    q = whitening.squared_singular_values((a**2).tolist(), (b**2).tolist())
    true = np.linalg.svd(np.diag(a) + np.diag(b, 1), compute_uv=False)
    assert np.sort(q)[::-1] ** 0.5 == pytest.approx(true, rel=1e-3)


def test_whitening_equals_the_covariance_of_distinct_vectors(spark):
    rng = np.random.default_rng(2)
    v = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    v[100:200] = v[0]
    rows = [(i, x.tolist(), "x") for i, x in enumerate(v)] + [(5, v[5].tolist(), "x"), (None, v[6].tolist(), "x")]
    odd = [(1000, None, ""), (1001, [], ""), (1002, [1.0] * 5 + [None], ""), (1003, [float("nan")] * 6, ""), (1004, [float("inf")] * 6, "")]
    short = [(2000 + i, [float(i), 1.0], "") for i in range(3)]  # vary in one direction only
    df = spark.createDataFrame(rows + odd + short, "vec_id bigint, embedding array<float>, n string").repartition(11)
    found: dict = {}
    for r in whitening.whiten_vectors(df, components=4).collect():
        found.setdefault(r.vec_id, []).append(r)
    assert found.keys() == {None, *range(400), *range(2000, 2003)}
    assert len(found[5]) == 8 and len(found[6]) == len(found[None]) == 4

    x = np.floor(64 * v.astype(float)).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    variance, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    wanted = (x - sums / n) @ directions[:, ::-1][:, :4] / variance[::-1][:4] ** 0.5
    got = np.array([[r.whitened for r in sorted(found[i][:4], key=lambda r: r.component)] for i in range(400) if i != 5])
    wanted = np.delete(wanted, 5, 0)
    assert got * np.sign((got * wanted).sum(0)) == pytest.approx(wanted, abs=1e-7)
    row = sorted(found[7], key=lambda r: r.component)
    assert [r.explained for r in row] == pytest.approx((variance[::-1] / variance.sum())[:4])
    assert {(r.n, r.deviation) for r in row} == {(n, int(((n * x[7] - sums) ** 2).sum()))}
    assert row[0].identity_error < 1e-9
    by_component = [{r.component: (r.whitened, r.explained) for r in found[2000 + i]} for i in range(3)]
    assert [abs(c[1][0]) for c in by_component] == pytest.approx([1.5**0.5, 0, 1.5**0.5])
    assert all(c[1][1] == pytest.approx(1) and c[2] == (0, 0) for c in by_component)
    assert whitening.whiten_vectors(df.limit(0)).count() == 0
