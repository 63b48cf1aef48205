"""Type-2 history: the three-batch case by hand, and replay equals batch-by-batch.

The attribute batches of the hand-built case are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import history as H

UTC = dt.timezone.utc
T1, T2, T3 = (dt.datetime(2024, m, 1, tzinfo=UTC) for m in (1, 2, 3))
SCHEMA = "observed_at timestamp, symbol string, sector string, industry string, isin string"


def batches(spark):
    rows = [
        (T1, "A", None, None, "IA"), (T1, "B", "Bank", None, "IB"), (T1, "C", "Auto", None, "IC"),
        (T1, "C", "Auto", None, "IC"),  # an exact copy
        (T2, "A", "Tech", None, "IA"), (T2, "B", "Bank", None, "IB"),
        (T3, "A", "Tech", None, "IA"), (T3, "B", "Bank", None, "IB"), (T3, "C", "Auto", None, "IC"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _naive(x):
    if isinstance(x, dt.datetime) and x.tzinfo is not None:
        return x.astimezone(UTC).replace(tzinfo=None)
    return x


def _key(v):
    return tuple((x is None, _naive(x) if x is not None else 0) for x in v)


def _norm(rows):
    return [tuple(_naive(x) for x in r) for r in rows]


def versions(df):
    return _norm(sorted(((r.symbol, r.sector, r.dbt_valid_from, r.dbt_valid_to) for r in df.collect()), key=_key))


def test_three_batches_with_hard_deletes(spark):
    got = versions(H.replay_history(batches(spark)))
    assert got == _norm(sorted([
        ("A", None, T1, T2), ("A", "Tech", T2, None), ("B", "Bank", T1, None),
        ("C", "Auto", T1, T2), ("C", "Auto", T3, None),
    ], key=_key))
    deleted = [(r.symbol, r.dbt_valid_from, r.closed_at) for r in H.deleted_versions(batches(spark)).collect()]
    assert _norm(deleted) == _norm([("C", T1, T2)])


def test_without_hard_deletes_vanished_symbols_stay_open(spark):
    got = versions(H.replay_history(batches(spark), hard_deletes=False))
    assert got == _norm(sorted([("A", None, T1, T2), ("A", "Tech", T2, None), ("B", "Bank", T1, None), ("C", "Auto", T1, None)], key=_key))


def _fold(spark, attrs, hard):
    times = [r[0] for r in attrs.select("observed_at").distinct().orderBy("observed_at").collect()]
    hist = None
    for t in times:
        step = H.apply_batch(hist, attrs.where(F.col("observed_at") == F.lit(t)), t, hard_deletes=hard)
        # The test history is small; rebuilding it from its rows keeps each step's plan short.
        hist = spark.createDataFrame(step.collect(), step.schema)
    return hist


def test_replay_equals_batch_by_batch(spark, root):
    attrs = spark.read.parquet(f"{root}/stock_attributes.parquet")
    for hard in (True, False):
        replay = sorted(map(tuple, H.replay_history(attrs, hard).collect()), key=_key)
        folded = sorted(map(tuple, _fold(spark, attrs, hard).collect()), key=_key)
        assert replay == folded


def test_versions_never_overlap(spark, root):
    hist = H.replay_history(spark.read.parquet(f"{root}/stock_attributes.parquet"))
    by_symbol = {}
    for r in hist.collect():
        by_symbol.setdefault(r.symbol, []).append((r.dbt_valid_from, r.dbt_valid_to))
    for spans in by_symbol.values():
        spans.sort()
        assert sum(1 for _, end in spans if end is None) <= 1
        for (a_from, a_to), (b_from, _) in zip(spans, spans[1:]):
            assert a_to is not None and a_to <= b_from
