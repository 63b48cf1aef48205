"""Research tables on rows written by hand, with expected results worked out by hand.

All prices, stocks and indexes are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import statistics

import pytest

from tidemark.plans import models as M
from tidemark.plans import research as S
from tidemark.schemas import RAW_NAMES, RAW_SCHEMA

UTC = dt.timezone.utc
FIRST = dt.date(2024, 1, 1)


def day(n: int) -> dt.date:
    return FIRST + dt.timedelta(days=n)


def landed(run: int) -> dt.datetime:
    return dt.datetime(2024, 6, 1, tzinfo=UTC) + dt.timedelta(days=run)


def prices(spark, *rows):
    """Raw rows from (symbol, day, close, run, other columns)."""
    out = []
    for symbol, n, close, run, more in rows:
        values = {"symbol": symbol, "series": "EQ", "date": day(n), "close": close, "ingested_at": landed(run), "run_id": f"run-{run}", **more}
        out.append(tuple(values.get(c) for c in RAW_NAMES))
    return spark.createDataFrame(out, RAW_SCHEMA)


def index_documents(spark, *docs):
    rows = [
        (i, name, day(n), landed(i), json.dumps({"data": [{"priority": p, "symbol": s} for p, s in entries]}))
        for i, (name, n, entries) in enumerate(docs)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, index_name string, run_date date, landed_at timestamp, body string")


def test_rolling_measures_equal_plain_loops(spark):
    days = [0, *range(3, 24), 400, 401]  # a long gap before the last two
    rows = [("A", n, 10.0 + (7 * i) % 5, 1, {"high": None if i == 5 else 12.0 + (3 * i) % 7, "low": 5.0 - i % 3, "volume": None if i == 9 else i}) for i, n in enumerate(days)]
    fact = M.fct_daily_prices(prices(spark, *rows, ("B", 1, 1.0, 1, {})))
    facts = {r.price_date: r for r in fact.where("symbol = 'A'").collect()}
    found = {(r.symbol, r.price_date): r for r in S.rolling_price_flags(fact).collect()}
    order = sorted(facts)
    for i, d in enumerate(order):
        r, last = found["A", d], [facts[x] for x in order[max(0, i - 19) : i + 1]]
        year = [facts[x] for x in order if d - dt.timedelta(days=365) <= x <= d]
        high, low = max((x.high_price for x in year if x.high_price), default=None), min(x.low_price for x in year)
        assert (r.high_52w, r.low_52w) == (high, low)
        assert r.new_low == (facts[d].low_price == low)
        assert r.new_high == (None if facts[d].high_price is None else facts[d].high_price == high)
        if i < 19:
            assert r.avg_close_20 is r.avg_volume_20 is r.volatility_20 is None
        else:
            assert r.avg_close_20 == pytest.approx(statistics.mean(x.close_price for x in last))
            assert r.avg_volume_20 == pytest.approx(statistics.mean(x.volume for x in last if x.volume is not None))
            assert r.volatility_20 == pytest.approx(statistics.stdev(x.daily_return_pct for x in last if x.daily_return_pct is not None))
    assert found["B", day(1)].new_high is None and found["B", day(1)].high_52w is None


def test_an_index_has_the_members_of_the_day(spark):
    lists = index_documents(
        spark,
        ("X", 2, [(0, "A"), (0, " b "), (0, "B"), (1, "X")]), ("X", 4, [(0, "OLD")]), ("X", 4, [(0, "B"), (0, "GONE")]), ("X", 5, []), ("Y", 3, [(0, "A")]),
    )
    raw = prices(
        spark, *[("A", n, c, 1, {"value": 5.0}) for n, c in enumerate([1.0, 1.0, 2.0, 1.0, 1.0, 3.0])], *[("B", n, c, 1, {}) for n, c in ((2, 4.0), (3, 4.0), (5, 3.0))]
    )
    found = S.index_daily_performance(M.fct_daily_prices(raw), lists).orderBy("index_name", "price_date").collect()
    assert [tuple(r) for r in found] == [
        ("X", day(2), 2, 2, 1, 0, 0, 100.0, 5.0),  # B's first day has no return
        ("X", day(3), 2, 2, 0, 1, 1, -25.0, 5.0),
        ("X", day(5), 2, 1, 0, 1, 0, -25.0, None),  # the empty list of day 5 is a failed fetch
        ("Y", day(3), 1, 1, 0, 1, 0, -50.0, 5.0),
        ("Y", day(4), 1, 1, 0, 0, 1, 0.0, 5.0),
        ("Y", day(5), 1, 1, 1, 0, 0, 200.0, 5.0),
    ]


def test_breaks_compare_the_feed_of_the_row_in_the_fact(spark):
    raw = prices(
        spark,
        ("A", 0, 10.0, 1, {"prev_close": 7.0}), ("A", 1, 11.0, 1, {"prev_close": 10.0}),
        ("A", 5, 12.0, 1, {"prev_close": 11.0}), ("A", 5, 12.0, 2, {"prev_close": None}), ("A", 5, 12.0, 2, {"prev_close": 11.5}),
        ("A", 6, 13.0, 1, {"prev_close": 99.0}), ("A", 6, 13.0, 2, {"prev_close": 12.0}), ("A", 7, 14.0, 1, {"prev_close": 0.0}),
    )
    found = S.return_breaks(raw).orderBy("price_date").collect()
    assert [tuple(r) for r in found] == [
        ("A", day(5), day(1), 12.0, 11.0, 11.5, 9.0909, 4.3478), ("A", day(7), day(6), 14.0, 13.0, 0.0, 7.6923, None),
    ]


def test_versions_neither_overlap_nor_leave_gaps(spark):
    nan = float("nan")
    rows = [("A", 0, c, run, {"vwap": v}) for run, c, v in ((1, 5.0, None), (2, 5.0, None), (3, 6.0, nan), (4, 6.0, nan), (5, 5.0, None))]
    tied = {"ingested_at": landed(4), "run_id": "run-3"}  # an older run at the same time doesn't count
    found = S.price_version_history(prices(spark, *rows, rows[0], ("A", 0, 9.0, 4, tied), ("A", 0, 1.0, 1, {"series": None}))).collect()
    versions = [(r.close_price, r.known_from, r.known_to, r.loads) for r in sorted(found, key=lambda r: r.known_from) if r.series]
    naive = lambda run: landed(run).replace(tzinfo=None)
    assert versions == [(5.0, naive(1), naive(3), 2), (6.0, naive(3), naive(5), 2), (5.0, naive(5), None, 1)]
    assert len(found) == 4


def test_impossible_closes_are_taken_from_another_load(spark):
    raw = prices(
        spark,
        ("A", 0, 10.0, 1, {}), ("A", 0, 10_000_000.0, 2, {}), ("A", 1, 20.0, 1, {"low": 19.0}), ("A", 1, 18.0, 2, {"low": 19.0}), ("A", 2, 0.0, 1, {}),
        ("A", 3, 30.0, 2, {"high": float("nan"), "low": 30.0}), ("A", 3, float("nan"), 1, {}), ("A", 4, 5.0, 1, {"high": 4.0}),
    )
    fact, unsound = S.repaired_prices(raw)
    assert [(r.price_date, r.close_price, r.daily_return_pct, r.repaired) for r in fact.orderBy("price_date").collect()] == [
        (day(0), 10.0, None, True), (day(1), 20.0, 100.0, True), (day(3), 30.0, 50.0, False),
    ]
    reasons = sorted((r.price_date, r.reason) for r in unsound.collect())
    assert [r for _, r in reasons] == ["out_of_bounds", "below_low", "out_of_bounds", "not_a_number", "above_high"]


def test_stock_master_takes_the_newest_of_each_source(spark):
    batch = lambda n: landed(n)
    attributes = spark.createDataFrame(
        [(batch(1), "A", "old", None, "i1"), (batch(2), " a", "tech", "chips", "i2"), (batch(2), "A", "Tech", None, "i3"), (batch(1), "B", "bank", None, "i4")],
        "observed_at timestamp, symbol string, sector string, industry string, isin string",
    )
    lists = index_documents(spark, ("X", 1, [(0, "A"), (0, "B")]), ("X", 2, [(0, "a ")]), ("Y", 1, [(0, "A"), (0, "A")]))
    raw = prices(spark, ("A", 0, 1.0, 1, {}), ("a", 3, 2.0, 1, {}), ("A", 4, 9.0, 1, {"series": "BE"}), ("B", 1, 5.0, 1, {"series": None}), ("C", 1, 5.0, 1, {}))
    dimension = M.dim_stock(M.stg_prices(raw), landed(1))
    found = S.stock_master(raw, attributes, lists, dimension).orderBy("symbol").collect()
    assert [tuple(r)[1:] for r in found] == [
        ("A", "Tech", None, "i3", True, ["X", "Y"], day(0), day(3), 2.0),
        ("B", "bank", None, "i4", False, [], None, None, None),
        ("C", None, None, None, False, [], day(1), day(1), 5.0),
    ]


def test_correlations_equal_plain_loops(spark):
    returns = {
        "A": {1: 1.0, 2: -2.0, 3: 0.5, 4: 3.0, 9: 7.0},
        "B": {1: 0.5, 2: -1.0, 3: None, 4: 2.5, 5: 1.0},
        "C": {1: 0.1, 2: 0.1, 3: 0.1},  # never moves
        "D": {1: 1.0, 2: 2.0, 3: 4.0},  # in no index with the others
        "E": {1: -1.0, 2: 2.0, 8: 1.0},
        "F": {4: 1.0},  # one day in common with A
    }
    fact = spark.createDataFrame(
        [(s, day(n), x) for s, days in returns.items() for n, x in days.items()],
        "symbol string, price_date date, daily_return_pct double",
    )
    lists = index_documents(
        spark, ("X", 1, [(0, "A"), (0, "D")]), ("X", 2, [(0, s) for s in (" a", "A", "B", "C", "F")]), ("Y", 1, [(0, s) for s in "ABE"]), ("Z", 1, [(0, "D")])
    )
    found = {(r.symbol_a, r.symbol_b): (r.days, r.correlation) for r in S.return_correlations(fact, lists).collect()}
    assert sorted(found) == [("A", "B"), ("A", "C"), ("A", "E"), ("B", "C"), ("B", "E")]
    for (a, b), (days, correlation) in found.items():
        shared = [(x, returns[b][n]) for n, x in returns[a].items() if x is not None and returns[b].get(n) is not None]
        assert days == len(shared)
        x, y = zip(*shared)
        assert correlation == (None if "C" in (a, b) else pytest.approx(statistics.correlation(x, y), abs=1e-12))
    assert found["A", "E"][1] == -1.0
