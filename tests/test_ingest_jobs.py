"""Ingest and refresh on a small hand-built landing zone.

The documents below are made up for the test: one index with four members
(A already done in the ledger, B with a repeated date, C with a record
missing its close, D with no document) and a second index whose only
member's document is truncated JSON.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.operators import ingest as I
from tidemark.plans import jobs as J
from tidemark.schemas import RAW_SCHEMA
from tidemark.session import new_workspace

UTC = dt.timezone.utc
D = dt.date(2024, 3, 1)
LANDED = dt.datetime(2024, 3, 1, 16, 0, tzinfo=UTC)


def rec(symbol, day, close, **extra):
    r = {"CH_SYMBOL": symbol, "CH_SERIES": "EQ", "CH_TIMESTAMP": f"2024-02-{day:02d}", "CH_CLOSING_PRICE": close,
         "CH_TRADE_HIGH_PRICE": "12", "CH_TRADE_LOW_PRICE": "9"}
    r.update(extra)
    return r


@pytest.fixture()
def sources(spark):
    index_body = json.dumps({"name": "IDX", "data": [
        {"priority": 1, "symbol": "IDX"}, {"priority": 0, "symbol": "A"}, {"priority": 0, "symbol": "B"},
        {"priority": 0, "symbol": "C"}, {"priority": 0, "symbol": "D"}, {"symbol": "NOPRIO"}]})
    other_body = json.dumps({"name": "OTHER", "data": [{"priority": 0, "symbol": "E"}]})
    index_payloads = spark.createDataFrame(
        [(1, "IDX", D, LANDED, index_body), (2, "OTHER", D, LANDED, other_body)],
        "doc_id bigint, index_name string, run_date date, landed_at timestamp, body string",
    )
    docs = [
        (10, D, "IDX", "A", LANDED, json.dumps({"data": [rec("A", 28, "5")]})),
        (11, D, "IDX", "B", LANDED, json.dumps({"data": [rec("B", 28, "11"), rec("B", 28, "99"), rec("B", 27, 10.5)]})),
        (12, D, "IDX", "C", LANDED, json.dumps({"data": [rec("C", 28, "-"), rec("C", 27, "7")]})),
        (13, D, "OTHER", "E", LANDED, '{"data": [{"CH_SYMBOL": "E"'),
    ]
    history_payloads = spark.createDataFrame(
        docs, "payload_id bigint, run_date date, index_name string, request_symbol string, landed_at timestamp, body string"
    )
    ledger = spark.createDataFrame([(1, D, "A", "done", "somewhere")], "seq bigint, run_date date, symbol string, status string, location string")
    return I.IngestSources(index_payloads, history_payloads, ledger)


def one_run(spark, index_name="IDX"):
    return spark.createDataFrame(
        [(D, index_name, 1, "run-1", dt.datetime(2024, 3, 1, 18, tzinfo=UTC))],
        "run_date date, index_name string, run_order int, run_id string, ingested_at timestamp",
    )


def test_run_summary_counts(spark, sources):
    plan = I.plan_ingest(sources, one_run(spark))
    s = plan.summary.first().asDict()
    assert s == {"run_date": D, "index": "IDX", "symbols_total": 4, "symbols_skipped": 1, "symbols_failed": 1,
                 "rows_read": 5, "rows_written": 3, "rows_stored": 2, "status": "partial"}
    accepted = plan.accepted.orderBy("date").collect()
    assert [(r.symbol, r.date.day, r.close) for r in accepted] == [("B", 27, 10.5), ("B", 28, 11.0)]
    outcomes = {r.symbol: r.outcome for r in I.outcome_per_symbol(plan.entries).collect()}
    assert outcomes == {"A": "skipped", "B": "written", "C": "failed", "D": "empty"}
    q = plan.quarantined.select("request_symbol", "reason").distinct().collect()
    assert [(r.request_symbol, r.reason) for r in q] == [("C", "missing_required")]


def test_force_ignores_the_ledger(spark, sources):
    plan = I.plan_ingest(sources, one_run(spark), force=True)
    assert plan.summary.first().symbols_skipped == 0


def test_invalid_json_fails_its_symbol(spark, sources):
    plan = I.plan_ingest(sources, one_run(spark, "OTHER"))
    s = plan.summary.first()
    assert (s.symbols_total, s.symbols_failed, s.rows_read, s.status) == (1, 1, 0, "partial")
    dry = I.plan_ingest(sources, one_run(spark, "OTHER"), evaluate=False).summary.first()
    assert (dry.symbols_failed, dry.rows_written, dry.rows_stored) == (1, 0, 0)


def test_symbol_mismatch_and_losing_duplicates(spark, sources):
    body = json.dumps({"data": [rec(" b ", 28, "1"), rec("B", 27, "2"), rec("ZZZ", 26, "3"), rec("B", 27, None)]})
    hp = spark.createDataFrame([(20, D, "IDX", "B", LANDED, body)],
                               "payload_id bigint, run_date date, index_name string, request_symbol string, landed_at timestamp, body string")
    ev = I.evaluate_payloads(hp, F.lit("r"), F.lit(LANDED))
    v = ev.verdicts.first()
    # ' b ' normalises to B; ZZZ does not; the later B record with no close loses the dedup.
    assert (v.reason, v.bad_records, v.rows_kept) == ("symbol_mismatch", 1, 3)


def test_an_undated_record_fails_its_document(spark):
    body = json.dumps({"data": [rec("B", 28, "1"), {**rec("B", 27, "2"), "CH_TIMESTAMP": "soon"}]})
    hp = spark.createDataFrame([(20, D, "B", body)], "payload_id bigint, run_date date, request_symbol string, body string")
    verdict = lambda **how: I.evaluate_payloads(hp, F.lit("r"), F.lit(LANDED), **how).verdicts.first()
    assert (verdict().reason, verdict().bad_records, verdict().rows_kept) == ("missing_required", 1, 2)
    assert (verdict(keep_undated=False).outcome, verdict(keep_undated=False).rows_kept) == ("written", 1)


def test_no_body_is_shuffled(spark, sources):
    plan = I.plan_ingest(sources, one_run(spark))
    for df in (plan.accepted, plan.summary, plan.quarantined):
        lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
        below = lambda i: next((x for x in lines[i + 1 :] if "body" in x or "Scan" in x), "")
        assert not [x for i, x in enumerate(lines) if "Exchange hashpartitioning" in x and "body" in x]
        assert any("body" in below(i) for i in range(len(lines)))


def test_refresh_writes_lake_ledger_fact_and_is_repeatable(spark, sources, tmp_path):
    raw = spark.createDataFrame(
        [("B", "EQ", dt.date(2024, 2, 26), None, None, None, None, None, 10.0, None, None, None, None, None, None, None, None,
          dt.datetime(2024, 2, 26, 18, tzinfo=UTC), "old")],
        RAW_SCHEMA,
    )
    ws = J.Workspace(new_workspace(spark, "refresh-test"))
    dates = spark.createDataFrame([(D,)], "run_date date")
    t = dt.datetime(2025, 1, 1, tzinfo=UTC)
    first = J.refresh_range(spark, sources, raw, dates, ws, built_at=t, snapshot_at=t, freshness_as_of=t)
    fact = {(r.symbol, r.price_date.day): r for r in first.fact.collect()}
    assert set(fact) == {("B", 26), ("B", 27), ("B", 28)}
    assert fact[("B", 27)].prev_close_price == 10.0 and fact[("B", 27)].daily_return_pct == 5.0
    assert fact[("B", 28)].close_price == 11.0
    ledger = spark.read.parquet(ws.ledger).collect()
    assert [(r.symbol, r.status) for r in ledger] == [("B", "done")]
    assert first.loaded_files.count() == 1
    assert {(r.request_symbol, r.reason) for r in first.quarantined.collect()} == {
        ("C", "missing_required"), ("E", "invalid_json")
    }
    # A second run of the same date skips B (done), loads nothing and keeps the same fact.
    second = J.refresh_range(spark, sources, raw, dates, ws, built_at=t, snapshot_at=t, freshness_as_of=t)
    assert sorted(map(tuple, second.fact.collect())) == sorted(map(tuple, first.fact.collect()))
    assert second.loaded_files.count() == 0
    assert spark.read.parquet(ws.raw).count() == 2


@pytest.mark.parametrize("symbols,reasons,n_facts", [("B", set(), 2), ("E", {"invalid_json"}, 0)])
def test_refresh_of_a_day_without_failed_records(spark, sources, symbols, reasons, n_facts):
    """A clean day, and a day on which the only document isn't JSON and nothing is accepted."""
    docs = sources.history_payloads.where(F.col("request_symbol").isin(*symbols))
    day = I.IngestSources(sources.index_payloads, docs, sources.fetch_ledger)
    t = dt.datetime(2025, 1, 1, tzinfo=UTC)
    ws = J.Workspace(new_workspace(spark, "clean-day"))
    dates = spark.createDataFrame([(D,)], "run_date date")
    result = J.refresh_range(spark, day, spark.createDataFrame([], RAW_SCHEMA), dates, ws, built_at=t, snapshot_at=t, freshness_as_of=t)
    assert {r.reason for r in result.quarantined.collect()} == reasons
    assert result.fact.count() == n_facts


def test_daily_runs_equal_one_backfill(spark, sources):
    d2 = dt.date(2024, 3, 4)
    landed2 = dt.datetime(2024, 3, 4, 16, 0, tzinfo=UTC)
    idx2 = spark.createDataFrame(
        [(3, "IDX", d2, landed2, json.dumps({"name": "IDX", "data": [{"priority": 0, "symbol": "B"}, {"priority": 0, "symbol": "C"}]}))],
        "doc_id bigint, index_name string, run_date date, landed_at timestamp, body string",
    )
    def rec2(day, close):
        return {**rec("B", 1, close), "CH_TIMESTAMP": f"2024-03-{day:02d}"}

    hp2 = spark.createDataFrame(
        [(30, d2, "IDX", "B", landed2, json.dumps({"data": [rec2(4, "13"), rec2(1, "12"), rec("B", 28, "11.5")]})),
         (31, d2, "IDX", "C", landed2, json.dumps({"data": [rec("C", 27, "7"), {**rec("C", 1, "8"), "CH_TIMESTAMP": "2024-03-01"}]}))],
        "payload_id bigint, run_date date, index_name string, request_symbol string, landed_at timestamp, body string",
    )
    both = I.IngestSources(
        sources.index_payloads.unionByName(idx2), sources.history_payloads.unionByName(hp2), sources.fetch_ledger
    )
    raw = spark.createDataFrame([], RAW_SCHEMA)
    t = dt.datetime(2025, 1, 1, tzinfo=UTC)
    daily = J.Workspace(new_workspace(spark, "daily"))
    for d in (D, d2):
        J.refresh_range(spark, both, raw, spark.createDataFrame([(d,)], "run_date date"), daily,
                        built_at=t, snapshot_at=t, freshness_as_of=t)
    ranged = J.Workspace(new_workspace(spark, "ranged"))
    dates = spark.createDataFrame([(D,), (d2,)], "run_date date")
    J.refresh_range(spark, both, raw, dates, ranged, built_at=t, snapshot_at=t, freshness_as_of=t)
    cols = ["symbol", "price_date", "close_price", "prev_close_price", "daily_return_pct"]
    a = sorted(map(tuple, spark.read.parquet(daily.fact).select(*cols).collect()))
    b = sorted(map(tuple, spark.read.parquet(ranged.fact).select(*cols).collect()))
    assert a == b
    assert {(r[0], r[1].day) for r in a} >= {("B", 27), ("B", 28), ("B", 1), ("B", 4), ("C", 1)}


@pytest.mark.parametrize("backwards", [False, True])
def test_restating_refreshes_equal_a_full_rebuild(spark, sources, backwards):
    from tidemark.plans import models as M

    d2 = dt.date(2024, 3, 4)
    landed2 = dt.datetime(2024, 3, 4, 16, 0, tzinfo=UTC)
    idx2 = spark.createDataFrame(
        [(3, "IDX", d2, landed2, json.dumps({"name": "IDX", "data": [{"priority": 0, "symbol": "B"}]}))],
        "doc_id bigint, index_name string, run_date date, landed_at timestamp, body string",
    )
    # Day 28 is restated to 11.5 and a new day 1 March arrives.
    march = {**rec("B", 1, "12"), "CH_TIMESTAMP": "2024-03-01"}
    hp2 = spark.createDataFrame(
        [(30, d2, "IDX", "B", landed2, json.dumps({"data": [march, rec("B", 28, "11.5"), rec("B", 27, "10.5")]}))],
        "payload_id bigint, run_date date, index_name string, request_symbol string, landed_at timestamp, body string",
    )
    both = I.IngestSources(
        sources.index_payloads.unionByName(idx2), sources.history_payloads.unionByName(hp2), sources.fetch_ledger
    )
    raw = spark.createDataFrame(
        [("B", "EQ", dt.date(2024, 2, 26), None, None, None, None, None, 10.0, None, None, None, None, None, None, None, None,
          dt.datetime(2024, 2, 26, 18, tzinfo=UTC), "old")],
        RAW_SCHEMA,
    )
    t = dt.datetime(2025, 1, 1, tzinfo=UTC)
    ws = J.Workspace(new_workspace(spark, "restate"))
    refresh = lambda d: J.refresh_range(
        spark, both, raw, spark.createDataFrame([(d,)], "run_date date"), ws, built_at=t, snapshot_at=t, freshness_as_of=t, restate=True
    )
    changes = [refresh(d).changes.count() for d in ((d2, D) if backwards else (D, d2))]
    assert changes == ([3, 2] if backwards else [2, 2])  # a corrected close also changes the return after it
    if backwards:
        assert refresh(d2).changes.isEmpty()
    fact = spark.read.parquet(ws.fact)
    rebuilt = M.fct_daily_prices(raw.unionByName(spark.read.schema(RAW_SCHEMA).parquet(ws.raw).drop("batch")))
    cols = ["symbol", "price_date", "close_price", "prev_close_price", "daily_return_pct", "run_id"]
    assert sorted(map(tuple, fact.select(*cols).collect())) == sorted(map(tuple, rebuilt.select(*cols).collect()))
    got = {(r.price_date.month, r.price_date.day): r for r in fact.collect()}
    last = 11.0 if backwards else 11.5  # what the later refresh loaded
    assert got[(2, 28)].close_price == last and got[(3, 1)].prev_close_price == last


def test_rebuild_takes_the_value_landed_last(spark):
    docs = [
        (1, D, "B", 16, json.dumps({"data": [rec("B", 28, "11"), rec("B", 27, "10")]})),
        (2, D, "B", 18, json.dumps({"data": [rec("B", 28, "12")]})),
        (3, D, "B", 19, json.dumps({"data": [rec("B", 28, "-"), rec("B", 26, "1")]})),
        (4, D, "C", 19, "{"),
    ]
    rows = [(i, d, s, LANDED.replace(hour=h), body) for i, d, s, h, body in docs]
    payloads = spark.createDataFrame(rows, "payload_id bigint, run_date date, request_symbol string, landed_at timestamp, body string")
    ws = J.Workspace(new_workspace(spark, "rebuild-test"))
    fact = J.rebuild_from_documents(spark, payloads, ws, LANDED).orderBy("price_date").collect()
    assert [(r.price_date.day, r.close_price, r.prev_close_price, r.run_id) for r in fact] == [(27, 10.0, None, "1"), (28, 12.0, 10.0, "2")]
    failed = spark.read.parquet(ws.quarantine).groupBy("payload_id", "reason").count().collect()
    assert {tuple(r) for r in failed} == {(3, "missing_required", 2), (4, "invalid_json", 1)}
    assert spark.read.parquet(ws.dim_stock).count() == 1


def test_strict_schema_refuses_a_batch_with_missing_required_fields(spark, sources):
    from pyspark.errors import PySparkException

    from tidemark.sources import payloads as P

    mapped = I.map_raw_records(P.history_records(sources.history_payloads.where("payload_id = 12")), F.lit("r"), F.lit(LANDED))
    lenient = I.enforce_raw_schema(mapped, keep=["payload_id", "position"])
    assert [r.missing_required for r in lenient.orderBy("position").collect()] == [["close"], []]
    with pytest.raises(PySparkException):
        I.enforce_raw_schema(mapped, strict=True).collect()
    clean = mapped.where(F.col("close").isNotNull())
    assert I.enforce_raw_schema(clean, strict=True).count() == 1
