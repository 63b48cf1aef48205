"""The raw lake: partition-scoped rewrites, text symbols, loads that take each file once.

The rows written here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as ST

from tidemark.schemas import RAW_SCHEMA
from tidemark.session import new_workspace
from tidemark.sources import lake as L

UTC = dt.timezone.utc
T = dt.datetime(2024, 3, 1, tzinfo=UTC)


def accepted(spark, rows):
    schema = ST.StructType(
        RAW_SCHEMA.fields + [ST.StructField("run_date", ST.DateType()), ST.StructField("request_symbol", ST.StringType())]
    )
    data = [
        (sym, "EQ", dt.date(2024, 2, day), None, None, None, None, None, close, None, None, None, None, None, None,
         None, None, T, "r", run_date, req)
        for sym, day, close, run_date, req in rows
    ]
    return spark.createDataFrame(data, schema)


def test_rewrite_replaces_only_its_partitions_and_keeps_symbols_text(spark):
    ws = new_workspace(spark, "lake-test")
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 4)
    L.write_raw_partitions(accepted(spark, [("007", 1, 1.0, d1, "007"), ("007", 2, 2.0, d1, "007"), ("ABC", 1, 3.0, d2, "ABC")]), f"{ws}/lake")
    L.write_raw_partitions(accepted(spark, [("007", 2, 5.0, d1, "007")]), f"{ws}/lake")
    L.write_raw_partitions(accepted(spark, []), f"{ws}/lake")
    counts = {(r.run_date, r.symbol): r.rows for r in L.lake_partition_counts(spark, f"{ws}/lake").collect()}
    assert counts == {(d1, "007"): 1, (d2, "ABC"): 1}
    back = L.read_lake_partition(spark, f"{ws}/lake", d1).collect()
    assert [(r.symbol, r.close) for r in back] == [("007", 5.0)]


def test_load_takes_each_file_version_once(spark):
    ws = new_workspace(spark, "load-test")
    d1 = dt.date(2024, 3, 1)
    lake, raw, hist = f"{ws}/lake", f"{ws}/raw", f"{ws}/history"
    L.write_raw_partitions(accepted(spark, [("A", 1, 1.0, d1, "A"), ("B", 1, 2.0, d1, "B")]), lake)
    first = L.load_run(spark, lake, raw, hist, d1, "l1", T)
    assert first.count() == 2 and spark.read.parquet(raw).count() == 2
    again = L.load_run(spark, lake, raw, hist, d1, "l2", T)
    assert again.count() == 0 and spark.read.parquet(raw).count() == 2
    # Rewriting one partition makes a new file version, which is taken again.
    L.write_raw_partitions(accepted(spark, [("B", 1, 9.0, d1, "B"), ("B", 2, 9.5, d1, "B")]), lake)
    third = L.load_run(spark, lake, raw, hist, d1, "l3", T)
    assert [r.symbol for r in third.collect()] == ["B"]
    assert spark.read.parquet(raw).count() == 4
    assert spark.read.parquet(hist).count() == 3


def test_a_stopped_load_is_finished_by_the_next(spark, monkeypatch):
    ws = new_workspace(spark, "stopped-load")
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 4)
    tables = (f"{ws}/lake", f"{ws}/raw", f"{ws}/history")
    L.write_raw_partitions(accepted(spark, [("A", 1, 1.0, d1, "A"), ("B", 1, 2.0, d1, "B"), ("C", 1, 3.0, d2, "C")]), tables[0])

    def stop(*_):
        raise RuntimeError("stopped between data and record")

    with monkeypatch.context() as m:
        m.setattr(L, "numbered", stop)
        for _ in range(2):
            with pytest.raises(RuntimeError):
                L.load_run(spark, *tables, d1, "l1", T)
    assert spark.read.parquet(tables[1]).count() == 2
    # B is rewritten before the load is repeated: its new version counts.
    L.write_raw_partitions(accepted(spark, [("B", 1, 9.0, d1, "B")]), tables[0])
    L.load_run(spark, *tables, [d1, d2], "l2", T)
    assert L.load_run(spark, *tables, [d1, d2], "l3", T).isEmpty()
    rows = spark.read.parquet(tables[1]).orderBy("symbol").collect()
    assert [(r.symbol, r.close) for r in rows] == [("A", 1.0), ("B", 9.0), ("C", 3.0)]
    entries = spark.read.parquet(tables[2]).orderBy("entry_id").collect()
    assert [(r.entry_id, r.load_id, r.rows_loaded) for r in entries] == [(1, "l1", 1), (2, "l2", 1), (3, "l2", 1)]


def test_load_matches_columns_ignoring_case(spark):
    ws = new_workspace(spark, "case-test")
    folder = f"{ws}/lake/run_date=2024-03-01/request_symbol=A"
    df = spark.createDataFrame([("A", dt.date(2024, 2, 1), 4.0, T, "r")], "SYMBOL string, Date date, CLOSE double, Ingested_At timestamp, RUN_ID string")
    df.write.parquet(folder)
    L.load_run(spark, f"{ws}/lake", f"{ws}/raw", f"{ws}/history", dt.date(2024, 3, 1), "l1", T)
    r = spark.read.parquet(f"{ws}/raw").first()
    assert (r.symbol, r.date, r.close, r.series) == ("A", dt.date(2024, 2, 1), 4.0, None)


def test_listing_queries(spark, root):
    files = spark.read.parquet(os.path.join(root, "lake_files.parquet"))
    hist = spark.read.parquet(os.path.join(root, "load_history.parquet"))
    new = L.new_files(files, hist)
    states = {r.state for r in L.reconcile(files, hist).collect()}
    assert states <= {"loaded", "loaded_twice", "stale", "unloaded", "orphan"}
    summary = L.load_summary(files, hist).agg(F.sum("files_loaded")).first()[0]
    assert summary == new.count()
