"""The one-plan backfill recurrence equals applying its steps one at a time.

The price rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans import jobs as J
from tidemark.plans import models as M
from tidemark.schemas import RAW_SCHEMA

UTC = dt.timezone.utc


def row(symbol, day, close, step, series="EQ"):
    ingested = dt.datetime(2024, 2, 1, tzinfo=UTC) + dt.timedelta(hours=step)
    return (symbol, series, dt.date(2024, 1, day), None, close + 1, close - 1, None, None, close, None, None, None,
            None, None, None, None, None, ingested, f"run-{step}")


def brute_force(spark, raw, steps):
    fact = M.fct_daily_prices(raw)
    seen = raw
    for k in sorted({r.step for r in steps.select("step").distinct().collect()}):
        seen = seen.unionByName(steps.where(F.col("step") == k).drop("step"))
        mark = fact.agg(F.max("price_date")).first()[0]
        new = M.fct_daily_prices(seen)
        if mark is not None:
            new = new.where(F.col("price_date") > F.lit(mark))
        fact = spark.createDataFrame(fact.unionByName(new).collect(), fact.schema)
    return fact


def test_steps_with_restatements_gaps_and_empty_steps(spark):
    raw = spark.createDataFrame(
        [row("X", d, 100.0 + d, 0) for d in range(1, 11)] + [row("Y", d, 50.0 + d, 0) for d in range(1, 11)]
        + [row("Z", 3, 7.0, 0)],
        RAW_SCHEMA,
    )
    step_rows = (
        [row("X", d, 200.0 + d, 1) for d in range(8, 13)]        # restates 8-10, adds 11-12
        + [row("Y", d, 60.0 + d, 1) for d in range(9, 12)]
        + [row("X", d, 300.0 + d, 2) for d in range(5, 12)]       # nothing beyond the mark for X
        + [row("Y", d, 70.0 + d, 2) for d in range(10, 15)]       # restates 12 via seed, adds 13-14
        + [row("Z", 20, 9.0, 2)]                                  # a symbol back after a long gap
        + [row("X", 25, 1.0, 3, series="BE")]                      # a step without equity rows
        + [row("X", 13, 400.0, 4), row("X", 20, 0.0, 4), row("Y", 21, 5.0, 4)]
    )
    steps = spark.createDataFrame(
        [r + (s,) for r, s in zip(step_rows, [int(r[-1].split("-")[1]) for r in step_rows])],
        T.StructType(RAW_SCHEMA.fields + [T.StructField("step", T.IntegerType())]),
    )
    got = J.extend_fact(M.fct_daily_prices(raw), raw, steps)
    want = brute_force(spark, raw, steps)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
