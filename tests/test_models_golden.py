"""The models on a small hand-built raw table, including its odd rows.

The prices and symbols are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import incremental as inc
from tidemark.plans import models as M
from tidemark.schemas import RAW_SCHEMA

UTC = dt.timezone.utc
T1 = dt.datetime(2024, 1, 20, tzinfo=UTC)
T2 = dt.datetime(2024, 2, 20, tzinfo=UTC)


def raw_row(symbol, series, day, close, ingested=T1, run="r1", high=None, low=None):
    d = dt.date(2024, 1, day)
    return (symbol, series, d, None, high, low, None, None, close, None, None, None, None, None, None, None, None, ingested, run)


@pytest.fixture()
def raw(spark):
    rows = [
        raw_row(" aaa ", "EQ", 10, 100.0, high=101.0, low=99.5),
        raw_row("AAA", "EQ ", 11, 110.0),
        raw_row("AAA", "BE", 12, 500.0),
        raw_row("AAA", "EQ", 15, 100.0),
        raw_row("BBB", "EQ", 10, 0.0),
        raw_row("BBB", "EQ", 11, 5.0),
        raw_row("BBB", "EQ", 12, None),
        raw_row("CCC", "eq", 10, 7.0),
        raw_row("DDD", None, 10, 1.0),
        raw_row("DDD", None, 10, 1.0),  # an exact copy of the row above
        raw_row(None, "EQ", 10, 1.0),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def facts(df):
    return {(r.symbol, r.price_date.day): r for r in df.collect()}


def test_returns_and_filters(raw):
    f = facts(M.fct_daily_prices(raw))
    assert set(f) == {("AAA", 10), ("AAA", 11), ("AAA", 15), ("BBB", 10), ("BBB", 11)}
    assert f[("AAA", 10)].prev_close_price is None and f[("AAA", 10)].daily_return_pct is None
    assert f[("AAA", 10)].intraday_range == pytest.approx(1.5)
    assert f[("AAA", 11)].daily_return_pct == 10.0
    assert f[("AAA", 15)].prev_close_price == 110.0
    assert f[("AAA", 15)].daily_return_pct == -9.0909
    assert f[("BBB", 11)].prev_close_price == 0.0 and f[("BBB", 11)].daily_return_pct is None
    assert f[("AAA", 11)].price_year == 2024 and f[("AAA", 11)].price_month == 1


def test_dimension_has_every_series(raw):
    dim = M.dim_stock(M.stg_prices(raw), dt.datetime(2025, 1, 1, tzinfo=UTC))
    assert sorted(r.symbol for r in dim.collect()) == ["AAA", "BBB", "CCC", "DDD"]


def test_staging_keeps_repeats_and_dedup_collapses_them(raw):
    stg = M.stg_prices(raw)
    assert stg.where(F.col("symbol") == "DDD").count() == 2
    assert M.raw_latest_dedup(stg).where(F.col("symbol") == "DDD").count() == 1


def test_newer_load_wins(spark, raw):
    late = spark.createDataFrame([raw_row("AAA", "EQ", 11, 120.0, ingested=T2, run="r2")], RAW_SCHEMA)
    f = facts(M.fct_daily_prices(raw.unionByName(late)))
    assert f[("AAA", 11)].close_price == 120.0
    assert f[("AAA", 11)].daily_return_pct == 20.0
    assert f[("AAA", 15)].daily_return_pct == -16.6667


def test_high_water_mark_and_restatement(spark, raw):
    before = raw.where(~((F.col("date") == dt.date(2024, 1, 15))))
    target = M.fct_daily_prices(before)
    passed = inc.high_water_mark_filter(M.enriched_prices(raw), target).collect()
    assert [(r.symbol, r.price_date.day, r.daily_return_pct) for r in passed] == [("AAA", 15, -9.0909)]

    # A corrected close for day 11: the literal refresh keeps the old row...
    late = spark.createDataFrame([raw_row("AAA", "EQ", 11, 120.0, ingested=T2, run="r2")], RAW_SCHEMA)
    full_target = M.fct_daily_prices(raw)
    kept = facts(inc.append_after_mark(full_target, M.fct_daily_prices(raw.unionByName(late))))
    assert kept[("AAA", 11)].close_price == 110.0
    # ...while restating recomputes it and the next day's return.
    restated = facts(inc.merge_upsert(full_target, inc.restated_rows(full_target, late)))
    assert restated[("AAA", 11)].daily_return_pct == 20.0
    assert restated[("AAA", 15)].daily_return_pct == -16.6667
    assert set(restated) == set(facts(full_target))


def test_merge_refuses_null_or_repeated_keys(spark, raw):
    source = M.fct_daily_prices(raw)
    inc.validate_merge_source(source)
    with pytest.raises(inc.MergeKeyError):
        inc.validate_merge_source(source.unionByName(source.limit(1)))
    with pytest.raises(inc.MergeKeyError):
        inc.validate_merge_source(source.withColumn("symbol", F.lit(None).cast("string")))


def test_merge_twice_changes_nothing(raw):
    target = M.fct_daily_prices(raw)
    source = target.where(F.col("symbol") == "AAA").withColumn("close_price", F.lit(1.0))
    once = inc.merge_upsert(target, source)
    twice = inc.merge_upsert(once, source)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_schema_guard(spark, raw):
    fact = M.fct_daily_prices(raw)
    assert inc.schema_changes(spark, inc.fact_schema(spark), fact.schema).count() == 0
    changed = fact.drop("vwap").withColumn("extra", F.lit(1)).withColumn("volume", F.col("volume").cast("int"))
    rows = {r.column_name: r.change for r in inc.schema_changes(spark, inc.fact_schema(spark), changed.schema).collect()}
    assert rows == {"vwap": "removed", "extra": "added", "volume": "retyped"}
    with pytest.raises(inc.SchemaChangeError):
        inc.guard_schema(spark, inc.fact_schema(spark), changed.schema)
