"""Column functions: lenient parsing, keys and the freshness grade."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions import (
    first_non_empty,
    lenient_double,
    lenient_long,
    parse_feed_date,
    surrogate_key,
)
from tidemark.operators.quality import source_freshness

UTC = dt.timezone.utc


def _one(spark, col, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def test_lenient_double(spark):
    values = ["1234.56", "0", "-", "", None, " 12 ", "-1.9", "1,234.5", "1d", "0x1p3", "nan", "inf", "N/A", "1e19", ".5", "+3."]
    got = _one(spark, lenient_double("v"), values)
    assert got == [1234.56, 0.0, None, None, None, 12.0, -1.9, None, None, None, None, None, None, 1e19, 0.5, 3.0]


def test_lenient_long_truncates_toward_zero(spark):
    values = ["1000000", "1.5e6", "-", None, "-1.9", "1e19", " 42 ", "9223372036854775807", "9223372036854775808"]
    got = _one(spark, lenient_long("v"), values)
    assert got == [1000000, 1500000, None, None, -1, None, 42, 9223372036854775807, None]


def test_first_non_empty_falls_back_on_missing_or_empty(spark):
    df = spark.createDataFrame([("A", "B"), ("", "B"), (None, "B"), (None, None), ("", "")], "a string, b string")
    got = [r[0] for r in df.select(first_non_empty("a", "b")).collect()]
    assert got == ["A", "B", "B", None, ""]


def test_feed_dates_in_both_layouts(spark):
    got = _one(spark, parse_feed_date("v"), ["2024-01-15", "15-Jan-2024", "15/01/2024", "", None])
    assert got == [dt.date(2024, 1, 15), dt.date(2024, 1, 15), None, None, None]


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("RELIANCE", dt.date(2024, 1, 15))], "s string, d date")
    row = df.select(
        surrogate_key("s", "d").alias("k2"),
        surrogate_key("s").alias("k1"),
        surrogate_key(F.col("s"), F.lit(None).cast("date")).alias("kn"),
    ).first()
    assert row.k2 == "37d3c3ec3138486343e2e8ac5c701d96"
    assert row.k1 == "db5ed21af02d2e562a07de41a7b437a5"
    assert row.kn == "eef14564f138c2981ef10f5846c08166"


@pytest.mark.parametrize("hours,status", [(24, "pass"), (25, "warn"), (72, "warn"), (73, "error")])
def test_freshness_grades(spark, hours, status):
    newest = dt.datetime(2024, 6, 1, tzinfo=UTC)
    raw = spark.createDataFrame([(newest,)], "ingested_at timestamp")
    row = source_freshness(raw, newest + dt.timedelta(hours=hours)).first()
    assert row.status == status and row.age_hours == pytest.approx(hours)


def test_freshness_of_empty_table_is_error(spark):
    raw = spark.createDataFrame([], "ingested_at timestamp")
    row = source_freshness(raw, dt.datetime(2024, 6, 1, tzinfo=UTC)).first()
    assert row.newest is None and row.status == "error"
