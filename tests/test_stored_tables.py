"""Stored tables that are missing, damaged or cut short, and documents at the edge of valid JSON."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators.ingest import feed_key_drift
from tidemark.plans import jobs as J
from pyspark.sql import functions as F

from tidemark.sources import payloads as P
from tidemark.sources.tables import read_stored


def test_only_a_missing_folder_counts_as_absent(spark, tmp_path):
    assert read_stored(spark, str(tmp_path / "none"), "a int") is None
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part-0.parquet").write_bytes(b"not a parquet file")  # made up to be unreadable
    with pytest.raises(Exception, match="(?i)parquet"):
        read_stored(spark, str(tmp_path / "damaged"), "a int").collect()
    (tmp_path / "empty").mkdir()
    assert read_stored(spark, str(tmp_path / "empty"), "a int").count() == 0


def test_a_damaged_snapshot_stops_the_job_and_stays(spark, tmp_path):
    ws = J.Workspace(str(tmp_path))
    schema = "stock_key string, symbol string, company_name string, sector string, industry string, isin string"
    dim = spark.createDataFrame([("k", "AAA", None, "tech", None, None)], schema)
    J._snapshot(spark, ws, dim, dt.datetime(2024, 1, 1))
    J._snapshot(spark, ws, dim.replace("tech", "bank"), dt.datetime(2024, 1, 2))
    assert spark.read.parquet(ws.snapshot).count() == 2
    for path in (tmp_path / "scd_stock_history").glob("part-*.parquet"):
        path.write_bytes(b"damaged")
        (path.parent / f".{path.name}.crc").unlink(missing_ok=True)
    with pytest.raises(Exception):
        J._snapshot(spark, ws, dim, dt.datetime(2024, 1, 3))
    assert {p.read_bytes() for p in (tmp_path / "scd_stock_history").glob("part-*.parquet")} == {b"damaged"}


@pytest.mark.parametrize(
    "body,valid",
    [
        ('{"data":[{}]}', True), (' {"data":[]} ', True), ("[]", True), ("5", True), ("null", True), ('{"data":[{"a":1,"a":2}]}', True),
        ('{"data":[]} junk', False), ('{"data":[{"a":1}]}] junk', False), ('{"data":[]}{}', False), ('{"data":[]},{}', False),
        ('{"data":[', False), ('{"data":[{"a":01}]}', False), ("", False), (None, False),
    ],
)
def test_a_body_is_one_json_document(spark, body, valid):
    df = spark.createDataFrame([(body,)], "body string")
    for text in (F.col("body"), P.quoted_numbers(F.col("body"))):
        assert df.select(P.read_document(P.HISTORY_RECORD_TYPE, text)["valid"]).first()[0] is valid


def test_numbers_keep_their_text(spark):
    # Made-up values: numbers as text, as bare literals, and inside a longer text.
    body = r'{"n": -0.50, "data": [{"CH_CLOSING_PRICE": 1.50, "VWAP": 100.0, "symbol": "a \" 1.50, \\", "series": 1e3}, {"VWAP": -1E+2}, 7]}'
    df = spark.createDataFrame([(1, body), (2, body.replace(", 7]", "]"))], "payload_id bigint, body string")
    rows = P.history_records(df).orderBy("position").collect()
    assert [(r.payload_id, r.CH_CLOSING_PRICE, r.VWAP, r.symbol, r.series) for r in rows] == [
        (2, "1.50", "100.0", 'a " 1.50, \\', "1e3"), (2, None, "-1E+2", None, None),
    ]
    lengths = df.select(P.read_document(P.HISTORY_RECORD_TYPE)["length"]).collect()
    assert [r[0] for r in lengths] == [3, 2]


def test_records_without_keys_lack_every_mapped_key(spark):
    df = spark.createDataFrame([(1, '{"data":[{}]}'), (2, '{"data":[]}')], "payload_id bigint, body string")
    rows = feed_key_drift(df).collect()
    assert [r.payload_id for r in rows] == [1]
    assert rows[0].unknown_keys == [] and "CH_CLOSING_PRICE" in rows[0].missing_keys
