"""The stream of landed documents when a newer document replaces an accepted one.

The documents below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tidemark.session import new_workspace
from tidemark.sources import lake as L
from tidemark.streaming import LandedHistoryStream
from tidemark.streaming.history_stream import HISTORY_PAYLOAD_SCHEMA

D = dt.date(2024, 3, 1)
NOON = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def document(number, symbol, close):
    record = {"CH_SYMBOL": symbol, "CH_SERIES": "EQ", "CH_TIMESTAMP": "2024-02-28", "CH_CLOSING_PRICE": close}
    return (number, D, "IDX", symbol, NOON + dt.timedelta(hours=number), json.dumps({"data": [record]}))


@pytest.mark.parametrize("others", [[], ["B"]])
def test_symbol_whose_newer_document_fails_leaves_no_rows(spark, others):
    ws = new_workspace(spark, "withdrawn-test")
    members = [{"priority": 0, "symbol": s} for s in ("A", "B")]
    index = spark.createDataFrame(
        [(1, "IDX", D, NOON, json.dumps({"name": "IDX", "data": members}))],
        "doc_id bigint, index_name string, run_date date, landed_at timestamp, body string",
    )
    ledger = spark.createDataFrame([], "seq bigint, run_date date, symbol string, status string, location string")
    stream = LandedHistoryStream(spark, f"{ws}/landing", index, ledger, f"{ws}/job", NOON)

    def land(*documents):
        spark.createDataFrame(documents, HISTORY_PAYLOAD_SCHEMA).write.mode("append").parquet(f"{ws}/landing")
        stream.run_available()
        return sorted(r.request_symbol for r in stream.result().collect())

    assert land(document(1, "A", "5"), *(document(2, s, "7") for s in others)) == ["A", *others]
    assert land(document(3, "A", "-")) == others
    assert sorted(r.symbol for r in L.lake_partition_counts(spark, stream.lake).collect()) == others
    marks = spark.read.schema("symbol string, run_date date").parquet(stream.marks)
    assert sorted(r.symbol for r in marks.collect()) == others
    assert land(document(4, "A", "6")) == ["A", *others]
