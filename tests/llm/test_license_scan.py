"""Licence statements against reference SQL, and hand-written cases."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.conftest import assert_same_rows, data_root
from tidemark.llm import license_scan, queries

SQL = (Path(license_scan.__file__).parent / "license_phrases.sql").read_text()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_phrases_equal_their_sql(spark, scale):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_root(scale)}/documents.parquet')")
    found = queries.license_statements(spark, data_root(scale))
    assert_same_rows(found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"), con, SQL)


def standing(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id int, text string, detections string")
    found = {r.doc_id: r for r in license_scan.scan_licenses(df).collect()}
    return [[(d.start, d.end, d.label) for d in found[i].detections if not d.suppressed] for i in range(len(texts))]


def test_earlier_rules_suppress_what_they_cover(spark):
    found = standing(
        spark,
        [
            "Licensed under CC BY-NC 4.0. All rights reserved.",
            "x GNU General Public License, version 3, or the General Public License",
            "SPDX-License-Identifier: Apache-2.0",
            "See the LICENCE; cc cc by",
            "MIT Licenses are not named here",
        ],
    )
    assert found == [
        [(0, 7, "cc-by-nc-4.0"), (7, 10, "reserved")],
        [(1, 7, "gpl-3.0"), (9, 12, "gpl")],
        [(0, 6, "apache-2.0")],
        [(0, 3, "unnamed"), (4, 6, "cc-by")],
        [],
    ]


def test_odd_texts(spark):
    long = "all rights reserved " * 20_000
    texts = [None, "", " .,\n", "all rights reserved", "ALL RIGHTS reKserved ÀLL rights reserved", long]
    found = standing(spark, texts)
    assert found[:5] == [[]] * 5
    assert found[5] == [(3 * i, 3 * i + 3, "reserved") for i in range(20_000)]
    assert license_scan.scan_licenses(spark.createDataFrame([], "text string")).count() == 0


def test_every_rule_finds_its_own_tag(spark):
    labels = list(license_scan.NAMES)
    found = standing(spark, [f"SPDX-License-Identifier: {label.upper()}" for label in labels])
    assert [[label for *_, label in x] for x in found] == [[label] for label in labels]


def test_rules_need_a_plain_first_word_and_a_keyword():
    for form in ("(a|b) license", "some words"):
        with pytest.raises(ValueError):
            license_scan.Rule("x", 1.0, (form,), "name")
