"""Vector searches against brute force, and tool-call linking on hand-written conversations."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import near_vectors, vector_search
from tidemark.llm.graph import connected_components
from tidemark.llm.tool_calls import canonical, errors, link_tool_calls

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(700, 8)).astype(np.float32)
    x[100:160] = x[100] + rng.normal(scale=0.03, size=(60, 8))  # near copies
    x[200:240] = x[200]  # copies
    rows = [(i, v.tolist(), i % 3 if i % 50 else None, "x") for i, v in enumerate(x)]
    rows += [(1000, None, 1, ""), (1001, [], 1, ""), (1002, [0.0] * 8, 1, ""), (1003, [1.0] * 7 + [None], 1, "")]
    rows += [(1004, [float("nan")] * 8, 1, ""), (1005, [float("inf")] * 8, 1, ""), (1020, [1.0, 2.0], 1, "")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), x


def test_search_equals_comparing_all(vectors, monkeypatch):
    df, x = vectors
    monkeypatch.setattr(vector_search, "TREE_ROWS", 200)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 20)
    found = {}
    for r in vector_search.search_vectors(df, F.col("vec_id") % 10 == 0, k=20).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = np.vstack([np.floor(64 * x.astype(float)), np.zeros((1, 8))])
    ids = np.array([*range(700), 1002])
    queries = [i for i in range(701) if ids[i] % 10 == 0]
    assert found.keys() == {ids[i] for i in queries}
    for i in queries:
        score = whole @ whole[i]
        best = [j for j in np.lexsort((ids, -score)) if j != i][:20]
        assert sorted(found[ids[i]]) == [(n + 1, ids[j], int(score[j])) for n, j in enumerate(best)]


def test_search_finds_all_rows_of_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TREE_ROWS", 50)
    x = np.random.default_rng(6).normal(size=(400, 8))
    ids = [i if i % 10 == 0 else 1 for i in range(400)]  # most trees have 1 or 0 as their smallest id
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, x)], "vec_id bigint, embedding array<double>")
    found = vector_search.search_vectors(df, F.col("vec_id") % 100 == 0, k=20).collect()
    whole = np.floor(64 * x)
    for q in range(0, 400, 100):
        best = np.sort(np.delete(whole @ whole[q], q))[::-1][:20]
        assert sorted((r.score for r in found if r.query_id == q), reverse=True) == best.tolist()


def test_near_vectors_have_enough_recall(vectors, monkeypatch):
    df, x = vectors
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 64)
    rows = {r.vec_id: r for r in near_vectors.link_vectors(df, 0.98).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    label = np.array([i % 3 if i % 50 else -1 for i in range(700)])
    links = (unit @ unit.T >= 0.98) & (label[:, None] == label) & (label >= 0)
    np.fill_diagonal(links, False)
    n = np.array([rows[i].n_links for i in range(700)])
    assert (n <= links.sum(1)).all() and n.sum() >= 0.9 * links.sum() > 0
    assert all(rows[i].n_links == 0 and rows[i].kept and rows[i].component_id == i for i in range(1000, 1006))
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows.values())
    assert near_vectors.link_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("least_recall", [0.95, 1.1])  # no recall reaches 1.1, so whole labels are compared
def test_links_of_a_group_larger_than_a_cell(spark, monkeypatch, least_recall):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 64))
    x[:600] = x[0] + rng.normal(scale=0.12, size=(600, 64))
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 64)
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 250, raising=False)
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>, label int")
    rows = {r.vec_id: r for r in near_vectors.link_vectors(df, 0.98, least_recall).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(1) - 1
    assert links[:600].min() > 64 and links[600:].max() == 0
    assert [rows[i].n_links for i in range(900)] == links.tolist()
    assert [rows[i].component_id for i in range(900)] == [0] * 600 + list(range(600, 900))


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r.id: r.component for r in found} == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 120)}


def test_tool_calls_are_linked_and_ordered(spark):
    # Made-up calls: "b" needs the later "c", "x" and "y" need each other, "d" was never answered.
    schemas = {"add": {"type": "object", "properties": {"n": {"type": "integer", "maximum": 9}}, "required": ["n"], "additionalProperties": False}}
    ref = lambda i: json.dumps({"n": {"$ref": i}})
    calls = [
        (1, "a", 1, "add", '{"n": 2.0}'), (1, "a", 5, "add", '{"n": 3}'), (1, "b", 2, "add", ref("c")), (1, "c", 3, "add", ref("a")),
        (1, "d", 4, "add", '{"n": 1}'), (1, "x", 6, "add", ref("y")), (1, "y", 7, "add", ref("x")),
        (2, "a", 1, "add", '{"n": 10, "m": 1}'), (2, "b", 1, "sub", "{}"), (2, "c", 1, "add", '{"n": NaN}'), (2, None, 1, "add", '{"n": 1}'),
    ]
    results = [(1, i, 8, '{"z":1, "a":[1.0]}') for i in "abcxy"] + [(3, "q", 1, "plain"), (2, "a", 2, None)]
    df = link_tool_calls(
        spark.createDataFrame(calls, "conv_id bigint, call_id string, turn bigint, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id bigint, call_id string, turn bigint, content string"),
        schemas,
    )
    rows = {(r.conv_id, r.call_id): r for r in df.collect()}
    status = {k: r.status for k, r in rows.items()}
    assert status == {
        (1, "a"): "linked", (1, "b"): "linked", (1, "c"): "linked", (1, "d"): "unanswered", (1, "x"): "circular", (1, "y"): "circular",
        (2, "a"): "invalid", (2, "b"): "invalid", (2, "c"): "invalid", (2, None): "unanswered", (3, "q"): "orphan",
    }
    order = sorted("abcd", key=lambda i: (rows[1, i].at, rows[1, i].step, i))
    assert order == ["a", "c", "b", "d"]
    assert rows[1, "a"].message == '{"arguments":{"n":2},"id":"a","name":"add","result":{"a":[1],"z":1}}'
    assert rows[2, "a"].errors == ["$.m: unknown", "$.n: above 9"]


def test_calls_and_results_that_cannot_be_written_as_they_are(spark):
    # Made-up model output: half an emoji, a number beyond any double, and very deep nesting.
    deep = "[" * 3000 + "]" * 3000
    values = {"half": '{"q":"\\ud83d"}', "large": '{"q":1e400}', "deep": f'{{"q":{deep}}}'}
    calls = [(1, i, 1, "ask", v) for i, v in values.items()]
    results = [(1, "half", 2, "1e400"), (1, "large", 2, '"\\ud83d"'), (1, "deep", 2, deep)]
    df = link_tool_calls(
        spark.createDataFrame(calls, "conv_id bigint, call_id string, turn bigint, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id bigint, call_id string, turn bigint, content string"),
        {"ask": {"type": "object"}},
    )
    rows = {r.call_id: r for r in df.collect()}
    assert {i: r.status for i, r in rows.items()} == {"half": "linked", "large": "invalid", "deep": "invalid"}
    messages = {i: json.loads(r.message) for i, r in rows.items()}
    assert messages["half"] == {"arguments": {"q": "\ufffd"}, "id": "half", "name": "ask", "result": "1e400"}
    assert messages["large"]["result"] == "\ufffd" and messages["deep"]["result"] == deep


def test_vectors_of_several_lengths_meet_their_own(spark):
    rows = [(i, [1.0, i / 1000.0], 1) for i in range(3)] + [(10 + i, [1.0, i / 1000.0, 0.0], 1) for i in range(2)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    linked = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.link_vectors(df).collect()}
    assert linked == {0: (2, 0), 1: (2, 0), 2: (2, 0), 10: (1, 10), 11: (1, 10)}
    found = vector_search.search_vectors(df, F.lit(True), k=5).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(a, b) for a, b in [(0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1), (10, 11), (11, 10)]}
    assert vector_search.search_vectors(df.limit(0), F.lit(True)).count() == 0


def test_canonical_json_and_schema_errors():
    assert canonical({"b": 1.0, "a": [1.5, "é"]}) == '{"a":[1.5,"é"],"b":1}'
    assert errors(True, {"type": "integer"}) and not errors(2.0, {"type": "integer"})
    assert errors({"a": ["x", 1]}, {"properties": {"a": {"items": {"type": "string"}}}}) == ["$.a[1]: not string"]
