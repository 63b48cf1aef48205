"""Exact top-k search by inner product with M-trees.

With one more component, sqrt(M^2 - |x|^2) for a row and 0 for a query, the
rows with the highest inner products are the nearest ones in a metric space.
An M-tree holds them in pages: every node has a pivot, a radius that covers
all below it, and its distance from the pivot above.  The search opens the
node with the smallest possible distance first and, by the triangle
inequality, skips nodes and rows that can't be among the k nearest, most of
them through stored distances alone.

Rows near each other share a tree.  A query is answered in its own tree first;
the k-th score there is the bar for all other trees, which it visits together
with a block of other queries.
"""

from __future__ import annotations

import heapq
import itertools
import pickle
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.llm.vectors import is_finite, matrix

#: Rows of one tree, rows of one page, pivots that a node's rows are split by, and queries that visit a tree together.
TREE_ROWS, PAGE_ROWS, FANOUT, BLOCK_QUERIES = 8192, 1024, 8, 512
#: Parts that the visits to trees are dealt to at most; each is a task of its own, however few bytes it has.
VISITS = 10_000
#: Rows that divide the space into regions before trees are built; a fixed number, so any table's regions fit a task.
REGIONS = 64
#: Against rounding in distances; scores themselves are exact.
SLACK = 1e-6


class Node:
    """A page of rows, or the nodes below a pivot."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, above: np.ndarray | None):
        self.pivot = points[rows[0]]
        distance = np.linalg.norm(points[rows] - self.pivot, axis=1)
        self.radius = float(distance.max())
        self.to_parent = 0.0 if above is None else float(np.linalg.norm(self.pivot - above))
        self.children: list[Node] = []
        self.rows, self.distance = rows, distance
        if len(rows) > PAGE_ROWS:
            for part in self.split(points, rows, distance):
                self.children.append(Node(points, part, self.pivot))
            self.rows = self.distance = None
            self.child_distance = np.array([c.to_parent for c in self.children])
            self.child_radius = np.array([c.radius for c in self.children])
            self.child_pivot = np.array([c.pivot for c in self.children])

    @staticmethod
    def split(points: np.ndarray, rows: np.ndarray, distance: np.ndarray) -> list[np.ndarray]:
        nearest, owner = distance.copy(), np.zeros(len(rows), int)
        for k in range(1, FANOUT):  # each new pivot is the row farthest from all so far
            if nearest.max() == 0:
                break
            far = np.linalg.norm(points[rows] - points[rows[nearest.argmax()]], axis=1)
            owner[far < nearest] = k
            nearest = np.minimum(nearest, far)
        parts = [rows[owner == k][np.argsort(nearest[owner == k], kind="stable")] for k in np.unique(owner)]
        return parts if len(parts) > 1 else np.array_split(rows, -(-len(rows) // PAGE_ROWS))


class MTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        lift = np.sqrt(np.maximum(longest - (vectors**2).sum(1), 0))
        self.ids, self.vectors, self.longest = ids, vectors, longest
        self.root = Node(np.column_stack([vectors, lift]), np.arange(len(ids)), None)

    def search(self, query: np.ndarray, own_id: int, k: int, bar: float, last: float) -> list[tuple[int, int]]:
        """The k best (score, vec_id) that are better than `bar` with id `last`, ties to the smaller id."""
        at = np.append(query, 0.0)
        square = float(query @ query) + self.longest
        best: list[tuple[float, int]] = []
        reach = lambda: np.sqrt(max(square - 2 * bar, 0)) * (1 + SLACK) + SLACK  # no farther row can have a score of `bar`
        limit, root = reach(), self.root
        d = float(np.linalg.norm(at - root.pivot))
        queue, n = [(max(0.0, d - root.radius), 0, d, root)], 0
        while queue:
            least, _, d, node = heapq.heappop(queue)
            if least > limit:
                break
            if node.children:
                near = np.flatnonzero(np.abs(d - node.child_distance) - node.child_radius <= limit)
                to = np.linalg.norm(node.child_pivot[near] - at, axis=1)
                for i, x in zip(near.tolist(), to.tolist()):
                    if x - node.child_radius[i] <= limit:
                        n += 1
                        heapq.heappush(queue, (max(0.0, x - node.child_radius[i]), n, x, node.children[i]))
                continue
            rows = node.rows[np.abs(d - node.distance) <= limit]
            score = self.vectors[rows] @ query
            fit = ((score > bar) | (score == bar) & (self.ids[rows] < last)) & (self.ids[rows] != own_id)
            if fit.any():
                best += zip((-score[fit]).tolist(), self.ids[rows[fit]].tolist())
                best = sorted(best)[:k]
                if len(best) == k:
                    bar, last = -best[-1][0], best[-1][1]
                    limit = reach()
        return [(int(-s), i) for s, i in best]


RESULT = "query_id bigint, vec_id bigint, score bigint"


def results(found: list[tuple[int, list[tuple[int, int]]]]) -> pa.Table:
    flat = [(q, i, s) for q, best in found for s, i in best]
    columns = zip(*flat) if flat else [[], [], []]
    return pa.table({n: pa.array(list(c), pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})


def search_vectors(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest scores among all other rows.

    `vectors` has vec_id and embedding.  Components become floor(scale * x), so
    scores are whole numbers (exact up to 2^53).  Ties go to the smaller
    vec_id.  Vectors that are null, empty or hold a null or non-finite
    component take no part, nor do rows without a vec_id.  Vectors meet those of
    their own length.  Of rows with equal vec_id, a query skips all as its own.
    """
    valid = vectors.where(is_finite(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint"),
        F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double")).alias("v"),
        is_query.alias("is_query"),
    )
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    lengths = valid.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.max(square).alias("longest")).collect()
    found = [search_length(valid.where(F.size("v") == r["n"]), r["rows"], float(r["longest"]), k) for r in lengths]  # nearly always one
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    return reduce(DataFrame.union, found)


def search_length(valid: DataFrame, n_rows: int, longest: float, k: int) -> DataFrame:
    """The search among rows (vec_id, v, is_query) of one length; `longest` is the largest square of a vector's length."""
    pivots = np.array([r["v"] for r in valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REGIONS).collect()])

    def place(batches):
        for batch in batches:
            x = matrix(batch.column("v"))
            distance = (x**2).sum(1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(1)
            region = distance.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(region), pa.array(distance.min(1))], [*batch.schema.names, "region", "far"]
            )

    placed = valid.mapInArrow(place, "vec_id bigint, v array<double>, is_query boolean, region bigint, far double")

    def build(batches):
        from pyspark import TaskContext

        held, n, numbers = [], 0, itertools.count(TaskContext.get().partitionId() << 32)

        def tree():
            table = pa.Table.from_batches(held)
            built = MTree(table["vec_id"].to_numpy(), matrix(table["v"]), longest)
            queries = np.flatnonzero(table["is_query"].to_numpy(zero_copy_only=False))
            data = pickle.dumps((built, queries))
            return pa.RecordBatch.from_arrays([pa.array([next(numbers)]), pa.array([data], pa.binary())], ["tree", "data"])

        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, TREE_ROWS - n)
                held, n, batch = [*held, part], n + part.num_rows, batch.slice(part.num_rows)
                if n == TREE_ROWS:
                    yield tree()
                    held, n = [], 0
        if held:
            yield tree()

    n_parts = max(1, round(n_rows / TREE_ROWS))
    ranged = placed.repartitionByRange(n_parts, "region", "far", "vec_id").sortWithinPartitions("region", "far", "vec_id")
    trees = stored(ranged.select("vec_id", "v", "is_query").mapInArrow(build, "tree bigint, data binary"), "trees")

    def at_home(batch: pa.Table) -> pa.Table:
        tree, queries = pickle.loads(batch["data"][0].as_py())
        return results([(int(tree.ids[q]), tree.search(tree.vectors[q], tree.ids[q], k, -np.inf, np.inf)) for q in queries])

    home = stored(trees.groupBy("tree").applyInArrow(at_home, RESULT), "home")
    worst = F.min(F.struct("score", (-F.col("vec_id")).alias("last"))).alias("worst")
    bars = home.groupBy("query_id").agg(F.count("*").alias("n"), worst).where(F.col("n") >= k)
    bars = bars.select("query_id", F.col("worst.score").cast("double").alias("bar"), (-F.col("worst.last")).cast("double").alias("last"))
    queries = valid.where("is_query").select(F.col("vec_id").alias("query_id"), "v").dropDuplicates(["query_id"])
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    blocked = (
        queries.join(bars, "query_id", "left")
        .groupBy(F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("query_id", "v", "bar", "last")).alias("queries"))
    )
    visits = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))

    def visit(batch: pa.Table) -> pa.Table:
        tree, own = pickle.loads(batch["data"][0].as_py())
        answered = set(tree.ids[own].tolist())
        asked = [q for q in batch["queries"][0].as_py() if q["query_id"] not in answered]
        bar = lambda q: (-np.inf, np.inf) if q["bar"] is None else (q["bar"], q["last"])
        return results([(q["query_id"], tree.search(np.array(q["v"]), q["query_id"], k, *bar(q))) for q in asked])

    dealt = visits.join(blocked, "block").repartition(min(VISITS, 2 * n_parts * blocks), "tree", "block")
    away = dealt.groupBy("tree", "block").applyInArrow(visit, RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = home.union(away).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")
