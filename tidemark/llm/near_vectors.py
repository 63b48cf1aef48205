"""Near-duplicate vectors by searching a robust-pruned graph.

Equal vectors are one vertex.  Vertices of a label are divided into cells
around centres; one that lies almost as near to a second centre belongs to both
cells.  Each cell builds a graph in which a vertex keeps a neighbour only if no
nearer neighbour leads there, and the lists that a vertex has from several
cells are united.  Within a cell, the search then walks greedily from the
medoid towards each vertex and, once there, keeps expanding everything within
range.  That finds the groups.  As a large group spreads over many cells, its
links are then counted by comparing all its members in double precision, block
by block.  An audit compares a sample of vertices with all vectors and reports
how many links lie within the groups found; if cells that overlap more don't
help, whole labels are compared.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.graph import connected_components
from tidemark.llm.tables import stored
from tidemark.llm.vectors import is_finite, matrix

#: Vertices that one cell should hold, and the parts that a larger one is divided into at once.
CELL_ROWS, CENTRES = 1024, 16
#: Neighbours that a vertex keeps, candidates among which they are chosen, and how much shorter a detour must be.
DEGREE, CANDIDATES, ALPHA = 16, 48, 1.2
#: Members of a group that are compared at once, rows of a comparison held as a matrix, and members of small groups that share a task.
BLOCK_ROWS, SLICE_ROWS, POOL_ROWS = 4096, 512, 1024
#: Pairs of vectors that are multiplied at once.
PAIRS = 1 << 15
#: Vertices whose links the audit counts by comparing them with every vector.
AUDITED = 256


def divided(vertices: DataFrame, reach: float) -> DataFrame:
    """(cell, id, v): cells of about CELL_ROWS; a vertex is also in a second cell if that is less than `reach` farther."""
    cells = vertices
    for level in range(12):
        sizes = cells.groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") > CELL_ROWS)
        if sizes.isEmpty():
            break
        picked = cells.join(sizes, "cell").where(
            F.pmod(F.xxhash64("id", F.lit(level)), F.greatest(F.lit(2), F.floor(F.col("n") / F.lit(CENTRES)))) == 0
        )
        centres = picked.groupBy("cell").agg(F.collect_list("v").alias("centres"))

        def nearest(batches):
            for batch in batches:
                cell, v, rows = batch.column("cell").to_pylist(), matrix(batch.column("v")), [[], []]
                known: dict[int, np.ndarray] = {}
                centres_of = batch.column("centres")
                for i, c in enumerate(cell):
                    if c not in known:
                        known[c] = np.array(centres_of[i].as_py() or [v[i]])
                for c, centres in known.items():
                    own = np.flatnonzero(np.array(cell) == c)
                    d = np.sqrt(np.maximum(2 - 2 * v[own] @ centres.T, 0))
                    order = np.argsort(d, axis=1, kind="stable")[:, :2]
                    for k in range(order.shape[1]):
                        near = np.take_along_axis(d, order, 1)
                        keep = near[:, k] - near[:, 0] < reach if k else np.ones(len(own), bool)
                        rows[0] += own[keep].tolist()
                        rows[1] += [hash((c, int(x))) for x in order[keep, k]] if len(centres) > 1 else [c] * len(own)
                        if len(centres) < 2:
                            break
                kept = pa.array(rows[0], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[1], pa.int64()), batch.column("id").take(kept), batch.column("v").take(kept)], ["cell", "id", "v"]
                )

        large = cells.join(sizes, "cell", "left_semi").join(centres, "cell", "left")
        split = large.mapInArrow(nearest, "cell bigint, id bigint, v array<double>").dropDuplicates(["cell", "id"])
        cells = stored(cells.join(sizes, "cell", "left_anti").select("cell", "id", "v").union(split), "cells")
    return cells


def pruned_graph(v: np.ndarray) -> np.ndarray:
    """Up to DEGREE neighbours of each row (-1: none), each nearer than ALPHA times its distance from any kept before it."""
    n = len(v)
    similarity = v @ v.T
    np.fill_diagonal(similarity, -2)
    m = min(CANDIDATES, n - 1)
    near = np.argpartition(-similarity, m - 1, axis=1)[:, :m] if m else np.empty((n, 0), int)
    order = np.argsort(-np.take_along_axis(similarity, near, 1), axis=1, kind="stable")
    near = np.take_along_axis(near, order, 1)
    to_row = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(similarity, near, 1), 0))
    out, alive, rows = np.full((n, DEGREE), -1), np.ones(near.shape, bool), np.arange(n)
    for k in range(min(DEGREE, m)):
        first = alive.argmax(1)
        has = alive[rows, first]
        chosen = near[rows, first]
        out[has, k] = chosen[has]
        between = np.sqrt(np.maximum(2 - 2 * similarity[chosen[:, None], near], 0))
        alive &= ALPHA * between > to_row
        alive[rows, first] = False
        alive[near == chosen[:, None]] = False
    return out


def products(v: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner products of rows `a` with rows `b`, so many at a time that their copies stay small."""
    parts = [np.einsum("ij,ij->i", v[a[i : i + PAIRS]], v[b[i : i + PAIRS]]) for i in range(0, len(a), PAIRS)]
    return np.concatenate(parts) if parts else np.zeros(0)


def walk(v: np.ndarray, graph: np.ndarray, queries: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) within range that the graph leads to from the medoid."""
    medoid = int((v @ v.mean(0)).argmax())
    at = np.full(len(queries), medoid)
    best = v[queries] @ v[medoid]
    moving = np.arange(len(queries))
    while len(moving):  # greedily towards each query
        onward = graph[at[moving]]
        s = np.where(onward < 0, -2, np.einsum("qkd,qd->qk", v[onward], v[queries[moving]]))
        k = s.argmax(1)
        better = s[np.arange(len(moving)), k] > best[moving]
        moving, k = moving[better], k[better]
        at[moving], best[moving] = onward[better, k], s[better, k]
    n = len(v)
    wide = similarity - (1 - similarity)  # what lies a little out of range still leads to what is in it
    frontier = np.unique(np.concatenate([np.arange(len(queries)) * n + at, np.arange(len(queries)) * n + queries]))
    seen = frontier
    while len(frontier):
        q, onward = np.repeat(frontier // n, graph.shape[1]), graph[frontier % n].ravel()
        reached = np.unique(q[onward >= 0] * n + onward[onward >= 0])
        reached = np.setdiff1d(reached, seen, assume_unique=True)
        frontier = reached[products(v, queries[reached // n], reached % n) >= wide]
        seen = np.union1d(seen, frontier)
    q, row = queries[seen // n], seen % n
    found = (products(v, q, row) >= similarity) & (q != row)
    return q[found], row[found]


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`root`, the first row that each row is connected to, once rows `a` and `b` are linked as well."""
    while True:
        least, new = np.minimum(root[a], root[b]), root.copy()
        for linked in (a, b, root[a], root[b]):
            np.minimum.at(new, linked, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_groups(vertices: DataFrame, similarity: float, reach: float) -> DataFrame:
    """(id, component) for vertices (cell, id, v) that links found within cells connect to others of their starting cell."""
    cells = stored(divided(vertices, reach), "cells")

    def build(cell: pa.Table) -> pa.Table:
        ids, v = cell["id"].to_numpy(), matrix(cell["v"])
        graph = pruned_graph(v)
        a, k = np.nonzero(graph >= 0)
        return pa.table({"id": ids[a], "near": ids[graph[a, k]]})

    lists = cells.groupBy("cell").applyInArrow(build, "id bigint, near bigint").distinct()
    united = stored(lists.groupBy("id").agg(F.collect_list("near").alias("near")), "graph")

    def search(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        ids, v, near = cell["id"].to_numpy(), matrix(cell["v"]), cell["near"].to_pylist()
        graph = np.full((len(ids), max([1, *(len(x or ()) for x in near)])), -1)
        for i, x in enumerate(near):
            if x:
                at = np.minimum(np.searchsorted(ids, x), len(ids) - 1)
                at = at[ids[at] == x]  # neighbours from the vertex's other cells are searched there
                graph[i, : len(at)] = at
        a, b = walk(v, graph, np.arange(len(ids)), similarity)
        root = joined(np.arange(len(ids)), a, b)
        own = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[root[own]], "b": ids[own]})

    return connected_components(cells.join(united, "id", "left").groupBy("cell").applyInArrow(search, "a bigint, b bigint"))


def compared(members: DataFrame, similarity: float) -> DataFrame:
    """(id, others, first): links of members (part, id, v, copies) to all others of their part.

    A part of several blocks has a row for each pair of blocks that a member is
    in.  `others` adds up the copies of the members linked there, and `first` is
    one member that those links lead to, the same for all they connect.
    """
    pools = F.lit(members.count() // POOL_ROWS + 1)
    blocks = members.groupBy("part").agg(F.ceil(F.count("*") / F.lit(BLOCK_ROWS)).alias("blocks"))
    dealt = members.join(blocks, "part").select(
        "part", "id", "v", "copies",
        F.when(F.col("blocks") > 1, F.col("part")).otherwise(F.pmod(F.xxhash64("part"), pools)).alias("pool"),
        F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"),
    )
    dealt = dealt.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")).drop("other")

    def compare(rows: pa.Table) -> pa.Table:
        ids, part, v = rows["id"].to_numpy(), rows["part"].to_numpy(), matrix(rows["v"])
        copies, block = rows["copies"].to_numpy().astype(np.float64), rows["block"].to_numpy()
        i, j = rows["i"][0].as_py(), rows["j"][0].as_py()
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        others, root = np.zeros(len(ids)), np.arange(len(ids))
        for start in range(0, len(left), SLICE_ROWS):
            own = left[start : start + SLICE_ROWS]
            near = (v[own] @ v[right].T >= similarity) & (part[own, None] == part[right]) & (own[:, None] != right)
            weight = near.astype(np.float64)
            others[own] += weight @ copies[right]
            if i != j:
                others[right] += copies[own] @ weight
            while (apart := near & (root[own, None] != root[right])).any():
                some = np.flatnonzero(apart.any(1))
                root = joined(root, own[some], right[apart[some].argmax(1)])
        return pa.table({"id": ids, "others": others.astype(np.int64), "first": ids[root]})

    return dealt.groupBy("pool", "i", "j").applyInArrow(compare, "id bigint, others bigint, first bigint")


def audited_recall(vertices: DataFrame, groups: DataFrame, similarity: float) -> float:
    """Share of the true links of a sample of vertices that lie within one of `groups`; the sample has a fixed size."""
    some = vertices.join(groups, "id", "left_semi").orderBy(F.xxhash64("id")).limit(AUDITED // 2)
    sample = some.union(vertices.orderBy(F.xxhash64("id")).limit(AUDITED // 2)).dropDuplicates(["id"]).collect()
    by_cell: dict[int, list] = {}
    for r in sample:
        by_cell.setdefault(r["cell"], []).append((r["id"], r["v"]))
    by_cell = {c: (np.array([i for i, _ in x]), np.array([v for _, v in x])) for c, x in by_cell.items()}

    def count(batches):
        for batch in batches:
            cell, ids, v = batch.column("cell").to_numpy(), batch.column("id").to_numpy(), matrix(batch.column("v"))
            for c, (sampled, s) in by_cell.items():
                own = np.flatnonzero(cell == c)
                i, j = np.nonzero(v[own] @ s.T >= similarity)
                a, b = ids[own[i]], sampled[j]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)[a != b]), pa.array(np.maximum(a, b)[a != b])], ["a", "b"])

    true = vertices.mapInArrow(count, "a bigint, b bigint").distinct()
    ends = true.join(groups.toDF("a", "of_a"), "a", "left").join(groups.toDF("b", "of_b"), "b", "left")
    found = ends.agg(F.count("*"), F.count(F.when(F.col("of_a") == F.col("of_b"), 1))).first()
    return found[1] / found[0] if found[0] else 1.0


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, size, v): the vectors that can link, scaled to length 1 in double precision."""

    def scale(batches):
        for batch in batches:
            sizes = pc.list_value_length(batch.column("v")).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                own = batch.take(pa.array(np.flatnonzero(sizes == size)))
                x = matrix(own.column("v"))
                with np.errstate(over="ignore"):
                    norm = np.sqrt((x**2).sum(1))
                kept = np.flatnonzero((norm > 0) & np.isfinite(norm))
                own, unit = own.take(pa.array(kept)), pa.array(list(x[kept] / norm[kept, None]), pa.list_(pa.float64()))
                lengths = pa.array(np.full(len(kept), size, np.int32))
                yield pa.RecordBatch.from_arrays([own.column("vec_id"), own.column("label"), lengths, unit], ["vec_id", "label", "size", "v"])

    valid = vectors.where(is_finite(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    valid = valid.select(F.col("vec_id").cast("bigint"), "label", F.transform("embedding", lambda x: x.cast("double")).alias("v"))
    return valid.mapInArrow(scale, f"vec_id bigint, label {vectors.schema['label'].dataType.simpleString()}, size int, v array<double>")


def link_vectors(vectors: DataFrame, similarity: float = 0.98, least_recall: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `vectors` (vec_id, embedding, label).

    Only vectors with the same label and of the same length link.  n_links
    counts other rows within the similarity, equal vectors included;
    component_id is the smallest vec_id that links lead to; kept marks that row.
    Vectors that are null, empty, zero or hold a null or non-finite component,
    and rows without a label or vec_id, link with nothing.  If the audit finds
    less than `least_recall`, cells overlap more and more, and at last all
    vectors of a label are compared.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"))
    unit = stored(unit_vectors(vectors), "unit-vectors")
    sizes = [n for (n,) in unit.select("size").distinct().collect()] or [0]  # nearly always one
    linked = [linked_members(unit.where(F.col("size") == n).drop("size"), similarity, least_recall) for n in sizes]
    members = reduce(DataFrame.union, linked).dropDuplicates(["vec_id"])
    return rows.join(members, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )


def linked_members(unit: DataFrame, similarity: float, least_recall: float) -> DataFrame:
    """(vec_id, n_links, component_id) for unit vectors (vec_id, label, v) of one length."""
    same = F.xxhash64("label", "v")
    equal = stored(unit.groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "equal-vectors")
    vertices = equal.select(F.xxhash64("label").alias("cell"), "id", "v")

    reach = 2 * (2 - 2 * similarity) ** 0.5  # no cell that is nearest to a link partner is farther than this
    while True:
        components = near_groups(vertices, similarity, reach)
        enough = audited_recall(vertices, components, similarity) >= least_recall
        if enough or reach > 2:
            break
        reach *= 3
    parts = components.toDF("id", "part") if enough else vertices.select("id", F.col("cell").alias("part"))
    links = stored(compared(equal.select("id", "v", "copies").join(parts, "id"), similarity), "links")
    if not enough:
        components = connected_components(links.select(F.col("id").alias("a"), F.col("first").alias("b")))
    copies = equal.select("id", "copies")
    others = links.groupBy("id").agg(F.sum("others").alias("others"))
    of_vertex = (
        copies.join(others, "id", "left")
        .join(components, "id", "left")
        .select("id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    members = unit.select("vec_id", same.alias("same")).join(
        equal.select(same.alias("same"), "id").join(of_vertex, "id"), "same"
    )
    return members.select("vec_id", "n_links", "component_id")
