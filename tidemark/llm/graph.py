"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component): for every id that has an edge in (a, b), the smallest id it is connected to.

    Each round joins every node to its smallest neighbour, follows two such
    steps at once, and keeps only edges between different groups, one for each
    pair of groups.  Stars, which near-copies mostly form, end after one round.
    """
    links = stored(
        edges.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")).where("a <> b").distinct(), "links"
    )
    groups = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("b"))
        step = stored(smallest.select(F.col("a").alias("id"), F.least("a", "b").alias("to")), "steps")
        onward = step.select(F.col("id").alias("to"), F.col("to").alias("onward"))
        step = step.join(onward, "to", "left").select("id", F.coalesce("onward", "to").alias("to"))
        onward = step.select(F.col("id").alias("to"), F.col("to").alias("onward"))
        step = stored(step.join(onward, "to", "left").select("id", F.coalesce("onward", "to").alias("to")), "steps")
        moved = step.select(F.col("id").alias("component"), "to")
        groups = step.select("id", F.col("to").alias("component")) if groups is None else (
            groups.join(moved, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
        )
        groups = stored(groups, "groups")
        a = step.select(F.col("id").alias("a"), F.col("to").alias("new_a"))
        b = step.select(F.col("id").alias("b"), F.col("to").alias("new_b"))
        links = stored(
            links.join(a, "a", "left")
            .join(b, "b", "left")
            .select(F.coalesce("new_a", "a").alias("a"), F.coalesce("new_b", "b").alias("b"))
            .where("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct(),
            "links",
        )
    return links.toDF("id", "component") if groups is None else groups
