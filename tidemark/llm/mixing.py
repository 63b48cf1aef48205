"""Mixing sources to target weights, with a cap on how often a source repeats.

Water-filling: all sources share the corpus's words in proportion to their
weights; a source whose share exceeds `max_epochs` times its own words stops
there, and the excess is shared again by weight until no source is above its
cap.  With the sources sorted by cap per weight, this fixed point is the
largest of the levels that result from capping the first 0, 1, 2, ... of them.

A source then takes each document a whole number of times and fills what is
left of its target with documents in a seeded random order, the last in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Random order is cut into so many ranges for each source, so that the running
#: sum over a source with most of the documents is spread over as many tasks.
RANGES = 4096

TARGETS_SQL = r"""
WITH RECURSIVE sized AS (
  SELECT source, sum(len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')))::DOUBLE AS size
  FROM documents GROUP BY source),
ranked AS (
  SELECT source, size, 1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 AS weight FROM sized),
filling AS (
  SELECT 0 AS step, source, size, weight, false AS capped,
         weight * sum(size) OVER () / sum(weight) OVER () AS target FROM ranked
  UNION ALL
  SELECT step + 1, source, size, weight, capped OR target > 3 * size,
         CASE WHEN capped OR target > 3 * size THEN 3 * size
              ELSE weight * (sum(size) OVER () - sum(CASE WHEN capped OR target > 3 * size THEN 3 * size ELSE 0 END) OVER ())
                   / sum(CASE WHEN capped OR target > 3 * size THEN 0 ELSE weight END) OVER () END
  FROM filling WHERE step < 40)
SELECT source, size::BIGINT AS source_size, target FROM filling WHERE step = 40
"""


def cycled_weights(position: Column) -> Column:
    """1, 2, 3, repeating, by the source's position from 1."""
    return (position - 1) % 3 + 1


def source_targets(sizes: DataFrame, weight=cycled_weights, max_epochs: float = 3.0) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    `weight` gives a source's weight from its position in code point order,
    null last.  The table has one row per source, so a single task orders it.
    """
    everything = Window.partitionBy(F.lit(0))
    ordered = everything.orderBy(F.col("source").asc_nulls_last())
    filling = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    capped_before = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", weight(F.row_number().over(ordered)).cast("double"))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("level", (F.sum("source_size").over(everything) - capped_before) / F.sum("weight").over(after))
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def mix_sources(docs: DataFrame, weight=cycled_weights, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """The documents with size, source_size, target and taken (words the mix takes, repeats counted).

    Size counts words, 0 for a null text.  A null source is a source of its
    own.  Columns of the input that have one of the new names are replaced.
    The same rows and seed give the same result; equal rows are told apart by
    nothing, so which of them is cut short doesn't matter.
    """
    new = ("size", "source_size", "target", "taken")
    sized = docs.drop(*new).withColumns(
        {
            "size": F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint"),
            "_draw": F.xxhash64(F.lit(seed), "doc_id", "text"),
        }
    )
    sized = sized.withColumn("_range", F.pmod("_draw", F.lit(RANGES)))
    by_range = sized.groupBy("source", "_range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_range.withColumn("_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    targets = source_targets(by_range.groupBy("source").agg(F.sum("range_size").alias("source_size")), weight, max_epochs)
    s, t = starts.alias("s"), targets.alias("t")
    plan = s.join(t, F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("_source"), F.col("s._range").alias("_of"), "_start", "source_size", "target"
    )
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    left = F.round("target").cast("bigint") - epochs * F.col("source_size")
    running = Window.partitionBy("source", "_range").orderBy("_draw", "doc_id", "size")
    before = F.col("_start") + F.sum("size").over(running.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    joined = sized.join(plan, sized["source"].eqNullSafe(plan["_source"]) & (sized["_range"] == plan["_of"]))
    part = F.greatest(F.lit(0), F.least(F.col("size"), left - before))
    return joined.withColumn("taken", (epochs * F.col("size") + part).cast("bigint")).select(
        *[docs[c] for c in docs.columns if c not in new], *new
    )


def repeated_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, a last partial copy cut after its share of words."""
    columns = [c for c in mixed.columns if c not in ("size", "source_size", "target", "taken")]
    size = F.greatest("size", F.lit(1))
    copies = F.ceil(F.col("taken") / size).cast("int")
    copy = mixed.where("taken > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
    words = F.least(F.col("size"), F.col("taken") - (F.col("_copy") - 1) * F.col("size")).cast("int")
    at_word_ends = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return copy.withColumn(
        "text", F.when(words == F.col("size"), F.col("text")).otherwise(F.concat_ws("", F.slice(at_word_ends, F.lit(1), words)))
    ).select(*columns)
