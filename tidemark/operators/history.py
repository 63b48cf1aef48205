"""Type-2 history of stock attributes (sector, industry, ISIN) per symbol.

Two ways to build the same history:

* `replay_history` rebuilds it from all attribute batches at once.  Each
  batch is the full source at its time, so a version of a symbol is a run
  of consecutive batches with equal attributes; windows per symbol over
  batch time find the runs, and the batch calendar (one row per batch)
  gives the time at which a run is closed.  No loop over batches.
* `apply_batch` advances a stored history by one batch (close changed and
  vanished symbols, open new versions), the step a daily job runs.

Attributes compare exactly (case and spaces matter) and NULL equals NULL.
Intervals are half-open [valid_from, valid_to); an open version has a NULL
valid_to; valid_from, updated_at and record_loaded_at are the batch time
that inserted the version.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import normalize_symbol
from tidemark.schemas import SNAPSHOT_COLUMNS

TRACKED = ["sector", "industry", "isin"]


def scd_id(symbol: Column | str, valid_from: Column | str) -> Column:
    """Version id: MD5 of the key and the version's start time, joined by '|'.

    The time enters as epoch microseconds, so the id does not depend on the
    session time zone.
    """
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    v = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    return F.md5(F.concat_ws("|", s, F.unix_micros(v).cast("string")))


def _attrs(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in TRACKED])


def distinct_batches(attributes: DataFrame) -> DataFrame:
    """Attribute rows with exact copies removed."""
    return attributes.select("observed_at", "symbol", *TRACKED).distinct()


def batch_calendar(batches: DataFrame) -> DataFrame:
    """One row per batch time with the previous and next batch times.

    The calendar has one row per batch (monthly batches give twelve a year),
    so ordering it in one window is cheap; it is joined back to the
    attribute rows, where adaptive execution broadcasts it by measured size.
    """
    times = batches.select("observed_at").distinct()
    w = Window.orderBy("observed_at")
    return times.select(
        "observed_at",
        F.lag("observed_at").over(w).alias("prev_batch"),
        F.lead("observed_at").over(w).alias("next_batch"),
    )


def _finish(versions: DataFrame) -> DataFrame:
    return versions.select(
        "symbol", *TRACKED,
        F.col("valid_from").alias("record_loaded_at"),
        scd_id("symbol", "valid_from").alias("dbt_scd_id"),
        F.col("valid_from").alias("dbt_updated_at"),
        F.col("valid_from").alias("dbt_valid_from"),
        F.col("valid_to").alias("dbt_valid_to"),
    ).select(*SNAPSHOT_COLUMNS)


def _versions(attributes: DataFrame, hard_deletes: bool) -> DataFrame:
    """Versions with their start, end and why they ended ('changed' or 'deleted')."""
    rows = distinct_batches(attributes)
    cal = batch_calendar(rows)
    per_symbol = Window.partitionBy("symbol").orderBy("observed_at")
    marked = rows.join(cal, "observed_at").withColumns(
        {
            "_prev_t": F.lag("observed_at").over(per_symbol),
            "_prev_attrs": F.lag(_attrs()).over(per_symbol),
        }
    )
    changed = ~_attrs().eqNullSafe(F.col("_prev_attrs"))
    starts = F.col("_prev_t").isNull() | changed
    if hard_deletes:
        starts = starts | (F.col("_prev_t") != F.col("prev_batch"))
    numbered = marked.withColumn(
        "_version", F.sum(starts.cast("int")).over(per_symbol.rowsBetween(Window.unboundedPreceding, 0))
    )
    versions = numbered.groupBy("symbol", "_version").agg(
        F.min(F.struct("observed_at", *TRACKED)).alias("_first"),
        F.max("observed_at").alias("_last_t"),
        F.max(F.struct("observed_at", "next_batch")).getField("next_batch").alias("_after_last"),
    )
    versions = versions.select(
        "symbol", "_version",
        *[F.col(f"_first.{c}").alias(c) for c in TRACKED],
        F.col("_first.observed_at").alias("valid_from"),
        "_last_t", "_after_last",
    )
    next_start = F.lead("valid_from").over(Window.partitionBy("symbol").orderBy("_version"))
    if hard_deletes:
        # A version ends at the first batch after its last one: either the
        # symbol is absent there (deleted) or it starts a new version (changed).
        return versions.withColumns(
            {
                "valid_to": F.col("_after_last"),
                "close_reason": F.when(F.col("_after_last").isNull(), F.lit(None))
                .when(next_start == F.col("_after_last"), F.lit("changed"))
                .otherwise(F.lit("deleted")),
            }
        )
    return versions.withColumns(
        {
            "valid_to": next_start,
            "close_reason": F.when(next_start.isNotNull(), F.lit("changed")),
        }
    )


def replay_history(attributes: DataFrame, hard_deletes: bool = True) -> DataFrame:
    """The full type-2 history after applying every batch in time order.

    With `hard_deletes`, a symbol absent from a batch has its open version
    closed at that batch; without, it keeps the open version.
    """
    return _finish(_versions(attributes, hard_deletes))


def deleted_versions(attributes: DataFrame) -> DataFrame:
    """Versions closed because their symbol was absent from the closing batch."""
    v = _versions(attributes, hard_deletes=True)
    return v.where(F.col("close_reason") == "deleted").select(
        "symbol", F.col("valid_from").alias("dbt_valid_from"), F.col("valid_to").alias("closed_at")
    )


def apply_batch(
    history: DataFrame | None,
    batch: DataFrame,
    batch_time: _dt.datetime | Column,
    hard_deletes: bool = True,
) -> DataFrame:
    """Advance a stored history by one full-source batch taken at `batch_time`.

    Open versions and the batch are joined on symbol (NULL-safe attribute
    comparison); closed history passes through unchanged.
    """
    t = F.lit(batch_time).cast("timestamp") if not isinstance(batch_time, Column) else batch_time
    src = batch.select("symbol", *TRACKED).distinct()
    if history is None:
        return _finish(src.select("symbol", *TRACKED, t.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to")))
    closed = history.where(F.col("dbt_valid_to").isNotNull())
    open_ = history.where(F.col("dbt_valid_to").isNull())
    j = open_.select(
        "symbol", *[F.col(c).alias(f"_o_{c}") for c in TRACKED],
        F.col("dbt_valid_from").alias("_o_from"), F.lit(True).alias("_has_open"),
    ).join(src.withColumn("_in_src", F.lit(True)), "symbol", "full_outer")
    same = _attrs().eqNullSafe(_attrs("_o_"))
    keep_open = F.col("_has_open") & ((F.col("_in_src") & same) | (F.col("_in_src").isNull() & F.lit(not hard_deletes)))
    close_now = F.col("_has_open") & ~keep_open
    insert = F.col("_in_src") & ~(F.col("_has_open") & same).eqNullSafe(F.lit(True))
    kept = j.where(keep_open).select(
        "symbol", *[F.col(f"_o_{c}").alias(c) for c in TRACKED],
        F.col("_o_from").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
    )
    ended = j.where(close_now).select(
        "symbol", *[F.col(f"_o_{c}").alias(c) for c in TRACKED],
        F.col("_o_from").alias("valid_from"), t.alias("valid_to"),
    )
    new = j.where(insert).select(
        "symbol", *TRACKED, t.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
    )
    return closed.select(*SNAPSHOT_COLUMNS).unionByName(_finish(kept.unionByName(ended).unionByName(new)))


def attributes_as_of(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Attach to each fact row the version valid at 00:00 UTC of its trading date.

    An equi-join on symbol with the interval as a join condition: each
    symbol's rows meet only that symbol's few versions.
    """
    at = F.timestamp_seconds(F.unix_date("price_date").cast("bigint") * 86400)
    f = facts.select("symbol", "price_date", "close_price").withColumn("_at", at)
    h = history.select(
        F.col("symbol").alias("_h_symbol"), *TRACKED, F.col("dbt_valid_from").alias("_from"),
        F.col("dbt_valid_to").alias("_to"),
    )
    cond = (
        (F.col("symbol") == F.col("_h_symbol"))
        & (F.col("_from") <= F.col("_at"))
        & (F.col("_to").isNull() | (F.col("_to") > F.col("_at")))
    )
    return f.join(h, cond, "left").select(
        "symbol", "price_date", "close_price", *TRACKED, F.col("_h_symbol").isNotNull().alias("covered")
    )


def latest_attributes(attributes: DataFrame) -> DataFrame:
    """(symbol, sector, industry, isin, in_source): each symbol's newest row, as written.

    Symbols are normalised; of several spellings at one time the larger text
    counts.  in_source tells whether the row is from the newest batch of all.
    """
    values = ["sector", "industry", "isin"]
    newest = F.max(F.struct("observed_at", F.col("symbol").alias("written"), *values)).alias("_n")
    last_batch = attributes.agg(F.max("observed_at")).scalar()
    return attributes.groupBy(normalize_symbol("symbol").alias("symbol")).agg(newest).select(
        "symbol", *[f"_n.{c}" for c in values], (F.col("_n.observed_at") == last_batch).alias("in_source")
    )
