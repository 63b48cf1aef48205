"""The resume ledger: one entry per ingest attempt of a symbol on a run date.

The ledger is an append-only table; its current state is the entry with the
largest seq per (run_date, symbol).  Data is always written before the
ledger entry that records it, so a crash between the two only repeats work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import numbered, read_stored

LEDGER_SCHEMA = "seq bigint, run_date date, symbol string, status string, location string"


def ledger_state(ledger: DataFrame) -> DataFrame:
    """The last write per (run_date, symbol), even when its location is NULL or it failed."""
    best = F.max(F.struct("seq", "status", "location"))
    return ledger.groupBy("run_date", "symbol").agg(best.alias("_b")).select(
        "run_date", "symbol", F.col("_b.status").alias("status"), F.col("_b.location").alias("location"),
        F.col("_b.seq").alias("seq"),
    )


def mark_entries(existing: DataFrame | None, written: DataFrame, status: str = "done") -> DataFrame:
    """New ledger entries for written symbols, numbered after the existing entries.

    `written` holds run_date, symbol, location and the write order columns
    run_order and position.
    """
    start = existing.agg(F.coalesce(F.max("seq"), F.lit(0))).scalar() if existing is not None else F.lit(0)
    return numbered(written, "run_date", ["run_order", "position", "symbol"], start).select(
        F.col("number").alias("seq"), "run_date", "symbol", F.lit(status).alias("status"), "location"
    )


class Ledger:
    """A ledger table stored as Parquet under a folder, seeded from a given table."""

    def __init__(self, spark: SparkSession, path: str, seed: DataFrame | None = None) -> None:
        self.spark = spark
        self.path = path
        self.seed = seed

    def read(self) -> DataFrame:
        own = read_stored(self.spark, self.path, LEDGER_SCHEMA)
        frames = [] if own is None else [own]
        if self.seed is not None:
            frames.append(self.seed.select("seq", "run_date", "symbol", "status", "location"))
        if not frames:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def append(self, written: DataFrame, status: str = "done") -> None:
        entries = mark_entries(self.read(), written, status)
        entries.write.mode("append").parquet(self.path)
