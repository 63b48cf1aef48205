"""Operational reports over the raw table and the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import normalize_series, normalize_symbol
from tidemark.plans.models import EQUITY_SERIES, has_required_fields, stg_prices
from tidemark.schemas import RAW_NAMES


def close_restatements(raw: DataFrame) -> DataFrame:
    """Equity trading days whose close differs between loads.

    first_close comes from the earliest load (ingested_at, then run_id) and
    latest_close from the newest.  These are the corrections a literal
    high-water-mark refresh never applies.  The per-day sets of closes and
    runs are bounded by the number of loads that re-landed the day.
    """
    eq = stg_prices(raw).where(F.col("series") == EQUITY_SERIES)
    order = F.struct("ingested_at", "run_id", "close_price")
    per_day = eq.groupBy("symbol", "price_date").agg(
        F.min(order).getField("close_price").alias("first_close"),
        F.max(order).getField("close_price").alias("latest_close"),
        F.count_distinct("close_price").alias("distinct_closes"),
        F.count_distinct("run_id").alias("loads"),
    )
    return per_day.where(F.col("distinct_closes") >= 2).select(
        "symbol", "price_date", "first_close", "latest_close", "distinct_closes", "loads"
    )


def raw_duplicate_report(raw: DataFrame) -> DataFrame:
    """Repetition in the raw table per normalised symbol.

    Exact copies are first collapsed with their multiplicity (a map-side
    combined aggregate over all 19 columns), so the later distinct counts run
    over distinct raw rows only.
    """
    staged = raw.where(has_required_fields()).withColumn("_symbol", normalize_symbol("symbol"))
    copies = staged.groupBy("_symbol", *RAW_NAMES).agg(F.count(F.lit(1)).alias("_n"))
    return copies.groupBy(F.col("_symbol").alias("symbol")).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count_distinct(F.struct(normalize_series("series").alias("s"), F.col("date").alias("d"))).alias("distinct_days"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("exact_duplicates"),
        F.count_distinct("run_id").alias("loads"),
    )


def run_lineage_audit(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Each ingest run traced through the raw table to its surviving fact rows."""
    runs = raw.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(normalize_symbol("symbol")).alias("symbols"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("ingested_at").alias("ingested_at"),
    )
    kept = fact.groupBy("run_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    return runs.join(kept, "run_id", "left").select(
        "run_id", "rows", "symbols", "first_date", "last_date", "ingested_at",
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
    )


def fact_dimension_coverage(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Every symbol of the fact or the dimension, with where it appears.

    A fact symbol without a dimension row is a defect; dimension symbols with
    no fact rows are those that never traded in the equity series.
    """
    f = fact.groupBy("symbol").agg(F.count(F.lit(1)).alias("fact_rows"))
    d = dim.groupBy("symbol").agg(F.count(F.lit(1)).alias("dim_rows"))
    return f.join(d, "symbol", "full_outer").select(
        "symbol",
        F.col("fact_rows").isNotNull().alias("in_fact"),
        F.col("dim_rows").isNotNull().alias("in_dimension"),
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
    )


def _weekdays_between(start: F.Column, end: F.Column) -> F.Column:
    """Monday-to-Friday dates strictly between two dates (0 when adjacent)."""
    inner = F.sequence(F.date_add(start, 1), F.date_sub(end, 1))
    weekdays = F.size(F.filter(inner, lambda d: F.dayofweek(d).between(2, 6)))
    return F.when(F.datediff(end, start) > 1, weekdays).otherwise(F.lit(0))


def symbol_trading_gaps(fact: DataFrame) -> DataFrame:
    """Per equity symbol: its span in the fact and the weekdays it did not trade.

    The previous-close lag bridges any gap, so a return after a suspension
    spans the whole gap; this report shows where that happens.  Gaps are
    counted between consecutive fact rows of a symbol (a window per symbol,
    one row per trading day), without a holiday calendar.
    """
    w = Window.partitionBy("symbol").orderBy("price_date")
    gaps = fact.select("symbol", "price_date").withColumn("_prev", F.lag("price_date").over(w)).withColumn(
        "_gap", F.when(F.col("_prev").isNull(), F.lit(0)).otherwise(_weekdays_between(F.col("_prev"), F.col("price_date")))
    )
    return gaps.groupBy("symbol").agg(
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.count(F.lit(1)).alias("trading_days"),
        F.sum("_gap").cast("bigint").alias("missing_weekdays"),
        F.max("_gap").cast("bigint").alias("longest_gap_weekdays"),
    )
