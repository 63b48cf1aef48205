"""The warehouse models as DataFrame -> DataFrame functions.

raw table -> staging (typed, normalised, repeats kept)
          -> latest row per (symbol, series, trading date)
          -> equity series only -> previous close -> enriched -> fact
staging   -> distinct symbols -> dimension

Each function is lazy; Catalyst inlines the chain, pushes the required-field
filters into the Parquet scan and prunes unused columns.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import (
    audit_columns as _audit_columns,
    calendar_parts,
    daily_return_pct,
    intraday_range,
    normalize_series,
    normalize_symbol,
    surrogate_key,
)
from tidemark.schemas import (
    DIM_COLUMNS,
    ENRICHED_COLUMNS,
    FACT_COLUMNS,
    RAW_NAMES,
    STAGING_COLUMNS,
)

EQUITY_SERIES = "EQ"

# What makes one landing of a trading day newer than another.
VERSION_ORDER = ["ingested_at", "run_id", "close_price"]

# Raw columns renamed by staging; the rest keep their names.
_STAGING_RENAMES = {
    "date": "price_date",
    "open": "open_price",
    "high": "high_price",
    "low": "low_price",
    "close": "close_price",
    "value": "traded_value",
}


def has_required_fields() -> F.Column:
    """A raw row is usable when it has a symbol, a trading date and a close.

    A close of 0 or NaN is kept; only NULL is missing.
    """
    return F.col("symbol").isNotNull() & F.col("date").isNotNull() & F.col("close").isNotNull()


def drop_missing_required(raw: DataFrame) -> DataFrame:
    """Raw rows with symbol, date and close all present; all 19 columns unchanged."""
    return raw.where(has_required_fields()).select(*RAW_NAMES)


def stg_prices(raw: DataFrame, carry: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Stage the raw table: required fields present, symbol and series normalised,
    15 typed and renamed columns, repeats kept.  `carry` columns go in front."""
    cols = {
        "symbol": normalize_symbol("symbol"),
        "series": normalize_series("series"),
    }
    out = []
    for name in STAGING_COLUMNS:
        if name in cols:
            out.append(cols[name].alias(name))
            continue
        src = next((k for k, v in _STAGING_RENAMES.items() if v == name), name)
        out.append(F.col(src).alias(name))
    return raw.where(has_required_fields()).select(*carry, *out)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Keep one row per key: the greatest by `order`, then by the remaining columns.

    Implemented as an aggregate of max(struct(order..., rest...)), so each
    map task reduces repeated rows of a key before the shuffle: a hot symbol
    that was re-landed by every run costs one row per task, not one per run.
    Identical rows collapse; ties on `order` are broken by the row content,
    so the result does not depend on partitioning.  NULL keys group together.
    """
    rest = [c for c in columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_best")
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*columns)


def raw_latest_dedup(stg: DataFrame) -> DataFrame:
    """Newest staged row per (symbol, series, price_date), by ingested_at, run_id, then the larger close.

    A late backfill with a newer ingestion time wins even for an older run date.
    """
    return latest_per_key(stg, ["symbol", "series", "price_date"], VERSION_ORDER, STAGING_COLUMNS)


def equity_series_only(stg: DataFrame) -> DataFrame:
    """Rows whose (trimmed) series is exactly 'EQ'; NULL and other cases are dropped."""
    return stg.where(F.col("series") == F.lit(EQUITY_SERIES))


def equity_latest(raw: DataFrame) -> DataFrame:
    """Newest equity row per (symbol, price_date).

    The series filter is written after the dedup, as the models define it;
    series is a grouping key, so Catalyst moves the filter below the
    aggregate and only equity rows are shuffled.
    """
    return equity_series_only(raw_latest_dedup(stg_prices(raw)))


def last_closes(raw: DataFrame, carry: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Each symbol's newest equity day and its close: `last` is struct<price_date, ingested_at, run_id, close_price>.

    A single maximum finds the newest landing of the newest day, so each task
    passes on one row per symbol and no day is deduplicated for it.
    """
    last = F.max(F.struct("price_date", *VERSION_ORDER)).alias("last")
    return equity_series_only(stg_prices(raw, carry)).groupBy(*carry, "symbol").agg(last)


def _symbol_timeline() -> Window:
    return Window.partitionBy("symbol").orderBy("price_date")


def with_prev_close(eq_rows: DataFrame) -> DataFrame:
    """Attach the close of the symbol's previous equity row, however old.

    One row per symbol and date is a precondition (it holds after the dedup),
    so a symbol's window holds at most one row per trading day.
    """
    return eq_rows.withColumn("prev_close_price", F.lag("close_price").over(_symbol_timeline()))


def prev_close_lag(raw: DataFrame) -> DataFrame:
    return with_prev_close(equity_latest(raw)).select("symbol", "price_date", "close_price", "prev_close_price")


def enrich(eq_with_prev: DataFrame, carry: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Add calendar parts, return and range to equity rows that have prev_close_price; `carry` columns go behind."""
    return eq_with_prev.withColumns(
        {
            **calendar_parts("price_date"),
            "daily_return_pct": daily_return_pct("close_price", "prev_close_price"),
            "intraday_range": intraday_range("high_price", "low_price"),
        }
    ).select(*ENRICHED_COLUMNS, *carry)


def enriched_prices(raw: DataFrame) -> DataFrame:
    """The enriched equity view: one row per (symbol, price_date), 20 columns."""
    return enrich(with_prev_close(equity_latest(raw)))


def to_fact(enriched: DataFrame, carry: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Fact columns from enriched rows: hashed key added, series dropped."""
    return enriched.withColumn("price_key", surrogate_key("symbol", "price_date")).select(*FACT_COLUMNS, *carry)


def fct_daily_prices(raw: DataFrame) -> DataFrame:
    """The daily price fact, one row per equity symbol and trading date."""
    return to_fact(enriched_prices(raw))


def distinct_symbols(stg: DataFrame) -> DataFrame:
    """Distinct normalised symbols of staging (any series)."""
    return stg.select("symbol").distinct()


def dim_stock(stg: DataFrame, built_at: _dt.datetime) -> DataFrame:
    """One row per staged symbol with a hashed key and empty descriptive attributes."""
    return (
        distinct_symbols(stg)
        .select(
            surrogate_key("symbol").alias("stock_key"),
            "symbol",
            F.lit(None).cast("string").alias("sector"),
            F.lit(None).cast("string").alias("industry"),
            F.lit(None).cast("string").alias("isin"),
            F.lit(built_at).cast("timestamp").alias("dbt_created_at"),
        )
        .select(*DIM_COLUMNS)
    )


def audited_dimension(dim: DataFrame, invocation_id: str, built_at: _dt.datetime) -> DataFrame:
    """The dimension's key columns stamped with the build's audit columns."""
    return _audit_columns(dim.select("symbol", "stock_key"), invocation_id, built_at)
