"""Derived measures of the daily price models and audit stamps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def daily_return_pct(close: Column | str, prev_close: Column | str) -> Column:
    """Percent change from the previous close, rounded half away from zero to 4 places.

    NULL when the previous close is NULL or zero, or the close is NULL.  The
    order of operations is subtract, divide, times 100, round.
    """
    close, prev_close = _col(close), _col(prev_close)
    return F.when(
        (prev_close != 0) & close.isNotNull(),
        F.round(F.try_divide(close - prev_close, prev_close) * 100, 4),
    )


def intraday_range(high: Column | str, low: Column | str) -> Column:
    """High minus low, unrounded; NULL when either is NULL."""
    return _col(high) - _col(low)


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Integer calendar year and month of a date."""
    d = _col(date)
    return {"price_year": F.year(d).cast("int"), "price_month": F.month(d).cast("int")}


def lineage_columns(run_id: str, ingested_at: _dt.datetime) -> dict[str, Column]:
    """Stamps shared by every row of one ingest run (not per-row UUIDs)."""
    return {
        "ingested_at": F.lit(ingested_at).cast("timestamp"),
        "run_id": F.lit(run_id).cast("string"),
    }


def audit_columns(
    df: DataFrame,
    invocation_id: str,
    built_at: _dt.datetime | None = None,
) -> DataFrame:
    """Add created_at, updated_at and invocation_id to every row of a built table.

    Both times are one build time, injected so that builds are reproducible;
    without one, the query's start time (one value per query) is used.
    """
    ts = F.lit(built_at).cast("timestamp") if built_at is not None else F.current_timestamp()
    return df.withColumns(
        {
            "created_at": ts,
            "updated_at": ts,
            "invocation_id": F.lit(invocation_id).cast("string"),
        }
    )
