"""Declarative data-quality checks over the models.

Each check yields its failing rows (or values); a check passes when it yields
none.  The gate runs all declared checks with one aggregate pass per model.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLOSE_MIN = 0.01
CLOSE_MAX = 1_000_000.0
FRESHNESS_WARN_HOURS = 24.0
FRESHNESS_ERROR_HOURS = 72.0

# The declared not-null checks, per model, in declaration order.
NOT_NULL_CHECKS: list[tuple[str, list[str]]] = [
    ("raw", ["symbol", "date", "close", "run_id"]),
    ("staging", ["symbol", "price_date", "close_price", "run_id"]),
    ("fact", ["price_key", "symbol", "price_date", "close_price", "run_id"]),
    ("dimension", ["stock_key", "symbol"]),
]
# The declared uniqueness checks.
UNIQUE_CHECKS: list[tuple[str, str]] = [
    ("fact", "price_key"),
    ("dimension", "stock_key"),
    ("dimension", "symbol"),
]


@dataclass(frozen=True)
class Models:
    """The four checked models of one build."""

    raw: DataFrame
    staging: DataFrame
    fact: DataFrame
    dimension: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def null_counts(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """One row per column with its NULL count, from a single aggregate pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.select(
        F.lit(model).alias("model"),
        F.expr(f"stack({len(columns)}, {stack}) as (column_name, null_rows)"),
    ).select("model", "column_name", F.col("null_rows").cast("bigint").alias("null_rows"))


def check_not_null(models: Models) -> DataFrame:
    """NULL counts of the 15 declared not-null columns (NaN is not NULL)."""
    parts = [null_counts(models.get(m), m, cols) for m, cols in NOT_NULL_CHECKS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("null_rows") == 0)


def duplicated_values(df: DataFrame, model: str, column: str) -> DataFrame:
    """Non-NULL values of a column that occur more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def check_unique(models: Models) -> DataFrame:
    parts = [duplicated_values(models.get(m), m, c) for m, c in UNIQUE_CHECKS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_empty(stg: DataFrame, column: str = "symbol") -> DataFrame:
    """Rows whose value is empty after trimming spaces; NULL passes."""
    return stg.where(F.trim(F.col(column)) == "")


def check_between(stg: DataFrame, column: str = "close_price", lo: float = CLOSE_MIN, hi: float = CLOSE_MAX) -> DataFrame:
    """Rows outside [lo, hi]; NULL passes and NaN fails (NaN sorts above every number)."""
    return stg.where(~F.col(column).between(lo, hi))


def source_freshness(raw: DataFrame, as_of: _dt.datetime, loaded_at: str = "ingested_at") -> DataFrame:
    """Grade the newest load time against an injected clock: pass, warn or error.

    An empty table has no newest time and grades as error.
    """
    newest = raw.agg(F.max(loaded_at).alias("newest"))
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("newest"))) / F.lit(3.6e9)
    return newest.select(
        "newest",
        age.cast("double").alias("age_hours"),
    ).withColumn(
        "status",
        F.when(F.col("age_hours").isNull() | (F.col("age_hours") > FRESHNESS_ERROR_HOURS), "error")
        .when(F.col("age_hours") > FRESHNESS_WARN_HOURS, "warn")
        .otherwise("pass"),
    )


def quality_gate(models: Models) -> DataFrame:
    """All 20 declared checks, one row each, with the overall verdict on every row.

    Row-level checks on one model share one aggregate pass; each uniqueness
    check is one grouped count.  The verdict is a window over the 20 report
    rows only.
    """
    stg = models.staging
    stg_extra = stg.agg(
        F.count_if(F.trim(F.col("symbol")) == "").alias("empty"),
        F.count_if(~F.col("close_price").between(CLOSE_MIN, CLOSE_MAX)).alias("range"),
    ).select(
        F.expr(
            "stack(2, 'not_empty', 'staging', 'symbol', empty, "
            "'between', 'staging', 'close_price', range) as (test, model, column_name, failures)"
        )
    )
    nulls = check_not_null(models).select(
        F.lit("not_null").alias("test"), "model", "column_name", F.col("null_rows").alias("failures")
    )
    uniq = None
    for m, c in UNIQUE_CHECKS:
        part = duplicated_values(models.get(m), m, c).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit("unique").alias("test"), F.lit(m).alias("model"), F.lit(c).alias("column_name"), "failures"
        )
        uniq = part if uniq is None else uniq.unionByName(part)
    report = nulls.unionByName(stg_extra).unionByName(uniq)
    report = report.withColumn("failures", F.col("failures").cast("bigint")).withColumn(
        "passed", F.col("failures") == 0
    )
    # The report has exactly 20 rows, so one window over all of them is cheap.
    verdict = F.bool_and("passed").over(Window.partitionBy())
    return report.withColumn("gate_passed", verdict).select(
        "test", "model", "column_name", "failures", "passed", "gate_passed"
    )
