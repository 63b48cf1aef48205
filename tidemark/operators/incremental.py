"""Incremental maintenance of the fact: high-water mark, merge, restatement.

Parquet has no MERGE, so an upsert is expressed as "target rows whose key is
not in the source, plus the source", and a write replaces only the year-month
partitions that hold a changed key (see tidemark.sources.fact_store).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.models import EQUITY_SERIES, VERSION_ORDER, enrich, equity_latest, to_fact, with_prev_close
from tidemark.schemas import FACT_KEY, STAGING_COLUMNS


class MergeKeyError(ValueError):
    """The merge source has a NULL or repeated key; the merge refuses to choose."""


class SchemaChangeError(RuntimeError):
    """The incoming batch's columns differ from the target's."""


def high_water_mark(target: DataFrame, column: str = "price_date") -> Column:
    """The newest value of `column` in the whole target, as a scalar subquery."""
    return target.agg(F.max(column)).scalar()


def high_water_mark_filter(source: DataFrame, target: DataFrame | None, column: str = "price_date") -> DataFrame:
    """Source rows strictly later than the target's newest date.

    With no target every row passes; with an empty target the mark is NULL
    and nothing passes.  The mark is global, not per symbol.
    """
    if target is None:
        return source
    return source.where(F.col(column) > high_water_mark(target, column))


def append_after_mark(target: DataFrame, new: DataFrame, column: str = "price_date") -> DataFrame:
    """Target plus the new rows later than its mark; all new rows if the target is empty.

    Rows already in the target are never changed.
    """
    mark = high_water_mark(target, column)
    return target.unionByName(new.where(mark.isNull() | (F.col(column) > mark)))


def validate_merge_source(source: DataFrame, keys: list[str] = FACT_KEY) -> None:
    """Raise MergeKeyError when a source key is NULL or repeated (runs one small job)."""
    null_key = F.greatest(*[F.col(k).isNull().cast("int") for k in keys]) == 1
    bad = (
        source.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where((F.col("_n") > 1) | null_key)
        .limit(1)
        .collect()
    )
    if bad:
        raise MergeKeyError(f"merge source has a NULL or repeated key: {bad[0].asDict()}")


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str] = FACT_KEY) -> DataFrame:
    """Replace target rows that match a source key (whole row, NULLs included),
    insert the other source rows, delete nothing.  Merging twice is a no-op."""
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def changed_rows(source: DataFrame, target: DataFrame, keys: list[str] = FACT_KEY) -> DataFrame:
    """Source rows that are new to the target or differ from it in any column (NULL-safe)."""
    others = [c for c in source.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in others], F.lit(True).alias("_t_present"))
    same = F.lit(True)
    for c in others:
        same = same & F.col(c).eqNullSafe(F.col(f"_t_{c}"))
    return (
        source.join(t, keys, "left")
        .where(F.col("_t_present").isNull() | ~same)
        .select(*source.columns)
    )


def restated_rows(target_fact: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Fact rows that change or appear when newer raw loads are applied to the fact.

    The newest row per key wins, by ingest time and run; rows of `new_raw` that
    are older than the target's are left out.  Only symbols with new equity rows are
    touched, and only from their earliest changed date: the target's last
    row before that date seeds the previous close, so history is not
    re-windowed.  A corrected close therefore also updates the next day's
    previous close and return.
    """
    held = target_fact.select(*FACT_KEY, F.struct(*VERSION_ORDER).alias("_held"))
    newest = equity_latest(new_raw).join(held, FACT_KEY, "left")
    fresh = newest.where(F.col("_held").isNull() | (F.struct(*VERSION_ORDER) >= F.col("_held"))).drop("_held")
    start = fresh.groupBy("symbol").agg(F.min("price_date").alias("_from"))
    affected = target_fact.join(start, "symbol")
    as_state = [
        F.lit(EQUITY_SERIES).alias("series") if c == "series" else F.col(c) for c in STAGING_COLUMNS
    ]
    tail = affected.where(F.col("price_date") >= F.col("_from")).select(*as_state)
    seed = (
        affected.where(F.col("price_date") < F.col("_from"))
        .groupBy("symbol")
        .agg(F.max(F.struct("price_date", "close_price")).alias("_s"))
        .select("symbol", F.col("_s.price_date").alias("price_date"), F.col("_s.close_price").alias("close_price"))
    )
    kept_tail = tail.join(fresh.select(*FACT_KEY), FACT_KEY, "left_anti")
    state = kept_tail.unionByName(fresh.select(*STAGING_COLUMNS)).withColumn("_seed", F.lit(False))
    seeds = seed.select(
        *[F.col(c) if c in ("symbol", "price_date", "close_price") else F.lit(None).cast(state.schema[c].dataType).alias(c)
          for c in STAGING_COLUMNS],
        F.lit(True).alias("_seed"),
    )
    windowed = with_prev_close(state.unionByName(seeds)).where(~F.col("_seed")).drop("_seed")
    recomputed = to_fact(enrich(windowed))
    return changed_rows(recomputed, target_fact)


def schema_changes(spark: SparkSession, target: T.StructType, incoming: T.StructType) -> DataFrame:
    """Columns added, removed or retyped between two schemas.

    Names compare case-insensitively; order and nullability are ignored.
    Any row means an incremental write must stop.
    """
    t = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in target.fields}
    i = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in incoming.fields}
    rows = []
    for key in sorted(set(t) | set(i)):
        if key not in t:
            rows.append((i[key][0], "added", None, i[key][1]))
        elif key not in i:
            rows.append((t[key][0], "removed", t[key][1], None))
        elif t[key][1] != i[key][1]:
            rows.append((t[key][0], "retyped", t[key][1], i[key][1]))
    schema = "column_name string, change string, target_type string, incoming_type string"
    return spark.createDataFrame(rows, schema)


def guard_schema(spark: SparkSession, target: T.StructType, incoming: T.StructType) -> None:
    """Raise SchemaChangeError when the schemas differ."""
    diff = schema_changes(spark, target, incoming).collect()
    if diff:
        raise SchemaChangeError("schema changed: " + ", ".join(f"{r.column_name} {r.change}" for r in diff))


def fact_schema(spark: SparkSession) -> T.StructType:
    """The published fact schema (names and types)."""
    return T.StructType(
        [
            T.StructField(n, t)
            for n, t in [
                ("price_key", T.StringType()), ("symbol", T.StringType()), ("price_date", T.DateType()),
                ("price_year", T.IntegerType()), ("price_month", T.IntegerType()),
                ("open_price", T.DoubleType()), ("high_price", T.DoubleType()), ("low_price", T.DoubleType()),
                ("close_price", T.DoubleType()), ("vwap", T.DoubleType()), ("volume", T.LongType()),
                ("delivery_volume", T.LongType()), ("pct_delivery", T.DoubleType()),
                ("no_of_trades", T.LongType()), ("traded_value", T.DoubleType()),
                ("daily_return_pct", T.DoubleType()), ("intraday_range", T.DoubleType()),
                ("prev_close_price", T.DoubleType()), ("ingested_at", T.TimestampType()),
                ("run_id", T.StringType()),
            ]
        ]
    )

