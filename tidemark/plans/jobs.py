"""Whole jobs: the daily refresh and the backfill, plus model publishing.

A daily refresh, for one run date:

1. ingests every index with a document that day, one after another in index
   name order (one plan; a symbol written by an earlier index is skipped);
2. writes accepted rows to the lake, then marks the written symbols done;
3. loads the run date's new lake files into the raw table, once each;
4. rebuilds staging, enriched and the dimension, and adds to the fact only
   the dates after its newest date;
5. runs the quality gate, snapshots the dimension only if it passes, and
   grades freshness without blocking.

A backfill is the same for every weekday in a range, in date order.  The
high-water mark advances step by step, and that recurrence is evaluated in
one plan (`added_facts`) rather than in a loop of fact rebuilds.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import history as H
from tidemark.operators import ingest as I
from tidemark.operators import quality as Q
from tidemark.operators.incremental import fact_schema, guard_schema, restated_rows, validate_merge_source
from tidemark.plans import models as M
from tidemark.schemas import FACT_COLUMNS, FACT_KEY, RAW_NAMES, RAW_SCHEMA, STAGING_COLUMNS
from tidemark.sources import lake as L
from tidemark.sources.fact_store import PartitionedTable
from tidemark.sources.ledger import Ledger
from tidemark.sources.tables import if_small, read_stored

FACT_PARTITIONS = ["price_year", "price_month"]
FACT_CLUSTER = ["symbol", "price_date"]


def weekdays(first: Column, last: Column) -> Column:
    """Monday-to-Friday dates from first to last inclusive, ascending (no holiday calendar)."""
    return F.filter(F.sequence(first, last), lambda d: F.dayofweek(d).between(2, 6))


def ingest_runs(index_payloads: DataFrame, run_dates: DataFrame, base_time: Column, prefix: str) -> DataFrame:
    """Runs for the given run dates: every index with a document, in name order.

    run_order numbers the indexes of a date; step numbers the run dates in
    scope.  A run's id and ingestion time depend only on its date and index:
    the time is `base_time` plus the date's rank among all landed index dates
    (in days) plus run_order (in seconds), so later runs always win the
    latest-row dedup, and a stream that sees dates one at a time stamps the
    same values as one batch over all of them.
    """
    # One row per run date of the landing table; ranking it orders a calendar.
    day_no = index_payloads.select("run_date").distinct().withColumn(
        "_day", F.dense_rank().over(Window.orderBy("run_date"))
    )
    pairs = index_payloads.join(run_dates, "run_date", "left_semi").select("run_date", "index_name").distinct()
    by_date = Window.partitionBy("run_date").orderBy("index_name")
    runs = pairs.join(day_no, "run_date").withColumn("run_order", F.dense_rank().over(by_date))
    step = F.dense_rank().over(Window.orderBy("run_date"))
    offset = F.make_dt_interval(F.col("_day"), F.lit(0), F.lit(0), F.col("run_order").cast("decimal(18,6)"))
    return runs.select(
        "run_date", "index_name", "run_order",
        step.alias("step"),
        F.concat_ws(":", F.lit(prefix), F.col("run_date").cast("string"), F.col("index_name")).alias("run_id"),
        (base_time + offset).alias("ingested_at"),
    )


def extend_fact(base_fact: DataFrame, raw: DataFrame, steps: DataFrame) -> DataFrame:
    """The fact after applying accepted rows step by step with a high-water mark.

    `base_fact` is the fact over `raw`; `steps` is as in `added_facts`.
    """
    mark = base_fact.agg(F.max("price_date")).scalar()
    return base_fact.select(*FACT_COLUMNS).unionByName(added_facts(mark, M.last_closes(raw), steps))


def added_facts(m0: Column, last_closes: DataFrame, steps: DataFrame) -> DataFrame:
    """The rows that steps of accepted rows add to a fact whose newest date is `m0`.

    `last_closes` has the newest close of each symbol before the steps;
    `steps` holds raw-shaped rows with a `step` column (1, 2, ...), each step
    ingested after everything before it.  Step k adds the rows of the fact over
    everything up to step k that are dated after the fact's mark before step k;
    rows already in the fact never change.

    Only step k's own rows can lie beyond the previous mark, so each added row
    comes from its step.  The previous close of a step's first new row per
    symbol comes from a seed: the newest equity row dated at or before the
    previous mark among the last closes, earlier steps and this step, with the
    newest version of that day.  Seeds come from per-(symbol, step) maxima and
    a running max per symbol, so no step re-windows history.
    """
    staged = _stage_steps(steps)
    step_eq = M.latest_per_key(
        staged.where(F.col("series") == M.EQUITY_SERIES),
        ["step", "symbol", "series", "price_date"],
        M.VERSION_ORDER,
        ["step", *STAGING_COLUMNS],
    )
    # The mark before each step: running max of step maxima, starting at m0.
    # One row per step, so this window orders a handful of rows.
    per_step = step_eq.groupBy("step").agg(F.max("price_date").alias("_mx"))
    upto = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marks = per_step.withColumn("_m", F.greatest(m0, F.max("_mx").over(upto))).withColumn(
        "_m_prev", F.coalesce(F.lag("_m").over(Window.orderBy("step")), m0)
    ).select("step", "_m_prev")
    rows = step_eq.join(marks, "step")
    beyond = F.col("_m_prev").isNull() | (F.col("price_date") > F.col("_m_prev"))
    new_rows = rows.where(beyond).drop("_m_prev")

    last = F.max(F.struct("price_date", "step", "close_price"))
    base_last = last_closes.select(
        "symbol",
        F.lit(0).alias("step"),
        F.struct("last.price_date", F.lit(0).alias("step"), "last.close_price").alias("_best"),
    )
    step_last = step_eq.groupBy("symbol", "step").agg(last.alias("_best"))
    running = base_last.select("symbol", "step", "_best").unionByName(step_last)
    before = Window.partitionBy("symbol").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    prior = running.withColumn("_prior", F.max("_best").over(before)).select("symbol", "step", "_prior")
    below = rows.where(~beyond).groupBy("symbol", "step").agg(last.alias("_below"))
    needs = new_rows.select("symbol", "step").distinct()
    seeds = (
        needs.join(prior, ["symbol", "step"], "left")
        .join(below, ["symbol", "step"], "left")
        .select("symbol", "step", F.greatest("_prior", "_below").alias("_seed"))
        .where(F.col("_seed").isNotNull())
        .select(
            "symbol", "step",
            F.col("_seed.price_date").alias("price_date"),
            F.col("_seed.close_price").alias("close_price"),
        )
    )
    seed_rows = seeds.select(
        *[F.col(c) if c in ("symbol", "step", "price_date", "close_price")
          else F.lit(None).cast(new_rows.schema[c].dataType).alias(c) for c in new_rows.columns],
        F.lit(True).alias("_seed"),
    )
    timeline = Window.partitionBy("symbol", "step").orderBy("price_date")
    windowed = (
        new_rows.withColumn("_seed", F.lit(False))
        .unionByName(seed_rows)
        .withColumn("prev_close_price", F.lag("close_price").over(timeline))
        .where(~F.col("_seed"))
        .drop("_seed", "step")
    )
    return M.to_fact(M.enrich(windowed))


def _stage_steps(steps: DataFrame) -> DataFrame:
    """Staging columns of step rows, keeping their step number."""
    return M.stg_prices(steps, carry=["step"])


@dataclass
class RefreshResult:
    fact: DataFrame
    summary: DataFrame
    quarantined: DataFrame
    gate: DataFrame
    freshness: DataFrame
    gate_passed: bool
    loaded_files: DataFrame
    #: In restate mode, the fact rows that were inserted or restated, with the values before and after.
    changes: DataFrame | None = None


@dataclass(frozen=True)
class Workspace:
    """Folders of one pipeline instance under shared storage."""

    root: str

    def _at(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def lake(self) -> str:
        return self._at("lake")

    @property
    def quarantine(self) -> str:
        return self._at("quarantine")

    @property
    def ledger(self) -> str:
        return self._at("ledger")

    @property
    def raw(self) -> str:
        return self._at("raw")

    @property
    def load_history(self) -> str:
        return self._at("load_history")

    @property
    def clock(self) -> str:
        return self._at("clock")

    @property
    def last_closes(self) -> str:
        return self._at("last_closes")

    @property
    def fact(self) -> str:
        return self._at("fct_daily_prices")

    @property
    def dim_stock(self) -> str:
        return self._at("dim_stock")

    @property
    def snapshot(self) -> str:
        return self._at("scd_stock_history")


def refresh_range(
    spark: SparkSession,
    sources: I.IngestSources,
    raw_base: DataFrame,
    run_dates: DataFrame,
    ws: Workspace,
    built_at: _dt.datetime,
    snapshot_at: _dt.datetime,
    freshness_as_of: _dt.datetime,
    prefix: str = "refresh",
    restate: bool = False,
) -> RefreshResult:
    """Run the daily refresh for every run date in `run_dates`, in date order.

    `raw_base` is the raw table before the first refresh (read-only); rows the
    runs load are appended under the workspace and read together with it.
    Run dates can be refreshed in any order and again: ingest times follow the
    order of the refreshes, so the later refresh always wins.

    By default the fact only gains dates after its newest date.  With
    `restate`, the run's rows are merged instead: corrected closes, late
    symbols and new members' history land, dependent returns are recomputed,
    and only the year-month partitions holding a changed key are rewritten.
    """
    L.finish_loads(spark, ws.lake, ws.raw, ws.load_history, built_at)
    runs = ingest_runs(sources.index_payloads, run_dates, _clock(spark, ws, raw_base), prefix).checkpoint()
    # The clock advances before anything is stamped, also if the run is stopped later.
    runs.agg(F.max("ingested_at").alias("ingested_at")).write.mode("append").parquet(ws.clock)
    last_closes = _stored_last_closes(spark, ws, raw_base)
    # The job's ledger: the given entries plus every mark this workspace wrote.
    ledger = Ledger(spark, ws.ledger, seed=sources.fetch_ledger)
    current = I.IngestSources(sources.index_payloads, sources.history_payloads, ledger.read().checkpoint())
    plan = I.plan_ingest(current, runs.drop("step"), across_indexes=True, materialize=_materialize)

    # 1. data first: lake partitions, quarantine; then the ledger marks.
    _write_ingest(plan, ws, ledger)

    # 2. load the run dates' new lake files into the raw table, once each.
    # The dates are the job's parameter (a date range), not data.
    dates = [r[0] for r in run_dates.orderBy("run_date").collect()]
    load_id = f"load:{dates[0]}..{dates[-1]}" if dates else "load:none"
    fact_table = PartitionedTable(spark, ws.fact, FACT_PARTITIONS, FACT_CLUSTER, fact_schema(spark))
    if not fact_table.exists():  # everything loaded before this run: the given table and earlier loads
        fact_table.replace(M.fct_daily_prices(raw_base.select(*RAW_NAMES).unionByName(_read_raw(spark, ws.raw))))
    loaded_files = L.load_run(spark, ws.lake, ws.raw, ws.load_history, dates, load_id, built_at)
    appended = _read_raw(spark, ws.raw)
    raw_all = raw_base.select(*RAW_NAMES).unionByName(appended)

    # 3. models: dimension rebuilt, fact extended after its mark.
    target = fact_table.read()
    # Rows that a stopped run of these dates loaded count too.
    steps = appended.join(if_small(runs.select("run_id", "step")), "run_id")
    report = None
    if restate:
        changes = restated_rows(target, steps.drop("step")).checkpoint()
        guard_schema(spark, fact_schema(spark), changes.schema)
        validate_merge_source(changes)
        report = change_report(changes, target).checkpoint()
        fact_table.merge(changes, staging_path=f"{ws.root}/fact_staging/{uuid.uuid4().hex}")
    else:
        added = added_facts(target.agg(F.max("price_date")).scalar(), last_closes, steps)
        guard_schema(spark, fact_schema(spark), added.schema)
        fact_table.append(added)
    stg = M.stg_prices(raw_all)
    dim = M.dim_stock(stg, built_at)
    dim.write.mode("overwrite").parquet(ws.dim_stock)

    # 4. checks, then the snapshot only if they all pass.
    fact = fact_table.read()
    dim_t = spark.read.parquet(ws.dim_stock)
    gate = Q.quality_gate(Q.Models(raw=raw_all, staging=stg, fact=fact, dimension=dim_t)).checkpoint()
    passed = bool(gate.select(F.min(F.col("gate_passed").cast("int"))).first()[0])
    if passed:
        _snapshot(spark, ws, dim_t, snapshot_at)
    freshness = Q.source_freshness(raw_all, freshness_as_of)
    quarantined = read_stored(spark, ws.quarantine, plan.quarantined.schema)
    return RefreshResult(fact, plan.summary, quarantined, gate, freshness, passed, loaded_files, report)


def _write_ingest(plan: I.IngestPlan, ws: Workspace, ledger: Ledger) -> None:
    """Write accepted rows and failed records, then mark the written symbols done."""
    L.write_raw_partitions(plan.accepted, ws.lake)
    plan.quarantined.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "run_date"
    ).parquet(ws.quarantine)
    folder = F.concat(
        F.lit(ws.lake + "/run_date="), F.col("run_date").cast("string"), F.lit("/request_symbol="), F.col("symbol")
    )
    written = plan.entries.where(F.col("outcome") == "written")
    ledger.append(written.select("run_date", "symbol", "run_order", "position", folder.alias("location")))


def _clock(spark: SparkSession, ws: Workspace, raw_base: DataFrame) -> Column:
    """The latest ingest time so far, in the given raw table or any refresh of this workspace."""
    latest = raw_base.agg(F.max("ingested_at")).scalar()
    own = read_stored(spark, ws.clock, "ingested_at timestamp")
    return latest if own is None else F.greatest(latest, own.agg(F.max("ingested_at")).scalar())


LAST_CLOSES_SCHEMA = (
    "symbol string, last struct<price_date: date, ingested_at: timestamp, run_id: string, close_price: double>, batch string"
)
GIVEN_TABLE = "given"


def _stored_last_closes(spark: SparkSession, ws: Workspace, raw_base: DataFrame) -> DataFrame:
    """The newest close of every symbol in all rows loaded so far, kept as a small table.

    It has a folder for each load; only loads that are not in it yet are read.
    """

    def add(closes: DataFrame, batch: str) -> None:
        closes.write.mode("overwrite").parquet(f"{ws.last_closes}/batch={batch}")

    stored = read_stored(spark, ws.last_closes, LAST_CLOSES_SCHEMA)
    if stored is None:
        add(M.last_closes(raw_base), GIVEN_TABLE)
    known = set() if stored is None else {b for (b,) in stored.select("batch").distinct().collect()}
    history = read_stored(spark, ws.load_history, "batch string")
    loads = set() if history is None else {b for (b,) in history.select("batch").distinct().collect()}
    for batch in sorted(loads - known):  # usually the one load of the refresh before
        add(M.last_closes(spark.read.schema(RAW_SCHEMA).parquet(f"{ws.raw}/batch={batch}")), batch)
    stored = read_stored(spark, ws.last_closes, LAST_CLOSES_SCHEMA)
    return stored.groupBy("symbol").agg(F.max("last").alias("last")).checkpoint()


def change_report(changes: DataFrame, target: DataFrame) -> DataFrame:
    """Which fact rows a merge inserts or restates, with close and return before and after.

    Rows that differ in nothing but their ingest time and run are left out.
    """
    values = [c for c in FACT_COLUMNS if c not in (*FACT_KEY, "ingested_at", "run_id")]
    old = target.select(*FACT_KEY, *[F.col(c).alias(f"_old_{c}") for c in values], F.lit(True).alias("_known"))
    differs = F.exists(F.array(*[~F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in values]), lambda x: x)
    report = changes.join(old, FACT_KEY, "left").where(F.col("_known").isNull() | differs)
    return report.select(
        *FACT_KEY,
        F.when(F.col("_known").isNull(), F.lit("inserted")).otherwise(F.lit("restated")).alias("change"),
        F.col("_old_close_price").alias("old_close_price"),
        F.col("close_price").alias("new_close_price"),
        F.col("_old_daily_return_pct").alias("old_daily_return_pct"),
        F.col("daily_return_pct").alias("new_daily_return_pct"),
    )


def rebuild_from_documents(spark: SparkSession, payloads: DataFrame, ws: Workspace, built_at: _dt.datetime) -> DataFrame:
    """Rebuild raw table, fact and dimension from landed history documents alone, and return the fact.

    Index lists and ledger play no part: each document is judged by itself and
    stamped with its landing time and id, so the value landed last wins.
    Failed documents are quarantined with their records and a reason.
    """
    docs = payloads.select("payload_id", "run_date", "request_symbol", "landed_at", "body")
    judged = I.evaluate_payloads(docs, F.col("payload_id").cast("string"), F.col("landed_at"), _materialize)
    judged.records.where(F.col("outcome") == "written").select(*RAW_NAMES).write.mode("overwrite").parquet(ws.raw)
    unreadable = judged.verdicts.where("invalid").select("payload_id", "run_date", "request_symbol", "reason")
    judged.records.where(F.col("outcome") == "failed").unionByName(unreadable, allowMissingColumns=True).write.mode(
        "overwrite"
    ).parquet(ws.quarantine)
    raw = spark.read.schema(RAW_SCHEMA).parquet(ws.raw)
    table = PartitionedTable(spark, ws.fact, FACT_PARTITIONS, FACT_CLUSTER, fact_schema(spark))
    table.replace(M.fct_daily_prices(raw))
    M.dim_stock(M.stg_prices(raw), built_at).write.mode("overwrite").parquet(ws.dim_stock)
    return table.read()


def _materialize(df: DataFrame) -> DataFrame:
    """Cut lineage so that landed documents are parsed once for all outputs."""
    return df.checkpoint()


def _read_raw(spark: SparkSession, path: str) -> DataFrame:
    stored = read_stored(spark, path, RAW_SCHEMA)
    return spark.createDataFrame([], RAW_SCHEMA) if stored is None else stored.select(*RAW_NAMES)


def _snapshot(spark: SparkSession, ws: Workspace, dim: DataFrame, at: _dt.datetime) -> None:
    """Advance the stored attribute history by the current dimension.

    The new history is complete beside the live one before it replaces it.
    Histories never lose versions, so if the live one has fewer than the one
    beside it, a replacement was cut short, and the run goes on from the latter.
    """
    schema = H.apply_batch(None, dim, at).schema
    current = read_stored(spark, ws.snapshot, schema)
    beside = read_stored(spark, ws.snapshot + "_next", schema)
    if beside is not None and (current is None or current.count() < beside.count()):
        current = beside
    if current is not None:
        current = current.checkpoint()
    H.apply_batch(current, dim, at).write.mode("overwrite").parquet(ws.snapshot + "_next")
    spark.read.parquet(ws.snapshot + "_next").write.mode("overwrite").parquet(ws.snapshot)


def materialize_models(spark: SparkSession, raw: DataFrame, ws: Workspace, built_at: _dt.datetime) -> DataFrame:
    """Publish the models by layer and report each model's row count.

    Staging and enriched become temporary views; the fact and the dimension
    are rebuilt whole as tables.
    """
    stg = M.stg_prices(raw)
    stg.createOrReplaceTempView("stg_prices")
    M.enriched_prices(raw).createOrReplaceTempView("enriched_prices")
    PartitionedTable(spark, ws.fact, FACT_PARTITIONS, FACT_CLUSTER).replace(M.fct_daily_prices(raw))
    M.dim_stock(stg, built_at).write.mode("overwrite").parquet(ws.dim_stock)
    parts = [
        ("stg_prices", "view", spark.table("stg_prices")),
        ("enriched_prices", "view", spark.table("enriched_prices")),
        ("fct_daily_prices", "table", spark.read.parquet(ws.fact)),
        ("dim_stock", "table", spark.read.parquet(ws.dim_stock)),
    ]
    out = None
    for name, kind, df in parts:
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("model"), F.lit(kind).alias("materialization"), "row_count"
        )
        out = row if out is None else out.unionByName(row)
    return out
