"""Named queries over a warehouse folder.

Each function takes a session and the folder holding the warehouse tables
(`<root>/<table>.parquet`) and returns a lazy DataFrame.  Run parameters that
a scheduler would pass (run dates, cut-offs, build times, run ids) are fixed
constants here or derived from the tables, so that every query is repeatable.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import history as H
from tidemark.operators import incremental as inc
from tidemark.operators import ingest as I
from tidemark.operators import quality as q
from tidemark.plans import jobs as J
from tidemark.plans import models as M
from tidemark.plans import reports as R
from tidemark.plans import research as S
from tidemark.session import new_workspace, shared_dir
from tidemark.sources import lake as L
from tidemark.sources import payloads as P
from tidemark.sources.ledger import LEDGER_SCHEMA, ledger_state
from tidemark.sources.tables import read_table

UTC = _dt.timezone.utc

# Injected build stamps: one build time and invocation id for model builds.
BUILD_TIME = _dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=UTC)
INVOCATION_ID = "build-2025-01-01"
# Clock for the freshness grade: the first day of the landing window after
# the warehouse loads.
FRESHNESS_AS_OF = _dt.datetime(2024, 11, 1, 0, 0, 0, tzinfo=UTC)
# Incremental queries split the raw table at its newest ingestion time minus
# this many days: older loads form the existing target, the rest arrive.
CUTOFF_DAYS_BEFORE_NEWEST = 30


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_prices")


def cutoff(raw: DataFrame) -> F.Column:
    """The incremental cut-off as a scalar subquery over the raw table."""
    return raw.agg(
        (F.max("ingested_at") - F.make_dt_interval(F.lit(CUTOFF_DAYS_BEFORE_NEWEST))).alias("c")
    ).scalar()


def models(spark: SparkSession, root: str) -> q.Models:
    raw = _raw(spark, root)
    stg = M.stg_prices(raw)
    return q.Models(raw=raw, staging=stg, fact=M.fct_daily_prices(raw), dimension=M.dim_stock(stg, BUILD_TIME))


# -- models -----------------------------------------------------------------

def stg_prices(spark: SparkSession, root: str) -> DataFrame:
    return M.stg_prices(_raw(spark, root))


def drop_missing_required(spark: SparkSession, root: str) -> DataFrame:
    return M.drop_missing_required(_raw(spark, root))


def raw_latest_dedup(spark: SparkSession, root: str) -> DataFrame:
    return M.raw_latest_dedup(M.stg_prices(_raw(spark, root)))


def equity_series_only(spark: SparkSession, root: str) -> DataFrame:
    return M.equity_series_only(M.stg_prices(_raw(spark, root)))


def prev_close_lag(spark: SparkSession, root: str) -> DataFrame:
    return M.prev_close_lag(_raw(spark, root))


def enriched_prices(spark: SparkSession, root: str) -> DataFrame:
    return M.enriched_prices(_raw(spark, root))


def fct_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    return M.fct_daily_prices(_raw(spark, root))


def dim_stock(spark: SparkSession, root: str) -> DataFrame:
    return M.dim_stock(M.stg_prices(_raw(spark, root)), BUILD_TIME)


def distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    return M.distinct_symbols(M.stg_prices(_raw(spark, root)))


def audit_columns(spark: SparkSession, root: str) -> DataFrame:
    dim = M.dim_stock(M.stg_prices(_raw(spark, root)), BUILD_TIME)
    return M.audited_dimension(dim, INVOCATION_ID, BUILD_TIME)


# -- reports ----------------------------------------------------------------

def close_restatements(spark: SparkSession, root: str) -> DataFrame:
    return R.close_restatements(_raw(spark, root))


def raw_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return R.raw_duplicate_report(_raw(spark, root))


def run_lineage_audit(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return R.run_lineage_audit(raw, M.fct_daily_prices(raw))


def symbol_trading_gaps(spark: SparkSession, root: str) -> DataFrame:
    return R.symbol_trading_gaps(M.fct_daily_prices(_raw(spark, root)))


def fact_dimension_coverage(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return R.fact_dimension_coverage(m.fact, m.dimension)


# -- research ---------------------------------------------------------------

def rolling_price_flags(spark: SparkSession, root: str) -> DataFrame:
    return S.rolling_price_flags(M.fct_daily_prices(_raw(spark, root)))


def index_daily_performance(spark: SparkSession, root: str) -> DataFrame:
    return S.index_daily_performance(M.fct_daily_prices(_raw(spark, root)), read_table(spark, root, "index_payloads"))


def return_breaks(spark: SparkSession, root: str) -> DataFrame:
    return S.return_breaks(_raw(spark, root))


def price_version_history(spark: SparkSession, root: str) -> DataFrame:
    return S.price_version_history(_raw(spark, root))


def repaired_price_fact(spark: SparkSession, root: str) -> DataFrame:
    """The repaired fact, written by year and month, with the unsound rows quarantined beside it."""
    fact, unsound = S.repaired_prices(_raw(spark, root))
    ws = J.Workspace(new_workspace(spark, "repaired_price_fact"))
    unsound.write.parquet(ws.quarantine)
    table = J.PartitionedTable(spark, ws.fact, J.FACT_PARTITIONS, J.FACT_CLUSTER, fact.schema)
    table.replace(fact)
    return table.read()


def return_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlations of sound returns between the current members of each index."""
    fact, _ = S.repaired_prices(_raw(spark, root))
    return S.return_correlations(fact, read_table(spark, root, "index_payloads"))


def stock_master(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    dimension = M.dim_stock(M.stg_prices(raw), BUILD_TIME)
    return S.stock_master(raw, read_table(spark, root, "stock_attributes"), read_table(spark, root, "index_payloads"), dimension)


# -- quality ----------------------------------------------------------------

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return q.check_not_null(models(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return q.check_unique(models(spark, root))


def check_not_empty(spark: SparkSession, root: str) -> DataFrame:
    return q.check_not_empty(M.stg_prices(_raw(spark, root)))


def check_between(spark: SparkSession, root: str) -> DataFrame:
    return q.check_between(M.stg_prices(_raw(spark, root)))


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    return q.source_freshness(_raw(spark, root), FRESHNESS_AS_OF)


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    return q.quality_gate(models(spark, root))


# -- incremental ------------------------------------------------------------

def _split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(all raw rows, rows loaded before the cut-off, rows loaded from it on)."""
    raw = _raw(spark, root)
    c = cutoff(raw)
    return raw, raw.where(F.col("ingested_at") < c), raw.where(F.col("ingested_at") >= c)


def high_water_mark_filter(spark: SparkSession, root: str) -> DataFrame:
    raw, before, _ = _split(spark, root)
    return inc.high_water_mark_filter(M.enriched_prices(raw), M.fct_daily_prices(before))


def model_build_run(spark: SparkSession, root: str) -> DataFrame:
    raw, before, _ = _split(spark, root)
    return inc.append_after_mark(M.fct_daily_prices(before), M.fct_daily_prices(raw))


def merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    raw, before, _ = _split(spark, root)
    target = M.fct_daily_prices(before)
    # The source is checked for NULL or repeated keys before merging; the
    # checkpoint (in the shared folder) keeps it from being computed twice.
    shared_dir(spark)
    source = inc.changed_rows(M.fct_daily_prices(raw), target).checkpoint()
    inc.validate_merge_source(source)
    return inc.merge_upsert(target, source)


def fact_restate_refresh(spark: SparkSession, root: str) -> DataFrame:
    _, before, after = _split(spark, root)
    target = M.fct_daily_prices(before)
    source = inc.restated_rows(target, after)
    return inc.merge_upsert(target, source)


def schema_change_guard(spark: SparkSession, root: str) -> DataFrame:
    incoming = M.fct_daily_prices(_raw(spark, root))
    return inc.schema_changes(spark, inc.fact_schema(spark), incoming.schema)


# -- ingest -----------------------------------------------------------------


# Lineage stamps of the replayed ingest runs.
INGEST_RUN_ID = "ingest-replay"
INGESTED_AT = _dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=UTC)


def _sources(spark: SparkSession, root: str) -> I.IngestSources:
    return I.IngestSources(
        index_payloads=read_table(spark, root, "index_payloads"),
        history_payloads=read_table(spark, root, "history_payloads"),
        fetch_ledger=read_table(spark, root, "fetch_ledger"),
    )


def _mapped(spark: SparkSession, root: str) -> DataFrame:
    hp = read_table(spark, root, "history_payloads").select("payload_id", "body")
    return I.map_raw_records(P.history_records(hp), F.lit(INGEST_RUN_ID), F.lit(INGESTED_AT))


def latest_landed_run(spark: SparkSession, root: str) -> tuple[_dt.date, str]:
    """The run to replay: the newest run date among landed history documents
    and, on that date, the first index in name order."""
    hp = read_table(spark, root, "history_payloads")
    row = hp.groupBy("run_date").agg(F.min("index_name").alias("index_name")).orderBy(F.desc("run_date")).first()
    return row["run_date"], row["index_name"]


def _one_run(spark: SparkSession, run_date: _dt.date, index_name: str) -> DataFrame:
    return spark.createDataFrame(
        [(run_date, index_name, 1, INGEST_RUN_ID, INGESTED_AT)],
        "run_date date, index_name string, run_order int, run_id string, ingested_at timestamp",
    )


def index_constituents(spark: SparkSession, root: str) -> DataFrame:
    return P.index_constituents(read_table(spark, root, "index_payloads"))


def price_history_records(spark: SparkSession, root: str) -> DataFrame:
    hp = read_table(spark, root, "history_payloads").select("payload_id", "request_symbol", "body")
    return P.history_records(hp)


def map_raw_records(spark: SparkSession, root: str) -> DataFrame:
    return _mapped(spark, root)


def enforce_raw_schema(spark: SparkSession, root: str) -> DataFrame:
    return I.enforce_raw_schema(_mapped(spark, root), keep=["payload_id", "position"]).select(
        "payload_id", "position", "missing_required"
    )


def quarantine_failed_symbols(spark: SparkSession, root: str) -> DataFrame:
    hp = read_table(spark, root, "history_payloads").select("payload_id", "run_date", "request_symbol", "body")
    ev = I.evaluate_payloads(hp, F.lit(INGEST_RUN_ID), F.lit(INGESTED_AT), keep_undated=False)
    return ev.verdicts.where(F.col("outcome") == "failed").select(
        "payload_id", "run_date", "request_symbol", "reason", "bad_records"
    )


def lookback_window(spark: SparkSession, root: str) -> DataFrame:
    hp = read_table(spark, root, "history_payloads")
    dates = hp.select("run_date").distinct()
    recs = I.map_raw_records(
        P.history_records(hp.select("payload_id", "run_date", "body")), F.lit(INGEST_RUN_ID), F.lit(INGESTED_AT)
    )
    counts = recs.groupBy("run_date").agg(
        F.count_if(I.in_lookback("date", "run_date")).alias("records_in"),
        F.count_if(F.col("date").isNotNull() & ~I.in_lookback("date", "run_date")).alias("records_out"),
    )
    return dates.join(counts, "run_date", "left").select(
        "run_date",
        *[v.alias(k) for k, v in I.lookback_bounds("run_date").items()],
        F.coalesce("records_in", F.lit(0)).cast("bigint").alias("records_in"),
        F.coalesce("records_out", F.lit(0)).cast("bigint").alias("records_out"),
    )


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    return I.dedup_keep_first(_mapped(spark, root))


def pending_symbols(spark: SparkSession, root: str) -> DataFrame:
    ip = read_table(spark, root, "index_payloads")
    state = ledger_state(read_table(spark, root, "fetch_ledger"))
    cons = P.current_constituents(ip).select("index_name", "run_date", "symbol").distinct()
    return cons.join(state.select("run_date", "symbol", "status"), ["run_date", "symbol"], "left").select(
        "index_name", "run_date", "symbol",
        F.when(F.col("status") == "done", F.lit("done")).otherwise(F.lit("pending")).alias("state"),
    )


def ledger_mark_done(spark: SparkSession, root: str) -> DataFrame:
    return ledger_state(read_table(spark, root, "fetch_ledger"))


def ingest_run_summary(spark: SparkSession, root: str) -> DataFrame:
    src = _sources(spark, root)
    runs = src.index_payloads.select("run_date", "index_name").distinct().select(
        "run_date", "index_name", F.lit(1).alias("run_order"),
        F.lit(INGEST_RUN_ID).alias("run_id"), F.lit(INGESTED_AT).cast("timestamp").alias("ingested_at"),
    )
    return I.plan_ingest(src, runs, across_indexes=False).summary


def ingest_run(spark: SparkSession, root: str) -> DataFrame:
    run_date, index_name = latest_landed_run(spark, root)
    return I.plan_ingest(_sources(spark, root), _one_run(spark, run_date, index_name)).accepted


def ingest_dry_run(spark: SparkSession, root: str) -> DataFrame:
    run_date, index_name = latest_landed_run(spark, root)
    return I.plan_ingest(_sources(spark, root), _one_run(spark, run_date, index_name), evaluate=False).summary


def ingest_resume(spark: SparkSession, root: str) -> DataFrame:
    run_date, index_name = latest_landed_run(spark, root)
    plan = I.plan_ingest(_sources(spark, root), _one_run(spark, run_date, index_name))
    return I.outcome_per_symbol(plan.entries)


def index_membership_changes(spark: SparkSession, root: str) -> DataFrame:
    return P.index_membership_changes(read_table(spark, root, "index_payloads"))


def feed_key_drift(spark: SparkSession, root: str) -> DataFrame:
    return I.feed_key_drift(read_table(spark, root, "history_payloads"))


# -- attribute history -----------------------------------------------------


def stock_history_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return H.replay_history(read_table(spark, root, "stock_attributes"), hard_deletes=True)


def scd2_check_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return H.replay_history(read_table(spark, root, "stock_attributes"), hard_deletes=False)


def scd2_hard_deletes(spark: SparkSession, root: str) -> DataFrame:
    return H.deleted_versions(read_table(spark, root, "stock_attributes"))


def point_in_time_attributes(spark: SparkSession, root: str) -> DataFrame:
    facts = M.fct_daily_prices(_raw(spark, root))
    history = H.replay_history(read_table(spark, root, "stock_attributes"), hard_deletes=True)
    return H.attributes_as_of(facts, history)


# -- lake and loads ---------------------------------------------------------


def _listing(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "lake_files"), read_table(spark, root, "load_history")


def load_new_files_once(spark: SparkSession, root: str) -> DataFrame:
    return L.new_files(*_listing(spark, root))


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    return L.load_summary(*_listing(spark, root))


def lake_load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return L.reconcile(*_listing(spark, root))


def raw_load_run(spark: SparkSession, root: str) -> DataFrame:
    """The files a load of the lake's newest run date takes, by path, size and time."""
    files, history = _listing(spark, root)
    newest = files.agg(F.max("run_date")).scalar()
    return L.new_files(files.where(F.col("run_date") == newest), history)


# -- jobs -------------------------------------------------------------------

REFRESH_PREFIX = "refresh"


def _landed_dates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "history_payloads").select("run_date").distinct()


def landed_accepted(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows of every landed run date, each date's indexes in name order."""
    src = _sources(spark, root)
    base_time = _raw(spark, root).agg(F.max("ingested_at")).scalar()
    runs = J.ingest_runs(src.index_payloads, _landed_dates(spark, root), base_time, REFRESH_PREFIX)
    return I.plan_ingest(src, runs.drop("step"), across_indexes=True).accepted


def raw_partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    ws = new_workspace(spark, "raw_partitioned_write")
    accepted = landed_accepted(spark, root).checkpoint()
    L.write_raw_partitions(accepted, f"{ws}/lake")
    newest = accepted.agg(F.max("run_date")).scalar()
    L.write_raw_partitions(accepted.where(F.col("run_date") == newest), f"{ws}/lake")
    return L.lake_partition_counts(spark, f"{ws}/lake")


def raw_partition_load(spark: SparkSession, root: str) -> DataFrame:
    ws = new_workspace(spark, "raw_partition_load")
    accepted = landed_accepted(spark, root).checkpoint()
    L.write_raw_partitions(accepted, f"{ws}/lake")
    (newest,) = accepted.agg(F.max("run_date")).first()
    L.load_run(spark, f"{ws}/lake", f"{ws}/raw", f"{ws}/load_history", newest, f"load:{newest}", BUILD_TIME)
    return spark.read.schema(L.RAW_SCHEMA).parquet(f"{ws}/raw")


def clustered_fact_write(spark: SparkSession, root: str) -> DataFrame:
    ws = new_workspace(spark, "clustered_fact_write")
    table = J.PartitionedTable(spark, f"{ws}/fct_daily_prices", J.FACT_PARTITIONS, J.FACT_CLUSTER, inc.fact_schema(spark))
    table.replace(M.fct_daily_prices(_raw(spark, root)))
    return table.layout()


def materialize_model(spark: SparkSession, root: str) -> DataFrame:
    ws = J.Workspace(new_workspace(spark, "materialize_model"))
    return J.materialize_models(spark, _raw(spark, root), ws, BUILD_TIME)


def _refresh(
    spark: SparkSession, root: str, run_dates: DataFrame, label: str, restate: bool = False,
    sources: I.IngestSources | None = None, prefix: str = REFRESH_PREFIX,
) -> J.RefreshResult:
    ws = J.Workspace(new_workspace(spark, label))
    return J.refresh_range(
        spark, sources or _sources(spark, root), _raw(spark, root), run_dates, ws,
        built_at=BUILD_TIME, snapshot_at=BUILD_TIME, freshness_as_of=FRESHNESS_AS_OF, prefix=prefix, restate=restate,
    )


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The fact after refreshing the newest landed run date."""
    run_date, _ = latest_landed_run(spark, root)
    dates = spark.createDataFrame([(run_date,)], "run_date date")
    return _refresh(spark, root, dates, "daily_refresh").fact


def backfill_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every weekday from the first to the last landed run date."""
    hp = read_table(spark, root, "history_payloads")
    bounds = hp.agg(F.min("run_date").alias("a"), F.max("run_date").alias("b"))
    return bounds.select(F.explode(J.weekdays(F.col("a"), F.col("b"))).alias("run_date"))


def backfill(spark: SparkSession, root: str) -> DataFrame:
    return _refresh(spark, root, backfill_dates(spark, root), "backfill").fact


def restate_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """The fact after refreshing every landed run date with corrected closes and late history merged in."""
    return _refresh(spark, root, _landed_dates(spark, root), "restate_refresh_run", restate=True).fact


def rerun_corrected_dates(spark: SparkSession, root: str) -> DataFrame:
    """What changes in the fact when loaded run dates are run again over their corrected documents.

    The rerun has a ledger of its own, so symbols that were done are loaded again.
    """
    corrected = read_table(spark, root, "corrected_payloads")
    sources = I.IngestSources(
        read_table(spark, root, "index_payloads"), corrected, spark.createDataFrame([], LEDGER_SCHEMA)
    )
    dates = corrected.select("run_date").distinct()
    return _refresh(spark, root, dates, "rerun_corrected_dates", restate=True, sources=sources, prefix="rerun").changes


def rebuild_from_landed(spark: SparkSession, root: str) -> DataFrame:
    """The fact rebuilt from all landed and corrected history documents, without the warehouse's own tables."""
    payloads = read_table(spark, root, "history_payloads").unionByName(read_table(spark, root, "corrected_payloads"))
    return J.rebuild_from_documents(spark, payloads, J.Workspace(new_workspace(spark, "rebuild")), BUILD_TIME)
