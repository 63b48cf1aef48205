"""Ingest: landed history documents -> accepted raw rows, quarantine and run summaries.

All runs in scope (one run date and index, a whole day's indexes, or a
backfill range) are planned together as one Spark plan:

1. the newest index document per (index, run date) gives the constituent
   entries, in array order;
2. the resume ledger's latest entry per (run date, symbol) marks done symbols;
3. the newest history document per (run date, index, symbol) is parsed,
   mapped to raw columns, limited to the 365-day lookback and reduced to the
   first record per (symbol as written, date) in payload order;
4. a document fails as a whole on invalid JSON, a kept record missing a
   required field, or a kept record of another symbol;
5. entries are resolved in order: a symbol done in the ledger, or already
   written by an earlier entry of the same run date, is skipped.

A document is judged within its own row, by functions over the array of its
records, so bodies are never shuffled; only verdicts and accepted rows are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import (
    first_non_empty,
    lenient_double,
    lenient_long,
    let,
    normalize_symbol,
    parse_feed_date,
)
from tidemark.schemas import (
    FEED_DOUBLE_KEYS,
    FEED_KEYS,
    FEED_LONG_KEYS,
    FEED_TEXT_KEYS,
    RAW_NAMES,
    RAW_REQUIRED,
    RAW_SCHEMA,
    RUN_SUMMARY_COLUMNS,
)
from tidemark.sources import payloads as P
from tidemark.sources.ledger import ledger_state
from tidemark.sources.tables import if_small

LOOKBACK_DAYS = 365
WINDOW_TEXT_FORMAT = "dd-MM-yyyy"

# Why a whole document fails, in the order the rules are applied.
REASON_INVALID_JSON = "invalid_json"
REASON_MISSING_REQUIRED = "missing_required"
REASON_SYMBOL_MISMATCH = "symbol_mismatch"


# -- record level -----------------------------------------------------------------

def map_raw_records(records: DataFrame, run_id: Column, ingested_at: Column) -> DataFrame:
    """Map flattened feed records to the 19 typed raw columns.

    Symbol, series and date fall back to a second key when the first is
    missing or empty; numbers parse leniently; the run's id and ingestion
    time stamp every row.  Columns of `records` other than feed keys
    (payload_id, position, ...) are carried in front.
    """
    carried = [c for c in records.columns if c not in FEED_KEYS]
    exprs: dict[str, Column] = {}
    for name, (primary, fallback) in FEED_TEXT_KEYS.items():
        exprs[name] = first_non_empty(F.col(f"`{primary}`"), F.col(f"`{fallback}`"))
    exprs["date"] = parse_feed_date(exprs["date"])
    for name, key in FEED_DOUBLE_KEYS.items():
        exprs[name] = lenient_double(F.col(f"`{key}`"))
    for name, key in FEED_LONG_KEYS.items():
        exprs[name] = lenient_long(F.col(f"`{key}`"))
    exprs["ingested_at"] = ingested_at
    exprs["run_id"] = run_id
    typed = [exprs[f.name].cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields]
    return records.select(*carried, *typed)


def missing_required() -> Column:
    """Names of the required raw fields that are NULL, in declaration order."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in RAW_REQUIRED]))


def enforce_raw_schema(mapped: DataFrame, strict: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Conform rows to the raw column order and types and list missing required fields.

    In strict mode a row with a missing required field fails the whole batch
    when the plan runs.
    """
    keep = keep or []
    out = mapped.select(
        *keep, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields]
    ).withColumn("missing_required", missing_required())
    if strict:
        refuse = F.when(
            F.size("missing_required") > 0,
            F.raise_error(F.concat(F.lit("raw batch refused, missing required fields: "),
                                   F.array_join("missing_required", ","))),
        )
        out = out.where(refuse.isNull())
    return out


def in_lookback(date: Column | str = "date", run_date: Column | str = "run_date") -> Column:
    """The record's date lies in the 365 days ending on the run date, both inclusive."""
    d = F.col(date) if isinstance(date, str) else date
    r = F.col(run_date) if isinstance(run_date, str) else run_date
    return d.between(F.date_sub(r, LOOKBACK_DAYS), r)


def lookback_bounds(run_date: Column | str = "run_date") -> dict[str, Column]:
    r = F.col(run_date) if isinstance(run_date, str) else run_date
    start = F.date_sub(r, LOOKBACK_DAYS)
    return {
        "from_date": start,
        "to_date": r,
        "from_text": F.date_format(start, WINDOW_TEXT_FORMAT),
        "to_text": F.date_format(r, WINDOW_TEXT_FORMAT),
    }


def first_in_payload() -> Column:
    """1 for the first record per (payload, symbol as written, date) in payload order."""
    w = Window.partitionBy("payload_id", "symbol", "date").orderBy("position")
    return F.row_number().over(w)


def dedup_keep_first(mapped: DataFrame) -> DataFrame:
    """First record per (symbol as written, date) within each payload, with counts.

    The input is hash-partitioned by payload_id once; the per-group and
    per-payload windows both reuse that partitioning.
    """
    per_payload = Window.partitionBy("payload_id")
    ranked = mapped.repartition("payload_id").withColumn("_rn", first_in_payload())
    return (
        ranked.withColumn("records_before", F.count(F.lit(1)).over(per_payload))
        .withColumn("records_after", F.count_if(F.col("_rn") == 1).over(per_payload))
        .where(F.col("_rn") == 1)
        .select("payload_id", "position", "symbol", "date", "records_before", "records_after")
    )


# -- document level ---------------------------------------------------------------

@dataclass(frozen=True)
class EvaluatedPayloads:
    """Per-record results (`records`) and one verdict row per document (`verdicts`)."""

    records: DataFrame
    verdicts: DataFrame


def kept_records(data: Column, run_date: Column, keep_undated: bool) -> Column:
    """The records of a document that count: dated within the lookback, the first per (symbol as written, date).

    Each comes as struct<symbol, date, position, has_close, record>.  Sorting
    puts the first record of a key in front of its repetitions.
    """

    def keyed(record: Column, position: Column) -> Column:
        text = {name: first_non_empty(record[keys[0]], record[keys[1]]) for name, keys in FEED_TEXT_KEYS.items()}
        return F.struct(
            text["symbol"].alias("symbol"),
            parse_feed_date(text["date"]).alias("date"),
            position.alias("position"),
            lenient_double(record[FEED_DOUBLE_KEYS["close"]]).isNotNull().alias("has_close"),
            record.alias("record"),
        )

    in_window = lambda r: F.coalesce(in_lookback(r["date"], run_date), F.lit(keep_undated))

    def first_of_key(ordered: Column) -> Column:
        def is_first(r: Column, i: Column) -> Column:
            before = ordered[F.greatest(i - 1, F.lit(0))]
            return (i == 0) | ~(r["symbol"].eqNullSafe(before["symbol"]) & r["date"].eqNullSafe(before["date"]))

        return F.filter(ordered, is_first)

    return let(F.sort_array(F.filter(F.transform(data, keyed), in_window)), first_of_key)


def evaluate_payloads(
    payloads: DataFrame, run_id: Column, ingested_at: Column, materialize=None, keep_undated: bool = True
) -> EvaluatedPayloads:
    """Parse, map, window, deduplicate and judge history documents.

    `payloads` has payload_id, run_date, request_symbol and body, plus any
    columns to carry (they appear on both outputs).  Each document is judged
    within its own row, against its own run_date, so no body is ever shuffled.
    A record without a readable date fails its document, as no one can tell
    whether it belongs to the run; without `keep_undated` it is ignored.

    records: one row per kept record (lookback applied, first per symbol and
    date), 19 raw columns plus the carried columns and the document's verdict.
    verdicts: one row per document: invalid, rows_read (elements of `data`),
    rows_kept, reason, bad_records and outcome ('failed', 'empty', 'written').
    """
    carried = [c for c in payloads.columns if c != "body" and c not in RAW_NAMES]
    read = P.read_document(P.HISTORY_RECORD_TYPE, P.quoted_numbers(F.col("body")))
    docs = payloads.select(*carried, run_id.alias("_run_id"), ingested_at.alias("_ingested_at"), read.alias("_doc"))
    docs = docs.select(
        *carried, "_run_id", "_ingested_at",
        (~F.col("_doc.valid")).alias("invalid"),
        F.col("_doc.length").alias("rows_read"),
        F.coalesce(kept_records(F.col("_doc.data"), F.col("run_date"), keep_undated), F.array()).alias("_kept"),
    )
    lacks = lambda r: r["symbol"].isNull() | r["date"].isNull() | ~r["has_close"]
    mismatch = lambda r: r["symbol"].isNotNull() & (normalize_symbol(r["symbol"]) != F.col("request_symbol"))
    docs = docs.select(
        "*",
        F.size("_kept").cast("bigint").alias("rows_kept"),
        F.size(F.filter("_kept", lacks)).cast("bigint").alias("_n_missing"),
        F.size(F.filter("_kept", mismatch)).cast("bigint").alias("_n_mismatch"),
    )
    rules = [  # the first that applies
        (F.col("invalid"), REASON_INVALID_JSON, F.lit(0)),
        (F.col("_n_missing") > 0, REASON_MISSING_REQUIRED, F.col("_n_missing")),
        (F.col("_n_mismatch") > 0, REASON_SYMBOL_MISMATCH, F.col("_n_mismatch")),
    ]
    judged = docs.select(
        *carried, "_run_id", "_ingested_at", "_kept", "invalid", "rows_read", "rows_kept",
        F.coalesce(*[F.when(applies, F.lit(reason)) for applies, reason, _ in rules]).alias("reason"),
        F.coalesce(*[F.when(applies, n) for applies, _, n in rules]).cast("bigint").alias("bad_records"),
    ).withColumn(
        "outcome",
        F.when(F.col("reason").isNotNull(), F.lit("failed")).when(F.col("rows_kept") == 0, F.lit("empty")).otherwise(F.lit("written")),
    )
    if materialize is not None:
        judged = materialize(judged)
    verdicts = judged.select(*carried, "invalid", "rows_read", "rows_kept", "reason", "bad_records", "outcome")
    exploded = judged.select(*carried, "_run_id", "_ingested_at", "reason", "outcome", F.explode("_kept").alias("_r")).select(
        *carried, "_run_id", "_ingested_at", "reason", "outcome", "_r.position",
        *[F.col(f"_r.record.`{k}`").alias(k) for k in FEED_KEYS],
    )
    records = map_raw_records(exploded, F.col("_run_id"), F.col("_ingested_at"))
    return EvaluatedPayloads(records.select(*carried, "position", *RAW_NAMES, "reason", "outcome"), verdicts)


# -- run level --------------------------------------------------------------------

@dataclass(frozen=True)
class IngestSources:
    """The landed inputs of an ingest."""

    index_payloads: DataFrame
    history_payloads: DataFrame
    fetch_ledger: DataFrame


@dataclass(frozen=True)
class IngestPlan:
    entries: DataFrame      # one row per constituent entry with its outcome
    accepted: DataFrame     # accepted raw rows (19 columns + run_date, request_symbol)
    quarantined: DataFrame  # records of failed documents, with the reason
    summary: DataFrame      # one row per run


def plan_ingest(
    sources: IngestSources,
    runs: DataFrame,
    across_indexes: bool = True,
    force: bool = False,
    evaluate: bool = True,
    materialize=None,
) -> IngestPlan:
    """Plan the ingest of every run in `runs` (run_date, index_name, run_id, ingested_at, run_order).

    With `across_indexes`, entries of one run date are resolved together in
    (run_order, position) order, so an earlier index's write skips the symbol
    in later ones; otherwise each run is judged alone.  `force` ignores the
    ledger.  Without `evaluate` (a dry run) documents are only counted.
    `materialize` (for instance DataFrame.checkpoint) is applied to the
    evaluated records and the resolved entries when several outputs of the
    plan are written, so documents are parsed once.
    """
    keep = materialize or (lambda df: df)
    cons = P.current_constituents(sources.index_payloads).join(
        runs.select("run_date", "index_name", "run_order"), ["run_date", "index_name"]
    )
    ledger = ledger_state(sources.fetch_ledger).select(
        "run_date", "symbol", (F.col("status") == "done").alias("_done")
    )
    chosen = P.latest_history_ids(sources.history_payloads)
    entries = (
        cons.join(ledger, ["run_date", "symbol"], "left")
        .withColumn("ledger_done", F.coalesce("_done", F.lit(False)) & F.lit(not force))
        .drop("_done")
        .join(
            chosen.withColumnRenamed("request_symbol", "symbol"),
            ["run_date", "index_name", "symbol"],
            "left",
        )
    )
    # All documents of the runs are judged; which of them count is decided on their short verdicts.
    stamps = if_small(runs.select("run_date", "index_name", "run_id", "ingested_at"))
    docs = sources.history_payloads.join(stamps, ["run_date", "index_name"]).select(
        "payload_id", "run_date", "index_name", "request_symbol", "run_id", "ingested_at", "body"
    )
    if evaluate:
        ev = evaluate_payloads(docs, F.col("run_id"), F.col("ingested_at"), materialize)
        verdicts = ev.verdicts.select("payload_id", "rows_read", "rows_kept", "outcome", "reason")
    else:
        ev = None
        verdicts = docs.select("payload_id", P.read_document("string").alias("_doc")).select(
            "payload_id",
            F.col("_doc.length").alias("rows_read"),
            F.lit(0).cast("bigint").alias("rows_kept"),
            F.when(F.col("_doc.valid"), F.lit("read")).otherwise(F.lit("failed")).alias("outcome"),
            F.when(~F.col("_doc.valid"), F.lit(REASON_INVALID_JSON)).alias("reason"),
        )
    resolved = keep(_resolve_entries(entries.join(verdicts, "payload_id", "left"), across_indexes))
    summary = summarize_runs(runs, resolved)
    if ev is None:
        empty = docs.sparkSession.createDataFrame([], RAW_SCHEMA)
        return IngestPlan(resolved, empty, empty, summary)
    written = resolved.where(F.col("outcome") == "written").select("payload_id").distinct()
    accepted = ev.records.join(written, "payload_id", "left_semi").select(*RAW_NAMES, "run_date", "request_symbol")
    failed = resolved.where(F.col("outcome") == "failed").select("payload_id").distinct()
    quarantined = ev.records.join(failed, "payload_id", "left_semi").select(
        "payload_id", "run_date", "index_name", "request_symbol", "position", *RAW_NAMES, "reason"
    )
    # A document that isn't JSON has no records; it is quarantined as one row without them.
    types = {f.name: f.dataType for f in quarantined.schema.fields}
    unreadable = ev.verdicts.where(F.col("invalid")).join(failed, "payload_id", "left_semi").select(
        *[F.col(c) if c in ("payload_id", "run_date", "index_name", "request_symbol", "reason") else F.lit(None).cast(t).alias(c)
          for c, t in types.items()]
    )
    quarantined = quarantined.unionByName(unreadable)
    return IngestPlan(resolved, accepted, quarantined, summary)


def _resolve_entries(entries: DataFrame, across_indexes: bool) -> DataFrame:
    """Final outcome per entry: skipped, failed, empty or written."""
    keys = ["run_date", "symbol"] if across_indexes else ["run_date", "index_name", "symbol"]
    earlier = Window.partitionBy(*keys).orderBy("run_order", "position").rowsBetween(Window.unboundedPreceding, -1)
    own = F.coalesce(F.col("outcome"), F.lit("empty"))
    written_before = F.coalesce(F.max((own == "written").cast("int")).over(earlier), F.lit(0)) == 1
    return entries.withColumn(
        "outcome",
        F.when(F.col("ledger_done") | written_before, F.lit("skipped")).otherwise(own),
    ).select(
        "run_date", "index_name", "run_order", "position", "symbol", "payload_id", "outcome", "reason",
        F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept"),
    )


def summarize_runs(runs: DataFrame, resolved: DataFrame) -> DataFrame:
    """One summary row per run; a run without constituents has status 'failed'."""
    o = F.col("outcome")
    per_run = resolved.groupBy("run_date", "index_name").agg(
        F.count(F.lit(1)).alias("symbols_total"),
        F.count_if(o == "skipped").alias("symbols_skipped"),
        F.count_if(o == "failed").alias("symbols_failed"),
        F.sum(F.when(o != "skipped", F.col("rows_read")).otherwise(0)).alias("rows_read"),
        F.sum(F.when(o == "written", F.col("rows_read")).otherwise(0)).alias("rows_written"),
        F.sum(F.when(o == "written", F.col("rows_kept")).otherwise(0)).alias("rows_stored"),
    )
    out = runs.select("run_date", "index_name").join(per_run, ["run_date", "index_name"], "left")
    counts = ["symbols_total", "symbols_skipped", "symbols_failed", "rows_read", "rows_written", "rows_stored"]
    out = out.select(
        "run_date",
        F.col("index_name").alias("index"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )
    return out.withColumn(
        "status",
        F.when(F.col("symbols_total") == 0, F.lit("failed"))
        .when(F.col("symbols_failed") > 0, F.lit("partial"))
        .otherwise(F.lit("success")),
    ).select(*RUN_SUMMARY_COLUMNS)


def outcome_per_symbol(entries: DataFrame) -> DataFrame:
    """One row per distinct constituent symbol: the outcome of its first entry.

    rows_stored is the number of kept records for a written symbol, else 0.
    """
    first = F.min(F.struct("run_order", "position", "outcome", "rows_kept"))
    return entries.groupBy("symbol").agg(first.alias("_f")).select(
        "symbol",
        F.col("_f.outcome").alias("outcome"),
        F.when(F.col("_f.outcome") == "written", F.col("_f.rows_kept")).otherwise(F.lit(0)).cast("bigint").alias("rows_stored"),
    )


# Mapped feed keys; a pair counts as present when either name appears, and is
# reported under its first name when missing.
MAPPED_KEY_GROUPS: list[tuple[str, ...]] = [
    *FEED_TEXT_KEYS.values(),
    *[(k,) for k in FEED_DOUBLE_KEYS.values()],
    *[(k,) for k in FEED_LONG_KEYS.values()],
]


def feed_key_drift(history_payloads: DataFrame) -> DataFrame:
    """Per document: keys no mapping knows, and mapped keys no record carries.

    Only valid documents with a non-empty data array are judged.  The key set
    of one document is bounded by the feed's vocabulary, so it is collected
    per document.
    """
    keys = P.record_keys(history_payloads).groupBy("payload_id").agg(F.collect_set("key").alias("_keys"))
    known = F.array(*[F.lit(k) for k in FEED_KEYS])
    unknown = F.array_sort(F.array_except("_keys", known))
    missing = F.array_compact(
        F.array(
            *[
                F.when(~F.arrays_overlap("_keys", F.array(*[F.lit(k) for k in group])), F.lit(group[0]))
                for group in MAPPED_KEY_GROUPS
            ]
        )
    )
    out = keys.select("payload_id", unknown.alias("unknown_keys"), F.array_sort(missing).alias("missing_keys"))
    return out.where((F.size("unknown_keys") > 0) | (F.size("missing_keys") > 0))
