"""The raw lake and its load into the raw table.

Accepted rows are written as Snappy Parquet partitioned by run date and
requested symbol; a rerun replaces only its own partitions.  A load appends
one run date's files to the raw table, taking each file version (path, size,
modification time) once, and records what it took in the load history.

A load is a numbered batch with a folder in each table it writes: first the
list of files it takes, then their rows, then their history entries.  If it is
stopped in between, the next load finds a list without history entries and
writes the same folders again, so nothing is loaded twice or left out.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import RAW_NAMES, RAW_SCHEMA
from tidemark.sources.tables import numbered, read_stored

LAKE_PARTITIONS = ["run_date", "request_symbol"]
# Schema of the lake as read back: the raw columns plus the partition columns,
# which are declared so that a symbol such as "007" is never read as a number.
LAKE_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [T.StructField("run_date", T.DateType()), T.StructField("request_symbol", T.StringType())]
)
FILE_VERSION = ["file_path", "size_bytes", "modified_at"]
LOAD_HISTORY_SCHEMA = (
    "entry_id bigint, file_path string, size_bytes bigint, modified_at timestamp, "
    "load_id string, loaded_at timestamp, rows_loaded bigint"
)
LISTING_SCHEMA = "file_path string, run_date date, symbol string, size_bytes bigint, modified_at timestamp, row_count bigint"


def write_raw_partitions(accepted: DataFrame, lake_root: str) -> None:
    """Write accepted rows under run_date=/request_symbol= folders.

    Dynamic partition overwrite replaces exactly the partitions present in
    the input; empty input writes nothing.  The repartition puts each
    partition's rows in one task, so a partition is one file.
    """
    (
        accepted.select(*RAW_NAMES, *LAKE_PARTITIONS)
        .repartition(*LAKE_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(*LAKE_PARTITIONS)
        .parquet(lake_root)
    )


def rewrite_run_date(accepted: DataFrame, lake_root: str, run_date: _dt.date) -> None:
    """Replace the whole folder of a run date by that date's accepted rows, which may be none."""
    (
        accepted.select(*RAW_NAMES, "request_symbol")
        .repartition("request_symbol")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("compression", "snappy")
        .partitionBy("request_symbol")
        .parquet(f"{lake_root}/run_date={run_date}")
    )


def read_lake(spark: SparkSession, lake_root: str, run_dates: list[_dt.date] | None = None) -> DataFrame | None:
    """The lake with declared types (missing optional columns read as NULL).

    With `run_dates`, only their folders are listed; None if there are none.
    """
    if run_dates is None:
        return spark.read.schema(LAKE_SCHEMA).parquet(lake_root)
    folders = ",".join(sorted(f"{d}" for d in set(run_dates)))
    return read_stored(spark, f"{lake_root}/run_date={{{folders}}}", LAKE_SCHEMA, base_path=lake_root)


def lake_partition_counts(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows per (run_date, request symbol) folder."""
    return read_lake(spark, lake_root).groupBy("run_date", F.col("request_symbol").alias("symbol")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def lake_files_of(
    spark: SparkSession, lake_root: str, run_dates: list[_dt.date] | None = None
) -> DataFrame:
    """Listing of lake files: path, run date, symbol, size, modification time and rows.

    Only the folders of `run_dates` are listed and read.
    """
    lake = read_lake(spark, lake_root, run_dates)
    if lake is None:
        return spark.createDataFrame([], LISTING_SCHEMA)
    return lake.groupBy(
        F.col("_metadata.file_path").alias("file_path"),
        "run_date",
        F.col("request_symbol").alias("symbol"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    ).agg(F.count(F.lit(1)).alias("row_count"))


def read_lake_partition(spark: SparkSession, lake_root: str, run_date: _dt.date) -> DataFrame:
    """The 19 raw columns of every lake row under one run date."""
    lake = read_lake(spark, lake_root, [run_date])
    return spark.createDataFrame([], RAW_SCHEMA) if lake is None else lake.select(*RAW_NAMES)


# -- listings -----------------------------------------------------------------

def new_files(lake_files: DataFrame, load_history: DataFrame) -> DataFrame:
    """Lake files whose exact version (path, size, time) no earlier load took."""
    return lake_files.join(load_history.select(*FILE_VERSION), FILE_VERSION, "left_anti")


def load_summary(lake_files: DataFrame, load_history: DataFrame) -> DataFrame:
    """Per run date of the lake: files and rows a load would take, 0 when none."""
    taken = new_files(lake_files, load_history).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("files_loaded"), F.sum("row_count").alias("rows_loaded")
    )
    return lake_files.select("run_date").distinct().join(taken, "run_date", "left").select(
        "run_date",
        F.coalesce("files_loaded", F.lit(0)).cast("bigint").alias("files_loaded"),
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
    )


def reconcile(lake_files: DataFrame, load_history: DataFrame) -> DataFrame:
    """State of every lake file against the load history, plus history-only paths.

    loaded (one matching entry), loaded_twice (two or more), stale (entries
    only for another version of the path), unloaded (no entry for the path),
    orphan (entries for a path no longer in the lake).
    """
    matches = load_history.groupBy(*FILE_VERSION).agg(
        F.count(F.lit(1)).alias("matching_entries"), F.sum("rows_loaded").alias("rows_loaded")
    )
    by_path = load_history.groupBy("file_path").agg(F.count(F.lit(1)).alias("_path_entries"))
    lake = (
        lake_files.join(matches, FILE_VERSION, "left")
        .join(by_path, "file_path", "left")
        .select(
            "file_path",
            F.when(F.col("matching_entries") >= 2, "loaded_twice")
            .when(F.col("matching_entries") == 1, "loaded")
            .when(F.col("_path_entries").isNotNull(), "stale")
            .otherwise("unloaded")
            .alias("state"),
            F.coalesce("matching_entries", F.lit(0)).cast("bigint").alias("matching_entries"),
            F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
            F.col("row_count").cast("bigint").alias("row_count"),
        )
    )
    orphans = by_path.join(lake_files.select("file_path"), "file_path", "left_anti").select(
        "file_path",
        F.lit("orphan").alias("state"),
        F.lit(0).cast("bigint").alias("matching_entries"),
        F.lit(0).cast("bigint").alias("rows_loaded"),
        F.lit(None).cast("bigint").alias("row_count"),
    )
    return lake.unionByName(orphans)


# -- the load -----------------------------------------------------------------

def load_run(
    spark: SparkSession,
    lake_root: str,
    raw_table: str,
    history_table: str,
    run_dates: _dt.date | list[_dt.date],
    load_id: str,
    loaded_at: _dt.datetime,
    seed_history: DataFrame | None = None,
) -> DataFrame:
    """Append the new lake files of one or more run dates to the raw table and record them.

    Columns match by name ignoring case; a missing optional column is NULL.
    An unreadable file fails the append job, which then commits nothing;
    source files are never touched.  Earlier loads that were stopped are
    finished first.  Returns the files taken (empty when there are none).
    """
    dates = [run_dates] if isinstance(run_dates, _dt.date) else list(run_dates)
    finish_loads(spark, lake_root, raw_table, history_table, loaded_at)
    history = _read_history(spark, history_table, seed_history)
    batch = f"load-{uuid.uuid4().hex}"
    pending = f"{_batches(history_table)}/batch={batch}"
    new_files(lake_files_of(spark, lake_root, dates), history).withColumn("load_id", F.lit(load_id)).write.parquet(pending)
    taken = spark.read.schema(f"{LISTING_SCHEMA}, load_id string").parquet(pending)
    if not taken.isEmpty():
        _load_batch(spark, lake_root, raw_table, history_table, batch, taken, history, loaded_at)
    return taken


def finish_loads(
    spark: SparkSession, lake_root: str, raw_table: str, history_table: str, loaded_at: _dt.datetime
) -> None:
    """Repeat the loads that were stopped before their files were recorded.

    A file that was rewritten since is left to the next load, which finds its
    new version.
    """
    listed = read_stored(spark, _batches(history_table), f"{LISTING_SCHEMA}, load_id string, batch string")
    if listed is None:
        return
    own = read_stored(spark, history_table, f"{LOAD_HISTORY_SCHEMA}, batch string")
    open_loads = listed if own is None else listed.join(own.select("batch").distinct(), "batch", "left_anti")
    for (batch,) in open_loads.select("batch").distinct().collect():  # one for each stopped load
        taken = listed.where(F.col("batch") == batch).drop("batch")
        dates = [d for (d,) in taken.select("run_date").distinct().collect()]
        taken = taken.join(lake_files_of(spark, lake_root, dates).select(*FILE_VERSION), FILE_VERSION, "left_semi")
        _load_batch(spark, lake_root, raw_table, history_table, batch, taken, _read_history(spark, history_table, None), loaded_at)


def _batches(history_table: str) -> str:
    return f"{history_table}_batches"


def _load_batch(
    spark: SparkSession, lake_root: str, raw_table: str, history_table: str, batch: str, taken: DataFrame, history: DataFrame, loaded_at: _dt.datetime
) -> None:
    """Write the rows of a batch's files, then their history entries; both replace what an earlier attempt left."""
    dates = [d for (d,) in taken.select("run_date").distinct().collect()]
    lake = read_lake(spark, lake_root, dates)
    if lake is None:
        return
    files = taken.select(F.col("file_path").alias("_file"))
    rows = lake.select(*RAW_NAMES, F.col("_metadata.file_path").alias("_file")).join(files, "_file", "left_semi")
    rows.select(*RAW_NAMES).write.mode("overwrite").parquet(f"{raw_table}/batch={batch}")
    start = history.agg(F.coalesce(F.max("entry_id"), F.lit(0))).scalar()
    entries = numbered(taken, "run_date", ["file_path"], start).select(
        F.col("number").alias("entry_id"),
        "file_path", "size_bytes", "modified_at", "load_id",
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        F.col("row_count").alias("rows_loaded"),
    )
    entries.write.mode("overwrite").parquet(f"{history_table}/batch={batch}")


def _read_history(spark: SparkSession, history_table: str, seed: DataFrame | None) -> DataFrame:
    columns = [c.split()[0] for c in LOAD_HISTORY_SCHEMA.split(", ")]
    own = read_stored(spark, history_table, f"{LOAD_HISTORY_SCHEMA}, batch string")
    frames = [df.select(*columns) for df in (own, seed) if df is not None]
    return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], LOAD_HISTORY_SCHEMA)
