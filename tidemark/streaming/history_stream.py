"""Ingest price-history documents as a stream of landed files.

Each micro-batch lands its documents in a table partitioned by run date,
then re-plans the ingest of the run dates it touched from every document
landed for them so far.  The outputs (accepted rows, lake partitions and
ledger marks) are replaced per run date, so a micro-batch replayed after a
failure, or a document that arrives late, changes nothing but its own run
dates.  Progress lives in the stream's checkpoint: a restart resumes with
the first unprocessed file and never processes a file twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ingest as I
from tidemark.plans.jobs import ingest_runs
from tidemark.sources import lake as L

HISTORY_PAYLOAD_SCHEMA = (
    "payload_id bigint, run_date date, index_name string, request_symbol string, "
    "landed_at timestamp, body string"
)
ACCEPTED_PARTITIONS = ["run_date"]


class LandedHistoryStream:
    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        index_payloads: DataFrame,
        fetch_ledger: DataFrame,
        workspace: str,
        base_time: Column,
        prefix: str = "refresh",
        max_files_per_trigger: int | None = None,
    ) -> None:
        self.spark = spark
        self.landing_dir = landing_dir
        self.index_payloads = index_payloads
        self.fetch_ledger = fetch_ledger
        self.ws = workspace.rstrip("/")
        self.base_time = base_time
        self.prefix = prefix
        self.max_files_per_trigger = max_files_per_trigger

    # folders
    @property
    def landed(self) -> str:
        return f"{self.ws}/landed"

    @property
    def accepted(self) -> str:
        return f"{self.ws}/accepted"

    @property
    def lake(self) -> str:
        return f"{self.ws}/lake"

    @property
    def marks(self) -> str:
        return f"{self.ws}/ledger"

    @property
    def checkpoint(self) -> str:
        return f"{self.ws}/_stream_checkpoint"

    def run_available(self) -> None:
        """Process every landed file not yet processed, then stop."""
        reader = self.spark.readStream.schema(HISTORY_PAYLOAD_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        query = (
            reader.parquet(self.landing_dir)
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").partitionBy("run_date").parquet(self.landed)
        dates = batch.select("run_date").distinct().checkpoint()
        if dates.isEmpty():
            return
        landed = (
            self.spark.read.schema(HISTORY_PAYLOAD_SCHEMA).parquet(self.landed)
            .join(dates, "run_date", "left_semi")
            .dropDuplicates(["payload_id"])
        )
        runs = ingest_runs(self.index_payloads, dates, self.base_time, self.prefix).drop("step")
        sources = I.IngestSources(self.index_payloads, landed, self.fetch_ledger)
        plan = I.plan_ingest(sources, runs, across_indexes=True, materialize=lambda df: df.checkpoint())
        accepted = plan.accepted
        # Data first: lake partitions and accepted rows, then ledger marks.
        L.write_raw_partitions(accepted, self.lake)
        (
            accepted.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*ACCEPTED_PARTITIONS)
            .parquet(self.accepted)
        )
        marks = plan.entries.where(F.col("outcome") == "written").select(
            "run_date", "symbol", "index_name", "run_order", "position",
            F.lit("done").alias("status"),
            F.concat(F.lit(self.lake + "/run_date="), F.col("run_date").cast("string"),
                     F.lit("/request_symbol="), F.col("symbol")).alias("location"),
        )
        marks.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(
            self.marks
        )
        self._withdraw(accepted, marks, dates)

    def _withdraw(self, accepted: DataFrame, marks: DataFrame, dates: DataFrame) -> None:
        """Rewrite the touched run dates that still hold a symbol without accepted rows.

        A dynamic overwrite replaces only partitions that have new rows, so a
        symbol whose newer document failed would keep those of the older one.
        The lake comes last: if the batch stops before, its replay finds the
        same run dates again.
        """
        held = L.read_lake(self.spark, self.lake).join(dates, "run_date", "left_semi").select(*L.LAKE_PARTITIONS)
        stale = held.distinct().join(accepted, L.LAKE_PARTITIONS, "left_anti").select("run_date").distinct()
        for (day,) in stale.collect():  # at most the run dates of one micro-batch
            rows = accepted.where(F.col("run_date") == F.lit(day))
            rows.drop("run_date").write.mode("overwrite").parquet(f"{self.accepted}/run_date={day}")
            marks.where(F.col("run_date") == F.lit(day)).drop("run_date").write.mode("overwrite").parquet(
                f"{self.marks}/run_date={day}"
            )
            L.rewrite_run_date(rows, self.lake, day)

    def result(self) -> DataFrame:
        """Accepted rows of every run date processed so far."""
        accepted = self.spark.read.schema(L.LAKE_SCHEMA).parquet(self.accepted)
        return accepted.select(*L.RAW_NAMES, "run_date", "request_symbol")
