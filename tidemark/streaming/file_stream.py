"""Load new lake files into the raw table as a stream of file-listing records.

The stream's source is a folder where the lake's file listing lands (one
record per written file: path, run date, symbol, size, modification time,
rows), for instance from object-store notifications.  Each micro-batch
takes the file versions that no earlier load took (the given load history
plus what this stream took before) and, when a lake root is given, appends
their rows to the raw table.  Outputs are written per micro-batch id with
overwrite, so a replayed micro-batch rewrites the same folders instead of
loading twice; the stream's checkpoint makes a restart resume where it
stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import lake as L
from tidemark.sources.tables import read_stored

LISTING_SCHEMA = (
    "file_path string, run_date date, symbol string, size_bytes bigint, "
    "modified_at timestamp, row_count bigint"
)


class FileLoadStream:
    def __init__(
        self,
        spark: SparkSession,
        listing_dir: str,
        load_history: DataFrame,
        workspace: str,
        lake_root: str | None = None,
        max_files_per_trigger: int | None = None,
    ) -> None:
        self.spark = spark
        self.listing_dir = listing_dir
        self.load_history = load_history
        self.ws = workspace.rstrip("/")
        self.lake_root = lake_root
        self.max_files_per_trigger = max_files_per_trigger

    @property
    def taken_dir(self) -> str:
        return f"{self.ws}/taken"

    @property
    def raw_dir(self) -> str:
        return f"{self.ws}/raw"

    @property
    def checkpoint(self) -> str:
        return f"{self.ws}/_stream_checkpoint"

    def run_available(self) -> None:
        reader = self.spark.readStream.schema(LISTING_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        query = (
            reader.parquet(self.listing_dir)
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _taken_before(self, batch_id: int) -> DataFrame:
        own = read_stored(self.spark, self.taken_dir, LISTING_SCHEMA + ", batch_id bigint")
        if own is None:
            return self.load_history.select(*L.FILE_VERSION)
        earlier = own.where(F.col("batch_id") < batch_id).select(*L.FILE_VERSION)
        return self.load_history.select(*L.FILE_VERSION).unionByName(earlier)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        # A notification can be repeated; each file version is taken once.
        once = batch.dropDuplicates(list(L.FILE_VERSION))
        taken = L.new_files(once, self._taken_before(batch_id)).withColumn("batch_id", F.lit(batch_id))
        target = f"{self.taken_dir}/batch_id={batch_id}"
        taken.drop("batch_id").write.mode("overwrite").parquet(target)
        if self.lake_root is not None:
            files = self.spark.read.parquet(target).select(F.col("file_path").alias("_file"))
            rows = (
                L.read_lake(self.spark, self.lake_root)
                .select(*L.RAW_NAMES, F.col("_metadata.file_path").alias("_file"))
                .join(files, "_file", "left_semi")
                .select(*L.RAW_NAMES)
            )
            rows.write.mode("overwrite").parquet(f"{self.raw_dir}/batch_id={batch_id}")

    def taken(self) -> DataFrame:
        """Every file version this stream took, once each."""
        return self.spark.read.schema(LISTING_SCHEMA + ", batch_id bigint").parquet(self.taken_dir).drop("batch_id")
