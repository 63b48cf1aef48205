"""A Parquet table laid out by partition columns, with partition-scoped rewrites.

Writes use a REBALANCE on the partition columns: adaptive execution then
splits an oversized partition across tasks and merges small ones, so each
output folder gets a few well-sized files whatever the data volume.  Rows are
sorted within each file by the clustering columns so that row-group
statistics skip data for symbol and date filters.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import FACT_KEY


class PartitionedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_cols: list[str],
        cluster_cols: list[str] | None = None,
        schema: T.StructType | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_cols = list(partition_cols)
        self.cluster_cols = list(cluster_cols or [])
        self.schema = schema

    def exists(self) -> bool:
        try:
            self.spark.read.parquet(self.path).schema
            return True
        except AnalysisException as e:
            if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return False

    def read(self) -> DataFrame:
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        df = reader.parquet(self.path)
        if self.schema is not None:
            df = df.select(*self.schema.fieldNames())
        return df

    def _prepare(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *self.partition_cols).sortWithinPartitions(
            *self.partition_cols, *self.cluster_cols
        )

    def replace(self, df: DataFrame) -> None:
        """Rebuild the whole table."""
        (
            self._prepare(df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*self.partition_cols)
            .parquet(self.path)
        )

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Replace exactly the partitions present in df; others stay untouched."""
        (
            self._prepare(df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_cols)
            .parquet(self.path)
        )

    def append(self, df: DataFrame) -> None:
        self._prepare(df).write.mode("append").partitionBy(*self.partition_cols).parquet(self.path)

    def merge(self, source: DataFrame, staging_path: str, keys: list[str] = FACT_KEY) -> int:
        """Upsert source rows by key, rewriting only partitions that hold a source key.

        The new content of each touched partition is staged first, because a
        Parquet folder cannot be overwritten while it is being read; the
        staged partitions then replace the live ones.  Assumes one writer;
        every step can be repeated.  Returns the number of partitions
        rewritten.
        """
        if not self.exists():
            self.replace(source)
            return source.select(*self.partition_cols).distinct().count()
        touched = source.select(*self.partition_cols).distinct()
        live = self.read().join(touched, self.partition_cols, "left_semi")
        rebuilt = live.join(source.select(*keys), keys, "left_anti").unionByName(
            source.select(*live.columns)
        )
        stage = PartitionedTable(self.spark, staging_path, self.partition_cols, self.cluster_cols, self.schema)
        stage.replace(rebuilt)
        staged = stage.read()
        n = staged.select(*self.partition_cols).distinct().count()
        if n:
            self.overwrite_partitions(staged)
        return n

    def layout(self) -> DataFrame:
        """One row per partition read back: its rows and first and last date."""
        return self.read().groupBy(*self.partition_cols).agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
        )
