"""Access to the warehouse's Parquet tables by name under one root folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WAREHOUSE_TABLES = (
    "raw_prices",
    "history_payloads",
    "index_payloads",
    "fetch_ledger",
    "stock_attributes",
    "lake_files",
    "load_history",
    "corrected_payloads",
)

#: Rows of a table of keys and stamps up to which it is sent to every task of a join.
SMALL_ROWS = 200_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored as `<root>/<name>.parquet`."""
    return spark.read.parquet(table_path(root, name))


def read_stored(spark: SparkSession, path: str, schema: str | StructType, base_path: str | None = None) -> DataFrame | None:
    """A table that earlier runs may have written, or None if its folder doesn't exist.

    Only a missing folder counts as "not written yet".  Any other error, such
    as a damaged file or a storage failure, stops the job, so that stored data
    is never taken for absent and overwritten.  `base_path` is the table's
    folder where `path` names some of its partitions.
    """
    try:
        reader = spark.read.schema(schema)
        return (reader.option("basePath", base_path) if base_path else reader).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def if_small(df: DataFrame) -> DataFrame:
    """Mark a table of few, short columns for broadcast if its row count allows it.

    The other side of the join, such as whole documents, is then not shuffled.
    """
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def numbered(df: DataFrame, group: str, order: list[str], start: Column) -> DataFrame:
    """`df` with `number`: its rows in the order of `group`, then `order`, counted on from `start`.

    Each group is numbered by itself, after as many rows as the groups before
    it have; only the counts, one for each group, meet in one task.
    """
    before = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(group, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.join(offsets, group).withColumn("number", (start + F.col("_before") + within).cast("bigint")).drop("_before")
