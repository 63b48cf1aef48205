"""Reading text tables, writing intermediate ones, and mapping Arrow batches."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_workspace
from tidemark.sources.tables import read_table

__all__ = ["if_small", "map_batches", "one_each", "read_table", "release_memory", "slices", "stored"]

#: Rows of two numbers up to which a table is sent to every task instead of shuffling the other side of its join.
SMALL_ROWS = 1_000_000


def stored(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write `df` to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it was running, not
    the stages before them.  Parquet keeps column pruning and filters working
    for whoever reads the table next.
    """
    spark: SparkSession = df.sparkSession
    path = f"{new_workspace(spark, label)}/data"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def if_small(df: DataFrame) -> DataFrame:
    """Mark a written table of a few numbers a row for broadcast if its row count allows it."""
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def one_each(df: DataFrame, key: str, repeated: DataFrame) -> DataFrame:
    """One row of `df` for each key; `repeated` is a written table of all keys that may occur more than once.

    If they are few, only their rows are shuffled.
    """
    if repeated.count() > SMALL_ROWS:
        return df.dropDuplicates([key])
    repeated = F.broadcast(repeated)
    return df.join(repeated, key, "left_anti").union(df.join(repeated, key, "left_semi").dropDuplicates([key]))


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply `function` to every Arrow batch of every partition."""

    def run(batches):
        for batch in batches:
            yield from function(batch)

    return df.mapInArrow(run, schema)


def release_memory() -> None:
    """Give memory that this process no longer uses back to the machine.

    Spark keeps a Python worker for the tasks of later stages.  What its
    allocators keep of an earlier stage would add to what the next one needs.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
        if trim:
            trim(0)


def slices(batch: pa.RecordBatch, column: str, limit_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about `limit_bytes` of `column` each.

    A row larger than the limit makes a run of its own, so memory follows the
    longest text, not the number of rows Spark puts in a batch.
    """
    start = held = 0
    lengths = batch.column(column)
    sizes = pc.fill_null(pc.binary_length(lengths), 0).to_pylist()
    for i, size in enumerate(sizes):
        if held and held + size > limit_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)
