"""Positions of a topic that a stream has already read, kept as ranges.

Offsets have few gaps, so ranges take next to no room where an entry for each
record would grow for ever.  They lie beside the checkpoint, one finished
version per micro-batch: a batch that runs again meets the same ranges as
before and passes on the same records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.sources import tables as tb

#: Offsets are looked up in stretches of a million, so that a busy partition is spread over many tasks.
STRETCH_BITS = 20
RANGES = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("stretch", T.LongType()),
    T.StructField("first", T.LongType()),
    T.StructField("last", T.LongType()),
])


def _before(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Ranges read by all earlier micro-batches."""
    versions = {b: f for b, f in tb.finished_batches(batch.sparkSession, path).items() if b < batch_id}
    if not versions:
        return batch.sparkSession.createDataFrame([], RANGES)
    return batch.sparkSession.read.schema(RANGES).parquet(versions[max(versions)])


def _positions(batch: DataFrame, *columns) -> DataFrame:
    return batch.select("partition", F.shiftright("offset", STRETCH_BITS).alias("stretch"),
                        F.col("offset").alias("first"), F.col("offset").alias("last"), *columns)


def unseen(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Records of a micro-batch that no earlier one brought, each position once."""
    old = _before(batch, path, batch_id).withColumn("record", F.lit(None).cast(batch.select(F.struct("*").alias("r")).schema["r"].dataType))
    rows = old.unionByName(_positions(batch, F.struct("*").alias("record")))
    order = Window.partitionBy("partition", "stretch").orderBy("first", F.col("record").isNotNull())
    # What any row before covers has been read, or is a copy within the batch.
    covered = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("covered", covered)
            .where(F.col("record").isNotNull() & (F.col("covered").isNull() | (F.col("covered") < F.col("first")))).select("record.*"))


def note(batch: DataFrame, path: str, batch_id: int) -> None:
    """Add a micro-batch's positions to the ranges; ranges that touch become one."""
    rows = _before(batch, path, batch_id).unionByName(_positions(batch))
    order = Window.partitionBy("partition", "stretch").orderBy("first")
    apart = F.col("first") > F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)) + 1
    numbered = rows.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn(
        "range", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = numbered.groupBy("partition", "stretch", "range").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    tb.write_batch(merged.drop("range"), path, batch_id)
