"""A trade topic kept in files: batches of keyed messages with offsets, as a broker would give them."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow import schemas
from tickflow.operators.frames import to_messages
from tickflow.sources import tables as tb

PARTITIONS = 12
#: Frames whose messages are numbered together, so that a busy partition is numbered in many tasks.
STRETCH = 50_000
#: Folder beside the batches that notes where every partition ends after a batch.
ENDS = "ends"
_ENDS = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("next_offset", T.LongType())])


def topic_partition(key: Column, partitions: int = PARTITIONS) -> Column:
    """Topic partition of a message key; null keys go to partition 0."""
    return F.coalesce(F.pmod(F.xxhash64(key), F.lit(partitions)), F.lit(0)).cast("int")


def with_offsets(placed: DataFrame, stretch: Column, order: list[str], begins: DataFrame) -> DataFrame:
    """Number the messages of every ``partition`` without gaps, in ``order``, from its ``next_offset`` in ``begins`` or 0.

    ``stretch`` must not fall in that order.  Each stretch is numbered in a
    task of its own, from the counts of those before it.
    """
    dealt = placed.withColumn("_stretch", stretch)
    earlier = Window.partitionBy("partition").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("partition", "_stretch").agg(F.count(F.lit(1)).alias("n"))
              .join(begins, "partition", "left")
              .select("partition", "_stretch", (F.coalesce("next_offset", F.lit(0))
                                                + F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("_start")))
    place = F.row_number().over(Window.partitionBy("partition", "_stretch").orderBy(*order))
    return (dealt.withColumn("_place", place).join(starts, ["partition", "_stretch"])
            .withColumn("offset", F.col("_start") + F.col("_place") - 1).drop("_stretch", "_place", "_start"))


def next_offsets(spark: SparkSession, path: str) -> DataFrame:
    """The next free offset of every partition that holds records.

    It is noted once per batch, so an append does not read the whole topic.
    Batches that a stop left without a note are looked through here.
    """
    notes = os.path.join(path, ENDS)
    batches, noted = tb.finished_batches(spark, path), tb.finished_batches(spark, notes)
    if not batches:
        return spark.createDataFrame([], _ENDS)
    newest, last = max(batches), max(noted, default=-1)
    if newest > last:
        records = spark.read.schema(schemas.TOPIC_RECORDS).parquet(*[f for b, f in batches.items() if b > last])
        ends = records.select("partition", (F.col("offset") + 1).alias("next_offset"))
        if noted:
            ends = ends.union(spark.read.schema(_ENDS).parquet(noted[last]))
        tb.write_batch(ends.groupBy("partition").agg(F.max("next_offset").alias("next_offset")), notes, newest)
        noted = tb.finished_batches(spark, notes)
    return spark.read.schema(_ENDS).parquet(noted[newest])


def append(messages: DataFrame, path: str, batch_id: int) -> bool:
    """Append published messages to the topic at ``path`` as one batch.

    Every message gets a partition by its key, the next offset there in order
    of frame and element, and the time of the append.  Offsets have no gaps.
    A batch that is already there is skipped, and one that was cut off is
    written again.  A topic has one writer, and its batches come in order.
    Returns whether the batch was written.
    """
    spark = messages.sparkSession
    batches = tb.finished_batches(spark, path)
    if batch_id in batches:
        return False
    if batches and batch_id < max(batches):
        raise ValueError(f"batch {batch_id} comes after batch {max(batches)}")
    # Kept while they are counted and then numbered, so that the frames are parsed once.
    placed = messages.withColumn("partition", topic_partition(F.col("key"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        numbered = with_offsets(placed, F.coalesce(F.floor(F.col("frame_no") / STRETCH), F.lit(-1)), ["frame_no", "elem_index"],
                                next_offsets(spark, path))
        return tb.write_batch(numbered.select("partition", "offset", *messages.columns, F.current_timestamp().alias("appended_at")), path, batch_id)
    finally:
        placed.unpersist()


def republish(trades: DataFrame, path: str, partitions: int = 5) -> None:
    """Publish stored trades to a new topic at ``path``, in order of ingest, with the trade's ``id`` beside each record."""
    day = F.floor(F.unix_micros("ingested_at") / 86_400_000_000)
    placed = trades.withColumn("partition", topic_partition(F.col("symbol"), partitions))
    numbered = with_offsets(placed, day, ["ingested_at", "id"], trades.sparkSession.createDataFrame([], _ENDS))
    messages = to_messages(numbered.withColumnRenamed("trade_ts", "vendor_ts"))
    tb.write_batch(messages.select("id", "partition", "offset", "key", "value", F.current_timestamp().alias("appended_at")), path, 0)


def read(spark: SparkSession, path: str) -> DataFrame:
    """All records of the topic at ``path``."""
    return tb.read_batches(spark, path, schemas.TOPIC_RECORDS)
