"""Stored tables as Parquet folders or files.

Tables are addressed by path.  ``read_*`` functions always apply the
table's explicit schema.  Writers store timestamps as microseconds, which
keeps filter pushdown on time columns.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow import schemas

#: Folder beside a table's batches that notes which keys a batch states anew.
RESTATED = "restated"


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_trades(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "trades"), schemas.TRADES)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "alerts"), schemas.ALERTS)


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "topic_records"), schemas.TOPIC_RECORDS)


def read_frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "feed_frames"), schemas.FEED_FRAMES)


def read_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "watchlist"), schemas.WATCHLIST)


def finished_batches(spark: SparkSession, path: str, key: str = "batch") -> dict[int, str]:
    """Folder of one finished attempt for every batch stored at ``path``.

    Spark puts a ``_SUCCESS`` file into a folder once all of a write's files
    are in place, so a write that was cut off never counts.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(path, f"{key}=*", "attempt=*", "_SUCCESS"))
    store = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    folders = sorted(str(f.getPath().getParent().toString()) for f in store.globStatus(jvm_path) or [])
    return {int(f.rsplit(f"{key}=", 1)[1].split("/")[0]): f for f in reversed(folders)}


def write_batch(df: DataFrame, path: str, batch_id: int, key: str = "batch") -> bool:
    """Write one batch so that writing it again adds nothing, wherever an earlier write stopped.

    Every attempt gets a folder of its own, and readers take one finished
    attempt of each batch.  A batch that has one is skipped.  Nothing is ever
    deleted or replaced.  Returns whether the batch was written.
    """
    if int(batch_id) in finished_batches(df.sparkSession, path, key):
        return False
    df.write.parquet(os.path.join(path, f"{key}={int(batch_id)}", f"attempt=a{uuid.uuid4().hex}"))
    return True


def read_log(spark: SparkSession, path: str, schema: T.StructType | None = None, after: int = -1) -> DataFrame:
    """All finished batches past ``after`` of a table written by ``write_batch``, with their number in ``batch``."""
    folders = [folder for batch, folder in finished_batches(spark, path).items() if batch > after]
    if not folders and schema is not None:
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("long"))
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))
    return reader.parquet(*folders).drop("attempt")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by ``write_batch``; it is empty, with its schema, before the first batch."""
    return read_log(spark, path, schema).drop("batch")


def restate(keys: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Note the keys whose rows batch ``batch_id`` will state anew, and return the note as stored."""
    notes = os.path.join(path, RESTATED)
    write_batch(keys, notes, batch_id)
    return keys.sparkSession.read.schema(keys.schema).parquet(finished_batches(keys.sparkSession, notes)[batch_id])


def read_restated(spark: SparkSession, path: str, schema: T.StructType, key: str) -> DataFrame:
    """Read a table whose batches may state a key anew: rows of the key's earlier batches then no longer count.

    A note counts once its own batch is finished, so after a stop between
    the two the earlier rows still stand.
    """
    if not finished_batches(spark, os.path.join(path, RESTATED)):
        return read_batches(spark, path, schema)
    newest = max(finished_batches(spark, path), default=-1)
    since = (read_log(spark, os.path.join(path, RESTATED), T.StructType([schema[key]]))
             .where(F.col("batch") <= newest).groupBy(key).agg(F.max("batch").alias("_since")))
    return (read_log(spark, path, schema).join(since, key, "left")
            .where(F.col("_since").isNull() | (F.col("batch") >= F.col("_since"))).select(schema.names))


def spread(df: DataFrame, *keys: str, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over the cluster when it has fewer partitions than cores.

    A small table stored as one Parquet row group is read by one task, and
    everything before the first shuffle (JSON parsing above all) would run
    there.  Rows are hashed on ``keys``, which is deterministic on retry and
    leaves them partitioned for a later grouping on the same keys (the
    record key of a topic, for instance).  Large inputs already arrive in
    many splits and are returned unchanged, so no shuffle is added where the
    scan is parallel.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)
