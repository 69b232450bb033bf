"""Live aggregates over the trades table as it is stored.

No watermark is set: every trade counts, however late, so the state holds
one row per group for all of history.  Changed groups are written after
each micro-batch to a change log partitioned by batch id; a batch that
runs again adds nothing, and the current value of a group is its row
from the newest batch.  From time to time the current values are written as a
snapshot, so a reader needs the newest snapshot and the batches since.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.numbers import nearest_double_quotient
from tickflow.functions.time import minute_of
from tickflow.sources import tables as tb


#: Micro-batches from one snapshot to the next, and the snapshots' folder beside the batches.
SNAPSHOT_EVERY, SNAPSHOTS = 32, "snapshots"


def _start(df: DataFrame, path: str, checkpoint: str, mode: str, trigger: dict | None,
           keys: list[str] | None = None) -> StreamingQuery:
    """Write every micro-batch to the change log at ``path``; with ``keys``, also its snapshots."""
    def write(batch: DataFrame, batch_id: int) -> None:
        tb.write_batch(batch, path, batch_id)
        if keys and (batch_id + 1) % SNAPSHOT_EVERY == 0:
            compact(batch.sparkSession, path, keys)

    return (df.writeStream.outputMode(mode).foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def compact(spark: SparkSession, path: str, keys: list[str]) -> None:
    """Write the current value of every group as a snapshot; one that is cut off never counts."""
    tb.write_batch(read_current(spark, path, keys), os.path.join(path, SNAPSHOTS), max(tb.finished_batches(spark, path)))


def read_current(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current value of every group in a change log: its row from the newest batch.

    Reads the newest snapshot, if there is one, and the batches after it.
    """
    snapshots = tb.finished_batches(spark, os.path.join(path, SNAPSHOTS))
    newest = max(snapshots, default=-1)
    parts = [spark.read.parquet(snapshots[newest]).withColumn("batch", F.lit(newest).cast("long"))] if snapshots else []
    if not snapshots or max(tb.finished_batches(spark, path)) > newest:
        parts.append(tb.read_log(spark, path, after=newest))
    log = reduce(DataFrame.unionByName, parts)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    newest = F.max_by(F.struct(*values), F.col("batch")).alias("v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def summary(trades: DataFrame) -> DataFrame:
    """Latest trade, VWAP and price range per symbol, as one running aggregate."""
    agg = trades.groupBy("symbol").agg(
        F.max(F.struct("ingested_at", "id", "price", "volume")).alias("latest"),
        F.sum(F.col("price") * F.col("volume")).alias("notional"),
        F.sum("volume").alias("total_volume"),
        F.count(F.lit(1)).alias("trade_count"),
        F.min("price").alias("low"),
        F.max("price").alias("high"))
    return agg.select(
        "symbol", F.col("latest.price").alias("latest_price"),
        F.col("latest.volume").alias("latest_volume"), F.col("latest.ingested_at").alias("latest_at"),
        nearest_double_quotient(F.col("notional"), F.col("total_volume")).alias("vwap"),
        "total_volume", "trade_count", "low", "high", (F.col("high") - F.col("low")).alias("spread"))


def live_summary(trades: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish the full per-symbol summary after each micro-batch (complete mode)."""
    return _start(summary(trades), path, checkpoint, "complete", trigger)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The summary published by the newest micro-batch."""
    return tb.read_log(spark, path, after=max(tb.finished_batches(spark, path)) - 1).drop("batch")


def minute_volume(trades: DataFrame) -> DataFrame:
    return trades.groupBy("symbol", minute_of(F.col("ingested_at")).alias("minute")).agg(
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("trade_count"))


def live_volume(trades: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the per-minute volume of every changed (symbol, minute) after each batch."""
    return _start(minute_volume(trades), path, checkpoint, "update", trigger, ["symbol", "minute"])


def sliding_vwap(trades: DataFrame, length: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    win = F.window("ingested_at", length, slide)
    agg = trades.groupBy("symbol", win.alias("w")).agg(
        F.sum(F.col("price") * F.col("volume")).alias("notional"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("trades"))
    return agg.select("symbol", F.col("w.start").alias("window_start"),
                      nearest_double_quotient(F.col("notional"), F.col("volume")).alias("vwap"),
                      "volume", "trades")


def live_sliding_vwap(trades: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return _start(sliding_vwap(trades), path, checkpoint, "update", trigger, ["symbol", "window_start"])


def ohlc_bars(trades: DataFrame) -> DataFrame:
    order = F.struct("ingested_at", "id")
    return trades.groupBy("symbol", minute_of(F.col("ingested_at")).alias("minute")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.max_by("price", order).alias("close"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("trades"))


def live_ohlc_bars(trades: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write every changed one-minute bar after each micro-batch."""
    return _start(ohlc_bars(trades), path, checkpoint, "update", trigger, ["symbol", "minute"])
