"""Standing tables: a topic and the tables loaded from it, in one folder that outlasts every run.

``<root>/topic`` holds what was published, ``<root>/trades`` and
``<root>/rejects`` what was loaded from it, and ``<root>/alerts`` the alerts
that it raised.  Each step takes up where the last finished one left off, so
any of them can stop at any time and be run again.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow import schemas
from tickflow.functions.messages import PRICE_SPIKE, VOLUME_SPIKE
from tickflow.operators import alerts as al
from tickflow.operators.frames import publish_feed_trades
from tickflow.operators.records import parse_messages
from tickflow.operators.trades import as_floats
from tickflow.operators.window import trailing_features
from tickflow.plans.batch import load_topic, store_alerts
from tickflow.session import fresh_dir, require_utc
from tickflow.sources import tables as tb
from tickflow.sources import topic
from tickflow.streaming.late import take_up
from tickflow.streaming.live import summary

#: Trades that the next batch's windows may reach back to.
TAIL = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("volume_literal", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])
ORDER = ["ingested_at", "partition", "offset"]


def publish(frames: DataFrame, watchlist: DataFrame, root: str, batch_id: int) -> bool:
    """Publish one batch of landed frames to the topic; returns whether it was new."""
    require_utc(frames.sparkSession)
    return topic.append(publish_feed_trades(frames, watchlist), os.path.join(root, "topic"), batch_id)


def load(spark: SparkSession, root: str) -> int:
    """Load all published batches that the tables do not hold yet; returns their number."""
    require_utc(spark)
    # Rejects are written last, so a batch that has them is complete.
    loaded = tb.finished_batches(spark, os.path.join(root, "rejects"))
    due = {b: f for b, f in tb.finished_batches(spark, os.path.join(root, "topic")).items() if b not in loaded}
    for batch_id in sorted(due):
        load_topic(spark, spark.read.schema(schemas.TOPIC_RECORDS).parquet(due[batch_id]), root, batch_id)
    return len(due)


def trades(spark: SparkSession, root: str) -> DataFrame:
    """The trades loaded so far, ready for the operators over stored trades."""
    return tb.read_batches(spark, os.path.join(root, "trades"), schemas.TRADES)


def _messages(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Published trade messages that the alert rules look at."""
    records = spark.read.schema(schemas.TOPIC_RECORDS).parquet(*folders)
    return al.alertable(parse_messages(records)).select(TAIL.names)


def detect(spark: SparkSession, root: str, window_seconds: int = al.WINDOW_SECONDS,
           pct: float = al.PRICE_CHANGE_PCT, mult: float = al.VOLUME_SPIKE_MULT) -> int:
    """Add the alerts of all published batches that were not judged yet; returns their number.

    Every batch leaves the trades of each symbol's last window for the next
    one to go on from.  A symbol with a trade older than ones already judged
    is judged again from the last tail before that trade, and its alerts
    replace the earlier ones, so the alerts do not depend on how the messages
    were split into batches.
    """
    require_utc(spark)
    alerts, tails = os.path.join(root, "alerts"), os.path.join(root, "window_tails")
    published, judged = tb.finished_batches(spark, os.path.join(root, "topic")), tb.finished_batches(spark, tails)
    due = sorted(set(published) - set(judged))
    for batch_id in due:
        left = tb.finished_batches(spark, tails)
        earlier = sorted(b for b in left if b < batch_id)
        tail_of = lambda b: spark.read.schema(TAIL).parquet(left[b])
        received = lambda after: _messages(spark, [published[b] for b in earlier if b > after])
        new, tail = take_up(_messages(spark, [published[batch_id]]), earlier, tail_of, received, ORDER, alerts, batch_id)
        rows = new.withColumn("is_new", F.lit(True))
        if tail is not None:
            rows = rows.unionByName(tail.withColumn("is_new", F.lit(False)))
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            features = trailing_features(rows, window_seconds, "ingested_at", ["partition", "offset"])
            store_alerts(al.alerts_from_features(features.where("is_new"), window_seconds, pct, mult), alerts, batch_id)
            newest = rows.groupBy("symbol").agg(F.max("ingested_at").alias("newest"))
            reach = F.unix_micros("newest") - F.unix_micros("ingested_at") <= window_seconds * 1_000_000
            # Written last, so a batch that has a tail is complete.
            tb.write_batch(rows.join(newest, "symbol").where(reach).select(TAIL.names), tails, batch_id)
        finally:
            rows.unpersist()
    return len(due)


def alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts raised so far, ready for the operators over stored alerts."""
    return tb.read_restated(spark, os.path.join(root, "alerts"), schemas.ALERTS, "id")


def run(frames: DataFrame, watchlist: DataFrame, root: str, batch_id: int) -> None:
    """Take one batch of landed frames through the topic into the tables of trades, rejects and alerts."""
    publish(frames, watchlist, root, batch_id)
    load(frames.sparkSession, root)
    detect(frames.sparkSession, root)


def symbol_summary(spark: SparkSession, root: str) -> DataFrame:
    """What an API tells of every symbol with stored trades: latest price, VWAP, range and alerts, in doubles."""
    count = lambda kind: F.count_if(F.col("alert_type") == kind)
    raised = alerts(spark, root).groupBy("symbol").agg(count(PRICE_SPIKE).alias("price_alerts"), count(VOLUME_SPIKE).alias("volume_alerts"))
    found = summary(trades(spark, root)).drop("latest_volume").join(raised, "symbol", "left")
    return as_floats(found.fillna(0, ["price_alerts", "volume_alerts"])).select(
        "symbol", "latest_price", "latest_at", "vwap", "total_volume", "trade_count", "low", "high", "spread", "price_alerts", "volume_alerts")


def feed_to_symbol_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Take the landed frames month by month through the standing tables, and sum up every symbol from them."""
    require_utc(spark)
    frames, root = tb.read_frames(spark, folder), fresh_dir(spark, "feed_to_symbol_summary")
    months = [r[0] for r in frames.select(F.date_trunc("month", "received_at").alias("month")).distinct().orderBy("month").collect()]
    for batch_id, month in enumerate(months):
        start = F.lit(month)
        landed = frames.where((F.col("received_at") >= start) & (F.col("received_at") < start + F.expr("interval 1 month")))
        run(tb.spread(landed, "frame_no"), tb.read_watchlist(spark, folder), root, batch_id)
    return symbol_summary(spark, root)
