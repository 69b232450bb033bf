"""Streaming jobs run to completion over the landed tables.

Each job starts its stream with an ``availableNow`` trigger over the
table's file, so it consumes everything present and stops, then returns
what its sink holds.  Checkpoints and sink tables go to a fresh folder
under ``spark.checkpoint.dir``; restarting a job on the same folders
resumes from its checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.session import fresh_dir, require_utc
from tickflow.sources import tables as tb
from tickflow.streaming import live
from tickflow.streaming.tail_alerts import alert_stream as start_alert_stream
from tickflow.streaming.frames import frames_to_topic
from tickflow.streaming.records import dedup_records, ingest_stream, tail
from tickflow.streaming.sources import file_stream

LIVE_SINCE = "2026-03-20 00:00:00"


def _stream(spark: SparkSession, folder: str, name: str, schema):
    require_utc(spark)
    return file_stream(spark, tb.table_path(folder, name), schema)


def _run(query) -> None:
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def dedup_record_stream(spark, folder):
    root = fresh_dir(spark, "dedup_record_stream")
    out = os.path.join(root, "records")
    _run(dedup_records(_stream(spark, folder, "topic_records", schemas.TOPIC_RECORDS),
                       out, os.path.join(root, "checkpoint")))
    return spark.read.schema(schemas.TOPIC_RECORDS).parquet(out)


def live_trade_tail(spark, folder):
    root = fresh_dir(spark, "live_trade_tail")
    out = os.path.join(root, "tail")
    _run(tail(_stream(spark, folder, "topic_records", schemas.TOPIC_RECORDS), LIVE_SINCE,
              out, os.path.join(root, "checkpoint")))
    return spark.read.parquet(out).select("partition", "offset", "symbol", "price", "volume",
                                          "vendor_ts", "ingested_at")


def ingest_trade_stream(spark, folder):
    from tickflow.plans.batch import _position
    root = fresh_dir(spark, "ingest_trade_stream")
    _run(ingest_stream(_stream(spark, folder, "topic_records", schemas.TOPIC_RECORDS),
                       root, os.path.join(root, "checkpoint")))
    t = tb.read_batches(spark, os.path.join(root, "trades"), schemas.TRADES)
    return t.select(*_position(F.col("id")), "symbol", "price", "volume", "trade_ts", "ingested_at")


def alert_stream(spark, folder):
    from tickflow.plans.batch import read_alert_positions
    root = fresh_dir(spark, "alert_stream")
    path = os.path.join(root, "alerts")
    _run(start_alert_stream(_stream(spark, folder, "topic_records", schemas.TOPIC_RECORDS),
                            path, os.path.join(root, "checkpoint")))
    return read_alert_positions(spark, path)


def live_summary(spark, folder):
    root = fresh_dir(spark, "live_summary")
    path = os.path.join(root, "summary")
    _run(live.live_summary(_stream(spark, folder, "trades", schemas.TRADES), path,
                           os.path.join(root, "checkpoint")))
    return live.read_summary(spark, path)


def live_volume(spark, folder):
    root = fresh_dir(spark, "live_volume")
    path = os.path.join(root, "minutes")
    _run(live.live_volume(_stream(spark, folder, "trades", schemas.TRADES), path,
                          os.path.join(root, "checkpoint")))
    return live.read_current(spark, path, ["symbol", "minute"])


def sliding_vwap(spark, folder):
    root = fresh_dir(spark, "sliding_vwap")
    path = os.path.join(root, "windows")
    _run(live.live_sliding_vwap(_stream(spark, folder, "trades", schemas.TRADES), path,
                                os.path.join(root, "checkpoint")))
    return live.read_current(spark, path, ["symbol", "window_start"])


def streaming_ohlc_bars(spark, folder):
    root = fresh_dir(spark, "streaming_ohlc_bars")
    path = os.path.join(root, "bars")
    _run(live.live_ohlc_bars(_stream(spark, folder, "trades", schemas.TRADES), path,
                             os.path.join(root, "checkpoint")))
    return live.read_current(spark, path, ["symbol", "minute"])


def streaming_frames_to_topic(spark, folder):
    root = fresh_dir(spark, "streaming_frames_to_topic")
    out = os.path.join(root, "topic")
    frames = _stream(spark, folder, "feed_frames", schemas.FEED_FRAMES)
    _run(frames_to_topic(frames, tb.read_watchlist(spark, folder), out, os.path.join(root, "checkpoint")))
    return tb.read_batches(spark, out, schemas.MESSAGES)


def run_all_branches(spark, folder):
    """Writer, detector and live tail on one topic source; rows each branch produced.

    All three queries read the same stream definition, each with its own
    checkpoint, so every branch sees every record.
    """
    from tickflow.plans.batch import read_alert_positions
    root = fresh_dir(spark, "run_all_branches")
    source = _stream(spark, folder, "topic_records", schemas.TOPIC_RECORDS)
    queries = [
        ingest_stream(source, os.path.join(root, "store"), os.path.join(root, "ck-writer")),
        start_alert_stream(source, os.path.join(root, "alerts"), os.path.join(root, "ck-alerts")),
        tail(source, "1970-01-01 00:00:00", os.path.join(root, "tail"), os.path.join(root, "ck-tail")),
    ]
    for q in queries:
        _run(q)
    stored = tb.read_batches(spark, os.path.join(root, "store", "trades"), schemas.TRADES)
    rejected = tb.read_batches(spark, os.path.join(root, "store", "rejects"), schemas.REJECTS)
    alerts = read_alert_positions(spark, os.path.join(root, "alerts"))
    tailed = spark.read.parquet(os.path.join(root, "tail"))
    parts = [
        stored.select(F.lit("writer").alias("branch"), F.lit("stored").alias("output")),
        rejected.select(F.lit("writer").alias("branch"), F.lit("rejected").alias("output")),
        alerts.select(F.lit("detector").alias("branch"), F.col("alert_type").alias("output")),
        tailed.select(F.lit("live_tail").alias("branch"), F.lit("delivered").alias("output")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("branch", "output").agg(F.count(F.lit(1)).alias("rows"))
