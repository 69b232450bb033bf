"""From landed frames to the topic, the trades table and a report, with stops in between."""

import datetime as dt
import json
import os

import numpy as np
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from tickflow import schemas
from tickflow.operators import frames as fr
from tickflow.operators import ingest as ing
from tickflow.operators import trades as tr
from tickflow.plans import standing
from tickflow.sources import tables as tb
from tickflow.sources import topic


def test_frames_reach_the_report_once(spark, sf_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(topic, "STRETCH", 300)  # several stretches for each partition
    root, watchlist = str(tmp_path / "market"), tb.read_watchlist(spark, sf_dir)
    frames = tb.read_frames(spark, sf_dir)
    middle = frames.agg(F.expr("percentile_approx(frame_no, 0.5)")).first()[0]
    first, second = frames.where(F.col("frame_no") < middle), frames.where(F.col("frame_no") >= middle)

    assert standing.load(spark, root) == 0 and standing.trades(spark, root).isEmpty()
    assert standing.publish(first, watchlist, root, 0)
    assert standing.load(spark, root) == 1
    # Publishing stops midway, and so does loading after its trades are stored.
    os.makedirs(os.path.join(root, "topic", "batch=1", "attempt=a0", "_temporary"))
    assert standing.publish(second, watchlist, root, 1)
    assert not standing.publish(second, watchlist, root, 1)
    records = topic.read(spark, os.path.join(root, "topic"))
    newest = spark.read.schema(schemas.TOPIC_RECORDS).parquet(tb.finished_batches(spark, os.path.join(root, "topic"))[1])
    tb.write_batch(ing.as_trades_table(ing.ingest_trade_records(newest)), os.path.join(root, "trades"), 1)
    assert standing.load(spark, root) == 1
    assert standing.load(spark, root) == 0

    published = fr.publish_feed_trades(frames, watchlist)
    assert_same_rows(rows_of(records, ["key", "value"]), rows_of(published, ["key", "value"]))
    spans = records.groupBy("partition").agg(
        F.min("offset").alias("least"), F.max("offset").alias("most"), F.count("*").alias("n"), F.count_distinct("offset").alias("d"))
    assert all((r.least, r.most + 1, r.d) == (0, r.n, r.n) for r in spans.collect())

    at_once = published.select(F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), "key", "value",
                               F.current_timestamp().alias("appended_at"))
    expected = tr.vwap(ing.as_trades_table(ing.ingest_trade_records(at_once)))
    assert expected.count() > 10
    assert_same_rows(rows_of(tr.vwap(standing.trades(spark, root))), rows_of(expected))


def test_offsets_follow_the_order_of_frames(spark, tmp_path):
    path = str(tmp_path / "topic")
    row = lambda frame, elem: (frame, elem, "A", f"{frame}.{elem}")
    for batch, rows in enumerate([[row(2, 0), row(1, 1), row(1, 0), row(None, 0)], [], [row(3, 0)]]):
        topic.append(spark.createDataFrame(rows, "frame_no long, elem_index int, key string, value string"), path, batch)
    found = topic.read(spark, path).orderBy("offset").collect()
    assert [(r.offset, r.value) for r in found] == [(0, "None.0"), (1, "1.0"), (2, "1.1"), (3, "2.0"), (4, "3.0")]


def test_an_append_makes_its_messages_once(spark, tmp_path):
    made = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(frame_no):
        made.add(1)
        return frame_no >= 0

    rows = [(k, 0, f"S{k % 3}", "{}") for k in range(20)]
    messages = spark.createDataFrame(rows, "frame_no long, elem_index int, key string, value string").where(counted("frame_no"))
    assert topic.append(messages, str(tmp_path / "topic"), 0)
    assert made.value == 20
