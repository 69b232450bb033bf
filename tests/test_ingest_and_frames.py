"""Storage rules, rejects, replays and frame flattening on hand-made rows."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.operators import frames as fr
from tickflow.operators import ingest as ing
from tickflow.plans.batch import load_topic
from tickflow.sources import tables as tb

AT = dt.datetime(2024, 1, 2, 14, 30)


def record(i, **fields):
    body = {"symbol": "AAPL", "price": 100.0, "volume": 10, "timestamp": 1,
            "ingested_at": "2024-01-02T14:30:00+00:00"}
    body.update(fields)
    return (0, i, body.get("symbol"), json.dumps(body), AT)


def test_storage_rules(spark):
    rows = [record(0, price=1.00005), record(1, volume=2.5), record(2, volume=0.4),
            record(3, timestamp=None), record(4, symbol=""), record(5, symbol="ABCDEFGHIJK"),
            record(6, price=99999999.99995), record(7, volume=2147483648), record(8, symbol=None),
            record(9, price=None), record(10, volume=None), record(11, ingested_at=None),
            record(12, ingested_at="garbage"), (0, 13, "X", "not json {", AT), (0, 14, None, "", AT),
            record(15, price=-5.0, volume=-3)]
    rows.append(rows[0])  # an exact replay of one record
    df = spark.createDataFrame(rows, schemas.TOPIC_RECORDS)
    stored = {r.offset: r for r in ing.ingest_trade_records(df).collect()}
    rejected = {r.offset: r.reason for r in ing.reject_trade_records(df).collect()}
    assert stored[0].price == Decimal("1.0001")
    assert stored[1].volume == 3 and stored[2].volume == 0
    assert stored[3].trade_ts is None and stored[4].symbol == ""
    assert stored[15].price == Decimal("-5.0000") and stored[15].volume == -3
    assert sorted(rejected) == [5, 6, 7, 8, 9, 10, 11, 12, 13, 14]
    assert all(reason for reason in rejected.values())
    assert not set(stored) & set(rejected)


def test_reloading_a_batch_adds_nothing(spark, tmp_path):
    rows = [record(i, price=100.0 + i) for i in range(50)] + [record(99, symbol=None)]
    df = spark.createDataFrame(rows, schemas.TOPIC_RECORDS)
    root = str(tmp_path / "tables")
    load_topic(spark, df, root, batch_id=7)
    load_topic(spark, df, root, batch_id=7)
    trades = tb.read_batches(spark, os.path.join(root, "trades"), schemas.TRADES)
    rejects = tb.read_batches(spark, os.path.join(root, "rejects"), schemas.REJECTS)
    assert trades.count() == 50 and trades.select("id").distinct().count() == 50
    assert rejects.count() == 1


FRAMES = [
    '{"type":"trade","data":[{"s":"AAPL","p":100.5,"v":10,"t":1704205800000},{"s":"TSLA","p":250,"v":2.5,"t":1704205800001}]}',
    '{"type":"trade","data":[{"s":"MSFT","extra":1}]}',
    '{"type":"trade","data":[]}',
    '{"type":"trade"}',
    '{"type":"ping"}',
    '{"type":"other","data":[{"s":"AAPL","p":1,"v":1}]}',
    'not json',
    '{"type": "trade", "data": [{"s": " aapl ", "p": 1.0, "v": 1.0}]} trailing',
    '{"type": 5, "data": {"s": "X"}}',
]


def frames_df(spark):
    rows = [(i, AT + dt.timedelta(seconds=i), raw) for i, raw in enumerate(FRAMES)]
    return spark.createDataFrame(rows, schemas.FEED_FRAMES)


def test_flatten_frames(spark):
    got = fr.flatten_frames(frames_df(spark)).orderBy("frame_no", "elem_index").collect()
    assert [(r.frame_no, r.elem_index, r.symbol, r.price, r.volume, r.vendor_ts) for r in got] == [
        (0, 0, "AAPL", 100.5, 10.0, 1704205800000), (0, 1, "TSLA", 250.0, 2.5, 1704205800001),
        (1, 0, "MSFT", None, None, None)]
    assert got[0].ingested_at == AT


def test_frame_report(spark):
    got = {r.frame_no: r for r in fr.frame_report(frames_df(spark)).collect()}
    assert [got[i].parsed for i in range(len(FRAMES))] == [True] * 6 + [False, False, True]
    assert got[4].frame_type == "ping" and got[8].frame_type is None
    assert [got[i].n_elements for i in range(len(FRAMES))] == [2, 1, 0, None, None, 1, None, None, None]


def test_published_messages_round_trip(spark):
    watch = spark.createDataFrame([("AAPL", "equity", AT), ("MSFT", "equity", AT)], schemas.WATCHLIST)
    msgs = fr.publish_feed_trades(frames_df(spark), watch)
    back = msgs.withColumn("m", F.from_json("value", schemas.TRADE_MESSAGE)).collect()
    assert sorted(r.key for r in back) == ["AAPL", "MSFT"]
    for r in back:
        assert (r.m.symbol, r.m.price, r.m.volume, r.m.timestamp) == (r.symbol, r.price, r.volume, r.vendor_ts)
        assert dt.datetime.fromisoformat(r.m.ingested_at).replace(tzinfo=None) == r.ingested_at
