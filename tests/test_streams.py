"""Streams reach the batch result regardless of file splits and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, rows_of
from tickflow import schemas
from tickflow.operators import ingest as ing
from tickflow.operators import records as rc
from tickflow.operators import trades as tr
from tickflow.plans import streams
from tickflow.sources import tables as tb
from tickflow.streaming import live
from tickflow.streaming.records import dedup_records, ingest_stream
from tickflow.streaming.sources import file_stream


def land_split(src: str, folder: str, parts: int, first: int, last: int) -> None:
    """Copy row ranges of one Parquet file into numbered files ``first..last-1``."""
    table = pq.read_table(src)
    size = (table.num_rows + parts - 1) // parts
    os.makedirs(folder, exist_ok=True)
    for i in range(first, last):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:04d}.parquet"))


def run_in_two_rounds(src, landing, parts, start):
    """Land half the files, run the stream, land the rest and resume."""
    half = parts // 2
    for first, last in [(0, half), (half, parts)]:
        land_split(src, landing, parts, first, last)
        q = start()
        q.awaitTermination()
        assert q.exception() is None


@pytest.mark.parametrize("parts", [2, 4])
def test_live_summary_and_minutes_equal_batch(spark, odd_dir, tmp_path, parts):
    src = tb.table_path(odd_dir, "trades")
    landing = str(tmp_path / "trades")
    out_s, out_m = str(tmp_path / "summary"), str(tmp_path / "minutes")

    def start():
        stream = file_stream(spark, landing, schemas.TRADES, max_files_per_trigger=1)
        live.live_volume(stream, out_m, str(tmp_path / "ck-m")).awaitTermination()
        return live.live_summary(stream, out_s, str(tmp_path / "ck-s"))

    run_in_two_rounds(src, landing, parts, start)
    trades = tb.read_trades(spark, odd_dir)
    assert_same_rows(rows_of(live.read_summary(spark, out_s)), rows_of(live.summary(trades)))
    assert_same_rows(rows_of(live.read_current(spark, out_m, ["symbol", "minute"])),
                     rows_of(live.minute_volume(trades)))


def test_ingest_stream_equals_batch_and_dedups_across_batches(spark, odd_dir, tmp_path):
    src = tb.table_path(odd_dir, "topic_records")
    landing, root = str(tmp_path / "topic"), str(tmp_path / "tables")

    def start():
        stream = file_stream(spark, landing, schemas.TOPIC_RECORDS, max_files_per_trigger=2)
        return ingest_stream(stream, root, str(tmp_path / "ck"))

    run_in_two_rounds(src, landing, 6, start)
    stored = tb.read_batches(spark, os.path.join(root, "trades"), schemas.TRADES)
    rejects = tb.read_batches(spark, os.path.join(root, "rejects"), schemas.REJECTS)
    records = tb.read_topic(spark, odd_dir)
    batch = ing.as_trades_table(ing.ingest_trade_records(records))
    cols = ["id", "symbol", "price", "volume", "trade_ts", "ingested_at"]
    assert_same_rows(rows_of(stored, cols), rows_of(batch, cols))
    assert_same_rows(rows_of(rejects, ["partition", "offset"]),
                     rows_of(ing.reject_trade_records(records), ["partition", "offset"]))


def test_dedup_stream_emits_each_record_once(spark, odd_dir, tmp_path):
    src = tb.table_path(odd_dir, "topic_records")
    landing, out = str(tmp_path / "topic"), str(tmp_path / "out")

    def start():
        stream = file_stream(spark, landing, schemas.TOPIC_RECORDS, max_files_per_trigger=1)
        return dedup_records(stream, out, str(tmp_path / "ck"))

    run_in_two_rounds(src, landing, 4, start)
    got = spark.read.schema(schemas.TOPIC_RECORDS).parquet(out)
    expected = rc.distinct_records(tb.read_topic(spark, odd_dir))
    assert_same_rows(rows_of(got), rows_of(expected))


def test_sliding_vwap_windows(spark, odd_dir):
    trades = tb.read_trades(spark, odd_dir)
    got = live.sliding_vwap(trades)
    # Every trade belongs to exactly five one-minute-aligned windows.
    assert got.agg({"trades": "sum"}).first()[0] == 5 * trades.count()
    assert got.where("second(window_start) != 0").count() == 0
    bars = tr.ohlc_minute_bars(trades)
    assert bars.agg({"trades": "sum"}).first()[0] == trades.count()


def test_live_tail_matches_python(spark, odd_dir):
    import datetime as dt
    import json
    from tickflow.plans import streams as st
    since = dt.datetime(2026, 3, 20)
    expected, seen = set(), set()
    for r in tb.read_topic(spark, odd_dir).collect():
        if r.appended_at < since or (r.partition, r.offset) in seen:
            continue
        seen.add((r.partition, r.offset))
        try:
            m = json.loads(r.value)
        except (TypeError, ValueError):
            continue
        if isinstance(m, dict):
            expected.add((r.partition, r.offset, m.get("symbol")))
    got = {(r.partition, r.offset, r.symbol) for r in st.live_trade_tail(spark, odd_dir).collect()}
    assert got == expected


def test_frames_stream_equals_publish(spark, sf_dir, tmp_path):
    from tickflow.operators import frames as fr
    from tickflow.streaming.frames import frames_to_topic
    src = tb.table_path(sf_dir, "feed_frames")
    landing, out = str(tmp_path / "frames"), str(tmp_path / "topic")
    watch = tb.read_watchlist(spark, sf_dir)

    def start():
        stream = file_stream(spark, landing, schemas.FEED_FRAMES, max_files_per_trigger=1)
        return frames_to_topic(stream, watch, out, str(tmp_path / "ck"))

    run_in_two_rounds(src, landing, 4, start)
    got = tb.read_batches(spark, out, schemas.MESSAGES)
    expected = fr.publish_feed_trades(tb.read_frames(spark, sf_dir), watch)
    cols = ["frame_no", "elem_index", "key", "symbol", "price", "volume", "vendor_ts", "ingested_at", "value"]
    assert_same_rows(rows_of(got, cols), rows_of(expected, cols))


def test_sliding_vwap_matches_python(spark, odd_dir):
    import datetime as dt
    from decimal import Decimal
    sums = {}
    for r in tb.read_trades(spark, odd_dir).collect():
        minute = r.ingested_at.replace(second=0, microsecond=0)
        for k in range(5):
            key = (r.symbol, minute - dt.timedelta(minutes=k))
            n, v, c = sums.get(key, (Decimal(0), 0, 0))
            sums[key] = (n + r.price * r.volume, v + r.volume, c + 1)
    expected = [(s, w, None if v == 0 else float(n) / v, v, c) for (s, w), (n, v, c) in sums.items()]
    got = rows_of(live.sliding_vwap(tb.read_trades(spark, odd_dir)))
    assert_same_rows(got, expected)


def test_streams_read_a_table_that_is_not_on_a_local_path(spark, odd_dir):
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.far.link./in", f"file://{os.path.abspath(odd_dir)}")
    assert_same_rows(rows_of(streams.live_trade_tail(spark, "viewfs://far/in")), rows_of(streams.live_trade_tail(spark, odd_dir)))
