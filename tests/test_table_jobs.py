"""Jobs that write tables: merges, partitioned rewrites, publishing and quantile reports."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from tests.compare import assert_same_rows, rows_of
from tickflow.operators import frames as fr
from tickflow.operators import history as hi
from tickflow.operators import trades as tr
from tickflow.plans import batch as b
from tickflow.sources import tables as tb
from pyspark.sql import functions as F


def test_merge_latest_in_any_order_and_twice(spark, odd_dir, tmp_path):
    trades = tb.read_trades(spark, odd_dir)
    parts = trades.randomSplit([1.0, 1.0, 1.0], seed=5)
    order = [2, 0, 1, 1]  # the last batch is merged a second time
    random.Random(1).shuffle(order)
    current = None
    for i, n in enumerate(order):
        merged = hi.merge_latest(current, parts[n])
        path = str(tmp_path / f"v{i}")
        merged.write.parquet(path)
        current = spark.read.parquet(path)
    expected = trades.groupBy("symbol").agg(F.max(F.struct("ingested_at", "id", "price", "volume")).alias("b")) \
        .select("symbol", "b.id", "b.price", "b.volume", "b.ingested_at")
    assert_same_rows(rows_of(current), rows_of(expected))
    assert_same_rows(rows_of(current, ["symbol", "price", "volume", "ingested_at"]),
                     rows_of(tr.latest_prices(trades)))


def test_rewrite_by_day_keeps_every_row_and_reruns(spark, odd_dir, tmp_path):
    trades = tb.read_trades(spark, odd_dir)
    out = str(tmp_path / "by_day")
    first = b.rewrite_by_day(trades, out)
    second = b.rewrite_by_day(trades, out)
    assert first != second
    assert_same_rows(rows_of(spark.read.schema(b.TRADES_BY_DAY).parquet(first)),
                     rows_of(spark.read.schema(b.TRADES_BY_DAY).parquet(second)))
    got = spark.read.schema(b.TRADES_BY_DAY).parquet(second)
    assert_same_rows(rows_of(got.drop("day")), rows_of(trades))
    assert got.where(F.col("day") != F.to_date("ingested_at")).count() == 0
    plan = got.where(F.col("day") == "2026-03-10")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_publish_matches_python(spark, sf_dir):
    watch = {r.symbol for r in tb.read_watchlist(spark, sf_dir).collect()}
    expected = set()
    for r in tb.read_frames(spark, sf_dir).collect():
        try:
            f = json.loads(r.raw)
        except ValueError:
            continue
        if not isinstance(f, dict) or f.get("type") != "trade" or not isinstance(f.get("data"), list):
            continue
        for i, e in enumerate(f["data"]):
            if isinstance(e, dict) and e.get("s") in watch:
                expected.add((r.frame_no, i, e.get("s")))
    got = fr.publish_feed_trades(tb.read_frames(spark, sf_dir), tb.read_watchlist(spark, sf_dir))
    assert {(r.frame_no, r.elem_index, r.key) for r in got.collect()} == expected


def within(values, q, got):
    values = sorted(values)
    n = len(values)
    lo = min(max(math.floor((q - 0.01) * n), 1), n)
    hi_ = min(max(math.ceil((q + 0.01) * n), 1), n)
    return values[lo - 1] <= got <= values[hi_ - 1]


def test_latency_and_lag_quantiles_within_error(spark, sf_dir):
    trades = tb.read_trades(spark, sf_dir)
    lat = {}
    for r in trades.select("stored_at", "ingested_at").collect():
        ms = ((r.stored_at - r.ingested_at) // dt.timedelta(microseconds=1)) / 1000.0
        lat.setdefault(r.stored_at.date(), []).append(ms)
    for r in tr.store_latency_quantiles(trades).collect():
        v = lat[r.day]
        assert r.n == len(v) and math.isclose(r.max_ms, max(v), rel_tol=1e-9)
        assert all(within(v, q, g) for q, g in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)])
    lags = {}
    for r in fr.flatten_frames(tb.read_frames(spark, sf_dir)).where("vendor_ts is not null").collect():
        ms = math.floor(r.ingested_at.timestamp() * 1000 + 1e-6) - r.vendor_ts
        lags.setdefault(r.ingested_at.date(), []).append(ms)
    for r in fr.vendor_lag_quantiles(tb.read_frames(spark, sf_dir)).collect():
        v = lags[r.day]
        assert r.n == len(v)
        assert all(within(v, q, g) for q, g in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)])
