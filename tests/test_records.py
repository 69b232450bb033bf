"""Topic record jobs against straightforward Python over the same rows."""

from __future__ import annotations

import json
import math
from collections import Counter

from tickflow.operators import records as rc
from tickflow.operators import trades as tr
from tickflow.operators import frames as fr
from tickflow.sources import tables as tb


def python_records(spark, folder):
    rows = {(r.partition, r.offset): r for r in tb.read_topic(spark, folder).collect()}
    out = {}
    for pos, r in rows.items():
        try:
            m = json.loads(r.value)
        except (TypeError, ValueError):
            m = None
        out[pos] = (r, m if isinstance(m, dict) else None)
    return out


def test_trade_log_lines(spark, odd_dir):
    got = {(r.partition, r.offset): r.line for r in rc.trade_log(tb.read_topic(spark, odd_dir)).collect()}
    expected = {}
    for (p, o), (r, m) in python_records(spark, odd_dir).items():
        if m is None or m.get("symbol") is None or m.get("price") is None:
            continue
        expected[(p, o)] = (f"[debug] {m.get('symbol'):<5} ${m.get('price'):>10.2f} "
                            f"vol={m.get('volume')} partition={p} offset={o}")
    assert got == expected


def test_key_value_mismatch(spark, odd_dir):
    got = {(r.partition, r.offset) for r in rc.key_value_mismatch(tb.read_topic(spark, odd_dir)).collect()}
    expected = {pos for pos, (r, m) in python_records(spark, odd_dir).items()
                if m is not None and r.key != m.get("symbol")}
    assert got == expected


def test_parse_marks_corrupt_values(spark, odd_dir):
    got = {(r.partition, r.offset): r.corrupt for r in rc.parse_trade_records(tb.read_topic(spark, odd_dir)).collect()}
    expected = {pos: m is None for pos, (r, m) in python_records(spark, odd_dir).items()}
    assert got == expected


def test_heavy_hitters_move_no_message_texts(spark):
    records = spark.createDataFrame([(0, 1, "A", '{"symbol": "A"}')], "partition int, offset long, key string, value string")
    plan = rc.heavy_hitter_symbols(records)._jdf.queryExecution().optimizedPlan().toString()
    assert "first(symbol" in plan and "first(value" not in plan


def test_heavy_hitters_and_distinct_estimates(spark, sf_dir):
    records = tb.read_topic(spark, sf_dir)
    parsed = python_records(spark, sf_dir)
    counts = Counter(m["symbol"] for r, m in parsed.values() if m is not None and m.get("symbol") is not None)
    n = sum(counts.values())
    got = {r.symbol: r.est_records for r in rc.heavy_hitter_symbols(records).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.009 * n and abs(got[s] - counts[s]) <= 0.001 * n for s in got)
    approx = rc.approx_distinct_symbols_daily(records).collect()
    for r in approx:
        true = rc.tradeable(records).where(f"to_date(ingested_at) = date'{r.day}'") \
            .select("symbol").distinct().count()
        assert abs(r.approx_symbols - true) <= 0.05 * true


def within_rank_bounds(values, q, got):
    values = sorted(values)
    n = len(values)
    lo = min(max(math.floor((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return values[lo - 1] <= got <= values[hi - 1]


def test_quantiles_within_allowed_error(spark, sf_dir):
    trades = tb.read_trades(spark, sf_dir)
    prices = {}
    for r in trades.select("symbol", "price").collect():
        prices.setdefault(r.symbol, []).append(float(r.price))
    for r in tr.approx_price_quantiles(trades).collect():
        assert r.n == len(prices[r.symbol])
        assert within_rank_bounds(prices[r.symbol], 0.5, r.p50)
        assert within_rank_bounds(prices[r.symbol], 0.99, r.p99)
    lags = {}
    for r in fr.flatten_frames(tb.read_frames(spark, sf_dir)).where("vendor_ts is not null").collect():
        lags.setdefault(r.ingested_at.date(), []).append(r)
    got = {r.day: r for r in fr.vendor_lag_quantiles(tb.read_frames(spark, sf_dir)).collect()}
    assert set(got) == set(lags)
    assert all(got[d].n == len(v) for d, v in lags.items())
