"""The dashboard snapshot and the three-branch fan-out agree with the single jobs."""

from __future__ import annotations

import json

from tickflow.operators import ingest as ing
from tickflow.operators import records as rc
from tickflow.plans import batch as b
from tickflow.plans import streams as st
from tickflow.sources import tables as tb


def test_dashboard_panels_equal_their_queries(spark, odd_dir):
    snap = b.dashboard_snapshot(spark, odd_dir).collect()
    panels = {}
    for r in snap:
        panels.setdefault(r.panel, []).append((r.position, json.loads(r.row)))
    expected = {
        "latest_prices": b.latest_prices(spark, odd_dir), "vwap": b.vwap_rounded(spark, odd_dir),
        "price_range": b.price_range(spark, odd_dir), "volume_series": b.volume_series(spark, odd_dir),
        "recent_alerts": b.recent_alerts(spark, odd_dir), "recent_trades": b.recent_trades(spark, odd_dir),
    }
    assert set(panels) == set(expected)
    for name, df in expected.items():
        rows = panels[name]
        assert sorted(p for p, _ in rows) == list(range(1, df.count() + 1)), name
        assert sorted(r["symbol"] for _, r in rows) == sorted(r.symbol for r in df.collect()), name


def test_newest_rows_are_in_order(spark, sf_dir):
    snap = b.dashboard_snapshot(spark, sf_dir)
    for name, job in [("recent_alerts", b.recent_alerts), ("recent_trades", b.recent_trades)]:
        rows = [json.loads(r.row) for r in snap.where(snap.panel == name).orderBy("position").collect()]
        assert [(r["symbol"], float(r["price"])) for r in rows] == [
            (r.symbol, float(r.price)) for r in job(spark, sf_dir).collect()]


def test_every_branch_sees_every_record(spark, odd_dir):
    got = {(r.branch, r.output): r.rows for r in st.run_all_branches(spark, odd_dir).collect()}
    records = tb.read_topic(spark, odd_dir)
    assert got[("writer", "stored")] == ing.ingest_trade_records(records).count()
    assert got[("writer", "rejected")] == ing.reject_trade_records(records).count()
    parsed = rc.parse_trade_records(records).where("not corrupt").count()
    assert got[("live_tail", "delivered")] == parsed
    alerts = st.alert_stream(spark, odd_dir)
    for kind in ("price_spike", "volume_spike"):
        assert got.get(("detector", kind), 0) == alerts.where(f"alert_type = '{kind}'").count()
