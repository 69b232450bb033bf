"""Stored-alert and symbol jobs against plain Python over the same rows."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tickflow.operators import alert_history as ah
from tickflow.operators import trades as tr
from tickflow.sources import tables as tb

PRICE = re.compile(r"^.* price (UP|DOWN) (\S+)% in (\d+)s \(\$(\S+) -> \$(\S+)\)$")
VOLUME = re.compile(r"^.* volume spike: (\S+) \((\S+)x the (\d+)s average of (\S+)\)$")


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_message_fields(spark, sf_dir, odd_dir, which):
    folder = sf_dir if which == "sf" else odd_dir
    alerts = tb.read_alerts(spark, folder)
    got = {r.id: r for r in ah.alert_message_fields(alerts).collect()}
    for a in alerts.collect():
        g = got[a.id]
        p, v = PRICE.match(a.message), VOLUME.match(a.message)
        if p:
            assert (g.direction, g.pct, g.window_s, g.old_price, g.new_price) == (
                p[1], float(p[2]), int(p[3]), float(p[4]), float(p[5]))
            assert g.spike_volume is None and g.ratio is None and g.avg is None
        elif v:
            assert (g.spike_volume, g.ratio, g.window_s, g.avg) == (
                float(v[1]), float(v[2]), int(v[3]), float(v[4]))
            assert g.direction is None and g.pct is None
        else:
            assert all(x is None for x in (g.direction, g.pct, g.spike_volume, g.window_s))


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_symbol_case_variants(spark, sf_dir, odd_dir, which):
    folder = sf_dir if which == "sf" else odd_dir
    trades = tb.read_trades(spark, folder)
    counts = Counter(r.symbol for r in trades.select("symbol").collect())
    groups = {}
    for s in counts:
        c = s.strip().upper()
        if c:
            groups.setdefault(c, []).append(s)
    expected = {(c, s, counts[s]) for c, members in groups.items() if len(members) >= 2 for s in members}
    got = {(r.canonical, r.symbol, r.trades) for r in tr.symbol_case_variants(trades).collect()}
    assert got == expected
