"""Loading the landed topic against the storage rules restated in Python."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tickflow.operators import ingest as ing
from tickflow.operators import records as rc
from tickflow.sources import tables as tb

UTC = dt.timezone.utc


def python_load(spark, folder):
    stored, rejected, parsed = {}, set(), {}
    seen = set()
    for r in tb.read_topic(spark, folder).collect():
        key = (r.partition, r.offset)
        if key in seen:
            continue
        seen.add(key)
        try:
            m = json.loads(r.value)
        except (TypeError, ValueError):
            m = None
        if not isinstance(m, dict):
            rejected.add(key)
            parsed[key] = None
            continue
        try:
            at = dt.datetime.fromisoformat(m["ingested_at"]).astimezone(UTC).replace(tzinfo=None)
        except (KeyError, TypeError, ValueError):
            at = None
        parsed[key] = (m.get("symbol"), m.get("price"), m.get("volume"), m.get("timestamp"), at)
        sym, price, vol = m.get("symbol"), m.get("price"), m.get("volume")
        p = None if price is None else Decimal(repr(float(price))).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        v = None if vol is None else Decimal(repr(float(vol))).quantize(Decimal(1), ROUND_HALF_UP)
        ok = (sym is not None and len(sym) <= 10 and p is not None and abs(p) < Decimal(10) ** 8
              and v is not None and -2 ** 31 <= v < 2 ** 31 and at is not None)
        if ok:
            stored[key] = (sym, p, int(v), m.get("timestamp"), at)
        else:
            rejected.add(key)
    return stored, rejected, parsed


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_ingest_matches_python(spark, sf_dir, odd_dir, which):
    folder = sf_dir if which == "sf" else odd_dir
    stored, rejected, parsed = python_load(spark, folder)
    records = tb.read_topic(spark, folder)
    got = {(r.partition, r.offset): (r.symbol, r.price, r.volume, r.trade_ts, r.ingested_at)
           for r in ing.ingest_trade_records(records).collect()}
    assert got == stored
    got_rejects = {(r.partition, r.offset) for r in ing.reject_trade_records(records).collect()}
    assert got_rejects == rejected
    rows = {(r.partition, r.offset): r for r in rc.parse_trade_records(records).collect()}
    assert set(rows) == set(parsed)
    for key, want in parsed.items():
        r = rows[key]
        if want is None:
            assert r.corrupt and r.symbol is None
            continue
        sym, price, vol, ts, at = want
        assert not r.corrupt
        assert (r.symbol, r.vendor_ts, r.ingested_at) == (sym, ts, at)
        assert r.price == (None if price is None else float(price))
        assert r.volume == (None if vol is None else float(vol))
