"""The streaming detector on the landed topic against a Python arrival-order detector."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.test_streams import run_in_two_rounds
from tickflow import schemas
from tickflow.plans import streams
from tickflow.plans.batch import read_alert_positions
from tickflow.sources import tables as tb
from tickflow.streaming import tail_alerts
from tickflow.streaming.sources import file_stream

UTC = dt.timezone.utc


def python_stream_alerts(spark, folder, window=60, pct=2.0, mult=5.0):
    seen, rows = set(), []
    for r in tb.read_topic(spark, folder).collect():
        if (r.partition, r.offset) in seen:
            continue
        seen.add((r.partition, r.offset))
        try:
            m = json.loads(r.value)
            at = dt.datetime.fromisoformat(m["ingested_at"]).astimezone(UTC).replace(tzinfo=None)
        except (TypeError, ValueError, KeyError):
            continue
        if not isinstance(m, dict) or not m.get("symbol") or m.get("price") is None:
            continue
        rows.append((m["symbol"], r.appended_at, r.partition, r.offset, at, float(m["price"]), m.get("volume")))
    out = set()
    by_symbol = {}
    for t in rows:
        by_symbol.setdefault(t[0], []).append(t)
    for sym, trades in by_symbol.items():
        trades.sort(key=lambda t: (t[1], t[2], t[3]))
        clock, win = None, []
        for s, _app, p, o, at, price, vol in trades:
            clock = at if clock is None else max(at, clock)
            win = [w for w in win if w[0] >= clock - dt.timedelta(seconds=window)]
            price_ok = abs(Decimal(repr(price)).quantize(Decimal("0.0001"), ROUND_HALF_UP)) < Decimal(10) ** 8
            keep = len(s) <= 10 and price_ok
            if win:
                oldest = win[0][1]
                if oldest != 0:
                    change = ((price - oldest) / oldest) * 100
                    if abs(change) >= pct and keep:
                        d = "UP" if change > 0 else "DOWN"
                        out.add((p, o, "price_spike", f"{s} price {d} {abs(change):.2f}% in {window}s "
                                                      f"(${oldest:.2f} -> ${price:.2f})", clock))
                earlier = [w[2] for w in win if w[2]]
                if len(earlier) >= 4 and vol is not None:
                    m = float(sum(Decimal(repr(float(v))) for v in earlier) / len(earlier))
                    if m > 0 and vol > m * mult and keep:
                        out.add((p, o, "volume_spike", f"{s} volume spike: {vol} "
                                                       f"({vol / m:.1f}x the {window}s average of {m:.0f})", clock))
            win.append((clock, price, vol))
    return out


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_alert_stream_matches_python(spark, sf_dir, odd_dir, which):
    folder = sf_dir if which == "sf" else odd_dir
    expected = python_stream_alerts(spark, folder)
    got = {(r.partition, r.offset, r.alert_type, r.message, r.created_at)
           for r in streams.alert_stream(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("parts", [2, 3, 7])
def test_alerts_do_not_depend_on_how_files_land(spark, odd_dir, tmp_path, parts):
    """The table's rows are not in order of arrival, so later files hold trades that belong before judged ones."""
    landing, out = str(tmp_path / "landing"), str(tmp_path / "alerts")

    def start():
        source = file_stream(spark, landing, schemas.TOPIC_RECORDS, max_files_per_trigger=2)
        return tail_alerts.alert_stream(source, out, str(tmp_path / "checkpoint"))

    run_in_two_rounds(tb.table_path(odd_dir, "topic_records"), landing, parts, start)
    got = [(r.partition, r.offset, r.alert_type, r.message, r.created_at)
           for r in read_alert_positions(spark, out).collect()]
    assert len(got) == len(set(got))
    assert set(got) == python_stream_alerts(spark, odd_dir)


def test_late_trades_are_judged_again_from_the_last_tail_before_them(spark, odd_dir, tmp_path):
    """Every fiftieth record of the last file but one lands in the last; earlier files' trades are left alone."""
    landing, out, files = tmp_path / "landing", str(tmp_path / "alerts"), 4
    landing.mkdir()
    table = pq.read_table(tb.table_path(odd_dir, "topic_records")).sort_by([("appended_at", "ascending"), ("partition", "ascending"), ("offset", "ascending")])
    size = table.num_rows // files + 1
    file_of = [k // size + (k // size == files - 2 and k % 50 == 0) for k in range(table.num_rows)]
    for n in range(files):
        pq.write_table(table.take([k for k, f in enumerate(file_of) if f == n]), str(landing / f"part-{n}.parquet"))
        source = file_stream(spark, str(landing), schemas.TOPIC_RECORDS, max_files_per_trigger=1)
        query = tail_alerts.alert_stream(source, out, str(tmp_path / "checkpoint"))
        query.awaitTermination()
        assert query.exception() is None
    got = [(r.partition, r.offset, r.alert_type, r.message, r.created_at) for r in read_alert_positions(spark, out).collect()]
    assert len(got) == len(set(got))
    assert set(got) == python_stream_alerts(spark, odd_dir)
    notes = spark.read.parquet(tb.finished_batches(spark, os.path.join(out, tb.RESTATED))[files - 1])
    judged_again = notes.select(F.shiftright("id", 1)).distinct().count()
    assert 0 < judged_again <= size
