"""Market index, unusual volume, incidents, other alert settings and daily closings, against SQL and plain loops."""

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from tests.conftest import duck
from tickflow import schemas
from tickflow.operators import incidents as inc
from tickflow.operators import market as mk
from tickflow.operators.ingest import conformed_records, stored_rows
from tickflow.plans import batch as b
from tickflow.plans import closings as cl
from tickflow.sources import tables as tb

TABLES = ("trades", "watchlist", "run_trades", "run_alerts")
START = dt.datetime(2026, 3, 2, 14, tzinfo=dt.timezone.utc)
at = lambda seconds: START + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("job, sql, rel", [
    (b.market_index, mk.MARKET_INDEX_SQL, 1e-12), (b.unusual_volume, mk.UNUSUAL_VOLUME_SQL, 1e-15), (b.alert_incidents, inc.ALERT_INCIDENTS_SQL, 0.0)])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql_statement(spark, sf_dir, odd_dir, job, sql, rel, which):
    folder = sf_dir if which == "sf" else odd_dir
    result = duck(folder, TABLES).execute(sql)
    names = [c[0] for c in result.description]
    expected = result.fetchall()
    assert expected
    assert_same_rows(rows_of(job(spark, folder), names), expected, rel)


def trade(id, symbol, seconds, price=10, volume=1):
    return (id, symbol, Decimal(str(price)), volume, None, at(seconds), at(seconds), id)


def test_a_pause_of_the_limit_itself_does_not_end_an_incident(spark):
    alerts = [(k, "A", "price_spike", "", Decimal(1), at(s), k) for k, s in enumerate([0, 300, 600, 900.000001])]
    # The alert's own trade is stored for none of them; the trades lie at the edges of the incidents.
    trades = [trade(100 + k, "A", s, 10 + k) for k, s in enumerate([-60.000001, -60, 600, 600.000001, 840.000001, 900.000001])]
    found = inc.alert_incidents(spark.createDataFrame(trades, schemas.RUN_TRADES), spark.createDataFrame(alerts, schemas.RUN_ALERTS))
    assert [(r.price_alerts, r.trades, int(r.low), int(r.high)) for r in found.orderBy("started_at").collect()] == [(3, 2, 11, 12), (1, 2, 14, 15)]


def replayed(rows):
    """Alerts, symbols and notices of every setting, trade by trade."""
    found = {(kind, w, t): [0, set(), 0, {}] for w in inc.WINDOWS for kind, some in
             (("price_spike", inc.PRICE_PERCENTS), ("volume_spike", inc.VOLUME_MULTIPLES)) for t in some}
    for symbol in {r[1] for r in rows} - {""}:
        mine = sorted((r for r in rows if r[1] == symbol), key=lambda r: (r[5], r[7]))
        for k, row in enumerate(mine):
            for w in inc.WINDOWS:
                window = [r for r in mine[:k + 1] if (row[5] - r[5]).total_seconds() <= w]
                volumes = [r[3] for r in window[:-1] if r[3]]
                price, first = float(row[2]), float(window[0][2])
                fired = [("price_spike", w, p) for p in inc.PRICE_PERCENTS if len(window) > 1 and first and abs((price - first) / first * 100) >= p]
                fired += [("volume_spike", w, m) for m in inc.VOLUME_MULTIPLES if len(volumes) >= 4 and row[3] > m * sum(volumes) / len(volumes) > 0]
                for setting in fired:
                    entry = found[setting]
                    entry[0] += 1
                    entry[1].add(symbol)
                    if symbol not in entry[3] or (row[5] - entry[3][symbol]).total_seconds() >= 300:
                        entry[2] += 1
                        entry[3][symbol] = row[5]
    return [(*setting, n, len(symbols), notices) for setting, (n, symbols, notices, _) in found.items()]


def test_settings_match_a_replay_trade_by_trade(spark):
    random = np.random.default_rng(8)
    rows = [trade(k, ["A", "B", ""][int(random.integers(3))], int(random.integers(0, 4_000)), 100 + int(random.integers(-3, 4)),
                  int(random.choice([0, 1, 2, 20]))) for k in range(900)]
    rows += [trade(2_000 + k, "A", 20_000 + 100 * k, 100 + 10 * (k % 2)) for k in range(40)]  # alerts at the cooldown's own distance
    copies = [(r[0] + 5_000, *r[1:]) for r in rows[::7]]
    raised = inc.alerts_by_setting(spark.createDataFrame(rows + copies, schemas.RUN_TRADES)).persist()
    expected = replayed(rows)
    assert len(expected) == 28 and sum(e[3] > e[5] > 0 for e in expected) > 20
    assert_same_rows(rows_of(inc.compare_settings(raised)), expected)
    raised.unpersist()
    nothing = inc.compare_settings(inc.alerts_by_setting(spark.createDataFrame([], schemas.RUN_TRADES)))
    assert {tuple(r)[3:] for r in nothing.collect()} == {(0, 0, 0)} and nothing.count() == 28


def test_closings_do_not_depend_on_the_batches(spark, sf_dir, tmp_path):
    # Every tenth record is appended a day late, which the test makes up.
    late = F.when(F.col("offset") % 10 == 0, F.expr("interval 1 day")).otherwise(F.expr("interval 0 day"))
    records = tb.read_topic(spark, sf_dir).withColumn("appended_at", F.col("appended_at") + late).where("appended_at < '2026-03-06'")
    rows = stored_rows(conformed_records(records), "appended_at").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.symbol, r.ingested_at.date()), []).append(r)
    expected = []
    for (symbol, day), some in groups.items():
        for revision, run_date in enumerate(sorted({r.appended_at.date() for r in some})):
            known = [r for r in some if r.appended_at.date() <= run_date]
            volume = sum(r.volume for r in known)
            expected.append((symbol, day, run_date, revision, len(known), volume,
                             float(sum(r.price * r.volume for r in known) / volume) if volume else None, min(r.price for r in known),
                             max(r.price for r in known), max(known, key=lambda r: (r.ingested_at, r.partition, r.offset)).price))
    assert any(e[3] for e in expected)

    days = [records.where(F.to_date("appended_at") == F.lit(f"2026-03-0{d}")) for d in (2, 3, 4, 5)]
    single, joined = str(tmp_path / "single"), str(tmp_path / "joined")
    for k, day in enumerate(days):
        if k == 2:  # a run that was cut off after its trades were stored
            b.load_topic(spark, day, single, k, "appended_at")
            os.makedirs(os.path.join(single, "closings", f"batch={k}", "attempt=a0", "_temporary"))
        assert cl.close_days(day, single, k)
        assert not cl.close_days(day, single, k)
    cl.close_days(days[0], joined, 0)
    cl.close_days(days[1].union(days[2]).union(days[3]), joined, 7)
    assert_same_rows(rows_of(cl.closings(spark, single)), expected, 1e-15)
    assert_same_rows(rows_of(cl.closings(spark, joined)), expected, 1e-15)
    with pytest.raises(ValueError):
        cl.close_days(days[0], joined, 3)
