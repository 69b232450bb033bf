"""Sessions, correlations, republished history and reports on a detector run, against SQL and small cases."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from tests.compare import assert_same_rows, rows_of
from tests.conftest import duck
from tickflow import schemas
from tickflow.operators import run_audit as audit
from tickflow.operators import sessions as sess
from tickflow.operators.ingest import ingest_trade_records
from tickflow.operators.sequence import exact_quantiles
from tickflow.plans import batch as b
from tickflow.sources import tables as tb

TABLES = ("trades", "alerts", "run_trades", "run_alerts")
START = dt.datetime(2026, 3, 2, 14, tzinfo=dt.timezone.utc)
at = lambda seconds: START + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("job, sql, rel", [
    (b.symbol_sessions, sess.SYMBOL_SESSIONS_SQL, 0.0), (b.symbol_correlations, sess.SYMBOL_CORRELATIONS_SQL, 1e-7),
    (b.alert_lag_by_type, audit.ALERT_LAG_BY_TYPE_SQL, 0.0), (b.price_after_alerts, audit.PRICE_AFTER_ALERTS_SQL, 1e-9)])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql_statement(spark, sf_dir, odd_dir, job, sql, rel, which):
    folder = sf_dir if which == "sf" else odd_dir
    found = job(spark, folder)
    result = duck(folder, TABLES).execute(sql)
    names = [c[0] for c in result.description]
    assert_same_rows(rows_of(found, names), result.fetchall(), rel)


def trade(id, symbol, seconds, price=10, volume=1, message_no=None):
    row = (id, symbol, Decimal(price), volume, None, at(seconds), at(seconds))
    return row if message_no is None else (*row, message_no)


def test_a_distance_of_the_gap_itself_does_not_end_a_session(spark):
    rows = [trade(k, "A", s) for k, s in enumerate([0, 1800, 3600, 5400.000001, 5500])] + [trade(9, "A", 36_000), trade(10, "A", 36_001)]
    found = sess.symbol_sessions(spark.createDataFrame(rows, schemas.TRADES)).orderBy("started_at").collect()
    assert [(r.started_at.hour, r.trades) for r in found] == [(14, 3), (15, 2), (0, 2)] and found[2].day == dt.date(2026, 3, 3)


def test_blocks_and_periods_do_not_change_correlations(spark, monkeypatch):
    random = np.random.default_rng(4)
    rows, prices = [], {}
    for bar in range(60):
        for k in range(8):
            if random.random() < 0.8:
                prices[k] = 10 if k == 7 else prices.get(k, 100) + int(random.integers(-3, 4))
                rows.append(trade(len(rows), f"S{k}", 1800 * bar + k, prices[k]))
    trades = spark.createDataFrame(rows, schemas.TRADES)
    whole = rows_of(sess.symbol_correlations(trades))
    monkeypatch.setattr(sess, "BLOCK", 2)
    monkeypatch.setattr(sess, "PERIOD", 16)
    assert len(whole) == 21 and not any("S7" in r for r in whole)
    assert_same_rows(rows_of(sess.symbol_correlations(trades)), whole)


@pytest.mark.parametrize("bits", [0, 3, 20])
def test_exact_quantiles_of_ties_and_negatives(spark, bits):
    random = np.random.default_rng(1)
    values = {g: random.integers(-40, 40, n).tolist() for g, n in (("a", 1), ("b", 7), ("c", 500))}
    rows = [(g, v) for g, some in values.items() for v in some] + [("a", None), ("d", None)]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", [50, 95, 100], bits).collect()
    assert {(r.g, r.percent): r.v for r in found} == {
        (g, p): min(v for v in some if 100 * sum(x <= v for x in some) >= p * len(some)) for g, some in values.items() for p in (50, 95, 100)}


def test_all_faults_of_a_run(spark):
    # Prices jump by 10% at messages 2 to 6; message 3 was stored twice.
    prices = [10, 11, 12.1, 13.31, 14.64, 16.1]
    rows = [trade(k, "A", k, str(p), 1, k + 1) for k, p in enumerate(prices)] + [trade(90, "A", 2, "12.1", 1, 3)]
    text = lambda change, price: f"A price UP {change}% in 60s ($10.00 -> ${price})"
    stored = [(2, text("10.00", "11.00")), (3, text("99.00", "12.10")), (4, text("33.10", "13.31")), (4, text("33.10", "13.31")), (77, "?")]
    alerts = [(k, "A", "price_spike", m, Decimal(1), at(k), n) for k, (n, m) in enumerate(stored)]
    found = audit.audit_alert_run(spark.createDataFrame(rows, schemas.RUN_TRADES), spark.createDataFrame(alerts, schemas.RUN_ALERTS)).collect()
    assert sorted((r.message_no, r.fault, r.stored, r.due_message) for r in found) == [
        (3, "changed", 1, text("21.00", "12.10")), (4, "repeated", 2, text("33.10", "13.31")), (5, "missing", 0, text("46.40", "14.64")),
        (6, "missing", 0, text("61.00", "16.10")), (77, "unexpected", 1, None)]


def test_a_run_on_the_tables_is_mostly_in_order(spark, sf_dir):
    faults = {r.fault: r["count"] for r in b.audit_alert_run(spark, sf_dir).groupBy("fault").count().collect()}
    alerts = tb.read_parquet(spark, tb.table_path(sf_dir, "run_alerts")).count()
    assert 0 < sum(faults.values()) < 0.4 * alerts


def test_history_can_be_loaded_again(spark, sf_dir):
    history = b.republish_history(spark, sf_dir).toPandas()
    trades = tb.read_trades(spark, sf_dir)
    for _, part in history.groupby("partition"):
        assert sorted(part["offset"]) == list(range(len(part)))
    assert set(history["partition"]) <= set(range(5)) and (history.groupby("key")["partition"].nunique() == 1).all()
    when = {r.id: (r.ingested_at, r.id) for r in trades.select("id", "ingested_at").collect()}
    for _, part in history.sort_values("offset").groupby("key"):
        assert [when[i] for i in part["id"]] == sorted(when[i] for i in part["id"])
    records = spark.createDataFrame(history).selectExpr("cast(partition as int) partition", "offset", "key", "value", "current_timestamp() appended_at")
    columns = ["symbol", "price", "volume", "trade_ts", "ingested_at"]
    assert_same_rows(rows_of(ingest_trade_records(records), columns), rows_of(trades.where("length(symbol) <= 10"), columns))
