"""Batch jobs over the stored tables, the topic and the landed frames."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow import schemas
from tickflow.operators import alert_history as ah
from tickflow.operators import alerts as al
from tickflow.operators import frames as fr
from tickflow.operators import incidents as inc
from tickflow.operators import ingest as ing
from tickflow.operators import market as mk
from tickflow.operators import records as rec
from tickflow.operators import run_audit as audit
from tickflow.operators import sessions as sess
from tickflow.operators import trades as tr
from tickflow.session import fresh_dir, require_utc
from tickflow.sources import tables as tb
from tickflow.sources import topic

#: The moment that the reports with a lookback are drawn up for.
AS_OF = "2026-03-27 20:00:00"


def _trades(spark: SparkSession, folder: str) -> DataFrame:
    require_utc(spark)
    return tb.read_trades(spark, folder)


def _alerts(spark: SparkSession, folder: str) -> DataFrame:
    require_utc(spark)
    return tb.read_alerts(spark, folder)


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    require_utc(spark)
    return tb.spread(tb.read_topic(spark, folder), "partition", "offset")


def _frames(spark: SparkSession, folder: str) -> DataFrame:
    require_utc(spark)
    return tb.spread(tb.read_frames(spark, folder), "frame_no")


# ---- stored trades -------------------------------------------------------

def latest_prices(spark, folder):
    return tr.latest_prices(_trades(spark, folder))


def vwap(spark, folder):
    return tr.vwap(_trades(spark, folder))


def vwap_rounded(spark, folder):
    return tr.vwap_rounded(_trades(spark, folder))


def price_range(spark, folder):
    return tr.price_range(_trades(spark, folder))


def price_range_long(spark, folder):
    return tr.price_range_long(_trades(spark, folder))


def volume_per_minute(spark, folder):
    return tr.volume_per_minute(_trades(spark, folder), dt.timedelta(minutes=30), AS_OF)


def volume_series(spark, folder):
    return tr.volume_series(_trades(spark, folder), dt.timedelta(minutes=30), AS_OF)


def recent_trades(spark, folder):
    return tr.recent_trades(_trades(spark, folder), 50)


def ohlc_minute_bars(spark, folder):
    return tr.ohlc_minute_bars(_trades(spark, folder))


def daily_symbol_stats(spark, folder):
    return tr.daily_symbol_stats(_trades(spark, folder))


def vwap_since(spark, folder):
    return tr.vwap_since(_trades(spark, folder), dt.timedelta(hours=24), AS_OF)


def top_volume_symbols(spark, folder):
    return tr.top_volume_symbols(_trades(spark, folder), 10)


def top_movers_daily(spark, folder):
    return tr.top_movers_daily(_trades(spark, folder), 5)


def zero_volume_share(spark, folder):
    return tr.zero_volume_share(_trades(spark, folder))


def stored_duplicates(spark, folder):
    return tr.stored_duplicates(_trades(spark, folder))


def store_latency_quantiles(spark, folder):
    return tr.store_latency_quantiles(_trades(spark, folder))


def hourly_activity_profile(spark, folder):
    return tr.hourly_activity_profile(_trades(spark, folder))


def approx_price_quantiles(spark, folder):
    return tr.approx_price_quantiles(_trades(spark, folder))


def symbol_case_variants(spark, folder):
    return tr.symbol_case_variants(_trades(spark, folder))


def watchlist_coverage(spark, folder):
    return tr.watchlist_coverage(tb.read_watchlist(spark, folder), _trades(spark, folder))


def unlisted_symbols(spark, folder):
    return tr.unlisted_symbols(tb.read_watchlist(spark, folder), _trades(spark, folder))


def late_trades(spark, folder):
    from tickflow.operators.history import late_trades as late
    return late(_trades(spark, folder))


def backfill_alerts_from_trades(spark, folder):
    return al.backfill_alerts_from_trades(_trades(spark, folder))


def volume_spike_scan(spark, folder):
    return al.volume_spike_scan(_trades(spark, folder), 21_600, 2.0)


def symbol_sessions(spark, folder):
    return sess.symbol_sessions(_trades(spark, folder))


def symbol_correlations(spark, folder):
    return sess.symbol_correlations(_trades(spark, folder))


def market_index(spark, folder):
    return mk.market_index(_trades(spark, folder), tb.read_watchlist(spark, folder))


def unusual_volume(spark, folder):
    return mk.unusual_volume(_trades(spark, folder))


def republish_history(spark, folder):
    """Publish all stored trades, oldest first, to a new topic that can be read from its start."""
    path = os.path.join(fresh_dir(spark, "republish_history"), "topic")
    topic.republish(_trades(spark, folder), path)
    history = T.StructType([schemas.TRADES["id"], *schemas.TOPIC_RECORDS])
    return tb.read_batches(spark, path, history).drop("appended_at")


# ---- stored alerts -------------------------------------------------------

def recent_alerts(spark, folder):
    return ah.recent_alerts(_alerts(spark, folder), 20)


def alert_counts_daily(spark, folder):
    return ah.alert_counts_daily(_alerts(spark, folder))


def alert_message_fields(spark, folder):
    return ah.alert_message_fields(_alerts(spark, folder))


def repeated_alerts(spark, folder):
    return ah.repeated_alerts(_alerts(spark, folder))


def latest_alert_per_symbol(spark, folder):
    return ah.latest_alert_per_symbol(_alerts(spark, folder))


def alert_rate_by_symbol(spark, folder):
    return ah.alert_rate_by_symbol(_trades(spark, folder), _alerts(spark, folder))


def price_as_of_alerts(spark, folder):
    return ah.price_as_of_alerts(_alerts(spark, folder), _trades(spark, folder))


def price_after_alerts(spark, folder):
    return audit.price_after_alerts(_alerts(spark, folder), _trades(spark, folder))


# ---- a detector run ------------------------------------------------------

def _run_tables(spark, folder):
    require_utc(spark)
    return (tb.read_parquet(spark, tb.table_path(folder, "run_trades"), schemas.RUN_TRADES),
            tb.read_parquet(spark, tb.table_path(folder, "run_alerts"), schemas.RUN_ALERTS))


def audit_alert_run(spark, folder):
    return audit.audit_alert_run(*_run_tables(spark, folder))


def alert_lag_by_type(spark, folder):
    return audit.alert_lag_by_type(*_run_tables(spark, folder))


def alert_incidents(spark, folder):
    return inc.alert_incidents(*_run_tables(spark, folder))


def compare_alert_settings(spark, folder):
    """What a detector run would have raised under other settings; the alerts found are stored before they are counted."""
    raised = inc.alerts_by_setting(_run_tables(spark, folder)[0])
    path = os.path.join(fresh_dir(spark, "compare_alert_settings"), "alerts")
    raised.write.parquet(path)
    return inc.compare_settings(spark.read.schema(raised.schema).parquet(path))


# ---- topic records -------------------------------------------------------

def parse_trade_records(spark, folder):
    return rec.parse_trade_records(_topic(spark, folder))


def record_replays(spark, folder):
    return rec.record_replays(_topic(spark, folder))


def producer_retries(spark, folder):
    return rec.producer_retries(_topic(spark, folder))


def offset_gaps(spark, folder):
    return rec.offset_gaps(_topic(spark, folder))


def partition_skew(spark, folder):
    return rec.partition_skew(_topic(spark, folder))


def key_value_mismatch(spark, folder):
    return rec.key_value_mismatch(_topic(spark, folder))


def approx_distinct_symbols_daily(spark, folder):
    return rec.approx_distinct_symbols_daily(_topic(spark, folder))


def heavy_hitter_symbols(spark, folder):
    return rec.heavy_hitter_symbols(_topic(spark, folder), 0.01)


def trade_log(spark, folder):
    return rec.trade_log(_topic(spark, folder), "debug")


def trailing_window_stats(spark, folder):
    return al.trailing_window_stats(_topic(spark, folder), 60)


def retained_records(spark, folder):
    """Rewrite the topic without records older than the 168-hour retention."""
    kept = rec.retained_records(_topic(spark, folder), "2026-03-30 00:00:00", dt.timedelta(hours=168))
    out = os.path.join(fresh_dir(spark, "retained_records"), "topic_records")
    kept.write.mode("errorifexists").partitionBy("partition").parquet(out)
    return spark.read.schema(schemas.TOPIC_RECORDS).parquet(out) \
        .select("partition", "offset", "key", "value", "appended_at")


# ---- loading the trades table and the alerts table ------------------------

def load_topic(spark: SparkSession, records: DataFrame, root: str, batch_id: int = 0, *carried: str) -> dict:
    """Load one batch of topic records into the trades and rejects tables under ``root``.

    The trades keep the record's columns ``carried`` too.  Loading the same batch twice adds nothing, and a load that was cut off
    is made good by the next one.  Returns the table paths.
    """
    trades_path = os.path.join(root, "trades")
    rejects_path = os.path.join(root, "rejects")
    conformed = ing.conformed_records(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = ing.as_trades_table(ing.stored_rows(conformed, *carried), None, *carried)
        tb.write_batch(stored, trades_path, batch_id)
        tb.write_batch(ing.rejected_rows(conformed), rejects_path, batch_id)
    finally:
        conformed.unpersist()
    return {"trades": trades_path, "rejects": rejects_path}


def _position(id_col):
    """(partition, offset) packed into a trade id."""
    return [F.shiftright(id_col, ing.OFFSET_BITS).cast("int").alias("partition"),
            (id_col.bitwiseAND(F.lit((1 << ing.OFFSET_BITS) - 1))).alias("offset")]


def ingest_trade_records(spark, folder):
    paths = load_topic(spark, _topic(spark, folder), fresh_dir(spark, "ingest_trade_records"))
    t = tb.read_batches(spark, paths["trades"], schemas.TRADES)
    return t.select(*_position(F.col("id")), "symbol", "price", "volume", "trade_ts", "ingested_at")


def reject_trade_records(spark, folder):
    paths = load_topic(spark, _topic(spark, folder), fresh_dir(spark, "reject_trade_records"))
    return tb.read_batches(spark, paths["rejects"], schemas.REJECTS)


def store_alerts(alerts: DataFrame, path: str, batch_id: int = 0) -> None:
    """Append detected alerts to the alerts table at ``path``, with row ids, idempotently."""
    rows = al.alert_ids(alerts).select("id", "symbol", "alert_type", "message", "price", "created_at")
    tb.write_batch(rows, path, batch_id)


def read_alert_positions(spark: SparkSession, path: str) -> DataFrame:
    """The alerts table with each alert's record position decoded from its id."""
    a = tb.read_restated(spark, path, schemas.ALERTS, "id")
    rid = F.shiftright(F.col("id"), 1)
    return a.select(*_position(rid), "alert_type", "symbol", "message", "price", "created_at")


def detect_alerts(spark, folder):
    alerts = al.detect_alerts(_topic(spark, folder), 60, 2.0, 5.0)
    path = os.path.join(fresh_dir(spark, "detect_alerts"), "alerts")
    store_alerts(alerts, path)
    return read_alert_positions(spark, path)


# ---- landed frames -------------------------------------------------------

def read_feed_frames(spark, folder):
    return fr.frame_report(_frames(spark, folder))


def flatten_frames(spark, folder):
    return fr.flatten_frames(_frames(spark, folder))


def feed_silences(spark, folder):
    return fr.feed_silences(_frames(spark, folder), 300)


def vendor_lag_quantiles(spark, folder):
    return fr.vendor_lag_quantiles(_frames(spark, folder))


def publish_feed_trades(spark, folder):
    """Publish watchlist trades from landed frames to a file-backed topic.

    The number of frames that are not valid JSON is written beside it.
    """
    frames = _frames(spark, folder)
    root = fresh_dir(spark, "publish_feed_trades")
    out = os.path.join(root, "topic")
    topic.append(fr.publish_feed_trades(frames, tb.read_watchlist(spark, folder)), out, 0)
    fr.unparsed_frames(frames).agg(F.count(F.lit(1)).alias("invalid_frames")) \
        .write.mode("errorifexists").parquet(os.path.join(root, "invalid_frames"))
    return tb.read_batches(spark, out, schemas.MESSAGES)


# ---- table maintenance ---------------------------------------------------

TRADES_BY_DAY = T.StructType(list(schemas.TRADES.fields) + [T.StructField("day", T.DateType())])


def partition_trades_by_day(spark, folder):
    """Rewrite trades partitioned by UTC day of ingest; each run is a complete new version."""
    out = os.path.join(fresh_dir(spark, "partition_trades_by_day"), "trades")
    rewrite_by_day(_trades(spark, folder), out)
    return spark.read.schema(TRADES_BY_DAY).parquet(current_version(spark, out))


def rewrite_by_day(trades: DataFrame, out: str) -> str:
    """Write ``trades`` partitioned by UTC day as a new version under ``out`` and return its path.

    Every run writes a complete table.  ``current_version`` names the newest
    finished one, so a rerun never adds to an earlier version, a run that was
    cut off changes nothing, and nothing stored is removed.  A busy day is
    split over several tasks.  Rows are sorted by symbol and time so that
    Parquet statistics prune symbol and time filters too.
    """
    version = max(tb.finished_batches(trades.sparkSession, out, "version"), default=-1) + 1
    target = os.path.join(out, f"version={version}", f"attempt=a{uuid.uuid4().hex}")
    (trades.withColumn("day", F.to_date("ingested_at"))
     .hint("rebalance", "day")
     .sortWithinPartitions("day", "symbol", "ingested_at")
     .write.partitionBy("day").parquet(target))
    return target


def current_version(spark: SparkSession, out: str) -> str:
    """Path of the newest finished version that ``rewrite_by_day`` wrote under ``out``."""
    versions = tb.finished_batches(spark, out, "version")
    return versions[max(versions)]


def upsert_latest_prices(spark, folder):
    """Merge the trades table into a latest-price table one storage week at a time.

    Each week of ``stored_at`` is one batch, as a weekly load would see it;
    the last batch is merged a second time, which must change nothing.
    Every version of the table is written, and the last one is returned.
    """
    from tickflow.operators.history import merge_latest
    trades = _trades(spark, folder)
    weeks = [r[0] for r in trades.select(F.date_trunc("week", "stored_at").alias("week")).distinct().orderBy("week").collect()]
    root = fresh_dir(spark, "upsert_latest_prices")
    current = None
    for version, week in enumerate(weeks + weeks[-1:]):
        # Bounds on the stored column itself reach the scan, which then skips the other weeks.
        start = F.lit(week)
        batch = trades.where((F.col("stored_at") >= start) & (F.col("stored_at") < start + F.expr("interval 7 days")))
        merged = merge_latest(current, batch)
        path = os.path.join(root, f"v{version:05d}")
        merged.write.mode("errorifexists").parquet(path)
        current = spark.read.parquet(path)
    if current is None:
        return merge_latest(None, trades)
    return current


def dashboard_snapshot(spark, folder):
    from tickflow.plans.dashboard import snapshot
    return snapshot(_trades(spark, folder), _alerts(spark, folder), AS_OF)
