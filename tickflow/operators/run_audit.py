"""Reports on a detector run: alerts against the stored trades that raised them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.time import day_of
from tickflow.operators.alert_history import alert_message_fields
from tickflow.operators.alerts import backfill_alerts_from_trades
from tickflow.operators.sequence import exact_quantiles, latest_at_or_before


def first_stored(trades: DataFrame) -> DataFrame:
    """One row per trade message: a message that was stored twice keeps its smallest id."""
    return trades.groupBy("message_no").agg(F.min_by(F.struct(*trades.columns), F.col("id")).alias("t")).select("t.*")


def audit_alert_run(trades: DataFrame, alerts: DataFrame) -> DataFrame:
    """Alerts at fault: ``missing``, ``unexpected``, ``changed`` or ``repeated``.

    The alerts due are recomputed from the stored trades.  An alert that is
    stored once, as due, gives no row.  Returns how often each was stored and
    the message due, null when none is.
    """
    due = backfill_alerts_from_trades(first_stored(trades).withColumn("id", F.col("message_no"))).select(
        F.col("id").alias("message_no"), "alert_type", F.col("message").alias("due_message"))
    compared = alerts.select("message_no", "alert_type", "message").join(due, ["message_no", "alert_type"], "full")
    found = compared.groupBy("message_no", "alert_type").agg(
        F.count("message").alias("stored"), F.max("due_message").alias("due_message"),
        F.count_if(F.col("message") != F.col("due_message")).alias("different"))
    fault = (F.when(F.col("due_message").isNull(), "unexpected").when(F.col("stored") == 0, "missing")
             .when(F.col("different") > 0, "changed").when(F.col("stored") > 1, "repeated"))
    return found.withColumn("fault", fault).where("fault is not null").select(
        "message_no", "alert_type", "fault", "stored", "due_message")


def alert_lag_by_type(trades: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per alert type and UTC day, how long after the trade's ingest its alerts were stored, in milliseconds.

    Quantiles are exact: the smallest lag that occurs and that the stated
    share of alerts does not exceed.  Alerts without a stored trade are only
    counted.
    """
    raised = first_stored(trades).select("message_no", "ingested_at")
    lags = alerts.join(raised, "message_no", "left").select(
        "alert_type", day_of(F.col("created_at")).alias("day"),
        (F.unix_micros("created_at") - F.unix_micros("ingested_at")).alias("lag"))
    keys = ["alert_type", "day"]
    counts = lags.groupBy(*keys).agg(F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("lag").isNull()).alias("unmatched"),
                                     (F.max("lag") / 1000).alias("max_ms"))
    quantiles = exact_quantiles(lags, keys, "lag", [50, 95]).groupBy(*keys).agg(
        *[F.max(F.when(F.col("percent") == p, F.col("lag") / 1000)).alias(f"p{p}_ms") for p in (50, 95)])
    return counts.join(quantiles, keys, "left").select(*keys, "alerts", "unmatched", "p50_ms", "p95_ms", "max_ms")


ALERT_LAG_BY_TYPE_SQL = """
WITH raised AS (SELECT message_no, arg_min(ingested_at, id) AS ingested_at FROM run_trades GROUP BY message_no),
lags AS (SELECT alert_type, CAST(created_at AS DATE) AS day, epoch_us(created_at) - epoch_us(ingested_at) AS lag
         FROM run_alerts LEFT JOIN raised USING (message_no))
SELECT alert_type, day, count(*) AS alerts, count(*) - count(lag) AS unmatched,
       quantile_disc(lag, 0.5) / 1000 AS p50_ms, quantile_disc(lag, 0.95) / 1000 AS p95_ms, max(lag) / 1000 AS max_ms
FROM lags GROUP BY ALL
"""

HORIZONS = (1, 5, 15, 60)


def price_after_alerts(alerts: DataFrame, trades: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Whether prices go on or turn back after an alert, by type, direction and minutes since.

    The price at a horizon is that of the symbol's last trade after the alert
    and no later than the horizon.  All horizons are looked up in one pass
    over the trades.
    """
    direction = alert_message_fields(alerts).select(F.col("id").alias("alert_id"), "direction")
    waiting = (alerts.join(direction, alerts["id"] == F.col("alert_id"))
               .select("alert_type", F.coalesce("direction", F.lit("NONE")).alias("direction"), "symbol", F.col("price").alias("alert_price"),
                       "created_at", F.explode(F.array(*map(F.lit, horizons))).alias("horizon_minutes"))
               .withColumn("until", F.timestamp_micros(F.unix_micros("created_at") + F.col("horizon_minutes") * F.lit(60_000_000).cast("long"))))
    right = trades.select("symbol", F.col("id").alias("trade_id"), F.col("price").alias("later_price"), F.col("ingested_at").alias("trade_at"))
    found = latest_at_or_before(waiting, right, "symbol", "until", "trade_at", "trade_id", ["later_price"], 3_600)
    priced = (F.col("trade_at") > F.col("created_at")) & (F.col("alert_price") != 0)
    before, later = F.col("alert_price").cast("double"), F.col("later_price").cast("double")
    return found.groupBy("alert_type", "direction", "horizon_minutes").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(priced).alias("priced"),
        F.avg(F.when(priced, (later - before) / before * 100)).alias("mean_change"),
        F.count_if(priced & (F.col("later_price") > F.col("alert_price"))).alias("higher"),
        F.count_if(priced & (F.col("later_price") < F.col("alert_price"))).alias("lower"))


PRICE_AFTER_ALERTS_SQL = """
WITH a AS (SELECT id, alert_type, symbol, created_at, price, h.h,
                  coalesce(nullif(regexp_extract(message, '^.* price (UP|DOWN) .*% in ', 1), ''), 'NONE') AS direction
           FROM alerts, (SELECT unnest([1, 5, 15, 60]) AS h) h),
later AS (SELECT a.id, a.h, arg_max(t.price, (t.ingested_at, t.id)) AS later
          FROM a JOIN trades t ON t.symbol = a.symbol AND t.ingested_at > a.created_at AND t.ingested_at <= a.created_at + to_minutes(a.h)
          WHERE a.price <> 0 GROUP BY ALL)
SELECT alert_type, direction, h AS horizon_minutes, count(*) AS alerts, count(later) AS priced,
       avg((CAST(later AS DOUBLE) - CAST(price AS DOUBLE)) / CAST(price AS DOUBLE) * 100) AS mean_change,
       count(*) FILTER (later > price) AS higher, count(*) FILTER (later < price) AS lower
FROM a LEFT JOIN later USING (id, h) GROUP BY ALL
"""
