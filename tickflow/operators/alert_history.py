"""Analytics over the stored alerts table (schema ``tickflow.schemas.ALERTS``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.time import day_of, seconds_between
from tickflow.operators.sequence import latest_at_or_before


RECENT_ALERT_ORDER = ["created_at", "id"]
RECENT_ALERT_COLUMNS = ["symbol", "alert_type", "message", "price", "created_at"]


def recent_alerts(alerts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest alerts across all symbols, ties by the greater id."""
    return alerts.orderBy(*map(F.desc, RECENT_ALERT_ORDER)).limit(n).select(RECENT_ALERT_COLUMNS)


RECENT_ALERTS_SQL = """
SELECT symbol, alert_type, message, price, created_at FROM alerts
ORDER BY created_at DESC, id DESC LIMIT 20
"""


def alert_counts_daily(alerts: DataFrame) -> DataFrame:
    """Number of alerts per symbol, UTC day and alert type."""
    return alerts.groupBy("symbol", day_of(F.col("created_at")).alias("day"), "alert_type") \
        .agg(F.count(F.lit(1)).alias("alerts"))


ALERT_COUNTS_DAILY_SQL = """
SELECT symbol, CAST(timezone('UTC', created_at) AS DATE) AS day, alert_type, count(*) AS alerts
FROM alerts GROUP BY 1, 2, 3
"""

# The two stored message forms, with their numbers captured as written.
_NUM = r"(-?[0-9][0-9.]*(?:[eE][-+]?[0-9]+)?|-?inf|nan)"
PRICE_MESSAGE_PATTERN = r"^.* price (UP|DOWN) " + _NUM + r"% in ([0-9]+)s \(\$" + _NUM + \
    r" -> \$" + _NUM + r"\)$"
VOLUME_MESSAGE_PATTERN = r"^.* volume spike: " + _NUM + r" \(" + _NUM + r"x the ([0-9]+)s average of " + \
    _NUM + r"\)$"


def alert_message_fields(alerts: DataFrame) -> DataFrame:
    """Direction, sizes and window read back out of each alert's message text."""
    msg = F.col("message")
    is_price = msg.rlike(PRICE_MESSAGE_PATTERN)
    is_volume = ~is_price & msg.rlike(VOLUME_MESSAGE_PATTERN)

    def price_part(i: int):
        return F.when(is_price, F.regexp_extract(msg, PRICE_MESSAGE_PATTERN, i))

    def volume_part(i: int):
        return F.when(is_volume, F.regexp_extract(msg, VOLUME_MESSAGE_PATTERN, i))

    return alerts.select(
        "id",
        price_part(1).alias("direction"),
        price_part(2).try_cast("double").alias("pct"),
        price_part(4).try_cast("double").alias("old_price"),
        price_part(5).try_cast("double").alias("new_price"),
        volume_part(1).try_cast("double").alias("spike_volume"),
        volume_part(2).try_cast("double").alias("ratio"),
        volume_part(4).try_cast("double").alias("avg"),
        F.coalesce(price_part(3), volume_part(3)).try_cast("int").alias("window_s"),
    )


def repeated_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts raised again with identical text for the same symbol and type."""
    return (alerts.groupBy("symbol", "alert_type", "message").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("id").alias("first_id"), F.max("id").alias("last_id"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
        .where(F.col("copies") >= 2))


REPEATED_ALERTS_SQL = """
SELECT symbol, alert_type, message, count(*) AS copies, min(id) AS first_id, max(id) AS last_id,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM alerts GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def latest_alert_per_symbol(alerts: DataFrame) -> DataFrame:
    """Newest alert of each symbol by (created_at, id)."""
    newest = F.max(F.struct("created_at", "id", "alert_type", "message", "price")).alias("a")
    return alerts.groupBy("symbol").agg(newest).select(
        "symbol", "a.id", "a.alert_type", "a.message", "a.price", "a.created_at")


LATEST_ALERT_PER_SYMBOL_SQL = """
SELECT symbol, id, alert_type, message, price, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY created_at DESC, id DESC) AS rn
  FROM alerts) WHERE rn = 1
"""


def alert_rate_by_symbol(trades: DataFrame, alerts: DataFrame) -> DataFrame:
    """Stored alerts per thousand stored trades, for every symbol seen in either table."""
    t = trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("trades"))
    a = alerts.groupBy("symbol").agg(F.count(F.lit(1)).alias("alerts"))
    j = t.join(a, "symbol", "full_outer")
    trades_n = F.coalesce("trades", F.lit(0))
    alerts_n = F.coalesce("alerts", F.lit(0))
    return j.select("symbol", trades_n.alias("trades"), alerts_n.alias("alerts"),
                    F.when(trades_n == 0, F.lit(None).cast("double"))
                    .otherwise(alerts_n * 1000.0 / trades_n).alias("per_thousand"))


ALERT_RATE_BY_SYMBOL_SQL = """
WITH t AS (SELECT symbol, count(*) AS n FROM trades GROUP BY symbol),
     a AS (SELECT symbol, count(*) AS n FROM alerts GROUP BY symbol)
SELECT coalesce(t.symbol, a.symbol) AS symbol, coalesce(t.n, 0) AS trades, coalesce(a.n, 0) AS alerts,
       CASE WHEN coalesce(t.n, 0) = 0 THEN NULL ELSE coalesce(a.n, 0) * 1000.0 / t.n END::DOUBLE AS per_thousand
FROM t FULL OUTER JOIN a ON t.symbol = a.symbol
"""


def price_as_of_alerts(alerts: DataFrame, trades: DataFrame, bucket_seconds: int = 3_600) -> DataFrame:
    """Each alert with its symbol's latest stored trade at or before the alert time."""
    right = trades.select("symbol", F.col("id").alias("trade_id"),
                          F.col("price").alias("trade_price"), F.col("ingested_at").alias("trade_at"))
    left = alerts.select("id", "symbol", "created_at")
    out = latest_at_or_before(left, right, "symbol", "created_at", "trade_at", "trade_id",
                              ["trade_price"], bucket_seconds)
    return out.select("id", "symbol", "created_at", "trade_id", "trade_price", "trade_at",
                      seconds_between(F.col("created_at"), F.col("trade_at")).alias("lag_seconds"))


PRICE_AS_OF_ALERTS_SQL = """
SELECT a.id, a.symbol, a.created_at, t.id AS trade_id, t.price AS trade_price, t.ingested_at AS trade_at,
       (epoch_us(a.created_at) - epoch_us(t.ingested_at)) / 1e6 AS lag_seconds
FROM alerts a ASOF LEFT JOIN (
  SELECT symbol, ingested_at, max(id) AS id, arg_max(price, id) AS price FROM trades GROUP BY 1, 2) t
ON a.symbol = t.symbol AND a.created_at >= t.ingested_at
"""
