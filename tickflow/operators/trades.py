"""Analytics over the stored trades table.

Every function takes the trades DataFrame (schema ``tickflow.schemas.TRADES``)
and returns a new DataFrame.  Symbols are always compared as exact text:
empty and lower-case symbols form their own groups.  Aggregations are
plain ``groupBy`` so Spark combines partial results before the shuffle; a
symbol holding a large share of all trades therefore costs one partial
row per task, not a skewed task.

Each ``*_SQL`` constant states the same result in DuckDB SQL over a view
named ``trades`` (and ``watchlist``, ``alerts`` where read); the tests run
both and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.numbers import nearest_double_quotient, rounded_quotient
from tickflow.functions.time import day_of, millis_between, minute_of, moment


def exact_quotient_sql(num: str, den: str) -> str:
    """DuckDB: the double nearest to the exact ``num / den`` of two HUGEINT expressions.

    The quotient is written out to 20 decimals by long division and parsed once.
    """
    an, ad = f"abs({num})", f"abs({den})"
    return (f"CASE WHEN {den} = 0 THEN NULL ELSE CAST("
            f"(CASE WHEN ({num} < 0) <> ({den} < 0) THEN '-' ELSE '' END) || CAST({an} // {ad} AS VARCHAR)"
            f" || '.' || lpad(CAST(({an} % {ad}) * CAST('100000000000000000000' AS HUGEINT) // {ad} AS VARCHAR),"
            f" 20, '0') AS DOUBLE) END")


# DuckDB: the double nearest to sum(price * volume) / sum(volume).
EXACT_VWAP_SQL = exact_quotient_sql("CAST(sum(price * volume) * 10000 AS HUGEINT)",
                                    "(CAST(sum(volume) AS HUGEINT) * 10000)")


def _notional() -> Column:
    return F.sum(F.col("price") * F.col("volume"))


def latest_prices(trades: DataFrame) -> DataFrame:
    """Newest trade of each symbol by (ingested_at, id); its price, volume and time."""
    newest = F.max(F.struct("ingested_at", "id", "price", "volume")).alias("n")
    return (trades.groupBy("symbol").agg(newest)
            .select("symbol", "n.price", "n.volume", "n.ingested_at")
            .orderBy("symbol"))


LATEST_PRICES_SQL = """
SELECT symbol, price, volume, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ingested_at DESC, id DESC) AS rn
  FROM trades) WHERE rn = 1
"""


def vwap(trades: DataFrame) -> DataFrame:
    """Volume-weighted average price, total volume and trade count per symbol."""
    agg = trades.groupBy("symbol").agg(
        _notional().alias("notional"),
        F.sum("volume").alias("total_volume"),
        F.count(F.lit(1)).alias("trade_count"),
    )
    return (agg.select(
        "symbol",
        nearest_double_quotient(F.col("notional"), F.col("total_volume")).alias("vwap"),
        "total_volume", "trade_count").orderBy("symbol"))


VWAP_SQL = f"""
SELECT symbol,
       {EXACT_VWAP_SQL} AS vwap,
       CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS trade_count
FROM trades GROUP BY symbol
"""


def vwap_rounded(trades: DataFrame) -> DataFrame:
    """Dashboard VWAP: the exact quotient rounded half away from zero to 4 places."""
    agg = trades.groupBy("symbol").agg(
        _notional().alias("notional"),
        F.sum("volume").alias("total_volume"),
        F.count(F.lit(1)).alias("trades"),
    )
    return agg.select(
        "symbol", rounded_quotient(F.col("notional"), F.col("total_volume"), 4).alias("vwap"),
        "total_volume", "trades").orderBy("symbol")


VWAP_ROUNDED_SQL = """
WITH a AS (
  SELECT symbol, CAST(sum(price * volume) * 10000 AS HUGEINT) AS n,
         CAST(sum(volume) AS HUGEINT) AS v, count(*) AS trades
  FROM trades GROUP BY symbol)
SELECT symbol,
       CASE WHEN v = 0 THEN NULL ELSE
         CAST(sign(n) * sign(v) * ((2 * abs(n) + abs(v)) // (2 * abs(v))) AS DECIMAL(38,0))
           * CAST(0.0001 AS DECIMAL(5,4)) END::DECIMAL(38,4) AS vwap,
       CAST(v AS BIGINT) AS total_volume, trades
FROM a
"""


def price_range(trades: DataFrame) -> DataFrame:
    """Lowest and highest price per symbol and their difference."""
    agg = trades.groupBy("symbol").agg(F.min("price").alias("low"), F.max("price").alias("high"))
    return agg.select("symbol", "low", "high", (F.col("high") - F.col("low")).alias("spread")) \
        .orderBy("symbol")


PRICE_RANGE_SQL = """
SELECT symbol, min(price) AS low, max(price) AS high,
       CAST(max(price) - min(price) AS DECIMAL(13,4)) AS spread
FROM trades GROUP BY symbol
"""


def price_range_long(trades: DataFrame) -> DataFrame:
    """Low and high per symbol as two rows (variable, value), for a grouped bar chart."""
    wide = trades.groupBy("symbol").agg(
        F.min("price").cast("double").alias("low"), F.max("price").cast("double").alias("high"))
    return wide.unpivot(["symbol"], ["low", "high"], "variable", "value")


PRICE_RANGE_LONG_SQL = """
SELECT symbol, 'low' AS variable, CAST(min(price) AS DOUBLE) AS value FROM trades GROUP BY symbol
UNION ALL
SELECT symbol, 'high', CAST(max(price) AS DOUBLE) FROM trades GROUP BY symbol
"""


def since(trades: DataFrame, lookback: dt.timedelta, as_of: str | dt.datetime | None = None,
          upper_bound: bool = False) -> DataFrame:
    """Trades ingested strictly after ``as_of - lookback``; ``as_of`` is now unless given.

    There is no upper bound unless ``upper_bound`` is set, matching the
    per-minute panels, which also show trades stamped after ``as_of``.
    The bound is a literal, so it reaches the Parquet scan as a pushed filter.
    """
    start = moment(as_of) - F.expr(f"INTERVAL {int(lookback.total_seconds())} SECONDS")
    cond = F.col("ingested_at") > start
    if upper_bound:
        cond = cond & (F.col("ingested_at") <= moment(as_of))
    return trades.where(cond)


def volume_per_minute(trades: DataFrame, lookback: dt.timedelta = dt.timedelta(minutes=30),
                      as_of: str | dt.datetime | None = None) -> DataFrame:
    """Volume and trade count per symbol and UTC minute in the lookback, newest first."""
    kept = since(trades, lookback, as_of)
    return (kept.groupBy("symbol", minute_of(F.col("ingested_at")).alias("minute"))
            .agg(F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("trade_count"))
            .orderBy(F.desc("minute"), "symbol"))


VOLUME_PER_MINUTE_SQL = """
SELECT symbol, date_trunc('minute', timezone('UTC', ingested_at)) AS minute,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS trade_count
FROM trades
WHERE ingested_at > TIMESTAMPTZ '2026-03-27 20:00:00+00' - INTERVAL 30 MINUTE
GROUP BY 1, 2
"""


def volume_series(trades: DataFrame, lookback: dt.timedelta = dt.timedelta(minutes=30),
                  as_of: str | dt.datetime | None = None) -> DataFrame:
    """Per-minute volume as a 32-bit series, oldest minute first, for charting."""
    kept = since(trades, lookback, as_of)
    return (kept.groupBy("symbol", minute_of(F.col("ingested_at")).alias("minute"))
            .agg(F.sum("volume").try_cast("int").alias("volume"))
            .orderBy("minute", "symbol"))


VOLUME_SERIES_SQL = """
SELECT symbol, date_trunc('minute', timezone('UTC', ingested_at)) AS minute, CAST(sum(volume) AS INTEGER) AS volume
FROM trades
WHERE ingested_at > TIMESTAMPTZ '2026-03-27 20:00:00+00' - INTERVAL 30 MINUTE
GROUP BY 1, 2
"""


RECENT_TRADE_ORDER = ["ingested_at", "id"]
RECENT_TRADE_COLUMNS = ["symbol", "price", "volume", "ingested_at"]


def recent_trades(trades: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest trades across all symbols, ties by the greater id."""
    return trades.orderBy(*map(F.desc, RECENT_TRADE_ORDER)).limit(n).select(RECENT_TRADE_COLUMNS)


RECENT_TRADES_SQL = """
SELECT symbol, price, volume, ingested_at FROM trades
ORDER BY ingested_at DESC, id DESC LIMIT 50
"""


def ohlc_minute_bars(trades: DataFrame) -> DataFrame:
    """One-minute open, high, low, close, volume and count per symbol."""
    order = F.struct("ingested_at", "id")
    return (trades.groupBy("symbol", minute_of(F.col("ingested_at")).alias("minute")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    ))


OHLC_MINUTE_BARS_SQL = """
SELECT symbol, date_trunc('minute', timezone('UTC', ingested_at)) AS minute,
       arg_min(price, (ingested_at, id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ingested_at, id)) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS trades
FROM trades GROUP BY 1, 2
"""


def daily_symbol_stats(trades: DataFrame) -> DataFrame:
    """Per symbol and UTC day: count, volume, VWAP, low, high, first and last ingest."""
    agg = trades.groupBy("symbol", day_of(F.col("ingested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("volume").alias("volume"),
        _notional().alias("notional"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"),
    )
    return agg.select(
        "symbol", "day", "trades", "volume",
        nearest_double_quotient(F.col("notional"), F.col("volume")).alias("vwap"),
        "low", "high", "first_at", "last_at")


DAILY_SYMBOL_STATS_SQL = f"""
SELECT symbol, CAST(timezone('UTC', ingested_at) AS DATE) AS day, count(*) AS trades,
       CAST(sum(volume) AS BIGINT) AS volume,
       {EXACT_VWAP_SQL} AS vwap,
       min(price) AS low, max(price) AS high, min(ingested_at) AS first_at, max(ingested_at) AS last_at
FROM trades GROUP BY 1, 2
"""


def vwap_since(trades: DataFrame, lookback: dt.timedelta = dt.timedelta(hours=24),
               as_of: str | dt.datetime | None = None) -> DataFrame:
    """VWAP per symbol over (as_of - lookback, as_of]."""
    return vwap(since(trades, lookback, as_of, upper_bound=True))


VWAP_SINCE_SQL = f"""
SELECT symbol,
       {EXACT_VWAP_SQL} AS vwap,
       CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS trade_count
FROM trades
WHERE ingested_at > TIMESTAMPTZ '2026-03-27 20:00:00+00' - INTERVAL 24 HOUR
  AND ingested_at <= TIMESTAMPTZ '2026-03-27 20:00:00+00'
GROUP BY symbol
"""


def top_volume_symbols(trades: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the most traded volume, ranked 1..k (ties by symbol)."""
    totals = trades.groupBy("symbol").agg(F.sum("volume").alias("total_volume"))
    order = [F.desc("total_volume"), F.asc("symbol")]
    top = totals.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "symbol", "total_volume")


TOP_VOLUME_SYMBOLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_volume DESC, symbol) AS INTEGER) AS rank,
       symbol, total_volume
FROM (SELECT symbol, CAST(sum(volume) AS BIGINT) AS total_volume FROM trades GROUP BY symbol)
ORDER BY total_volume DESC, symbol LIMIT 10
"""


def top_movers_daily(trades: DataFrame, k: int = 5) -> DataFrame:
    """Per UTC day, the ``k`` symbols with the largest move from first to last trade."""
    order = F.struct("ingested_at", "id")
    per_day = trades.groupBy("symbol", day_of(F.col("ingested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("price", order).alias("first_price"),
        F.max_by("price", order).alias("last_price"),
    ).where((F.col("n") >= 2) & (F.col("first_price") != 0))
    # Exact (last - first) * 100 / first, as integers in units of 0.0001, rounded once.
    pct = nearest_double_quotient((F.col("last_price") - F.col("first_price")) * F.lit(1_000_000),
                                  F.col("first_price") * F.lit(10_000))
    moves = per_day.withColumn("pct_change", pct)
    rank = F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc(F.abs("pct_change")), F.asc("symbol")))
    return (moves.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("day", "rank", "symbol", "first_price", "last_price", "pct_change"))


TOP_MOVERS_DAILY_SQL = f"""
WITH d AS (
  SELECT symbol, CAST(timezone('UTC', ingested_at) AS DATE) AS day, count(*) AS n,
         arg_min(price, (ingested_at, id)) AS first_price,
         arg_max(price, (ingested_at, id)) AS last_price
  FROM trades GROUP BY 1, 2),
m AS (
  SELECT day, symbol, first_price, last_price,
         {exact_quotient_sql("CAST((last_price - first_price) * 1000000 AS HUGEINT)",
                             "CAST(first_price * 10000 AS HUGEINT)")} AS pct_change
  FROM d WHERE n >= 2 AND first_price <> 0),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY abs(pct_change) DESC, symbol) AS INTEGER) AS rank
  FROM m)
SELECT day, rank, symbol, first_price, last_price, pct_change FROM r WHERE rank <= 5
"""


def zero_volume_share(trades: DataFrame) -> DataFrame:
    """Per symbol: trade count, zero-volume count and their ratio."""
    agg = trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count(F.when(F.col("volume") == 0, 1)).alias("zero_volume"),
    )
    return agg.withColumn("share", F.col("zero_volume") / F.col("trades"))


ZERO_VOLUME_SHARE_SQL = """
SELECT symbol, count(*) AS trades, count(*) FILTER (WHERE volume = 0) AS zero_volume,
       CAST(count(*) FILTER (WHERE volume = 0) AS DOUBLE) / count(*) AS share
FROM trades GROUP BY symbol
"""


def stored_duplicates(trades: DataFrame) -> DataFrame:
    """Groups of trades identical in everything but id and stored_at; a report only."""
    keys = ["symbol", "price", "volume", "trade_ts", "ingested_at"]
    return (trades.groupBy(*keys)
            .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("first_id", "copies", "symbol", "ingested_at"))


STORED_DUPLICATES_SQL = """
SELECT min(id) AS first_id, count(*) AS copies, symbol, ingested_at
FROM trades GROUP BY symbol, price, volume, trade_ts, ingested_at HAVING count(*) >= 2
"""


def store_latency_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of storage: count, maximum and approximate quantiles of the write lag."""
    lat = millis_between(F.col("stored_at"), F.col("ingested_at"))
    q = F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy)
    agg = (trades.groupBy(day_of(F.col("stored_at")).alias("day"))
           .agg(F.count(F.lit(1)).alias("n"), F.max(lat).alias("max_ms"), q.alias("q")))
    return agg.select("day", "n", "max_ms", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def hourly_activity_profile(trades: DataFrame) -> DataFrame:
    """Trades, volume and distinct symbols by UTC weekday (1 = Monday) and hour."""
    return (trades.groupBy(
        (F.weekday("ingested_at") + 1).cast("int").alias("weekday"),
        F.hour("ingested_at").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trades"), F.sum("volume").alias("volume"),
             F.count_distinct("symbol").alias("symbols")))


HOURLY_ACTIVITY_PROFILE_SQL = """
SELECT CAST(isodow(timezone('UTC', ingested_at)) AS INTEGER) AS weekday, CAST(hour(timezone('UTC', ingested_at)) AS INTEGER) AS hour,
       count(*) AS trades, CAST(sum(volume) AS BIGINT) AS volume, count(DISTINCT symbol) AS symbols
FROM trades GROUP BY 1, 2
"""


def approx_price_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per symbol: exact count and approximate median and 99th percentile price."""
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.99], accuracy)
    agg = trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("symbol", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))


def canonical_symbol(symbol: Column) -> Column:
    """Symbol without surrounding white space, upper-cased with full case mapping."""
    stripped = F.regexp_replace(symbol, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")
    return F.upper(stripped)


def symbol_case_variants(trades: DataFrame) -> DataFrame:
    """Distinct symbols that collapse to one canonical form with at least one other."""
    per_symbol = (trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("trades"))
                  .withColumn("canonical", canonical_symbol(F.col("symbol")))
                  .where(F.col("canonical") != ""))
    variants = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return (per_symbol.withColumn("variants", variants).where(F.col("variants") >= 2)
            .select("canonical", "symbol", "trades"))


def watchlist_coverage(watchlist: DataFrame, trades: DataFrame) -> DataFrame:
    """Every watched symbol with its stored trade count and last ingest time."""
    per_symbol = trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"), F.max("ingested_at").alias("last_at"))
    joined = per_symbol.join(watchlist.select("symbol", "asset_class"), "symbol", "right")
    return joined.select("symbol", "asset_class",
                         F.coalesce(F.col("trades"), F.lit(0)).alias("trades"), "last_at")


WATCHLIST_COVERAGE_SQL = """
SELECT w.symbol, w.asset_class, coalesce(t.trades, 0) AS trades, t.last_at
FROM watchlist w LEFT JOIN (
  SELECT symbol, count(*) AS trades, max(ingested_at) AS last_at FROM trades GROUP BY symbol) t
ON w.symbol = t.symbol
"""


def unlisted_symbols(watchlist: DataFrame, trades: DataFrame) -> DataFrame:
    """Traded symbols that are not on the watchlist, with their counts and volume."""
    per_symbol = trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("volume").alias("volume"))
    return per_symbol.join(watchlist.select("symbol"), "symbol", "left_anti")


UNLISTED_SYMBOLS_SQL = """
SELECT symbol, count(*) AS trades, CAST(sum(volume) AS BIGINT) AS volume
FROM trades WHERE symbol NOT IN (SELECT symbol FROM watchlist WHERE symbol IS NOT NULL)
GROUP BY symbol
"""


def as_floats(df: DataFrame) -> DataFrame:
    """Every DECIMAL column cast to DOUBLE, as API clients receive numbers."""
    from pyspark.sql.types import DecimalType
    return df.select(*[F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, DecimalType)
                       else F.col(f.name) for f in df.schema.fields])
