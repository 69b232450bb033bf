"""How symbols trade over a day and with each other: trading sessions and correlated price changes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.time import day_of


def symbol_sessions(trades: DataFrame, gap_seconds: int = 1_800) -> DataFrame:
    """Stretches of continuous trading per symbol and UTC day, between gaps longer than ``gap_seconds``.

    Trades within one stretch of the gap's length are always in one session.
    They are added up first, in every task, so what is put in order is a few
    rows per symbol and day, however busy the symbol.
    """
    gap = gap_seconds * 1_000_000
    pieces = trades.groupBy("symbol", day_of(F.col("ingested_at")).alias("day"), F.floor(F.unix_micros("ingested_at") / gap).alias("piece")).agg(
        F.min("ingested_at").alias("started_at"), F.max("ingested_at").alias("ended_at"),
        F.count(F.lit(1)).alias("trades"), F.sum("volume").alias("volume"))
    order = Window.partitionBy("symbol", "day").orderBy("piece")
    apart = F.unix_micros("started_at") - F.lag(F.unix_micros("ended_at")).over(order) > gap
    numbered = pieces.withColumn("begins", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("session", F.sum("begins").over(order))
    return numbered.groupBy("symbol", "day", "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("trades").alias("trades"), F.sum("volume").alias("volume")).drop("session")


SYMBOL_SESSIONS_SQL = """
WITH t AS (SELECT symbol, CAST(ingested_at AS DATE) AS day, ingested_at, volume,
                  lag(ingested_at) OVER (PARTITION BY symbol, CAST(ingested_at AS DATE) ORDER BY ingested_at, id) AS prev, id FROM trades),
s AS (SELECT *, sum(CASE WHEN ingested_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY symbol, day ORDER BY ingested_at, id) AS session FROM t)
SELECT symbol, day, min(ingested_at) AS started_at, max(ingested_at) AS ended_at, count(*) AS trades, CAST(sum(volume) AS BIGINT) AS volume
FROM s GROUP BY symbol, day, session
"""

#: Symbols compared with each other in one task, and bars of one stretch of time.
BLOCK, PERIOD = 256, 4_096


def bar_changes(trades: DataFrame, bar_seconds: int = 1_800) -> DataFrame:
    """Relative change of every symbol's last price from one bar to the next: ``symbol``, ``bar``, ``change``."""
    bars = trades.groupBy("symbol", F.floor(F.unix_micros("ingested_at") / (bar_seconds * 1_000_000)).alias("bar")).agg(
        F.max_by("price", F.struct("ingested_at", "id")).cast("double").alias("price"))
    order = Window.partitionBy("symbol").orderBy("bar")
    before = F.when((F.lag("bar").over(order) == F.col("bar") - 1) & (F.lag("price").over(order) != 0), F.lag("price").over(order))
    return bars.withColumn("change", F.col("price") / before - 1).where("change is not null").select("symbol", "bar", "change")


def symbol_correlations(trades: DataFrame, bar_seconds: int = 1_800, min_bars: int = 10) -> DataFrame:
    """Pearson correlation of price changes for every pair of symbols with ``min_bars`` bars in common.

    Symbols are dealt into blocks.  A task holds two blocks over one stretch
    of time as matrices, whose products are the sums that the correlation
    needs; the sums are added up over time.  Pairs in which a symbol does not
    change at all have no correlation and are left out.
    """
    changes = bar_changes(trades, bar_seconds)
    blocks = changes.select("symbol").distinct().count() // BLOCK + 1
    # Taking the mean away changes no correlation and keeps the sums small.
    centred = changes.withColumn("change", F.col("change") - F.avg("change").over(Window.partitionBy("symbol")))
    dealt = (centred.withColumn("own", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
             .withColumn("period", F.floor(F.col("bar") / PERIOD)).drop("other"))

    def extremes(changes, others):
        """Smallest and largest change of every symbol over the bars that it shares with each of the others."""
        low = np.full((changes.shape[1], others.shape[1]), np.inf)
        high = -low
        for k, column in enumerate(changes.T):
            seen = ~np.isnan(column)
            shared = others[seen]
            low[k] = np.where(shared, column[seen, None], np.inf).min(axis=0, initial=np.inf)
            high[k] = np.where(shared, column[seen, None], -np.inf).max(axis=0, initial=-np.inf)
        return low, high

    def sums(rows: pd.DataFrame) -> pd.DataFrame:
        bars, at = np.unique(rows["bar"], return_inverse=True)
        sides = []
        for block in (rows["i"].iat[0], rows["j"].iat[0]):
            mine = (rows["own"] == block).to_numpy()
            names, column = np.unique(rows["symbol"].to_numpy()[mine], return_inverse=True)
            x = np.full((len(bars), len(names)), np.nan)
            x[at[mine], column] = rows["change"].to_numpy()[mine]
            sides.append((names, x, ~np.isnan(x), np.nan_to_num(x)))
        (a, x, x_there, x0), (b, y, y_there, y0) = sides
        there = x_there.T.astype("f8") @ y_there
        first, second = np.nonzero(there)
        if rows["i"].iat[0] == rows["j"].iat[0]:
            first, second = first[first < second], second[first < second]
        (a_low, a_high), (b_low, b_high) = extremes(x, y_there), extremes(y, x_there)
        pick = lambda m: m[first, second]
        found = pd.DataFrame({
            "symbol_a": a[first], "symbol_b": b[second], "n": pick(there).astype("i8"), "a": pick(x0.T @ y_there), "b": pick(x_there.T @ y0),
            "aa": pick((x0 ** 2).T @ y_there), "bb": pick(x_there.T @ y0 ** 2), "ab": pick(x0.T @ y0),
            "a_low": pick(a_low), "a_high": pick(a_high), "b_low": pick(b_low.T), "b_high": pick(b_high.T)})
        turned = {"symbol_a": "symbol_b", "symbol_b": "symbol_a", "a": "b", "b": "a", "aa": "bb", "bb": "aa",
                  "a_low": "b_low", "b_low": "a_low", "a_high": "b_high", "b_high": "a_high"}
        swap = found["symbol_a"] > found["symbol_b"]
        return pd.concat([found[~swap], found[swap].rename(columns=turned)])[found.columns]

    kinds = "symbol_a string, symbol_b string, n long, " + ", ".join(
        f"{c} double" for c in ("a", "b", "aa", "bb", "ab", "a_low", "a_high", "b_low", "b_high"))
    total = dealt.groupBy("i", "j", "period").applyInPandas(sums, kinds).groupBy("symbol_a", "symbol_b").agg(
        *[F.sum(c).alias(c) for c in ("n", "a", "b", "aa", "bb", "ab")],
        *[F.min(c).alias(c) for c in ("a_low", "b_low")], *[F.max(c).alias(c) for c in ("a_high", "b_high")])
    correlation = F.expr("(n * ab - a * b) / sqrt((n * aa - a * a) * (n * bb - b * b))")
    return total.where(f"n >= {min_bars} and a_low < a_high and b_low < b_high").select(
        "symbol_a", "symbol_b", F.col("n").alias("bars"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)).alias("correlation"))


SYMBOL_CORRELATIONS_SQL = """
WITH bars AS (SELECT symbol, epoch_us(ingested_at) // 1800000000 AS bar, CAST(arg_max(price, (ingested_at, id)) AS DOUBLE) AS price FROM trades GROUP BY ALL),
changes AS (SELECT n.symbol, n.bar, n.price / p.price - 1 AS change FROM bars n JOIN bars p ON n.symbol = p.symbol AND p.bar = n.bar - 1 WHERE p.price <> 0)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS bars, corr(a.change, b.change) AS correlation
FROM changes a JOIN changes b ON a.bar = b.bar AND a.symbol < b.symbol GROUP BY ALL
HAVING count(*) >= 10 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
"""
