"""The market as a whole and out of the ordinary: an index over the watchlist, and half-hours of unusual volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.time import day_of, minute_of


def market_index(trades: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per minute with trading, how far the watched symbols' prices stand from the day before, on average.

    A day's members are the symbols with a trade on an earlier day; the last
    price of those days is the base.  Every trade minute of a member changes
    the day's sums by what its price moved since the minute before, so the
    sums run over the minutes of one day, and members that do not trade cost
    nothing.  Trades without a positive price do not count.
    """
    watched = trades.where("price > 0").join(watchlist.select("symbol"), "symbol", "left_semi")
    last = F.max_by("price", F.struct("ingested_at", "id"))
    minutes = watched.groupBy("symbol", day_of(F.col("ingested_at")).alias("day"), minute_of(F.col("ingested_at")).alias("minute")).agg(
        last.alias("price"))
    by_day = Window.partitionBy("symbol").orderBy("day")
    days = (minutes.groupBy("symbol", "day").agg(F.max_by("price", "minute").alias("close"))
            .select("symbol", "day", F.lag("close").over(by_day).alias("base")))
    # One row per day; a symbol is a member from the day after its first one on.
    members = days.groupBy("day").agg(F.count_if(F.col("base").isNull()).alias("joined")).select(
        "day", F.sum("joined").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("members"))

    within = Window.partitionBy("symbol", "day").orderBy("minute")
    before = F.coalesce(F.lag("price").over(within), F.col("base"))
    moved = lambda measure: measure(F.col("price")) - measure(F.col("before"))
    base = F.col("base")
    moves = (minutes.join(days.where("base is not null"), ["symbol", "day"]).withColumn("before", before)
             .groupBy("day", "minute").agg(
                 F.sum(moved(lambda p: p.cast("double") / base.cast("double"))).alias("change"),
                 F.sum(moved(lambda p: (p > base).cast("long"))).alias("up"),
                 F.sum(moved(lambda p: (p < base).cast("long"))).alias("down")))
    so_far = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return moves.join(members, "day").select(
        "minute", (100 * (1 + F.sum("change").over(so_far) / F.col("members"))).alias("index_value"), "members",
        F.sum("up").over(so_far).alias("up"), F.sum("down").over(so_far).alias("down"))


MARKET_INDEX_SQL = """
WITH t AS (SELECT symbol, price, id, ingested_at, CAST(ingested_at AS DATE) AS day, date_trunc('minute', ingested_at) AS minute
           FROM trades WHERE price > 0 AND symbol IN (SELECT symbol FROM watchlist)),
base AS (SELECT d.day, t.symbol, arg_max(t.price, (t.ingested_at, t.id)) AS base
         FROM (SELECT DISTINCT day FROM t) d JOIN t ON t.day < d.day GROUP BY ALL),
minutes AS (SELECT DISTINCT day, minute FROM t JOIN base USING (day, symbol)),
last AS (SELECT m.minute, b.symbol, b.base, coalesce(arg_max(t.price, (t.ingested_at, t.id)), b.base) AS price
         FROM minutes m JOIN base b USING (day) LEFT JOIN t ON t.symbol = b.symbol AND t.day = m.day AND t.minute <= m.minute
         GROUP BY m.minute, b.symbol, b.base)
SELECT minute, 100 * avg(CAST(price AS DOUBLE) / CAST(base AS DOUBLE)) AS index_value, count(*) AS members,
       count(*) FILTER (price > base) AS up, count(*) FILTER (price < base) AS down
FROM last GROUP BY minute
"""


def unusual_volume(trades: DataFrame, slot_minutes: int = 30, history_days: int = 7, mult: int = 5) -> DataFrame:
    """Slots in which a symbol trades more than ``mult`` times its mean volume at that time of day.

    The mean covers the ``history_days`` dates before, those without trades
    included.  Dates with less history than that in the table are left out.
    Trades are added up by slot first, so the look back sees one row per
    symbol and slot.
    """
    length = slot_minutes * 60_000_000
    slots = trades.groupBy("symbol", F.floor(F.unix_micros("ingested_at") / length).alias("slot")).agg(F.sum("volume").alias("volume"))
    at = F.timestamp_micros(F.col("slot") * length)
    number = F.unix_date(day_of(at))
    back = (Window.partitionBy("symbol", F.pmod("slot", F.lit(86_400_000_000 // length))).orderBy(number)
            .rangeBetween(-history_days, -1))
    first_day = trades.agg(F.min(day_of(F.col("ingested_at")))).scalar()
    return (slots.withColumn("before", F.sum("volume").over(back)).withColumn("slot_start", at)
            .where((F.col("before") > 0) & (F.col("volume") * history_days > F.col("before") * mult)
                   & (day_of(at) >= F.date_add(first_day, history_days)))
            .select("symbol", "slot_start", "volume", (F.col("before") / history_days).alias("usual"),
                    (F.col("volume") * history_days / F.col("before")).alias("ratio")))


UNUSUAL_VOLUME_SQL = """
WITH slots AS (SELECT symbol, time_bucket(INTERVAL 30 MINUTE, ingested_at) AS slot_start, CAST(sum(volume) AS BIGINT) AS volume FROM trades GROUP BY ALL),
usual AS (SELECT s.symbol, s.slot_start, s.volume, sum(p.volume) / 7 AS usual
          FROM slots s JOIN slots p ON p.symbol = s.symbol AND p.slot_start IN (SELECT s.slot_start - to_days(k) FROM range(1, 8) r(k)) GROUP BY ALL)
SELECT symbol, slot_start, volume, usual, volume / usual AS ratio FROM usual
WHERE usual > 0 AND volume > 5 * usual AND CAST(slot_start AS DATE) >= (SELECT CAST(min(ingested_at) AS DATE) + 7 FROM trades)
"""
