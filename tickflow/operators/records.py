"""Operators over topic records: parsing, audits of the topic, and sketches.

A topic record is named by (partition, offset); rows that share both are
copies from a replayed read, so most operators first keep one row per
record with ``distinct_records``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.functions.json import number_literal, parse_iso_time, parse_once
from tickflow.functions.numbers import fixed, json_number_text
from tickflow.functions.time import day_of, moment, utc
from tickflow.operators.sequence import consecutive_pairs

RECORD_KEY = ["partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (partition, offset); copies are identical, so any one will do."""
    return records.dropDuplicates(RECORD_KEY)


def parse_messages(records: DataFrame) -> DataFrame:
    """Add the parsed trade message fields to each record.

    Adds ``corrupt`` (value is not one JSON object), ``symbol``, ``price``
    and ``volume`` as doubles, ``vendor_ts``, ``ingested_at`` (UTC; null
    when missing or not a time), ``ingested_text`` and ``volume_literal``
    (the number as written, for printing).  Fields of corrupt records are null.
    """
    def field(name: str):
        return lambda m, ok: F.when(ok, m[name])

    return parse_once(records, "value", schemas.TRADE_MESSAGE, {
        "corrupt": lambda m, ok: ~ok,
        "symbol": field("symbol"),
        "price": field("price"),
        "volume": field("volume"),
        "vendor_ts": field("timestamp"),
        "ingested_at": lambda m, ok: parse_iso_time(F.when(ok, m["ingested_at"])),
        "ingested_text": field("ingested_at"),
        "volume_literal": lambda m, ok: F.when(ok, number_literal(F.col("value"), "volume")),
    })


def parse_trade_records(records: DataFrame) -> DataFrame:
    """Typed trade rows, one per distinct record, with corrupt values marked."""
    parsed = parse_messages(distinct_records(records))
    return parsed.select("partition", "offset", "key", "symbol", "price", "volume",
                         "vendor_ts", "ingested_at", "corrupt")


def record_replays(records: DataFrame) -> DataFrame:
    """(partition, offset) pairs read more than once, with their number of copies."""
    return records.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") > 1)


RECORD_REPLAYS_SQL = """
SELECT partition, "offset", count(*) AS copies FROM topic_records
GROUP BY 1, 2 HAVING count(*) > 1
"""


def producer_retries(records: DataFrame) -> DataFrame:
    """Messages published more than once: same key and value at different offsets."""
    pos = F.struct("partition", "offset")
    agg = (distinct_records(records).groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("records"), F.min(pos).alias("f"), F.max(pos).alias("l"))
        .where(F.col("records") >= 2))
    return agg.select("key", "value", "records",
                      F.col("f.partition").alias("first_partition"), F.col("f.offset").alias("first_offset"),
                      F.col("l.partition").alias("last_partition"), F.col("l.offset").alias("last_offset"))


PRODUCER_RETRIES_SQL = """
WITH d AS (SELECT DISTINCT partition, "offset", key, value FROM topic_records)
SELECT key, value, count(*) AS records,
       min({'p': partition, 'o': "offset"}).p AS first_partition, min({'p': partition, 'o': "offset"}).o AS first_offset,
       max({'p': partition, 'o': "offset"}).p AS last_partition, max({'p': partition, 'o': "offset"}).o AS last_offset
FROM d GROUP BY key, value HAVING count(*) >= 2
"""


def offset_gaps(records: DataFrame, bucket_bits: int = 20) -> DataFrame:
    """Runs of offsets missing between the smallest and largest offset of each partition."""
    pairs = consecutive_pairs(records, ["partition"], "offset",
                              F.shiftright(F.col("offset"), bucket_bits))
    gaps = pairs.where(F.col("offset") - F.col("prev") > 1)
    return gaps.select("partition", (F.col("prev") + 1).alias("first_missing"),
                       (F.col("offset") - 1).alias("last_missing"),
                       (F.col("offset") - F.col("prev") - 1).alias("missing"))


OFFSET_GAPS_SQL = """
WITH d AS (SELECT DISTINCT partition, "offset" FROM topic_records),
l AS (SELECT partition, "offset", lag("offset") OVER (PARTITION BY partition ORDER BY "offset") AS prev FROM d)
SELECT partition, prev + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""


def partition_skew(records: DataFrame) -> DataFrame:
    """Records, distinct keys, null keys and share of all records per topic partition."""
    d = distinct_records(records)
    per = d.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("key").alias("distinct_keys"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"))
    total = per.agg(F.sum("records")).scalar()
    return per.withColumn("share", F.col("records") / total)


PARTITION_SKEW_SQL = """
WITH d AS (SELECT DISTINCT partition, "offset", key FROM topic_records)
SELECT partition, count(*) AS records, count(DISTINCT key) AS distinct_keys,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) / (SELECT count(*) FROM d)::DOUBLE AS share
FROM d GROUP BY partition
"""


def key_value_mismatch(records: DataFrame) -> DataFrame:
    """Parsed records whose key differs from the symbol in their value (nulls equal)."""
    parsed = parse_messages(distinct_records(records)).where(~F.col("corrupt"))
    return parsed.where(~F.col("key").eqNullSafe(F.col("symbol"))) \
        .select("partition", "offset", "key", "symbol")


def retained_records(records: DataFrame, as_of: str | dt.datetime | None = None,
                     retention: dt.timedelta = dt.timedelta(hours=168)) -> DataFrame:
    """Distinct records appended at or after ``as_of - retention`` (later ones kept too); ``as_of`` is now unless given."""
    start = moment(as_of) - F.expr(f"INTERVAL {int(retention.total_seconds())} SECONDS")
    return distinct_records(records.where(F.col("appended_at") >= start))


RETAINED_RECORDS_SQL = """
SELECT DISTINCT partition, "offset", key, value, appended_at FROM topic_records
WHERE appended_at >= TIMESTAMPTZ '2026-03-30 00:00:00+00' - INTERVAL 168 HOUR
"""


def tradeable(records: DataFrame) -> DataFrame:
    """Distinct parsed records with a symbol and a valid ingest time."""
    parsed = parse_messages(distinct_records(records))
    return parsed.where(~F.col("corrupt") & F.col("symbol").isNotNull()
                        & F.col("ingested_at").isNotNull())


def approx_distinct_symbols_daily(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact record count and a HyperLogLog estimate of distinct symbols.

    ``rsd`` is the estimator's relative standard deviation; 0.01 keeps the
    estimate well within 5% of the true count.
    """
    t = tradeable(records)
    return t.groupBy(day_of(F.col("ingested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("symbol", rsd).alias("approx_symbols"))


def heavy_hitter_symbols(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols carrying at least ``share`` of all parsed records, with their counts.

    Messages are read for their symbol alone, and before copies of a record
    are dropped, so that only symbols and positions are moved and not the
    texts.  The counts are exact, well inside the error a sketch would allow.
    """
    read = parse_once(records.select(*RECORD_KEY, "value"), "value", schemas.TRADE_MESSAGE,
                      {"symbol": lambda m, ok: F.when(ok, m["symbol"])})
    kept = distinct_records(read.select(*RECORD_KEY, "symbol")).where(F.col("symbol").isNotNull())
    counts = kept.groupBy("symbol").agg(F.count(F.lit(1)).alias("est_records"))
    total = counts.agg(F.sum("est_records")).scalar()
    return counts.where(F.col("est_records") >= F.lit(share) * total)


def trade_log(records: DataFrame, name: str = "debug") -> DataFrame:
    """One readable debug line per record with a symbol and a price.

    ``[name] SYMBL $    123.45 vol=10 partition=3 offset=42``: the symbol is
    padded to 5 characters, the price right-aligned to 10, neither cut.
    """
    parsed = parse_messages(distinct_records(records))
    kept = parsed.where(~F.col("corrupt") & F.col("symbol").isNotNull() & F.col("price").isNotNull())
    sym = F.col("symbol")
    padded_symbol = F.when(F.length(sym) >= 5, sym).otherwise(F.rpad(sym, 5, " "))
    price = fixed(F.col("price"), 2)
    padded_price = F.when(F.length(price) >= 10, price).otherwise(F.lpad(price, 10, " "))
    volume = F.coalesce(json_number_text(F.col("volume_literal"), F.col("volume")), F.lit("None"))
    line = F.concat(F.lit(f"[{name}] "), padded_symbol, F.lit(" $"), padded_price,
                    F.lit(" vol="), volume, F.lit(" partition="), F.col("partition").cast("string"),
                    F.lit(" offset="), F.col("offset").cast("string"))
    return kept.select("partition", "offset", line.alias("line"))


def live_trades(records: DataFrame, since: str | dt.datetime = "2026-03-20 00:00:00") -> DataFrame:
    """Every parsed trade message appended at or after ``since``, fields unchecked."""
    kept = records.where(F.col("appended_at") >= utc(since))
    parsed = parse_messages(distinct_records(kept)).where(~F.col("corrupt"))
    return parsed.select("partition", "offset", "symbol", "price", "volume", "vendor_ts", "ingested_at")
