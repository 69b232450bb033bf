"""Operators over landed feed frames (schema ``tickflow.schemas.FEED_FRAMES``).

A frame's ``raw`` text is a JSON object with a ``type`` and, for trade
frames, a ``data`` array of elements ``{s, p, v, t}``.  Frames are read
with explicit schemas; text that does not parse stays visible as an
unparsed frame instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow import schemas
from tickflow.functions.json import PARSE_OPTIONS, parse_once, string_field
from tickflow.functions.time import day_of
from tickflow.operators.sequence import consecutive_pairs

# Envelope read only to validate the text and find its type: a string
# field accepts any JSON value, so no frame is rejected for its shape.
_ENVELOPE = T.StructType([T.StructField("type", T.StringType())])
_ELEMENTS = T.StructType([*_ENVELOPE.fields, T.StructField("data", T.ArrayType(T.StringType()))])
_DATA_SIZE = T.StructType([T.StructField("data", T.ArrayType(T.StringType()))])


def frame_report(frames: DataFrame) -> DataFrame:
    """Per frame: whether it parses, its type when it is a string, and its element count."""
    def frame_type(env, ok):
        return F.when(ok, string_field(F.col("raw"), "type"))

    def n_elements(env, ok):
        n = F.when(ok, F.size(F.from_json(F.col("raw"), _DATA_SIZE)["data"])).cast("int")
        return F.when(n >= 0, n)

    report = parse_once(frames, "raw", _ENVELOPE, {
        "parsed": lambda env, ok: ok,
        "frame_type": frame_type,
        "n_elements": n_elements,
    })
    return report.select("frame_no", "received_at", "parsed", "frame_type", "n_elements")


def flatten_frames(frames: DataFrame) -> DataFrame:
    """One typed row per element of every trade frame, stamped with the arrival time."""
    staged = parse_once(frames.select("frame_no", "received_at", "raw"), "raw", _ELEMENTS, {
        "data": lambda f, ok: F.when(ok & (f["type"] == "trade"), f["data"]),
    })
    # Elements are read one by one, so that one which is not an object leaves the others alone.
    texts = staged.where(F.col("data").isNotNull()).select(
        "frame_no", "received_at", F.posexplode("data").alias("elem_index", "text"))
    elems = texts.select("*", F.from_json("text", schemas.FRAME["data"].dataType.elementType, PARSE_OPTIONS).alias("e"))
    return elems.select(
        "frame_no", F.col("elem_index").cast("int"),
        F.col("e.s").alias("symbol"), F.col("e.p").alias("price"), F.col("e.v").alias("volume"),
        F.col("e.t").alias("vendor_ts"), F.col("received_at").alias("ingested_at"))


def iso_utc_text(ts) -> "F.Column":
    """ISO-8601 text with microseconds and an explicit +00:00 offset."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def to_messages(elements: DataFrame) -> DataFrame:
    """Keyed trade messages: key = symbol, value = the JSON message with nulls kept."""
    body = F.struct(
        F.col("symbol"), F.col("price"), F.col("volume"),
        F.col("vendor_ts").alias("timestamp"), iso_utc_text(F.col("ingested_at")).alias("ingested_at"))
    return elements.withColumn("key", F.col("symbol")) \
        .withColumn("value", F.to_json(body, {"ignoreNullFields": "false"}))


def publish_feed_trades(frames: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Trade messages for watchlist symbols, one per trade element, ready for the topic."""
    elems = flatten_frames(frames)
    watched = elems.join(watchlist.select("symbol"), "symbol", "left_semi")
    return to_messages(watched).select("frame_no", "elem_index", "key", "symbol", "price",
                                       "volume", "vendor_ts", "ingested_at", "value")


def unparsed_frames(frames: DataFrame) -> DataFrame:
    """Frames whose text is not a JSON object."""
    checked = parse_once(frames, "raw", _ENVELOPE, {"_parsed": lambda env, ok: ok})
    return checked.where(~F.col("_parsed")).drop("_parsed")


def feed_silences(frames: DataFrame, gap_seconds: int = 300, bucket_seconds: int = 3_600) -> DataFrame:
    """Stretches of more than ``gap_seconds`` without any frame arriving."""
    t = frames.select(F.unix_micros("received_at").alias("us"))
    pairs = consecutive_pairs(t, [], "us", F.floor(F.col("us") / F.lit(bucket_seconds * 1_000_000)))
    gaps = pairs.where(F.col("us") - F.col("prev") > gap_seconds * 1_000_000)
    return gaps.select(F.timestamp_micros("prev").alias("gap_start"),
                       F.timestamp_micros("us").alias("gap_end"),
                       ((F.col("us") - F.col("prev")) / 1_000_000.0).alias("seconds"))


FEED_SILENCES_SQL = """
WITH d AS (SELECT DISTINCT received_at FROM feed_frames),
l AS (SELECT received_at, lag(received_at) OVER (ORDER BY received_at) AS prev FROM d)
SELECT prev AS gap_start, received_at AS gap_end,
       (epoch_us(received_at) - epoch_us(prev)) / 1e6 AS seconds
FROM l WHERE epoch_us(received_at) - epoch_us(prev) > 300 * 1000000
"""


def vendor_lag_quantiles(frames: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of arrival: element count and approximate quantiles of vendor lag (ms)."""
    e = flatten_frames(frames).where(F.col("vendor_ts").isNotNull())
    lag = (F.unix_millis("ingested_at") - F.col("vendor_ts")).cast("double")
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    agg = e.groupBy(day_of(F.col("ingested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))
