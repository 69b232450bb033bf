"""Explicit schemas for every shape of trade data.

Inputs are always read with these schemas, never inferred, so a dirty
file cannot change a column's type.
"""

from pyspark.sql import types as T

WATCHLIST = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

# A landed feed frame: arrival number and time, and the frame text.
FEED_FRAMES = T.StructType([
    T.StructField("frame_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("raw", T.StringType()),
])

# One element of a frame's data array: symbol, price, volume, vendor time.
FRAME_ELEMENT = T.StructType([
    T.StructField("s", T.StringType()),
    T.StructField("p", T.DoubleType()),
    T.StructField("v", T.DoubleType()),
    T.StructField("t", T.LongType()),
])

FRAME = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("data", T.ArrayType(FRAME_ELEMENT)),
])

# A record of the keyed trade topic, as landed from the broker.
TOPIC_RECORDS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("appended_at", T.TimestampType()),
])

# The JSON message carried in a topic record's value.
TRADE_MESSAGE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("ingested_at", T.StringType()),
])

TRADES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DecimalType(12, 4)),
    T.StructField("volume", T.IntegerType()),
    T.StructField("trade_ts", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("stored_at", T.TimestampType()),
])

ALERTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("price", T.DecimalType(12, 4)),
    T.StructField("created_at", T.TimestampType()),
])

#: Trades and alerts of one detector run; ``message_no`` counts the topic's messages in order of arrival.
RUN_TRADES = T.StructType([*TRADES.fields, T.StructField("message_no", T.LongType())])
RUN_ALERTS = T.StructType([*ALERTS.fields, T.StructField("message_no", T.LongType())])

REJECTS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# Limits of the stored trade table.
SYMBOL_MAX_LENGTH = 10
PRICE_TYPE = T.DecimalType(12, 4)

#: Published trade messages, as they lie in a file-backed topic.
MESSAGES = T.StructType([
    T.StructField("frame_no", T.LongType()),
    T.StructField("elem_index", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("vendor_ts", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])
