"""The spike detector as micro-batches over the batch operators.

Each micro-batch is joined by the window tail the previous batch left:
per symbol, the trades whose clock time lies within one window of the
symbol's newest clock.  Clock times of the new trades are a running
maximum of ingested_at over arrival order (appended_at, partition,
offset), seeded by the tail; the trailing-window features then come from
the same operator as batch detection, partitioned by (symbol, time
bucket), so a busy symbol is spread over many tasks instead of holding
one.  The new tail is written under the batch's id once; a rerun batch reads
the same input, finds its alerts and tail already committed, and adds
nothing.

Files may land in another order than their records arrived.  A symbol with
a trade that belongs before ones already judged is judged again from the last
tail before that trade, and its new alerts replace the earlier ones.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickflow.operators import alerts as al
from tickflow.operators.records import parse_messages
from tickflow.operators.sequence import running_max_before
from tickflow.operators.window import trailing_features
from tickflow.sources import tables as tb
from tickflow.streaming import seen
from tickflow.streaming.late import take_up

TRADE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("appended_us", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("volume_literal", T.StringType()),
    T.StructField("us", T.LongType()),
])
#: Judged trades: ``us`` has become the clock time.
TAIL = T.StructType([*TRADE.fields[:-1], T.StructField("clock_us", T.LongType())])

ARRIVAL_BUCKET_BITS = 32  # about 71 minutes of appended_at per bucket
ARRIVAL = ["appended_us", "partition", "offset"]


def batch_trades(batch: DataFrame) -> DataFrame:
    """The trades of a micro-batch that the rules look at."""
    return al.alertable(parse_messages(batch)).select(
        "symbol", "partition", "offset", F.unix_micros("appended_at").alias("appended_us"),
        "price", "volume", "volume_literal", F.unix_micros("ingested_at").alias("us"))


def detect_batch(new: DataFrame, tail: DataFrame | None, window_seconds: int,
                 pct: float, mult: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Alerts of the ``new`` trades, the window tail they leave, and the cached rows behind both."""
    rows = new.select("*", F.lit(None).cast("long").alias("clock_us"), F.lit(True).alias("is_new"))
    if tail is not None:
        old = tail.select(*[c for c in TAIL.names if c != "clock_us"],
                          F.col("clock_us").alias("us"), "clock_us", F.lit(False).alias("is_new"))
        rows = old.unionByName(rows)
    rows = rows.withColumn("_arrival", F.struct(*ARRIVAL))
    rows = running_max_before(rows, ["symbol"], "_arrival", "us",
                              F.shiftright(F.col("appended_us"), ARRIVAL_BUCKET_BITS), "_ahead")
    clock = F.when(F.col("is_new"), F.greatest("us", F.coalesce("_ahead", "us"))).otherwise(F.col("clock_us"))
    rows = rows.select(*[c for c in rows.columns if c not in ("clock_us", "_arrival", "_ahead")],
                       clock.alias("clock_us")).withColumn("clock", F.timestamp_micros("clock_us"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    feats = trailing_features(rows, window_seconds, "clock", ARRIVAL)
    alerts = al.alerts_from_features(feats.where(F.col("is_new")), window_seconds, pct, mult,
                                     time_col="clock")
    newest = rows.groupBy("symbol").agg(F.max("clock_us").alias("_newest"))
    next_tail = (rows.join(newest, "symbol")
                 .where(F.col("clock_us") >= F.col("_newest") - F.lit(int(window_seconds) * 1_000_000))
                 .select(*TAIL.names))
    return alerts, next_tail, rows


def alert_stream(records: DataFrame, path: str, checkpoint: str,
                 window_seconds: int = al.WINDOW_SECONDS, pct: float = al.PRICE_CHANGE_PCT,
                 mult: float = al.VOLUME_SPIKE_MULT, trigger: dict | None = None) -> StreamingQuery:
    """Run the spike rules over a record stream; alerts go to the table at ``path``.

    The trades judged and the window tails live beside the checkpoint, one
    folder per batch id.  Read the alerts with ``tables.read_restated``.
    """
    from tickflow.plans.batch import store_alerts
    spark = records.sparkSession
    tails = os.path.join(checkpoint, "window_tails")
    judged = os.path.join(checkpoint, "judged_trades")
    positions = os.path.join(checkpoint, "seen_positions")

    def write(batch: DataFrame, batch_id: int) -> None:
        tb.write_batch(batch_trades(seen.unseen(batch, positions, batch_id)), judged, batch_id)
        seen.note(batch, positions, batch_id)
        new = spark.read.schema(TRADE).parquet(tb.finished_batches(spark, judged)[batch_id])
        left = tb.finished_batches(spark, tails)
        tail_of = lambda b: spark.read.schema(TAIL).parquet(left[b])
        received = lambda after: tb.read_log(spark, judged, TRADE, after).where(F.col("batch") < batch_id).drop("batch")
        new, tail = take_up(new, sorted(b for b in left if b < batch_id), tail_of, received, ARRIVAL, path, batch_id)
        alerts, next_tail, cached = detect_batch(new, tail, window_seconds, pct, mult)
        try:
            store_alerts(alerts, path, batch_id)
            tb.write_batch(next_tail, tails, batch_id)
        finally:
            cached.unpersist()

    return (records.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
