"""Daily closings: every symbol's figures after each day, and corrected ones when late trades change a closed day.

``<root>/trades`` and ``<root>/rejects`` hold what was loaded from the topic,
``<root>/closings`` what was published.  A closing keeps the sums behind its
figures, so later ones go on from the last closing and not from old trades.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow import schemas
from tickflow.functions.numbers import nearest_double_quotient
from tickflow.functions.time import day_of
from tickflow.plans.batch import load_topic
from tickflow.session import fresh_dir, require_utc
from tickflow.sources import tables as tb

CLOSINGS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("revision", T.LongType()),
    T.StructField("trades", T.LongType()),
    T.StructField("volume", T.LongType()),
    T.StructField("notional", T.DecimalType(38, 4)),
    T.StructField("low", schemas.PRICE_TYPE),
    T.StructField("high", schemas.PRICE_TYPE),
    T.StructField("last", T.StructType([schemas.TRADES["ingested_at"], schemas.TRADES["id"], schemas.TRADES["price"]])),
])
LOADED = T.StructType([*schemas.TRADES.fields, schemas.TOPIC_RECORDS["appended_at"]])


def closings_after(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """Closings that ``new`` trades give rise to, one for each date of their append, after the ``earlier`` ones.

    A symbol's day with new trades is published even if its figures stay the same.
    """
    key = ["symbol", "day"]
    added = new.groupBy("symbol", day_of(F.col("ingested_at")).alias("day"), day_of(F.col("appended_at")).alias("run_date")).agg(
        F.lit(0).cast("long").alias("revision"), F.count(F.lit(1)).alias("trades"), F.sum("volume").alias("volume"),
        F.sum(F.col("price") * F.col("volume")).cast("decimal(38,4)").alias("notional"), F.min("price").alias("low"),
        F.max("price").alias("high"), F.max(F.struct("ingested_at", "id", "price")).alias("last"))
    standing = earlier.groupBy(*key).agg(F.max_by(F.struct(*CLOSINGS.names[2:]), "revision").alias("c")).select(*key, "c.*")
    rows = added.withColumn("is_new", F.lit(True)).unionByName(
        standing.join(added.select(*key).distinct(), key, "left_semi").withColumn("is_new", F.lit(False)))
    so_far = Window.partitionBy(*key).orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The last closing counts as one more revision than its own number, each new one as one more.
    revision = F.max(F.when(~F.col("is_new"), F.col("revision") + 1)).over(so_far)
    figures = [F.sum(c).over(so_far).cast(CLOSINGS[c].dataType).alias(c) for c in ("trades", "volume", "notional")]
    return rows.select(
        *key, "run_date", (F.coalesce(revision, F.lit(0)) + F.count_if("is_new").over(so_far) - 1).alias("revision"), *figures,
        F.min("low").over(so_far).alias("low"), F.max("high").over(so_far).alias("high"), F.max("last").over(so_far).alias("last"),
        "is_new").where("is_new").drop("is_new")


def close_days(records: DataFrame, root: str, batch_id: int) -> bool:
    """Load one batch of topic records and publish the closings due; returns whether the batch was new.

    A batch holds all records appended on one date or on several, and batches
    come in order of date.  Each date has its own closings, so the table does
    not depend on how many dates a batch makes up for.  A run that was cut off
    is made good by the next one with the same batch.
    """
    spark, path = records.sparkSession, os.path.join(root, "closings")
    require_utc(spark)
    closed = tb.finished_batches(spark, path)
    if batch_id in closed:
        return False
    if closed and batch_id < max(closed):
        raise ValueError(f"batch {batch_id} comes after batch {max(closed)}")
    trades = load_topic(spark, records, root, batch_id, "appended_at")["trades"]
    new = spark.read.schema(LOADED).parquet(tb.finished_batches(spark, trades)[batch_id])
    return tb.write_batch(closings_after(new, tb.read_batches(spark, path, CLOSINGS)), path, batch_id)


def closings(spark: SparkSession, root: str) -> DataFrame:
    """All closings published so far; a day's latest figures have its highest ``revision``."""
    return tb.read_batches(spark, os.path.join(root, "closings"), CLOSINGS).select(
        "symbol", "day", "run_date", "revision", "trades", "volume",
        nearest_double_quotient(F.col("notional"), F.col("volume")).alias("vwap"), "low", "high", F.col("last.price").alias("close"))


def daily_closings(spark: SparkSession, folder: str) -> DataFrame:
    """Take the topic week by week through the standing tables and return what was published."""
    require_utc(spark)
    records, root = tb.read_topic(spark, folder), fresh_dir(spark, "daily_closings")
    weeks = [r[0] for r in records.select(F.date_trunc("week", "appended_at").alias("week")).distinct().orderBy("week").collect()]
    for batch_id, week in enumerate(weeks):
        start = F.lit(week)
        appended = records.where((F.col("appended_at") >= start) & (F.col("appended_at") < start + F.expr("interval 7 days")))
        close_days(tb.spread(appended, "partition", "offset"), root, batch_id)
    return closings(spark, root)
