"""Order-dependent operators that stay parallel on skewed or global orders.

A window over a whole table, or over one very busy key, runs in a single
task.  These helpers split the order into buckets of a monotone function
of the order value, work inside each (key, bucket) partition, and carry
what crosses a bucket edge through a small per-bucket summary that Spark
aggregates and joins back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(df: DataFrame, keys: list[str], value: str, bucket: Column) -> DataFrame:
    """Pairs of consecutive distinct values of ``value`` within each key.

    ``bucket`` must be non-decreasing in ``value``.  Returns ``keys``,
    ``prev`` and ``value`` for every distinct value that has a predecessor.
    """
    base = df.select(*keys, F.col(value).alias("v"), bucket.alias("b")).where(F.col("v").isNotNull())
    w = Window.partitionBy(*keys, "b").orderBy("v")
    local = base.withColumn("lv", F.lag("v").over(w)).where(
        F.col("lv").isNull() | (F.col("lv") != F.col("v")))
    # Largest value of the nearest earlier non-empty bucket, for each bucket.
    edges = base.groupBy(*keys, "b").agg(F.max("v").alias("bmax"))
    wk = Window.partitionBy(*keys).orderBy("b")
    edges = edges.withColumn("prev_bucket_max", F.lag("bmax").over(wk)).drop("bmax")
    firsts = local.where(F.col("lv").isNull()).join(edges, [*keys, "b"], "left") \
        .select(*keys, F.col("prev_bucket_max").alias("prev"), "v")
    inner = local.where(F.col("lv").isNotNull()).select(*keys, F.col("lv").alias("prev"), "v")
    return inner.unionByName(firsts).where(F.col("prev").isNotNull()) \
        .withColumnRenamed("v", value)


def running_max_before(df: DataFrame, keys: list[str], order: str, value: str,
                       bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the maximum ``value`` over rows of the same key with a smaller ``order``.

    ``order`` must be unique within a key and ``bucket`` non-decreasing in it.
    """
    with_b = df.withColumn("_b", bucket)
    w = Window.partitionBy(*keys, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = with_b.withColumn("_local", F.max(value).over(w))
    summary = with_b.groupBy(*keys, "_b").agg(F.max(value).alias("_bmax"))
    wk = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_earlier", F.max("_bmax").over(wk)).drop("_bmax")
    joined = local.join(summary, [*keys, "_b"], "left")
    return joined.withColumn(out, F.greatest("_local", "_earlier")).drop("_b", "_local", "_earlier")


def latest_at_or_before(left: DataFrame, right: DataFrame, key: str, left_time: str,
                        right_time: str, right_tiebreak: str, carried: list[str],
                        bucket_seconds: int = 86_400) -> DataFrame:
    """As-of lookup: for each left row, the right row of the same key with the
    greatest (right_time, right_tiebreak) among those with right_time <= left_time.

    Rows are split by (key, time bucket).  Inside a bucket a running
    ``last`` carries the newest right row forward; a left row with no right
    row earlier in its bucket takes the newest right row of all earlier
    buckets from a per-bucket summary (one row per key and bucket).
    Returns the left columns plus ``right_time``, ``right_tiebreak`` and
    ``carried`` of the match, null when nothing matches.
    """
    bsec = bucket_seconds * 1_000_000
    names = [right_time, right_tiebreak, *carried]
    payload = F.struct(*[F.col(c) for c in names])
    left_row = F.struct(*[F.col(c) for c in left.columns])
    r = right.select(F.col(key).alias("_k"), F.col(right_time).alias("_t"),
                     F.lit(0).alias("_kind"), F.col(right_tiebreak).alias("_tb"),
                     payload.alias("_p"))
    r = r.withColumn("_l", F.lit(None).cast(left.select(left_row.alias("x")).schema["x"].dataType))
    lk = left.select(F.col(key).alias("_k"), F.col(left_time).alias("_t"),
                     F.lit(1).alias("_kind"), F.lit(None).cast(r.schema["_tb"].dataType).alias("_tb"),
                     F.lit(None).cast(r.schema["_p"].dataType).alias("_p"), left_row.alias("_l"))
    bucket = F.floor(F.unix_micros("_t") / F.lit(bsec))
    u = r.unionByName(lk).withColumn("_b", bucket)
    w = Window.partitionBy("_k", "_b").orderBy("_t", "_kind", "_tb") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = u.withColumn("_m", F.last("_p", ignorenulls=True).over(w)).where(F.col("_kind") == 1)
    summary = (r.withColumn("_b", bucket).groupBy("_k", "_b")
               .agg(F.max(F.struct("_t", "_tb", "_p")).alias("_last")))
    needed = (local.where(F.col("_m").isNull()).select("_k", "_b").distinct()
              .withColumn("_last", F.lit(None).cast(summary.schema["_last"].dataType)))
    strictly_earlier = Window.partitionBy("_k").orderBy("_b") \
        .rangeBetween(Window.unboundedPreceding, -1)
    earlier = (summary.unionByName(needed)
               .withColumn("_e", F.max("_last").over(strictly_earlier))
               .groupBy("_k", "_b").agg(F.max("_e._p").alias("_e")))
    matched = local.join(earlier, ["_k", "_b"], "left") \
        .withColumn("_match", F.coalesce("_m", "_e"))
    return matched.select(*[F.col(f"_l.{c}").alias(c) for c in left.columns],
                          *[F.col(f"_match.{c}").alias(c) for c in names])


def exact_quantiles(df: DataFrame, keys: list[str], value: str, percents: list[int], bits: int = 20) -> DataFrame:
    """Exact quantiles of a whole-number ``value`` within groups of any size.

    A quantile is the smallest value that occurs and that ``percent`` of the
    group's values do not exceed.  Counts by the value's upper bits tell which
    stretch of ``2 ** bits`` values holds it, and only that stretch is counted
    value by value, so no group is gathered or sorted as a whole.  Returns
    ``keys``, ``percent`` and ``value``; nulls do not count.
    """
    counts = df.where(F.col(value).isNotNull()).withColumn("_high", F.shiftright(F.col(value), bits))
    upto = Window.partitionBy(*keys).orderBy("_high").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = (counts.groupBy(*keys, "_high").agg(F.count(F.lit(1)).alias("_n"))
                 .withColumn("_upto", F.sum("_n").over(upto)).withColumn("_all", F.sum("_n").over(Window.partitionBy(*keys)))
                 .withColumn("percent", F.explode(F.array(*map(F.lit, percents)))))
    due = F.col("percent") * F.col("_all")
    holding = stretches.where((F.col("_upto") * 100 >= due) & ((F.col("_upto") - F.col("_n")) * 100 < due)).select(
        *keys, "_high", "percent", "_all", (F.col("_upto") - F.col("_n")).alias("_before"))
    within = Window.partitionBy(*keys, "percent").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.groupBy(*keys, "_high", value).agg(F.count(F.lit(1)).alias("_n")).join(holding, [*keys, "_high"])
            .withColumn("_upto", F.col("_before") + F.sum("_n").over(within))
            .where((F.col("_upto") * 100 >= due) & ((F.col("_upto") - F.col("_n")) * 100 < due)).select(*keys, "percent", value))
