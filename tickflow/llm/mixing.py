"""Mixing sources to target weights by entropy balancing.

Every source gets a share of all words by its weight, at most ``CAP`` times
its own size.  Among all document rates that meet a source's word target, the
ones nearest to taking each document once (in relative entropy) are an
exponential of the document's length; its strength is the root of the
problem's convex dual, which Newton steps find for all sources in parallel.
Rates are then rounded to whole copies, from long documents to short ones,
each length making up for what the longer ones left over.

Only counts by source and length class meet in one place: a few thousand rows
for a source of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.common import stored

#: Most copies of a document, and most words taken from a source per word it has.
CAP = 3
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Length classes for each doubling of the length.
CLASSES = 64
#: How strongly a document's rate leans on its length: 0 not at all, 1 in proportion.
TILT = 0.25
#: Newton steps, each kept inside a shrinking bracket, which alone would give 2^-60 of its width.
STEPS = 60
#: Parts that a length class is dealt into, so that no class of one source is ranked in a single task.
PARTS = 64


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``target`` of every source from its ``source`` name and ``source_size``.

    With sources in order of the level at which they reach their cap, the
    common level is that of the first source that stays below its own cap once
    all sources before it are at theirs.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    weighted = sizes.withColumn("weight", weight).withColumn("full", F.col("source_size") * CAP / F.col("weight"))
    up = Window.orderBy("full", F.col("source").asc_nulls_last())
    before = up.rowsBetween(Window.unboundedPreceding, -1)
    after = up.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * CAP
    place = F.row_number().over(up)
    levels = weighted.withColumn("place", place).withColumn("level", left / F.sum("weight").over(after)).withColumn(
        "level", F.min(F.when(F.col("level") <= F.col("full"), F.struct("place", "level"))).over(everything)["level"])
    return levels.select("source", "source_size", F.least(
        F.col("source_size") * F.lit(float(CAP)), F.col("weight") * F.coalesce("level", F.lit(0.0))).alias("target"))


def _solved(classes: DataFrame) -> DataFrame:
    """``copies`` for every ``source`` and length class, from its documents ``n``, words ``words`` and the target."""
    rate = f"least({CAP}D, exp(l * c.x))"
    # Words taken at strength l, and their derivative.
    taken = (f"aggregate(classes, struct(0D as f, 0D as g), (a, c) -> struct(a.f + c.words * {rate} as f,"
             f" a.g + if(l * c.x < ln({CAP}D), c.words * c.x * {rate}, 0D) as g))")
    step = f"""
      transform(transform(array(s.l), l -> {taken}), t ->
        transform(array(struct(if(t.f < target, s.l, s.low) as low, if(t.f < target, s.high, s.l) as high,
                               s.l - (t.f - target) / nullif(t.g, 0D) as next)), b ->
          struct(b.low as low, b.high as high,
                 if(b.next > b.low and b.next < b.high, b.next, (b.low + b.high) / 2) as l))[0])[0]"""
    solved = (
        classes.groupBy("source", "target").agg(F.sort_array(F.collect_list(
            F.struct("class", "n", "words", F.pow(F.col("words") / F.col("n"), F.lit(TILT)).alias("x"))), asc=False).alias("classes"))
        .withColumn("least", F.expr("array_min(transform(classes, c -> c.x))"))
        .withColumn("total", F.expr("aggregate(classes, 0D, (a, c) -> a + c.words)"))
        .withColumn("low", F.expr("least(0D, ln(target / total)) / least"))
        .withColumn("high", F.expr(f"ln({CAP}D) / least"))
        .withColumn("l", F.expr(
            f"aggregate(sequence(1, {STEPS}), struct(low as low, high as high, (low + high) / 2 as l), (s, _) -> {step}).l")))
    # due: words that the rates take so far less those taken in whole copies.
    rounded = f"""
      aggregate(classes, struct(0D as due, cast(array() as array<struct<class:int,copies:bigint>>) as done), (s, c) ->
        transform(array(s.due + c.words * {rate}), due ->
          transform(array(cast(greatest(0D, least({CAP}D * c.n, round(due * c.n / c.words))) as bigint)), k ->
            struct(due - k * c.words / c.n as due, concat(s.done, array(struct(c.class as class, k as copies))) as done)
          )[0])[0]).done"""
    return solved.select("source", F.explode(F.expr(rounded)).alias("d")).select("source", "d.class", "d.copies")


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size") -> DataFrame:
    """Decide how many copies of each document the mix takes.

    ``docs`` needs the document's number of words in ``size_col``.  Returns a
    struct ``row`` with the input row, and ``size``, ``source_size``,
    ``target`` and ``copies`` (0 to ``CAP``).  The choice among documents of
    about equal length follows a hash of the id, so reruns agree.  Documents
    without words are taken once and count nothing; a null source is a source
    of its own; repeated rows are documents of their own; an empty table gives
    an empty result.
    """
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long")
    rows = docs.select(
        F.struct("*").alias("row"), F.col(source_col).alias("source"), size.alias("size"),
        F.when(size > 0, F.floor(F.log2(size.cast("double")) * CLASSES)).otherwise(-1).cast("int").alias("class"),
        F.xxhash64(F.col(id_col), F.lit("mix")).alias("draw")).withColumn(
        "part", F.pmod("draw", F.lit(PARTS)).cast("int"))
    parts = stored(rows.groupBy("source", "class", "part").agg(F.count("*").alias("n"), F.sum("size").alias("words")), "parts")
    sources = stored(targets(parts.groupBy("source").agg(F.sum("words").alias("source_size"))), "targets")
    same = F.col("source").eqNullSafe(F.col("s"))
    classes = (parts.where("class >= 0").groupBy("source", "class").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
               .join(sources.select(F.col("source").alias("s"), "target"), same).drop("s"))
    copies = _solved(classes).toDF("s", "c", "class_copies")
    # A document's rank in its class: those of earlier parts, then its place in its own part.
    earlier = Window.partitionBy("source", "class").orderBy("part")
    plan = stored(
        parts.withColumn("earlier", F.sum("n").over(earlier) - F.col("n"))
        .withColumn("class_n", F.sum("n").over(Window.partitionBy("source", "class")))
        .join(copies, same & (F.col("class") == F.col("c")), "left").drop("s", "c")
        .join(sources.withColumnRenamed("source", "s"), same)
        .selectExpr("source as s", "class as c", "part as p", "earlier", "class_n", "class_copies", "source_size", "target"), "plan")
    rank = F.row_number().over(Window.partitionBy("source", "class", "part").orderBy("draw"))
    placed = rows.withColumn("rank", rank).join(
        plan, same & (F.col("class") == F.col("c")) & (F.col("part") == F.col("p")))
    whole = F.floor(F.col("class_copies") / F.col("class_n"))
    extra = F.col("class_copies") - whole * F.col("class_n") >= F.col("earlier") + F.col("rank")
    return placed.select("row", "size", "source_size", "target", F.coalesce(
        (whole + extra.cast("int")), F.lit(1)).cast("int").alias("copies"))
