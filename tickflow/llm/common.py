"""Helpers shared by the operators: stored intermediates, components of a graph, ragged arrays."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.session import fresh_dir

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"\x20\x09-\x0D"
#: Links that one task joins by union-find, in about 200 MB.
TASK_LINKS = 1_000_000
#: Bytes of rows that Spark hands to a Python worker at once.
BATCH_BYTES = 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage, so a lost executor costs a reread and not a
    recomputation, and it lets later joins split skewed keys, which Spark
    only does for sides that are plain scans.

    From then on the session hands rows to Python in batches of bounded size.
    By default it counts rows only, and thousands of long texts at once take
    hundreds of MB in the executor and again in its Python workers.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANKS}]+")), F.lit(0)).cast("long")


def gather(flat: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Concatenate the slices ``flat[offsets[i]:offsets[i + 1]]`` for every ``i`` in ``picks``."""
    starts = offsets[picks]
    sizes = offsets[picks + 1] - starts
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(starts - (ends - sizes), sizes)]


class Groups:
    """Union-find over integers; the smallest member stands for its group."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        parent = self.parent
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def link(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)

    def forest(self) -> pd.DataFrame:
        nodes = [x for x in self.parent if self.root(x) != x]
        return pd.DataFrame({"a": nodes, "b": [self.root(x) for x in nodes]}, dtype="int64")


def _forests(batches):
    """Union-find over a partition's links; yields every node that is not its group's smallest, with that one."""
    groups = Groups()
    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            groups.link(a, b)
    yield groups.forest()


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected links ``(a, b)``: one ``(node, component_id)`` per node.

    ``component_id`` is the smallest node that can be reached.  Tasks of up to
    ``TASK_LINKS`` links shrink them to forests by union-find; one such task
    solves a small input.  Larger ones go through passes that also contract
    every node into the neighbour that comes first in a random order, which
    removes a constant share of the nodes each time, until one task can take
    the rest.  No pass gathers links outside the cluster.  Nodes without links
    are not in the result.
    """
    edges = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    labels, turn = None, 0
    while True:
        tasks = edges.count() // TASK_LINKS + 1
        edges = stored(edges.repartition(tasks).mapInPandas(_forests, "a long, b long"), "forest")
        if labels is None:
            labels = edges.selectExpr("a as node").union(edges.selectExpr("b")).distinct().withColumn("root", F.col("node"))
        if tasks == 1:
            break
        turn += 1
        rank = F.struct(F.xxhash64("b", F.lit(turn)), F.col("b"))
        both = edges.union(edges.selectExpr("b", "a")).union(edges.selectExpr("a", "a")).union(edges.selectExpr("b", "b"))
        hooks = stored(both.groupBy("a").agg(F.min(rank).alias("m")).select("a", F.col("m.b").alias("to")), "hooks")
        labels = stored(_moved(labels, hooks), "labels")
        edges = stored(edges.join(hooks.toDF("a", "x"), "a").join(hooks.toDF("b", "y"), "b").where("x <> y")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    labels = _moved(labels, edges)
    if turn == 0:
        return labels.withColumnRenamed("root", "component_id")
    labels = stored(labels, "labels")
    smallest = stored(labels.groupBy("root").agg(F.min("node").alias("component_id")), "roots")
    return labels.join(smallest, "root").select("node", "component_id")


def _moved(labels: DataFrame, to: DataFrame) -> DataFrame:
    """Labels with every root replaced by the node that ``to`` names for it, if any."""
    return labels.join(to.toDF("root", "to"), "root", "left").select("node", F.coalesce("to", "root").alias("root"))


def tiles(rows: DataFrame, group: str, member: str, block: int) -> DataFrame:
    """Deal the members of every group of two or more into blocks, and pair up the blocks.

    Adds ``own``, ``i`` and ``j``: the row's block and the two that meet in
    its tile.  A tile holds at most about ``2 * block`` rows, so all pairs of a
    group of any size are compared without gathering the group in one task.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("n")).where("n > 1").select(
        group, F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    dealt = rows.join(stored(sizes, "sizes"), group).withColumn(
        "own", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("blocks", "other")
            .repartition(group, "i", "j").sortWithinPartitions(group, "i", "j"))


def runs(batches, keys: list[str]):
    """Yield each run of rows with equal ``keys`` as one frame, from batches that are sorted by them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = [batch[k].to_numpy() for k in keys]
        cuts = np.flatnonzero(np.logical_or.reduce([v[1:] != v[:-1] for v in values])) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            part = batch.iloc[start:end]
            if held and any(held[-1][k].iat[-1] != part[k].iat[0] for k in keys):
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(part)
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]
