"""Trades that arrive after ones they belong before: how far back judging has to start again.

Every batch leaves a tail, which holds each symbol's trades of the last window
as they stood after it.  So judging can start again from any batch: from its
tail, with all trades that came since.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.alerts import possible_alert_ids
from tickflow.sources import tables as tb


def late_symbols(new: DataFrame, tail: DataFrame, order: list[str]) -> DataFrame:
    """Symbols with a new trade that comes before one already judged; a tail holds each symbol's last."""
    first = new.groupBy("symbol").agg(F.min(F.struct(*order)).alias("first"))
    last = tail.groupBy("symbol").agg(F.max(F.struct(*order)).alias("last"))
    return first.join(last, "symbol").where(F.col("first") < F.col("last")).select("symbol")


def take_up(new: DataFrame, batches: list[int], tail_of: Callable[[int], DataFrame], received: Callable[[int], DataFrame],
            order: list[str], alerts: str, batch_id: int) -> tuple[DataFrame, DataFrame | None]:
    """The trades to judge in a batch, and the tail that they follow on.

    ``batches`` are all earlier ones in order, ``tail_of`` reads what one left,
    and ``received(b)`` gives the trades that came after batch ``b`` and before
    this one.  Symbols without late trades go on from the last tail.  For the
    others, ever earlier tails are tried, each time twice as far back, until
    one ends before all trades that came after it; so the work follows from
    how late a trade is and not from the length of the history.  The alerts
    that these trades raised before are marked as replaced in ``alerts``.
    """
    if not batches:
        return new, None
    tail = tail_of(batches[-1])
    # Stored, as every step below reads the symbols again.
    notes = os.path.join(alerts, "late_symbols")
    tb.write_batch(late_symbols(new, tail, order), notes, batch_id)
    late = new.sparkSession.read.schema("symbol string").parquet(tb.finished_batches(new.sparkSession, notes)[batch_id])
    if late.isEmpty():
        return new, tail
    tail, back = tail.join(late, "symbol", "left_anti"), 2
    while back <= len(batches):
        again = received(batches[-back]).join(late, "symbol", "left_semi")
        before = tail_of(batches[-back]).join(late, "symbol", "left_semi")
        if late_symbols(new.unionByName(again), before, order).isEmpty():
            tail = tail.unionByName(before)
            break
        back *= 2
    else:
        again = received(-1).join(late, "symbol", "left_semi")
    tb.restate(possible_alert_ids(again), alerts, batch_id)
    return new.unionByName(again), tail
