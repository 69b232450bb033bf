"""Order checks and incremental maintenance over the stored trades table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.time import seconds_between
from tickflow.operators.sequence import running_max_before


def late_trades(trades: DataFrame, bucket_bits: int = 16) -> DataFrame:
    """Trades ingested earlier than some trade of their symbol with a smaller id.

    ``behind_seconds`` is how far the largest earlier-stored ingest time is
    ahead of the trade's own.  Ids are split into ranges of
    ``2^bucket_bits`` so a busy symbol is spread over many tasks.
    """
    t = trades.select("id", "symbol", "ingested_at", F.unix_micros("ingested_at").alias("us"))
    with_max = running_max_before(t, ["symbol"], "id", "us",
                                  F.shiftright(F.col("id"), bucket_bits), "ahead_us")
    late = with_max.where(F.col("ahead_us") > F.col("us"))
    return late.select("id", "symbol", "ingested_at",
                       ((F.col("ahead_us") - F.col("us")) / 1_000_000.0).alias("behind_seconds"))


LATE_TRADES_SQL = """
WITH m AS (
  SELECT id, symbol, ingested_at,
         max(ingested_at) OVER (PARTITION BY symbol ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM trades)
SELECT id, symbol, ingested_at, (epoch_us(ahead) - epoch_us(ingested_at)) / 1e6 AS behind_seconds
FROM m WHERE ahead > ingested_at
"""

LATEST_COLUMNS = ["symbol", "id", "price", "volume", "ingested_at"]


def merge_latest(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of trades into a table holding each symbol's latest trade.

    A symbol's row is replaced only by a batch trade with a greater
    (ingested_at, id); new symbols are inserted.  The merge is a max over
    (ingested_at, id), so it is order-independent and merging a batch twice
    changes nothing.
    """
    latest = batch.select(*LATEST_COLUMNS)
    rows = latest if target is None else target.select(*LATEST_COLUMNS).unionByName(latest)
    best = F.max(F.struct("ingested_at", "id", "price", "volume")).alias("b")
    return rows.groupBy("symbol").agg(best).select(
        "symbol", "b.id", "b.price", "b.volume", "b.ingested_at")
