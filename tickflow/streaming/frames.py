"""Publish trade messages continuously as feed frames land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickflow.operators.frames import publish_feed_trades
from tickflow.sources import topic


def frames_to_topic(frames: DataFrame, watchlist: DataFrame, out: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Stream landed frames into keyed messages in the file-backed topic at ``out``.

    The checkpoint records which frame files were processed, and each
    micro-batch is appended to the topic once, so a restart neither skips nor
    repeats a frame.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        topic.append(publish_feed_trades(batch, watchlist), out, batch_id)

    return (frames.writeStream.foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
