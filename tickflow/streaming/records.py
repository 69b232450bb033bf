"""Record-level streams: exactly-once pass-through, live tail, ingest."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow import schemas
from tickflow.functions.time import utc
from tickflow.operators import ingest as ing
from tickflow.operators.records import RECORD_KEY, parse_messages
from tickflow.sources import tables as tb
from tickflow.streaming import seen


def distinct_record_stream(records: DataFrame) -> DataFrame:
    """Each (partition, offset) once, across micro-batches and restarts.

    Seen positions live in the checkpointed state store.  There is no
    watermark: a replay may arrive at any time, so no position is forgotten.
    """
    return records.dropDuplicates(RECORD_KEY)


def dedup_records(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each distinct record once to Parquet files at ``out``.

    The file sink commits each micro-batch with the checkpoint, so a
    restarted query neither loses nor repeats records.
    """
    return (distinct_record_stream(records).writeStream.format("parquet")
            .option("path", out).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def live_trade_stream(records: DataFrame, since: str | dt.datetime) -> DataFrame:
    """Parsed trade messages appended at or after ``since``, passed on unchecked."""
    kept = distinct_record_stream(records.where(F.col("appended_at") >= utc(since)))
    parsed = parse_messages(kept).where(~F.col("corrupt"))
    return parsed.select("partition", "offset", "symbol", "price", "volume", "vendor_ts", "ingested_at")


def tail(records: DataFrame, since: str | dt.datetime, out: str, checkpoint: str,
         trigger: dict | None = None) -> StreamingQuery:
    """Deliver the live tail as an append stream of Parquet files."""
    return (live_trade_stream(records, since).writeStream.format("parquet").outputMode("append")
            .option("path", out).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def ingest_stream(records: DataFrame, root: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Keep the trades table under ``root`` current from a record stream.

    Records at positions that were read before are dropped, the others are
    conformed, and each micro-batch is written to the trades and rejects
    tables once, however often it runs.
    """
    positions = os.path.join(checkpoint, "seen_positions")
    trades_path = os.path.join(root, "trades")
    rejects_path = os.path.join(root, "rejects")

    def write(batch: DataFrame, batch_id: int) -> None:
        conformed = ing.conform(parse_messages(seen.unseen(batch, positions, batch_id))).persist()
        try:
            tb.write_batch(ing.as_trades_table(ing.stored_rows(conformed)), trades_path, batch_id)
            tb.write_batch(ing.rejected_rows(conformed), rejects_path, batch_id)
            seen.note(batch, positions, batch_id)
        finally:
            conformed.unpersist()

    return (records.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
