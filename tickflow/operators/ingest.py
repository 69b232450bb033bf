"""Conform parsed trade messages to the stored trades table.

A record is stored when its value is a JSON object and its fields fit the
table: symbol present with at most 10 characters (empty allowed, case and
spaces kept), price present and, rounded half away from zero to 4 places,
below 10^8 in absolute value, volume present and, rounded to an integer,
inside the 32-bit range, and ingested_at a valid ISO-8601 time.  Zero and
negative numbers pass.  Everything else is a reject with a reason.

Row ids are not a sequence: a stored trade's id packs its record
position, ``partition * 2^44 + offset``, so reloading the same records
gives the same ids and a replay can be recognised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow import schemas
from tickflow.operators.records import distinct_records, parse_messages

OFFSET_BITS = 44


def record_id(partition: Column, offset: Column) -> Column:
    """Stable 64-bit id of a topic record; an offset that does not fit is an error, not another record's id."""
    fits = F.when(offset >= 1 << OFFSET_BITS, F.raise_error(F.lit(f"offset of 2^{OFFSET_BITS} or more")).cast("long"))
    return F.shiftleft(partition.cast("long"), OFFSET_BITS) + F.coalesce(fits, offset)


def conform(parsed: DataFrame) -> DataFrame:
    """Add the stored column values and ``reason`` (null when the record is stored)."""
    price = F.round(F.col("price"), 4).try_cast("decimal(12,4)")
    volume = F.round(F.col("volume"), 0).try_cast("int")
    reason = (
        F.when(F.col("corrupt"), F.lit("value is not a JSON object"))
        .when(F.col("symbol").isNull(), F.lit("symbol is missing"))
        .when(F.length("symbol") > schemas.SYMBOL_MAX_LENGTH, F.lit("symbol is longer than 10 characters"))
        .when(F.col("price").isNull(), F.lit("price is missing"))
        .when(price.isNull(), F.lit("price does not fit DECIMAL(12,4)"))
        .when(F.col("volume").isNull(), F.lit("volume is missing"))
        .when(volume.isNull(), F.lit("volume is outside the 32-bit range"))
        .when(F.col("ingested_at").isNull(), F.lit("ingested_at is missing or not an ISO-8601 time"))
    )
    return parsed.withColumn("stored_price", price).withColumn("stored_volume", volume) \
        .withColumn("reason", reason)


def conformed_records(records: DataFrame) -> DataFrame:
    """Distinct records, parsed and conformed."""
    return conform(parse_messages(distinct_records(records)))


def stored_rows(conformed: DataFrame, *carried: str) -> DataFrame:
    """The records the trades table holds, with its column types, and the columns ``carried`` of the record."""
    ok = conformed.where(F.col("reason").isNull())
    return ok.select("partition", "offset", "symbol",
                     F.col("stored_price").alias("price"),
                     F.col("stored_volume").alias("volume"),
                     F.col("vendor_ts").alias("trade_ts"),
                     "ingested_at", *carried)


def rejected_rows(conformed: DataFrame) -> DataFrame:
    """The records the trades table cannot hold, with the value text and a reason."""
    return conformed.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")


def ingest_trade_records(records: DataFrame) -> DataFrame:
    return stored_rows(conformed_records(records))


def reject_trade_records(records: DataFrame) -> DataFrame:
    return rejected_rows(conformed_records(records))


def as_trades_table(stored: DataFrame, stored_at: Column | None = None, *carried: str) -> DataFrame:
    """Stored rows in the trades table layout: a stable id and a storage time; ``carried`` columns follow."""
    return stored.select(
        record_id(F.col("partition"), F.col("offset")).alias("id"),
        "symbol", "price", "volume", "trade_ts", "ingested_at",
        (stored_at if stored_at is not None else F.current_timestamp()).alias("stored_at"), *carried)
