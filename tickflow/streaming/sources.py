"""Streaming sources: landed Parquet files, or a Kafka topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a folder as they land, oldest first.

    ``path`` may also name a single file; the stream then watches its folder
    for files of that name only.  It can lie in any store that Spark reads.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    named = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = named.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.exists(named) and store.getFileStatus(named).isFile():
        reader = reader.option("pathGlobFilter", named.getName())
        path = named.getParent().toString()
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, servers: str, topic: str, start: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream a Kafka topic as topic records (needs the Spark Kafka connector).

    ``start`` is ``earliest`` or ``latest`` and applies only when the query
    has no checkpoint yet.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", start))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(F.col("partition").cast("int"), F.col("offset").cast("long"),
                      F.col("key").cast("string"), F.col("value").cast("string"),
                      F.col("timestamp").alias("appended_at"))


def kafka_sink(df: DataFrame, servers: str, topic: str, checkpoint: str):
    """Publish ``key``/``value`` rows to a Kafka topic (needs the Spark Kafka connector)."""
    return (df.select("key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
