"""Topic (Kafka-shaped) sources.

A topic record carries ``topic, partition, offset, timestamp, key, value``.
Live brokers are read with Spark's Kafka source; the same records stored as a
table or as files with those columns are read with the functions here, so the
downstream jobs do not care which one feeds them.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value")


def kafka_stream(spark: SparkSession, brokers: str, topics: list[str] | None = None,
                 offsets: dict[str, dict[int, int]] | None = None,
                 starting: str = "latest") -> DataFrame:
    """Subscribe to ``topics`` from ``starting``, or assign partitions from stored offsets.

    ``offsets`` maps topic -> partition -> next offset to read; when given the
    partitions are assigned explicitly instead of subscribed, as a consumer
    restarting from its own committed progress does.  Keys and values are
    cast from bytes to text.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
    if offsets:
        assign = {t: sorted(int(p) for p in parts) for t, parts in offsets.items()}
        start = {t: {str(p): int(o) for p, o in parts.items()} for t, parts in offsets.items()}
        reader = (reader.option("assign", json.dumps(assign))
                  .option("startingOffsets", json.dumps(start)))
    else:
        reader = reader.option("subscribe", ",".join(topics or [])).option("startingOffsets", starting)
    return (reader.load()
            .select("topic", "partition", "offset", "timestamp",
                    F.col("key").cast("string").alias("key"),
                    F.col("value").cast("string").alias("value")))


def topic_file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None,
                      glob: str | None = None) -> DataFrame:
    """Topic records stored as Parquet files arriving in a folder, read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def stored_offsets_from_start(records: DataFrame, skip: int) -> DataFrame:
    """Per (topic, partition): first offset + ``skip``, as a stored-offset table."""
    return (records.groupBy("topic", "partition")
            .agg((F.min("offset") + F.lit(skip)).alias("next_offset")))


def read_from_offsets(records: DataFrame, topic: str, stored: DataFrame) -> DataFrame:
    """Records of ``topic`` from each partition's stored next offset, each offset once.

    Partitions without a stored offset start from their first record.  The
    stored-offset table has one row per partition, so it is broadcast; its size
    is bounded by the topic's partition count, not by the data.
    """
    starts = F.broadcast(stored.where(F.col("topic") == topic)
                         .select("partition", "next_offset"))
    chosen = (records.where(F.col("topic") == topic)
              .join(starts, "partition", "left")
              .where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))))
    return (chosen.select("topic", "partition", "offset", F.col("timestamp").cast("timestamp"), "value")
            .dropDuplicates(["partition", "offset"]))
