"""Streaming sources: a landed table read as a stream of its files, text
lines from a replayable directory, and a message topic.

File streams are replayable (the checkpoint records which files were read),
which is what makes restarts exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_stream(spark: SparkSession, path: str, schema=None, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` as a stream (schema taken from the
    files present now unless given)."""
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Text lines of new files under ``path`` (column ``value``)."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(path)


def topic_stream(spark: SparkSession, bootstrap_servers: str, topics: str, starting: str = "earliest",
                 max_offsets: int | None = None) -> DataFrame:
    """Records of ``topics`` (comma-separated) with topic, partition,
    offset, timestamp, and key/value as text."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics).option("startingOffsets", starting))
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    return reader.load().selectExpr("topic", "partition", "offset", "timestamp",
                                    "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
