"""Message-topic sources: read records (batch or stream) and decode their
values.

Transport and decoding are separate: ``read_topic`` talks to the broker
through Spark's Kafka source, while ``decode_values`` works on any frame with
the topic-record shape (``topic, partition, offset, timestamp, key,
value``), such as records already landed as Parquet.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stored_offsets(topic: str, offsets: Mapping[int, int]) -> str:
    """The Kafka source's ``startingOffsets`` JSON for offsets stored per
    partition (the next offset to read)."""
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(offsets.items())}})


def read_topic(spark: SparkSession, servers: str, topics: str | None = None,
               partitions: Mapping[str, list[int]] | None = None, start: str = "earliest",
               end: str | None = None, stream: bool = False) -> DataFrame:
    """Records of the subscribed ``topics`` (comma-separated) or of the
    assigned ``partitions`` ({topic: [partition, ...]}), from ``start``
    (``earliest``, ``latest`` or a ``stored_offsets`` JSON); a batch read
    stops at ``end`` (default ``latest``).  Key and value come back as text."""
    reader = (spark.readStream if stream else spark.read).format("kafka").option("kafka.bootstrap.servers", servers)
    if partitions:
        reader = reader.option("assign", json.dumps({t: list(ps) for t, ps in partitions.items()}))
    else:
        reader = reader.option("subscribe", topics)
    reader = reader.option("startingOffsets", start)
    if not stream:
        reader = reader.option("endingOffsets", end or "latest")
    return reader.load().selectExpr("topic", "partition", "offset", "timestamp",
                                    "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")


def decode_values(records: DataFrame, fmt: str = "string", schema: str | None = None) -> DataFrame:
    """Record metadata plus the value as text (``string``) or as typed
    fields of a JSON object (``json`` with a DDL ``schema``; a value that is
    not a JSON object gives NULL fields and ``valid`` false)."""
    meta = ["topic", "partition", "offset", "timestamp", "key"]
    if fmt == "string":
        return records.select(*meta, "value")
    if fmt == "json":
        parsed = F.from_json("value", schema)
        return records.select(*meta, F.json_object_keys("value").isNotNull().alias("valid"), parsed.alias("v")) \
            .select(*meta, "valid", "v.*")
    raise ValueError(f"unknown value format {fmt!r}")
