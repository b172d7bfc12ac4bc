"""Message-topic sinks: rows become ``key``/``value`` messages.

Encoding is separate from transport: ``topic_records`` builds the messages
with built-in expressions (JSON, CSV or plain text), and ``write_topic``
publishes them with Spark's Kafka sink (at least once).  ``write_topic_files``
lands the same messages as JSON files in the topic-record shape, which is
how the jobs are exercised where no broker is reachable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import csv_line

JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_value(cols: Sequence[str]) -> Column:
    """A JSON object of ``cols``; NULL fields are written as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTIONS)


def topic_records(df: DataFrame, key: str | Column | None, value_cols: Sequence[str],
                  fmt: str = "json") -> DataFrame:
    """Add ``key`` and ``value`` message columns to ``df``."""
    if fmt == "json":
        value = json_value(value_cols)
    elif fmt == "csv":
        value = csv_line(*value_cols)
    elif fmt == "text":
        value = F.concat_ws(" ", *[F.col(c).cast("string") for c in value_cols])
    else:
        raise ValueError(f"unknown message format {fmt!r}")
    k = F.col(key) if isinstance(key, str) else (key if key is not None else F.lit(None).cast("string"))
    return df.withColumn("key", k.cast("string")).withColumn("value", value)


def write_topic(records: DataFrame, servers: str, topic: str, options: dict | None = None) -> None:
    """Publish ``value``, with ``key`` and ``partition`` if present, to a topic."""
    cols = [c for c in ("key", "value", "partition") if c in records.columns]
    (records.select(*cols).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic)
     .options(**(options or {})).save())


def write_topic_files(records: DataFrame, path: str) -> None:
    """Land messages as JSON lines shaped like topic records."""
    records.select("key", "value").write.mode("errorifexists").json(path)
