"""Streaming sinks: files (exactly once through the checkpoint's file log)
and topics (at least once)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_file_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", sep: str = "\t",
                    trigger: dict | None = None) -> StreamingQuery:
    """Append every micro-batch to files under ``path``.  With ``text``
    the columns are joined by ``sep`` into one line (NULL as empty)."""
    out = df
    if fmt == "text":
        out = df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
                        .alias("value"))
    return (out.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_topic_sink(records: DataFrame, servers: str, topic: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Publish ``key``/``value`` columns (and ``partition`` if present)."""
    cols = ["key", "value"] + (["partition"] if "partition" in records.columns else [])
    return (records.select(*cols).writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
