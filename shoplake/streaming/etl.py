"""Topic-to-table and topic-to-topic streaming jobs.

Each micro-batch of topic records is decoded with the batch code
(``plans.activity``) and handed to a writer: a JDBC append (one batched
transaction per task), a Parquet folder per batch id, or a topic.  Writers
that key their output by batch id make a replayed batch overwrite, not
duplicate, what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..plans.activity import decode, quarantine
from ..sources.jdbc import append


def parquet_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
    return write


def jdbc_writer(url: str, table: str, properties: dict | None = None,
                batch_size: int = 1000) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        append(df, url, table, properties, batch_size)
    return write


def start_topic_to_table(topic: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                         bad: Callable[[DataFrame, int], None] | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Decode activity records of every micro-batch and write them; records
    that are not JSON objects go to ``bad`` when given, else are skipped."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        write(decode(batch), batch_id)
        if bad is not None:
            bad(quarantine(batch), batch_id)

    return (topic.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
