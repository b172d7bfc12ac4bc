"""Streaming counters: all-time totals kept in checkpointed state, counts
that start afresh in every micro-batch, and the top entries of each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.texts import token_counts
from ..plans.weblog import request_path, top_paths


def cumulative_path_counts(log_stream: DataFrame) -> DataFrame:
    """All-time hits per path; Spark keeps the totals in the state store."""
    paths = log_stream.select(request_path().alias("path")).where(F.col("path").isNotNull())
    return paths.groupBy("path").agg(F.count(F.lit(1)).alias("hits"))


def start_snapshot_sink(totals: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                        name: str | None = None) -> StreamingQuery:
    """Write the complete totals after every batch as ``out_dir/batch=<id>``.

    A replayed batch rewrites its own folder, so the newest folder always
    holds exactly the totals of the batches committed in the checkpoint.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = totals.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def latest_snapshot(spark, out_dir: str) -> DataFrame:
    """The totals written by the newest batch."""
    snaps = spark.read.parquet(out_dir)
    last = snaps.agg(F.max("batch")).first()[0]
    return snaps.where(F.col("batch") == last).drop("batch")


def start_per_batch_counts(log_stream: DataFrame, out_dir: str, checkpoint: str, top_n: int | None = None,
                           trigger: dict | None = None) -> StreamingQuery:
    """Path hits within each micro-batch, nothing carried between batches
    (optionally only the top ``top_n`` paths), appended per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.select(request_path().alias("path")).where(F.col("path").isNotNull())
                  .groupBy("path").agg(F.count(F.lit(1)).alias("hits"))
                  .withColumn("batch_start", F.lit(batch_id)))
        if top_n:
            counts = top_paths(counts, top_n)
        counts.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return (log_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def word_counts(line_stream: DataFrame, col: str = "value") -> DataFrame:
    """All-time token counts of a stream of text lines (split on single
    spaces with Java rules), kept in the state store."""
    return token_counts(line_stream, col)


def start_word_counts_per_batch(line_stream: DataFrame, out_dir: str, checkpoint: str, col: str = "value",
                                trigger: dict | None = None) -> StreamingQuery:
    """Token counts within each micro-batch only, one folder per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        token_counts(batch, col).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return (line_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
