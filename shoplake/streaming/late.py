"""Late-data side output on a stream.

A row is late when its event-time window had expired before its
micro-batch started: ``window_end + lateness <= H - delay``, where ``H`` is
the highest event time of all earlier batches.  Each batch writes its kept
rows and its late rows to separate outputs (the late ones are kept, not
lost) and stores the new ``H`` as version ``batch id`` of a one-row table,
so a replayed batch reads the same ``H`` it read the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sinks.tables import committed_version, read_version, write_version


def tag_batch(batch: DataFrame, batch_id: int, state_root: str, size: int, delay: int, lateness: int) -> DataFrame:
    spark = batch.sparkSession
    prev = committed_version(spark, state_root, before=batch_id)
    high = read_version(spark, state_root, prev).first()["high"] if prev is not None else None
    start = F.floor(F.col("tp") / size) * size
    late = F.lit(False) if high is None else (start + size + lateness <= F.lit(high) - delay)
    return batch.withColumn("window_start", F.timestamp_seconds(start)).withColumn("is_late", late)


def start_late_tagging(readings: DataFrame, out_dir: str, state_root: str, checkpoint: str, size: int = 10,
                       delay: int = 3, lateness: int = 2, trigger: dict | None = None) -> StreamingQuery:
    """Write ``out_dir/kept`` and ``out_dir/late`` per micro-batch."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        tagged = tag_batch(batch, batch_id, state_root, size, delay, lateness).persist()
        tagged.where(~F.col("is_late")).write.mode("overwrite").parquet(f"{out_dir}/kept/batch={batch_id}")
        tagged.where(F.col("is_late")).write.mode("overwrite").parquet(f"{out_dir}/late/batch={batch_id}")
        prev = committed_version(batch.sparkSession, state_root, before=batch_id)
        old = read_version(batch.sparkSession, state_root, prev) if prev is not None else None
        high = tagged.agg(F.max("tp").alias("high"))
        if old is not None:
            high = high.unionByName(old).agg(F.max("high").alias("high"))
        write_version(high, state_root, batch_id)
        tagged.unpersist()

    return (readings.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
