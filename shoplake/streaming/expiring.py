"""Per-path totals on a stream, where a path idle for a while is forgotten
and restarts from zero.

After each micro-batch the state table holds, per path, the weight and the
last arrival time of its current run.  The next batch treats each stored
row as one weighted row at its last arrival time, so a path whose first new
row comes within the idle limit continues its run and any other starts
again; the seeds enter the first batch the same way.  State versions are
written per batch id (see ``sinks.tables``), so a replayed batch rebuilds
the same version.  The stream must arrive in arrival-time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.weblog import DEFAULT_SEEDS, last_run_totals, request_path, seed_rows
from ..sinks.tables import committed_version, read_version, write_version


def apply_batch(batch: DataFrame, batch_id: int, root: str, seeds, idle_seconds: float) -> None:
    spark = batch.sparkSession
    rows = (batch.select(request_path().alias("k"), F.col("received_at").alias("t"), F.lit(1).cast("long").alias("w"))
            .where(F.col("k").isNotNull()))
    prev = committed_version(spark, root, before=batch_id)
    if prev is None:
        carried = seed_rows(seeds, batch, "received_at")
    else:
        carried = read_version(spark, root, prev).select(F.col("path").alias("k"), F.col("last_seen").alias("t"),
                                                        F.col("total").alias("w"))
    state = last_run_totals(rows.unionByName(carried), idle_seconds)
    write_version(state.select(F.col("k").alias("path"), F.col("total").cast("bigint").alias("total"), "last_seen"),
                  root, batch_id)


def start_expiring_counts(log_stream: DataFrame, root: str, checkpoint: str, seeds=DEFAULT_SEEDS,
                          idle_seconds: float = 5.0, trigger: dict | None = None) -> StreamingQuery:
    return (log_stream.writeStream.foreachBatch(lambda b, i: apply_batch(b, i, root, seeds, idle_seconds))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def current_counts(spark, root: str) -> DataFrame:
    return read_version(spark, root)
