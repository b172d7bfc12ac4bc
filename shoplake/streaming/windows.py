"""Event-time windows on a live stream with a watermark.

A window keeps accepting rows until the watermark (highest event time seen
minus ``delay``) passes its end plus ``lateness``; Spark expresses both as one
watermark delay of ``delay + lateness``.  In update mode every revision of a
window is emitted; the last one per window is its final value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_counts_with_lateness(readings: DataFrame, size: int = 10, delay: int = 3,
                                lateness: int = 2) -> DataFrame:
    ts = F.timestamp_seconds("tp").alias("ts")
    rows = readings.select("sensor_id", ts, "temp").withWatermark("ts", f"{delay + lateness} seconds")
    return (rows.groupBy("sensor_id", F.window("ts", f"{size} seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"), F.max("temp").alias("max_temp"))
            .select("sensor_id", F.col("w.start").alias("window_start"), "readings", "max_temp"))


def session(rows: DataFrame, keys: Sequence[str], at: str, gap: int, aggs: Mapping[str, Column],
            delay: int = 0) -> DataFrame:
    """Sessions of ``keys``, closed by more than ``gap`` seconds without rows
    in event time ``at`` (epoch seconds); ``session_end`` is ``gap`` after the
    last row.

    A session is given once the watermark, ``delay`` seconds behind the newest
    row, has passed its end.  Until then a late row may extend it or join it with
    another one.
    """
    timed = rows.withColumn("_t", F.timestamp_seconds(at)).withWatermark("_t", f"{delay} seconds")
    return (timed.groupBy(*keys, F.session_window("_t", f"{gap} seconds").alias("_w"))
            .agg(*[a.alias(n) for n, a in aggs.items()])
            .select(*keys, F.col("_w.start").alias("session_start"), F.col("_w.end").alias("session_end"), *aggs))
