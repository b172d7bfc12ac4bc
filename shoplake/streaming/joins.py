"""Joins of two live streams within bounds of event time.

Times are epoch seconds.  Each side may be ``delay`` seconds out of order; a row
stays in the state only until the watermarks say that no partner can follow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _timed(rows: DataFrame, at: str, name: str, delay: int) -> DataFrame:
    return rows.withColumn(name, F.timestamp_seconds(at)).withWatermark(name, f"{delay} seconds")


def interval_join(left: DataFrame, right: DataFrame, key: str, lt: str, rt: str, lower: int, upper: int,
                  delay: int = 0) -> DataFrame:
    """Rows with equal ``key`` and ``lt + lower < rt < lt + upper``."""
    l = _timed(left, lt, "_lt", delay)
    r = _timed(right, rt, "_rt", delay).withColumnRenamed(key, "_key")
    near = F.expr(f"_rt > _lt + make_dt_interval(0, 0, 0, {lower}) AND _rt < _lt + make_dt_interval(0, 0, 0, {upper})")
    return l.join(r, (F.col(key) == F.col("_key")) & near).drop("_key", "_lt", "_rt")


def window_join(left: DataFrame, right: DataFrame, on: Sequence[str], lt: str, rt: str, size: int,
                delay: int = 0) -> DataFrame:
    """Pairs with equal ``on`` in the same ``size``-second window; adds its
    ``window_start`` in epoch seconds."""
    l, r = (_timed(side, at, "_t", delay).withColumn("_w", F.window("_t", f"{size} seconds")).drop("_t")
            for side, at in ((left, lt), (right, rt)))
    return l.join(r, [*on, "_w"]).withColumn("window_start", F.unix_seconds("_w.start")).drop("_w")
