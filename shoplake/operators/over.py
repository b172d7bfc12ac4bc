"""OVER-window and running-state operators by name, on top of the
bucketed ``ordered`` helpers (exact results, hot keys spread over tasks).

``bucket`` must grow with the order (for example ``floor(ts / 3600)``) and
should hold a bounded number of rows of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import ordered


def over_unbounded_range(df: DataFrame, keys: Sequence[str], order: Column, bucket: Column,
                         specs: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Aggregates from the key's start to the current row, rows with an
    equal ``order`` value sharing one result (RANGE frame)."""
    return ordered.running(df, keys, bucket, [order], specs, ties_share=True)


def over_unbounded_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
                        specs: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Aggregates from the key's start to the current row, row by row
    (``order`` must be unique per key)."""
    return ordered.running(df, keys, bucket, order, specs)


def over_time_range(df: DataFrame, keys: Sequence[str], ts: Column, preceding: int,
                    specs: Sequence[tuple[str, str, Column]], bucket_width: int = 600) -> DataFrame:
    """Aggregates over ``[ts - preceding, ts]`` of the key (numeric ``ts``)."""
    return ordered.trailing_range_frame(df, keys, ts, bucket_width, preceding, specs)


def over_last_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column, preceding: int,
                   specs: Sequence[tuple[str, str, Column]], bucket_rows: int = 1_000_000) -> DataFrame:
    """Aggregates over the current row and ``preceding`` rows before it."""
    g = ordered.row_numbers(df, keys, bucket, order, "_rn")
    return ordered.trailing_range_frame(g, keys, F.col("_rn"), bucket_rows, preceding, specs).drop("_rn")


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column, value: Column,
                name: str = "running_sum") -> DataFrame:
    """The key's updated total for every input row."""
    return ordered.running(df, keys, bucket, order, [(name, "sum", value)])


def running_average(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
                    value: Column) -> DataFrame:
    """Running sum, count and mean of the non-null values for every row."""
    r = ordered.running(df, keys, bucket, order, [("running_sum", "sum", value), ("running_count", "count", value)])
    return r.withColumn("running_mean", F.when(F.col("running_count") > 0,
                                               F.col("running_sum") / F.col("running_count")))


def running_concat(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column, value: Column,
                   seed: str = "contains", sep: str = "-", name: str = "trail") -> DataFrame:
    """A growing text trail per key: ``seed``, then every value so far."""
    return ordered.running_concat(df, keys, bucket, order, value, name, seed=seed, sep=sep)


def chunk_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column, n: int,
               cols: Sequence[str]) -> DataFrame:
    """Consecutive groups of ``n`` rows per key (``chunk_no`` from 1) with
    each column of ``cols`` collected in order; an incomplete last group is
    held back."""
    g = ordered.row_numbers(df, keys, bucket, order, "_rn").withColumn("chunk_no", F.floor((F.col("_rn") - 1) / n) + 1)
    parts = F.array_sort(F.collect_list(F.struct("_rn", *cols)))
    agg = g.groupBy(*keys, "chunk_no").agg(parts.alias("_r")).where(F.size("_r") == n)
    return agg.select(*keys, F.col("chunk_no").cast("bigint"),
                      *[F.transform("_r", _field(c)).alias(c) for c in cols])


def _field(name: str):
    def get(x: Column) -> Column:
        return x[name]
    return get
