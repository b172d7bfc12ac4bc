"""Window operators on event or arrival time and on row counts.

Time windows are epoch-aligned and half-open, computed by ``groupBy`` on
Spark's ``window`` expression, so aggregation is combined map-side.
Sessions and count windows need each key's rows in order; they use the
bucketed helpers of ``ordered`` so a hot key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import ordered


def _time(df: DataFrame, ts: str) -> Column:
    """``ts`` as a timestamp (epoch seconds are converted)."""
    kind = dict(df.dtypes)[ts]
    return F.col(ts) if kind.startswith("timestamp") else F.timestamp_seconds(F.col(ts))


def int_avg(col) -> Column:
    """Integer mean truncated toward zero; NULL when no value is present."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.count(c) > 0, F.call_function("div", F.sum(c), F.count(c)).cast("int"))


def _windowed(df: DataFrame, keys: Sequence[str], w: Column, aggs: Mapping[str, Column]) -> DataFrame:
    return (df.groupBy(*keys, w.alias("_w")).agg(*[a.alias(n) for n, a in aggs.items()])
            .select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    *aggs.keys()))


def tumble(df: DataFrame, keys: Sequence[str], ts: str, size: int, aggs: Mapping[str, Column]) -> DataFrame:
    """Fixed windows of ``size`` seconds on event time ``ts``."""
    return _windowed(df, keys, F.window(_time(df, ts), f"{size} seconds"), aggs)


def slide(df: DataFrame, keys: Sequence[str], ts: str, size: int, every: int,
          aggs: Mapping[str, Column]) -> DataFrame:
    """Windows of ``size`` seconds starting every ``every`` seconds."""
    return _windowed(df, keys, F.window(_time(df, ts), f"{size} seconds", f"{every} seconds"), aggs)


tumble_by_arrival = tumble
slide_by_arrival = slide


def session(df: DataFrame, keys: Sequence[str], ts: str, gap: int, aggs: Mapping[str, Column],
            bucket_seconds: int = 600) -> DataFrame:
    """Sessions per key closed by more than ``gap`` seconds without rows;
    ``session_end`` is the last row's time plus ``gap``."""
    t = _time(df, ts)
    rows = df.withColumn("_t", t)
    bucket = F.floor(F.unix_seconds("_t") / bucket_seconds)
    s = ordered.sessions(rows, keys, bucket, F.col("_t"), gap, name="_ss")
    return (s.groupBy(*keys, "_ss").agg(F.max("_t").alias("_last"), *[a.alias(n) for n, a in aggs.items()])
            .select(*keys, F.col("_ss").alias("session_start"),
                    (F.col("_last") + F.make_dt_interval(secs=F.lit(gap))).alias("session_end"), *aggs.keys()))


session_by_arrival = session


def count_tumble(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column, n: int,
                 aggs: Mapping[str, Column]) -> DataFrame:
    """One result per ``n`` consecutive rows of a key in ``order``; an
    incomplete last group gives nothing.  ``bucket`` must grow with
    ``order`` (it spreads a hot key's numbering over tasks)."""
    g = ordered.row_numbers(df, keys, bucket, order, "_rn").withColumn("group_no", F.floor((F.col("_rn") - 1) / n) + 1)
    return (g.groupBy(*keys, "group_no").agg(F.count(F.lit(1)).alias("_n"), *[a.alias(k) for k, a in aggs.items()])
            .where(F.col("_n") == n).drop("_n"))


def count_slide(df: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column, size: int, every: int,
                specs: Sequence[tuple[str, str, Column]], partial: bool = True,
                bucket_rows: int = 1_000_000) -> DataFrame:
    """At every ``every``-th row of a key, aggregates over its last ``size``
    rows (``specs`` as in ``ordered.trailing_range_frame``); with
    ``partial=False`` only full windows are emitted."""
    g = ordered.row_numbers(df, keys, bucket, order, "row_no")
    f = ordered.trailing_range_frame(g, keys, F.col("row_no"), bucket_rows, size - 1, specs)
    keep = F.col("row_no") % every == 0
    if not partial:
        keep = keep & (F.col("row_no") >= size)
    return f.where(keep)


def window_reduce(df: DataFrame, keys: Sequence[str], ts: str, size: int, aggs: Mapping[str, Column],
                  finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """A mergeable fold per window, optionally finished with access to the
    key and the window bounds."""
    out = tumble(df, keys, ts, size, aggs)
    return finish(out) if finish else out


def window_apply(df: DataFrame, keys: Sequence[str], ts: str, size: int,
                 fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``fn`` gets all rows of one key's window as a pandas frame (with
    ``window_start`` added).  A group is bounded by one window of one key."""
    t = _time(df, ts)
    start = F.timestamp_seconds(F.floor(F.unix_seconds(t) / size) * size)
    return df.withColumn("window_start", start).groupBy(*keys, "window_start").applyInPandas(fn, schema)
