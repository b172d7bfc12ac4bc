"""Join operators: equi-joins, a lookup, time-bounded joins,
reconciliation and lateral views over nested JSON arrays.

Time-bounded joins are equi-joins on the key plus a time bucket with the
exact bound as a join condition, so a hot key is spread over many join
partitions and every pair is produced once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def inner_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "inner")


def left_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Unmatched left rows stay, with real NULLs on the right."""
    return left.join(right, on, "left")


def right_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "right")


def lookup(facts: DataFrame, dim: DataFrame, on: str, value: str, default=None,
           order: Column | None = None) -> DataFrame:
    """Enrich ``facts`` with ``value`` from ``dim``, one entry per key.

    ``dim`` is reduced to one row per key first (the largest ``order`` wins,
    or any), so facts never multiply.  Adaptive execution broadcasts the
    reduced map where its measured size allows.  A miss gives ``default``.
    """
    pick = F.max_by(F.col(value), order) if order is not None else F.first(F.col(value), ignorenulls=False)
    entries = dim.where(F.col(on).isNotNull()).groupBy(on).agg(pick.alias(value))
    out = facts.join(entries, on, "left")
    if default is not None:
        out = out.withColumn(value, F.coalesce(F.col(value), F.lit(default)))
    return out


def window_join(left: DataFrame, right: DataFrame, on: Sequence[str], l_ts: str, r_ts: str, size: int) -> DataFrame:
    """Pairs with equal ``on`` whose epoch-second times fall in the same
    ``size``-second window; adds ``window_start``."""
    l = left.withColumn("window_start", (F.floor(F.col(l_ts) / size) * size).cast("bigint"))
    r = right.withColumn("window_start", (F.floor(F.col(r_ts) / size) * size).cast("bigint"))
    return l.join(r, list(on) + ["window_start"], "inner")


def interval_join(left: DataFrame, right: DataFrame, key: str, lt: str, rt: str, lower: int,
                  upper: int) -> DataFrame:
    """Rows with equal ``key`` and ``lt + lower < rt < lt + upper`` (integer
    times, both bounds exclusive).

    ``right`` rows sit in buckets of the window's width; each ``left`` row
    looks into the buckets its window overlaps, so a pair is found once.
    """
    width = max(upper - lower, 1)
    lo = F.floor((F.col(lt) + lower + 1) / width)
    hi = F.floor((F.col(lt) + upper - 1) / width)
    l_b = left.withColumn("_b", F.explode(F.sequence(lo, hi)))
    r_b = right.withColumn("_rb", F.floor(F.col(rt) / width))
    cond = ((l_b[key] == r_b[key]) & (l_b["_b"] == r_b["_rb"])
            & (r_b[rt] > l_b[lt] + lower) & (r_b[rt] < l_b[lt] + upper))
    return l_b.join(r_b, cond).drop(r_b[key]).drop("_b", "_rb")


def reconcile(left: DataFrame, right: DataFrame, on: str, l_ts: str, r_ts: str, timeout: int,
              l_cols: Sequence[str], r_cols: Sequence[str]) -> DataFrame:
    """Earliest row per key on each side, then ``matched`` when both exist
    within ``timeout``; otherwise ``unmatched_left``/``unmatched_right``
    rows (a pair too far apart gives both).  Returns ``on``, ``status`` and
    both sides' columns (NULL where absent)."""
    lf = left.groupBy(on).agg(F.min(F.struct(l_ts, *l_cols)).alias("l")).select(on, "l.*")
    rf = right.groupBy(on).agg(F.min(F.struct(r_ts, *r_cols)).alias("r")).select(on, "r.*")
    both = lf.join(rf, on, "full_outer")
    has_l, has_r = F.col(l_ts).isNotNull(), F.col(r_ts).isNotNull()
    close = has_l & has_r & (F.abs(F.col(l_ts) - F.col(r_ts)) <= timeout)
    lcols, rcols = [l_ts, *l_cols], [r_ts, *r_cols]
    types = dict(both.dtypes)

    def side(status: str, keep_l: bool, keep_r: bool) -> Column:
        cols = [F.col(c) if keep_l else F.lit(None).cast(types[c]).alias(c) for c in lcols]
        cols += [F.col(c) if keep_r else F.lit(None).cast(types[c]).alias(c) for c in rcols]
        return F.struct(F.lit(status).alias("status"), *cols)

    rows = (F.when(close, F.array(side("matched", True, True)))
            .when(has_l & has_r, F.array(side("unmatched_left", True, False), side("unmatched_right", False, True)))
            .when(has_l, F.array(side("unmatched_left", True, False)))
            .otherwise(F.array(side("unmatched_right", False, True))))
    return both.select(on, F.inline(rows))


def lateral_json(df: DataFrame, col: str, key: str, element_schema: str, keep: Sequence[str] = (),
                 outer: bool = False) -> DataFrame:
    """One row per non-null element of the JSON array ``key`` inside the
    JSON object in ``col``, with the ``keep`` columns; with ``outer`` a
    parent without elements stays once with NULL element fields."""
    parsed = F.from_json(F.col(col), f"{key} array<struct<{element_schema}>>")
    items = F.filter(parsed[key], lambda e: e.isNotNull())
    gen = F.inline_outer(items) if outer else F.inline(items)
    return df.where(F.json_object_keys(F.col(col)).isNotNull()).select(*keep, gen)


def lateral_json_outer(df: DataFrame, col: str, key: str, element_schema: str, keep: Sequence[str] = ()) -> DataFrame:
    return lateral_json(df, col, key, element_schema, keep, outer=True)
