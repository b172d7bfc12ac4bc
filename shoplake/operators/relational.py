"""Relational building blocks: projections, filters, delimited parsing,
grouping, distinct rows, top-n, unions and splitting into rows.

Each is a short composition of DataFrame operations, so Catalyst can push
filters and column pruning into the scans and combine aggregations map-side.
Where a per-group order matters (top-n, arg max), the work is split so a
group holding a large share of the rows is never sorted in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ..functions.text import java_split


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def project(df: DataFrame, *exprs) -> DataFrame:
    """Select, rename, cast and compute columns."""
    return df.select(*exprs)


def filter_rows(df: DataFrame, predicate) -> DataFrame:
    """Rows where ``predicate`` (a Column or SQL text) is true."""
    return df.where(predicate)


def parse_delimited(df: DataFrame, col: str, sep: str, schema: Sequence[tuple[str, str]],
                    trim: bool = False) -> DataFrame:
    """Split a delimited line (Java split rules) into typed fields by
    position; a missing or unreadable field is NULL."""
    parts = java_split(col, sep)
    fields = []
    for i, (name, type_) in enumerate(schema):
        v = F.get(parts, i)
        if trim:
            v = F.trim(v)
        fields.append((v if type_ == "string" else v.try_cast(type_)).alias(name))
    return df.select(*fields)


def group_aggregate(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]) -> DataFrame:
    """``aggs`` (output name → aggregate Column) per group of ``keys``; no
    keys gives one row over the whole input."""
    exprs = [a.alias(n) for n, a in aggs.items()]
    return df.groupBy(*keys).agg(*exprs) if keys else df.agg(*exprs)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return (df.select(*cols) if cols else df).distinct()


def count_by_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per non-null ``key``."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def argmax_by_group(df: DataFrame, keys: Sequence[str], score, tie, tie_ascending: bool = True) -> DataFrame:
    """The whole row with the highest ``score`` (a number) per group; NULL keys
    form a group, and a group without scores keeps a row too.  Ties go to the
    smallest ``tie`` (or the largest); NULL comes last in both."""
    row = F.struct(*[F.col(c) for c in df.columns])
    s, t = _c(score), _c(tie)
    if tie_ascending:
        best = F.min_by(row, F.struct(s.isNull(), F.negative(s), t.isNull(), t))
    else:
        best = F.max_by(row, F.struct(s, t))
    return df.groupBy(*keys).agg(best.alias("_r")).select("_r.*")


def sort_rows(df: DataFrame, *order) -> DataFrame:
    """A global sort (range-partitioned, so every task sorts a slice)."""
    return df.orderBy(*order)


def first_n(df: DataFrame, n: int, order: Sequence | None = None) -> DataFrame:
    """``n`` rows: any ``n`` without an order, else the first ``n`` in it
    (each task keeps its own top ``n``; one final task merges them, so the
    input is never fully sorted)."""
    return (df.orderBy(*order) if order else df).limit(n)


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (which must decide
    ties), with their ``rank`` (1 = first).

    Spark cuts each task's part of a group to its first ``n`` rows before the
    shuffle, so a hot group never travels or is sorted as a whole.
    """
    final = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= n)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenation by column name; duplicates stay."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def connect_map(left: DataFrame, right: DataFrame, left_exprs: Sequence[Column],
                right_exprs: Sequence[Column]) -> DataFrame:
    """Map two inputs of different shapes to one shape and merge them."""
    return left.select(*left_exprs).unionByName(right.select(*right_exprs))


def split_to_rows(df: DataFrame, col: str, pattern: str, name: str = "token", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token of a regex split with Java rules (trailing empty
    tokens dropped), with the kept columns and the 0-based ``pos``."""
    return df.select(*keep, F.posexplode(java_split(col, pattern)).alias("pos", name))


def mean_by_group(df: DataFrame, keys: Sequence[str], col: str, name: str = "mean") -> DataFrame:
    """Mean of the numeric readings of ``col`` per group; unreadable values
    are skipped and an empty group gives NULL."""
    return df.groupBy(*keys).agg(F.avg(_c(col).try_cast("double")).alias(name))


def max_by_group(df: DataFrame, keys: Sequence[str], col: str, floor=None, name: str = "max") -> DataFrame:
    """Maximum per group with partial (map-side) and merge phases; ``floor``
    clamps the result from below (``floor=0`` never goes negative)."""
    m = F.max(_c(col))
    if floor is not None:
        m = F.greatest(m, F.lit(floor))
    return df.groupBy(*keys).agg(m.alias(name))


def observed_counts(df: DataFrame, **metrics: Column) -> DataFrame:
    """Job-wide counters in one pass: each metric is an aggregate Column
    (``count_if``, ``sum``...), computed map-side and merged."""
    return df.agg(*[m.alias(n) for n, m in metrics.items()])


def counted(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """``df`` and counters that fill while it is written or otherwise used for
    the first time: ``get`` of the second result waits for them.  The rows are
    read once; each metric is an aggregate Column."""
    found = Observation()
    return df.observe(found, *[m.alias(n) for n, m in metrics.items()]), found


def pv_uv(df: DataFrame, ts, user, dims: Sequence[str] = (), grain: str = "minute") -> DataFrame:
    """Views (rows) and exact distinct non-null users per time bucket
    (``grain``: minute, hour or day, as ``period`` text) and ``dims``.

    The distinct count is planned as a two-level aggregation keyed by the
    user first, so a bot user holding many rows is spread like any other.
    """
    fmt = {"minute": "yyyy-MM-dd HH:mm", "hour": "yyyy-MM-dd HH", "day": "yyyy-MM-dd"}[grain]
    period = F.date_format(_c(ts), fmt).alias("period")
    return (df.groupBy(period, *dims)
            .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct(_c(user)).alias("uv")))
