"""Ordered per-key computations that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task.  When a single sensor, user or path holds a large share of the
rows, that task becomes the whole job.  The helpers here split each key's
ordered rows into *buckets* (contiguous ranges of the order column, chosen by
the caller so a bucket holds a bounded number of rows), compute inside each
``(key, bucket)`` partition, and then correct each bucket with a small
per-bucket summary of the buckets before it.  The summary table has one row
per non-empty bucket, so its window is cheap even for the hottest key.

All results are exact: they equal the single-window computation.

The window pass and the per-bucket summary both read the input, so an
expensive input (a parsed log, say) is best staged first with
``session.stage``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"

_LOCAL = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min, "avg": F.avg}
# How bucket totals of each kind are rolled up across earlier buckets.
_ROLLUP = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _with_summary(rows: DataFrame, per_bucket: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each row with its bucket's summary; rows with NULL keys have one too."""
    part = [*keys, BUCKET]
    named = per_bucket.withColumnsRenamed({k: f"_key_{k}" for k in part})
    same = F.lit(True)
    for k in part:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    return rows.join(named, same).drop(*[f"_key_{k}" for k in part])


def _combine(kind: str, local: Column, prior: Column) -> Column:
    if kind == "count":
        return local + F.coalesce(prior, F.lit(0))
    if kind == "sum":
        return F.when(local.isNull() & prior.isNull(), F.lit(None)).otherwise(
            F.coalesce(local, F.lit(0)) + F.coalesce(prior, F.lit(0))
        )
    if kind == "max":
        return F.greatest(local, prior)
    return F.least(local, prior)


def running(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column],
            specs: Sequence[tuple[str, str, Column]], ties_share: bool = False) -> DataFrame:
    """Running aggregates from the start of each key up to the current row.

    ``specs`` holds ``(output, kind, expr)`` with kind ``sum``, ``count``,
    ``max`` or ``min``; NULL inputs are skipped as in SQL.  ``bucket`` must be
    non-decreasing in ``order``.  With ``ties_share`` the frame is RANGE
    (rows with an equal single order value share a result), which needs equal
    order values to fall in one bucket.
    """
    keys = list(keys)
    part = _cols(keys) + [F.col(BUCKET)]
    d = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(*part).orderBy(*order)
    w = (w.rangeBetween(Window.unboundedPreceding, Window.currentRow) if ties_share
         else w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for name, kind, expr in specs:
        d = d.withColumn(f"_l_{name}", _LOCAL[kind](expr).over(w))

    totals = d.groupBy(*part).agg(*[_LOCAL[kind](expr).alias(f"_t_{name}") for name, kind, expr in specs])
    wb = Window.partitionBy(*_cols(keys)).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(
        *part, *[_ROLLUP[kind](F.col(f"_t_{name}")).over(wb).alias(f"_p_{name}") for name, kind, _ in specs]
    )
    out = _with_summary(d, prior, keys)
    for name, kind, _ in specs:
        out = out.withColumn(name, _combine(kind, F.col(f"_l_{name}"), F.col(f"_p_{name}")))
    drop = [BUCKET] + [f"_{p}_{n}" for n, _, _ in specs for p in ("l", "p")]
    return out.drop(*drop)


def row_numbers(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column],
                name: str = "row_no") -> DataFrame:
    """1-based position of each row within its key, in ``order``."""
    keys = list(keys)
    part = _cols(keys) + [F.col(BUCKET)]
    d = df.withColumn(BUCKET, bucket)
    d = d.withColumn("_l_rn", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    totals = d.groupBy(*part).agg(F.count(F.lit(1)).alias("_t_rn"))
    wb = Window.partitionBy(*_cols(keys)).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(*part, F.coalesce(F.sum("_t_rn").over(wb), F.lit(0)).alias("_p_rn"))
    out = _with_summary(d, prior, keys)
    return out.withColumn(name, (F.col("_l_rn") + F.col("_p_rn")).cast("long")).drop(BUCKET, "_l_rn", "_p_rn")


def previous(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column],
             value: Column, name: str) -> DataFrame:
    """The value of the key's previous row in ``order`` (NULL for the first)."""
    keys = list(keys)
    part = _cols(keys) + [F.col(BUCKET)]
    d = df.withColumn(BUCKET, bucket).withColumn("_v", value)
    w = Window.partitionBy(*part).orderBy(*order)
    d = d.withColumn("_lag", F.lag("_v").over(w)).withColumn("_first", F.row_number().over(w) == 1)
    last = d.groupBy(*part).agg(F.max_by(F.col("_v"), F.struct(*_order_exprs(order))).alias("_last"))
    wb = Window.partitionBy(*_cols(keys)).orderBy(BUCKET)
    prior = last.select(*part, F.lag("_last").over(wb).alias("_prior"))
    out = _with_summary(d, prior, keys)
    out = out.withColumn(name, F.when(F.col("_first"), F.col("_prior")).otherwise(F.col("_lag")))
    return out.drop(BUCKET, "_v", "_lag", "_first", "_prior")


def _order_exprs(order: Sequence[Column]) -> list[Column]:
    """Order columns as struct fields, so ``max_by`` finds a bucket's last row.
    Only ascending order columns are supported."""
    return [o.alias(f"_o{i}") for i, o in enumerate(order)]


def busy_keys(df: DataFrame, key: str, share: int = 1000) -> list:
    """Values of ``key`` that hold more than one row in ``share``: fewer than
    ``share`` values, however large ``df`` is.  NULL is never among them."""
    limit = df.count() / share
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return [row[key] for row in counts.where(F.col("_rows") > limit).collect()]


def sessions(df: DataFrame, keys: Sequence[str], bucket: Column | None, ts: Column, gap,
             name: str = "session_start") -> DataFrame:
    """Gap sessions per key: a session starts at the key's first row and at
    every row whose ``ts`` is more than ``gap`` after the previous row's.

    Adds ``name`` = the ``ts`` of the session's first row.  ``gap`` is a
    number (for numeric ``ts``) or a number of seconds for timestamps.

    One sorted pass per ``(key, bucket)`` finds the local sessions; a table
    with one row per bucket then tells, per key in bucket order, whether a
    bucket's first session continues the one open at the end of the bucket
    before, and where that one started.  Only rows of a bucket's first
    session take the carried start.

    With ``bucket`` None one sorted pass handles each whole key.  Rows then
    move only once and stay partitioned by ``keys``, but one task gets all rows
    of a key, so leave out the keys that ``busy_keys`` finds.
    """
    keys = list(keys)
    if bucket is None:
        return _whole_key_sessions(df, keys, ts, gap, name)
    d = df.withColumn("_ts", ts)
    if dict(d.dtypes)["_ts"].startswith("timestamp"):
        is_ts, num, gap_v = True, F.unix_micros(F.col("_ts")), int(gap * 1_000_000)
    else:
        is_ts, num, gap_v = False, F.col("_ts"), gap
    part = _cols(keys) + [F.col(BUCKET)]
    d = d.withColumn("_n", num).withColumn(BUCKET, bucket)
    w = Window.partitionBy(*part).orderBy("_n")
    prev = F.lag("_n").over(w)
    d = d.withColumn("_new", prev.isNull() | (F.col("_n") - prev > gap_v))
    d = d.withColumn("_ls", F.max(F.when(F.col("_new"), F.col("_n"))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_bucket = d.groupBy(*part).agg(F.min("_n").alias("_first"), F.max("_n").alias("_last"),
                                     F.max("_ls").alias("_last_start"), F.count_if("_new").alias("_k"))
    wb = Window.partitionBy(*_cols(keys)).orderBy(BUCKET)
    cont = F.lag("_last").over(wb).isNotNull() & (F.col("_first") - F.lag("_last").over(wb) <= gap_v)
    per_bucket = per_bucket.withColumn("_cont", cont)
    anchor = F.when((F.col("_k") > 1) | ~F.col("_cont"), F.col("_last_start"))
    per_bucket = per_bucket.withColumn("_carry", F.last(anchor, ignorenulls=True).over(
        wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    first_start = F.when(F.col("_cont"), F.lag("_carry").over(wb)).otherwise(F.col("_first"))
    per_bucket = per_bucket.select(*part, "_first", first_start.alias("_fs"))
    out = _with_summary(d, per_bucket, keys)
    start = F.when(F.col("_ls") == F.col("_first"), F.col("_fs")).otherwise(F.col("_ls"))
    sess = F.timestamp_micros(start) if is_ts else start
    return out.withColumn(name, sess).drop("_ts", "_n", BUCKET, "_new", "_ls", "_first", "_fs")


def _whole_key_sessions(df: DataFrame, keys: Sequence[str], ts: Column, gap, name: str) -> DataFrame:
    w = Window.partitionBy(*_cols(keys)).orderBy(ts)
    prev = F.lag(ts).over(w)
    if df.select(ts.alias("_ts")).dtypes[0][1].startswith("timestamp"):
        apart = F.unix_micros(ts) - F.unix_micros(prev) > int(gap * 1_000_000)
    else:
        apart = ts - prev > gap
    start = F.when(prev.isNull() | apart, ts)
    return df.withColumn("_start", start).withColumn(name, F.max("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("_start")


def trailing_range_frame(df: DataFrame, keys: Sequence[str], ts: Column, width: int, span: int,
                         specs: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Aggregates over rows of the key with ``ts - span <= t <= ts`` (numeric ts).

    Buckets are ``width`` wide; rows in the last ``span`` units of a bucket
    are copied into the next bucket as read-only halo rows, so every frame is
    complete inside one ``(key, bucket)`` partition.  With ``ts`` a dense row
    number this is also the "current row and ``span`` rows before it" frame.
    Kinds: ``sum``, ``count``, ``max``, ``min``, ``avg``.
    """
    if width < span:
        raise ValueError("bucket width must be at least the frame span")
    keys = list(keys)
    own = F.floor(F.col("_t") / width)
    late = F.col("_t") >= (own + 1) * width - span
    allrows = (df.withColumn("_t", ts)
               .withColumn("_halo", F.explode(F.when(late, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
               .withColumn(BUCKET, own + F.col("_halo").cast("int")))
    w = (Window.partitionBy(*_cols(keys), F.col(BUCKET)).orderBy(F.col("_t"))
         .rangeBetween(-span, Window.currentRow))
    for name, kind, expr in specs:
        allrows = allrows.withColumn(name, _LOCAL[kind](expr).over(w))
    return allrows.where(~F.col("_halo")).drop(BUCKET, "_halo", "_t")


def running_concat(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column],
                   value: Column, name: str, seed: str = "", sep: str = "-") -> DataFrame:
    """A growing text trail per key: ``seed`` then every non-null value so
    far, joined by ``sep``.  Output size is quadratic in a key's row count.

    Each bucket's whole trail is built once; a row's part of it is a prefix
    whose length is a running sum of value lengths, so rows copy a substring
    instead of re-joining a growing list.

    Each trail starts with the one before, so Parquet stores little more than
    the values themselves when written with the options
    ``parquet.writer.version=v2`` and ``parquet.enable.dictionary=false``.
    """
    keys = list(keys)
    part = _cols(keys) + [F.col(BUCKET)]
    d = df.withColumn(BUCKET, bucket).withColumn("_v", value.cast("string"))
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step = F.when(F.col("_v").isNotNull(), F.char_length("_v") + len(sep)).otherwise(0)
    d = d.withColumn("_plen", F.sum(step).over(w))
    ordk = F.struct(*_order_exprs(order), F.col("_v").alias("_val"))
    per_bucket = d.groupBy(*part).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(ordk)), lambda x: x["_val"]), sep).alias("_bs"))
    wb = Window.partitionBy(*_cols(keys)).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(*part, "_bs", F.array_join(
        F.filter(F.collect_list("_bs").over(wb), lambda x: x != ""), sep).alias("_prior"))
    out = _with_summary(d, prior, keys)
    local = F.when(F.col("_plen") > 0, F.substring("_bs", F.lit(1), F.col("_plen") - len(sep)))
    parts = [F.when(F.col("_prior") != "", F.col("_prior")), local]
    trail = F.concat_ws(sep, *([F.lit(seed)] if seed else []), *parts)
    return out.withColumn(name, trail).drop(BUCKET, "_v", "_plen", "_bs", "_prior")
