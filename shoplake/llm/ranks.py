"""Ranks and running totals over groups of any size.

A window over a whole group sorts it in one task.  Here each group's rows are
cut into buckets of their order value first: rows are ranked within a bucket,
and a table with one row per bucket carries what the earlier buckets add.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 20_000


def unit_hash(*values: Column | str, seed: int = 0) -> Column:
    """A repeatable pseudo-random number in [0, 1) of the given values."""
    h = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11)
    return h.cast("double") / F.lit(float(1 << 53))


def row_key(df: DataFrame) -> Column:
    """128 bits that tell rows with different values apart.  Hashes pass over
    NULLs, so it is hashed too which columns have one."""
    values = [F.col(f"`{c}`") for c in df.columns]
    return F.struct(*[F.xxhash64(F.lit(i), *values, *[v.isNull() for v in values]).alias(f"h{i}") for i in (1, 2)])


def running(df: DataFrame, group: list[str], at: str, ties: list[str],
            totals: dict[str, str], bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add, for every ``new: column`` of ``totals``, the sum of ``column``
    over the rows of the same group that come earlier by ``at`` and ``ties``.

    ``at`` is a number in [0, 1), spread about evenly within a group; every
    bucket then holds about ``bucket_rows`` rows, however large the group is.
    Groups match on NULL.  Rows that agree in ``at`` and all ``ties`` are
    placed one after another in any order.  The input is read twice.
    """
    keys = [F.col(c) for c in group]
    if group:
        sizes = df.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / bucket_rows).alias("_buckets"))
        sized = _attach(df, sizes, group)
    else:
        sized = df.withColumn("_buckets", F.lit(-(-df.count() // bucket_rows)))
    cut = sized.withColumn(
        "_bucket", F.least(F.floor(F.col(at) * F.col("_buckets")), F.col("_buckets") - 1))
    before = Window.partitionBy(*keys, "_bucket").orderBy(at, *ties).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (cut.groupBy(*keys, "_bucket").agg(*[F.sum(c).alias(f"_sum_{new}") for new, c in totals.items()])
               .select(*keys, "_bucket", *[F.coalesce(F.sum(f"_sum_{new}").over(earlier), F.lit(0)).alias(f"_carry_{new}")
                                           for new in totals]))
    inner = cut.select("*", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_in_{new}")
                              for new, c in totals.items()])
    out = _attach(inner, carried, [*group, "_bucket"])
    return out.select(*df.columns, *[(F.col(f"_in_{new}") + F.col(f"_carry_{new}")).alias(new) for new in totals])


def _attach(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join a table of one row per key, matching NULL keys."""
    renamed = right.select(*[F.col(k).alias(f"_key_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    same = [left[k].eqNullSafe(renamed[f"_key_{k}"]) for k in keys]
    on = same[0]
    for s in same[1:]:
        on = on & s
    return left.join(renamed, on, "left").drop(*[f"_key_{k}" for k in keys])
