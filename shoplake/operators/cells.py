"""Queries over a wide-column store kept as a cell table.

A cell is ``(row_key, family, qualifier, value, version)``; a put is a new
cell version and the newest version of a coordinate is its current value.
Row keys are zero-padded text, so byte order (Spark's string order) is key
order.  Row-level filters are evaluated on the unfiltered row and applied to
cells with semi/anti joins on ``row_key``, never by collecting rows.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COORD = ["row_key", "family", "qualifier"]
CELL = ["row_key", "family", "qualifier", "value", "version"]


def latest(cells: DataFrame) -> DataFrame:
    """Current cells: the value of the largest version per coordinate.

    One aggregate with a map-side partial step; exact repeats collapse."""
    return (cells.groupBy(*COORD)
            .agg(F.max_by("value", "version").alias("value"), F.max("version").alias("version"))
            .select(*CELL))


def put_cells(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Apply puts (single or batched) so the newest version of a cell wins."""
    return latest(cells.select(*CELL).unionByName(puts.select(*CELL)))


def column_is(family: str, qualifier: str):
    return (F.col("family") == family) & (F.col("qualifier") == qualifier)


def get_rows(cells: DataFrame, keys: Iterable[str], families: Sequence[str] = (),
             columns: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Cells of the given rows: whole ``families`` plus single ``columns``."""
    sel = F.lit(False)
    for fam in families:
        sel = sel | (F.col("family") == fam)
    for fam, qual in columns:
        sel = sel | column_is(fam, qual)
    return cells.where(F.col("row_key").isin(list(keys)) & sel)


def scan_range(cells: DataFrame, start: str, stop: str, columns: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Half-open key range ``[start, stop)`` with optional column selection."""
    cond = (F.col("row_key") >= start) & (F.col("row_key") < stop)
    if columns:
        sel = F.lit(False)
        for fam, qual in columns:
            sel = sel | column_is(fam, qual)
        cond = cond & sel
    return cells.where(cond)


def filter_row_key(cells: DataFrame, op: str, key: str) -> DataFrame:
    """Byte-order comparison of the row key (``<``, ``<=``, ``=``, ``>=``, ``>``)."""
    c = F.col("row_key")
    cond = {"<": c < key, "<=": c <= key, "=": c == key, ">=": c >= key, ">": c > key, "!=": c != key}[op]
    return cells.where(cond)


def filter_family(cells: DataFrame, substring: str) -> DataFrame:
    return cells.where(F.lower("family").contains(substring.lower()))


def filter_qualifier(cells: DataFrame, substring: str) -> DataFrame:
    return cells.where(F.lower("qualifier").contains(substring.lower()))


def filter_value(cells: DataFrame, substring: str) -> DataFrame:
    return cells.where(F.lower("value").contains(substring.lower()))


def filter_prefix(cells: DataFrame, prefix: str) -> DataFrame:
    return cells.where(F.col("row_key").startswith(prefix))


COMPARE = {"=": operator.eq, "!=": operator.ne, "<": operator.lt, "<=": operator.le, ">": operator.gt,
           ">=": operator.ge}


def filter_by_column(cells: DataFrame, family: str, qualifier: str, value: str,
                     keep_missing: bool = True, op: str = "=") -> DataFrame:
    """Whole rows whose ``family:qualifier`` compares with ``value`` by ``op``
    (text order); rows lacking the column pass too unless ``keep_missing`` is
    False."""
    column, passes = cells.where(column_is(family, qualifier)), COMPARE[op](F.col("value"), F.lit(value))
    if keep_missing:
        return cells.join(column.where(~passes).select("row_key").distinct(), "row_key", "left_anti")
    return cells.join(column.where(passes).select("row_key").distinct(), "row_key", "left_semi")


def page_rows(cells: DataFrame, page: int, size: int) -> DataFrame:
    """Page ``page`` (from 1) of ``size`` rows in key order, counting rows.

    The page's keys are at most ``size``, so broadcasting them is bounded."""
    keys = (cells.select("row_key").distinct().orderBy("row_key")
            .offset((page - 1) * size).limit(size))
    return cells.join(F.broadcast(keys), "row_key", "left_semi")


def filter_all(cells: DataFrame, filters: Iterable[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Rows that pass every one of ``filters``, functions that keep or drop
    whole rows.  Put those that need only the key first."""
    return reduce(lambda left, keep: keep(left), filters, cells)


def copy_columns(cells: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Cells of the given columns; rows holding none contribute nothing."""
    sel = F.lit(False)
    for fam, qual in columns:
        sel = sel | column_is(fam, qual)
    return cells.where(sel).select("row_key", "family", "qualifier", "value")


def load_lines(lines: DataFrame, family: str, qualifiers: Sequence[str], line_col: str = "line",
               sep: str = "\t") -> DataFrame:
    """Delimited ``key, v1, v2, ...`` lines into cells of ``family``.

    Identical lines collapse first; each line then gives one cell per
    qualifier (a missing field is an empty value)."""
    parts = F.split(F.col(line_col), sep, -1)
    distinct = lines.select(line_col).distinct().select(parts.alias("p"))
    cells = F.array(*[F.struct(F.lit(q).alias("qualifier"), F.coalesce(F.get("p", i + 1), F.lit("")).alias("value"))
                      for i, q in enumerate(qualifiers)])
    return (distinct.select(F.get("p", 0).alias("row_key"), F.inline(cells))
            .select("row_key", F.lit(family).alias("family"), "qualifier", "value"))


def bulk_load(spark: SparkSession, cells: DataFrame, path: str, table: str, parts: int | None = None,
              max_rows_per_file: int = 5_000_000) -> DataFrame:
    """Write cells as key-ranged, sorted files and attach them to ``table``.

    ``repartitionByRange`` gives each task a disjoint key range (``parts``
    ranges, or as many as the shuffle uses when not given) and
    ``sortWithinPartitions`` sorts it; a range larger than
    ``max_rows_per_file`` rows is split into several files, each still
    sorted and disjoint, so file sizes stay bounded as the store grows.  Key
    ranges and Bloom filters in the files let a lookup read only the row
    groups that hold its keys.  The table is registered over the files without
    rewriting them.
    """
    ranged = cells.repartitionByRange(parts, "row_key") if parts else cells.repartitionByRange("row_key")
    (ranged.sortWithinPartitions(*COORD)
     .write.mode("errorifexists").option("maxRecordsPerFile", max_rows_per_file)
     .option("parquet.bloom.filter.enabled#row_key", True).option("parquet.bloom.filter.adaptive.enabled", True).parquet(path))
    spark.catalog.createTable(table, path=path, source="parquet")
    return spark.table(table)


def pack_families(cells: DataFrame, families: dict[str, Sequence[str]]) -> DataFrame:
    """One row per key with one struct per family of the listed qualifiers.

    A missing qualifier is a NULL field; a family with none of its listed
    qualifiers is a NULL struct.  Other qualifiers are left out."""
    aggs = []
    for fam, quals in families.items():
        for q in quals:
            aggs.append(F.max(F.when(column_is(fam, q), F.col("value"))).alias(f"{fam}__{q}"))
    wide = cells.groupBy("row_key").agg(*aggs)
    out = [F.col("row_key")]
    for fam, quals in families.items():
        fields = [F.col(f"{fam}__{q}").alias(q) for q in quals]
        present = F.lit(False)
        for q in quals:
            present = present | F.col(f"{fam}__{q}").isNotNull()
        out.append(F.when(present, F.struct(*fields)).alias(fam))
    return wide.select(*out)


def pack_columns(df: DataFrame, key: str, families: dict[str, Sequence[str]]) -> DataFrame:
    """Flat rows (for example a CSV) as ``row_key`` plus one struct per
    family, one row per key; of rows that repeat a key the largest stays."""
    packed = F.struct(*[F.struct(*[F.col(c) for c in cols]).alias(fam) for fam, cols in families.items()])
    return df.groupBy(F.col(key).cast("string").alias("row_key")).agg(F.max(packed).alias("_p")).select("row_key", "_p.*")
