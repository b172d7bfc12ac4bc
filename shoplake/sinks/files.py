"""File sinks: CSV, text lines, routed folders, compaction and snapshots.

Writers never write in place: they target a new directory (``errorifexists``)
unless the caller asks to overwrite, so a failed job leaves earlier output
intact and a retried job cannot mix two runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> None:
    """Result rows as CSV files (one per partition)."""
    df.write.mode(mode).option("header", header).csv(path)


def write_sorted_csv(df: DataFrame, path: str, order: Sequence, header: bool = True,
                     mode: str = "errorifexists") -> None:
    """A report as CSV with rows in ``order`` across files.

    ``orderBy`` range-partitions the rows, so part files are written in
    order and each holds a sorted slice; nothing is funnelled into one task.
    """
    ordered = df.orderBy(*order) if order else df
    ordered.write.mode(mode).option("header", header).csv(path)


def write_lines(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists") -> None:
    """Rows as text lines, fields joined by ``sep`` (NULL as empty)."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_partitioned(df: DataFrame, path: str, route_cols: Sequence[str], mode: str = "errorifexists") -> None:
    """Each value of ``route_cols`` into its own sub-directory.

    Rows are not shuffled by the route: a route holding most of the rows
    would otherwise land in one task.  The writer sorts each task's rows by
    the route, so a task keeps one open file at a time.
    """
    df.write.mode(mode).partitionBy(*route_cols).parquet(path)


def write_hashed(df: DataFrame, path: str, key: str, n: int, mode: str = "errorifexists") -> None:
    """Route by ``pmod(hash(key), n)``: equal keys always share a folder."""
    routed = df.withColumn("route", F.pmod(F.hash(F.col(key)), F.lit(n)))
    write_partitioned(routed, path, ["route"], mode)


def compact(spark: SparkSession, src: str, dst: str, n_files: int, fmt: str = "parquet") -> None:
    """Rewrite a directory of many small files as ``n_files`` files in ``dst``.

    Rows are kept (not their order).  ``repartition`` balances the output so
    every file gets a similar share; ``dst`` must be new.
    """
    df = spark.read.format(fmt).load(src)
    df.repartition(n_files).write.mode("errorifexists").format(fmt).save(dst)


def write_snapshot(df: DataFrame, path: str) -> None:
    """A new table version in its own directory, never in place."""
    df.write.mode("errorifexists").parquet(path)


def write_text(df: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists") -> None:
    """Rows as text lines (alias of ``write_lines``)."""
    write_lines(df, path, sep, mode)


def write_routed(df: DataFrame, path: str, route: str | None = None, n: int | None = None,
                 rule=None, mode: str = "errorifexists") -> None:
    """Distribute rows into sub-folders by a rule Column, a key hash
    (``route`` with ``n`` folders) or, with neither, one constant folder."""
    if rule is not None:
        routed = df.withColumn("route", rule)
    elif route is not None:
        routed = df.withColumn("route", F.pmod(F.hash(F.col(route)), F.lit(n or 1)))
    else:
        routed = df.withColumn("route", F.lit(0))
    write_partitioned(routed, path, ["route"], mode)


def write_table(df: DataFrame, name: str, overwrite: bool = False, path: str | None = None) -> None:
    """``INSERT INTO`` / ``INSERT OVERWRITE`` a catalog table, binding
    columns by position; the table is created the first time, at ``path`` if
    one is given."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        df.write.insertInto(name, overwrite=overwrite)
    else:
        df.write.options(**{"path": path} if path else {}).saveAsTable(name)


def json_to_csv(spark: SparkSession, src: str, dst: str, schema: str, columns: Sequence[str],
                header: bool = False) -> None:
    """Convert JSON lines to CSV with an explicit column order (bad lines
    are dropped)."""
    df = spark.read.schema(schema).option("mode", "DROPMALFORMED").json(src)
    write_csv(df.select(*columns), dst, header=header)
