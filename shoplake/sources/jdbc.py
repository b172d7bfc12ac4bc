"""Database sources and sinks over JDBC.

Reads are split into key ranges so each task scans its own slice of the
table; ranges are half-open on the inside and closed at both outer ends, so
no row is lost or read twice at an edge.  Writes append partition by
partition, each task committing its rows in batches inside one transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_ranges(lo: int, hi: int, n: int) -> list[tuple[int, int]]:
    """``n`` inclusive ``(first, last)`` ranges covering ``lo..hi`` exactly
    once (fewer when the span is shorter than ``n``)."""
    if hi < lo:
        return []
    span = hi - lo + 1
    n = max(1, min(n, span))
    edges = [lo + (span * i) // n for i in range(n + 1)]
    return [(edges[i], edges[i + 1] - 1) for i in range(n)]


def range_predicates(key_expr: str, lo: int, hi: int, n: int) -> list[str]:
    """One SQL predicate per key range, for ``DataFrameReader.jdbc``."""
    return [f"{key_expr} BETWEEN {a} AND {b}" for a, b in key_ranges(lo, hi, n)]


def read_key_ranges(spark: SparkSession, url: str, table: str, key_expr: str, lo: int, hi: int,
                    n: int = 8, properties: dict | None = None) -> DataFrame:
    """Rows of ``table`` whose ``key_expr`` lies in ``lo..hi``, scanned by
    ``n`` parallel tasks, one key range each."""
    return spark.read.jdbc(url, table, predicates=range_predicates(key_expr, lo, hi, n),
                           properties=properties or {})


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def append(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 1000) -> None:
    """Append ``df``; every task inserts its partition in batches of
    ``batch_size`` and commits once."""
    (df.write.mode("append").option("batchsize", batch_size).option("isolationLevel", "READ_COMMITTED")
     .jdbc(url, table, properties=properties or {}))

