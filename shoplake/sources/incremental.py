"""Incremental polling by an increasing id with a stored cursor.

Each poll ships the rows whose id is above the cursor into a batch folder
named after that cursor, and only then stores the new cursor (the largest id
shipped).  A poll interrupted after the batch was written but before the
cursor was stored is repeated from the same cursor into the same folder,
which it overwrites, so every row is shipped exactly once across restarts.

Cursors are small Parquet tables under the state folder, one per source,
written and read through Spark so the state folder can live on any shared
file system the cluster uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _cursor_path(state_dir: str, source: str) -> str:
    return f"{state_dir.rstrip('/')}/cursor_{source}"


def read_cursor(spark: SparkSession, state_dir: str, source: str, start: int = 0) -> int:
    """The newest stored cursor of ``source``, or ``start``."""
    try:
        rows = spark.read.parquet(_cursor_path(state_dir, source))
    except AnalysisException:
        return start
    top = rows.agg(F.max_by("cursor", "version")).first()[0]
    return start if top is None else int(top)


def store_cursor(spark: SparkSession, state_dir: str, source: str, cursor: int, version: int) -> None:
    """Append cursor ``version``; readers take the highest version."""
    (spark.createDataFrame([(version, cursor)], "version long, cursor long")
     .write.mode("append").parquet(_cursor_path(state_dir, source)))


def poll_once(spark: SparkSession, rows: DataFrame, id_col: Column, payload: list[Column], source: str,
              state_dir: str, sink_dir: str, start: int = 0) -> int:
    """Ship ``payload`` of the rows with ``id_col`` above the stored cursor
    into ``sink_dir/from=<cursor>``; returns the new cursor."""
    cursor = read_cursor(spark, state_dir, source, start)
    batch = rows.select(id_col.alias("id"), *payload).where(F.col("id") > cursor)
    out = f"{sink_dir.rstrip('/')}/from={cursor}"
    batch.write.mode("overwrite").parquet(out)
    top = spark.read.parquet(out).agg(F.max("id")).first()[0]
    if top is None:
        return cursor
    store_cursor(spark, state_dir, source, int(top), version=int(top))
    return int(top)


def shipped(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All rows shipped so far."""
    return spark.read.parquet(sink_dir)
