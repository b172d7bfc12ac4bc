"""Tables that take upserts by key, on any shared file system.

An upsert writes only the rows it brings, as ``changes/version=<n>``; a row in
``commits``, written last, makes them visible.  Readers merge them: the newest
row of a key wins.  ``compact`` writes the merged table as a new base, so that
reading costs the base and what came since.  A version that is written again,
after a failure or a replayed micro-batch, replaces itself.

Files of versions before the newest base stay for readers that still use them;
``unused`` names them for a clean-up job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

_COMMIT = "version long, base boolean"


def _newest(spark: SparkSession, root: str, upto: int | None = None) -> tuple[int | None, int | None]:
    """The newest committed version, and the newest base."""
    try:
        commits = spark.read.schema(_COMMIT).parquet(f"{root}/commits")
    except AnalysisException:
        return None, None
    if upto is not None:
        commits = commits.where(F.col("version") <= upto)
    return tuple(commits.agg(F.max("version"), F.max(F.when(F.col("base"), F.col("version")))).first())


def _commit(spark: SparkSession, root: str, version: int, base: bool) -> None:
    spark.createDataFrame([(version, base)], _COMMIT).coalesce(1).write.mode("append").parquet(f"{root}/commits")


def upsert(updates: DataFrame, root: str, keys: Sequence[str], on_conflict: str = "replace",
           version: int | None = None, order: str | None = None) -> int:
    """Write rows by key as the next version, or as ``version`` (the id of a
    micro-batch, say); returns it.

    ``replace`` lets them overwrite stored rows, ``keep`` leaves stored rows
    alone.  Of several updates with one key the one with the largest ``order``
    counts (then the largest row, so a retry picks the same).  NULL is a key
    like any other.
    """
    if on_conflict not in ("replace", "keep"):
        raise ValueError(f"unknown on_conflict {on_conflict!r}")
    spark = updates.sparkSession
    if version is None:
        version = (_newest(spark, root)[0] or 0) + 1
    row = F.struct(*updates.columns)
    last = F.max_by(row, F.struct(order, row.alias("_row")) if order else row)
    fresh = updates.groupBy(F.struct(*keys).alias("_key")).agg(last.alias("_last"))
    (fresh.select("_last.*", "_key", F.lit(on_conflict == "keep").alias("_keep"))
     .write.mode("overwrite").parquet(f"{root}/changes/version={version}"))
    _commit(spark, root, version, base=False)
    return version


def _merged(spark: SparkSession, root: str, upto: int | None) -> DataFrame:
    newest, base = _newest(spark, root, upto)
    if newest is None:
        raise ValueError(f"no table at {root}")
    parts = []
    if base is not None:
        parts.append(spark.read.parquet(f"{root}/base/version={base}").withColumn("version", F.lit(base)))
    if newest != base:
        changes = spark.read.option("mergeSchema", "true").parquet(f"{root}/changes")
        parts.append(changes.where((F.col("version") > (base or 0)) & (F.col("version") <= newest)))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)
    # the last replacement wins; without any, the first row that was kept
    rank = F.struct(~F.col("_keep"), F.when(F.col("_keep"), -F.col("version")).otherwise(F.col("version")))
    columns = [c for c in rows.columns if c not in ("_key", "_keep", "version")]
    return rows.groupBy("_key").agg(F.max_by(F.struct(*columns), rank).alias("_row")).select("_row.*", "_key")


def current(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """The table, or as it was at version ``upto``."""
    return _merged(spark, root, upto).drop("_key")


def compact(spark: SparkSession, root: str) -> int:
    """Write the merged table as the new base; returns its version."""
    newest, base = _newest(spark, root)
    if newest is not None and newest != base:
        (_merged(spark, root, newest).withColumn("_keep", F.lit(False))
         .write.mode("overwrite").parquet(f"{root}/base/version={newest}"))
        _commit(spark, root, newest, base=True)
    return newest


def unused(spark: SparkSession, root: str) -> list[str]:
    """Folders that no reader of the newest version needs."""
    newest, base = _newest(spark, root)
    if base is None:
        return []
    commits = spark.read.schema(_COMMIT).parquet(f"{root}/commits").where(F.col("version") <= base).distinct()
    return sorted(f"{root}/{'base' if c.base else 'changes'}/version={c.version}"
                  for c in commits.collect() if not (c.base and c.version == base))


def write_exactly_once(stream: DataFrame, root: str, keys: Sequence[str], checkpoint: str,
                       trigger: dict | None = None, order: str | None = None, compact_every: int = 100) -> StreamingQuery:
    """Upsert every micro-batch as a version of its own; with the checkpoint,
    each input row affects the table once whatever the restarts."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, root, keys, version=batch_id + 1, order=order)
        if (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, root)

    return (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
