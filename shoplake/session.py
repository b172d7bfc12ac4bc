"""Spark session settings shared by every job of the library.

Jobs run in UTC with adaptive query execution on, so shuffle partition counts,
skewed joins and broadcast decisions are revised at run time from measured
sizes.  Scratch output (lineage cuts, staged tables, stream checkpoints) goes
under the folder the cluster names in ``spark.checkpoint.dir``; a local
default is set only when the session has none, as in tests.
"""

from __future__ import annotations

import atexit
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "shoplake",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder.

    A local default is set only for a local master.  On a cluster every
    executor would write such a folder to its own disk, so there a missing
    ``spark.checkpoint.dir`` is an error."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
        configured = tempfile.mkdtemp(prefix="shoplake-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


_staged: set[str] = set()


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared checkpoint
    folder and return it read back: a lineage cut that later steps can read
    several times without recomputing ``df``, and that survives lost
    executors.  The files go with ``drop_staged``, at the latest when the
    application ends."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    if not _staged:
        atexit.register(_drop_at_exit)
    _staged.add(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def drop_staged(spark: SparkSession, *tables: DataFrame) -> None:
    """Delete the files behind the given results of ``stage`` (all of this
    process without any).  Only folders that ``stage`` made are touched."""
    read = {f for t in tables for f in t.inputFiles()}
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    for path in [p for p in _staged if not tables or any(os.path.basename(p) in f for f in read)]:
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(hadoop).delete(target, True)
        _staged.discard(path)


def _drop_at_exit() -> None:
    spark = SparkSession.getActiveSession()
    if spark is not None and _staged:
        drop_staged(spark)
