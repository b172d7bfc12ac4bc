"""Per-minute views and distinct visitors from the activity topic, kept
exactly in step with the consumed offsets.

Each micro-batch writes, under its batch id, only what it adds: view counts
of its new records (``pv/batch=<id>``) and the (minute, language, user)
triples not seen before (``users/batch=<id>/day=<d>``), plus a new
version of the applied offsets; a commit row written last makes the batch
visible.  Only records beyond the stored offsets are applied, and finding
the new users reads just the days the batch touches, so a batch costs
what it brings rather than the size of the whole table.  A replayed batch
(after a crash before its commit) overwrites its own folders, so no record
is counted twice however often the job stops and restarts.  A batch that leaves
out records after the stored offsets is refused.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.activity import POSITION, RECORDS_SQL, activity_topic, minute_records, record_fields
from ..session import scratch_path
from ..sinks.tables import committed_version, read_version, write_version
from . import ranges

GROUP = ["minute", "language"]
SCHEMAS = {"pv": "minute string, language string, pv bigint, batch bigint",
           "users": "minute string, language string, user_id string, batch bigint, day string"}


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]):
    return [left[c].eqNullSafe(right[c]) for c in cols]


def _committed_parts(spark: SparkSession, root: str, part: str, upto: int) -> DataFrame:
    return spark.read.schema(SCHEMAS[part]).parquet(f"{root}/{part}").where(F.col("batch") <= upto)


def _refuse_gaps(records: DataFrame, seen: DataFrame) -> None:
    """Fail unless the new records of every known topic partition begin right
    after its stored offset."""
    first = records.groupBy("topic", "partition").agg(F.min("offset").alias("first"))
    gap = first.join(seen, ["topic", "partition"]).where("first > _done + 1").first()
    if gap is not None:
        raise ValueError(f"{gap.topic}, partition {gap.partition}: stored up to offset {gap['_done']}, "
                         f"but the batch begins at {gap['first']}")


def apply_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Fold one micro-batch of topic records into the tables under ``root``."""
    spark = batch.sparkSession
    prev = committed_version(spark, f"{root}/offsets", before=batch_id)
    recs = record_fields(batch).dropDuplicates(POSITION)
    if prev is not None:
        seen = read_version(spark, f"{root}/offsets", prev).withColumnRenamed("offset", "_done")
        recs = (recs.join(seen, ["topic", "partition"], "left")
                .where(F.col("_done").isNull() | (F.col("offset") > F.col("_done"))).drop("_done"))
    recs = recs.persist()
    if prev is not None:
        _refuse_gaps(recs, seen)
    rows = minute_records(recs)
    rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("pv")) \
        .write.mode("overwrite").parquet(f"{root}/pv/batch={batch_id}")
    fresh = (rows.where(F.col("user_id").isNotNull()).select(*GROUP, "user_id").distinct()
             .withColumn("day", F.substring("minute", 1, 10)).persist())
    if prev is not None:
        days = [r[0] for r in fresh.select("day").distinct().collect()]
        known = (_committed_parts(spark, root, "users", prev).where(F.col("day").isin(days))
                 .select(*GROUP, "user_id"))
        fresh = fresh.join(known, _null_safe(fresh, known, GROUP + ["user_id"]), "left_anti")
    fresh.write.mode("overwrite").partitionBy("day").parquet(f"{root}/users/batch={batch_id}")
    offsets = recs.groupBy("topic", "partition").agg(F.max("offset").alias("offset"))
    if prev is not None:
        offsets = offsets.unionByName(read_version(spark, f"{root}/offsets", prev)) \
            .groupBy("topic", "partition").agg(F.max("offset").alias("offset"))
    write_version(offsets, f"{root}/offsets", batch_id)
    recs.unpersist()
    fresh.unpersist()


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """minute, language, pv, uv as of the newest committed batch; empty before
    the first."""
    v = committed_version(spark, f"{root}/offsets")
    if v is None:
        return spark.createDataFrame([], "minute string, language string, pv bigint, uv bigint")
    pv = _committed_parts(spark, root, "pv", v).groupBy(*GROUP).agg(F.sum("pv").cast("bigint").alias("pv"))
    uv = (_committed_parts(spark, root, "users", v).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("uv"))
          .withColumnRenamed("minute", "_m").withColumnRenamed("language", "_l"))
    # A missing language is a group of its own, so it must match null-safely.
    on = (pv["minute"] == uv["_m"]) & pv["language"].eqNullSafe(uv["_l"])
    return (pv.join(uv, on, "left")
            .select("minute", "language", "pv", F.coalesce("uv", F.lit(0)).cast("bigint").alias("uv")))


def activity_pv_uv_stream_restarts(spark: SparkSession, data_dir: str,
                                   stops: tuple[int | None, ...] = (100, 300, None)) -> DataFrame:
    """The table as it stands at every stop of a job that is restarted.

    A run reads the stream of each topic partition up to its stop; the next one
    starts from the offsets in the checkpoint.  A run without records leaves the
    table as it is."""
    topic = activity_topic(spark, data_dir)
    root, checkpoint = scratch_path(spark, "views-visitors"), scratch_path(spark, "views-checkpoint")
    partition = F.concat_ws("/", "topic", "partition")
    tables = []
    for run, stop in enumerate(stops, 1):
        ranges.run(topic, F.col("offset"), lambda rows, i: apply_batch(rows, i, root), checkpoint, partition, stop)
        tables.append(current_table(spark, root).select(F.lit(run).alias("run"), "minute", "language", "pv", "uv"))
    return reduce(DataFrame.unionByName, tables)


def start_views_and_visitors(topic: DataFrame, root: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    return (topic.writeStream.foreachBatch(lambda b, i: apply_batch(b, i, root))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


ACTIVITY_PV_UV_STREAM_RESTARTS_SQL = f"""
SELECT run, substr(j->>'eventTime', 1, 16) AS minute, j->>'language' AS language, count(*) AS pv,
       count(DISTINCT j->>'userID') AS uv
FROM ({RECORDS_SQL}) r JOIN (VALUES (1, 100), (2, 300), (3, NULL)) s(run, stop) ON stop IS NULL OR "offset" < stop
WHERE j IS NOT NULL AND length(j->>'eventTime') >= 16 GROUP BY 1, 2, 3
"""
