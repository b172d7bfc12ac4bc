"""Daily revenue of paid orders kept up to date from the change-log stream
and published as upsert messages keyed by day.

Each micro-batch folds its order changes into the stored orders table and
updates the day totals by the difference the touched orders make: what a
touched order contributed before (its old day, price and status) is
retracted and what it contributes now is added, so updates, moves between
days and deletes correct earlier totals.  One message is published per day
whose total changed: the new total, or a tombstone (NULL value) when the day
no longer has a paid order.

Work per batch follows the batch, not the table: orders are stored in hash
buckets of the order id, each bucket in the folder of the batch that last
changed it (``orders/v=<batch>/b=<bucket>``, listed in a small manifest),
so a batch reads and rewrites only the buckets its orders fall in; the day
table holds one row per day.  Everything a batch writes is keyed by its
batch id and made visible by a commit row written last, so a replayed batch
rebuilds exactly the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ..operators import changelog as CL
from ..plans.orders import ORDER_ROW
from ..sinks.tables import committed_version, read_version, write_version

BUCKETS = 64


def _day(col: str = "order_date") -> F.Column:
    return F.date_format(F.try_to_timestamp(F.col(col), F.lit("yyyy-MM-dd HH:mm:ss")), "yyyy-MM-dd")


def _bucket(col: str = "order_id") -> F.Column:
    return F.pmod(F.hash(F.col(col)), F.lit(BUCKETS))


def _contributions(orders: DataFrame) -> DataFrame:
    """Per day: paid revenue and number of paid orders."""
    paid = orders.where(F.col("order_status"))
    return paid.groupBy(_day().alias("day_str")).agg(F.sum("price").alias("gmv"), F.count(F.lit(1)).alias("paid"))


def _current_orders(spark: SparkSession, root: str, upto: int, buckets: list[int]) -> DataFrame | None:
    try:
        manifest = spark.read.parquet(f"{root}/manifest").where(F.col("batch") <= upto)
    except AnalysisException:
        return None
    latest = (manifest.where(F.col("b").isin(buckets)).groupBy("b").agg(F.max("batch").alias("batch")).collect())
    paths = [f"{root}/orders/v={r['batch']}/b={r['b']}" for r in latest]
    if not paths:
        return None
    return spark.read.parquet(*paths).where(F.col("order_id").isNotNull())


def apply_batch(batch: DataFrame, batch_id: int, root: str, out_dir: str) -> None:
    spark = batch.sparkSession
    prev = committed_version(spark, f"{root}/days", before=batch_id)
    changes = CL.decode_messages(batch, "orders", ORDER_ROW)
    if prev is not None:
        applied = read_version(spark, f"{root}/positions", prev).withColumnRenamed("offset", "_done")
        changes = (changes.join(applied, "partition", "left")
                   .where(F.col("_done").isNull() | (F.col("offset") > F.col("_done"))).drop("_done"))
    changes = changes.persist()
    events = CL.key_events(changes, "order_id").withColumn("b", _bucket("k")).persist()
    buckets = [r[0] for r in events.select("b").distinct().collect()]
    old_orders = _current_orders(spark, root, prev, buckets) if prev is not None else None
    folded = events.drop("b")
    if old_orders is not None:
        folded = CL.state_events(old_orders, "order_id").unionByName(folded)
    orders = CL.fold_latest(folded).persist()
    # One marker row (NULL order id) per touched bucket makes sure an
    # emptied bucket still gets its folder in this version.
    markers = spark.createDataFrame([(b,) for b in buckets], "b int").select(
        *[F.lit(None).cast(t).alias(c) for c, t in orders.dtypes], "b")
    (orders.withColumn("b", _bucket()).unionByName(markers)
     .write.mode("overwrite").partitionBy("b").parquet(f"{root}/orders/v={batch_id}"))
    spark.createDataFrame([(b, batch_id) for b in buckets], "b int, batch long") \
        .write.mode("append").parquet(f"{root}/manifest")
    touched = events.select(F.col("k").alias("order_id")).distinct()
    after = _contributions(orders.join(touched, "order_id"))
    before = _contributions(old_orders.join(touched, "order_id")) if old_orders is not None else after.limit(0)
    delta = (after.unionByName(before.select("day_str", (-F.col("gmv")).alias("gmv"), (-F.col("paid")).alias("paid")))
             .groupBy("day_str").agg(F.sum("gmv").alias("d_gmv"), F.sum("paid").alias("d_paid")))
    old_days = read_version(spark, f"{root}/days", prev) if prev is not None else None
    if old_days is None:
        old_days = delta.select("day_str", F.lit(0).cast("decimal(20,2)").alias("gmv"),
                                F.lit(0).cast("bigint").alias("paid")).limit(0)
    joined = old_days.join(delta, "day_str", "full_outer")
    days = joined.select(
        "day_str",
        (F.coalesce("gmv", F.lit(0)) + F.coalesce("d_gmv", F.lit(0))).cast("decimal(20,2)").alias("gmv"),
        (F.coalesce("paid", F.lit(0)) + F.coalesce("d_paid", F.lit(0))).cast("bigint").alias("paid"),
        F.col("paid").isNotNull().alias("_existed"), F.col("d_gmv").isNotNull().alias("_touched")).persist()
    changed = days.where(F.col("_touched") & ((F.col("paid") > 0) | F.col("_existed")))
    changed = changed.join(old_days.select("day_str", F.col("gmv").alias("_old"), F.col("paid").alias("_oldp")),
                           "day_str", "left").where(~F.col("gmv").eqNullSafe(F.col("_old"))
                                                    | ~F.col("paid").eqNullSafe(F.col("_oldp")))
    messages = changed.select(
        "day_str", F.to_json(F.struct("day_str")).alias("key"),
        F.when(F.col("paid") > 0,
               F.to_json(F.struct("day_str", F.col("gmv").cast("double").alias("gmv")))).alias("value"))
    messages.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
    positions = changes.groupBy("partition").agg(F.max("offset").alias("offset"))
    if prev is not None:
        positions = positions.unionByName(read_version(spark, f"{root}/positions", prev)) \
            .groupBy("partition").agg(F.max("offset").alias("offset"))
    write_version(positions, f"{root}/positions", batch_id)
    write_version(days.where(F.col("paid") > 0).select("day_str", "gmv", "paid"), f"{root}/days", batch_id)
    for df in (changes, events, orders, days):
        df.unpersist()


def start_daily_gmv(log_stream: DataFrame, root: str, out_dir: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    return (log_stream.writeStream.foreachBatch(lambda b, i: apply_batch(b, i, root, out_dir))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def latest_messages(spark, out_dir: str) -> DataFrame:
    """The last message per day (what a compacted topic keeps)."""
    msgs = spark.read.parquet(out_dir)
    return (msgs.groupBy("day_str").agg(F.max_by(F.struct("key", "value"), F.col("batch")).alias("m"))
            .select("day_str", "m.key", "m.value"))
