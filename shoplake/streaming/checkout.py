"""Follow orders from creation through payment to the provider's receipt.

Events are taken in slices of event time, orders and receipts together, so
what has not come by the end of a slice lies in a later one.  An order is
reported as soon as its outcome is certain; the state keeps undecided orders
and the payments and receipts of the last seconds that they may still need.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage
from ..sinks.tables import committed_version, read_version, write_version

EVENT = "kind string, order_id long, tx_id string, at long"
OUTCOME = "order_id long, create_time long, pay_time long, receipt_time long, outcome string"


def events(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Creations, payments and receipts in one table of ``kind, order_id,
    tx_id, at``; an empty ``tx_id`` counts as none."""
    tx = F.nullif(F.col("tx_id"), F.lit(""))
    return (orders.select(F.col("event_type").alias("kind"), "order_id", tx.alias("tx_id"), F.col("event_time").alias("at"))
            .unionByName(receipts.select(F.lit("receipt").alias("kind"), F.lit(None).cast("long").alias("order_id"),
                                         tx.alias("tx_id"), F.col("event_time").alias("at"))))


@dataclass(frozen=True)
class Checkout:
    """Seconds that a payment (less than ``pay``) and a receipt (at most
    ``receipt``, before or after the payment) may take."""

    pay: int = 10
    receipt: int = 5

    def outcomes(self, found: DataFrame) -> DataFrame:
        """Every creation among ``found`` with its earliest payment and receipt."""
        created = found.where("kind = 'create'").select("order_id", F.col("at").alias("create_time")).distinct()
        paid = found.where("kind = 'pay'").select(F.col("order_id").alias("_order"), "tx_id", F.col("at").alias("pay_time")).distinct()
        receipts = found.where("kind = 'receipt'").select(F.col("tx_id").alias("_tx"), F.col("at").alias("receipt_time")).distinct()
        in_time = ((F.col("order_id") == F.col("_order")) & (F.col("pay_time") >= F.col("create_time"))
                   & (F.col("pay_time") < F.col("create_time") + self.pay))
        first = (created.join(paid, in_time, "left").groupBy("order_id", "create_time")
                 .agg(F.min(F.struct("pay_time")).alias("first"), F.collect_set(F.struct("pay_time", "tx_id")).alias("pays"))
                 .select("order_id", "create_time", "first.pay_time", F.explode(
                     F.filter("pays", lambda p: p["pay_time"].eqNullSafe(F.col("first.pay_time")))).alias("p")))
        near = ((F.col("p.tx_id") == F.col("_tx")) & F.col("receipt_time").between(
            F.col("pay_time") - self.receipt, F.col("pay_time") + self.receipt))
        outcome = (F.when(F.col("pay_time").isNull(), "timeout").when(F.col("receipt_time").isNull(), "unconfirmed")
                   .otherwise("confirmed"))
        return (first.join(receipts, near, "left").groupBy("order_id", "create_time", "pay_time")
                .agg(F.min("receipt_time").alias("receipt_time")).withColumn("outcome", outcome))


def apply_batch(batch: DataFrame, batch_id: int, root: str, out_dir: str, checkout: Checkout) -> None:
    """Add a slice of ``events``; a repeated one replaces what it wrote before."""
    spark = batch.sparkSession
    version = committed_version(spark, f"{root}/open", before=batch_id)
    found = batch if version is None else batch.unionByName(read_version(spark, f"{root}/open", version))
    found = stage(found, "checkout-events")
    now = found.agg(F.max("at")).first()[0]  # all events up to this time are here
    if now is None:
        return
    judged = stage(checkout.outcomes(found), "checkouts")
    certain = ((F.col("outcome") == "confirmed")
               | (F.col("outcome") == "unconfirmed") & (F.col("pay_time") + checkout.receipt <= now)
               | (F.col("outcome") == "timeout") & (F.col("create_time") + checkout.pay <= now + 1))
    judged.where(certain).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
    waiting = judged.where(~certain).select(F.lit("create").alias("kind"), "order_id", F.lit(None).cast("string").alias("tx_id"),
                                            F.col("create_time").alias("at"))
    needed = found.where((F.col("kind") != "create") & (F.col("at") > now - checkout.pay - 2 * checkout.receipt))
    write_version(waiting.unionByName(needed), f"{root}/open", batch_id)


def results(spark: SparkSession, root: str, out_dir: str, checkout: Checkout = Checkout()) -> DataFrame:
    """All outcomes so far; waiting orders as if nothing more came."""
    version = committed_version(spark, f"{root}/open")
    if version is None:
        return spark.createDataFrame([], OUTCOME)
    done = spark.read.schema(OUTCOME + ", batch long").parquet(out_dir).drop("batch")
    return done.unionByName(checkout.outcomes(read_version(spark, f"{root}/open", version)).select(*done.columns))
