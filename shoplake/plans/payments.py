"""Jobs pairing the order event log (``order_events``) with payment-provider
receipts (``pay_receipts``): window and interval joins, reconciliation,
payment timeouts, outer joins and a merged timeline.

Time-bounded joins are equi-joins on the transaction (or order) plus a time
bucket, with the exact bound applied as a join condition.  The bucket keeps
a hot transaction's rows spread over many join partitions instead of one,
and each pair is produced exactly once because every receipt falls in one
bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import interval_join, reconcile
from ..session import scratch_path
from ..sources.tables import load
from ..streaming import checkout, ranges


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "order_events")


def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "pay_receipts")


def payments(df: DataFrame, with_tx: bool = True) -> DataFrame:
    """Pay events; with ``with_tx`` only those carrying a transaction id."""
    pays = df.where(F.col("event_type") == "pay")
    if with_tx:
        pays = pays.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
    return pays


def order_receipt_window_join(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Payment/receipt pairs of one transaction in the same ``size``-second
    epoch-aligned window."""
    pays = payments(events(spark, data_dir)).select(
        "tx_id", "order_id", F.col("event_time").alias("pay_time"),
        (F.floor(F.col("event_time") / size) * size).cast("bigint").alias("window_start"))
    recs = receipts(spark, data_dir).select(
        "tx_id", F.col("event_time").alias("receipt_time"), "pay_channel",
        (F.floor(F.col("event_time") / size) * size).cast("bigint").alias("window_start"))
    return (pays.join(recs, ["tx_id", "window_start"])
            .select("tx_id", "order_id", "pay_time", "receipt_time", "pay_channel", "window_start"))


def order_receipt_interval_join(spark: SparkSession, data_dir: str, within: int = 3) -> DataFrame:
    """Payment/receipt pairs of one transaction strictly within ``within``
    seconds of each other."""
    pays = payments(events(spark, data_dir)).select("tx_id", "order_id", F.col("event_time").alias("pay_time"))
    recs = receipts(spark, data_dir).select("tx_id", F.col("event_time").alias("receipt_time"), "pay_channel")
    return (interval_join(pays, recs, "tx_id", "pay_time", "receipt_time", -within, within)
            .select("tx_id", "order_id", "pay_time", "receipt_time", "pay_channel"))


def order_receipt_reconcile(spark: SparkSession, data_dir: str, tolerance: int = 5) -> DataFrame:
    """Matched, unmatched-payment and unmatched-receipt rows per transaction,
    using each side's earliest row."""
    pays = payments(events(spark, data_dir)).select("tx_id", F.col("event_time").alias("pay_time"), "order_id")
    recs = receipts(spark, data_dir).select("tx_id", F.col("event_time").alias("receipt_time"), "pay_channel")
    rows = reconcile(pays, recs, "tx_id", "pay_time", "receipt_time", tolerance, ["order_id"], ["pay_channel"])
    status = (F.when(F.col("status") == "unmatched_left", "unmatched_pay")
              .when(F.col("status") == "unmatched_right", "unmatched_receipt").otherwise(F.col("status")))
    return rows.select("tx_id", status.alias("status"), "order_id", "pay_time", "receipt_time", "pay_channel")


def payment_settlement_daily(spark: SparkSession, data_dir: str, tolerance: int = 5) -> DataFrame:
    """Reconciled transactions and their money per day, status and channel.

    Each transaction counts once, with its earliest payment (the cheapest of
    several at that time) and its earliest receipt.  The day is the payment's,
    or the receipt's where no payment matches."""
    pays = payments(events(spark, data_dir)).select("tx_id", F.col("event_time").alias("pay_time"), "price")
    recs = receipts(spark, data_dir).select("tx_id", F.col("event_time").alias("receipt_time"), "pay_channel")
    rows = reconcile(pays, recs, "tx_id", "pay_time", "receipt_time", tolerance, ["price"], ["pay_channel"])
    status = (F.when(F.col("status") == "unmatched_left", "unmatched_pay")
              .when(F.col("status") == "unmatched_right", "unmatched_receipt").otherwise(F.col("status")))
    day = F.to_date(F.timestamp_seconds(F.coalesce("pay_time", "receipt_time")))
    return (rows.groupBy(day.alias("day"), status.alias("status"), "pay_channel")
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("price").cast("double").alias("amount")))


def order_pay_timeout(spark: SparkSession, data_dir: str, timeout: int = 10) -> DataFrame:
    """Per create event: the earliest payment of the order within
    ``timeout`` seconds (``paid``), or a ``timeout`` at the creation time."""
    ev = events(spark, data_dir)
    creates = ev.where(F.col("event_type") == "create").select(
        "order_id", F.col("event_time").alias("create_time"), F.col("price").alias("create_price"))
    pays = ev.where(F.col("event_type") == "pay").select(
        F.col("order_id").alias("pay_order"), F.col("event_time").alias("pay_time"), F.col("price").alias("pay_price"))
    creates = creates.withColumnRenamed("order_id", "k")
    pairs = interval_join(creates, pays.withColumnRenamed("pay_order", "k"), "k", "create_time", "pay_time", -1, timeout)
    pairs = pairs.unionByName(creates, allowMissingColumns=True)
    first = pairs.groupBy("k", "create_time", "create_price").agg(
        F.min(F.when(F.col("pay_time").isNotNull(), F.struct("pay_time", "pay_price"))).alias("pay"))
    paid = F.col("pay.pay_time").isNotNull()
    return first.select(
        F.col("k").alias("order_id"), "create_time",
        F.when(paid, "paid").otherwise("timeout").alias("status"),
        F.when(paid, F.col("pay.pay_time")).otherwise(F.col("create_time")).alias("event_time"),
        F.when(paid, F.col("pay.pay_price")).otherwise(F.col("create_price")).alias("price"))


def payment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events and receipts as one typed timeline (duplicates kept)."""
    orders = events(spark, data_dir).select(
        F.lit("order").alias("source"), F.col("order_id").cast("string").alias("ref"),
        F.col("event_type").alias("kind"), "tx_id", "event_time")
    recs = receipts(spark, data_dir).select(
        F.lit("receipt").alias("source"), F.col("tx_id").alias("ref"), F.col("pay_channel").alias("kind"),
        "tx_id", "event_time")
    return orders.unionByName(recs)


def pay_with_receipts_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with each receipt of its transaction, or once with NULL
    receipt fields.

    Payments without a transaction id cannot match; they skip the join
    instead of crowding into the one join partition of the empty key.
    """
    pays = payments(events(spark, data_dir), with_tx=False).select(
        "order_id", "tx_id", F.col("event_time").alias("pay_time"))
    recs = receipts(spark, data_dir).select("tx_id", "pay_channel", F.col("event_time").alias("receipt_time"))
    keyed = pays.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
    unkeyed = pays.where(F.col("tx_id").isNull() | (F.col("tx_id") == "")).select(
        "order_id", "tx_id", "pay_time", F.lit(None).cast("string").alias("pay_channel"),
        F.lit(None).cast("bigint").alias("receipt_time"))
    joined = keyed.join(recs, "tx_id", "left").select("order_id", "tx_id", "pay_time", "pay_channel", "receipt_time")
    return joined.unionByName(unkeyed)


def receipts_with_pays_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every receipt with each payment of its transaction, or once with NULL
    payment fields."""
    pays = payments(events(spark, data_dir)).select("order_id", "tx_id", F.col("event_time").alias("pay_time"))
    recs = receipts(spark, data_dir).select("tx_id", "pay_channel", F.col("event_time").alias("receipt_time"))
    return (pays.join(recs, "tx_id", "right")
            .select("tx_id", "pay_channel", "receipt_time", "order_id", "pay_time"))


def order_checkout_stream(spark: SparkSession, data_dir: str, step: int | None = None) -> DataFrame:
    """How far every order's checkout came, as a live job reports it.

    Orders and receipts are streamed together in event time, ``step`` seconds at
    a time (all that has landed, if not given)."""
    root, rules = scratch_path(spark, "checkout"), checkout.Checkout()
    ranges.run(checkout.events(events(spark, data_dir), receipts(spark, data_dir)), F.col("at"),
               lambda rows, i: checkout.apply_batch(rows, i, f"{root}/state", f"{root}/out", rules),
               f"{root}/checkpoint", step=step)
    return checkout.results(spark, f"{root}/state", f"{root}/out", rules)


# Reference SQL (DuckDB) for the payment jobs.
PAYS_SQL = "SELECT * FROM order_events WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''"

ORDER_RECEIPT_WINDOW_JOIN_SQL = f"""
SELECT p.tx_id, p.order_id, p.event_time AS pay_time, r.event_time AS receipt_time, r.pay_channel,
       CAST(floor(p.event_time / 5) * 5 AS BIGINT) AS window_start
FROM ({PAYS_SQL}) p JOIN pay_receipts r
  ON p.tx_id = r.tx_id AND floor(p.event_time / 5) = floor(r.event_time / 5)
"""

ORDER_RECEIPT_INTERVAL_JOIN_SQL = f"""
SELECT p.tx_id, p.order_id, p.event_time AS pay_time, r.event_time AS receipt_time, r.pay_channel
FROM ({PAYS_SQL}) p JOIN pay_receipts r
  ON p.tx_id = r.tx_id AND r.event_time > p.event_time - 3 AND r.event_time < p.event_time + 3
"""

ORDER_RECEIPT_RECONCILE_SQL = f"""
WITH p AS (SELECT tx_id, arg_min(order_id, [event_time, order_id]) AS order_id, min(event_time) AS pay_time
           FROM ({PAYS_SQL}) GROUP BY 1),
r AS (SELECT tx_id, min(event_time) AS receipt_time, arg_min(pay_channel, [event_time::VARCHAR, pay_channel]) AS pay_channel
      FROM pay_receipts GROUP BY 1),
b AS (SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, p.pay_time, r.receipt_time, r.pay_channel
      FROM p FULL JOIN r ON p.tx_id = r.tx_id)
SELECT tx_id, 'matched' AS status, order_id, pay_time, receipt_time, pay_channel FROM b
  WHERE pay_time IS NOT NULL AND receipt_time IS NOT NULL AND abs(pay_time - receipt_time) <= 5
UNION ALL
SELECT tx_id, 'unmatched_pay', order_id, pay_time, NULL, NULL FROM b
  WHERE pay_time IS NOT NULL AND (receipt_time IS NULL OR abs(pay_time - receipt_time) > 5)
UNION ALL
SELECT tx_id, 'unmatched_receipt', NULL, NULL, receipt_time, pay_channel FROM b
  WHERE receipt_time IS NOT NULL AND (pay_time IS NULL OR abs(pay_time - receipt_time) > 5)
"""

PAYMENT_SETTLEMENT_DAILY_SQL = f"""
WITH prices AS (SELECT tx_id, event_time, min(price) AS price FROM ({PAYS_SQL}) GROUP BY 1, 2)
SELECT CAST(make_timestamp(coalesce(pay_time, receipt_time) * 1000000) AS DATE) AS day, status, pay_channel,
       count(*) AS transactions, CAST(sum(price) AS DOUBLE) AS amount
FROM ({ORDER_RECEIPT_RECONCILE_SQL}) r LEFT JOIN prices p ON p.tx_id = r.tx_id AND p.event_time = r.pay_time
GROUP BY 1, 2, 3
"""

ORDER_PAY_TIMEOUT_SQL = """
WITH c AS (SELECT order_id, event_time AS create_time, price FROM order_events WHERE event_type = 'create'),
m AS (SELECT c.order_id, c.create_time, c.price AS cprice, min(p.event_time) AS pay_time,
             arg_min(p.price, p.event_time) AS pprice
      FROM c LEFT JOIN order_events p ON p.event_type = 'pay' AND p.order_id = c.order_id
        AND p.event_time >= c.create_time AND p.event_time - c.create_time < 10
      GROUP BY 1, 2, 3)
SELECT order_id, create_time, CASE WHEN pay_time IS NULL THEN 'timeout' ELSE 'paid' END AS status,
       coalesce(pay_time, create_time) AS event_time, CASE WHEN pay_time IS NULL THEN cprice ELSE pprice END AS price
FROM m
"""

PAYMENT_TIMELINE_SQL = """
SELECT 'order' AS source, CAST(order_id AS VARCHAR) AS ref, event_type AS kind, tx_id, event_time FROM order_events
UNION ALL
SELECT 'receipt', tx_id, pay_channel, tx_id, event_time FROM pay_receipts
"""

PAY_WITH_RECEIPTS_LEFT_SQL = """
SELECT p.order_id, p.tx_id, p.event_time AS pay_time, r.pay_channel, r.event_time AS receipt_time
FROM (SELECT * FROM order_events WHERE event_type = 'pay') p
LEFT JOIN pay_receipts r ON p.tx_id = r.tx_id AND p.tx_id <> ''
"""

RECEIPTS_WITH_PAYS_RIGHT_SQL = f"""
SELECT r.tx_id, r.pay_channel, r.event_time AS receipt_time, p.order_id, p.event_time AS pay_time
FROM ({PAYS_SQL}) p RIGHT JOIN pay_receipts r ON p.tx_id = r.tx_id
"""

ORDER_CHECKOUT_STREAM_SQL = """
WITH c AS (SELECT DISTINCT order_id, event_time AS create_time FROM order_events WHERE event_type = 'create'),
p AS (SELECT order_id, event_time AS t, tx_id FROM order_events WHERE event_type = 'pay'),
m AS (SELECT c.order_id, create_time, min(t) AS pay_time
      FROM c LEFT JOIN p ON p.order_id = c.order_id AND t >= create_time AND t < create_time + 10 GROUP BY 1, 2),
r AS (SELECT m.order_id, create_time, min(r.event_time) AS receipt_time
      FROM m JOIN p ON p.order_id = m.order_id AND p.t = m.pay_time AND p.tx_id <> ''
             JOIN pay_receipts r ON r.tx_id = p.tx_id AND r.event_time BETWEEN pay_time - 5 AND pay_time + 5 GROUP BY 1, 2)
SELECT m.order_id, m.create_time, pay_time, receipt_time,
       CASE WHEN pay_time IS NULL THEN 'timeout' WHEN receipt_time IS NULL THEN 'unconfirmed' ELSE 'confirmed' END AS outcome
FROM m LEFT JOIN r USING (order_id, create_time)
"""
