"""Event-time pattern operators on streams, with per-key state that is
settled when the watermark passes a deadline.

* ``pay_timeouts``: every order creation waits up to ``timeout`` seconds of
  event time for a payment; once the watermark passes the deadline the
  creation is settled as ``paid`` (with the earliest payment in the window)
  or ``timeout``.
* ``reconcile_stream``: per transaction the earliest payment and the
  earliest receipt are kept; once the watermark passes ``tolerance``
  seconds after the later of them (or after the lone one), the transaction
  is settled as matched or as unmatched payment/receipt rows.

Both use ``applyInPandasWithState`` with event-time timeouts: the state of
one key holds only that key's open events, and rows later than the
watermark are dropped by Spark before they reach it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

TIMEOUT_OUT = "order_id long, create_time long, status string, event_time long, price double"
TIMEOUT_STATE = "creates array<struct<t:long,p:double>>, pays array<struct<t:long,p:double>>"


def _settle_creates(timeout: int):
    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        creates, pays = [], []
        if state.exists:
            creates = [(int(x["t"]), x["p"]) for x in state.get[0]]
            pays = [(int(x["t"]), x["p"]) for x in state.get[1]]
        for b in batches:
            for kind, t, p in zip(b["event_type"], b["event_time"], b["price"]):
                (creates if kind == "create" else pays).append((int(t), None if pd.isna(p) else float(p)))
        wm = state.getCurrentWatermarkMs() // 1000
        rows = []
        pays.sort(key=lambda p: (p[0], p[1] is not None, p[1] or 0.0))
        times = [p[0] for p in pays]
        for c, cp in sorted((c for c in creates if c[0] + timeout <= wm), key=lambda c: c[0]):
            i = bisect_left(times, c)
            if i < len(times) and times[i] < c + timeout:
                rows.append((key[0], c, "paid", times[i], pays[i][1]))
            else:
                rows.append((key[0], c, "timeout", c, cp))
        open_c = [c for c in creates if c[0] + timeout > wm]
        floor_t = min([c[0] for c in open_c] + [wm])
        pays = [p for p in pays if p[0] >= floor_t]
        if open_c or pays:
            state.update(([{"t": t, "p": p} for t, p in open_c], [{"t": t, "p": p} for t, p in pays]))
            deadline = min(c[0] for c in open_c) + timeout if open_c else max(p[0] for p in pays) + 1
            state.setTimeoutTimestamp(deadline * 1000)
        else:
            state.remove()
        yield pd.DataFrame(rows, columns=["order_id", "create_time", "status", "event_time", "price"])

    return step


def pay_timeouts(order_events: DataFrame, timeout: int = 10, delay: int = 0) -> DataFrame:
    """Settled creations (``paid`` or ``timeout``) from a stream of order
    events with epoch-second ``event_time``; ``delay`` is the tolerated
    disorder."""
    ev = (order_events.select("order_id", "event_type", "event_time", "price")
          .withColumn("_ts", F.timestamp_seconds("event_time")).withWatermark("_ts", f"{delay} seconds"))
    return ev.groupBy("order_id").applyInPandasWithState(
        _settle_creates(timeout), TIMEOUT_OUT, TIMEOUT_STATE, "append", GroupStateTimeout.EventTimeTimeout)


RECONCILE_OUT = ("tx_id string, status string, order_id long, pay_time long, receipt_time long, "
                 "pay_channel string")
RECONCILE_STATE = "pay_time long, order_id long, receipt_time long, pay_channel string"


def _settle_tx(tolerance: int):
    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        pt, oid, rt, ch = state.get if state.exists else (None, None, None, None)
        for b in batches:
            for side, t, o, c in zip(b["side"], b["t"], b["order_id"], b["pay_channel"]):
                t = int(t)
                if side == "pay" and (pt is None or (t, o) < (pt, oid)):
                    pt, oid = t, int(o)
                if side == "receipt" and (rt is None or (t, c) < (rt, ch)):
                    rt, ch = t, c
        wm = state.getCurrentWatermarkMs() // 1000
        both = pt is not None and rt is not None
        deadline = max(pt, rt) + 1 if both else (pt if pt is not None else rt) + tolerance + 1
        if deadline > wm:
            state.update((pt, oid, rt, ch))
            state.setTimeoutTimestamp(deadline * 1000)
            yield pd.DataFrame([], columns=RECONCILE_COLUMNS)
            return
        tx = key[0]
        if both and abs(pt - rt) <= tolerance:
            rows = [(tx, "matched", oid, pt, rt, ch)]
        else:
            rows = []
            if pt is not None:
                rows.append((tx, "unmatched_pay", oid, pt, None, None))
            if rt is not None:
                rows.append((tx, "unmatched_receipt", None, None, rt, ch))
        state.remove()
        yield pd.DataFrame(rows, columns=RECONCILE_COLUMNS)

    return step


RECONCILE_COLUMNS = ["tx_id", "status", "order_id", "pay_time", "receipt_time", "pay_channel"]


def reconcile_stream(payments: DataFrame, receipts: DataFrame, tolerance: int = 5, delay: int = 0) -> DataFrame:
    """Settled reconciliation rows from a stream of payments (tx_id,
    order_id, event_time) and a stream of receipts (tx_id, pay_channel,
    event_time)."""
    p = payments.select("tx_id", F.lit("pay").alias("side"), F.col("event_time").alias("t"),
                        F.col("order_id").cast("long"), F.lit(None).cast("string").alias("pay_channel"))
    r = receipts.select("tx_id", F.lit("receipt").alias("side"), F.col("event_time").alias("t"),
                        F.lit(None).cast("long").alias("order_id"), "pay_channel")
    both = p.unionByName(r).withColumn("_ts", F.timestamp_seconds("t")).withWatermark("_ts", f"{delay} seconds")
    return both.groupBy("tx_id").applyInPandasWithState(
        _settle_tx(tolerance), RECONCILE_OUT, RECONCILE_STATE, "append", GroupStateTimeout.EventTimeTimeout)
