"""Joins, sessions and counters of live streams against their batch versions."""

import pytest
from pyspark.sql import functions as F

from shoplake.operators import relational
from shoplake.plans import payments as Pay
from shoplake.plans import sensors as S
from shoplake.plans import weblog as W
from shoplake.sources.tables import load
from shoplake.streaming import joins, windows
from shoplake.streaming.sources import table_stream

from .test_streaming import land, same


def run(df, out, ckpt):
    query = (df.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return [sum(s.numRowsTotal for s in p.stateOperators) for p in query.recentProgress]


@pytest.fixture
def sides(spark, sf_dir, tmp_path):
    """Payments and receipts, landed in different cuts."""
    pays = Pay.payments(load(spark, sf_dir, "order_events")).select("tx_id", "order_id", F.col("event_time").alias("pay_time"))
    receipts = load(spark, sf_dir, "pay_receipts").select("tx_id", F.col("event_time").alias("receipt_time"), "pay_channel")
    paths = str(tmp_path / "pays"), str(tmp_path / "receipts")
    land(pays, paths[0], 4, "pay_time")
    land(receipts, paths[1], 3, "receipt_time")
    return paths


def test_live_joins_find_the_pairs_of_the_batch_joins(spark, sf_dir, tmp_path, sides):
    def streams():
        return [table_stream(spark, path, None, 1) for path in sides]

    out, ckpt = str(tmp_path / "near"), str(tmp_path / "near-ckpt")
    columns = ["tx_id", "order_id", "pay_time", "receipt_time", "pay_channel"]
    for _ in range(2):  # the second run finds nothing new
        run(joins.interval_join(*streams(), "tx_id", "pay_time", "receipt_time", -3, 3, delay=10**6).select(columns), out, ckpt)
    same(spark.read.parquet(out), Pay.order_receipt_interval_join(spark, sf_dir))
    out, ckpt = str(tmp_path / "window"), str(tmp_path / "window-ckpt")
    run(joins.window_join(*streams(), ["tx_id"], "pay_time", "receipt_time", 5, delay=10**6).select(*columns, "window_start"),
        out, ckpt)
    same(spark.read.parquet(out), Pay.order_receipt_window_join(spark, sf_dir))


def test_joins_forget_rows_without_possible_partners(spark, tmp_path):
    paths = str(tmp_path / "l"), str(tmp_path / "r")
    for start in (1, 1001, 2001, 3001):  # Spark takes rows of time 0 for late
        for path, name in zip(paths, ("lt", "rt"), strict=True):
            (spark.range(start, start + 1000).selectExpr("id % 7 AS k", f"id AS {name}").coalesce(1)
             .write.mode("append").parquet(path))
    left, right = (table_stream(spark, path, None, 1) for path in paths)
    held = run(joins.interval_join(left, right, "k", "lt", "rt", -3, 3, delay=5), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4000
    assert max(held) <= 2100 and held[-1] < 50


def test_live_sessions_join_when_a_late_row_fills_the_gap(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    # made-up times: exactly 5 s apart stays together, 6 s is a gap, and 13 comes late and closes one
    for times in ([0, 5, 10, 16], [13, 22, 30], [1000]):
        spark.createDataFrame([("a", t) for t in times], "k string, t long").coalesce(1).write.mode("append").parquet(src)
        live = windows.session(table_stream(spark, src, "k string, t long", 1), ["k"], "t", 5, {"n": F.count(F.lit(1))}, delay=20)
        run(live, out, ckpt)
    got = sorted((r.session_start.timestamp(), r.session_end.timestamp(), r.n) for r in spark.read.parquet(out).collect())
    assert got == [(0, 21, 5), (22, 27, 1), (30, 35, 1)]


def test_live_sessions_equal_batch_sessions(spark, sf_dir, tmp_path):
    readings = load(spark, sf_dir, "sensor_readings")
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    land(readings, src, 3, "reading_id")
    # A far-future reading (made up for the test) closes every session.
    spark.createDataFrame([(10**12, "~sentinel", 4_000_000_000, 0, None)], readings.schema).coalesce(1).write.mode("append").parquet(src)
    aggs = {"readings": F.count(F.lit(1)), "avg_temp": F.avg("temp"), "max_temp": F.max("temp")}
    run(windows.session(table_stream(spark, src, None, 1), ["sensor_id"], "tp", 5, aggs, delay=10**7), out, ckpt)
    same(spark.read.parquet(out), S.sensor_session_stats(spark, sf_dir))


def test_counters_fill_while_rows_are_written(spark, tmp_path):
    rows, found = relational.counted(spark.range(1000), rows=F.count(F.lit(1)), odd=F.count_if(F.col("id") % 2 == 1))
    rows.where("id < 10").write.parquet(str(tmp_path / "out"))
    assert found.get == {"rows": 1000, "odd": 500}
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


def test_an_empty_log_is_routed(spark, sf_dir, tmp_path):
    load(spark, sf_dir, "access_log").where("false").write.parquet(str(tmp_path / "access_log.parquet"))
    assert W.access_route_to_folders(spark, str(tmp_path)).collect() == []
