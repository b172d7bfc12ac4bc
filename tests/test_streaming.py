"""Streaming jobs fed with a table split into files that arrive over time,
stopped and restarted from their checkpoints; the final state must equal
the batch query over the whole table."""

import random
import re

import pytest
from pyspark.sql import functions as F
from shoplake.plans import sensors as S
from shoplake.plans import weblog as W
from shoplake.sources.tables import load
from shoplake.streaming import chunks, counters, views, windows
from shoplake.streaming.sources import table_stream

from .oracle import assert_same, rows_of


def land(df, path, parts, order_col):
    """Append ``df`` to ``path`` as ``parts`` files in ``order_col`` order."""
    q = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + q + [None]
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order_col) > lo)
        if hi is not None:
            cond = cond & (F.col(order_col) <= hi)
        df.where(cond).coalesce(1).write.mode("append").parquet(path)


def same(a, b):
    assert rows_of(a.toPandas(), a.columns) == rows_of(b.toPandas(), a.columns)


def test_cumulative_counts_survive_restart(spark, sf_dir, tmp_path):
    log = load(spark, sf_dir, "access_log").withColumn("_t", F.unix_micros("received_at"))
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    early = log.where(F.col("_t") <= log.approxQuantile("_t", [0.5], 0.0)[0])
    land(early, src, 2, "_t")
    schema = spark.read.parquet(src).schema
    counters.start_snapshot_sink(counters.cumulative_path_counts(table_stream(spark, src, schema, 1)),
                                 out, ckpt).awaitTermination()
    land(log.exceptAll(early), src, 2, "_t")
    counters.start_snapshot_sink(counters.cumulative_path_counts(table_stream(spark, src, schema, 1)),
                                 out, ckpt).awaitTermination()
    same(counters.latest_snapshot(spark, out), W.access_cumulative_path_counts(spark, sf_dir))


def test_chunks_hold_leftovers_across_restarts(spark, sf_dir, tmp_path):
    readings = load(spark, sf_dir, "sensor_readings")
    src, ckpt = str(tmp_path / "src"), str(tmp_path / "ckpt")
    mid = readings.approxQuantile("reading_id", [0.5], 0.0)[0]
    land(readings.where(F.col("reading_id") <= mid), src, 2, "reading_id")
    schema = spark.read.parquet(src).schema

    out = str(tmp_path / "out")
    chunks.start_chunks(table_stream(spark, src, schema, 1), out, ckpt).awaitTermination()
    land(readings.where(F.col("reading_id") > mid), src, 2, "reading_id")
    chunks.start_chunks(table_stream(spark, src, schema, 1), out, ckpt).awaitTermination()
    same(spark.read.parquet(out), S.sensor_chunks(spark, sf_dir))


def small_topic(spark, tmp_path, rows):
    """Made-up activity records, landed as a table."""
    value = '{"eventTime": "2024-03-04 13:0%d:00", "language": "en", "userID": "u%d"}'
    path = str(tmp_path / "activity_topic.parquet")
    spark.createDataFrame([("t", p, o, value % (o % 3, o % 4)) for p, o in rows],
                          "topic string, partition int, offset long, value string").coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def test_views_refuse_a_gap_and_keep_a_stored_batch(spark, tmp_path):
    topic = small_topic(spark, tmp_path, [(p, o) for p in (0, 1) for o in range(40)])
    root = str(tmp_path / "state")
    views.apply_batch(topic.where("offset < 10"), 0, root)
    with pytest.raises(ValueError, match="stored up to offset 9, but the batch begins at 30"):
        views.apply_batch(topic.where("offset >= 30 and partition = 1"), 1, root)
    before = views.current_table(spark, root)
    views.apply_batch(topic.where("offset between 5 and 9"), 1, root)  # stored before
    same(views.current_table(spark, root), before)
    views.apply_batch(topic.where("offset >= 10"), 2, root)
    assert views.current_table(spark, root).agg(F.sum("pv")).first()[0] == 80


def test_views_of_runs_without_records(spark, tmp_path):
    small_topic(spark, tmp_path, [(0, o) for o in range(150, 160)])
    runs = views.activity_pv_uv_stream_restarts(spark, str(tmp_path), (0, 100, 155, 155, None))
    assert {r.run: r.pv for r in runs.groupBy("run").agg(F.sum("pv").alias("pv")).collect()} == {3: 5, 4: 5, 5: 10}
    (tmp_path / "none").mkdir()
    small_topic(spark, tmp_path / "none", [])
    assert views.activity_pv_uv_stream_restarts(spark, str(tmp_path / "none")).count() == 0


def test_window_counts_with_lateness_run_on_a_stream(spark, sf_dir, tmp_path):
    readings = load(spark, sf_dir, "sensor_readings")
    src, ckpt = str(tmp_path / "src"), str(tmp_path / "ckpt")
    land(readings, src, 3, "reading_id")
    stream = windows.window_counts_with_lateness(table_stream(spark, src, None, 1))
    q = (stream.writeStream.format("memory").queryName("late_windows").outputMode("update")
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    q.awaitTermination()
    final = spark.table("late_windows").groupBy("sensor_id", "window_start").agg(F.max("readings").alias("n"))
    batch = S.sensor_window_with_lateness(spark, sf_dir).select("sensor_id", "window_start", "readings")
    joined = final.join(batch, ["sensor_id", "window_start"])
    assert joined.count() > 0
    assert joined.where(F.col("n") > F.col("readings") + 1000).count() == 0


def _sentinel_order(spark, path, t):
    """A far-future event (made up for the test) that moves the watermark
    past every real deadline."""
    spark.createDataFrame([(-1, "create", "", t, 0.0)],
                          "order_id long, event_type string, tx_id string, event_time long, price double") \
        .coalesce(1).write.mode("append").parquet(path)


def test_pay_timeouts_settle_when_the_watermark_passes(spark, sf_dir, tmp_path):
    from shoplake.plans import payments as Pay
    from shoplake.streaming import patterns as SP
    ev = load(spark, sf_dir, "order_events")
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(ev, src, 3, "event_time")
    _sentinel_order(spark, src, 4_000_000_000)
    schema = spark.read.parquet(src).schema
    for _ in range(2):
        q = (SP.pay_timeouts(table_stream(spark, src, schema, 1)).writeStream.format("parquet")
             .option("path", out).option("checkpointLocation", ckpt).trigger(availableNow=True).start())
        q.awaitTermination()
    got = spark.read.parquet(out).where("order_id >= 0")
    same(got, Pay.order_pay_timeout(spark, sf_dir))


def test_reconcile_stream_matches_batch(spark, sf_dir, tmp_path):
    from shoplake.plans import payments as Pay
    from shoplake.streaming import patterns as SP
    pays = Pay.payments(load(spark, sf_dir, "order_events")).select("tx_id", "order_id", "event_time")
    recs = load(spark, sf_dir, "pay_receipts")
    rows = (pays.select("tx_id", "order_id", "event_time", F.lit(None).cast("string").alias("pay_channel"),
                        F.lit("pay").alias("side"))
            .unionByName(recs.select("tx_id", F.lit(None).cast("bigint").alias("order_id"), "event_time",
                                     "pay_channel", F.lit("receipt").alias("side"))))
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(rows, src, 3, "event_time")
    # A far-future receipt (made up for the test) settles every open transaction.
    spark.createDataFrame([("~sentinel", None, 4_000_000_000, "x", "receipt")], rows.schema) \
        .coalesce(1).write.mode("append").parquet(src)
    stream = table_stream(spark, src, spark.read.parquet(src).schema, 1)
    for _ in range(2):
        q = (SP.reconcile_stream(stream.where("side = 'pay'"), stream.where("side = 'receipt'"))
             .writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
             .trigger(availableNow=True).start())
        q.awaitTermination()
    got = spark.read.parquet(out).where("tx_id <> '~sentinel'")
    same(got, Pay.order_receipt_reconcile(spark, sf_dir))


def test_trailing_frame_on_a_stream_matches_batch_without_drops(spark, sf_dir, tmp_path):
    from shoplake.streaming import frames
    readings = load(spark, sf_dir, "sensor_readings")
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(readings, src, 3, "reading_id")
    # A far-future reading (made up for the test) moves the watermark past every real one.
    spark.createDataFrame([(-1, "~sentinel", 4_000_000_000, 0, None)], readings.schema) \
        .coalesce(1).write.mode("append").parquet(src)
    schema = spark.read.parquet(src).schema
    for _ in range(2):
        q = (frames.over_time_range_stream(table_stream(spark, src, schema, 1), 5, delay=10 ** 8)
             .writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
             .trigger(availableNow=True).start())
        q.awaitTermination()
    got = spark.read.parquet(out).where("reading_id >= 0")
    same(got, S.sensor_max_avg_last_5s(spark, sf_dir))


def test_per_batch_counts_carry_nothing_between_batches(spark, sf_dir, tmp_path):
    log = load(spark, sf_dir, "access_log").withColumn("_t", F.unix_micros("received_at"))
    src, out, top, ckpt, ckpt2 = (str(tmp_path / n) for n in ("src", "out", "top", "ckpt", "ckpt2"))
    land(log, src, 3, "_t")
    schema = spark.read.parquet(src).schema
    counters.start_per_batch_counts(table_stream(spark, src, schema, 1), out, ckpt).awaitTermination()
    counters.start_per_batch_counts(table_stream(spark, src, schema, 1), top, ckpt2, top_n=3).awaitTermination()
    per_batch = spark.read.parquet(out)
    assert per_batch.select("batch").distinct().count() == 3
    summed = per_batch.groupBy("path").agg(F.sum("hits").alias("hits"))
    same(summed, W.access_cumulative_path_counts(spark, sf_dir))
    ranks = spark.read.parquet(top).groupBy("batch").agg(F.max("rank").alias("r"), F.count("*").alias("n"))
    assert all(r["r"] <= 3 and r["n"] <= 3 for r in ranks.collect())


def test_late_rows_go_to_a_side_output(spark, sf_dir, tmp_path):
    from shoplake.streaming import late
    readings = load(spark, sf_dir, "sensor_readings")
    src, out, state, ckpt = (str(tmp_path / n) for n in ("src", "out", "state", "ckpt"))
    edges = readings.approxQuantile("reading_id", [0.25, 0.5, 0.75], 0.0)
    land(readings, src, 4, "reading_id")
    late.start_late_tagging(table_stream(spark, src, None, 1), out, state, ckpt).awaitTermination()
    kept = spark.read.parquet(f"{out}/kept").drop("batch")
    lost = spark.read.parquet(f"{out}/late").drop("batch")
    assert kept.count() + lost.count() == readings.count()
    assert lost.count() > 0
    batch_no = F.when(F.col("reading_id") <= edges[0], 0).when(F.col("reading_id") <= edges[1], 1) \
        .when(F.col("reading_id") <= edges[2], 2).otherwise(3)
    want = S.tag_late(readings, batch=F.timestamp_seconds(batch_no)).where("is_late")
    same(lost.select("reading_id", "is_late"), want.select("reading_id", "is_late"))


def test_sql_over_a_streaming_view_and_a_literal_table(spark, sf_dir, tmp_path):
    from shoplake.operators import udfs
    from shoplake.plans import adhoc
    readings = load(spark, sf_dir, "sensor_readings")
    src, ckpt = str(tmp_path / "src"), str(tmp_path / "ckpt")
    land(readings, src, 2, "reading_id")
    live = table_stream(spark, src, None, 1)
    query = adhoc.BANDS_REPORT.replace("FROM sensor_readings r", "FROM live_readings r")
    out = udfs.sql_over_views(spark, query, live_readings=live,
                              bands=(adhoc.TEMPERATURE_BANDS, "band string, low int, high int"))
    assert out.isStreaming
    q = (out.writeStream.format("memory").queryName("bands_live").outputMode("complete")
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    q.awaitTermination()
    same(spark.table("bands_live"), adhoc.sql_over_views(spark, sf_dir))


def test_expiring_counts_continue_runs_across_batches(spark, sf_dir, tmp_path):
    from shoplake.streaming import expiring
    log = load(spark, sf_dir, "access_log").withColumn("_t", F.unix_micros("received_at"))
    src, root, ckpt = str(tmp_path / "src"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    land(log, src, 3, "_t")
    schema = spark.read.parquet(src).schema
    expiring.start_expiring_counts(table_stream(spark, src, schema, 1), root, ckpt).awaitTermination()
    same(expiring.current_counts(spark, root), W.access_expiring_path_counts(spark, sf_dir))


@pytest.mark.parametrize("sf,step", [("odd", 1100), ("sf0.01", 10**7)])
def test_alarm_log_is_the_same_for_any_batches(spark, data_root, sf, step):
    d = f"{data_root}/{sf}"
    assert_same(S.sensor_alarm_log_stream(spark, d, step), d, S.SENSOR_ALARM_LOG_STREAM_SQL)


@pytest.mark.parametrize("sf,step", [("odd", 1100), ("sf0.01", 10**7)])
def test_spikes_are_the_same_for_any_batches(spark, data_root, sf, step):
    d = f"{data_root}/{sf}"
    assert_same(S.sensor_temp_spikes_stream(spark, d, step), d, S.SENSOR_TEMP_SPIKES_STREAM_SQL)


def planned(df, operator):
    """How often an operator stands in the physical plan of ``df``."""
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    return len(re.findall(rf"(?m)^[ :+*()0-9-]*{operator} \[", plan))


@pytest.mark.parametrize("sf,step", [("odd", 200_000), ("sf0.01", None)])
def test_checkouts_are_the_same_for_any_batches(spark, data_root, sf, step):
    from shoplake.plans import payments as Pay
    d = f"{data_root}/{sf}"
    assert_same(Pay.order_checkout_stream(spark, d, step), d, Pay.ORDER_CHECKOUT_STREAM_SQL)


def test_checkouts_are_reported_when_certain(spark, tmp_path):
    """Made-up orders: 1 is confirmed, 2 has no receipt, 3 is not paid; a slice comes twice."""
    from shoplake.streaming import checkout
    rows = [("create", 1, None, 100), ("create", 2, None, 100), ("create", 3, None, 101), ("pay", 1, "a", 104),
            ("receipt", None, "a", 102), ("pay", 2, "b", 105), ("receipt", None, "b", 111), ("pay", 3, "c", 111),
            ("create", 4, None, 112)]
    events = spark.createDataFrame(rows, checkout.EVENT)
    root, out, rules = str(tmp_path / "state"), str(tmp_path / "out"), checkout.Checkout()
    seen = []
    for i, (low, high) in enumerate([(0, 105), (105, 108), (105, 108), (108, 111), (111, 200)]):
        number = i - (i > 1)
        checkout.apply_batch(events.where(f"at >= {low} and at < {high}"), number, root, out, rules)
        done = spark.read.schema(checkout.OUTCOME + ", batch int").parquet(out)
        seen.append(sorted((r.order_id, r.outcome) for r in done.where(f"batch = {number}").collect()))
    assert seen == [[(1, "confirmed")], [], [], [], [(2, "unconfirmed"), (3, "timeout")]]
    assert {r.order_id: r.outcome for r in checkout.results(spark, root, out).collect()} == {
        1: "confirmed", 2: "unconfirmed", 3: "timeout", 4: "timeout"}
    assert checkout.results(spark, str(tmp_path / "none"), out).collect() == []


def test_word_counts_over_a_line_stream(spark, sf_dir, tmp_path):
    from shoplake.plans.texts import token_counts
    from shoplake.streaming.sources import line_stream
    lines = load(spark, sf_dir, "access_log").where(~F.col("line").rlike("[\\r\\n]")).select("line")
    src, out, ckpt, ckpt2, per = (str(tmp_path / n) for n in ("src", "out", "ckpt", "ckpt2", "per"))
    for part in lines.randomSplit([0.5, 0.5], seed=7):
        part.coalesce(1).write.mode("append").text(src)
    stream = line_stream(spark, src, files_per_batch=1)
    counters.start_snapshot_sink(counters.word_counts(stream), out, ckpt).awaitTermination()
    want = token_counts(lines, "line")
    same(counters.latest_snapshot(spark, out), want)
    counters.start_word_counts_per_batch(line_stream(spark, src, files_per_batch=1), per, ckpt2).awaitTermination()
    per_batch = spark.read.parquet(per)
    assert per_batch.select("batch").distinct().count() == 2
    same(per_batch.groupBy("word").agg(F.sum("occurrences").alias("occurrences")), want)


def test_text_file_sink_writes_each_row_once_across_restarts(spark, sf_dir, tmp_path):
    from shoplake.streaming.sinks import start_file_sink
    readings = load(spark, sf_dir, "sensor_readings").select("reading_id", "sensor_id", "temp")
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    mid = readings.approxQuantile("reading_id", [0.5], 0.0)[0]
    readings.where(F.col("reading_id") <= mid).coalesce(1).write.mode("append").parquet(src)
    start_file_sink(table_stream(spark, src, None, 1), out, ckpt, fmt="text").awaitTermination()
    readings.where(F.col("reading_id") > mid).coalesce(1).write.mode("append").parquet(src)
    start_file_sink(table_stream(spark, src, None, 1), out, ckpt, fmt="text").awaitTermination()
    lines = spark.read.text(out)
    want = readings.select(F.concat_ws("\t", F.col("reading_id").cast("string"), "sensor_id",
                                       F.coalesce(F.col("temp").cast("string"), F.lit(""))).alias("value"))
    same(lines, want)
