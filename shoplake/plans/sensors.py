"""Temperature sensor analytics: time windows, running state, frames and spikes.

Input is ``sensor_readings`` (``reading_id`` in arrival order per collector,
``sensor_id``, event time ``tp`` in epoch seconds, nullable ``temp``,
``arrival_ts`` processing time).  Time windows are grouped aggregates with a
map-side partial step.  Everything ordered per sensor (running values, count
windows, sessions, frames) goes through ``operators.ordered`` so the hot
sensor is split into id or time buckets instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ordered, patterns
from ..operators.windows import int_avg
from ..session import scratch_path
from ..sources.tables import load
from ..streaming import alarms, disorder, ranges, spikes

# Reading ids are unique, so an id bucket of this width bounds its rows.
ID_BUCKET = 1_000_000
# Event-time buckets (seconds) for operators ordered by ``tp``.
TIME_BUCKET = 600


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "sensor_readings")


def _ts(col="tp"):
    return F.timestamp_seconds(F.col(col))


def _by_id():
    return F.floor(F.col("reading_id") / ID_BUCKET)


def _by_tp():
    return F.floor(F.col("tp") / TIME_BUCKET)


def _window_cols(w="w"):
    return [F.col(f"{w}.start").alias("window_start"), F.col(f"{w}.end").alias("window_end")]


# --- event-time windows ---------------------------------------------------

def sensor_tumble_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, max and sum per sensor in 5-second epoch-aligned windows."""
    return (readings(spark, data_dir)
            .groupBy("sensor_id", F.window(_ts(), "5 seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"), F.max("temp").alias("max_temp"),
                 F.sum("temp").cast("bigint").alias("sum_temp"))
            .select("sensor_id", *_window_cols(), "readings", "max_temp", "sum_temp"))


def sensor_tumble_int_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated integer average per sensor in 2-second windows."""
    return (readings(spark, data_dir)
            .groupBy("sensor_id", F.window(_ts(), "2 seconds").alias("w"))
            .agg(int_avg("temp").alias("avg_temp"))
            .select("sensor_id", F.col("w.start").alias("window_start"), "avg_temp"))


def sensor_slide_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and max over 4-second windows starting every 2 seconds."""
    return (readings(spark, data_dir)
            .groupBy("sensor_id", F.window(_ts(), "4 seconds", "2 seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("avg_temp"),
                 F.max("temp").alias("max_temp"))
            .select("sensor_id", *_window_cols(), "readings", "avg_temp", "max_temp"))


def sensor_window_int_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 5-second window: reading count and truncated integer mean."""
    return (readings(spark, data_dir)
            .groupBy("sensor_id", F.window(_ts(), "5 seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"), int_avg("temp").alias("mean_temp"))
            .select("sensor_id", *_window_cols(), "readings", "mean_temp"))


def sensor_session_stats(spark: SparkSession, data_dir: str, gap: int = 5) -> DataFrame:
    """Event-time sessions closed by a gap of more than ``gap`` seconds."""
    s = ordered.sessions(readings(spark, data_dir), ["sensor_id"], _by_tp(), F.col("tp"), gap)
    return (s.groupBy("sensor_id", "session_start")
            .agg(F.max("tp").alias("_last"), F.count(F.lit(1)).alias("readings"),
                 F.avg("temp").alias("avg_temp"), F.max("temp").alias("max_temp"))
            .select("sensor_id", _ts("session_start").alias("session_start"),
                    F.timestamp_seconds(F.col("_last") + gap).alias("session_end"),
                    "readings", "avg_temp", "max_temp"))


# --- processing-time windows (recorded arrival time) ----------------------

def sensor_tumble_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return (readings(spark, data_dir)
            .groupBy("sensor_id", F.window("arrival_ts", "5 seconds").alias("w"))
            .agg(F.sum("temp").cast("bigint").alias("sum_temp"), F.avg("temp").alias("avg_temp"),
                 F.max("temp").alias("max_temp"))
            .select("sensor_id", *_window_cols(), "sum_temp", "avg_temp", "max_temp"))


def sensor_slide_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return (readings(spark, data_dir)
            .groupBy("sensor_id", F.window("arrival_ts", "10 seconds", "5 seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("temp").cast("bigint").alias("sum_temp"))
            .select("sensor_id", *_window_cols(), "readings", "sum_temp"))


def sensor_session_by_arrival(spark: SparkSession, data_dir: str, gap: int = 5) -> DataFrame:
    bucket = F.floor(F.unix_seconds("arrival_ts") / TIME_BUCKET)
    s = ordered.sessions(readings(spark, data_dir), ["sensor_id"], bucket, F.col("arrival_ts"), gap)
    return (s.groupBy("sensor_id", "session_start")
            .agg(F.max("arrival_ts").alias("_last"), F.count(F.lit(1)).alias("readings"),
                 F.max("temp").alias("max_temp"))
            .select("sensor_id", "session_start",
                    (F.col("_last") + F.expr(f"INTERVAL {gap} SECONDS")).alias("session_end"),
                    "readings", "max_temp"))


# --- count windows and chunks (arrival order = reading_id) ----------------

def numbered(df: DataFrame) -> DataFrame:
    """Each sensor's rows numbered 1, 2, 3, ... by reading_id."""
    return ordered.row_numbers(df, ["sensor_id"], _by_id(), [F.col("reading_id")], "row_no")


def sensor_count_tumble(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Sum of each full group of ``n`` consecutive readings per sensor."""
    g = numbered(readings(spark, data_dir)).withColumn("group_no", F.floor((F.col("row_no") - 1) / n) + 1)
    return (g.groupBy("sensor_id", "group_no")
            .agg(F.count(F.lit(1)).alias("_n"), F.max("reading_id").alias("last_reading_id"),
                 F.sum("temp").cast("bigint").alias("sum_temp"))
            .where(F.col("_n") == n)
            .select("sensor_id", F.col("group_no").cast("bigint"), "last_reading_id", "sum_temp"))


def sensor_count_slide(spark: SparkSession, data_dir: str, size: int = 5, every: int = 2) -> DataFrame:
    """At every ``every``-th reading, the sum of the last ``size`` readings
    (fewer at the start)."""
    g = numbered(readings(spark, data_dir))
    f = ordered.trailing_range_frame(g, ["sensor_id"], F.col("row_no"), ID_BUCKET, size - 1,
                                     [("sum_temp", "sum", F.col("temp"))])
    return (f.where(F.col("row_no") % every == 0)
            .select("sensor_id", "row_no", "reading_id", F.col("sum_temp").cast("bigint")))


def sensor_chunks(spark: SparkSession, data_dir: str, size: int = 2) -> DataFrame:
    """Consecutive chunks of ``size`` readings per sensor; an incomplete last
    chunk is held back."""
    g = numbered(readings(spark, data_dir)).withColumn("chunk_no", F.floor((F.col("row_no") - 1) / size) + 1)
    return chunk_rows(g, size)


def chunk_rows(g: DataFrame, size: int) -> DataFrame:
    parts = F.array_sort(F.collect_list(F.struct("row_no", "reading_id", "temp")))
    return (g.groupBy("sensor_id", "chunk_no").agg(parts.alias("_r"))
            .where(F.size("_r") == size)
            .select("sensor_id", F.col("chunk_no").cast("bigint"),
                    F.transform("_r", lambda x: x["reading_id"]).alias("reading_ids"),
                    F.transform("_r", lambda x: x["temp"]).alias("temps")))


# --- running values -------------------------------------------------------

def sensor_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    r = ordered.running(readings(spark, data_dir), ["sensor_id"], _by_id(), [F.col("reading_id")],
                        [("running_sum", "sum", F.col("temp"))])
    return r.select("reading_id", "sensor_id", F.col("running_sum").cast("bigint"))


def sensor_running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    r = ordered.running(readings(spark, data_dir), ["sensor_id"], _by_id(), [F.col("reading_id")],
                        [("running_sum", "sum", F.col("temp")), ("running_count", "count", F.col("temp"))])
    return r.select("reading_id", "sensor_id", F.col("running_count").cast("bigint"),
                    F.col("running_sum").cast("bigint"),
                    F.when(F.col("running_count") > 0,
                           F.col("running_sum") / F.col("running_count")).alias("running_mean"))


def sensor_running_trail(spark: SparkSession, data_dir: str, seed: str = "contains") -> DataFrame:
    r = ordered.running_concat(readings(spark, data_dir), ["sensor_id"], _by_id(), [F.col("reading_id")],
                               F.col("temp"), "trail", seed=seed)
    return r.select("reading_id", "sensor_id", "trail")


def sensor_running_max_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max so far in event time; equal ``tp`` share one result."""
    r = ordered.running(readings(spark, data_dir), ["sensor_id"], _by_tp(), [F.col("tp")],
                        [("max_temp", "max", F.col("temp"))], ties_share=True)
    return r.select("reading_id", "sensor_id", "tp", "temp", "max_temp")


def sensor_running_max_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max so far row by row in (tp, reading_id) order."""
    r = ordered.running(readings(spark, data_dir), ["sensor_id"], _by_tp(), [F.col("tp"), F.col("reading_id")],
                        [("max_temp", "max", F.col("temp"))])
    return r.select("reading_id", "sensor_id", "tp", "temp", "max_temp")


# --- frames ---------------------------------------------------------------

def last_seconds_stats(df: DataFrame, span: int = 5) -> DataFrame:
    f = ordered.trailing_range_frame(df, ["sensor_id"], F.col("tp"), TIME_BUCKET, span,
                                     [("max_temp", "max", F.col("temp")), ("avg_temp", "avg", F.col("temp"))])
    return f.select("reading_id", "sensor_id", "tp", "max_temp", "avg_temp")


def sensor_max_avg_last_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max and mean over ``[tp - 5, tp]`` of the same sensor."""
    return last_seconds_stats(readings(spark, data_dir), 5)


def sensor_max_avg_last_rows(spark: SparkSession, data_dir: str, preceding: int = 3) -> DataFrame:
    """Max and mean over the row and ``preceding`` rows before it in
    (tp, reading_id) order."""
    g = ordered.row_numbers(readings(spark, data_dir), ["sensor_id"], _by_tp(),
                            [F.col("tp"), F.col("reading_id")], "_rn")
    f = ordered.trailing_range_frame(g, ["sensor_id"], F.col("_rn"), ID_BUCKET, preceding,
                                     [("max_temp", "max", F.col("temp")), ("avg_temp", "avg", F.col("temp"))])
    return f.select("reading_id", "sensor_id", "tp", "max_temp", "avg_temp")


def drop_disordered(df: DataFrame, delay: int = 2, bucket: int = ID_BUCKET) -> DataFrame:
    """Rows not behind the watermark: a row is dropped when its ``tp`` is
    below the largest ``tp`` of all earlier rows (by ``reading_id``, any
    sensor) minus ``delay``."""
    g = ordered.running(df, [], F.floor(F.col("reading_id") / bucket), [F.col("reading_id")],
                        [("_hi", "max", F.col("tp"))])
    g = ordered.previous(g, [], F.floor(F.col("reading_id") / bucket), [F.col("reading_id")],
                         F.col("_hi"), "_seen")
    return g.where(F.col("_seen").isNull() | (F.col("tp") >= F.col("_seen") - delay)).drop("_hi", "_seen")


def sensor_over_stream(spark: SparkSession, data_dir: str, delay: int = 2) -> DataFrame:
    """The 5-second frame over rows a stream with ``delay`` seconds of
    tolerated disorder keeps."""
    return last_seconds_stats(drop_disordered(readings(spark, data_dir), delay), 5)


def sensor_frames_stream(spark: SparkSession, data_dir: str, step: int = 10_000_000) -> DataFrame:
    """Maximum so far by time and by row, and maximum and mean over the last
    four rows, as a live job gives them that tolerates two seconds of disorder.

    The table is streamed in order of ``reading_id``, ``step`` ids at a time."""
    root = scratch_path(spark, "sensor-frames")
    frames = disorder.Frames(delay=2, preceding=3)
    ranges.run(readings(spark, data_dir), F.col("reading_id"),
               lambda rows, i: disorder.apply_batch(rows, i, f"{root}/state", f"{root}/out", frames),
               f"{root}/checkpoint", step=step)
    return disorder.results(spark, f"{root}/state", f"{root}/out", frames).select(
        "reading_id", "sensor_id", "tp", "max_by_time", "max_by_row", "max_last_rows", "avg_last_rows")


def sensor_alarm_log_stream(spark: SparkSession, data_dir: str, step: int = 10_000_000) -> DataFrame:
    """Each sensor's reporting sessions with the heat alarms raised in them, as
    a live job logs them that tolerates two seconds of disorder.

    The table is streamed in order of ``reading_id``, ``step`` ids at a time."""
    root, rules = scratch_path(spark, "sensor-alarms"), alarms.Alarms()
    ranges.run(readings(spark, data_dir), F.col("reading_id"),
               lambda rows, i: alarms.apply_batch(rows, i, f"{root}/state", f"{root}/out", rules),
               f"{root}/checkpoint", step=step)
    return alarms.results(spark, f"{root}/state", f"{root}/out", rules)


# --- late data ------------------------------------------------------------

def tag_late(df: DataFrame, size: int = 10, delay: int = 3, lateness: int = 2,
             batch: F.Column | None = None) -> DataFrame:
    """Flag rows whose event-time window had expired when their arrival batch
    started: ``window_end + lateness <= H - delay`` with ``H`` the largest
    ``tp`` of all earlier batches.  Batches are arrival seconds unless
    ``batch`` (a timestamp column growing with arrival) is given."""
    rows = df.withColumn("_batch", batch if batch is not None else F.date_trunc("second", "arrival_ts"))
    batches = rows.groupBy("_batch").agg(F.max("tp").alias("_bmax"))
    day = F.floor(F.unix_seconds("_batch") / 86400)
    b = ordered.running(batches, [], day, [F.col("_batch")], [("_hi", "max", F.col("_bmax"))])
    b = ordered.previous(b, [], day, [F.col("_batch")], F.col("_hi"), "_h").select("_batch", "_h")
    start = F.floor(F.col("tp") / size) * size
    return (rows.join(b, "_batch", "inner")
            .withColumn("window_start", F.timestamp_seconds(start))
            .withColumn("is_late", F.coalesce(start + size + lateness <= F.col("_h") - delay, F.lit(False)))
            .drop("_batch", "_h"))


def sensor_late_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_late(readings(spark, data_dir)).select("reading_id", "sensor_id", "tp", "window_start", "is_late")


def sensor_window_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-window count and max over the rows that were not late."""
    kept = tag_late(readings(spark, data_dir)).where(~F.col("is_late"))
    return (kept.groupBy("sensor_id", "window_start")
            .agg(F.count(F.lit(1)).alias("readings"), F.max("temp").alias("max_temp")))


# --- patterns -------------------------------------------------------------

def sensor_temp_spikes(spark: SparkSession, data_dir: str, threshold: int = 40, within: int = 10) -> DataFrame:
    """Every ordered triple of hot readings of one sensor with
    ``tp(third) - tp(first) < within`` (see ``patterns.repeated_within``)."""
    triples = patterns.repeated_within(readings(spark, data_dir), "sensor_id", "tp", "reading_id",
                                       F.col("temp") >= threshold, within)
    return triples.select("sensor_id", "first_id", "second_id", "third_id",
                          F.col("first_ts").alias("first_tp"), F.col("third_ts").alias("third_tp"))


def sensor_temp_spikes_stream(spark: SparkSession, data_dir: str, step: int = 10_000_000) -> DataFrame:
    """The same triples among readings in time, as a live job gives them that
    tolerates two seconds of disorder: each once, as soon as it is complete.

    The table is streamed in order of ``reading_id``, ``step`` ids at a time."""
    root, rules = scratch_path(spark, "sensor-spikes"), spikes.Spikes()
    ranges.run(readings(spark, data_dir), F.col("reading_id"),
               lambda rows, i: spikes.apply_batch(rows, i, f"{root}/state", f"{root}/out", rules),
               f"{root}/checkpoint", step=step)
    return spikes.results(spark, f"{root}/state", f"{root}/out")


# Reference SQL (DuckDB) for each query, over a view named sensor_readings.
SENSOR_TUMBLE_STATS_SQL = """
SELECT sensor_id, to_timestamp(tp // 5 * 5) AS window_start, to_timestamp(tp // 5 * 5 + 5) AS window_end,
       count(*) AS readings, max(temp) AS max_temp, CAST(sum(temp) AS BIGINT) AS sum_temp
FROM sensor_readings GROUP BY 1, 2, 3
"""

SENSOR_TUMBLE_INT_AVG_SQL = """
SELECT sensor_id, to_timestamp(tp // 2 * 2) AS window_start,
       CAST(trunc(sum(temp) / count(temp)) AS INTEGER) AS avg_temp
FROM sensor_readings GROUP BY 1, 2
"""

SENSOR_SLIDE_STATS_SQL = """
WITH w AS (SELECT *, unnest([tp // 2 * 2, tp // 2 * 2 - 2]) AS ws FROM sensor_readings)
SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 4) AS window_end,
       count(*) AS readings, avg(temp) AS avg_temp, max(temp) AS max_temp
FROM w GROUP BY sensor_id, ws
"""

SENSOR_WINDOW_INT_MEAN_SQL = """
SELECT sensor_id, to_timestamp(tp // 5 * 5) AS window_start, to_timestamp(tp // 5 * 5 + 5) AS window_end,
       count(*) AS readings, CAST(trunc(sum(temp) / count(temp)) AS INTEGER) AS mean_temp
FROM sensor_readings GROUP BY 1, 2, 3
"""

SENSOR_SESSION_STATS_SQL = """
WITH s AS (SELECT *, CASE WHEN lag(tp) OVER w IS NULL OR tp - lag(tp) OVER w > 5 THEN 1 ELSE 0 END AS st
           FROM sensor_readings WINDOW w AS (PARTITION BY sensor_id ORDER BY tp)),
g AS (SELECT *, sum(st) OVER (PARTITION BY sensor_id ORDER BY tp, st DESC ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT sensor_id, to_timestamp(min(tp)) AS session_start, to_timestamp(max(tp) + 5) AS session_end,
       count(*) AS readings, avg(temp) AS avg_temp, max(temp) AS max_temp
FROM g GROUP BY sensor_id, sid
"""

SENSOR_TUMBLE_BY_ARRIVAL_SQL = """
SELECT sensor_id, make_timestamptz(epoch_us(arrival_ts) // 5000000 * 5000000) AS window_start,
       make_timestamptz(epoch_us(arrival_ts) // 5000000 * 5000000 + 5000000) AS window_end,
       CAST(sum(temp) AS BIGINT) AS sum_temp, avg(temp) AS avg_temp, max(temp) AS max_temp
FROM sensor_readings GROUP BY 1, 2, 3
"""

SENSOR_SLIDE_BY_ARRIVAL_SQL = """
WITH w AS (SELECT *, unnest([epoch_us(arrival_ts) // 5000000 * 5000000,
                             epoch_us(arrival_ts) // 5000000 * 5000000 - 5000000]) AS ws FROM sensor_readings)
SELECT sensor_id, make_timestamptz(ws) AS window_start, make_timestamptz(ws + 10000000) AS window_end,
       count(*) AS readings, CAST(sum(temp) AS BIGINT) AS sum_temp
FROM w GROUP BY sensor_id, ws
"""

SENSOR_SESSION_BY_ARRIVAL_SQL = """
WITH s AS (SELECT *, CASE WHEN lag(arrival_ts) OVER w IS NULL
                           OR arrival_ts - lag(arrival_ts) OVER w > INTERVAL 5 SECOND THEN 1 ELSE 0 END AS st
           FROM sensor_readings WINDOW w AS (PARTITION BY sensor_id ORDER BY arrival_ts)),
g AS (SELECT *, sum(st) OVER (PARTITION BY sensor_id ORDER BY arrival_ts, st DESC ROWS UNBOUNDED PRECEDING) AS sid
      FROM s)
SELECT sensor_id, min(arrival_ts) AS session_start, max(arrival_ts) + INTERVAL 5 SECOND AS session_end,
       count(*) AS readings, max(temp) AS max_temp
FROM g GROUP BY sensor_id, sid
"""

NUMBERED_SQL = """
SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY reading_id) AS row_no FROM sensor_readings
"""

SENSOR_COUNT_TUMBLE_SQL = f"""
SELECT sensor_id, CAST((row_no - 1) // 3 + 1 AS BIGINT) AS group_no, max(reading_id) AS last_reading_id,
       CAST(sum(temp) AS BIGINT) AS sum_temp
FROM ({NUMBERED_SQL}) GROUP BY 1, 2 HAVING count(*) = 3
"""

SENSOR_COUNT_SLIDE_SQL = f"""
SELECT sensor_id, row_no, reading_id, sum_temp FROM (
  SELECT sensor_id, CAST(row_no AS BIGINT) AS row_no, reading_id,
         CAST(sum(temp) OVER (PARTITION BY sensor_id ORDER BY row_no ROWS 4 PRECEDING) AS BIGINT) AS sum_temp
  FROM ({NUMBERED_SQL})) WHERE row_no % 2 = 0
"""

SENSOR_CHUNKS_SQL = f"""
SELECT sensor_id, CAST((row_no + 1) // 2 AS BIGINT) AS chunk_no,
       list(reading_id ORDER BY row_no) AS reading_ids, list(temp ORDER BY row_no) AS temps
FROM ({NUMBERED_SQL}) GROUP BY 1, 2 HAVING count(*) = 2
"""

SENSOR_RUNNING_SUM_SQL = """
SELECT reading_id, sensor_id,
       CAST(sum(temp) OVER (PARTITION BY sensor_id ORDER BY reading_id ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS running_sum
FROM sensor_readings
"""

SENSOR_RUNNING_AVERAGE_SQL = """
SELECT reading_id, sensor_id, running_count, running_sum,
       CASE WHEN running_count > 0 THEN running_sum / running_count END AS running_mean
FROM (SELECT reading_id, sensor_id,
             count(temp) OVER w AS running_count, CAST(sum(temp) OVER w AS BIGINT) AS running_sum
      FROM sensor_readings WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_id ROWS UNBOUNDED PRECEDING))
"""

SENSOR_RUNNING_TRAIL_SQL = """
SELECT reading_id, sensor_id,
       concat_ws('-', 'contains', nullif(string_agg(CAST(temp AS VARCHAR), '-') OVER w, '')) AS trail
FROM sensor_readings WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_id ROWS UNBOUNDED PRECEDING)
"""

SENSOR_RUNNING_MAX_RANGE_SQL = """
SELECT reading_id, sensor_id, tp, temp,
       max(temp) OVER (PARTITION BY sensor_id ORDER BY tp RANGE UNBOUNDED PRECEDING) AS max_temp
FROM sensor_readings
"""

SENSOR_RUNNING_MAX_ROWS_SQL = """
SELECT reading_id, sensor_id, tp, temp,
       max(temp) OVER (PARTITION BY sensor_id ORDER BY tp, reading_id ROWS UNBOUNDED PRECEDING) AS max_temp
FROM sensor_readings
"""

SENSOR_MAX_AVG_LAST_5S_SQL = """
SELECT reading_id, sensor_id, tp, max(temp) OVER w AS max_temp, avg(temp) OVER w AS avg_temp
FROM sensor_readings WINDOW w AS (PARTITION BY sensor_id ORDER BY tp RANGE BETWEEN 5 PRECEDING AND CURRENT ROW)
"""

SENSOR_MAX_AVG_LAST_ROWS_SQL = """
SELECT reading_id, sensor_id, tp, max(temp) OVER w AS max_temp, avg(temp) OVER w AS avg_temp
FROM sensor_readings WINDOW w AS (PARTITION BY sensor_id ORDER BY tp, reading_id ROWS 3 PRECEDING)
"""

SENSOR_OVER_STREAM_SQL = """
WITH k AS (SELECT * FROM (
    SELECT *, max(tp) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM sensor_readings) WHERE seen IS NULL OR tp >= seen - 2)
SELECT reading_id, sensor_id, tp, max(temp) OVER w AS max_temp, avg(temp) OVER w AS avg_temp
FROM k WINDOW w AS (PARTITION BY sensor_id ORDER BY tp RANGE BETWEEN 5 PRECEDING AND CURRENT ROW)
"""

SENSOR_FRAMES_STREAM_SQL = """
WITH k AS (SELECT * FROM (
    SELECT *, max(tp) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM sensor_readings) WHERE seen IS NULL OR tp >= seen - 2)
SELECT reading_id, sensor_id, tp, max(temp) OVER (PARTITION BY sensor_id ORDER BY tp) AS max_by_time,
       max(temp) OVER (w ROWS UNBOUNDED PRECEDING) AS max_by_row,
       max(temp) OVER (w ROWS 3 PRECEDING) AS max_last_rows, avg(temp) OVER (w ROWS 3 PRECEDING) AS avg_last_rows
FROM k WINDOW w AS (PARTITION BY sensor_id ORDER BY tp, reading_id)
"""

SENSOR_ALARM_LOG_STREAM_SQL = """
WITH k AS (SELECT * FROM (
    SELECT *, max(tp) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM sensor_readings) WHERE seen IS NULL OR tp >= seen - 2),
h AS (SELECT sensor_id, reading_id, tp FROM k WHERE temp >= 40),
a AS (SELECT c.reading_id, count(*) AS alarms
      FROM h a JOIN h b ON a.sensor_id = b.sensor_id AND (b.tp, b.reading_id) > (a.tp, a.reading_id)
               JOIN h c ON a.sensor_id = c.sensor_id AND (c.tp, c.reading_id) > (b.tp, b.reading_id)
      WHERE c.tp - a.tp < 10 GROUP BY 1),
s AS (SELECT k.*, coalesce(alarms, 0) AS alarms,
             CASE WHEN lag(tp) OVER w IS NULL OR tp - lag(tp) OVER w > 5 THEN 1 ELSE 0 END AS st
      FROM k LEFT JOIN a USING (reading_id) WINDOW w AS (PARTITION BY sensor_id ORDER BY tp, reading_id)),
g AS (SELECT *, sum(st) OVER (PARTITION BY sensor_id ORDER BY tp, reading_id ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT sensor_id, to_timestamp(min(tp)) AS session_start, to_timestamp(max(tp) + 5) AS session_end,
       count(*) AS readings, avg(temp) AS avg_temp, max(temp) AS max_temp, CAST(sum(alarms) AS BIGINT) AS alarms
FROM g GROUP BY sensor_id, sid
"""

LATE_TAGS_SQL = """
WITH r AS (SELECT *, date_trunc('second', arrival_ts) AS batch FROM sensor_readings),
b AS (SELECT batch, max(tp) AS bmax FROM r GROUP BY batch),
h AS (SELECT batch, max(bmax) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS h FROM b)
SELECT r.*, to_timestamp(tp // 10 * 10) AS window_start,
       coalesce(tp // 10 * 10 + 10 + 2 <= h.h - 3, false) AS is_late
FROM r JOIN h USING (batch)
"""

SENSOR_LATE_TAGGING_SQL = f"SELECT reading_id, sensor_id, tp, window_start, is_late FROM ({LATE_TAGS_SQL})"

SENSOR_WINDOW_WITH_LATENESS_SQL = f"""
SELECT sensor_id, window_start, count(*) AS readings, max(temp) AS max_temp
FROM ({LATE_TAGS_SQL}) WHERE NOT is_late GROUP BY 1, 2
"""

SENSOR_TEMP_SPIKES_SQL = """
WITH h AS (SELECT sensor_id, reading_id, tp FROM sensor_readings WHERE temp >= 40)
SELECT a.sensor_id, a.reading_id AS first_id, b.reading_id AS second_id, c.reading_id AS third_id,
       a.tp AS first_tp, c.tp AS third_tp
FROM h a JOIN h b ON a.sensor_id = b.sensor_id AND (b.tp, b.reading_id) > (a.tp, a.reading_id)
         JOIN h c ON a.sensor_id = c.sensor_id AND (c.tp, c.reading_id) > (b.tp, b.reading_id)
WHERE c.tp - a.tp < 10
"""

SENSOR_TEMP_SPIKES_STREAM_SQL = """
WITH k AS (SELECT *, max(tp) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM sensor_readings),
h AS (SELECT sensor_id, reading_id, tp FROM k WHERE temp >= 40 AND (seen IS NULL OR tp >= seen - 2))
SELECT a.sensor_id, a.reading_id AS first_id, b.reading_id AS second_id, c.reading_id AS third_id,
       a.tp AS first_tp, c.tp AS third_tp
FROM h a JOIN h b ON a.sensor_id = b.sensor_id AND (b.tp, b.reading_id) > (a.tp, a.reading_id)
         JOIN h c ON a.sensor_id = c.sensor_id AND (c.tp, c.reading_id) > (b.tp, b.reading_id)
WHERE c.tp - a.tp < 10
"""
