"""Jobs over login events (``login_events``): time normalisation, masked
ingest records, per-user counts into a catalog table and IP changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import mask_and_drop_fields
from ..functions.times import day_key, minute_key, parse_strict
from ..operators import patterns
from ..session import scratch_path
from ..sinks.files import write_table
from ..sources.tables import load

# Rows of one user per ordering bucket, in login ids (arrival order).
ID_BUCKET = 1_000_000


def logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "login_events")


def login_time_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parsed ``yyyy-MM-dd HH:mm:ss`` times with day and minute keys."""
    t = parse_strict("time")
    return logins(spark, data_dir).select("login_id", t.alias("event_time"),
                                          day_key(t).alias("day_key"), minute_key(t).alias("minute_key"))


def mask_and_drop(records: DataFrame, mask_index: int = 1, drop_index: int = 2,
                  col: str = "record") -> DataFrame:
    """Ingest interceptor: field ``mask_index`` of each comma-separated
    record replaced by its MD5 digest, field ``drop_index`` removed."""
    return records.select("login_id", mask_and_drop_fields(col, mask_index, drop_index).alias("line"))


def login_counts(df: DataFrame) -> DataFrame:
    return df.where(F.col("username").isNotNull()).groupBy("username").agg(F.count(F.lit(1)).alias("logins"))


def login_counts_to_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Overwrite a catalog table with the logins per user and read it back.
    Without a ``table`` a new one is made in the shared scratch folder."""
    out = scratch_path(spark, "login-counts")
    name = table or "login_counts_" + out.rsplit("-", 1)[-1]
    write_table(login_counts(logins(spark, data_dir)), name, overwrite=True, path=out)
    return spark.table(name)


def login_ip_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose IP differs from the same user's previous row (by login id).

    The previous row is found per ``(user, id bucket)`` with a one-row
    correction from the bucket before, so a user holding a large share of
    the logins is spread over many tasks.
    """
    rows = logins(spark, data_dir).where(F.col("username").isNotNull())
    bucket = F.floor(F.col("login_id") / ID_BUCKET)
    changed = patterns.detect_change(rows, ["username"], [F.col("login_id")], bucket, "ip")
    return changed.select("login_id", "username", "prev_ip", "ip", "operate_url", "time")


LOGIN_TIME_NORMALIZE_SQL = """
WITH t AS (SELECT login_id, CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                             THEN TRY_STRPTIME(time, '%Y-%m-%d %H:%M:%S') END AS event_time FROM login_events)
SELECT login_id, event_time, strftime(event_time, '%Y-%m-%d') AS day_key, strftime(event_time, '%Y-%m-%d %H:%M') AS minute_key
FROM t
"""

LOGIN_COUNTS_TO_TABLE_SQL = """
SELECT username, count(*) AS logins FROM login_events WHERE username IS NOT NULL GROUP BY 1
"""

LOGIN_IP_CHANGE_SQL = """
SELECT login_id, username, prev_ip, ip, operate_url, time
FROM (SELECT *, lag(ip) OVER (PARTITION BY username ORDER BY login_id) AS prev_ip
      FROM login_events WHERE username IS NOT NULL)
WHERE prev_ip IS NOT NULL AND ip <> prev_ip
"""
