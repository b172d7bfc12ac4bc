"""The nightly load of the web log into a daily traffic table.

Lines may arrive after their day was loaded, so a load revises earlier days.
Under its root folder the job keeps

* ``seen``: the requests of each address and day that each load brought,
* ``traffic``: one partition per day, with a row for every load that touched it,
* ``quarantine``: the lines of each load that are not well formed.

A load reads back only the days that it touches.  Its own share of ``seen`` is
replaced when it runs again, so a repeated or retried load changes nothing.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .weblog import PARSED_REQUESTS_SQL, access_log, split_log_lines

SEEN = "ip string, requests long, load_day date, day date"
TRAFFIC = "load_day date, added long, requests long, visitors long, day date"


def load_night(log: DataFrame, load_day: datetime.date, root: str) -> None:
    """Load the lines of ``log`` received on ``load_day`` (UTC)."""
    spark = log.sparkSession
    night = F.lit(load_day).cast("timestamp")
    requests, bad = split_log_lines(log.where(
        (F.col("received_at") >= night) & (F.col("received_at") < night + F.expr("INTERVAL 1 DAY"))))
    bad.write.mode("overwrite").parquet(f"{root}/quarantine/load_day={load_day}")
    own = f"{root}/seen/load_day={load_day}"
    (requests.groupBy("ip", F.to_date("request_time").alias("day")).agg(F.count(F.lit(1)).alias("requests"))
     .write.mode("overwrite").partitionBy("day").parquet(own))
    seen = spark.read.schema(SEEN).parquet(f"{root}/seen")
    touched = seen.where(F.col("load_day") == F.lit(load_day)).select("day").distinct()
    (daily_traffic(seen.join(touched, "day", "left_semi")).repartition("day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{root}/traffic"))


def daily_traffic(seen: DataFrame) -> DataFrame:
    """A row per day and load: what the load added, and the day's requests and
    different visitors up to then.  A visitor counts with the first load that
    brought one of their requests."""
    added = seen.groupBy("day", "load_day").agg(F.sum("requests").alias("added"))
    new = (seen.groupBy("day", "ip").agg(F.min("load_day").alias("load_day"))
           .groupBy("day", "load_day").agg(F.count(F.lit(1)).alias("new")))
    so_far = Window.partitionBy("day").orderBy("load_day")
    return (added.join(new, ["day", "load_day"], "left")
            .select("load_day", "added", F.sum("added").over(so_far).alias("requests"),
                    F.sum("new").over(so_far).alias("visitors"), "day"))


def access_nightly_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The traffic table after one load for every day on which lines arrived."""
    root, log = root or scratch_path(spark, "traffic"), access_log(spark, data_dir)
    nights = sorted(r[0] for r in log.select(F.to_date("received_at")).distinct().collect() if r[0])  # calendar days
    for night in nights:
        load_night(log, night, root)
    table = spark.read.schema(TRAFFIC).parquet(f"{root}/traffic") if nights else spark.createDataFrame([], TRAFFIC)
    return table.select("load_day", "day", "added", "requests", "visitors")


ACCESS_NIGHTLY_LOAD_SQL = f"""
WITH p AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS load_day,
                  CAST(request_time AT TIME ZONE 'UTC' AS DATE) AS day, ip FROM ({PARSED_REQUESTS_SQL})),
l AS (SELECT load_day, day, count(*) AS added FROM p GROUP BY 1, 2)
SELECT l.load_day, l.day, any_value(added) AS added, count(*) AS requests, count(DISTINCT ip) AS visitors
FROM l JOIN p ON p.day = l.day AND p.load_day <= l.load_day GROUP BY 1, 2
"""
