"""The morning report of the whole shop, from all of its sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import parse_strict
from .logins import LOGIN_TIME_NORMALIZE_SQL, logins
from .orders import DAILY_GMV_SQL, daily_gmv
from .payments import ORDER_CHECKOUT_STREAM_SQL, order_checkout_stream
from .weblog import PARSED_REQUESTS_SQL, access_log, split_log_lines

COUNTS = ("visitors", "members", "orders", "paid", "confirmed")


def shop_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors, active members, orders, payments and revenue per day.

    Payments and their receipts count on the day that the order was created.
    Every source is summed to one row a day before the sources meet."""
    requests, _ = split_log_lines(access_log(spark, data_dir))
    visitors = (requests.groupBy(F.to_date("request_time").alias("day")).agg(F.count_distinct("ip").alias("visitors")))
    members = (logins(spark, data_dir).where("username is not null")
               .groupBy(F.to_date(parse_strict("time")).alias("day")).agg(F.count_distinct("username").alias("members")))
    orders = (order_checkout_stream(spark, data_dir)
              .groupBy(F.to_date(F.timestamp_seconds("create_time")).alias("day"))
              .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("outcome") != "timeout").alias("paid"),
                   F.count_if(F.col("outcome") == "confirmed").alias("confirmed")))
    revenue = daily_gmv(spark, data_dir).select(F.to_date("day_str").alias("day"), "gmv")
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [visitors, members, orders, revenue])
    return (days.where("day is not null").groupBy("day")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS], F.sum("gmv").cast("decimal(20,2)").alias("gmv")))


SHOP_DAILY_FUNNEL_SQL = f"""
WITH v AS (SELECT CAST(request_time AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT ip) AS visitors
           FROM ({PARSED_REQUESTS_SQL}) GROUP BY 1),
m AS (SELECT CAST(event_time AS DATE) AS day, count(DISTINCT username) AS members
      FROM ({LOGIN_TIME_NORMALIZE_SQL}) JOIN login_events USING (login_id)
      WHERE event_time IS NOT NULL AND username IS NOT NULL GROUP BY 1),
o AS (SELECT CAST(make_timestamp(create_time * 1000000) AS DATE) AS day, count(*) AS orders,
             count(*) FILTER (WHERE outcome IN ('unconfirmed', 'confirmed')) AS paid,
             count(*) FILTER (WHERE outcome = 'confirmed') AS confirmed
      FROM ({ORDER_CHECKOUT_STREAM_SQL}) GROUP BY 1),
g AS (SELECT CAST(day_str AS DATE) AS day, gmv FROM ({DAILY_GMV_SQL}) WHERE day_str IS NOT NULL)
SELECT day, coalesce(visitors, 0) AS visitors, coalesce(members, 0) AS members, coalesce(orders, 0) AS orders,
       coalesce(paid, 0) AS paid, coalesce(confirmed, 0) AS confirmed, gmv
FROM v FULL JOIN m USING (day) FULL JOIN o USING (day) FULL JOIN g USING (day)
"""
