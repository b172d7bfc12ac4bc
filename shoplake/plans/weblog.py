"""Web-server access log reports.

Every job reads the raw ``access_log`` table (``log_host``, ``received_at``,
``line`` in combined log format) and works from the line text with built-in
expressions: no Python runs per row.  The crawler address that writes a
tenth of all lines is harmless here because every report aggregates with a
map-side partial step, and the per-address sessions are split into time
buckets (see ``operators.ordered``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import first_field, java_split
from ..functions.times import floor_to
from ..operators import ordered
from ..operators.relational import top_n_per_group
from ..sinks.files import write_partitioned, compact
from ..sources.tables import load
from ..session import scratch_path, stage

MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
# A well-formed combined-log line; groups: ip, user, local time, zone, method,
# path, protocol, status, bytes, referer, agent.
LOG_LINE = (
    r'^([^ ]+) - ([^ ]+) \[([0-9]{2}/(?:' + MONTHS + r')/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) '
    r'([+-][0-9]{4})\] "([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "((?s:.*))"\z'
)
BLOCKED_WORDS = ("delete", "drop", "alert")


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "access_log")


def split_log_lines(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse lines into typed requests; return ``(requests, quarantine)``.

    ``request_time`` is the written local time moved to UTC by its zone.
    ``user``, ``bytes`` and ``referer`` are NULL when written as ``-``.  A line
    that is not well formed (including an impossible date) goes to the
    quarantine with its host and arrival time.
    """
    # One regex pass packs all groups into one text joined by \x01; only a line
    # that holds \x01 itself has its groups extracted one by one.  The
    # generator keeps filters from repeating the parse.
    packed = F.split(F.regexp_replace("line", LOG_LINE, "\x01".join(f"${i}" for i in range(1, 12))), "\x01", -1)
    single = F.when(F.col("line").rlike(LOG_LINE), F.array(*[F.regexp_extract("line", LOG_LINE, i) for i in range(1, 12)]))
    fields = F.when(F.instr("line", "\x01") > 0, single).otherwise(packed)

    def g(i):
        return F.get("_p", i - 1)

    def dashed(c):
        return F.when(c != "-", c)

    parsed = log.withColumn("_p", F.explode(F.array(fields))).withColumn("_ok", F.coalesce(F.size("_p") == 11, F.lit(False)))
    parsed = parsed.withColumn(
        "request_time",
        F.when(F.col("_ok"), F.try_to_timestamp(F.concat_ws(" ", g(3), g(4)), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))),
    )
    good = parsed.where(F.col("_ok") & F.col("request_time").isNotNull())
    requests = good.select(
        "log_host", "received_at",
        g(1).alias("ip"), dashed(g(2)).alias("user"), "request_time",
        g(5).alias("method"), g(6).alias("path"), g(7).alias("protocol"),
        g(8).cast("int").alias("status"), dashed(g(9)).try_cast("bigint").alias("bytes"),
        dashed(g(10)).alias("referer"), g(11).alias("agent"),
    )
    quarantine = parsed.where(~F.col("_ok") | F.col("request_time").isNull()).select(
        "log_host", "received_at", "line")
    return requests, quarantine


def request_path(line_col="line"):
    """Field 6 of the line split on single spaces, all empty fields kept;
    NULL for lines with fewer than 7 fields."""
    fields = F.split(F.col(line_col), " ", -1)
    return F.when(F.size(fields) >= 7, F.get(fields, 6))


def access_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views: every line of the log counts once."""
    return access_log(spark, data_dir).agg(F.count(F.lit(1)).alias("pv"))


def access_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct client fields (text before the first space)."""
    return access_log(spark, data_dir).agg(F.count_distinct(first_field("line")).alias("uv"))


def access_unique_visitors_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct client fields (about 1% error)."""
    return access_log(spark, data_dir).agg(
        F.approx_count_distinct(first_field("line"), rsd).cast("double").alias("uv_estimate"))


def access_top_urls(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most frequent referring URLs (field 10, with quotes) of lines
    with more than ten fields; ties by URL in byte order."""
    fields = java_split(F.col("line"), " ")
    counts = (access_log(spark, data_dir)
              .select(fields.alias("f"))
              .where((F.size("f") > 10) & F.get("f", 10).contains("http"))
              .groupBy(F.get("f", 10).alias("url")).agg(F.count(F.lit(1)).alias("visits")))
    top = counts.orderBy(F.col("visits").desc(), F.col("url").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("visits").desc(), F.col("url").asc()))
    return top.select(rank.cast("int").alias("rank"), "url", "visits")


def drop_blocked(df: DataFrame, col: str = "line", words=BLOCKED_WORDS) -> DataFrame:
    """Rows whose ``col`` holds none of ``words`` (case-sensitive), stamped
    with the time the job ran."""
    keep = F.lit(True)
    for w in words:
        keep = keep & ~F.col(col).contains(w)
    return df.where(keep).withColumn("ingest_time", F.current_timestamp())


def access_drop_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_blocked(access_log(spark, data_dir))


def route_post(df: DataFrame) -> DataFrame:
    """Folder 0 for lines holding ``POST``, folder 1 for the rest."""
    return df.withColumn("folder", F.when(F.col("line").contains("POST"), 0).otherwise(1))


def access_route_to_folders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each routed folder to its own directory and read the result back."""
    out = out_dir or scratch_path(spark, "access-routes")
    routed = route_post(access_log(spark, data_dir))
    write_partitioned(routed, out, ["folder"])
    back = spark.read.schema(routed.schema).parquet(out)  # an empty log leaves no files
    return back.select(F.col("folder").cast("int").alias("folder"), "log_host", "received_at", "line")


def access_compact_files(spark: SparkSession, src_dir: str, n_files: int = 8,
                         out_dir: str | None = None) -> DataFrame:
    """Rewrite the small files under ``src_dir`` as ``n_files`` files in a new
    directory and read the rewritten rows back."""
    out = out_dir or scratch_path(spark, "access-compacted")
    compact(spark, src_dir, out, n_files)
    return spark.read.parquet(out)


def access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, _ = split_log_lines(access_log(spark, data_dir))
    return requests


def store_parsed_log(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[str, str]:
    """Write parsed requests and the quarantine as two Parquet tables."""
    requests, quarantine = split_log_lines(access_log(spark, data_dir))
    req_path, bad_path = f"{out_dir}/requests", f"{out_dir}/quarantine"
    requests.write.mode("errorifexists").parquet(req_path)
    quarantine.write.mode("errorifexists").parquet(bad_path)
    return req_path, bad_path


def access_clicks_per_ip_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per client address in hourly, epoch-aligned windows."""
    requests, _ = split_log_lines(access_log(spark, data_dir))
    return (requests.groupBy("ip", F.window("request_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("clicks"))
            .select("ip", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "clicks"))


def with_visits(requests: DataFrame, gap_minutes: int = 30, bucket_seconds: int | None = 600) -> DataFrame:
    """Requests with the start of the visit that they belong to.  With
    ``bucket_seconds`` None one task handles each whole address."""
    bucket = None if bucket_seconds is None else F.floor(F.unix_seconds("request_time") / bucket_seconds)
    return ordered.sessions(requests, ["ip"], bucket, F.col("request_time"), gap_minutes * 60)


def access_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, visitors, first-time visitors, visits and server errors per day.

    A visit counts on the day it starts.  The log is parsed once; the figures
    of each address and day are summed before anything is compared over days."""
    requests, _ = split_log_lines(access_log(spark, data_dir))
    rows = stage(requests.select("ip", "request_time", "status"), "daily-requests")
    per_ip = rows.groupBy("ip", F.to_date("request_time").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").between(500, 599)).alias("errors"))
    traffic = per_ip.groupBy("day").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("visitors"), F.sum("errors").alias("errors"))
    first = (per_ip.groupBy("ip").agg(F.min("day").alias("day"))
             .groupBy("day").agg(F.count(F.lit(1)).alias("new_visitors")))
    visits = (with_visits(rows).select("ip", "session_start").distinct()
              .groupBy(F.to_date("session_start").alias("day")).agg(F.count(F.lit(1)).alias("visits")))
    return (traffic.join(first, "day", "left").join(visits, "day", "left").na.fill(0)
            .select("day", "requests", "visitors", "new_visitors", "visits", "errors"))


def section_of(path: Column) -> Column:
    """The part of the shop that a path belongs to: all before the first
    ``/``, ``?`` or ``#`` after its first character."""
    return F.regexp_extract(path, r"^(?s:.)[^/?#]*", 0)


def access_section_flow(spark: SparkSession, data_dir: str, gap_minutes: int = 30, bucket_seconds: int = 600) -> DataFrame:
    """How often visitors go from one section straight to the next.

    A visit also enters its first section from NULL and leaves its last one to
    NULL.  Repeated log rows count once.  Lines only order requests that one
    host logged for an address at the same instant; they are numbered there,
    and no later step carries them."""
    log = access_log(spark, data_dir)
    requests, _ = split_log_lines(log.withColumn("log_host", F.struct("log_host", "line")))
    instant = ["ip", "request_time", "received_at", "host"]
    sections = F.array_sort(F.collect_set(F.struct("log_host.line", section_of(F.col("path")).alias("section"))))
    rows = stage(requests.withColumn("host", F.col("log_host.log_host")).groupBy(*instant).agg(sections.alias("lines"))
                 .select(*instant, F.posexplode("lines").alias("n", "at")).select(*instant, "n", "at.section"), "sections")
    order = [F.col(c) for c in ("request_time", "received_at", "host", "n")]
    bucket = F.floor(F.unix_seconds("request_time") / bucket_seconds)
    steps = ordered.previous(rows, ["ip"], bucket, order, F.struct("request_time", "section"), "was")

    def move(start: Column, end: Column) -> Column:
        return F.struct(start.alias("from_section"), end.alias("to_section"))

    nowhere, was, now = F.lit(None).cast("string"), F.col("was.section"), F.col("section")
    apart = F.unix_micros("request_time") - F.unix_micros("was.request_time") > gap_minutes * 60_000_000
    moves = (F.when(F.col("was").isNull(), F.array(move(nowhere, now)))
             .when(apart, F.array(move(was, nowhere), move(nowhere, now))).otherwise(F.array(move(was, now))))
    last = rows.groupBy("ip").agg(F.max_by("section", F.struct(*order)).alias("section"))
    return (steps.select(F.inline(moves)).unionByName(last.select(nowhere.alias("to_section"), now.alias("from_section")))
            .groupBy("from_section", "to_section").agg(F.count(F.lit(1)).alias("moves")))


def access_visit_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30,
                          bucket_seconds: int = 600) -> DataFrame:
    """Visits per address: a new visit starts after more than ``gap_minutes``
    of silence; requests exactly that far apart share a visit.

    Requests of ordinary addresses are shuffled once, by address, and summed
    up where they are.  Only the busiest addresses are spread over tasks by
    time and path, which takes several shuffles."""
    requests, _ = split_log_lines(access_log(spark, data_dir))
    # The steps below read their input several times; staging the three
    # columns they need as a table in the shared checkpoint folder parses the
    # log once instead of once per read.
    rows = stage(requests.select("ip", "request_time", "path"), "visit-requests")
    busy = F.col("ip").isin(ordered.busy_keys(rows, "ip"))

    spread = (with_visits(rows.where(busy), gap_minutes, bucket_seconds).groupBy("ip", "session_start")
              .agg(F.max("request_time").alias("_last"), F.count(F.lit(1)).alias("requests"),
                   F.count_distinct("path").alias("distinct_paths")))

    # In path order, the running figures at a visit's last row are its totals.
    # One more sort takes less memory than hash tables of all visits and paths.
    visit = Window.partitionBy("ip", "session_start").orderBy("path")
    so_far = visit.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = (with_visits(rows.where(~busy), gap_minutes, None)
             .select("ip", "session_start", F.max("request_time").over(so_far).alias("_last"),
                     F.row_number().over(visit).cast("bigint").alias("requests"),
                     F.dense_rank().over(visit).cast("bigint").alias("distinct_paths"),
                     F.lead(F.lit(True)).over(visit).isNull().alias("_ends"))
             .where("_ends").drop("_ends"))

    return whole.unionByName(spread).select(
        "ip", "session_start",
        (F.col("_last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
        "requests", "distinct_paths")


def access_path_counts_per_batch(spark: SparkSession, data_dir: str, batch_seconds: int = 1) -> DataFrame:
    """Path hits within each arrival batch of ``batch_seconds``."""
    return path_counts_per_batch(access_log(spark, data_dir), batch_seconds)


def path_counts_per_batch(log: DataFrame, batch_seconds: int) -> DataFrame:
    return (log.select(floor_to(F.col("received_at"), batch_seconds).alias("batch_start"),
                       request_path().alias("path"))
            .where(F.col("path").isNotNull())
            .groupBy("batch_start", "path").agg(F.count(F.lit(1)).alias("hits")))


def top_paths(counts: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` paths per batch by hits, ties by path in byte order."""
    top = top_n_per_group(counts, ["batch_start"], [F.col("hits").desc(), F.col("path").asc()], n)
    return top.select("batch_start", F.col("rank").cast("int"), "path", "hits")


def access_top_paths_per_batch(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return top_paths(path_counts_per_batch(access_log(spark, data_dir), 2), n)


def access_cumulative_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time hits per path: the state a checkpointed stream ends with."""
    return (access_log(spark, data_dir).select(request_path().alias("path"))
            .where(F.col("path").isNotNull())
            .groupBy("path").agg(F.count(F.lit(1)).alias("hits")))


DEFAULT_SEEDS = (("/", 10), ("/api/drop-cache", 20))


def last_run_totals(rows: DataFrame, idle_seconds: float, bucket_seconds: int = 600) -> DataFrame:
    """Weighted rows ``(k, t, w)``: per key, the weight sum and the last
    time of its last run of rows no more than ``idle_seconds`` apart.
    Returns ``k, total, last_seen``."""
    bucket = F.floor(F.unix_seconds("t") / bucket_seconds)
    s = ordered.sessions(rows, ["k"], bucket, F.col("t"), idle_seconds)
    runs = s.groupBy("k", "session_start").agg(F.sum("w").alias("total"), F.max("t").alias("last_seen"))
    last = runs.groupBy("k").agg(F.max_by(F.struct("total", "last_seen"), F.col("session_start")).alias("r"))
    return last.select("k", "r.total", "r.last_seen")


def seed_rows(seeds, at: DataFrame, ts: str) -> DataFrame:
    """Seed weights ``(k, t, w)`` placed at the earliest ``ts`` of ``at``."""
    seed_array = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(v).cast("long").alias("w")) for k, v in seeds])
    return at.agg(F.min(ts).alias("t")).select(F.inline(seed_array), "t").select("k", "t", "w")


def expiring_counts(events: DataFrame, key: str, ts: str, seeds, idle_seconds: float,
                    origin: DataFrame | None = None, bucket_seconds: int = 600) -> DataFrame:
    """Per key, the count of its last run of events no more than
    ``idle_seconds`` apart, plus a seed weight for keys seeded at the
    earliest ``ts`` of ``origin`` (default: ``events``) when the seed is part
    of that run.

    Returns ``key, total, last_seen``.
    """
    rows = events.select(F.col(key).alias("k"), F.col(ts).alias("t"), F.lit(1).cast("long").alias("w"))
    allrows = rows.unionByName(seed_rows(seeds, origin if origin is not None else events, ts))
    return last_run_totals(allrows, idle_seconds, bucket_seconds).withColumnRenamed("k", key)


def access_expiring_path_counts(spark: SparkSession, data_dir: str, idle_seconds: float = 5.0,
                                seeds=DEFAULT_SEEDS) -> DataFrame:
    log = access_log(spark, data_dir)
    events = log.select(request_path().alias("path"), "received_at").where(F.col("path").isNotNull())
    out = expiring_counts(events, "path", "received_at", seeds, idle_seconds, origin=log)
    return out.select("path", F.col("total").cast("bigint"), "last_seen")


# Reference SQL (DuckDB) stating what each report returns, over views named
# like the tables.  Java split rules are spelled out: trailing spaces are
# trimmed before splitting, and a text of only spaces has no tokens.
LOG_LINE_SQL = LOG_LINE
PARSED_LINES_SQL = f"""
SELECT line, log_host, received_at, g.ip, nullif(g.usr, '-') AS user,
       try_strptime(g.ts || ' ' || g.zone, '%d/%b/%Y:%H:%M:%S %z') AS request_time,
       g.method, g.path, g.protocol, CAST(g.status AS INTEGER) AS status,
       CAST(nullif(g.bytes, '-') AS BIGINT) AS bytes, nullif(g.referer, '-') AS referer, g.agent
FROM (
  SELECT line, log_host, received_at,
         regexp_extract(line, '{LOG_LINE_SQL}',
                        ['ip', 'usr', 'ts', 'zone', 'method', 'path', 'protocol', 'status', 'bytes',
                         'referer', 'agent']) AS g
  FROM access_log WHERE regexp_matches(line, '{LOG_LINE_SQL}')
) WHERE try_strptime(g.ts || ' ' || g.zone, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL
"""

PARSED_REQUESTS_SQL = f"SELECT * EXCLUDE (line) FROM ({PARSED_LINES_SQL})"

ACCESS_PAGE_VIEWS_SQL = "SELECT count(*) AS pv FROM access_log"

ACCESS_UNIQUE_VISITORS_SQL = "SELECT count(DISTINCT split_part(line, ' ', 1)) AS uv FROM access_log"

ACCESS_TOP_URLS_SQL = """
WITH f AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM access_log),
c AS (SELECT f[11] AS url, count(*) AS visits FROM f WHERE len(f) > 10 AND contains(f[11], 'http') GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY visits DESC, url) AS INTEGER) AS rank, url, visits
FROM c ORDER BY visits DESC, url LIMIT 5
"""

ACCESS_ROUTE_TO_FOLDERS_SQL = """
SELECT CASE WHEN contains(line, 'POST') THEN 0 ELSE 1 END AS folder, log_host, received_at, line FROM access_log
"""

ACCESS_LOG_PARSE_SQL = PARSED_REQUESTS_SQL

ACCESS_CLICKS_PER_IP_HOUR_SQL = f"""
SELECT ip, to_timestamp(floor(epoch(request_time) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(request_time) / 3600) * 3600 + 3600) AS window_end, count(*) AS clicks
FROM ({PARSED_REQUESTS_SQL}) GROUP BY 1, 2, 3
"""

ACCESS_VISIT_SESSIONS_SQL = f"""
WITH p AS ({PARSED_REQUESTS_SQL}),
s AS (SELECT ip, request_time, path,
             CASE WHEN lag(request_time) OVER w IS NULL
                    OR request_time - lag(request_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
      FROM p WINDOW w AS (PARTITION BY ip ORDER BY request_time)),
g AS (SELECT *, sum(st) OVER (PARTITION BY ip ORDER BY request_time, st DESC ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT ip, min(request_time) AS session_start, max(request_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS requests, count(DISTINCT path) AS distinct_paths
FROM g GROUP BY ip, sid
"""

ACCESS_DAILY_REPORT_SQL = f"""
WITH p AS (SELECT *, CAST(request_time AT TIME ZONE 'UTC' AS DATE) AS day FROM ({PARSED_REQUESTS_SQL})),
f AS (SELECT day, count(*) AS new_visitors FROM (SELECT ip, min(day) AS day FROM p GROUP BY ip) GROUP BY day),
v AS (SELECT CAST(session_start AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS visits
      FROM ({ACCESS_VISIT_SESSIONS_SQL}) GROUP BY 1)
SELECT p.day, count(*) AS requests, count(DISTINCT ip) AS visitors, coalesce(any_value(new_visitors), 0) AS new_visitors,
       coalesce(any_value(visits), 0) AS visits, count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors
FROM p LEFT JOIN f ON p.day = f.day LEFT JOIN v ON p.day = v.day GROUP BY 1
"""

ACCESS_SECTION_FLOW_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM ({PARSED_LINES_SQL})),
s AS (SELECT ip, request_time AS t, regexp_extract(path, '^(?s:.)[^/?#]*') AS section, row_number() OVER (
             PARTITION BY ip ORDER BY request_time, received_at, log_host NULLS FIRST, line) AS n FROM p),
m AS (SELECT a.section AS was, b.section AS now,
             a.n IS NULL OR b.n IS NULL OR b.t - a.t > INTERVAL 30 MINUTE AS apart
      FROM s a FULL JOIN s b ON a.ip = b.ip AND b.n = a.n + 1)
SELECT from_section, to_section, count(*) AS moves
FROM (SELECT was AS from_section, now AS to_section FROM m WHERE NOT apart
      UNION ALL SELECT NULL, now FROM m WHERE apart AND now IS NOT NULL
      UNION ALL SELECT was, NULL FROM m WHERE apart AND was IS NOT NULL) GROUP BY 1, 2
"""

ACCESS_PATH_COUNTS_PER_BATCH_SQL = """
SELECT date_trunc('second', received_at) AS batch_start, string_split(line, ' ')[7] AS path, count(*) AS hits
FROM access_log WHERE len(string_split(line, ' ')) >= 7 GROUP BY 1, 2
"""

ACCESS_TOP_PATHS_PER_BATCH_SQL = """
WITH c AS (
  SELECT make_timestamptz(CAST(floor(epoch_us(received_at) / 2000000) * 2000000 AS BIGINT)) AS batch_start,
         string_split(line, ' ')[7] AS path, count(*) AS hits
  FROM access_log WHERE len(string_split(line, ' ')) >= 7 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY hits DESC, path) AS rank FROM c)
SELECT batch_start, CAST(rank AS INTEGER) AS rank, path, hits FROM r WHERE rank <= 3
"""

ACCESS_CUMULATIVE_PATH_COUNTS_SQL = """
SELECT string_split(line, ' ')[7] AS path, count(*) AS hits
FROM access_log WHERE len(string_split(line, ' ')) >= 7 GROUP BY 1
"""

ACCESS_EXPIRING_PATH_COUNTS_SQL = """
WITH e AS (SELECT string_split(line, ' ')[7] AS path, received_at AS t, 1 AS w
           FROM access_log WHERE len(string_split(line, ' ')) >= 7),
o AS (SELECT min(received_at) AS t FROM access_log),
a AS (SELECT * FROM e UNION ALL SELECT '/', t, 10 FROM o UNION ALL SELECT '/api/drop-cache', t, 20 FROM o),
s AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 5 SECOND THEN 1 ELSE 0 END AS st
      FROM a WINDOW w AS (PARTITION BY path ORDER BY t)),
g AS (SELECT *, sum(st) OVER (PARTITION BY path ORDER BY t, st DESC ROWS UNBOUNDED PRECEDING) AS sid FROM s),
r AS (SELECT path, sid, sum(w) AS total, max(t) AS last_seen FROM g GROUP BY path, sid)
SELECT path, CAST(total AS BIGINT) AS total, last_seen FROM r
WHERE (path, sid) IN (SELECT (path, max(sid)) FROM r GROUP BY path)
"""
