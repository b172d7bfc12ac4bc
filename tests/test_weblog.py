import datetime

import pandas as pd
import pytest

from shoplake.plans import weblog as W

from .oracle import assert_same, duck

CASES = [
    (W.access_page_views, W.ACCESS_PAGE_VIEWS_SQL),
    (W.access_unique_visitors, W.ACCESS_UNIQUE_VISITORS_SQL),
    (W.access_top_urls, W.ACCESS_TOP_URLS_SQL),
    (W.access_route_to_folders, W.ACCESS_ROUTE_TO_FOLDERS_SQL),
    (W.access_log_parse, W.ACCESS_LOG_PARSE_SQL),
    (W.access_clicks_per_ip_hour, W.ACCESS_CLICKS_PER_IP_HOUR_SQL),
    (W.access_visit_sessions, W.ACCESS_VISIT_SESSIONS_SQL),
    (W.access_path_counts_per_batch, W.ACCESS_PATH_COUNTS_PER_BATCH_SQL),
    (W.access_top_paths_per_batch, W.ACCESS_TOP_PATHS_PER_BATCH_SQL),
    (W.access_cumulative_path_counts, W.ACCESS_CUMULATIVE_PATH_COUNTS_SQL),
    (W.access_expiring_path_counts, W.ACCESS_EXPIRING_PATH_COUNTS_SQL),
    (W.access_daily_report, W.ACCESS_DAILY_REPORT_SQL),
    (W.access_section_flow, W.ACCESS_SECTION_FLOW_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, sf, fn, sql):
    d = f"{data_root}/{sf}"
    assert_same(fn(spark, d), d, sql)


def test_drop_blocked_keeps_unblocked_rows(spark, data_root):
    d = f"{data_root}/odd"
    sql = """SELECT log_host, received_at, line, NULL AS ingest_time FROM access_log
             WHERE NOT (contains(line, 'delete') OR contains(line, 'drop') OR contains(line, 'alert'))"""
    df = W.access_drop_blocked(spark, d)
    assert_same(df, d, sql, ignore=("ingest_time",))
    assert df.where("ingest_time IS NULL").count() == 0


def test_approx_visitors_within_bound(spark, data_root):
    d = f"{data_root}/sf0.01"
    est = W.access_unique_visitors_approx(spark, d).first()["uv_estimate"]
    exact = duck(d, W.ACCESS_UNIQUE_VISITORS_SQL)["uv"][0]
    assert abs(est - exact) <= 0.05 * exact


def made_up_log(folder, requests):
    """A log of made-up requests ``(address, seconds, path)`` and two broken lines."""
    start = datetime.datetime(2024, 3, 4, tzinfo=datetime.timezone.utc)
    lines = [f'{ip} - - [{start + datetime.timedelta(seconds=s):%d/%b/%Y:%H:%M:%S} +0000] "GET {path} HTTP/1.1" 200 1 "-" "test"'
             for ip, s, path in requests]
    log = pd.DataFrame({"log_host": "web", "received_at": start, "line": [*lines, None, "no request"]})
    log.astype({"received_at": "datetime64[us, UTC]"}).to_parquet(folder / "access_log.parquet")
    return str(folder)


def test_visits_of_ordinary_addresses_take_one_shuffle(spark, tmp_path):
    d = made_up_log(tmp_path, [(f"10.0.{i // 250}.{i % 250}", i, "/") for i in range(1500)])
    visits = W.access_visit_sessions(spark, d)
    assert visits._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert_same(visits, d, W.ACCESS_VISIT_SESSIONS_SQL)


def test_visits_of_busy_and_ordinary_addresses(spark, tmp_path):
    # Half an hour and one second more between requests, repeated requests,
    # paths that return within a visit and in the next one.
    steps = [(0, "/a"), (0, "/a"), (1800, "/b"), (1801, "/a"), (3602, "/a"), (3602, "/c")]
    ordinary = [(f"10.0.{i // 250}.{i % 250}", i + s, path) for i in range(1200) for s, path in steps]
    busy = [("10.9.9.9", i * 97 + i // 50 * 1801, f"/{i % 7}") for i in range(900)]
    d = made_up_log(tmp_path, ordinary + busy)
    assert_same(W.access_visit_sessions(spark, d), d, W.ACCESS_VISIT_SESSIONS_SQL)
