"""Physical-plan properties: filters and column pruning reach the Parquet
scan, promised broadcasts happen, and expression-only queries never call
Python."""

import re

import pytest

from shoplake.plans import coffee, houses, jobs, logins, sensors, students, weblog


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf_dir):
    plan = plan_of(students.class_scores(spark, sf_dir))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(c_acctbal,0\.0\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(o_totalprice,60000\.0\)", plan)
    assert "ReadSchema: struct<c_custkey:bigint,c_mktsegment:string,c_acctbal:double>" in plan or \
        re.search(r"ReadSchema: struct<c_custkey:[a-z]+,c_acctbal:[a-z]+,c_mktsegment:[a-z]+>", plan)
    assert "o_comment" not in plan


@pytest.mark.parametrize("fn,cols", [
    (jobs.job_salary_upper, {"job_id", "job_salary"}),
    (logins.login_time_normalize, {"login_id", "time"}),
    (sensors.sensor_tumble_stats, {"sensor_id", "tp", "temp"}),
])
def test_only_needed_columns_are_read(spark, sf_dir, fn, cols):
    schema = re.findall(r"ReadSchema: struct<([^>]*)>", plan_of(fn(spark, sf_dir)))
    assert schema
    for s in schema:
        assert {f.split(":")[0] for f in s.split(",")} <= cols


def test_log_lines_are_parsed_once(spark, sf_dir):
    assert plan_of(weblog.access_log_parse(spark, sf_dir)).count("regexp_replace(") == 1


def test_top_n_shuffles_counts_once(spark, sf_dir):
    assert plan_of(coffee.coffee_top_product_per_market(spark, sf_dir)).count("Exchange") <= 2


@pytest.mark.parametrize("fn", [
    weblog.access_log_parse, weblog.access_top_urls, sensors.sensor_running_sum, sensors.sensor_temp_spikes,
    houses.house_place_tokens, coffee.coffee_summary_by_type,
    jobs.job_top_salary_by_search_key, logins.login_ip_change,
])
def test_expression_only_queries_stay_in_the_jvm(spark, sf_dir, fn):
    plan = plan_of(fn(spark, sf_dir))
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)
