"""Daily reports that join several jobs."""

import datetime

import pytest
from pyspark.sql import functions as F

from shoplake.plans import shop, traffic
from shoplake.plans.weblog import access_log

from .oracle import assert_same

CASES = [
    (shop.shop_daily_funnel, shop.SHOP_DAILY_FUNNEL_SQL),
    (traffic.access_nightly_load, traffic.ACCESS_NIGHTLY_LOAD_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, sf, fn, sql):
    d = f"{data_root}/{sf}"
    assert_same(fn(spark, d), d, sql)


def test_a_repeated_load_changes_nothing_and_leaves_other_days_alone(spark, data_root, tmp_path):
    root, log = str(tmp_path / "traffic"), access_log(spark, f"{data_root}/sf0.001")
    nights = [datetime.date(2024, 3, d) for d in (4, 5, 6)]

    def table():
        rows = spark.read.schema(traffic.TRAFFIC).parquet(f"{root}/traffic")
        return sorted(map(tuple, rows.collect())), {f: f.stat().st_mtime_ns for f in tmp_path.glob("traffic/traffic/day=*/*.parquet")}

    for night in nights[:2]:
        traffic.load_night(log, night, root)
    _, before = table()
    traffic.load_night(log, nights[2], root)
    rows, after = table()
    kept = set(before) & set(after)
    assert kept and all(before[f] == after[f] for f in kept)  # days that no line of the third load has
    for night in (nights[1], nights[2]):
        traffic.load_night(log, night, root)
        assert table()[0] == rows
    bad = spark.read.parquet(f"{root}/quarantine").count()
    received = log.where(F.to_date("received_at").isin(nights)).count()
    assert bad + sum(r[1] for r in rows) == received


def test_an_empty_log_gives_an_empty_table(spark, data_root, tmp_path):
    access_log(spark, f"{data_root}/sf0.001").limit(0).write.parquet(str(tmp_path / "access_log.parquet"))
    assert traffic.access_nightly_load(spark, str(tmp_path)).count() == 0
