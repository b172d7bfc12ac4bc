import os

import pytest

from shoplake.plans import jobs as J
from shoplake.plans import logins as L
from shoplake.sources import incremental
from shoplake.sources.files import inventory
from shoplake.sources.jdbc import key_ranges, range_predicates
from shoplake.sinks.files import write_table

from .oracle import assert_same

CASES = [
    (L.login_time_normalize, L.LOGIN_TIME_NORMALIZE_SQL),
    (L.login_counts_to_table, L.LOGIN_COUNTS_TO_TABLE_SQL),
    (L.login_ip_change, L.LOGIN_IP_CHANGE_SQL),
    (J.job_count_by_search_key, J.JOB_COUNT_BY_SEARCH_KEY_SQL),
    (J.job_salary_upper, J.JOB_SALARY_UPPER_SQL),
    (J.job_top_salary_by_search_key, J.JOB_TOP_SALARY_BY_SEARCH_KEY_SQL),
    (J.job_text_lengths, J.JOB_TEXT_LENGTHS_SQL),
    (J.job_postings_range_read, J.JOB_POSTINGS_RANGE_READ_SQL),
    (J.job_postings_incremental_poll, J.JOB_POSTINGS_INCREMENTAL_POLL_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, sf, fn, sql):
    d = f"{data_root}/{sf}"
    assert_same(fn(spark, d), d, sql)


@pytest.mark.parametrize("lo,hi,n", [(1, 75000, 8), (1, 5, 8), (-3, 3, 2), (10, 10, 8), (0, 1000003, 7)])
def test_key_ranges_cover_each_id_once(lo, hi, n):
    ranges = key_ranges(lo, hi, n)
    ids = [i for a, b in ranges for i in range(a, b + 1)]
    assert ids == list(range(lo, hi + 1))
    assert len(range_predicates("id", lo, hi, n)) == len(ranges) <= n


def test_salary_upper_examples(spark):
    from shoplake.functions.text import range_upper
    vals = ["10k-20k", "10K-20K", "15k-", "1.5k-2.5k", "negotiable", None, "", "5k-8k-9k", "k-30", "-k5"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(range_upper("s")).collect()]
    assert got == [20, 0, 0, 0, 0, 0, 0, 8, 30, 5]


def test_poll_resumes_from_cursor_without_repeats(spark, sf_dir, tmp_path):
    rows = J.postings(spark, sf_dir)
    ids = sorted(r[0] for r in rows.select(J.numeric_id()).collect() if r[0] is not None and r[0] > 0)
    assert incremental.read_cursor(spark, str(tmp_path / "state"), "job_postings") == 0
    half = ids[len(ids) // 2]
    state, sink = str(tmp_path / "state"), str(tmp_path / "sink")
    first = incremental.poll_once(spark, rows.where(J.numeric_id() <= half), J.numeric_id(),
                                  [J.posting_line().alias("line")], "job_postings", state, sink)
    assert first == half
    # A restart re-reads the stored cursor; the second poll only ships the rest.
    second = incremental.poll_once(spark, rows, J.numeric_id(), [J.posting_line().alias("line")],
                                   "job_postings", state, sink)
    third = incremental.poll_once(spark, rows, J.numeric_id(), [J.posting_line().alias("line")],
                                  "job_postings", state, sink)
    assert second == third == ids[-1]
    shipped = [r["id"] for r in incremental.shipped(spark, sink).collect()]
    assert sorted(shipped) == ids


def test_counts_overwrite_catalog_table(spark, sf_dir):
    name = "login_counts_test"
    counts = L.login_counts_to_table(spark, sf_dir)
    write_table(counts, name, overwrite=True)
    write_table(counts.select("username", "logins"), name, overwrite=True)
    assert spark.table(name).count() == counts.count()
    spark.sql(f"DROP TABLE {name}")


def test_inventory_lists_files_recursively(spark, tmp_path):
    (tmp_path / "a" / "b").mkdir(parents=True)
    (tmp_path / "a" / "x.txt").write_text("hello")
    (tmp_path / "a" / "b" / "y.bin").write_bytes(b"\0" * 1000)
    got = {os.path.basename(r["path"]): r["size"] for r in inventory(spark, str(tmp_path)).collect()}
    assert got == {"x.txt": 5, "y.bin": 1000}


def test_json_to_csv_and_csv_to_families_round_trip(spark, tmp_path):
    from shoplake.operators.cells import pack_columns
    from shoplake.sinks.files import json_to_csv
    from shoplake.sources.readers import read_csv
    src = tmp_path / "users.json"
    # Made-up user records for the test, one of them malformed.
    src.write_text('{"id": 1, "name": "Zoë", "email": "z@x", "date_time": "2024-01-01 00:00:00"}\n'
                   '{"id": 2, "name": "Al, Jr", "date_time": "2024-01-02 00:00:00"}\n'
                   '{"id": 3, "name": \n', encoding="utf-8")
    dst = str(tmp_path / "csv")
    json_to_csv(spark, str(src), dst, "id int, name string, email string, date_time string",
                ["id", "name", "email", "date_time"])
    back = read_csv(spark, dst, "id int, name string, email string, date_time string")
    assert sorted(back.collect()) == [(1, "Zoë", "z@x", "2024-01-01 00:00:00"), (2, "Al, Jr", None, "2024-01-02 00:00:00")]
    packed = pack_columns(back, "id", {"f1": ["name", "email", "date_time"]}).orderBy("row_key").collect()
    assert packed[1]["row_key"] == "2" and packed[1]["f1"]["name"] == "Al, Jr"


def test_pack_columns_gives_one_row_per_key(spark):
    from shoplake.operators.cells import pack_columns

    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "id int, name string")
    assert sorted((r.row_key, r.f1.name) for r in pack_columns(df, "id", {"f1": ["name"]}).collect()) == [("1", "b"), ("2", "c")]
