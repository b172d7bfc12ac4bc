import pytest

from shoplake.plans import adhoc as Ad

from .oracle import assert_same

CASES = [
    (Ad.sql_over_views, Ad.SQL_OVER_VIEWS_SQL),
    (Ad.sql_with_functions, Ad.SQL_WITH_FUNCTIONS_SQL),
    (Ad.map_partitions_side_file, Ad.MAP_PARTITIONS_SIDE_FILE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, sf, fn, sql):
    d = f"{data_root}/{sf}"
    assert_same(fn(spark, d), d, sql)


def test_side_folder_is_shipped_file_by_file(spark, tmp_path, monkeypatch):
    """A cluster refuses a whole folder from a local path."""
    sent, add = [], type(spark.sparkContext).addFile
    monkeypatch.setattr(type(spark.sparkContext), "addFile", lambda sc, path, *a, **kw: (sent.append(path), add(sc, path, *a, **kw)))
    folder = tmp_path / "blocked words"
    spark.createDataFrame([("drop",), ("alert",)], "value string").repartition(2).write.text(str(folder))
    log = spark.createDataFrame([("h", None, "a drop"), ("h", None, "alert"), ("h", None, "fine"), ("h", None, None)],
                                "log_host string, received_at timestamp, line string")
    got = {r.line: r.blocked for r in Ad.flag_blocked(log, str(folder)).collect()}
    assert got == {"a drop": True, "alert": True, "fine": False, None: False}
    assert sent and all(path.endswith(".txt") for path in sent)


def test_longest_word_ties_and_nulls():
    import pandas as pd
    assert Ad.longest(pd.Series(["bb", "aa", None, "c"])) == "aa"
    assert Ad.longest(pd.Series([None], dtype=object)) is None


def test_file_inventory_lists_the_tables(spark, sf_dir):
    inv = Ad.file_inventory(spark, sf_dir).collect()
    assert any(r["path"].endswith(".parquet") for r in inv)
    assert all(r["size"] > 0 for r in inv)


def test_pandas_aggregate_over_bounded_groups(spark):
    Ad.register_longest_word(spark)
    df = spark.createDataFrame([(1, "bb"), (1, "aa"), (1, None), (2, "c"), (3, None)], "k int, w string")
    df.createOrReplaceTempView("words_by_key")
    got = {r["k"]: r["l"] for r in spark.sql("SELECT k, longest_word(w) AS l FROM words_by_key GROUP BY k").collect()}
    assert got == {1: "aa", 2: "c", 3: None}


def test_files_of_a_table_with_their_rows(spark, data_root, tmp_path):
    path = str(tmp_path / "access_log.parquet")
    log = spark.read.parquet(f"{data_root}/sf0.001/access_log.parquet")
    log.limit(0).write.parquet(path)
    log.limit(90).repartition(3).write.mode("append").parquet(path)
    got = Ad.file_inventory(spark, str(tmp_path)).collect()
    assert sorted(r.rows for r in got)[-3:] == [30, 30, 30] and sum(r.rows for r in got) == 90
    sizes = {f.name: f.stat().st_size for f in tmp_path.rglob("*.parquet") if f.is_file()}
    assert {r.path.rsplit("/", 1)[1]: r.size for r in got if r.path.endswith(".parquet")} == sizes
