"""Wide-column operators on a small hand-made store: keys 0001 to 0007,
family f1 (id, name, age) and f2 (sex, address, phone, say); row 0001 has
f1:address and no f2; some cells have several versions."""

import pytest

from shoplake.operators import cells as C


@pytest.fixture(scope="module")
def store(spark):
    # Made-up users and cell versions for the test.
    rows = [
        ("0001", "f1", "name", "Ann", 1), ("0001", "f1", "address", "x st", 1), ("0001", "f1", "age", "28", 1),
        ("0002", "f1", "name", "Bo", 1), ("0002", "f1", "name", "Bob", 2), ("0002", "f2", "phone", "555", 1),
        ("0002", "f2", "sex", "male", 1),
        ("0003", "f1", "name", "Cy", 1), ("0003", "f2", "sex", "female", 1),
        ("0004", "f1", "age", "8", 3), ("0004", "f1", "age", "40", 5), ("0004", "f2", "say", "hi", 1),
        ("0005", "f2", "sex", "female", 1), ("0005", "f2", "sex", "female", 1),
        ("0006", "f1", "name", "Zohes Fafalo", 1), ("0006", "f2", "phone", "777", 1),
        ("0007", "f1", "name", "Gus", 1), ("0007", "f2", "address", "y rd", 1),
    ]
    return C.latest(spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, "
                                                "version bigint"))


def cells_of(df):
    return sorted((r["row_key"], r["family"], r["qualifier"], r["value"]) for r in df.collect())


def keys_of(df):
    return sorted({r["row_key"] for r in df.collect()})


def test_newest_version_wins_and_repeats_collapse(store):
    cur = {(r["row_key"], r["qualifier"]): r["value"] for r in store.collect()}
    assert cur[("0002", "name")] == "Bob" and cur[("0004", "age")] == "40"
    assert store.where("row_key = '0005'").count() == 1


def test_get_rows_scan_and_key_filters(store):
    got = cells_of(C.get_rows(store, ["0002", "0006"], families=["f1"], columns=[("f2", "phone")]))
    assert got == [("0002", "f1", "name", "Bob"), ("0002", "f2", "phone", "555"),
                   ("0006", "f1", "name", "Zohes Fafalo"), ("0006", "f2", "phone", "777")]
    assert keys_of(C.scan_range(store, "0003", "0007")) == ["0003", "0004", "0005", "0006"]
    assert keys_of(C.filter_row_key(store, "<", "0004")) == ["0001", "0002", "0003"]
    assert keys_of(C.filter_prefix(store, "000")) == [f"000{i}" for i in range(1, 8)]


def test_substring_filters_ignore_case(store):
    assert {r["family"] for r in C.filter_family(store, "F2").collect()} == {"f2"}
    assert {r["qualifier"] for r in C.filter_qualifier(store, "NAME").collect()} == {"name"}
    assert cells_of(C.filter_value(store, "8")) == [("0001", "f1", "age", "28")]


def test_whole_rows_by_column_value_keep_rows_without_it(store):
    got = keys_of(C.filter_by_column(store, "f1", "name", "Zohes Fafalo"))
    assert got == ["0004", "0005", "0006"]
    assert keys_of(C.filter_by_column(store, "f1", "name", "Zohes Fafalo", keep_missing=False)) == ["0006"]
    for op, want in {"!=": ["0001", "0002", "0007"], "<": ["0001"], "<=": ["0001", "0002"], ">=": ["0002", "0003", "0006", "0007"]}.items():
        value = "Zohes Fafalo" if op == "!=" else "Bob"
        got = keys_of(C.filter_by_column(store, "f1", "name", value, keep_missing=False, op=op))
        assert got == (want if op != "!=" else ["0001", "0002", "0003", "0007"])


def test_pages_count_rows_not_cells(store):
    assert keys_of(C.page_rows(store, 1, 2)) == ["0001", "0002"]
    assert keys_of(C.page_rows(store, 3, 2)) == ["0005", "0006"]
    assert keys_of(C.page_rows(store, 4, 2)) == ["0007"]


def test_conjunction_copy_and_lines(spark, store):
    both = [lambda rows: C.filter_prefix(rows, "000"), lambda rows: C.filter_by_column(rows, "f2", "sex", "female")]
    assert keys_of(C.filter_all(store, both)) == ["0001", "0003", "0004", "0005", "0006", "0007"]
    both.append(lambda rows: C.filter_by_column(rows, "f1", "name", "Cy", keep_missing=False, op=">"))
    assert keys_of(C.filter_all(store, both)) == ["0006", "0007"]
    assert keys_of(C.filter_all(store, [])) == keys_of(store)
    copied = C.copy_columns(store, [("f1", "name"), ("f1", "age")])
    assert keys_of(copied) == ["0001", "0002", "0003", "0004", "0006", "0007"]
    lines = spark.createDataFrame([("0008\tHal\t31",), ("0008\tHal\t31",), ("0009\tIvy\t",)], "line string")
    loaded = cells_of(C.load_lines(lines, "f1", ["name", "age"]))
    assert loaded == [("0008", "f1", "age", "31"), ("0008", "f1", "name", "Hal"),
                      ("0009", "f1", "age", ""), ("0009", "f1", "name", "Ivy")]


def test_bulk_load_files_are_sorted_and_key_ranged(spark, sf_dir, tmp_path):
    import glob

    import pyarrow.parquet as pq

    from shoplake.plans import users
    path = str(tmp_path / "bulk")
    table = C.bulk_load(spark, users.current_cells(spark, sf_dir), path, "bulk_cells_test", 4, max_rows_per_file=100)
    assert table.count() == users.current_cells(spark, sf_dir).count()
    ranges = []
    for f in glob.glob(f"{path}/part-*.parquet"):
        keys = pq.read_table(f, columns=["row_key"]).column("row_key").to_pylist()
        assert keys == sorted(keys) and len(keys) <= 100
        ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert len(ranges) > 4
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    spark.sql("DROP TABLE bulk_cells_test")


def rows_scanned(df):
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_lookups_read_only_row_groups_that_may_hold_their_keys(spark, sf_dir, tmp_path):
    from shoplake.plans import users
    path = str(tmp_path / "bulk")
    table = C.bulk_load(spark, users.current_cells(spark, sf_dir), path, "lookup_cells_test", 4, max_rows_per_file=50)
    keys = [r.row_key for r in table.select("row_key").distinct().orderBy("row_key").collect()]
    wanted = [keys[10], keys[-10]]
    got = C.get_rows(table, wanted, families=["f1", "f2"])
    assert keys_of(got) == wanted and rows_scanned(got) <= 200 < table.count()
    between = C.get_rows(table, [f"{keys[10]}-none", f"{keys[-10]}-none"], families=["f1", "f2"])
    assert between.count() == 0 and rows_scanned(between) == 0  # within a file's range, so its Bloom filter says no
    assert rows_scanned(C.scan_range(table, keys[10], keys[12])) <= 100
    spark.sql("DROP TABLE lookup_cells_test")
