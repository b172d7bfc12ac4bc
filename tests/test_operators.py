"""Generic operators against brute-force answers on small hand-made rows,
including NULLs, ties and repeated rows."""

import itertools
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoplake.operators import joins, relational as R, windows as Wn


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_parse_delimited_types_and_missing_fields(spark):
    df = spark.createDataFrame([("1,ann,30",), ("2,bob,",), ("x,,7,extra",), ("",)], "line string")
    out = R.parse_delimited(df, "line", ",", [("id", "int"), ("name", "string"), ("age", "int")])
    assert rows(out, "id", "name", "age") == sorted(
        [(1, "ann", 30), (2, "bob", None), (None, "", 7), (None, None, None)], key=repr)


@pytest.mark.parametrize("tie_type", ["bigint", "string"])
def test_argmax_by_group_with_ties_and_null_keys(spark, tie_type):
    data = [("a", 5, 2), ("a", 5, 1), ("a", 3, 0), (None, 1, 9), (None, 1, 8), ("b", None, 4), ("b", 2, 5)]
    df = spark.createDataFrame([(k, s, str(t) if tie_type == "string" else t) for k, s, t in data],
                               f"k string, s int, t {tie_type}")
    got = rows(R.argmax_by_group(df, ["k"], "s", "t"), "k", "s", "t")
    want = []
    for k, grp in itertools.groupby(sorted(data, key=lambda r: repr(r[0])), key=lambda r: r[0]):
        grp = [g for g in grp]
        best = max(g[1] for g in grp if g[1] is not None)
        t = min(g[2] for g in grp if g[1] == best)
        want.append((k, best, str(t) if tie_type == "string" else t))
    assert got == sorted(want, key=repr)


def test_top_n_per_group_across_partitions(spark):
    data = [("hot", i, i % 7) for i in range(200)] + [("cold", i, 1) for i in range(3)] + [(None, 1, 1)]
    df = spark.createDataFrame(data, "g string, id int, v int").repartition(5)
    out = R.top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 3)
    want = []
    for g, grp in itertools.groupby(sorted(data, key=lambda r: repr(r[0])), key=lambda r: r[0]):
        best = sorted(grp, key=lambda r: (-r[2], r[1]))[:3]
        want += [(g, r[1], rank) for rank, r in enumerate(best, 1)]
    assert rows(out, "g", "id", "rank") == sorted(want, key=repr)


def test_split_to_rows_java_rules(spark):
    df = spark.createDataFrame([(1, "a,,b,,"), (2, ""), (3, ",,"), (4, None)], "id int, s string")
    got = rows(R.split_to_rows(df, "s", ",", keep=["id"]), "id", "pos", "token")
    assert got == sorted([(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (2, 0, "")], key=repr)


def test_mean_and_max_by_group(spark):
    df = spark.createDataFrame([("x", "1"), ("x", "n/a"), ("x", "2.5"), ("y", None), ("z", "-4"), ("z", "-7")],
                               "k string, v string")
    means = dict(rows(R.mean_by_group(df, ["k"], "v"), "k", "mean"))
    assert means == {"x": 1.75, "y": None, "z": -5.5}
    ints = df.withColumn("v", F.col("v").try_cast("int"))
    assert dict(rows(R.max_by_group(ints, ["k"], "v"), "k", "max")) == {"x": 1, "y": None, "z": -4}
    assert dict(rows(R.max_by_group(ints, ["k"], "v", floor=0), "k", "max"))["z"] == 0


def test_lookup_never_multiplies_facts(spark):
    facts = spark.createDataFrame([(1, "p1"), (2, "p2"), (3, None), (4, "p9")], "id int, pid string")
    dim = spark.createDataFrame([("p1", 1, 10.0), ("p1", 2, 11.0), ("p2", 1, None), (None, 1, 5.0)],
                                "pid string, ts int, price double")
    out = joins.lookup(facts, dim, "pid", "price", order=F.col("ts"))
    assert rows(out, "id", "price") == sorted([(1, 11.0), (2, None), (3, None), (4, None)], key=repr)


def test_reconcile_far_pair_gives_both_sides(spark):
    left = spark.createDataFrame([("t1", 0, 7), ("t2", 100, 8), ("t3", 50, 9)], "k string, lt bigint, oid int")
    right = spark.createDataFrame([("t1", 9, "a"), ("t2", 104, "b"), ("t4", 1, "c")], "k string, rt bigint, ch string")
    out = joins.reconcile(left, right, "k", "lt", "rt", 5, ["oid"], ["ch"])
    assert rows(out, "k", "status", "oid", "ch") == sorted([
        ("t1", "unmatched_left", 7, None), ("t1", "unmatched_right", None, "a"), ("t2", "matched", 8, "b"),
        ("t3", "unmatched_left", 9, None), ("t4", "unmatched_right", None, "c")], key=repr)


def test_lateral_json_inner_and_outer(spark):
    # Made-up feed lines for the test.
    df = spark.createDataFrame([(1, '{"u": [{"id": "a"}, null, {"id": "b", "n": "x"}]}'), (2, '{"u": []}'),
                                (3, '{"v": 1}'), (4, "not json"), (5, "[1]")], "pid int, line string")
    inner = rows(joins.lateral_json(df, "line", "u", "id string, n string", keep=["pid"]), "pid", "id", "n")
    assert inner == sorted([(1, "a", None), (1, "b", "x")], key=repr)
    outer = rows(joins.lateral_json_outer(df, "line", "u", "id string, n string", keep=["pid"]), "pid", "id", "n")
    assert outer == sorted([(1, "a", None), (1, "b", "x"), (2, None, None), (3, None, None)], key=repr)


def test_time_windows_and_sessions(spark):
    data = [("a", 0, 1), ("a", 4, 2), ("a", 5, 3), ("a", 11, 4), ("a", 16, 5), ("b", 3, None)]
    df = spark.createDataFrame(data, "k string, ts bigint, v int")
    tum = rows(Wn.tumble(df, ["k"], "ts", 5, {"n": F.count(F.lit(1)), "s": F.sum("v")}),
               "k", F.unix_seconds("window_start"), "n", "s")
    assert tum == sorted([("a", 0, 2, 3), ("a", 5, 1, 3), ("a", 10, 1, 4), ("a", 15, 1, 5), ("b", 0, 1, None)],
                         key=repr)
    sl = rows(Wn.slide(df, ["k"], "ts", 10, 5, {"n": F.count(F.lit(1))}), "k", F.unix_seconds("window_start"), "n")
    assert ("a", 0, 3) in sl and ("a", 10, 2) in sl and ("a", -5, 2) in sl
    ses = rows(Wn.session(df, ["k"], "ts", 5, {"n": F.count(F.lit(1))}), "k",
               F.unix_seconds("session_start"), F.unix_seconds("session_end"), "n")
    assert ses == sorted([("a", 0, 10, 3), ("a", 11, 21, 2), ("b", 3, 8, 1)], key=repr)


def test_count_windows(spark):
    data = [("a", i, i) for i in range(1, 8)] + [("b", 1, 5)]
    df = spark.createDataFrame(data, "k string, id bigint, v int")
    ct = rows(Wn.count_tumble(df, ["k"], [F.col("id")], F.floor(F.col("id") / 3), 3, {"s": F.sum("v")}),
              "k", "group_no", "s")
    assert ct == [("a", 1, 6), ("a", 2, 15)]
    cs = rows(Wn.count_slide(df, ["k"], [F.col("id")], F.floor(F.col("id") / 3), 5, 2, [("s", "sum", F.col("v"))]),
              "k", "row_no", "s")
    assert cs == [("a", 2, 3), ("a", 4, 10), ("a", 6, 20)]
    full = rows(Wn.count_slide(df, ["k"], [F.col("id")], F.floor(F.col("id") / 3), 5, 2,
                               [("s", "sum", F.col("v"))], partial=False), "k", "row_no", "s")
    assert full == [("a", 6, 20)]


def test_window_apply_gets_whole_windows(spark):
    df = spark.createDataFrame([("a", 0, 1), ("a", 4, 4), ("a", 5, 7), ("b", 1, -3)], "k string, ts bigint, v int")

    def int_mean(pdf: pd.DataFrame) -> pd.DataFrame:
        m = math.trunc(pdf["v"].sum() / len(pdf))
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "n": [len(pdf)], "mean": [m]})

    out = Wn.window_apply(df, ["k"], "ts", 5, int_mean, "k string, n long, mean long")
    assert rows(out, "k", "n", "mean") == [("a", 1, 7), ("a", 2, 2), ("b", 1, -3)]


def test_over_and_running_operators_match_brute_force(spark):
    from shoplake.operators import over
    data = [("a", 1, 1, 5), ("a", 2, 1, 3), ("a", 3, 4, None), ("a", 4, 9, 8), ("a", 5, 12, 1), ("b", 6, 0, -2)]
    df = spark.createDataFrame(data, "k string, id bigint, ts bigint, v int")
    b = F.floor(F.col("ts") / 5)
    rng = dict(rows(over.over_unbounded_range(df, ["k"], F.col("ts"), b, [("m", "max", F.col("v"))]), "id", "m"))
    assert rng == {1: 5, 2: 5, 3: 5, 4: 8, 5: 8, 6: -2}
    tr = dict(rows(over.over_time_range(df, ["k"], F.col("ts"), 5, [("s", "sum", F.col("v"))], 10), "id", "s"))
    assert tr == {1: 8, 2: 8, 3: 8, 4: 8, 5: 9, 6: -2}
    lr = dict(rows(over.over_last_rows(df, ["k"], [F.col("id")], b, 1, [("s", "sum", F.col("v"))]), "id", "s"))
    assert lr == {1: 5, 2: 8, 3: 3, 4: 8, 5: 9, 6: -2}
    avg = rows(over.running_average(df, ["k"], [F.col("id")], b, F.col("v")), "id", "running_count", "running_mean")
    assert avg[2] == (3, 2, 4.0) and avg[5] == (6, 1, -2.0)
    trail = dict(rows(over.running_concat(df, ["k"], [F.col("id")], b, F.col("v")), "id", "trail"))
    assert trail[1] == "contains-5" and trail[3] == "contains-5-3" and trail[5] == "contains-5-3-8-1"
    ch = rows(over.chunk_rows(df, ["k"], [F.col("id")], b, 2, ["id", "v"]), "k", "chunk_no", "id", "v")
    assert ch == [("a", 1, [1, 2], [5, 3]), ("a", 2, [3, 4], [None, 8])]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sessions_across_many_small_buckets(spark, seed):
    import random

    from shoplake.operators import ordered
    rnd = random.Random(seed)
    data, t = [], {"a": 0, "b": 0, "c": 0}
    for i in range(300):
        k = rnd.choice("aab c")
        k = "c" if k == " " else k
        t[k] += rnd.choice([0, 1, 1, 2, 3, 6, 9])
        data.append((i, k, t[k]))
    df = spark.createDataFrame(data, "id int, k string, ts bigint")
    got = dict(rows(ordered.sessions(df, ["k"], F.floor(F.col("ts") / 3), F.col("ts"), 4), "id", "session_start"))
    want = {}
    for k in "abc":
        pts = sorted((ts, i) for i, kk, ts in data if kk == k)
        start, prev = None, None
        for ts, i in pts:
            if prev is None or ts - prev > 4:
                start = ts
            want[i] = start
            prev = ts
    assert got == want


def test_whole_key_sessions_equal_bucketed_ones(spark):
    from shoplake.operators import ordered

    times = [("a", 0), ("a", 5), ("a", 5), ("a", 11), ("a", 40), ("b", 7), (None, 1), (None, 6), (None, 30), ("b", None)]
    df = spark.createDataFrame(times, "k string, t bigint").withColumn("at", F.timestamp_seconds("t"))
    for ts, seconds in (("t", F.col("t")), ("at", F.unix_seconds("at"))):
        whole = ordered.sessions(df, ["k"], None, F.col(ts), 5)
        bucketed = ordered.sessions(df, ["k"], F.floor(seconds / 10), F.col(ts), 5)
        assert whole.schema == bucketed.schema
        assert rows(whole, "k", "t", "session_start") == rows(bucketed, "k", "t", "session_start")


def test_busy_keys_hold_more_than_their_share(spark):
    from shoplake.operators import ordered

    df = spark.createDataFrame([("a",)] * 5 + [(None,)] * 4 + [("b",)] * 2 + [("c",)], "k string")
    assert ordered.busy_keys(df, "k", 4) == ["a"]
    assert sorted(ordered.busy_keys(df, "k", 12)) == ["a", "b"]
    assert ordered.busy_keys(df.limit(0), "k") == []


def test_ordered_helpers_keep_null_keys(spark):
    from pyspark.sql import Window
    from shoplake.operators import ordered

    df = spark.createDataFrame([(None, 1, 5), (None, 12, 7), ("a", 3, 1), ("a", 25, 2), (None, 13, None)],
                               "k string, t int, v int")
    b, o = F.floor(F.col("t") / 10), [F.col("t")]
    w = Window.partitionBy("k").orderBy("t")
    want = df.withColumns({"s": F.sum("v").over(w), "p": F.lag("v").over(w), "n": F.row_number().over(w)})
    assert rows(ordered.running(df, ["k"], b, o, [("s", "sum", F.col("v"))]), "k", "t", "s") == rows(want, "k", "t", "s")
    assert rows(ordered.previous(df, ["k"], b, o, F.col("v"), "p"), "k", "t", "p") == rows(want, "k", "t", "p")
    assert rows(ordered.row_numbers(df, ["k"], b, o, "n"), "k", "t", "n") == rows(want, "k", "t", "n")
    assert ordered.sessions(df, ["k"], b, F.col("t"), 5).count() == 5
    assert ordered.running_concat(df, ["k"], b, o, F.col("v"), "c").count() == 5
    frame = ordered.trailing_range_frame(df, ["k"], F.col("t"), 20, 11, [("m", "sum", F.col("v"))])
    assert rows(frame, "k", "t", "m") == rows(df.withColumn("m", F.sum("v").over(w.rangeBetween(-11, 0))), "k", "t", "m")


def test_argmax_keeps_groups_without_scores(spark):
    df = spark.createDataFrame([("a", None, "y"), ("a", None, "x"), ("b", 1, "z")], "k string, s int, t string")
    assert rows(R.argmax_by_group(df, ["k"], "s", "t"), "k", "t") == [("a", "x"), ("b", "z")]


def test_integer_means_are_exact_and_truncated(spark):
    near = 2**31 - 1
    rows = [("a", -7), ("a", 0), ("b", None), ("c", 7), ("c", None), ("c", 2), ("d", near), ("d", near), ("d", near - 1)]
    means = spark.createDataFrame(rows, "k string, v int").groupBy("k").agg(Wn.int_avg("v").alias("m"))
    assert {r.k: r.m for r in means.collect()} == {"a": -3, "b": None, "c": 4, "d": near - 1}
