"""Property tests: Spark helpers against small plain-Python models on
generated inputs (all examples of a run go through one Spark job)."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from shoplake.functions.text import csv_field, java_split, mask_and_drop_fields


def java_split_model(s, sep):
    if s is None:
        return None
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


texts = st.lists(st.one_of(st.none(), st.text(alphabet="ab ,\"\né", max_size=12)), min_size=1, max_size=60)


@settings(max_examples=5, deadline=None)
@given(texts)
def test_java_split_matches_model(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r["i"]: r["p"] for r in df.select("i", java_split("s", " ").alias("p")).collect()}
    for i, v in enumerate(values):
        assert got[i] == java_split_model(v, " ")


@settings(max_examples=5, deadline=None)
@given(texts)
def test_csv_field_and_masking_match_model(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", csv_field("s").alias("c"), mask_and_drop_fields("s", 1, 2).alias("m")).collect()
    for r in rows:
        v = values[r["i"]]
        if v is None:
            assert r["c"] == ""
        elif any(ch in v for ch in ',"\r\n'):
            assert r["c"] == '"' + v.replace('"', '""') + '"'
        else:
            assert r["c"] == v
        if v is not None:
            f = java_split_model(v, ",")
            f = [hashlib.md5(x.encode()).hexdigest() if j == 1 else x for j, x in enumerate(f)]
            f = [x for j, x in enumerate(f) if j != 2]
            assert r["m"] == ",".join(f)


changes = st.lists(st.tuples(st.sampled_from(["insert", "update", "delete"]), st.integers(1, 4),
                             st.integers(1, 4), st.integers(0, 9)), min_size=1, max_size=25)


def test_text_length_units(spark):
    from shoplake.functions.text import text_length
    # Made-up text: an accented letter, a CJK character and an emoji.
    df = spark.createDataFrame([("é山😀 ",), ("",), (None,)], "s string")
    got = [(r[0], r[1]) for r in df.select(text_length("s"), text_length("s", "utf16")).collect()]
    assert got == [(4, 5), (0, 0), (0, 0)]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("ab"), st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=40))
def test_count_windows_match_a_list_model(spark, data):
    from pyspark.sql import functions as F

    from shoplake.operators import windows as Wn
    rows = [(i + 1, k, v) for i, (k, v) in enumerate(data)]
    df = spark.createDataFrame(rows, "id bigint, k string, v int")
    bucket = F.floor(F.col("id") / 4)
    got = sorted(tuple(r) for r in Wn.count_tumble(df, ["k"], [F.col("id")], bucket, 3, {"s": F.sum("v")})
                 .select("k", "group_no", "s").collect())
    slide = sorted(tuple(r) for r in Wn.count_slide(df, ["k"], [F.col("id")], bucket, 5, 2,
                                                    [("s", "sum", F.col("v"))], bucket_rows=4)
                   .select("k", "row_no", "s").collect())
    want_t, want_s = [], []
    for k in "ab":
        vals = [v for _, kk, v in rows if kk == k]
        for g in range(len(vals) // 3):
            part = [v for v in vals[g * 3:(g + 1) * 3] if v is not None]
            want_t.append((k, g + 1, sum(part) if part else None))
        for n in range(2, len(vals) + 1, 2):
            part = [v for v in vals[max(0, n - 5):n] if v is not None]
            want_s.append((k, n, sum(part) if part else None))
    assert got == sorted(want_t)
    assert slide == sorted(want_s)
