"""Upserts by key against a dictionary, with replays, failures and compaction."""

import os
import random

from shoplake.sinks.keyed import compact, current, unused, upsert, write_exactly_once
from shoplake.streaming.sources import table_stream


def test_versioned_upsert_replace_keep_and_retry(spark, tmp_path):
    root = str(tmp_path / "t")
    a = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    b = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    assert upsert(a, root, ["k"]) == 1
    assert upsert(b, root, ["k"], "keep") == 2
    assert sorted(current(spark, root).collect()) == [(1, "a"), (2, "b"), (3, "C")]
    assert upsert(b, root, ["k"], "replace", version=3) == 3
    # A retried batch rewrites the same version from the same predecessor.
    assert upsert(b, root, ["k"], "replace", version=3) == 3
    assert sorted(current(spark, root).collect()) == [(1, "a"), (2, "B"), (3, "C")]


def test_versioned_table_recovers_from_a_failure_before_commit(spark, tmp_path):
    root = str(tmp_path / "t")
    a = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    b = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    upsert(a, root, ["k"], version=1)
    # A batch that died after writing its data but before its commit row.
    b.write.mode("overwrite").parquet(f"{root}/changes/version=2")
    assert sorted(current(spark, root).collect()) == [(1, "a"), (2, "b")]
    upsert(b, root, ["k"], version=2)
    assert sorted(current(spark, root).collect()) == [(1, "a"), (2, "B"), (3, "C")]


def test_upsert_keeps_the_newest_row_of_a_batch(spark, tmp_path):
    rows = spark.createDataFrame([(1, "old", 1), (1, "new", 2), (2, "only", 1)], "k int, v string, at int")
    upsert(rows, str(tmp_path), ["k"], order="at")
    assert sorted(tuple(r) for r in current(spark, str(tmp_path)).select("k", "v").collect()) == [(1, "new"), (2, "only")]


def test_many_upserts_equal_a_dictionary(spark, tmp_path):
    root, rnd, want, past = str(tmp_path / "t"), random.Random(2), {}, {}
    for version in range(1, 13):
        rows = {rnd.choice([None, *range(8)]): f"{version}-{i}" for i in range(4)}
        how = rnd.choice(["replace", "replace", "keep"])
        df = spark.createDataFrame(list(rows.items()), "k int, v string")
        upsert(df, root, ["k"], how)
        if version == 7:
            upsert(df, root, ["k"], how, version=7)  # replayed
        want = {**want, **rows} if how == "replace" else {**rows, **want}
        past[version] = want
        if version in (5, 9):
            assert compact(spark, root) == version
    assert dict(map(tuple, current(spark, root).collect())) == want
    assert dict(map(tuple, current(spark, root, upto=7).collect())) == past[7]
    gone = unused(spark, root)
    assert len(gone) == 10 and all(os.path.isdir(folder) for folder in gone)
    assert f"{root}/base/version=9" not in gone and f"{root}/changes/version=10" not in gone


def test_a_batch_writes_in_proportion_to_itself(spark, tmp_path):
    root = str(tmp_path / "t")
    upsert(spark.range(200_000).selectExpr("id AS k", "uuid() AS v"), root, ["k"])
    upsert(spark.range(10).selectExpr("id AS k", "'new' AS v"), root, ["k"])

    def size(version):
        folder = f"{root}/changes/version={version}"
        return sum(os.path.getsize(f"{folder}/{f}") for f in os.listdir(folder))

    assert size(2) < size(1) / 100
    table = current(spark, root)
    assert table.count() == 200_000 and table.where("v = 'new'").count() == 10


def test_a_stream_upserts_each_batch_once(spark, tmp_path):
    src, root, ckpt = (str(tmp_path / n) for n in ("src", "t", "ckpt"))
    for i in range(4):
        spark.createDataFrame([(k, i) for k in range(i, i + 3)], "k int, v int").coalesce(1).write.mode("append").parquet(src)
        if i % 2:
            write_exactly_once(table_stream(spark, src, "k int, v int", 1), root, ["k"], ckpt, order="v",
                               compact_every=2).awaitTermination()
    assert dict(map(tuple, current(spark, root).collect())) == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 3}
