"""The whole chain on a small made-up corpus: which documents remain."""

import random

import corpus_pipeline


def test_only_good_single_clean_documents_reach_the_shards(spark, tmp_path):
    rnd = random.Random(5)
    vocabulary = [f"{a}{b}{c}" for a in ("ba", "ko", "li", "mu") for b in ("ra", "ne", "ti", "so") for c in ("n", "m", "la", "x", "der")]

    def prose(n):  # invented words
        return [rnd.choice(vocabulary) for _ in range(n)]

    exam = [prose(30) for _ in range(5)]
    texts = {i: prose(120) for i in range(200)}
    copies = {1000 + i: [*texts[i][:-1], "changed"] for i in range(10)} | {1100 + i: texts[i] for i in range(10)}
    leaked = {2000 + i: prose(60) + exam[i][5:25] + prose(60) for i in range(5)}
    poor = {3000 + i: prose(8) for i in range(5)} | {3100 + i: prose(9) * 12 for i in range(5)}
    docs = [(i, " ".join(words), "en", f"src{i % 3}", None) for i, words in (texts | copies | leaked | poor).items()]
    docs += [(4000, None, None, None, None), (4001, "", "en", "src0", 0)]
    tables = {
        "documents": (docs, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        "benchmark": ([(i, " ".join(words)) for i, words in enumerate(exam)], "item_id bigint, text string"),
        "labels": ([(i, 1, 0) for i in range(100)], "doc_id bigint, quality int, toxic int")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    left = {r.doc_id for r in got}
    assert left <= set(texts)
    assert {i for i in texts if i % 3 != 1} <= left  # the mix takes less than all of one source
    assert 50 <= sum(i % 3 == 1 for i in left) < 67
    shards = {s: sum(r.shard == s for r in got) for s in range(8)}
    assert max(shards.values()) - min(shards.values()) <= 1
