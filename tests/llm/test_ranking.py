"""Ranked search against scoring every document for every query."""

import collections
import math
import random
import re

import pytest

from shoplake.llm import ranking
from shoplake.sources.tables import load

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, score int, item_id string, terms int"


def terms_of(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def plain(docs, queries, top=20):
    counts = [(i, collections.Counter(terms_of(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in counts)
    n_words = sum(c.total() for _, c in counts)
    holders = collections.Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scores = []
        for doc, c in counts:
            m = 100 - 25 + (25 * c.total() * n_docs) // max(n_words, 1)
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                    * ((1000000000 * c[t]) // (1000 * c[t] + 12 * m)) for t in terms_of(text) if c[t])
            if s > 0:
                scores.append((-s, doc is None, doc or 0))
        out += [(item, rank, None if absent else doc, -s)
                for rank, (s, absent, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=repr)


def result(df):
    return sorted(map(tuple, df.collect()), key=repr)


def made_up(seed, n):
    """Invented texts with frequent and rare words, copies and ties."""
    rnd = random.Random(seed)
    words = ["The", "the", "of", "a"] * 5 + [f"w{i}" for i in range(60)] + ["É9", "x_y", "né"]
    texts = [" ".join(rnd.choices(words, k=rnd.choice([0, 1, 5, 30, 200]))) for _ in range(n)]
    return [(i, rnd.choice(texts[:20]) if rnd.random() < 0.4 else t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("leaf,cells", [(1, 50), (3, 4000), (64, 4 << 20)])
def test_best_documents_equal_scoring_all(spark, monkeypatch, leaf, cells):
    monkeypatch.setattr(ranking, "BLOCK_QUERIES", 4)
    rows = made_up(1, 300) + [(900, None), (901, ""), (None, "w1 w2 the"), (5, "w1 w1"), (5, "w1 w1"), (902, "W3 " * 30000)]
    asked = [(i, t) for i, t in made_up(2, 9)] + [(50, None), (51, "!!"), (52, "nowhere"), (None, "w3 w3 the")]
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in rows], SCHEMA)
    queries = spark.createDataFrame([(i, t, 1) for i, t in [*asked, asked[1]]], "item_id bigint, text string, rank int")
    # trees are grown here, where the patched sizes apply
    found = []
    for block in (b for b in ranking._blocks(queries) if len(b.vocabulary)):
        monkeypatch.setattr(ranking, "LEAF", leaf)
        monkeypatch.setattr(ranking, "TREE_CELLS", cells)
        vectors = docs.select("doc_id", "text").mapInArrow(ranking._counter(block.vocabulary), ranking._VECTORS)
        corpus = ranking._corpus(vectors, len(block.vocabulary))
        batches = vectors.toArrow().combine_chunks().to_batches(max_chunksize=70)
        for part in ranking._searcher(block, corpus, 7)(iter(batches)):
            found += [(r["item_id"], r["doc_id"], r["score"]) for r in part.to_pylist()]
    want = plain(rows, asked, 7)
    assert sorted(found, key=repr) == sorted(((i, d, s) for i, _, d, s in want), key=repr)
    assert result(ranking.ranked(docs, queries, 7)) == want


def test_texts_of_one_query_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "d")], "doc_id bigint, text string")
    queries = spark.createDataFrame([(1, "a"), (1, "c")], "item_id bigint, text string")
    assert result(ranking.ranked(docs, queries)) == plain([(1, "a b"), (2, "b c"), (3, "d")], [(1, "a c")])
    assert ranking.ranked(docs.where("false"), queries).collect() == []
    assert ranking.ranked(docs, queries.where("false")).collect() == []


def test_all_benchmark_items_match_scoring_all(spark, data_root):
    for sf in ("sf0.01", "odd"):
        docs, queries = (list(map(tuple, load(spark, f"{data_root}/{sf}", t).select(i, "text").collect()))
                         for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
        assert result(ranking.benchmark_neighbours(spark, f"{data_root}/{sf}")) == plain(docs, queries)
