"""Rank documents for search queries by the words they share.

A first pass reduces every document to its counts of query words.  A second one
puts the documents of each batch into a tree, query by query: a document is the
list of the query's words that it holds, rarest first, and documents that begin
alike share a path.  The largest word counts and the smallest length below a
node bound every score there, so the search goes down into the paths with rare
words first and leaves out all that can't reach the best documents found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stage
from ..sources.tables import load
from .tokens import ALNUM, words_of

TOP = 20
#: What a task holds of the queries: at most so many, with about so many words.
BLOCK_QUERIES, BLOCK_WORDS = 20_000, 1_000_000
#: Word counts that a tree holds at once.
TREE_CELLS = 4 << 20
#: Nodes of so many documents are scored instead of being divided further.
LEAF = 64
NO_ID = np.iinfo(np.int64).max

_VECTORS = "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"


@dataclass
class Queries:
    """A block of queries; their words are numbered."""

    ids: list[int | None]
    vocabulary: np.ndarray                        # sorted word hashes
    terms: list[tuple[np.ndarray, np.ndarray]]    # per query: word numbers and how often it has them


@dataclass
class Corpus:
    """What the scores need to know of all documents."""

    documents: int
    words: int
    weights: np.ndarray    # per query word
    holders: np.ndarray    # per query word: documents that have it

    def lengths(self, n_terms: np.ndarray) -> np.ndarray:
        """How long documents are, on a scale on which the average is 100."""
        return 75 + 25 * n_terms * self.documents // max(self.words, 1)


def parts_of_score(weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What words add to a score; never less for a higher count or a lower length."""
    return weights * (1_000_000_000 * counts // (1000 * counts + 12 * lengths))


def _blocks(queries: DataFrame) -> Iterator[Queries]:
    """The queries in blocks; texts that share an id make one query."""
    ids: list[int | None] = []
    texts: list[list[str]] = []
    words = 0
    for item_id, text in queries.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        if not ids or item_id != ids[-1]:
            if len(ids) >= BLOCK_QUERIES or words >= BLOCK_WORDS:
                yield _numbered(ids, texts)
                ids, texts, words = [], [], 0
            ids.append(item_id)
            texts.append([])
        texts[-1].append(text or "")
        words += len(text or "") // 4
    if ids:
        yield _numbered(ids, texts)


def _numbered(ids: list[int | None], texts: list[list[str]]) -> Queries:
    hashes = [part.hashes[part.bounds[i]:part.bounds[i + 1]]
              for part in words_of(pa.array([" ".join(t) for t in texts], pa.string()), ALNUM)
              for i in range(len(part.bounds) - 1)]
    vocabulary = np.unique(np.concatenate(hashes))
    return Queries(ids, vocabulary, [np.unique(np.searchsorted(vocabulary, h), return_counts=True) for h in hashes])


def _counter(vocabulary: np.ndarray):
    """Reduce documents to their counts of the words in ``vocabulary``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text"), ALNUM):
                rows = len(words.bounds) - 1
                at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[at] == words.hashes)
                row = np.searchsorted(words.bounds, known, "right") - 1
                held, counts = np.unique(row * len(vocabulary) + at[known], return_counts=True)
                bounds = pa.array(np.searchsorted(held, np.arange(rows + 1) * len(vocabulary)), pa.int32())
                terms = pa.array(held % len(vocabulary), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(words.row, rows), pa.array(np.diff(words.bounds), pa.int64()),
                     pa.ListArray.from_arrays(bounds, terms),
                     pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32()))],
                    names=["doc_id", "n_terms", "terms", "counts"])
    return count


class Best:
    """The ``top`` highest scores of one query so far, equal ones by id."""

    def __init__(self, top: int):
        self.top, self.least = top, 1
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            first = np.lexsort([ids, -scores])[:self.top]
            self.scores, self.ids = scores[first], ids[first]
            if len(first) == self.top:
                self.least = max(1, int(self.scores[-1]))


class Batch:
    """Documents by query word."""

    def __init__(self, batch: pa.RecordBatch, corpus: Corpus):
        self.ids = pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy(zero_copy_only=False)
        self.lengths = corpus.lengths(batch.column("n_terms").to_numpy())
        held = batch.column("terms")
        terms = held.flatten().to_numpy()
        by_term = np.argsort(terms, kind="stable")
        self.docs = np.repeat(np.arange(len(held)), pc.list_value_length(held).to_numpy())[by_term]
        self.counts = batch.column("counts").flatten().to_numpy().astype(np.int64)[by_term]
        self.bounds = np.searchsorted(terms[by_term], np.arange(len(corpus.weights) + 1))

    def holders(self, term: int) -> slice:
        return slice(self.bounds[term], self.bounds[term + 1])


def search(batch: Batch, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Add the documents of ``batch`` that belong to the ``best`` of a query
    with these ``terms``, rarest first."""
    here = np.array([batch.bounds[t + 1] > batch.bounds[t] for t in terms], bool)
    terms, weights = terms[here], weights[here]
    if not len(terms):
        return
    # at the root: documents without the first i words can't score more than without[i]
    most = np.array([batch.counts[batch.holders(t)].max() for t in terms])
    without = np.cumsum(parts_of_score(weights, most, batch.lengths.min())[::-1])[::-1]
    branches = int(np.count_nonzero(without >= best.least))
    if branches:
        docs = np.unique(np.concatenate([batch.docs[batch.holders(t)] for t in terms[:branches]]))
        step = max(1, TREE_CELLS // len(terms))
        for start in range(0, len(docs), step):
            _search_tree(batch, docs[start:start + step], terms, weights, best)


def _search_tree(batch: Batch, docs: np.ndarray, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
    counts = np.zeros((len(docs), len(terms)), np.int64)
    for i, term in enumerate(terms):
        there = batch.holders(term)
        at = np.minimum(np.searchsorted(docs, batch.docs[there]), len(docs) - 1)
        same = docs[at] == batch.docs[there]
        counts[at[same], i] = batch.counts[there][same]
    # sorted by path, the documents below a node lie side by side
    paths = np.packbits(counts > 0, axis=1)
    order = np.argsort(paths.view(f"S{paths.shape[1]}").ravel(), kind="stable")[::-1]
    counts, ids, lengths = counts[order], batch.ids[docs[order]], batch.lengths[docs[order]]
    nodes = [(0, len(docs), 0)]
    while nodes:
        low, high, depth = nodes.pop()
        below, shortest = counts[low:high], lengths[low:high].min()
        if parts_of_score(weights, below.max(0), shortest).sum() < best.least:
            continue
        if high - low <= LEAF or depth == len(terms):
            best.add(parts_of_score(weights, below, lengths[low:high, None]).sum(1), ids[low:high])
            continue
        middle = low + int(np.count_nonzero(below[:, depth]))
        nodes += [(a, b, depth + 1) for a, b in ((middle, high), (low, middle)) if a < b]


def _searcher(queries: Queries, corpus: Corpus, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in queries.ids]
        plans = []
        for terms, repeats in queries.terms:
            order = np.lexsort([terms, corpus.holders[terms]])
            plans.append((terms[order], (corpus.weights[terms] * repeats)[order]))
        for part in batches:
            if part.num_rows:
                batch = Batch(part, corpus)
                for (terms, weights), found in zip(plans, best, strict=True):
                    search(batch, terms, weights, found)
        sizes = [len(found.ids) for found in best]
        ids = np.concatenate([found.ids for found in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array([i for i, n in zip(queries.ids, sizes, strict=True) for _ in range(n)], pa.int64()),
             pa.array(ids, pa.int64(), mask=ids == NO_ID),
             pa.array(np.concatenate([found.scores for found in best]), pa.int64())],
            names=["item_id", "doc_id", "score"])
    return run


def _corpus(vectors: DataFrame, terms: int) -> Corpus:
    documents, words = vectors.where("n_terms > 0").agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    holders = np.zeros(terms, np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n  # one row per word of the block
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holders]
    return Corpus(documents, words or 0, np.array(weights, np.int64), holders)


def ranked(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs (doc_id, text)`` for each of
    ``queries (item_id, text)``: ``item_id, rank`` (from 1), ``doc_id, score``.

    Words are runs of ASCII letters and digits (A-Z lower-cased) and non-ASCII
    characters.  Rare words weigh more, repeats add less and less, and long
    documents need more of them; all in whole numbers, so equal documents have
    equal scores and are ranked by id, NULL last.  Only scores above 0 count.  NULL and
    empty texts match nothing.  Repeated documents are ranked each; texts that
    share an ``item_id`` (NULL included) make one query.  All documents are
    searched whole, once for every block of queries.
    """
    found = docs.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    texts = docs.select("doc_id", "text")
    for block in _blocks(queries):
        if len(block.vocabulary):
            vectors = stage(texts.mapInArrow(_counter(block.vocabulary), _VECTORS), "word-counts")
            corpus = _corpus(vectors, len(block.vocabulary))
            found = found.unionByName(vectors.mapInArrow(_searcher(block, corpus, top), found.schema))
    place = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return (found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that come closest to each benchmark item."""
    return ranked(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
