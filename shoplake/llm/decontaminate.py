"""Find benchmark passages in training documents.

Every few megabytes of documents, with whatever task reads them, form a shard
with a full-text index of its own.  Only runs of words whose neighbouring pairs
occur in the benchmark can hold a passage, so the index leaves out the rest and
stays small.  All benchmark windows are searched in it backwards, located, and
merged to spans.  Nothing is shuffled, and a document is never split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import load
from .fm_index import FmIndex
from .tokens import ALNUM, Words, words_of

WINDOW = 13
PERCENT = 5
#: What a task holds of the benchmark at once: at most so many items, with about
#: so many windows (some 50 MB).
BLOCK_ITEMS = 20_000
BLOCK_WINDOWS = 500_000
#: Stands for a NULL item id.
NO_ID = np.iinfo(np.int64).min
LETTERS = r"0-9A-Za-z\x{80}-\x{10FFFF}"


@dataclass
class Phrases:
    """The windows of a block of benchmark items, as word numbers."""

    vocabulary: np.ndarray            # sorted word hashes; a word's number is its place + 1
    pairs: np.ndarray                 # sorted codes of neighbouring words
    singles: np.ndarray               # numbers of words that are a whole item
    windows: dict[int, np.ndarray]    # by length: a table of different windows
    owners: dict[int, tuple[np.ndarray, np.ndarray]]  # by length: bounds and item numbers of each window
    items: np.ndarray                 # item ids

    def pair_code(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * (len(self.vocabulary) + 2) + right


def phrases_of(ids: list[int], texts: list[str | None], window: int = WINDOW) -> Phrases:
    """Index items by their windows of ``window`` words; an item of fewer
    words, but not none, is one window."""
    items, owner_of = np.unique(np.array(ids, np.int64), return_inverse=True)
    parts = [(w.row, w.hashes, w.bounds) for w in words_of(pa.array(texts, pa.string()), ALNUM)]
    vocabulary = np.unique(np.concatenate([h for _, h, _ in parts])) if parts else np.zeros(0, np.uint64)
    found: dict[int, list[tuple[np.ndarray, int]]] = {}
    code = len(vocabulary) + 2
    pairs, singles = [], []
    for row, hashes, bounds in parts:
        numbers = np.searchsorted(vocabulary, hashes) + 1
        for i in range(len(bounds) - 1):
            item = numbers[bounds[i]:bounds[i + 1]]
            if len(item):
                length = min(window, len(item))
                table = np.lib.stride_tricks.sliding_window_view(item, length)
                found.setdefault(length, []).append((table, owner_of[row + i]))
                pairs.append(item[:-1] * code + item[1:])
                if len(item) == 1:
                    singles.append(item[0])
    windows, owners = {}, {}
    for length, tables in found.items():
        rows = np.concatenate([t for t, _ in tables])
        items_of = np.concatenate([np.full(len(t), i) for t, i in tables])
        windows[length], which = np.unique(rows, axis=0, return_inverse=True)
        both = np.unique(np.stack([which.ravel(), items_of]), axis=1)
        owners[length] = np.searchsorted(both[0], np.arange(len(windows[length]) + 1)), both[1]
    return Phrases(vocabulary, np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64),
                   np.unique(np.array(singles, np.int64)), windows, owners, items)


def _among(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``values`` in the sorted ``known``, and whether they are there."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


def occurrences(words: Words, phrases: Phrases) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, window numbers, first words)`` of all windows in ``words``."""
    place, known = _among(words.hashes, phrases.vocabulary)
    numbers = np.where(known, place + 1, 0)
    left = np.flatnonzero(known[:-1] & known[1:])
    left = left[_among(phrases.pair_code(numbers[left], numbers[left + 1]), phrases.pairs)[1]]
    joined = np.zeros(len(numbers), bool)  # with the next word
    joined[left] = True
    joined[words.bounds[1:-1][words.bounds[1:-1] > 0] - 1] = False
    keep = joined.copy()
    keep[1:] |= joined[:-1]
    keep |= known & _among(numbers, phrases.singles)[1]
    kept = np.flatnonzero(keep)
    if not len(kept):
        return
    # word numbers of the runs, a separator after each
    gap = len(phrases.vocabulary) + 1
    at = np.arange(len(kept)) + np.concatenate([[0], np.cumsum(~joined[kept])])[:-1]
    text = np.full(at[-1] + 2, gap)
    text[at] = numbers[kept]
    origin = np.zeros(len(text), np.int64)
    origin[at] = kept
    index = FmIndex(text)
    for length, table in phrases.windows.items():
        low, high = index.find(table)
        counts = high - low
        if counts.any():
            which = np.repeat(np.arange(len(table)), counts)
            places = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
            yield length, which, origin[index.locate(places)]


def _search(phrases: Phrases):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text"), ALNUM):
                n = len(words.bounds) - 1
                part = batch.slice(words.row, n)
                change = np.zeros(len(words.hashes) + 1, np.int64)
                for i, spans in enumerate(part.column("spans").to_pylist()):  # of earlier blocks
                    for span in spans or ():
                        change[words.bounds[i] + span["first_word"]] += 1
                        change[words.bounds[i] + span["end_word"]] -= 1
                owned = []
                for length, which, first in occurrences(words, phrases):
                    np.add.at(change, first, 1)
                    np.add.at(change, first + length, -1)
                    row = np.searchsorted(words.bounds, first, "right") - 1
                    bounds, items = phrases.owners[length]
                    pairs = np.unique(row * len(bounds) + which)
                    row, which = pairs // len(bounds), pairs % len(bounds)
                    many = bounds[which + 1] - bounds[which]
                    item = items[np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                                 + np.repeat(bounds[which], many)]
                    owned.append(np.unique(np.repeat(row, many) * len(phrases.items) + item))
                spans: list[list[dict]] = [[] for _ in range(n)]
                edge = np.diff((np.cumsum(change[:-1]) > 0).astype(np.int8), prepend=0, append=0)
                # a span that reaches the end of a row may touch the next row's
                for begin, end in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1), strict=True):
                    row = int(np.searchsorted(words.bounds, begin, "right")) - 1
                    while begin < end:
                        stop = min(end, words.bounds[row + 1])
                        if stop > begin:
                            spans[row].append({"first_word": int(begin - words.bounds[row]),
                                               "end_word": int(stop - words.bounds[row])})
                        begin, row = max(begin, stop), row + 1
                items = part.column("items").to_pylist()
                for pair in np.unique(np.concatenate(owned)) if owned else ():
                    row, item = divmod(int(pair), len(phrases.items))
                    if phrases.items[item] != NO_ID:
                        items[row] = [*(items[row] or []), int(phrases.items[item])]
                for name, values in (("n_words", np.diff(words.bounds)), ("spans", spans), ("items", items)):
                    at = part.schema.get_field_index(name)
                    part = part.set_column(at, part.schema.field(at), pa.array(values, part.schema.field(at).type))
                yield part
    return search


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Phrases]:
    """The benchmark in blocks that a task can hold."""
    ids, texts, size = [], [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(NO_ID if item_id is None else item_id)
        texts.append(text)
        size += len((text or "").split())
        if len(ids) >= BLOCK_ITEMS or size >= BLOCK_WINDOWS:
            yield phrases_of(ids, texts, window)
            ids, texts, size = [], [], 0
    if ids:
        yield phrases_of(ids, texts, window)


def passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, percent: int = PERCENT) -> DataFrame:
    """``docs (text, ...)`` with what they hold of ``benchmark (item_id, text)``.

    Words are runs of ASCII letters and digits (A-Z lower-cased) and non-ASCII
    characters.  Adds a struct ``found``: ``n_words``; ``spans``, merged runs
    of words covered by windows that occur (``first_word``, ``end_word``
    exclusive); ``n_hit``, the words in them; ``items``, the ids of items with
    such windows; ``contaminated``, whether at least ``percent`` % of the words
    are covered.  A NULL or empty text has no words and is clean.  Items without
    words match nothing; repeated ids count once, and NULL is no id, but its
    text is searched.  A column ``found`` of ``docs`` is replaced.
    """
    found = _searched(docs, benchmark, window, percent)
    return found.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != "found"], "found")


def _searched(docs: DataFrame, benchmark: DataFrame, window: int, percent: int) -> DataFrame:
    """``row``, a struct of all columns of ``docs``, and ``found``."""
    found = docs.select(F.struct(*docs.columns).alias("row"), "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<struct<first_word: int, end_word: int>>").alias("spans"),
                        F.array().cast("array<bigint>").alias("items"))
    blocks = 0
    for phrases in _blocks(benchmark, window):
        found = found.mapInArrow(_search(phrases), found.schema)
        blocks += 1
    if not blocks:
        found = found.mapInArrow(_search(phrases_of([], [], window)), found.schema)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return (found.withColumn("n_hit", hit).select("row", F.struct(
        "n_words", "spans", "n_hit", F.array_distinct("items").alias("items"),
        ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))).alias("contaminated"),
    ).alias("found")))


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, percent: int = PERCENT) -> DataFrame:
    """The documents that are not contaminated, unchanged."""
    return _searched(docs, benchmark, window, percent).where("not found.contaminated").select("row.*")


def cut_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """All documents, without the words of benchmark passages."""
    parts = F.split("row.text", f"(?<=[{LETTERS}])(?=[^{LETTERS}])")  # each part ends with a word, save the last
    left = F.filter(parts, lambda part, i: ~F.exists(
        "found.spans", lambda s: (i >= s["first_word"]) & (i < s["end_word"])))
    found = _searched(docs, benchmark, window, PERCENT)
    text = F.when(F.size("found.spans") > 0, F.array_join(left, "")).otherwise(F.col("row.text"))
    return found.select(*[(text if c == "text" else F.col("row").getField(c)).alias(c) for c in docs.columns])


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document holds of the benchmark."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    names = F.array_sort(F.transform("found.items", lambda i: i.cast("string")))
    return passages(docs, load(spark, data_dir, "benchmark")).select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "found.contaminated")
