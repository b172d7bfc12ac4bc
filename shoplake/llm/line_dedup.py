"""Remove passages that an earlier document already has.

Documents are compared as sequences of line hashes.  A passage is a run of lines
with enough words.  Each one is made up of shortest runs, which have too few
words without their first or without their last line.  Every shortest run leads
to the first document that holds it, and is cut from all later ones.  So a
passage is found wherever it stands in either document, and a run in a thousand
documents yields a thousand rows, not a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage
from ..sources.tables import load
from .words import word_count

MIN_WORDS = 50
BASE = 0x9E3779B97F4A7C17  # odd, so it has an inverse modulo 2 ** 64


def has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def shortest_runs(words: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs begin, and end (exclusive), that have ``min_words`` words but
    not without their first or not without their last line.

    ``words`` has the words of each line, at least one; document ``i`` has the
    lines from ``bounds[i]`` to ``bounds[i + 1]``."""
    at = np.arange(len(words))
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    total = np.concatenate([[0], np.cumsum(words)])
    stop = np.searchsorted(total, total[:-1] + min_words)
    start = np.searchsorted(total, total[1:] - min_words, "right") - 1
    ahead = stop <= bounds[doc + 1]
    back = (start >= bounds[doc]) & (stop[start] != at + 1)  # the others are known from their first line
    return np.concatenate([at[ahead], start[back]]), np.concatenate([stop[ahead], at[back] + 1])


def run_hashes(lines: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of each run of line hashes that doesn't depend on its place."""
    with np.errstate(over="ignore"):
        power = np.cumprod(np.full(len(lines), BASE, np.uint64))
        inverse = np.cumprod(np.full(len(lines), pow(BASE, -1, 1 << 64), np.uint64))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines.view(np.uint64) * power)])
        return ((total[stop] - total[start]) * inverse[start]).view(np.int64)


def joined(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The given spans (both ends inclusive) with those of one document that
    overlap or touch made one, in order."""
    apart = doc * (stop.max(initial=0) + 2)  # keeps documents from touching
    order = np.argsort(start + apart, kind="stable")
    doc, start, apart = doc[order], start[order], apart[order]
    reach = np.maximum.accumulate(stop[order] + apart)
    first = np.flatnonzero(np.concatenate([[True], start[1:] + apart[1:] > reach[:-1] + 1])[:len(doc)])
    last = np.concatenate([first[1:], [len(doc)]])[:len(first)] - 1
    return doc[first], start[first], reach[last] - apart[last]


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc, spans)``: for documents with passages to remove, the numbers of
    their first and last lines, from 0.

    ``doc`` is a struct of ``doc_id`` and a hash of the text, so rows that
    repeat an id are told apart; "earlier" is its order.  Lines without a word
    are looked past.  NULL texts have no lines.  Runs are equal if two hashes, 128
    bits together, are.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("mark")).alias("doc")
    numbered = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("line"), line.alias("text"))),
                        lambda x: has_word(x["text"]))
    lines = docs.where("text is not null").select(key, F.transform(numbered, lambda x: F.struct(
        x["line"].alias("line"), F.xxhash64(x["text"]).alias("hash"), F.xxhash64(F.lit(1), x["text"]).alias("check"),
        word_count(x["text"]).alias("words"))).alias("lines"))

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("lines")
            bounds = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            line, hashes, checks, words = (a.to_numpy(zero_copy_only=False) for a in column.flatten().flatten())
            start, stop = shortest_runs(words, bounds, min_words)
            doc = np.searchsorted(bounds, start, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(doc)), pa.array(run_hashes(hashes, start, stop)),
                 pa.array(run_hashes(checks, start, stop)), pa.array(line[start]), pa.array(line[stop - 1])],
                names=["doc", "hash", "check", "start", "stop"])

    doc_type = f"doc {lines.schema['doc'].dataType.simpleString()}"
    runs = stage(lines.mapInArrow(cut_up, f"{doc_type}, hash bigint, check bigint, start int, stop int"), "runs")
    held = runs.groupBy("hash", "check").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first != last")
    found = (runs.join(held.select("hash", "check", "first"), ["hash", "check"]).where("first != doc")
             .groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("spans")
            start, stop = (a.to_numpy(zero_copy_only=False).astype(np.int64) for a in column.flatten().flatten())
            doc = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))
            doc, start, stop = joined(doc, start, stop)
            spans = pa.StructArray.from_arrays([pa.array(start, pa.int32()), pa.array(stop, pa.int32())], names=["start", "stop"])
            bounds = np.searchsorted(doc, np.arange(len(column) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)], names=["doc", "spans"])

    return found.mapInArrow(join_up, f"{doc_type}, spans array<struct<start: int, stop: int>>")


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``cut``, the
    numbers of the lines removed.  A full copy of an earlier document is left
    with no text; shorter repeats, such as licence lines, stay."""
    spans = repeated_passages(docs, min_words).select(F.col("doc.doc_id").alias("_id"), F.col("doc.mark").alias("_mark"),
                                                      F.col("spans").alias("_spans"))
    found = docs.drop("cut").join(spans, docs.doc_id.eqNullSafe(spans["_id"]) & (F.xxhash64(docs.text) == spans["_mark"]), "left")

    def gone(line: Column, i: Column) -> Column:
        return has_word(line) & F.exists("_spans", lambda s: i.between(s["start"], s["stop"]))

    lines = F.split("text", "\n")
    left = F.array_join(F.filter(lines, lambda line, i: ~gone(line, i)), "\n")
    cut = F.filter(F.transform(lines, lambda line, i: F.when(gone(line, i), i)), lambda i: i.isNotNull())
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(left)
    return found.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns if c != "cut"],
                        F.when(F.col("_spans").isNull(), F.array().cast("array<int>")).otherwise(cut).alias("cut"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    return without_repeats(load(spark, data_dir, "documents").select("doc_id", "text"))
