"""Toxicity of texts, with disguised words restored before they are scored.

A disguised word is what a noisy channel made of a real one: letters became
digits or signs, were repeated, or were set apart by spaces and dots.  The
Viterbi algorithm finds the most likely original of each suspicious token under
a character model that is counted over the whole corpus.  What it finds is added
to the text, so that no word is lost where a sign was only punctuation or a
double letter belongs there.  A logistic model over words, fitted to labelled
documents, scores the result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage
from ..sources.tables import load
from .tokens import ALNUM, words_of

#: Letters that a sign or digit may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
KEPT, SWAPPED, DROPPED = math.log(0.9), math.log(0.05), math.log(0.05)
REPEAT_DROPPED, LETTER_SIGN_DROPPED = math.log(0.3), math.log(0.0002)

#: Tokens worth decoding: a sign or digit next to a letter, or a repeated letter.
SUSPICIOUS = re.compile(
    r"(?<![A-Za-z0-9@$!|+(])"
    r"(?=[A-Za-z0-9@$!|+(]*?(?:[A-Za-z][0-9@$!|+(]|[0-9@$!|+(][A-Za-z]|(?i:([A-Za-z])\1)))[A-Za-z0-9@$!|+(]+")
#: Single letters in a row with the same mark between them.
SET_APART = re.compile(r"(?<![A-Za-z0-9@$])[A-Za-z0-9@$]([ .*_-])[A-Za-z0-9@$](?:\1[A-Za-z0-9@$])*(?![A-Za-z0-9@$])")

ALPHABET = "^abcdefghijklmnopqrstuvwxyz"  # the first stands for a word's edge
VOCABULARY = 20_000
FIT_ROWS = 20_000
FOLDS = 5


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probabilities of a letter after two others, from every text."""
    size = len(ALPHABET)
    code = np.zeros(256, np.int64)
    for i, letter in enumerate(ALPHABET[1:], 1):
        code[ord(letter)] = code[ord(letter.upper())] = i

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size ** 3, np.int64)
        for batch in batches:
            for words in words_of(batch.column("text"), ALNUM):
                c = code[np.concatenate([[32, 32], words.data, [32, 32]])]
                c[1:][(c[1:] == 0) & (c[:-1] == 0)] = 0
                total += np.bincount(c[:-2] * size * size + c[1:-1] * size + c[2:], minlength=size ** 3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["letters", "n"])

    counts = np.full(size ** 3, 0.1)
    for letters, n in docs.select("text").mapInArrow(count, "letters bigint, n bigint").groupBy("letters").agg(
            F.sum("n")).collect():  # at most 27 * 27 * 27 rows
        counts[letters] += n
    cube = counts.reshape(size, size, size)
    return np.log(cube / cube.sum(2, keepdims=True))


def decode(token: str, model: np.ndarray) -> str:
    """The most likely original of a disguised token, in lower case.

    The lattice has one step per character: it is kept, swapped for a letter it
    may stand for, or dropped (a repeated letter, a separator, a stray sign).
    States are the last two letters."""
    best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}  # letters are linked from last to first
    before = ""
    for char in token.lower():
        steps: list[tuple[str, float]] = []
        if char in ALPHABET[1:]:
            steps.append((char, KEPT))
            if char == before:
                steps.append(("", REPEAT_DROPPED))
        else:
            steps.extend((letter, SWAPPED) for letter in STANDS_FOR.get(char, ""))
            steps.append(("", LETTER_SIGN_DROPPED if char in STANDS_FOR else DROPPED))
        before = char
        then: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, text) in best.items():
            for letter, cost in steps:
                if letter:
                    c = ALPHABET.index(letter)
                    state, value = (b, c), score + cost + model[a, b, c]
                else:
                    state, value = (a, b), score + cost
                if state not in then or value > then[state][0]:
                    then[state] = (value, (text, letter) if letter else text)
        best = then
    text = max(((score + model[a, b, 0], text) for (a, b), (score, text) in best.items()), key=lambda found: found[0])[1]
    letters = []
    while text:
        text, letter = text
        letters.append(letter)
    return "".join(reversed(letters))


def restorer(model: np.ndarray):
    """A function that adds to a text what its suspicious tokens may stand for."""
    known = lru_cache(100_000)(lambda token: decode(token, model))

    def restore(text: str) -> str:
        tokens = {m[0].lower() for pattern in (SUSPICIOUS, SET_APART) for m in pattern.finditer(text)}
        return " ".join([text, *sorted({known(token) for token in tokens} - tokens)])
    return restore


def restored(texts: pa.Array, restore) -> pa.Array:
    """The column with disguised words restored; NULL becomes empty."""
    return pa.array([restore(text.as_py() or "") for text in texts], pa.string())


def fit(docs: DataFrame, labels: DataFrame, model: np.ndarray, fit_rows: int = FIT_ROWS,
        vocabulary: int = VOCABULARY) -> tuple[dict[str, float], float]:
    """Weights of telling words, and the intercept.

    At most about ``fit_rows`` rows of ``labels (doc_id, toxic)``, chosen by a
    hash of the id, are used.  The penalty leaves weights only to words that
    are needed to tell the classes apart.  With one class only, no word counts.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
    n = known.count()
    if n > fit_rows:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * fit_rows / n))

    def plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = restorer(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("label"), restored(batch.column("text"), restore)],
                                             names=["label", "text"])

    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("label", "text")
    split = F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    rows = stage(rows.mapInArrow(plain, "label double, text string").select(
        "label", F.array_distinct(F.filter(split, lambda w: w != "")).alias("words")), "toxicity-words")
    classes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(classes) < 2:
        return {}, 3.0 if classes.get(1.0) else -3.0
    count = CountVectorizer(inputCol="words", outputCol="features", vocabSize=vocabulary, minDF=3.0, binary=True).fit(rows)
    weight = F.when(F.col("label") == 1, classes[0.0] / classes[1.0]).otherwise(1.0)
    found = LogisticRegression(weightCol="weight", elasticNetParam=1.0, regParam=0.0005, maxIter=60, standardization=False).fit(
        count.transform(rows).withColumn("weight", weight))
    weights = found.coefficients.toArray()
    return {count.vocabulary[i]: float(weights[i]) for i in np.flatnonzero(np.abs(weights) > 1e-3)}, float(found.intercept)


def score(docs: DataFrame, model: np.ndarray, weights: dict[str, float], intercept: float) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) for every
    row of ``docs (doc_id, text)``; a text without telling words, or NULL, gets
    the score of the intercept."""
    names = list(weights)
    hashes = np.concatenate([w.hashes for w in words_of(pa.array(names, pa.string()), ALNUM)] or [np.zeros(0, np.uint64)])
    order = np.argsort(hashes)
    hashes, values = hashes[order], np.array([weights[n] for n in names])[order]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = restorer(model)
        for batch in batches:
            for words in words_of(restored(batch.column("text"), restore), ALNUM):
                total = np.full(len(words.bounds) - 1, intercept)
                if len(hashes) and len(words.hashes):
                    at = np.minimum(np.searchsorted(hashes, words.hashes), len(hashes) - 1)
                    hit = np.flatnonzero(hashes[at] == words.hashes)
                    row = np.searchsorted(words.bounds, hit, "right") - 1
                    once = np.unique(row * len(hashes) + at[hit])
                    np.add.at(total, once // len(hashes), values[once % len(hashes)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(words.row, len(total)), pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))],
                    names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(judge, "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document.  One of five folds, by a checksum
    of the id, is held out from learning."""
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(False))
    model = letter_model(docs)
    weights, intercept = fit(docs, labels.where(~held_out), model)
    return score(docs, model, weights, intercept).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
