"""Mix sources to target weights by a low-discrepancy schedule.

Every source gets a target number of words.  Its documents, shuffled by a
seeded hash, form one long stream of words that repeats, cut into blocks of
equal length.  Slot ``k`` of the mix asks the source in whose share the
golden-ratio point ``frac((k + 1/2) * phi)`` lies for its next block, so every
stretch of the mix, short or long, is close to the target shares.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stage
from ..sources.tables import load
from .ranks import row_key, running, unit_hash
from .words import SPACES, word_count

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
REPEATS = 2
BLOCK_WORDS = 4096
GOLDEN = (math.sqrt(5) - 1) / 2
CELLS = 1024


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
            repeats: int = REPEATS) -> DataFrame:
    """Target words per source from a table ``(source, source_size)``.

    Sources in code point order, NULL last, take the weights in turn and
    divide ``share`` times all words by them.  No source gives more than
    ``repeats`` times its own words; what it can't give goes to the others by
    weight.  With sources sorted by how soon they run dry, the common level
    (words per weight) is the largest of the levels left after each of them,
    so no iteration is needed.  Adds ``source_no``, ``weight``, ``target``.
    """
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    dry = Window.orderBy("_dry", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("source_no") % len(weights) + 1).cast("int"))
    left_words = share * F.sum("source_size").over(every) - F.coalesce(F.sum("_most").over(dry), F.lit(0.0))
    left_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(dry), F.lit(0.0))
    return (sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
            .withColumn("weight", weight)
            .withColumn("_most", repeats * F.col("source_size").cast("double"))
            .withColumn("_dry", F.col("_most") / F.col("weight"))
            .withColumn("_level", left_words / left_weight)
            .withColumn("target", F.least("_most", F.max("_level").over(every) * F.col("weight")))
            .drop("_most", "_dry", "_level"))


def schedule(shares: DataFrame, slots: int) -> DataFrame:
    """``(source_no, block, slot)``: which slot takes each source's next block.

    ``shares`` has ``source_no`` and ``target``.  The shares lie end to end on
    [0, 1); a point finds its share through an equality join on a grid cell.
    """
    ends = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    whole = F.sum("target").over(Window.partitionBy())
    spans = (shares.where("target > 0")
             .withColumn("high", F.sum("target").over(ends) / whole)
             .withColumn("low", F.col("high") - F.col("target") / whole)
             .select("source_no", "low", "high", F.explode(F.sequence(
                 F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("cell")))
    turn = (F.col("slot") + 0.5) * GOLDEN
    points = (shares.sparkSession.range(slots).withColumnRenamed("id", "slot")
              .withColumn("point", turn - F.floor(turn))
              .withColumn("cell", F.floor(F.col("point") * CELLS)))
    drawn = (points.join(spans, "cell").where("point >= low and point < high")
             .select("source_no", "slot", (F.col("slot") / max(slots, 1)).alias("at"), F.lit(1).alias("one")))
    return running(drawn, ["source_no"], "at", [], {"block": "one"}).select("source_no", "block", "slot")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS,
        block_words: int = BLOCK_WORDS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs (doc_id, text, source, ...)`` as two tables.

    *entries*: one row per distinct input row: ``key`` (see ``row_key``),
    ``doc_id, copies`` (times the row occurs), ``size`` (words of one copy),
    ``source_size, target, taken`` (words taken of each copy, repeats
    counted) and ``entry``.  *pieces*: ``slot, source_no, entry, first_word,
    n_words``, the content of every slot in order.

    Every source's taken words equal its target up to rounding.  A document
    without words, or with NULL text, is never taken.  Sources may be NULL.
    A source that owns most of the input is still ranked in many tasks.
    """
    rows = docs.select(row_key(docs).alias("key"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = stage(rows.groupBy("key", "doc_id", "source", "size").agg(F.count(F.lit(1)).alias("copies"))
                  .withColumn("words", F.col("size") * F.col("copies"))
                  .withColumn("at", unit_hash("key", seed=seed)).withColumn("one", F.lit(1)), "mix-sizes")
    shares = stage(targets(sized.groupBy("source").agg(F.sum("words").alias("source_size")),
                           weights, share, repeats)
                   .withColumn("quota", F.least(F.round("target"), repeats * F.col("source_size")).cast("long")),
                   "mix-targets")
    placed = running(sized, ["source"], "at", ["key"], {"start": "words", "entry": "one"})
    named = shares.withColumnRenamed("source", "_source")
    placed = stage(placed.join(named, placed.source.eqNullSafe(named["_source"])).drop("_source", "at", "one"),
                   "mix-streams")

    # what the source's repeating stream [0, quota) covers of each document
    turns = [F.greatest(F.lit(0), F.least(F.col("words"), F.col("quota") - F.col("start") - t * F.col("source_size")))
             for t in range(repeats)]
    taken = turns[0]
    for t in turns[1:]:
        taken = taken + t
    entries = placed.select("key", "doc_id", "copies", "size", "source_size", "target", "source_no", "entry",
                            F.floor(taken / F.col("copies")).alias("taken"))

    slots = shares.agg(F.sum(F.ceil(F.col("quota") / block_words))).first()[0] or 0
    runs = F.array(*[F.struct((F.col("start") + t * F.col("source_size")).alias("begin"), n.alias("n"))
                     for t, n in enumerate(turns)])
    covered = (placed.select("source_no", "entry", F.explode(runs).alias("run")).where("run.n > 0")
               .select("source_no", "entry", "run.begin", (F.col("run.begin") + F.col("run.n")).alias("end")))
    blocks = covered.select("*", F.explode(F.sequence(
        F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))).alias("block"))
    first = F.greatest("begin", F.col("block") * block_words)
    cut = blocks.select("source_no", "entry", "block", (first - F.col("begin")).alias("first_word"),
                        (F.least("end", (F.col("block") + 1) * block_words) - first).alias("n_words"))
    # a source whose share the points met once too seldom has its last blocks at the end
    pieces = (cut.join(schedule(shares, slots), ["source_no", "block"], "left")
              .withColumn("slot", F.coalesce("slot", slots + F.col("block")))
              .select("slot", "source_no", "entry", "first_word", "n_words"))
    return entries, pieces


def mixed_rows(docs: DataFrame, **options) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, size, source_size, target,
    taken`` and ``first_slot``, the slot of the mix that first uses it."""
    entries, pieces = mix(docs, **options)
    used = pieces.groupBy("source_no", "entry").agg(F.min("slot").alias("first_slot"),
                                                    F.sum("n_words").alias("words"))
    return (entries.join(used, ["source_no", "entry"], "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce(
                F.floor(F.col("words") / F.col("copies")), F.lit(0)).cast("long").alias("taken"), "first_slot",
                F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: each row as often as it is taken, all columns
    kept.  Where a source's quota ends inside a document, its last copy has
    only the words taken."""
    entries, _ = mix(docs, **options)
    takes = entries.where("taken > 0").select("key", "size", "taken")
    keyed = docs.withColumn("_key", row_key(docs))
    whole = F.floor(F.col("taken") / F.col("size"))
    rest = F.col("taken") % F.col("size")
    lengths = F.concat(F.array_repeat(F.lit(None).cast("long"), whole.cast("int")),
                       F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<bigint>")))
    out = (keyed.join(takes.withColumnRenamed("key", "_key"), "_key")
           .withColumn("_cut", F.explode(lengths)))
    text = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(first_words(F.col("text"), F.col("_cut")))
    return out.select(*[text.alias(c) if c == "text" else out[c] for c in docs.columns])


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    parts = F.split(text, rf"(?<=[^\x20\x09-\x0D])(?={SPACES})")  # each part: spaces, then one word
    return F.array_join(F.slice(parts, 1, n.cast("int")), "")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the standard mix takes."""
    return mixed_rows(load(spark, data_dir, "documents"))
