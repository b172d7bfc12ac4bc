"""Quality rules learned from labelled documents: an ordered decision list.

Every document is described by counts over its whole text.  Rules such as
``symbols per word > 0.4 and mean word length <= 6`` are grown one condition
at a time on part of the labelled rows and pruned on the rest; rows that a rule
covers are set aside before the next is sought.  The learner sees the labelled
rows only as histograms, so their number doesn't matter, and the finished list
is a plain column expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage
from ..sources.tables import load
from .words import let, words

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
BINS = 24
GROW_SHARE = 2 / 3
MAX_CONDITIONS = 3
MAX_RULES = 8
MIN_COVERED = 5
MIN_PRECISION = 0.9

#: What rules may test, as expressions over ``statistics``.
FEATURES = {
    "symbols_per_word": "n_symbols / n_words",
    "upper_share": "n_upper / word_chars",
    "mean_word_length": "word_chars / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "repeated_lines": "cast(n_dup_lines as double)",
}


def repeated_words(found: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many of the words stand in a run of ``window`` words that occurs
    more than once; overlapping runs count their words once."""
    def covered(runs: Column) -> Column:
        again = F.filter(
            F.transform(runs, lambda run, i: F.when(
                run["h"].eqNullSafe(F.get(runs, i - 1)["h"]) | run["h"].eqNullSafe(F.get(runs, i + 1)["h"]), run["at"])),
            lambda at: at.isNotNull())
        return F.aggregate(F.sort_array(again), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda s, at: F.struct(
            (s["n"] + at + window - F.greatest(s["end"], at)).alias("n"), (at + window).alias("end")))["n"]

    def count(hashes: Column) -> Column:
        runs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(runs, covered))

    hashes = F.transform(F.sequence(F.lit(1), F.size(found) - window + 1),
                         lambda i: F.xxhash64(F.slice(found, i, window)))
    return F.when(F.size(found) <= window, F.lit(0)).otherwise(let(hashes, count))


def statistics(text: Column) -> Column:
    """Counts over a whole text, as a struct of longs: ``n_words`` (runs of
    characters other than ASCII white space), ``word_chars`` (code points in
    them), ``n_symbols`` (of ``#*$%&|<>``), ``n_upper`` (upper-case letters),
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (see ``repeated_words``).  NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    named = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    return let(named, lambda n: F.struct(
        n["n_words"].alias("n_words"), n["word_chars"].alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_upper"),
        let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        n["n_repeat_words"].alias("n_repeat_words")))


def base_failed() -> Column:
    """The fixed rules: too short, or too much of the text said twice."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def matches(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a row, from 1; NULL if none
    does."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(matches(rule), number).otherwise(out)
    return out


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules that tell rows with ``bad`` from the others, best first.

    ``labelled`` has the columns of ``statistics``, ``bad`` (boolean) and
    ``doc_id``, whose hash deals rows into a part for growing and one for
    pruning.  Learning stops at a rule that is right in fewer than
    ``MIN_PRECISION`` of the pruning rows that it covers.  Without bad rows, or
    without labels, there are no rules.
    """
    rows = labelled.select("bad", "n_words", "word_chars", "n_symbols", "n_upper", "n_dup_lines", "n_repeat_words",
                           (F.pmod(F.xxhash64("doc_id"), F.lit(3000)) < int(3000 * GROW_SHARE)).alias("grow"))
    steps = [i / BINS for i in range(1, BINS)]
    marks = rows.groupBy("bad").agg(*[F.percentile_approx(F.expr(e), steps, 1000).alias(f) for f, e in FEATURES.items()])
    cuts = {f: set() for f in FEATURES}
    for row in marks.collect():
        for f in FEATURES:
            cuts[f].update(row[f] or ())
    cuts = {f: sorted(c) for f, c in cuts.items()}
    rules: list[Rule] = []
    if not any(cuts.values()):
        return rules
    while len(rules) < MAX_RULES:
        left = rows.where(verdict(rules).isNull())
        rule = _prune(left.where("not grow"), _grow(left.where("grow"), cuts))
        if not rule:
            break
        rules.append(rule)
    return rules


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> Rule:
    """Add the condition that gains most information until none is left to add."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS:
        binned = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), _bin(F.expr(FEATURES[f]), c).alias("bin"))
                                     for f, c in cuts.items() if c]))
        counts = (rows.where(matches(rule)).select("bad", binned.alias("b")).groupBy("b.feature", "b.bin")
                  .agg(F.sum(F.col("bad").cast("long")).alias("bad"), F.count(F.lit(1)).alias("n")).collect())
        table = {(r["feature"], r["bin"]): (r["bad"], r["n"]) for r in counts}
        all_bad, total = (sum(v[k] for (f, _), v in table.items() if f == next(iter(cuts))) for k in (0, 1))
        if not all_bad or all_bad == total:
            break
        best, gain = None, 0.0
        for feature, steps in cuts.items():
            bad = n = 0
            for i, threshold in enumerate(steps):
                more_bad, more = table.get((feature, i), (0, 0))
                bad, n = bad + more_bad, n + more
                for above, (b, m) in ((False, (bad, n)), (True, (all_bad - bad, total - n))):
                    if b >= MIN_COVERED:
                        won = b * (math.log2(b / m) - math.log2(all_bad / total))
                        if won > gain + 1e-9:
                            best, gain = Condition(feature, above, threshold), won
        if best is None:
            break
        rule = (*rule, best)
    return rule


def _bin(value: Column, cuts: list[float]) -> Column:
    """How many of the thresholds lie below the value."""
    return F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts]), lambda cut: cut < value))


def _prune(rows: DataFrame, rule: Rule) -> Rule:
    """The beginning of the rule that does best on rows it hasn't seen."""
    if not rule:
        return ()
    parts = [rule[:k] for k in range(1, len(rule) + 1)]
    seen = rows.agg(*[F.count_if(matches(p) & (F.col("bad") == b)).alias(f"{name}{k}") for k, p in enumerate(parts)
                      for name, b in (("bad", True), ("good", False))]).first()
    worth = [(bad - good) / (bad + good) if bad + good else -1.0
             for bad, good in ((seen[f"bad{k}"], seen[f"good{k}"]) for k in range(len(parts)))]
    best = max(range(len(parts)), key=lambda k: (worth[k], -k))
    return parts[best] if (worth[best] + 1) / 2 >= MIN_PRECISION else ()


def described(docs: DataFrame) -> DataFrame:
    """``docs`` with their ``statistics`` and ``base_failed`` as columns of a
    struct ``found``.  The generator keeps Spark from computing the statistics
    again for every filter on them."""
    return (docs.select(F.struct(*docs.columns).alias("row"), F.explode(F.array(statistics(F.col("text")))).alias("s"))
            .select("row", "s.*").withColumn("base_failed", base_failed()))


def learn_from(stats: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules from the statistics of documents that pass the fixed rules.

    ``labels (doc_id, quality)`` marks some documents good (1) or bad (0); a
    document with both marks counts as bad."""
    known = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    return learn_rules(stage(stats.where("not base_failed").join(known, "doc_id"), "labelled-statistics"))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the ``statistics``, ``base_failed``, ``rule`` (the learned
    rule that rejects, or NULL) and ``kept`` for every row of ``docs (doc_id,
    text)``.  NULL and empty texts fail the fixed rules."""
    stats = stage(described(docs.select("doc_id", "text")).select("row.doc_id", "*").drop("row"), "text-statistics")
    rule = F.when(~F.col("base_failed"), verdict(learn_from(stats, labels)))
    return stats.withColumn("rule", rule).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that no rule rejects, unchanged.  The texts stay where
    they are: their statistics are computed once to learn and once to filter."""
    stats = stage(described(docs.select("doc_id", "text")).select("row.doc_id", "*").drop("row"), "text-statistics")
    rules = learn_from(stats, labels)
    return described(docs).where(~F.col("base_failed") & verdict(rules).isNull()).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge(load(spark, data_dir, "documents"), load(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
