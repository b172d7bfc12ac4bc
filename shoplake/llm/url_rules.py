"""Judge URLs by hand-written rules, and by rules mined from what those decide.

Each URL is a set of tokens: parts of the host name, path segments, query keys.
Frequent-pattern mining over labelled URLs gives combinations of tokens that
nearly always mean "block".  Rules that a shorter one makes needless are
dropped; the rest are matched through an index from one token of each rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage
from ..sources.tables import load

#: (host, path, verdict): holds for the host, its subdomains, and paths that
#: start with the path.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow"))

MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.9
MAX_TOKENS = 3
#: FP-growth is used while sets of more tokens than this can't be frequent.
MAX_GROWN = 12
BLOCKED = "=block"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or
    ``#``, with A-Z lower-cased; empty without ``://``."""
    return _lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct ``(rule, verdict)``, or NULL."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def tokens_of(host: Column, path: Column, url: Column) -> Column:
    """The different tokens of a URL: every part of the host name but the last
    with its kind, path segments without their digits, and query keys."""
    parts = F.split(host, r"\.")
    names = F.transform(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), lambda p: F.concat(F.lit("host:"), p))
    segments = F.transform(F.split(path, "/"), lambda p: F.concat(F.lit("path:"), F.regexp_replace(p, "[0-9]+", "0")))
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    keys = F.transform(F.split(query, "&"), lambda p: F.concat(F.lit("query:"), F.regexp_replace(p, "(?s)=.*", "")))
    return F.array_distinct(F.filter(F.concat(names, segments, keys), lambda t: ~t.endswith(":")))


def mine(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
         max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``(rule_no, needs, confidence, support)``: token sets that mean "block".

    ``labelled`` has ``tokens`` and ``verdict``; every row counts, however many
    there are.  A set is kept if at least ``min_confidence`` of its rows are
    blocked and no smaller set within it is as sure.
    """
    rows = labelled.select("tokens", (F.col("verdict") == "block").alias("blocked")).where(F.size("tokens") > 0)
    total = rows.count()
    least = min_support * total
    # no rule can hold other tokens; support bounds how many there are
    common = [r.token for r in rows.where("blocked").select(F.explode("tokens").alias("token")).groupBy("token")
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).collect()]
    baskets = stage(rows.select(F.filter("tokens", lambda t: t.isin(common)).alias("items"), "blocked"), "url-baskets")
    crowded = baskets.where(F.size("items") > MAX_GROWN).count() >= max(least, 1)
    found = _counted(baskets, total, max_tokens) if crowded else _grown(baskets, min_support, max_tokens)
    sure = stage(found.where((F.col("confidence") >= min_confidence) & (F.col("support") * total >= least)), "url-rules")
    # a larger set is needless if one token less is as sure
    less = (sure.where(F.size("needs") > 1).select("needs", "confidence", F.explode("needs").alias("token"))
            .select("needs", F.col("confidence").alias("own"), F.array_remove("needs", F.col("token")).alias("part")))
    part = sure.select(F.col("needs").alias("part"), F.col("confidence").alias("surer"))
    needless = less.join(part, "part").where("surer >= own").select("needs").distinct()
    return (sure.join(needless, "needs", "left_anti")
            .select(F.xxhash64("needs").alias("rule_no"), "needs", "confidence", "support"))


def _grown(baskets: DataFrame, min_support: float, max_tokens: int) -> DataFrame:
    """``(needs, confidence, support)`` of frequent sets, by FP-growth."""
    items = F.when(F.col("blocked"), F.concat("items", F.array(F.lit(BLOCKED)))).otherwise(F.col("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=0.0).fit(baskets.select(items.alias("items")))
    return (model.associationRules.where((F.size("consequent") == 1) & (F.col("consequent")[0] == BLOCKED)
                                         & (F.size("antecedent") <= max_tokens))
            .select(F.array_sort("antecedent").alias("needs"), "confidence", "support"))


def _counted(baskets: DataFrame, total: int, max_tokens: int) -> DataFrame:
    """The same for all sets of up to ``max_tokens``, each counted.

    FP-growth finds sets of any size: where thirty tokens often occur together,
    that would be a thousand million."""
    sets = (baskets.where(F.size("items") > 0).groupBy(F.array_sort("items").alias("items"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("blocked").alias("hits"))
            .withColumn("needs", F.array().cast("array<string>")))
    levels = []
    for _ in range(max_tokens):
        more = F.filter("items", lambda t: F.coalesce(t > F.get("needs", F.size("needs") - 1), F.lit(True)))
        sets = (sets.select("items", "n", "hits", "needs", F.explode(more).alias("token"))
                .select("items", "n", "hits", F.concat("needs", F.array("token")).alias("needs")))
        levels.append(sets.groupBy("needs").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")))
    return reduce(DataFrame.unionByName, levels).select(
        "needs", (F.col("hits") / F.col("n")).alias("confidence"), (F.col("hits") / total).alias("support"))


def matched(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(tokens, learned)``: the surest rule for every different token set of
    ``urls`` that holds all tokens of one.  A rule is looked up by its first
    token only and then compared as a whole."""
    index = rules.select(F.col("needs")[0].alias("token"), "needs", "confidence")
    sets = urls.select("tokens").distinct()
    return (sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
            .where(F.size(F.array_except("needs", "tokens")) == 0)
            .groupBy("tokens").agg(F.max_by(F.concat_ws(" ", "needs"), F.struct("confidence", "needs")).alias("learned")))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, learned`` for every row of
    ``pages (page_id, url)``.

    The longest fitting rule decides; its verdicts are the labels from which
    the other rules are mined, and those decide the rest (``learned`` names
    the tokens).  What no rule knows is allowed, as are NULL and malformed
    URLs, whose host and path are empty.
    """
    cut = stage(pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                             F.col("url"))
                .select("page_id", "host", "path", rule_of(F.col("host"), F.col("path"), rules).alias("by"),
                        tokens_of(F.col("host"), F.col("path"), F.col("url")).alias("tokens")), "urls")
    mined = mine(cut.where("by is not null").select("tokens", "by.verdict"))
    open_ = cut.where("by is null")
    return (cut.join(matched(open_, mined), "tokens", "left")
            .withColumn("learned", F.when(F.col("by").isNull(), F.col("learned")))
            .select("page_id", "host", "path", "by.rule", F.coalesce(
                "by.verdict", F.when(F.col("learned").isNotNull(), "block"), F.lit("allow")).alias("verdict"), "learned"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to use each page, by its URL."""
    return judge(load(spark, data_dir, "pages"))
