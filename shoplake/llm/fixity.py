"""Compare replicas of web archives through hash trees.

A tree has the hashes of an archive file's records at the bottom, above them
one node for every range of a hash of the page ids, and further levels that each
join a fixed number of ranges.  A record stays in its range whatever happens to
the others, so one that is lost or longer does not touch its neighbours.  Equal
roots prove equal files.  Where they differ, only the branches that differ are
followed down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage
from .ranks import running, unit_hash

FANOUT = 32
LEVELS = 3  # of joined ranges; a file has FANOUT ** LEVELS ranges


def record(url: Column, html: Column) -> Column:
    """The bytes of a page as a WARC resource record; NULLs count as empty."""
    body = F.coalesce(html, F.lit("")).cast("binary")
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def fingerprints(pages: DataFrame, files: int) -> DataFrame:
    """``file, at, offset, page_id, hash``: the order value of each of ``pages
    (page_id, url, html)`` within an archive of that many files, where its
    record begins, and its hash.  These are the leaves of the trees.  Records
    are hashed where they are read, so no page is moved."""
    one = record(F.col("url"), F.col("html"))
    rows = stage(pages.select(F.pmod(F.xxhash64("page_id"), F.lit(files)).cast("int").alias("file"), "page_id",
                              F.octet_length(one).cast("long").alias("length"), F.sha2(one, 256).alias("hash"),
                              unit_hash("page_id", seed=1).alias("at")), "record-hashes")
    return running(rows, ["file"], "at", ["page_id", "length", "hash"], {"offset": "length"}).select(
        "file", "at", "offset", "page_id", "hash")


def range_of(at: Column) -> Column:
    """The number of the range that an order value falls in."""
    return F.floor(at * FANOUT ** LEVELS)


def tree(leaves: DataFrame) -> DataFrame:
    """``file, level, node, hash``: level 0 has the ranges, the highest the
    roots.  A node's hash covers its children in order: the records with their
    page ids, or the nodes below with their numbers."""
    def joined(name: Column) -> Column:
        parts = F.sort_array(F.collect_list(F.struct(name.alias("name"), "hash")))
        return F.sha2(F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p["name"], p["hash"])), ","), 256).alias("hash")

    level = leaves.groupBy("file", range_of(F.col("at")).alias("node")).agg(joined(F.col("page_id")))
    levels = stage(level.select("file", F.lit(0).alias("level"), "node", "hash"), "hash-tree")
    out = levels
    for number in range(1, LEVELS + 1):
        levels = stage(levels.withColumn("up", F.floor(F.col("node") / FANOUT)).groupBy("file", "up").agg(joined(F.col("node")))
                       .select("file", F.lit(number).alias("level"), F.col("up").alias("node"), "hash"), "hash-tree")
        out = out.unionByName(levels)
    return out


def audit(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """``file, offset, page_id, damage`` of records in which two replicas
    differ; both are given as ``fingerprints`` of as many files.

    ``damage`` is ``altered``, ``missing`` (only we have it) or ``extra``;
    ``offset`` is the record's place in our replica, or in theirs if it is
    extra.  Records are matched by page id, and those of one page by hash
    first.  Equal replicas give no rows.
    """
    ours, theirs = stage(ours, "leaves"), stage(theirs, "leaves")
    a, b = tree(ours), tree(theirs)
    wrong = None
    for level in range(LEVELS, -1, -1):
        mine, other = (t.where(F.col("level") == level).drop("level") for t in (a, b))
        if wrong is not None:
            mine, other = (t.withColumn("up", F.floor(F.col("node") / FANOUT))
                           .join(wrong.withColumnRenamed("node", "up"), ["file", "up"], "left_semi").drop("up")
                           for t in (mine, other))
        wrong = stage(mine.join(other.withColumnRenamed("hash", "other"), ["file", "node"], "full")
                      .where(~F.col("hash").eqNullSafe(F.col("other"))).select("file", "node"), "differing")
    both = (ours.withColumn("own", F.lit(True)).unionByName(theirs.withColumn("own", F.lit(False)))
            .withColumn("node", range_of(F.col("at"))).join(wrong, ["file", "node"], "left_semi"))
    same = Window.partitionBy("file", "page_id", "hash", "own").orderBy("offset")
    unmatched = (both.withColumn("copy", F.row_number().over(same)).groupBy("file", "page_id", "hash", "copy")
                 .agg(F.count(F.lit(1)).alias("sides"), F.first("own").alias("own"), F.first("offset").alias("offset"))
                 .where("sides = 1"))
    left = Window.partitionBy("file", "page_id", "own").orderBy("offset")
    damage = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("altered")
    return (unmatched.withColumn("turn", F.row_number().over(left)).groupBy("file", "page_id", "turn")
            .agg(F.max(F.when(F.col("own"), F.col("offset"))).alias("ours"),
                 F.max(F.when(~F.col("own"), F.col("offset"))).alias("theirs"))
            .select("file", F.coalesce("ours", "theirs").alias("offset"), "page_id", damage.alias("damage")))
