"""Deal documents into shards that all have the mixture of the whole.

Rows of each source are shuffled by a seeded hash and ranked; the rank as a
fraction of the source spreads every source evenly over [0, 1).  All rows,
sorted by that fraction and cut into pieces of equal row count, give shards
with the same sources in the same proportions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage
from ..sources.tables import load
from .ranks import row_key, running, unit_hash

SHARDS = 8


def deal(rows: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the
    shard) to ``rows``, which have ``key`` and ``source``.

    Row counts of shards differ by at most one.  NULL is a source like any
    other.  Rows with equal keys may swap places, so the result is the same
    table in every run.
    """
    placed = running(rows.withColumn("_at", unit_hash("key", seed=seed)).withColumn("_one", F.lit(1)),
                     ["source"], "_at", ["key"], {"_rank": "_one"})
    per_source = rows.groupBy(F.col("source").alias("_source")).agg(F.count(F.lit(1)).alias("_n"))
    spread = stage(placed.join(per_source, placed.source.eqNullSafe(per_source["_source"]))
                   .withColumn("_part", (F.col("_rank") + unit_hash("source", seed=seed)) / F.col("_n"))
                   .drop("_source", "_at", "_rank", "_n"), "shard-ranks")
    total = F.lit(spread.count())
    at = running(spread, [], "_part", ["source", "key"], {"_place": "_one"})
    shard = F.floor(((F.col("_place") + 1) * shards - 1) / total)
    return (at.withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.col("_place") - F.floor(F.col("shard") * total / shards))
            .select(*rows.columns, "shard", "slot"))


def sharded_documents(docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, which replace columns of these
    names.  Only keys are ranked; the rows themselves are shuffled once, by key."""
    keyed = docs.withColumn("_key", row_key(docs))
    source = F.col("source") if "source" in docs.columns else F.lit(None).cast("string")
    dealt = deal(stage(keyed.select(F.col("_key").alias("key"), source.alias("source")), "shard-keys"), shards, seed)
    once = keyed.groupBy("_key").agg(F.first(F.struct(*docs.columns)).alias("row"))
    return (once.join(dealt.select(F.col("key").alias("_key"), "shard", "slot"), "_key")
            .select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("shard", "slot")],
                    "shard", "slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = 0) -> None:
    """Write one folder per shard, each sorted by ``slot``."""
    (sharded_documents(docs, shards, seed).repartition(shards, "shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and place of every document, with its size in bytes."""
    docs = load(spark, data_dir, "documents")
    rows = stage(docs.select(
        row_key(docs).alias("key"), "doc_id", "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")), "shard-sizes")
    return deal(rows).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                             F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
