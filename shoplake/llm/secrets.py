"""Secrets in every version of every file, each distinct content scanned once.

Contents are addressed by their hash.  A ledger lists which content was scanned
under which version of the rules, with its findings; a run scans only pairs the
ledger lacks and joins the findings back to all places that hold the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage
from ..sources.tables import load

#: Goes into the ledger; change it with any pattern below.
RULES_VERSION = 1

#: Patterns by kind, in the order in which spans at the same place are listed.
PATTERNS = {
    "assign": (r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"
               r"|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
               r"""["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)"""),
    "access": r"(?P<value>AKIA[A-Z0-9]+)",
    "hex": r"(?P<value>[0-9a-f]+)",
    "private_key": r"(?P<value>-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY-----)",
    "web_token": r"(?P<value>\beyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+)",
}

#: Shortest value that counts.  A shorter match still uses up its characters.
SHORTEST = {"assign": 6, "access": 20, "hex": 24, "private_key": 1, "web_token": 30}

#: Every finding needs one of these; text without them is settled in the scan.
ANCHORS = (r"(?i)passw(or)?d[\"']?\x20*[:=]|secret[\"']?\x20*[:=]|token[\"']?\x20*[:=]|api_?key[\"']?\x20*[:=]"
           r"|(?-i:AKIA[A-Z0-9]{16}|[0-9a-f]{24}|PRIVATE KEY-----|eyJ[A-Za-z0-9_-]+\.eyJ)")

_FOUND = "content binary, spans array<struct<start: int, kind_no: int, kind: string, stop: int>>"


def spans_in(text: str) -> list[tuple[int, int, str, int]]:
    """``(start, kind number, kind, stop)`` of all secrets in a text, sorted;
    positions in code points, ``stop`` exclusive."""
    return sorted((m.start(), number, kind, m.end())
                  for number, (kind, pattern) in enumerate(_COMPILED.items())
                  for m in pattern.finditer(text) if len(m["value"]) >= SHORTEST[kind])


_COMPILED = {kind: re.compile(pattern) for kind, pattern in PATTERNS.items()}


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind_no", pa.int32()), ("kind", pa.string()),
                               ("stop", pa.int32())]))
    for batch in batches:
        spans = [[dict(zip(("start", "kind_no", "kind", "stop"), s, strict=True)) for s in spans_in(t.as_py() or "")]
                 for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(spans, kind)], names=["content", "spans"])


def scan(files: DataFrame, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Findings of ``files (text, ...)`` and the ledger with this run added.

    The first result is ``files`` without ``text`` but with ``content`` (the
    SHA-256 of the text) and ``spans``.  The second has ``content,
    rules_version, spans``; store it and pass it to the next run.  NULL counts
    as empty text.  Copies of a text are scanned once, however many there are;
    only texts with an anchor of some pattern are moved between tasks.
    """
    text = F.coalesce("text", F.lit(""))
    held = files.withColumn("content", F.unhex(F.sha2(text, 256)))
    places = stage(held.withColumn("text", F.when(text.rlike(ANCHORS), text)), "secret-places")
    blobs = places.groupBy("content").agg(F.max("text").alias("text"))
    known = None if ledger is None else ledger.where(F.col("rules_version") == RULES_VERSION)
    if known is not None:
        blobs = blobs.join(known, "content", "left_anti")
    none = F.array().cast("array<struct<start: int, kind_no: int, kind: string, stop: int>>")
    found = stage(blobs.where("text is not null").mapInArrow(_scan, _FOUND)
                  .unionByName(blobs.where("text is null").select("content", none.alias("spans")))
                  .withColumn("rules_version", F.lit(RULES_VERSION)), "secret-findings")
    every = found if known is None else found.unionByName(known.select(*found.columns))
    full = found if ledger is None else found.unionByName(ledger.select(*found.columns))
    hits = every.where(F.size("spans") > 0).select("content", "spans")
    return places.drop("text").join(hits, "content", "left").withColumn("spans", F.coalesce("spans", none)), full


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and all places."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found, _ = scan(docs)

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
