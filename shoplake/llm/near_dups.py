"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles.  Each of ``m`` registers holds,
on an exponential scale, the smallest of that register's hashes over the set,
cut off at the ends of a 16-bit range.  Registers of a union are the larger
ones of its parts, and two registers agree about as often as the sets overlap.
Bands of registers find candidates, all registers together give a likelihood
estimate that sorts out chance meetings, and the full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage
from ..sources.tables import load
from .components import components
from .ranks import row_key
from .tokens import VISIBLE, mix64, shingles, words_of

SHINGLE = 5
PERCENT = 80
BANDS, ROWS = 24, 4
BASE, RATE, TOP = 1.001, 20.0, 65535
#: Candidates whose estimate is this far below the threshold are not verified;
#: that is over five standard deviations of the estimate.
MARGIN = 0.22
#: 64-bit words in which the differences between a node and its hub are noted.
MASK_WORDS = 8

_SALTS = mix64(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)
_SKETCH = "doc_id bigint, row struct<h1: bigint, h2: bigint>, key binary, n_shingles bigint, bands array<bigint>, registers binary"


def registers(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One row of registers for every run of ``hashes`` that ``begins`` marks."""
    smallest = np.empty((len(begins), len(_SALTS)), np.uint64)
    with np.errstate(over="ignore"):
        for i, salt in enumerate(_SALTS):
            smallest[:, i] = np.minimum.reduceat(hashes * salt, begins)
    least = -np.log1p(-(smallest.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(np.maximum(least, 1e-300)) / np.log(BASE)), 0, TOP).astype(np.uint16)


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The most likely similarity of pairs of sets, from their registers and
    sizes: each register is larger in the first, larger in the second, or
    equal, with probabilities that follow from the similarity."""
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    same = a.shape[1] - more - less
    u = (n_a / (n_a + n_b))[:, None]
    grid = np.linspace(0.0, 1.0, 101)[None, :]

    def larger(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    p_more, p_less = larger(u - (1 - u) * grid), larger((1 - u) - u * grid)
    p_same = 1 - p_more - p_less
    score = sum(n * np.log(np.maximum(p, 1e-12)) for n, p in ((more, p_more), (less, p_less), (same, p_same)))
    possible = grid <= np.minimum(u / (1 - u), (1 - u) / u) + 0.01
    return grid[0, np.where(possible, score, -np.inf).argmax(1)]


def _sketcher(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for words in words_of(batch.column("text"), VISIBLE):
                hashes, begins = shingles(words, size)
                counts = np.diff(begins)
                full = np.flatnonzero(counts)
                keys, sizes = [None] * len(counts), np.zeros(len(counts), np.int64)
                bands, regs = [None] * len(counts), [None] * len(counts)
                if len(full):
                    found = registers(hashes, begins[:-1][full])
                    parts = found.reshape(len(full), BANDS, ROWS).astype(np.uint64)
                    code = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
                    for k in range(ROWS):
                        code = mix64(code * np.uint64(TOP + 2) + parts[:, :, k] + np.uint64(1))
                    for j, i in enumerate(full):
                        own = np.unique(hashes[begins[i]:begins[i + 1]])
                        sizes[i] = len(own)
                        keys[i] = np.array([own.sum(), mix64(own).sum()]).tobytes()
                        bands[i], regs[i] = code[j].view(np.int64), found[j].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(words.row, len(counts)), batch.column("row").slice(words.row, len(counts)),
                     pa.array(keys, pa.binary()), pa.array(sizes), pa.array(bands, pa.list_(pa.int64())),
                     pa.array(regs, pa.binary())],
                    names=["doc_id", "row", "key", "n_shingles", "bands", "registers"])
    return sketch


def _likely(least: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1)
                        for c in ("registers_a", "registers_b"))
                n_a, n_b = (batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b"))
                yield batch.select(["a", "b"]).filter(pa.array(estimate(a, b, n_a, n_b) >= least))
    return keep


def _verifier(size: int, percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(_sets(batch.column("text_a"), size), _sets(batch.column("text_b"), size), strict=True):
                both = len(np.intersect1d(left, right, assume_unique=True))
                linked.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return verify


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for words in words_of(texts, VISIBLE):
        hashes, begins = shingles(words, size)
        for i in range(len(begins) - 1):
            yield np.unique(hashes[begins[i]:begins[i + 1]])


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if the overlap of their sets of ``shingle``-word
    runs (A-Z lower-cased) is at least ``percent`` % of the union;
    ``component_id`` is the smallest ``doc_id`` that links reach and ``kept``
    marks the document that has it.  A text with fewer words is one shingle; a
    text without words, or NULL, is linked with nothing.  Rows that repeat a
    ``doc_id`` are each reported.

    Equal sets become one node first, so a group of copies costs one sketch.
    In each bucket all nodes are compared with its most central one.  Two nodes
    that this leaves in different groups can only be linked if they differ from
    the central node in the same shingles; those that do so often enough are
    compared with each other.  A large group of near copies thus doesn't yield
    its square in pairs, and no link is lost.
    """
    sketches, member = _grouped(docs, shingle, percent)
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(smallest, "component").select("key", "component_id")
    return (sketches.select("doc_id", "n_shingles", "key").join(named, "key", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def _grouped(docs: DataFrame, shingle: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """A sketch for every row of ``docs``, named by its ``row_key``, and the
    ``component`` of every different set (``key, first_id, component``)."""
    texts = docs.select("doc_id", "text")
    sketches = stage(docs.select("doc_id", "text", row_key(docs).alias("row"))
                     .mapInArrow(_sketcher(shingle), _SKETCH), "sketches")
    nodes = stage(sketches.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.first(F.struct("n_shingles", "bands", "registers")).alias("s"))
        .select("key", "first_id", "s.*"), "sketch-nodes")
    buckets = stage(_buckets(nodes), "sketch-buckets")

    # texts of all that share a bucket: the only shuffle of texts
    near = stage(_texts_of(nodes.join(buckets.select("key").distinct(), "key"), texts, shingle), "near-texts")

    spokes = (buckets.where("key != hub").where(_fits("n_shingles", "hub_shingles", percent))
              .select(F.col("hub").alias("a"), F.col("key").alias("b")).distinct())
    links = stage(_links(spokes, nodes, near, shingle, percent), "links")
    apart = stage(_apart(buckets, stage(components(links), "groups")), "split-buckets")
    crossing = _crossing(apart, _distances(apart, near, shingle), nodes, percent)
    links = links.unionByName(stage(_links(crossing, nodes, near, shingle, percent), "links"))
    groups = stage(components(links), "groups")

    return sketches, (nodes.join(groups, nodes.key == groups.node, "left")
                      .select("key", "first_id", F.coalesce("component", "key").alias("component")))


def _buckets(nodes: DataFrame) -> DataFrame:
    """``band, key, n_shingles, hub, hub_shingles`` for buckets of two nodes or
    more.  The hub is the node that meets most others over all its bands."""
    spots = nodes.select(F.explode("bands").alias("band"), "key", "n_shingles")
    sizes = spots.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    spots = stage(spots.join(sizes, "band"), "sketch-spots")
    reach = spots.groupBy("key").agg(F.sum("n").alias("reach"))
    hubs = (spots.join(reach, "key").groupBy("band")
            .agg(F.max_by(F.struct("key", "n_shingles"), F.struct("reach", "key")).alias("h"))
            .select("band", F.col("h.key").alias("hub"), F.col("h.n_shingles").alias("hub_shingles")))
    return spots.drop("n").join(hubs, "band")


def _fits(a: str, b: str, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return F.expr(f"100 * least({a}, {b}) >= {percent} * greatest({a}, {b})")


def _apart(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """The nodes, save the hubs, of buckets where these are in several groups."""
    named = buckets.where("key != hub").join(groups, F.col("key") == groups.node, "left").withColumn(
        "component", F.coalesce("component", "key")).drop("node")
    several = named.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return named.join(several.where("low != high").select("band"), "band")


def _distances(apart: DataFrame, near: DataFrame, shingle: int) -> DataFrame:
    """``hub, key, far, mask, more``: in how many shingles a node and its hub
    differ, a bit for every class that these fall into by hash, and how many
    of them had no bit to themselves."""
    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far, masks = [], np.zeros((batch.num_rows, MASK_WORDS), np.uint64)
            sides = zip(_sets(batch.column("hub_text"), shingle), _sets(batch.column("text"), shingle), strict=True)
            for mask, (left, right) in zip(masks, sides, strict=True):
                own = mix64(np.setxor1d(left, right, assume_unique=True))
                np.bitwise_or.at(mask, (own >> np.uint64(6)) % np.uint64(MASK_WORDS), np.uint64(1) << (own & np.uint64(63)))
                far.append(len(own))
            more = np.array(far, np.int64) - np.bitwise_count(masks).sum(1, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("hub"), batch.column("key"), pa.array(far, pa.int64()),
                 pa.array(list(masks.view(np.int64)), pa.list_(pa.int64())), pa.array(more)],
                names=["hub", "key", "far", "mask", "more"])
    both = (apart.select("hub", "key").distinct().join(near, "key")
            .join(near.select(F.col("key").alias("hub"), F.col("text").alias("hub_text")), "hub"))
    return both.mapInArrow(differences, "hub binary, key binary, far bigint, mask array<bigint>, more bigint")


def _crossing(apart: DataFrame, distances: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes from different groups of a bucket that may be linked.

    Two sets differ in what either has changed against the hub, less twice what
    both have changed; the bits bound the latter from above.  A pair is given
    by the first bucket it shares."""
    rows = stage(apart.join(distances, ["hub", "key"]).join(nodes.select("key", "bands"), "key"), "crossing-nodes")
    x, y = rows.alias("x"), rows.alias("y")
    bits = " + ".join(f"bit_count(x.mask[{i}] & y.mask[{i}])" for i in range(MASK_WORDS))
    near = (f"{100 + percent} * (x.far + y.far - 2 * ({bits} + least(x.more, y.more)))"
            f" <= {100 - percent} * (x.n_shingles + y.n_shingles)")
    return (x.join(y, F.expr(f"x.band = y.band and x.component < y.component and {near}"
                             " and array_intersect(x.bands, y.bands)[0] = x.band"))
            .select(F.col("x.key").alias("a"), F.col("y.key").alias("b")))


def _links(pairs: DataFrame, nodes: DataFrame, near: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose full sets are similar enough."""
    def side(name: str) -> DataFrame:
        return nodes.select(F.col("key").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                            F.col("registers").alias(f"registers_{name}"))
    likely = stage(pairs.join(side("a"), "a").join(side("b"), "b")
                   .mapInArrow(_likely(percent / 100 - MARGIN), "a binary, b binary"), "likely")
    return (likely.join(near.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
            .join(near.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
            .mapInArrow(_verifier(shingle, percent), "a binary, b binary"))


def _texts_of(wanted: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """One text for every wanted node.  A ``doc_id`` may have several texts, so
    the node's key is computed again."""
    found = texts.join(wanted.select("first_id").distinct(), texts.doc_id.eqNullSafe(F.col("first_id"))).select(
        "doc_id", "text")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.array([s.sum(), mix64(s).sum()]).tobytes() if len(s) else None
                    for s in _sets(batch.column("text"), shingle)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), batch.column("text")], names=["key", "text"])

    return (found.mapInArrow(keyed, "key binary, text string").join(wanted.select("key"), "key", "left_semi")
            .groupBy("key").agg(F.first("text").alias("text")))


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that with the
    smallest ``doc_id`` (NULL last).  Rows are told apart by all their values,
    so texts that share an id are judged each.  Texts without words all stay."""
    sketches, member = _grouped(docs, shingle, percent)
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    rows = stage(sketches.select("doc_id", "row", "key").join(member.select("key", "component"), "key")
                 .groupBy("component", "doc_id", "row").agg(F.count(F.lit(1)).alias("copies")), "grouped-rows")
    best = rows.groupBy("component").agg(F.min(place)["row"].alias("best"))
    judged = rows.join(best, "component")
    keyed = docs.withColumn("_row", row_key(docs))
    left = keyed.join(judged.where("row != best").select(F.col("row").alias("_row")), "_row", "left_anti")
    repeated = judged.where("row = best and copies > 1").select(F.col("row").alias("_row"))
    once = left.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return left.join(repeated, "_row", "left_anti").unionByName(once).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, by pairs of words."""
    return near_duplicates(load(spark, data_dir, "documents"), shingle=2)
