"""Corpus operators against brute-force answers on small tables.

The tables hold made-up texts, with the odd rows that real ones have: NULLs in
every column, empty and repeated rows, ties, and extra columns.
"""

import collections
import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from shoplake.llm import decontaminate, mixing, near_dups, quality, ranks, secrets, sharding
from shoplake.sources.tables import load

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, source string, lang string, key string, row int, _n int"


def made_up(n=160, seed=5):
    """Invented documents; ``key``, ``row`` and ``_n`` are extra columns whose
    names an operator might use itself."""
    rnd = random.Random(seed)
    vocabulary = ["alpha", "Beta", "gámma", "delta,", "eps", "zeta9", "eta", "theta", "iota", "kappa"] + \
        [f"w{i}" for i in range(300)]
    rows = []
    for i in range(n):
        words = rnd.choices(vocabulary, k=rnd.choice([1, 3, 12, 13, 40, 90]))
        if i > 10 and rnd.random() < 0.3:
            words = WORD.findall(rows[rnd.randrange(i)][1] or "x")
            if len(words) > 30 and rnd.random() < 0.7:
                words[rnd.randrange(len(words))] = "changed"
        text = "".join(w + rnd.choice([" ", "\n", "\t ", " "]) for w in words)
        rows.append((i, text, rnd.choice(["a", "b", "hot", "hot", "hot", None]), "en", "k", i, 1))
    rows += [(n, None, None, None, None, None, None), (n + 1, "", "a", "en", "k", 1, 1), (n + 2, " \n ", "c", "en", "k", 1, 1),
             (None, "no id here", "a", "en", "k", 1, 1), rows[20], rows[20], (n + 3, "longword" * 5000, "b", "en", "k", 1, 1)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text, size):
    words = WORD.findall((text or "").translate(LOWER))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def groups_by_all_pairs(rows, size):
    """``(doc_id, n_shingles, component_id, kept)`` from comparing every pair."""
    sets = {}
    for row in rows:
        sets.setdefault(row[0], shingle_set(row[1], size))
    group = {i: i for i in sets if i is not None}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in group:
        for b in group:
            x, y = sets[a], sets[b]
            if a < b and x and 100 * len(x & y) >= 80 * len(x | y):
                p, q = sorted((root(a), root(b)))
                group[q] = p
    return {(i, len(sets[i]), root(i), root(i) == i) for i in group}


def near_duplicate_rows(docs, size):
    return {tuple(r) for r in near_dups.near_duplicates(docs, size).collect() if r.doc_id is not None}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_groups_match_all_pairs(docs, size):
    assert near_duplicate_rows(docs, size) == groups_by_all_pairs(made_up(), size)


def test_near_copies_too_far_from_the_common_text_still_find_each_other(spark):
    """Versions of one made-up text: most differ from it in a word or two, some
    in five, which is too much for a link, but two or three share those five."""
    rnd = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for version in range(45):
        words = list(base)
        for at in rnd.sample(range(60), 5 if version < 15 else rnd.choice([0, 1, 2])):
            words[at] = f"v{version}-{at}"
        for copy in range(1 + version % 3 if version < 15 else 1):
            texts.append([*words[:-1], f"end{version}-{copy}"])
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    expected = groups_by_all_pairs(rows, 2)
    assert 10 < len({component for _, _, component, _ in expected}) < len(rows) - 30
    assert near_duplicate_rows(spark.createDataFrame(rows, "doc_id bigint, text string"), 2) == expected


def test_near_duplicates_leave_one_row_each(docs, empty):
    left = near_dups.without_near_duplicates(docs)
    assert left.columns == docs.columns
    with_words = left.where(F.col("text").rlike(r"\S"))
    group = {i: component for i, _, component, _ in groups_by_all_pairs(made_up(), 5)}
    kept = [r.doc_id for r in with_words.collect()]
    assert None in kept  # its text is like no other
    kept.remove(None)
    assert sorted(kept) == sorted({group[r[0]] for r in made_up() if r[0] is not None and WORD.search(r[1] or "")})
    assert left.where(~F.coalesce(F.col("text"), F.lit("")).rlike(r"\S")).count() == 3
    assert near_dups.without_near_duplicates(empty).count() == 0


def test_near_duplicates_of_one_id_are_judged_each(spark):
    common, own = " ".join(f"a{i}" for i in range(50)), " ".join(f"b{i}" for i in range(50))
    rows = [(1, common), (2, common), (2, own), (None, own), (None, own), (3, "")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id bigint, text string, row int, `a.b` string")
    left = near_dups.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(1, common), (2, own), (3, "")]


def test_rows_with_nulls_in_other_columns_are_told_apart(spark):
    rows = [(1, "src", None, "t"), (1, None, "src", "t"), (None, "src", None, "t")]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, shard string, text string")
    assert docs.select(ranks.row_key(docs).alias("k")).distinct().count() == 3
    dealt = sharding.sharded_documents(docs, 2)
    assert dealt.columns == ["doc_id", "source", "text", "shard", "slot"]
    assert {(r.doc_id, r.source) for r in dealt.collect()} == {(1, "src"), (1, None), (None, "src")}
    assert {(r.doc_id, r.source, r.shard) for r in mixing.mixed_documents(docs).collect()} <= {r[:3] for r in rows}


def test_statistics_match_plain_counting(docs):
    text = "one two three four five six seven eight nine\n" * 3 + "last #line|\n\nlast #line|\n"
    more = docs.select("text").unionByName(docs.sparkSession.createDataFrame([(text,)], "text string"))
    for row in more.select("text", quality.statistics(F.col("text")).alias("s")).collect():
        text = row.text or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = collections.Counter(runs)
        covered = {k for i, run in enumerate(runs) if counts[run] > 1 for k in range(i, i + 8)}
        assert row.s.asDict() == {
            "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
            "n_upper": sum(c.isupper() for c in text), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered)}


def test_rules_reject_what_labels_call_bad(spark):
    good = [(i, f"word{i} " + " ".join(f"w{(i * 7 + k) % 90}" for k in range(40)), 1) for i in range(120)]
    bad = [(i, " ".join(f"w{(i * 7 + k) % 90}##" for k in range(40)), 0) for i in range(120, 200)]
    rows = spark.createDataFrame(good + bad, "doc_id bigint, text string, quality int")
    labels = rows.where("doc_id % 2 = 0").select("doc_id", "quality")
    got = {r.doc_id: r.kept for r in quality.judge(rows.drop("quality"), labels).collect()}
    assert all(got[i] for i, _, _ in good) and not any(got[i] for i, _, _ in bad)
    kept = quality.good_documents(rows, labels.limit(0))
    assert kept.columns == rows.columns and kept.count() == 200


def test_passages_match_every_window(docs, empty):
    items = [(1, " ".join(WORD.findall(r[1])[3:30])) for r in made_up() if r[0] in (3, 5, 7)][:1]
    source = next(r[1] for r in made_up() if r[1] and len(WORD.findall(r[1])) >= 40)
    items += [(2, source), (2, source), (30, "THETA iota"), (4, ""), (5, None), (None, source), (6, "zeta9")]
    benchmark = docs.sparkSession.createDataFrame(items, "item_id bigint, text string")
    windows = collections.defaultdict(set)
    for item, text in items:
        words = ALNUM.findall((text or "").translate(LOWER))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i:i + size])].add(item)
    want = collections.Counter()
    for doc_id, text, *_ in made_up():
        words, hit, found = ALNUM.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= owners - {None}
        want[(doc_id, len(words), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(words))] += 1
    out = decontaminate.passages(docs, benchmark)
    got = collections.Counter((r.doc_id, r.found.n_words, r.found.n_hit, tuple(sorted(r.found["items"])), r.found.contaminated)
                              for r in out.collect())
    assert got == want
    named = docs.withColumnRenamed("lang", "found")
    clean = decontaminate.clean_documents(named, benchmark)
    assert clean.columns == named.columns and clean.where("found is null or found = 'en'").count() == clean.count()
    assert clean.count() == sum(n for k, n in want.items() if not k[-1])
    assert decontaminate.passages(empty, benchmark).count() == 0
    assert decontaminate.passages(docs, benchmark.limit(0)).where("found.n_hit > 0").count() == 0


def test_passages_in_several_benchmark_blocks(docs, monkeypatch):
    texts = [r[1] for r in made_up() if r[1] and 12 < len(WORD.findall(r[1])) < 60][:6]
    benchmark = docs.sparkSession.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")
    pick = ["doc_id", "found.n_words", "found.n_hit", F.array_sort("found.items").alias("items")]
    whole = sorted(map(repr, decontaminate.passages(docs, benchmark).select(*pick).collect()))
    for limit, blocks in (("BLOCK_ITEMS", 2), ("BLOCK_WINDOWS", 20)):
        monkeypatch.setattr(decontaminate, limit, blocks)
        assert sorted(map(repr, decontaminate.passages(docs, benchmark).select(*pick).collect())) == whole


def test_cut_passages_removes_only_the_passage(spark):
    passage = " ".join(f"item{i}" for i in range(15))
    docs = spark.createDataFrame([(1, f"Before, this. {passage} And after!"), (2, "Nothing, here.")], "doc_id int, text string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    got = {r.doc_id: r.text for r in decontaminate.cut_passages(docs, benchmark).collect()}
    assert got == {1: "Before, this And after!", 2: "Nothing, here."}


def test_mix_meets_its_targets(docs, empty):
    out = mixing.mixed_rows(docs).collect()
    assert collections.Counter(r.doc_id for r in out) == collections.Counter(r[0] for r in made_up())
    size = {(r[0], r[1]): len(WORD.findall(r[1] or "")) for r in made_up()}
    totals = collections.Counter()
    for row in made_up():
        totals[row[2]] += size[row[0], row[1]]
    source_of = {r[0]: r[2] for r in made_up()}
    taken, target = collections.Counter(), {}
    for r in out:
        assert 0 <= r.taken <= 2 * r.size
        assert r.source_size == totals[source_of[r.doc_id]]
        taken[source_of[r.doc_id]] += r.taken
        target[source_of[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(totals.values()))
    for source, words in taken.items():
        assert abs(words - target[source]) <= 4  # repeated rows share evenly
        assert target[source] <= 2 * totals[source] + 1e-6
    assert sorted(map(repr, mixing.mixed_rows(docs).collect())) == sorted(map(repr, out))
    assert mixing.mixed_rows(empty).count() == 0


def test_slots_follow_the_targets_everywhere(spark):
    shares = spark.createDataFrame([(0, 50.0), (1, 30.0), (2, 20.0)], "source_no int, target double")
    drawn = [r.source_no for r in mixing.schedule(shares, 1000).orderBy("slot").collect()]
    for start in range(0, 1000, 100):
        counts = collections.Counter(drawn[start:start + 100])
        assert abs(counts[0] - 50) <= 3 and abs(counts[1] - 30) <= 3 and abs(counts[2] - 20) <= 3


def test_mixed_documents_have_the_words_taken(docs, empty):
    taken = collections.Counter()
    for r in mixing.mixed_rows(docs).collect():
        taken[r.doc_id] += r.taken
    words = collections.Counter()
    mixed = mixing.mixed_documents(docs)
    for r in mixed.select("doc_id", "text").collect():
        words[r.doc_id] += len(WORD.findall(r.text))
    repeated = {20}  # equal rows are one entry there
    assert {k: v for k, v in words.items() if k not in repeated} == {k: v for k, v in taken.items() if v and k not in repeated}
    assert mixed.columns == docs.columns
    assert mixing.mixed_documents(empty).count() == 0


def test_shards_are_even_in_rows_and_sources(docs, empty):
    out = sharding.sharded_documents(docs, 4).collect()
    assert collections.Counter(r.doc_id for r in out) == collections.Counter(r[0] for r in made_up())
    slots = collections.defaultdict(list)
    hot = collections.Counter()
    for r in out:
        slots[r.shard].append(r.slot)
        hot[r.shard] += r.source == "hot"
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(hot.values()) - min(hot.values()) <= 3
    assert sharding.sharded_documents(empty).count() == 0


def test_running_totals_over_buckets(spark):
    rows = [(g, i, (i * 37 % 101) / 101, i % 5) for g in ("a", None) for i in range(100)]
    df = spark.createDataFrame(rows, "g string, i int, at double, v int")
    got = {(r.g, r.i): r.total for r in ranks.running(df, ["g"], "at", ["i"], {"total": "v"}, bucket_rows=7).collect()}
    assert got == {(g, i): sum(v for h, j, b, v in rows if h == g and (b, j) < (at, i)) for g, i, at, _ in rows}


def test_digests_of_query_results(spark, data_root):
    d = f"{data_root}/odd"
    texts = {r.doc_id: r.text or "" for r in load(spark, d, "documents").collect()}
    for r in sharding.document_shards(spark, d).collect():
        assert r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) and r.size == len(texts[r.doc_id].encode()) + 1
    found = {r.doc_id: r.found["items"] for r in decontaminate.passages(
        load(spark, d, "documents"), load(spark, d, "benchmark")).collect()}
    for r in decontaminate.benchmark_passages(spark, d).collect():
        names = ",".join(sorted(map(str, found[r.doc_id])))
        assert r.items_sha256 == hashlib.sha256(names.encode()).hexdigest() and r.n_items == len(found[r.doc_id])
    for r in secrets.document_secrets(spark, d).collect():
        spans = sorted((start, number, f"{kind}:{start}:{stop}")
                       for start, number, kind, stop in secrets.spans_in(texts[r.doc_id]) if number < 3)
        assert r.base_sha256 == hashlib.sha256(",".join(name for *_, name in spans).encode()).hexdigest()
