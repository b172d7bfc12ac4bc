"""Formatted conversations read back equal their source.

All chat turns below are made up for the tests, marks inside texts included.
"""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shoplake.llm import chat
from shoplake.sources.tables import load

SCHEMA = "conv_id bigint, turn bigint, role string, text string, stretch string, line int"
PIECES = ["\\", "#", "##", "###", "### user: ", "</turn>", "</turn>\n", "<", ": ", "\n", "word", " ", "é", "\\\\", "x:", "/turn>"]


def digests(rows):
    convs = {}
    for conv, turn, role, text, *_ in rows:
        convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    out = set()
    for conv, turns in convs.items():
        said = "".join(f"{r}\n{t}\n" for _, _, r, t in sorted(turns))
        learned = "".join(t for _, _, r, t in sorted(turns) if r == "assistant")
        out.add((conv, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                 hashlib.sha256(learned.encode()).hexdigest()))
    return out


def made_up():
    rnd = random.Random(4)
    rows = []
    for conv in range(12):
        for turn in range(rnd.choice([1, 2, 9, 60])):
            role = "system" if turn == 0 and conv % 3 else rnd.choice(["user", "assistant", "assistant"])
            text = "".join(rnd.choices(PIECES, k=rnd.choice([0, 3, 20])))
            rows.append((conv, turn, role, text, "x", 1))
    return rows + rows[:3] + [(90, 3, None, "no role", None, None), (90, None, "assistant", "no turn", None, None),
                              (90, 1, "a: b ### ", None, None, None), (None, 0, "assistant", "no conversation", None, None),
                              (91, 0, "assistant", "word " * 5000, None, None), (91, 1, "assistant", "", None, None),
                              (92, 5000, "system", "late", None, None), (92, 999, "user", "early", None, None)]


@pytest.mark.parametrize("options", [{}, {"budget": 60, "history": 15, "overhang": 10, "turns_back": 2, "stretch": 7}])
def test_turns_and_learned_texts_come_back(spark, options):
    rows = made_up()
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {(r.conv_id, r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256)
           for r in chat.conversation_digests(df, **options).collect()}
    assert got == digests(rows)
    assert chat.conversation_digests(df.where("false"), **options).collect() == []


def test_marks_never_occur_inside_texts(spark):
    rnd = random.Random(8)
    texts = ["".join(rnd.choices(PIECES, k=rnd.randrange(12))) for _ in range(2000)]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", chat.escaped(F.col("text")).alias("safe"))
    for text, safe, back in df.select("*", chat.unescaped(F.col("safe"))).collect():
        assert back == text and "###" not in safe and "</turn>" not in safe


def test_windows_repeat_system_turn_and_history_within_budget(spark):
    turns = [(1, 0, "system", "be kind")] + [(1, i, ("user", "assistant")[i % 2 == 0], f"t{i} " * 4) for i in range(1, 40)]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    found = chat.windows(df, budget=120, history=40, overhang=20, turns_back=2, stretch=16)
    size = chat.tokens(F.col("said")) + chat.MARKS
    found = sorted(chat.read_back(found).collect(), key=lambda r: r.place)
    said = []
    for i, r in enumerate(found):
        lines = r.text.split("</turn>\n")[:-1]
        assert lines[0] == "### system: be kind"
        new = [f"### {t.role}: {t.text}" for t in r.turns]
        context = lines[bool(i):r.repeated]
        assert lines[r.repeated:] == new and len(context) <= 2
        assert context == said[len(said) - len(context):]
        assert i == 0 or context
        said += new
        kept = spark.createDataFrame([(x.split(": ", 1)[1],) for x in lines], "said string")
        assert kept.agg(F.sum(size)).first()[0] <= 120
        assert r.learned == "".join(t.text for t in r.turns if t.role == "assistant")
    assert len(said) == 40 and len(found) > 5


def test_all_conversations_come_back(spark, data_root):
    for sf in ("sf0.01", "odd"):
        df = load(spark, f"{data_root}/{sf}", "conversations").select("conv_id", "turn", "role", "text")
        got = {(r.conv_id, r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256)
               for r in chat.conversation_digests(df).collect()}
        assert got == digests(map(tuple, df.collect()))
