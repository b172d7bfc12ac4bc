"""Format conversations as training text in windows of limited length.

Running sums of turn tokens cut a conversation into spans of whole turns.  Each
span becomes a window: the system turn and the last turns before the span are
repeated for context, then the span's own turns follow.  The loss covers the
assistant's texts among the latter only, so each is learned once.

A turn reads ``### role: text</turn>`` and a line break.  A backslash is put
into marks that occur inside texts, and doubled where it occurs itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens of a window, and how many of them repeated turns may take.
BUDGET, HISTORY = 2048, 256
#: Turns that are repeated at most.
TURNS_BACK = 4
#: A span's last turn may stick out by so many tokens.
OVERHANG = 256
#: Turn numbers that are handled together; a longer conversation is split.
STRETCH = 1000
#: Tokens that marks and role add to a turn.
MARKS = 8

OPEN, COLON, CLOSE = "### ", ": ", "</turn>\n"


def tokens(text: Column) -> Column:
    """An estimate of the tokens: pieces of up to five letters or three
    digits, and single signs."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}]{1,5}|\p{N}{1,3}|[^\s\p{L}\p{M}\p{N}]"))


def escaped(text: Column) -> Column:
    """The text with a backslash after everything that would begin a mark."""
    return F.regexp_replace(text, r"\\|#(?=##)|<(?=/turn>)", r"$0\\")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, turns_back: int = TURNS_BACK,
            overhang: int = OVERHANG, stretch: int = STRETCH, count: Callable[[Column], Column] = tokens) -> DataFrame:
    """The windows of ``turns (conv_id, turn, role, text)``.

    Returns ``conv_id``; ``place``, which orders a conversation's windows;
    ``text``; ``repeated``, the number of repeated turns at its head; and
    ``loss``, the spans of characters (``start``, ``stop`` exclusive) to learn.

    A window has at most ``budget`` tokens, save where a single turn, or a
    system turn of over half the budget, needs more; texts are never cut.  The
    first system turn stands at the head of every later window.  Turns are in
    order of ``turn`` (NULL first), role and text; repeated rows are turns of
    their own.  NULL roles and texts count as empty, a NULL ``conv_id`` is a
    conversation like any other, and other columns are ignored.  Long
    conversations are handled in stretches of turn numbers, each in a task.
    """
    rows = _lines(turns, stretch, count)
    part = Window.partitionBy("conv", "stretch")
    order = part.orderBy(F.col("kind") != "system", "turn", "role", "said")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    room = F.coalesce(F.max(F.when(F.col("role") == "system", F.col("size"))).over(part), F.lit(0))
    cut = (_with_context(rows, stretch, turns_back)
           .withColumn("n", F.row_number().over(order))
           .withColumn("at", F.coalesce(F.sum("size").over(before), F.lit(0)))
           .withColumn("system", F.first(F.when(F.col("role") == "system", F.col("line")), ignorenulls=True).over(before))
           .withColumn("cell", F.greatest(F.lit(budget // 4), F.lit(budget - history - overhang) - room))
           .withColumn("span", _span(overhang)))

    # a turn serves its own span and those that begin soon after it
    uses = [F.when(F.col("kind") == "own", F.struct("span", F.lit(True).alias("own")))]
    last = F.col("span")
    for k in range(1, turns_back + 1):
        later = F.lead("span", k).over(order)
        near = F.lead("at", k).over(order) - F.col("at") <= history
        uses.append(F.when(later.isNotNull() & ~later.eqNullSafe(last) & near, F.struct(later.alias("span"), F.lit(False).alias("own"))))
        last = later
    heads = (F.col("kind") == "system") | (F.col("role") == "system") & (
        F.col("system").isNull() | (F.col("system") == F.col("line")))
    placed = (cut.withColumn("uses", F.array(*uses))
              .select("*", F.explode(F.filter("uses", lambda u: u.isNotNull() & (u["own"] | ~heads))).alias("use")))

    line = F.struct("n", "use.own", (F.col("use.own") & (F.col("role") == "assistant")).alias("learn"), "start", "line")
    gathered = (placed.groupBy("conv", "stretch", "use.span")
                .agg(F.array_sort(F.collect_list(line)).alias("lines"),
                     F.min_by("system", F.when(F.col("use.own"), F.col("n"))).alias("system")))
    head = F.coalesce("system", F.lit(""))
    return gathered.select(
        "conv.conv_id", F.struct("stretch", "span.cell", "span.alone").alias("place"),
        F.concat(head, F.array_join(F.transform("lines", lambda t: t["line"]), "")).alias("text"),
        (F.size(F.filter("lines", lambda t: ~t["own"])) + F.col("system").isNotNull().cast("int")).alias("repeated"),
        _learned_spans(F.col("lines"), F.char_length(head)).alias("loss"))


def _lines(turns: DataFrame, stretch: int, count: Callable[[Column], Column]) -> DataFrame:
    """The turns as marked lines; the text begins ``start`` characters in."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    name = F.replace(escaped(role), F.lit(COLON), F.lit(":\\ "))
    return (turns.select(F.struct("conv_id").alias("conv"), F.floor(F.col("turn") / stretch).alias("stretch"), "turn",
                         role.alias("role"), text.alias("said"), F.concat(F.lit(OPEN), name, F.lit(COLON)).alias("head"))
            .select("conv", "stretch", "turn", "role", "said", (count(F.col("said")) + MARKS).cast("long").alias("size"),
                    F.char_length("head").alias("start"),
                    F.concat("head", escaped(F.col("said")), F.lit(CLOSE)).alias("line"), F.lit("own").alias("kind")))


def _with_context(rows: DataFrame, stretch: int, turns_back: int) -> DataFrame:
    """``rows`` and what a stretch needs of earlier ones: the turns just before
    it, and the conversation's first system turn."""
    carried = (rows.where(F.col("turn") >= (F.col("stretch") + 1) * stretch - turns_back)
               .withColumns({"stretch": F.col("stretch") + 1, "kind": F.lit("before")}))
    systems = (rows.where("role = 'system'").groupBy("conv")
               .agg(F.min(F.struct("turn", "role", "said", "size", "start", "line", "stretch")).alias("s")))
    later = F.col("stretch").isNotNull() & (F.col("s.stretch").isNull() | (F.col("s.stretch") < F.col("stretch")))
    heads = (rows.select("conv", "stretch").distinct().join(systems, "conv").where(later)
             .select("conv", "stretch", "s.turn", "s.role", "s.said", "s.size", "s.start", "s.line",
                     F.lit("system").alias("kind")))
    return rows.unionByName(carried).unionByName(heads)


def _span(overhang: int) -> Column:
    """The cell of the running sum in which an own turn begins.  A turn that
    sticks out of it by more than ``overhang`` has a span to itself."""
    cell = F.floor(F.col("at") / F.col("cell"))
    out = F.col("at") + F.col("size") - (cell + 1) * F.col("cell")
    return F.when(F.col("kind") == "own", F.struct(cell.alias("cell"), (out > overhang).alias("alone")))


def _learned_spans(lines: Column, start: Column) -> Column:
    """Where the texts to learn stand once the lines are joined."""
    def step(state: Column, line: Column) -> Column:
        end = state["at"] + F.char_length(line["line"])
        span = F.struct((state["at"] + line["start"]).alias("start"), (end - len(CLOSE)).alias("stop"))
        return F.struct(end.alias("at"), F.when(line["learn"], F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))
    none = F.array().cast("array<struct<start: int, stop: int>>")
    return F.aggregate(lines, F.struct(start.alias("at"), none.alias("spans")), step)["spans"]


def read_back(formatted: DataFrame) -> DataFrame:
    """``windows`` with the new turns of each (``turns``: role and text) and
    all text under its loss (``learned``), both read from ``text``."""
    def turn(line: Column) -> Column:
        colon = F.instr(line, COLON)
        return F.struct(unescaped(F.substring(line, len(OPEN) + 1, colon - len(OPEN) - 1)).alias("role"),
                        unescaped(F.substring(line, colon + len(COLON), F.char_length(line))).alias("text"))
    lines = F.split("text", CLOSE)
    new = F.slice(lines, F.col("repeated") + 1, F.size(lines) - 1 - F.col("repeated"))
    learned = F.transform("loss", lambda s: unescaped(F.substring("text", s["start"] + 1, s["stop"] - s["start"])))
    return formatted.select("*", F.transform(new, turn).alias("turns"), F.array_join(learned, "").alias("learned"))


def conversation_digests(turns: DataFrame, **options) -> DataFrame:
    """What the windows of each conversation hold, read back from their text.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break,
    text and line break of every turn), ``loss_chars`` and ``loss_sha256`` (of
    all learned text) and ``formatted_chars``, for comparison with the source.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = read_back(windows(turns, **options)).select(
        "conv_id", F.size("turns").alias("n"), F.char_length("text").alias("chars"),
        F.struct("place", said.alias("said"), "learned").alias("part"))
    whole = parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                         F.array_sort(F.collect_list("part")).alias("parts"))
    learned = F.array_join("parts.learned", "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
                        F.char_length(learned).cast("long").alias("loss_chars"),
                        F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
