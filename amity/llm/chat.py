"""Chat conversations as training text, cut into windows of a token budget.

Turns are written as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Inside texts, every
``<|`` gets a backslash in between, so a text can't forge a marker, and reading removes it again.

Prefix sums of the turns' tokens place the windows: each holds whole turns that end within the same stretch. A
stretch is as long as the free budget less the conversation's longest turn, so a window overruns only if a single
turn does. Turns of over half the free budget have a window of their own. Every window starts
with the system turn and repeats at most ``history`` tokens of the turns just before it. Losses count
for assistant texts only, and only where they stand for the first time.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2048
HISTORY = 256
TURN_TOKENS = 4
"""Tokens that the markers and the role of a turn take."""

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """One more backslash between each < and | that only backslashes part."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
"""Scripts that don't part words with spaces: Thai, Lao, Burmese, Khmer, Japanese syllables and Chinese characters."""
TOKEN = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED}]]{{1,6}}+|[{_UNSPACED}]|[^\s\p{{L}}\p{{N}}]"


def _tokens(text: Column) -> Column:
    """An estimate for any tokenizer: every six letters of a word, every symbol, and every letter of unspaced scripts."""
    return F.regexp_count(text, F.lit(TOKEN)) + TURN_TOKENS


def _placed(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Turns with ``window`` (from 1; 0 for the system turn), ``windows`` and ``to_end``.

    ``to_end`` is the number of tokens from the turn's start to its window's end.
    """
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy("turn", "role", "text")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    system = F.col("is_system")
    turns = (turns.withColumn("number", F.row_number().over(ordered))
             .withColumn("is_system", (F.col("number") == 1) & (F.col("role") == "system"))
             .withColumn("tokens", _tokens(F.col("text"))))
    free = F.lit(budget - history) - F.max(F.when(system, F.col("tokens")).otherwise(0)).over(whole)
    turns = (turns.withColumn("half", F.greatest(F.lit(1), F.floor(free / 2)))
             .withColumn("own", F.when(system, 0).otherwise(F.col("tokens")))
             .withColumn("free", F.greatest(F.col("half"), free - F.max(
                 F.when(F.col("own") <= F.col("half"), F.col("own")).otherwise(0)).over(whole)))
             .withColumn("end", F.sum("own").over(running))
             .withColumn("long", ((F.col("own") > F.col("half"))).cast("int"))
             # A turn longer than half the budget stands apart from the turns on both sides.
             .withColumn("stretch", F.when(~system, F.struct(
                 F.floor((F.col("end") - 1) / F.col("free")),
                 2 * F.sum("long").over(running) - F.col("long")))))
    begins = ~system & ~F.col("stretch").eqNullSafe(F.lag("stretch").over(ordered))
    turns = turns.withColumn("begins", begins.cast("int")).withColumn("window", F.sum("begins").over(running))
    return (turns.withColumn("windows", F.greatest(F.lit(1), F.max("window").over(whole)))
            .withColumn("to_end", F.max("end").over(Window.partitionBy("conv_id", "window"))
                        - F.col("end") + F.col("own")))


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """``conv_id, window, text, loss, n_repeated``: the training texts of ``turns`` (``conv_id, turn, role, text``).

    ``loss`` lists the code-point spans (end exclusive) that count for the loss; ``n_repeated`` is the number
    of turns at the start of ``text`` that an earlier window had already.

    Turns stand in order of ``turn``, ties by role and text; repeated rows are turns of their own. Null texts
    and roles are empty, and rows without a conv_id form one conversation. Other
    columns are ignored; an empty table gives no text.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    copy = lambda window, again: F.struct(window.cast("long").alias("window"), again.alias("again"))
    w, last = F.col("window"), F.col("windows")
    own = F.array(copy(w, F.lit(False)))
    repeated = F.array(copy(w, F.lit(False)), copy(w + 1, F.lit(True)))
    everywhere = F.transform(F.sequence(F.lit(1).cast("long"), last), lambda k: copy(k, k > 1))
    copies = (F.when(F.col("is_system"), everywhere)
              .when((w < last) & (F.col("to_end") <= history), repeated).otherwise(own))
    # Roles are percent-encoded, so that one with a newline or marker still reads back.
    head = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    placed = (_placed(rows, budget, history)
              .select("conv_id", "number", "role", head.alias("head"), escape(F.col("text")).alias("body"),
                      F.explode(copies).alias("c"))
              .select("conv_id", "number", "head", "body", "c.*",
                      ((F.col("role") == "assistant") & ~F.col("c.again")).alias("target"))
              .withColumn("piece", F.concat("head", "body", F.lit(END))))
    stop = F.sum(F.length("piece")).over(Window.partitionBy("conv_id", "window").orderBy("number"))
    end = stop - len(END)
    placed = placed.withColumn("end", end).withColumn("start", F.col("end") - F.length("body"))
    turn = F.struct("number", "piece", "again", "target", "start", "end")
    return (placed.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", "window",
                    F.array_join(F.transform("turns", lambda t: t.piece), "").alias("text"),
                    F.transform(F.filter("turns", lambda t: t.target),
                                lambda t: F.struct(t.start.alias("start"), t.end.alias("end"))).alias("loss"),
                    F.size(F.filter("turns", lambda t: t.again)).alias("n_repeated")))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``conv_id, n_turns, turns, loss_text, formatted_chars``: conversations read back from their training texts.

    ``turns`` is the role, a newline, the text and a newline of each turn in order, repeats left out;
    ``loss_text`` joins the texts that count for the loss. Both are unescaped.
    """
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substr(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))
        return F.concat(F.url_decode(role), F.lit("\n"), unescape(text), F.lit("\n"))

    parts = F.split("text", r"<\|im_start\|>")
    new = F.slice(parts, F.col("n_repeated") + 2, F.size(parts))
    masked = F.transform("loss", lambda s: unescape(F.substr("text", s.start + 1, s.end - s.start)))
    windows = formatted.select(
        "conv_id", "window", F.size(new).alias("n"), F.array_join(F.transform(new, turn), "").alias("turns"),
        F.array_join(masked, "").alias("loss_text"), F.length("text").alias("chars"))
    joined = lambda name: F.array_join(F.transform("all", lambda x: x[name]), "").alias(name)
    return (windows.groupBy("conv_id")
            .agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                 F.sort_array(F.collect_list(F.struct("window", "turns", "loss_text"))).alias("all"))
            .select("conv_id", "n_turns", joined("turns"), joined("loss_text"), "formatted_chars"))
