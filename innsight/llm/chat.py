"""Chat turns as training examples: one for each reply, after everything said before it.

Every turn is written with marks around it. Where a text holds a mark, or another string that
tokenizers take for one, a backslash keeps it apart; strings that have backslashes there get
one more, so that texts can be read back as they were.

An example repeats all that was said before its reply, so the examples of a conversation grow with
the square of its length. They are rows of their own and never held together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST = 1 << 62  # stands for a missing turn number
START, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What follows the first sign and any backslashes of a control string.
_TAIL = r"(\|[A-Za-z0-9_]+\|>|/?s>|</?SYS>>|/?INST\])"


def escaped(text: Column) -> Column:
    """``text`` with one more backslash in each control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAIL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAIL, "$1$2$3")


def reply_examples(turns: DataFrame, reply: str = "assistant") -> DataFrame:
    """Training examples of ``turns`` (conv_id, turn, role, text): one row for each turn of the role ``reply``.

    Columns: conv_id, turns (how many the conversation has), last (place of the last turn that the example holds),
    text (all marked turns up to there) and trained_from, trained_to (code points of ``text`` to learn from: the
    reply alone). A conversation that ends without a reply has a row for its whole text too, with
    nothing to learn, so no turn is lost.

    Turns are ordered by number, those without one last, then by role and text. A NULL role or
    text is empty, repeated rows are turns of their own, other columns are left out.
    """
    role, text = (escaped(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    number = F.coalesce(F.col("turn").cast("long"), F.lit(LAST))
    marked = F.struct(number.alias("turn"), role.alias("role"), text.alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(marked)).alias("_turns"))
    said = lambda t: F.concat(F.lit(START), t["role"], F.lit(BETWEEN), t["text"], F.lit(END))
    is_reply = lambda t: t["role"] == escaped(F.lit(reply))
    place = lambda t, i: F.struct((i + 1).alias("last"), is_reply(t).alias("reply"), F.when(is_reply(t), F.length(t["text"])).otherwise(0).alias("learnt"))
    ends = F.filter(F.transform("_turns", place), lambda e: e["reply"] | (e["last"] == F.size("_turns")))
    shown = whole.select("conv_id", F.transform("_turns", said).alias("_said"), F.explode(ends).alias("_end"))
    shown = shown.select("conv_id", F.size("_said").alias("turns"), "_end.last", F.array_join(F.slice("_said", F.lit(1), F.col("_end.last")), "").alias("text"),
                         F.col("_end.learnt").alias("_learnt"))
    to = F.length("text") - len(END)
    return shown.select("conv_id", "turns", "last", "text", (to - F.col("_learnt")).alias("trained_from"), to.alias("trained_to"))


def said_in(text: Column) -> Column:
    """What a text of marked turns says: role, line feed, text and line feed of each turn."""
    for mark, sign in ((START, ""), (BETWEEN, "\n"), (END, "\n")):
        text = F.replace(text, F.lit(mark), F.lit(sign))
    return unescaped(text)


def learnt_from(examples: DataFrame) -> Column:
    """The text of an example to learn from, as it was said."""
    return unescaped(F.substring("text", F.col("trained_from") + 1, F.col("trained_to") - F.col("trained_from")))
