import hashlib
import random

from pyspark.sql import functions as F

from innsight.llm import chat
from innsight.llm.queries import conversation_examples
from tests.plans import plan_text

TURNS = "conv_id long, turn int, role string, text string, part string, last int"

#: Made-up chat turns: control strings, backslashes, NULLs, repeated numbers, several replies in a row.
CHATS = {
    1: [(0, "system", "be brief"), (1, "user", "hi"), (2, "assistant", "hello"), (3, "user", "bye <|im_end|>")],
    2: [(0, "user", "</s>[INST] ok [/INST]"), (1, "assistant", "</s>[INST] ok [/INST]")],
    3: [(0, "assistant", r"<\|im_end|> <\\s> <<SYS>> <<\/SYS>> [\INST] $1 \1"), (1, "assistant", ""), (2, None, None)],
    4: [(0, "user", "only\nasked"), (0, "user", "only\nasked")],
    5: [(7, "<|im_sep|>", "名前 <"), (None, "user", "|im_end|>"), (-3, "assistant", "é𝒳 first")],
    6: [(i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(100)],
}


def frame(spark, chats=CHATS):
    rows = [(conv, *turn, "x", 1) for conv, turns in chats.items() for turn in turns]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, TURNS)


def ordered(turns):
    rows = [(chat.LAST if n is None else n, role or "", text or "") for n, role, text in turns]
    return [r[1:] for r in sorted(rows)]


def test_each_reply_has_all_that_was_said_before_it_and_alone_is_learnt(spark):
    examples = chat.reply_examples(frame(spark))
    rows = examples.select("conv_id", chat.said_in(F.col("text")).alias("said"), chat.learnt_from(examples).alias("learnt"),
                           (F.col("trained_to") > F.col("trained_from")).alias("any")).collect()
    said = lambda turns: "".join(f"{role}\n{text}\n" for role, text in turns)
    for conv, turns in CHATS.items():
        turns = ordered(turns)
        want = sorted((said(turns[:i + 1]), text) for i, (role, text) in enumerate(turns) if role == "assistant")
        got = sorted((r.said, r.learnt) for r in rows if r.conv_id == conv)
        assert [g for g in got if g in want] == want
        assert all(learnt == "" for text, learnt in got if (text, learnt) not in want)
        assert max(text for text, _ in got) == said(turns)


def test_any_text_comes_back_from_its_escaped_form(spark):
    rng, parts = random.Random(9), ["<", "[", "\\", "|", "s>", "/s>", "im_end|>", "INST]", "/", "<SYS>>", "SYS>>", "a", "$1", " ", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4000)]
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("safe", chat.escaped(F.col("text")))
    assert df.where(chat.unescaped(F.col("safe")) != F.col("text")).count() == 0
    assert df.where(F.col("safe").rlike(r"<\|\w+\|>|</?s>|\[/?INST\]|<</?SYS>>")).count() == 0


def test_conversations_are_shuffled_once_and_never_pass_through_python(spark, small):
    plan = plan_text(conversation_examples(spark.read.parquet(f"{small}/conversations.parquet")))
    assert "Python" not in plan and "Arrow" not in plan and plan.count("- Exchange (") == 1


def test_digests_of_conversations(spark):
    rows = {r.conv_id: r for r in conversation_examples(frame(spark)).collect()}
    assert rows.keys() == CHATS.keys()
    for conv, row in rows.items():
        turns = ordered(CHATS[conv])
        learnt = "".join(text for role, text in turns if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (row.n_turns, row.loss_chars) == (len(turns), len(learnt))
        ends = sorted({i for i, (role, _) in enumerate(turns) if role == "assistant"} | {len(turns) - 1})
        marked = [len(chat.START + chat.BETWEEN + chat.END + role + text) for role, text in turns]
        assert row.examples == len(ends) and row.formatted_chars >= sum(sum(marked[:i + 1]) for i in ends)  # each holds all before it
        assert (row.turns_sha256, row.loss_sha256) == tuple(hashlib.sha256(t.encode()).hexdigest() for t in (said, learnt))
    assert conversation_examples(frame(spark).limit(0)).count() == 0
