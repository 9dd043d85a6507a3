import re

from innsight.llm.quality import STOP_WORDS, Threshold, measure_and_judge, passes
from tests.llm.conftest import ODD_ROWS


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len({k for i, g in enumerate(grams) if grams.count(g) > 1 for k in (i, i + 1, i + 2)}),
            "n_stop_words": sum(w.lower() in STOP_WORDS for w in words)}


def test_measures_equal_plain_counts(spark, odd_docs, no_docs):
    texts = ["a a a a", "a b c a b c", "x\n x\nx\n\n \nx", "# & <b>|*$%", "𝒳𝒴 é é \x0b\x0c end", "The THE le Der los"]
    docs = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = odd_docs.where("doc_id is null or doc_id <> 9").unionByName(docs, allowMissingColumns=True)
    known = {i: t for i, t, _ in ODD_ROWS} | {100 + i: t for i, t in enumerate(texts)}
    rows = measure_and_judge(docs).collect()
    assert len(rows) == len(ODD_ROWS) - 1 + len(texts) and rows[0].part in (1, None)
    for row in rows:
        found = row.quality.asDict()
        assert {k: found[k] for k in measures("")} == measures(known[row.doc_id]), known[row.doc_id]
    assert measure_and_judge(no_docs).count() == 0


def test_limits_pass_and_failures_are_named(spark):
    good = " ".join(f"the word{i}" for i in range(25))
    docs = spark.createDataFrame([(1, good), (2, good[:-7]), (3, good + " ####" * 20), (4, None)],
                                 "doc_id long, quality string").withColumnRenamed("quality", "text")
    rows = {r.doc_id: r for r in measure_and_judge(docs).withColumn("kept", passes()).collect()}
    assert {k: r.kept for k, r in rows.items()} == {1: True, 2: False, 3: False, 4: False}
    assert rows[2].quality.base_failures == ["few_words"] and "symbols" in rows[3].quality.failures
    only = (Threshold("few", "n_words", None, 3, None),)
    assert measure_and_judge(docs, only, ()).where(passes()).count() == 3


def test_stop_words_count_only_where_the_language_has_a_list(spark):
    russian = " ".join(f"слово{i}" for i in range(60))
    docs = spark.createDataFrame([(1, russian, "ru"), (2, russian, "en-GB"), (3, russian, None), (4, russian, "DE")],
                                 "doc_id long, text string, lang string")
    rows = {r.doc_id: r.quality for r in measure_and_judge(docs, language="lang").collect()}
    assert {k: q.failures for k, q in rows.items()} == {1: [], 2: ["stop_words"], 3: [], 4: ["stop_words"]}
    assert (rows[1].n_stop_words, rows[2].n_stop_words) == (None, 0)
