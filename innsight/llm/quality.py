"""Quality rules: a table of thresholds compiled into one projection over text measures."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")

#: Languages whose common short words are known, and these words.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = (
    "the of and to in is that it for was on are as with be this from have or by not you "
    "le la les de des et un une que pour dans est au du sur qui "
    "der die das und ist von mit den im ein eine zu nicht auf für "
    "el los las y en del por con para una su se es al lo"
).split()


class Threshold(NamedTuple):
    """A document fails where ``share`` of ``measure`` in ``per`` lies outside ``least`` to ``most``."""

    name: str
    measure: str
    per: str | None
    least: float | None
    most: float | None


#: Rules that any text has to pass, and further ones on its make-up.
BASE_RULES = (
    Threshold("few_words", "n_words", None, 50, None),
    Threshold("repeated_words", "n_repeat_words", "n_words", None, 0.5),
)
RULES = (
    Threshold("symbols", "n_symbols", "word_chars", None, 0.1),
    Threshold("word_length", "word_chars", "n_words", 2, 15),
    Threshold("stop_words", "n_stop_words", "n_words", 0.02, None),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", None, 0.5),
)


def failures(rules: tuple[Threshold, ...], measures: Column) -> Column:
    """Names of the rules that a struct of measures breaks, in the table's order.

    Limits themselves pass. A share of nothing passes: only the word count judges empty text.
    Shares are compared by multiplying, so whole-number measures have no rounding.
    """
    broken = []
    for rule in rules:
        value, per = measures[rule.measure], measures[rule.per] if rule.per else F.lit(1)
        fails = F.lit(False)
        if rule.least is not None:
            fails = fails | (value < F.lit(rule.least) * per)
        if rule.most is not None:
            fails = fails | (value > F.lit(rule.most) * per)
        broken.append(F.when(fails, F.lit(rule.name)))
    return F.filter(F.array(*broken), lambda x: x.isNotNull())


def _given(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of ``value``, worked out once however often ``then`` uses it and wherever the optimizer moves it."""
    return F.transform(F.array(value), then)[0]


def _grams(words: Column) -> Column:
    """64-bit hashes of all three-word windows and where they start, equal ones side by side."""
    gram = lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("gram"), i.alias("at"))
    return F.when(F.size(words) >= 3, F.array_sort(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), gram))).otherwise(F.array())


def _repeated_words(grams: Column) -> Column:
    """Words that stand in a three-word window found at least twice in the text."""
    same = lambda x, k: x["gram"].eqNullSafe(F.get(grams, k)["gram"])
    repeated = F.filter(grams, lambda x, k: same(x, k - 1) | same(x, k + 1))
    places = F.transform(repeated, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))
    return F.size(F.array_distinct(F.flatten(places)))


def _measures(text: Column, words: Column, lines: Column, listed: Column) -> Column:
    measures = {
        "n_words": F.size(words), "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)), "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _given(_grams(words), _repeated_words),
        "n_stop_words": F.when(listed, F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS)))),
    }
    return F.struct(*(c.cast("long").alias(k) for k, c in measures.items()))


def judgement(text: Column, language: Column | None = None, rules: tuple[Threshold, ...] = RULES,
              base_rules: tuple[Threshold, ...] = BASE_RULES) -> Column:
    """Text measures and the names of broken rules, as one struct.

    Its fields: n_words, word_chars, n_symbols, n_lines and n_dup_lines (lines with a word),
    n_repeat_words, n_stop_words (all long), base_failures and failures (arrays of names).
    NULL text counts as empty and fails for its few words. A text whose ``language`` (a code such as
    ``en`` or ``en-GB``) has no list of stop words, or is NULL, has NULL for n_stop_words and can't fail for it;
    without a language column every text is measured against all lists.
    """
    listed = F.lit(True) if language is None else F.lower(F.split_part(language, F.lit("-"), F.lit(1))).isin(*STOP_WORD_LANGUAGES)
    parts = lambda text: F.struct(
        text.alias("text"), F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"))
    judged = lambda m: F.struct(*(m[name].alias(name) for name in MEASURES), failures(base_rules, m).alias("base_failures"),
                                failures(rules, m).alias("failures"))
    measures = _given(parts(F.coalesce(text, F.lit(""))), lambda p: _measures(p["text"], p["words"], p["lines"], listed))
    return _given(measures, judged)


def measure_and_judge(docs: DataFrame, rules: tuple[Threshold, ...] = RULES, base_rules: tuple[Threshold, ...] = BASE_RULES,
                      language: str | None = None) -> DataFrame:
    """Add the ``judgement`` of every row's text to ``docs`` as a struct ``quality``.

    ``language`` names the column with the texts' languages. Every row is judged by itself, so
    repeated rows agree. Other columns stay, but for one already called ``quality``.
    """
    known = None if language is None else F.col(language)
    return docs.withColumn("quality", judgement(F.col("text"), known, rules, base_rules))


def passes(quality: Column | None = None) -> Column:
    """Whether a judged row broke no rule at all; its judgement is in column ``quality`` if none is given."""
    judged = F.col("quality") if quality is None else quality
    return _given(judged, lambda q: F.size(q["base_failures"]) + F.size(q["failures"]) == 0)
