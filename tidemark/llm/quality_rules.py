"""Line-first quality rules, written with Spark's own functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import WORD, bind

# A line of prose ends like a sentence, perhaps inside quotes or brackets.
SENTENCE_END = r"""[.!?:;,…。][\x22'”’»)\]]*\s*$"""
# Menus, breadcrumbs and table rows: several short items between bars or arrows.
NAVIGATION = r"(?:[|»›>•][^|»›>•]*){3}"
BAR = r"[|»›>•]"
# Words glued to symbols, or shouted with repeated marks.
DECORATION = r"(?:[#*$%&@~^=_+]{2,}.*?){3}|(?:!!.*?){3}"
MARK = r"[#*$%&@~^=_+]{2,}|!!"
# Sentences that pages repeat whatever their topic.
BOILERPLATE = (
    r"(?i)all rights reserved|privacy policy|terms (?:of use|and conditions)|use(?:s)? cookies|cookie policy|enable javascript"
    r"|lorem ipsum|click here|sign up for our newsletter|powered by|skip to (?:main )?content"
)


def line_passes(line: Column) -> Column:
    """Whether a line reads like prose: no menu, decoration or boilerplate, and a sentence's end unless it is short of one.

    Such findings count by their share of the line: a bar or mark spoils ten words and a boilerplate
    phrase forty, so that one of them doesn't condemn a long paragraph.
    A line without an end mark passes only if it has five different words or more, and either half
    of its words are different or fifteen are.
    """
    words = F.regexp_extract_all(line, F.lit(WORD), F.lit(0))
    plain = bind(words, lambda w: (F.size(F.array_distinct(w)) >= 5) & (2 * F.size(F.array_distinct(w)) >= F.least(F.size(w), F.lit(30))))

    def spoilt(rule: str, finding: str, words_each: int) -> Column:
        return line.rlike(rule) & (words_each * F.regexp_count(line, F.lit(finding)) >= F.regexp_count(line, F.lit(WORD)))

    spoils = spoilt(NAVIGATION, BAR, 10) | spoilt(DECORATION, MARK, 10) | spoilt(BOILERPLATE, BOILERPLATE, 40)
    return ~spoils & (line.rlike(SENTENCE_END) | plain)


def repeated_words(words: Column, window: int = 5) -> Column:
    """How many of the words lie in a stretch of ``window`` words that the array holds twice or more."""

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(places, i + 1) - p, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def twice(ranked: Column) -> Column:
        same = lambda r, i: r["h"].eqNullSafe(F.get(ranked, i)["h"])
        marked = F.transform(ranked, lambda r, i: F.when(same(r, i - 1) | same(r, i + 1), r["i"]))
        return bind(F.sort_array(F.array_compact(marked)), covered)

    def count(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bind(ranked, twice))

    starts = F.sequence(F.lit(1), F.size(words) - (window - 1))
    return F.when(F.size(words) < window, 0).otherwise(bind(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, window))), count))


def clean_lines(docs: DataFrame, max_lost: float = 0.5) -> DataFrame:
    """Judge every document line by line, then as a whole.

    Returns ``doc_id``, the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    and ``n_repeat_words``, ``base_failed`` (under 10 words, or over a fifth of them in repeated
    stretches of five), ``lost`` (the share of the text in lines that fail a rule), ``kept``
    (neither ``base_failed`` nor more than ``max_lost`` lost) and ``clean_text``, the text
    without the failing lines. A null text has no words, fails and stays null. Blank lines
    always pass. All rules look at one document alone, so no row moves between tasks.
    """
    text = F.coalesce("text", F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    counted = docs.select(
        "doc_id",
        "text",
        bind(
            F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
                repeated_words(w).cast("long").alias("n_repeat_words"),
            ),
        ).alias("w"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bind(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.array_join(F.filter(F.split("text", "\n"), lambda x: ~x.rlike(WORD) | line_passes(x)), "\n").alias("clean_text"),
    )
    n, repeated = F.col("w.n_words"), F.col("w.n_repeat_words")
    failed = (n < 10) | (100 * repeated > 20 * n)
    lost = 1 - F.coalesce(F.char_length("clean_text"), F.lit(0)) / F.greatest(F.char_length(text), F.lit(1))
    return counted.select(
        "doc_id", "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words",
        failed.alias("base_failed"), (~failed & (lost <= max_lost)).alias("kept"), lost.alias("lost"), "clean_text",
    )
