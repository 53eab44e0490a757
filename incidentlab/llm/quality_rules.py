"""Line-first cleaning: judge each line, drop those that fail, then reject texts that lose too much."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F

BLANKS = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"
#: Phrases of consent banners, menus and page footers.
BOILERPLATE = ("accept cookies", "all rights reserved", "click here", "enable javascript", "log in to", "privacy policy",
               "read more", "sign up for", "skip to content", "subscribe to our", "terms of use")

#: A longer line that has such a phrase is prose about it.
LONG_LINE = 200


def let(value: Column, use) -> Column:
    """Evaluate `value` once for all its places in `use(value)`."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def n_symbols(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[{SYMBOLS}]"))


def repeated_window_words(words: Column, window: int = 5) -> Column:
    """Words inside windows that occur twice or more in the text."""
    def covered(starts: Column) -> Column:
        """Each start covers words up to the next start, or a whole window."""
        reach = F.transform(starts, lambda s, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - s, F.lit(window))))
        return F.aggregate(reach, F.lit(0), lambda n, x: n + x)

    def repeats(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = let(pairs, lambda p: F.filter(p, lambda x, k: (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"])))
        starts = F.sort_array(F.transform(same, lambda x: x["i"]))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(starts, covered))

    hashed = let(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - window), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)])))
    return F.when(F.size(words) < window, 0).otherwise(let(hashed, repeats))


def line_fails(line: Column) -> Column:
    """Whether a line breaks a rule on punctuation, navigation or boilerplate.

    - punctuation: symbols or exclamation marks make up over a tenth of its characters;
    - navigation: it is a row of short entries between bars;
    - boilerplate: it is short and has a phrase of banners, menus or footers, or it says little but one word again and again.
    """
    def judge(words: Column) -> Column:
        size = F.size(words)
        marks = F.regexp_count(line, F.lit(f"[!{SYMBOLS}]"))
        return (
            (marks * 10 > F.length(line))
            | (F.size(F.filter(words, lambda w: w == "|")) * 4 > size)
            | ((F.length(line) <= LONG_LINE) & let(F.lower(line), lambda low: reduce(or_, [low.contains(phrase) for phrase in BOILERPLATE])))
            | ((size >= 10) & (F.size(F.array_distinct(words)) * 4 < size))
        )

    return let(words_of(line), judge)


def clean_lines(docs: DataFrame, most_lost: float = 0.3, min_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """Measure each text, clean it line by line, and decide whether to keep it.

    A text fails at once with fewer than `min_words` words or with over `most_repeated` percent of its
    words in repeated five-word windows. Else it is rejected if the failed lines hold more than
    `most_lost` of its characters. `cleaned` is the text without failed lines.

    A null text has no words and is rejected; repeated rows are judged each. All input columns stay,
    save that the measures replace columns of the same names.
    """
    text = F.coalesce("text", F.lit(""))
    has_word = lambda line: line.rlike("[^ \\t-\\r]")
    lines = let(F.filter(F.split(text, "\n"), has_word), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    cleaned = F.array_join(F.filter(F.split(text, "\n"), lambda line: ~has_word(line) | ~line_fails(line)), "\n")
    measures = let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_window_words(w).cast("long").alias("n_repeat_words")))
    found = docs.withColumn("_found", F.struct(
        measures.alias("words"), n_symbols(text).cast("long").alias("n_symbols"), lines.cast("long").alias("n_dup_lines"), cleaned.alias("cleaned")))
    failed = (F.col("_found.words.n_words") < min_words) | (
        100 * F.col("_found.words.n_repeat_words") > most_repeated * F.col("_found.words.n_words"))
    return found.withColumns({
        "n_words": F.col("_found.words.n_words"), "word_chars": F.col("_found.words.word_chars"),
        "n_symbols": F.col("_found.n_symbols"), "n_dup_lines": F.col("_found.n_dup_lines"),
        "n_repeat_words": F.col("_found.words.n_repeat_words"), "base_failed": failed,
        "kept": ~failed & (F.length("_found.cleaned") >= (1 - most_lost) * F.length(text)),
        "cleaned": F.col("_found.cleaned"),
    }).drop("_found")
