"""Heuristic quality rules, applied as a cascade that stops at the first rejection.

The rules are joined in the order that rejects most per second of computing,
measured on a small sample, so most bad texts never reach the costly rules.  The
order changes the run time only: a text is kept when no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.columns import BLANK_CLASS, computed_once, let, word_list
from modelyard.llm.storage import stored
from modelyard.sources.tables import read_table

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5


def word_hashes(text: Column) -> Column:
    return F.transform(word_list(text), lambda word: F.xxhash64(word))


def _window_hashes(words: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                       lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))


def _covered_words(windows: Column) -> Column:
    """How many words lie in windows that occur more than once, given the hash of every window."""
    located = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(order: Column) -> Column:
        same = lambda x, i: (F.get(order, i - 1)["h"] == x["h"]) | (F.get(order, i + 1)["h"] == x["h"])
        repeated = F.filter(order, lambda x, i: F.coalesce(same(x, i), F.lit(False)))
        return F.array_sort(F.transform(repeated, lambda x: x["i"]))

    def covered(start: Column) -> Column:
        steps = F.transform(start, lambda s, i: F.least(F.coalesce(F.get(start, i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return let(let(located, starts), covered)


def repeated_words(words: Column) -> Column:
    """Number of words inside 5-word windows found twice or more; ``words`` are hashes in text order."""
    counted = let(F.when(F.size(words) >= WINDOW, _window_hashes(words)).otherwise(F.array().cast("array<bigint>")),
                  lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered_words(w)))
    return counted.cast("bigint")


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(f"[^{BLANK_CLASS}]"))
    return let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("bigint")


def symbols(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SYMBOLS)).cast("bigint")


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets the text and the hashes of its words and is true for a text to drop."""

    name: str
    rejects: Callable[[Column, Column], Column]


def _share_of_words(count: Callable[[Column, Column], Column], most: float) -> Callable[[Column, Column], Column]:
    return lambda text, words: count(text, words) > most * F.size(words)


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _echoes(words: Column) -> Column:
    """Words that equal the word before them."""
    return F.size(F.filter(words, lambda word, i: F.coalesce(word == F.get(words, i - 1), F.lit(False))))


SHORT = Rule("fewer than 10 words", lambda text, words: F.size(words) < 10)
REPETITIVE = Rule("over 20% of words in repeated passages",
                  _share_of_words(lambda text, words: repeated_words(words), 0.2))
RULES = (
    SHORT,
    Rule("a symbol on every tenth word", _share_of_words(lambda text, words: symbols(text), 0.1)),
    Rule("over 30% capital letters", lambda text, words: _count(text, r"\p{Lu}") > 0.3 * _count(text, r"\p{L}")),
    Rule("over 30% of words echo the word before", _share_of_words(lambda text, words: _echoes(words), 0.3)),
    Rule("over 30% of lines repeated",
         lambda text, words: repeated_lines(text) > 0.3 * F.regexp_count(text, F.lit(r"[^\n]+"))),
    REPETITIVE,
)


def by_rejections_per_second(docs: DataFrame, rules: tuple[Rule, ...], text_col: str = "text",
                             sample_rows: int = 2000) -> list[Rule]:
    """The rules ordered by how many texts each rejects per second, measured on about ``sample_rows`` rows."""
    texts = docs.select(F.col(text_col).alias("text"))
    sample = stored(texts.sample(min(1.0, sample_rows / max(1, docs.count())), seed=0), "rule-sample")
    sample = computed_once(sample, words=word_hashes(F.col("text"))).cache()
    sample.count()

    def timed(figure: Column) -> tuple[int, float]:
        start = time.perf_counter()
        return sample.select(figure).first()[0], time.perf_counter() - start

    _, job_start = timed(F.count_if(F.size("words") < 0))
    rates = {}
    for rule in rules:
        rejected, seconds = timed(F.count_if(rule.rejects(F.col("text"), F.col("words"))))
        rates[rule.name] = rejected / max(seconds - job_start, 1e-3)
    sample.unpersist()
    return sorted(rules, key=lambda rule: -rates[rule.name])


def passes(rules: list[Rule], text: Column, words: Column) -> Column:
    """True when no rule rejects the text; later rules are not computed once one has rejected it."""
    return reduce(lambda rest, rule: F.when(F.coalesce(rule.rejects(text, words), F.lit(False)), False).otherwise(rest),
                  reversed(rules), F.lit(True))


def drop_low_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """The rows whose text no rule rejects, with the columns of ``docs``.

    A null or empty text has no words and is rejected as too short; an empty
    table stays empty.  Repeated rows are judged alike.
    """
    ordered = by_rejections_per_second(docs, rules, text_col)
    rows = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"))
    rows = computed_once(rows, words=word_hashes(F.col("text")))
    return rows.where(passes(ordered, F.col("text"), F.col("words"))).select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of every document and whether it is kept.

    ``base_failed`` marks texts of fewer than 10 words and those with over 20%
    of their words in repeated passages; the other rules decide on the rest.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    others = tuple(rule for rule in RULES if rule not in (SHORT, REPETITIVE))
    ordered = by_rejections_per_second(docs, others)
    text, words = F.col("text"), F.col("words")
    rows = computed_once(docs, words=word_hashes(text))
    rows = computed_once(rows, n_words=F.size(words).cast("bigint"), n_repeat_words=repeated_words(words))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    blanks = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(f"[{BLANK_CLASS}]"))
    return rows.select(
        "doc_id", "n_words", (F.coalesce(F.char_length(text), F.lit(0)) - blanks).cast("bigint").alias("word_chars"),
        symbols(text).alias("n_symbols"), repeated_lines(text).alias("n_dup_lines"), "n_repeat_words",
        failed.alias("base_failed"), F.when(failed, False).otherwise(passes(ordered, text, words)).alias("kept"))
