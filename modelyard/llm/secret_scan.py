"""Scan for credentials: known forms, and random-looking strings found by their entropy.

Spans are counted in characters from 0, the end exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.columns import computed_once, let
from modelyard.sources.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "entropy")

# Strings long enough to be a key.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
ENTROPY_WINDOW = 20
# Windows are measured in pieces of so many, since finding a character takes longer the further back it stands.
WINDOWS_PER_PIECE = 64
# Bits per character above which a window of a character class looks random.
HEX_BITS, MIXED_BITS = 3.0, 3.8
# Not secrets: documentation keys, and strings of digits and marks.
ALLOWED = "EXAMPLE(KEY)?$|^[0-9+/_=-]+$"
# Parts between slashes that say nothing of the rest: placeholders, UUIDs, and words and numbers, also joined.
WORD = "(?:[A-Z]?[a-z]*(?:[A-Z][a-z]+)*[0-9]{0,4}|[A-Z]+|[0-9]+)"
ALLOWED_PART = (r"(?<![^/])(?:[^/]*(?i:example|sample|dummy|placeholder|x{6})[^/]*"
                rf"|(?i:[0-9a-f]{{8}}(?:-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}})|{WORD}(?:[_-]{WORD})*)(?:/|$)")

SPANS = "array<struct<start:int,kind:int,end:int>>"


def _none() -> Column:
    return F.array().cast(SPANS)


def match_spans(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0) -> Column:
    """Spans of the pattern's matches whose ``group`` has at least ``least`` characters.

    The lengths of the matches and of the text between them give the places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    sizes = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"),
                         F.transform(found, F.char_length).alias("size"),
                         F.transform(groups, F.char_length).alias("group"))
    start = F.struct(F.lit(0).alias("at"), _none().alias("spans"))

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + match["gap"]
        end = begin + F.coalesce(match["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        spans = F.when(match["group"] >= least, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(sizes, start, step, lambda state: state["spans"])


def highest_entropy(string: Column) -> Column:
    """The largest Shannon entropy, in bits per character, of any window of the string.

    Long strings are taken in pieces that overlap by less than a window, so each window lies in one of them.
    """
    begins = F.sequence(F.lit(1), F.greatest(F.char_length(string) - ENTROPY_WINDOW + 1, F.lit(1)), F.lit(WINDOWS_PER_PIECE))
    return F.array_max(F.transform(begins, lambda at: let(
        F.substr(string, at, F.lit(WINDOWS_PER_PIECE + ENTROPY_WINDOW - 1)), _entropy_of_piece)))


def _entropy_of_piece(string: Column) -> Column:
    """The largest entropy of any window of a short string.

    With ``c`` the count of each character, a window of ``n`` has the entropy
    ``log2(n) - sum(c * log2(c)) / n``.  Moving on by one character changes only
    the counts of the character that enters and of the one that leaves.
    """
    n = ENTROPY_WINDOW

    def weight(count: Column) -> Column:
        return F.when(count > 0, count * F.log2(count)).otherwise(0.0)

    def occurrences(part: Column, character: Column) -> Column:
        return F.char_length(part) - F.char_length(F.replace(part, character, F.lit("")))

    def step(state: Column, i: Column) -> Column:
        enters, leaves = F.substr(string, i, F.lit(1)), F.substr(string, i - n, F.lit(1))
        rest = F.substr(string, F.greatest(i - n + 1, F.lit(1)), F.least(i - 1, F.lit(n - 1)))
        into, out = occurrences(rest, enters), occurrences(rest, leaves)
        total = state["total"] + weight(into + 1) - weight(into)
        total = F.when(i > n, total - weight(out + 1) + weight(out)).otherwise(total)
        return F.struct(total.alias("total"), F.when(i >= n, F.least(state["least"], total))
                        .otherwise(state["least"]).alias("least"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(n * math.log2(n)).alias("least"))
    return F.aggregate(F.sequence(F.lit(1), F.char_length(string)), start, step,
                       lambda state: math.log2(n) - state["least"] / n)


def random_spans(text: Column, known: Column) -> Column:
    """Spans of random-looking strings that are not allowed and do not touch a ``known`` span."""
    def secret(span: Column) -> Column:
        string = F.substr(text, span["start"] + 1, span["end"] - span["start"])
        free = ~F.exists(known, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
        return free & ~string.rlike(ALLOWED) & let(F.regexp_replace(string, ALLOWED_PART, ""), looks_random)

    def looks_random(rest: Column) -> Column:
        bits = F.when(rest.rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX_BITS).otherwise(MIXED_BITS)
        return (F.char_length(rest) >= ENTROPY_WINDOW) & (highest_entropy(rest) >= bits)

    return F.filter(match_spans(text, CANDIDATE, KINDS.index("entropy")), secret)


def describe(spans: Column) -> Column:
    """``kind:start:end`` of every span, in text order, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``known_spans`` (assigned passwords and keys, access ids, long hex strings) and ``random_spans``.

    All rows and columns are kept; columns of these names are replaced.  A null
    or empty text has no spans.  Each costly pattern runs only over texts that
    hold a character or string it needs.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    text = F.col("text")

    def where(needed: Column, spans: Column) -> Column:
        return F.when(needed, spans).otherwise(_none())

    known = F.concat(
        where((text.contains("=") | text.contains(":")) & text.rlike(ASSIGN), match_spans(text, ASSIGN, 0, 2, 6)),
        where(text.contains("AKIA"), match_spans(text, ACCESS, 1)),
        where(text.rlike(HEX), match_spans(text, HEX, 2)))
    rows = computed_once(rows, known=known)
    found = where(text.rlike(CANDIDATE), random_spans(text, F.col("known")))
    rows = computed_once(rows, random=found)
    names = [c for c in docs.columns if c.lower() not in ("known_spans", "random_spans")]
    return rows.select(*[F.col("doc")[c].alias(c) for c in names], F.col("known").alias("known_spans"),
                       F.col("random").alias("random_spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each known form every document holds, and where all suspected ones lie."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    known = F.col("known_spans")
    kinds = F.transform(known, lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{KINDS[k]}")
              for k in range(3)]
    return found.select("doc_id", *counts, F.sha2(describe(known), 256).alias("base_sha256"),
                        describe(F.concat(known, "random_spans")).alias("spans"))
