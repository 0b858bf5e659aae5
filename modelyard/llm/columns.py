"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space, as characters and as a regular-expression class body.
BLANKS = " \t\n\x0b\f\r"
BLANK_CLASS = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later expressions can use without the optimiser copying their definitions."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def word_list(text: Column) -> Column:
    """The text's words, separated by ASCII white space; empty for a null or blank text."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, f"[{BLANK_CLASS}]+"))
