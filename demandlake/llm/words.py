"""Words of a text as Spark expressions.

A word is a run of digits, letters a-z and characters beyond ASCII; A-Z are
lower-cased first and no other letter changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

END = "Z"
"""Closes every word list. Lower-cased text holds no ``Z``, so it is never a word."""

_SEPARATORS = "".join(chr(c) for c in range(0x80) if not chr(c).isdigit() and not "a" <= chr(c) <= "z" and chr(c) != END)
_SEPARATOR_RUN = r"[\x00-\x2F\x3A-\x59\x5B-\x60\x7B-\x7F]+"


def words_and_end(text: Column) -> Column:
    """The words of ``text`` in order and then ``END``; a null text has no words."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.split(F.ltrim(F.concat(lower, F.lit(" " + END)), F.lit(_SEPARATORS)), _SEPARATOR_RUN)


def words(text: Column) -> Column:
    closed = words_and_end(text)
    return F.slice(closed, F.lit(1), F.size(closed) - 1)


def placed_words(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per element of ``words`` with its position ``at``, next to the columns to keep.

    The outer form keeps Spark from adding a filter that would split every text a second time.
    """
    return rows.select(*keep, F.posexplode_outer("words").alias("at", "word"))


def stands_at(words_col: Column, start: Column, phrase: Column) -> Column:
    """Whether ``phrase`` (an array) stands at ``start`` (from 0) of a closed word list."""
    inside = (start >= 0) & (start + F.size(phrase) < F.size(words_col))
    return inside & (F.slice(words_col, F.greatest(start, F.lit(0)) + 1, F.size(phrase)) == phrase)
