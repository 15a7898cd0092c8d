"""Column expressions shared by the operators that stay inside DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters between words: space, tab, newline, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text as an array; a null or blank text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def count_chars(text: Column, pattern: str) -> Column:
    """How many matches of a one-character pattern the text holds."""
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")
