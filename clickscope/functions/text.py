"""Word splitting for text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_words(line: Column | str = "value") -> Column:
    """Cut a line at every U+0020 space, keeping case and punctuation.

    Empty tokens before the last word count as the empty word; trailing empty
    tokens do not. A line of spaces only has no words, and an empty line has
    one empty word.
    """
    text = F.col(line) if isinstance(line, str) else line
    kept = F.rtrim(text)
    only_spaces = (text != F.lit("")) & (kept == F.lit(""))
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(kept, " ")
    )


def normalized_keyword(c: Column | str = "search_keyword") -> Column:
    """Trim surrounding white space and lower-case; null when nothing is left."""
    text = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(text, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    low = F.lower(trimmed)
    return F.when(low != F.lit(""), low)
