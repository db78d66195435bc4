"""Word frequencies of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.text import space_words


def line_words(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per word occurrence, with the ``keep`` columns of its line."""
    return lines.select(*keep, F.explode(space_words("value")).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every word over all lines (map-side combined)."""
    return line_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("num"))


def word_frequency_ranking(counts: DataFrame) -> DataFrame:
    """Words by descending count, then by code point."""
    return counts.orderBy(F.desc("num"), F.asc("word"))


def word_count_by_file(lines: DataFrame) -> DataFrame:
    """Per (file, word): occurrences and the number of lines holding it."""
    return (
        line_words(lines, "file_name", "line_no")
        .groupBy("file_name", "word")
        .agg(
            F.count(F.lit(1)).alias("num"),
            F.count_distinct("line_no").alias("lines"),
        )
    )
