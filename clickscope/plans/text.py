"""Word frequencies over the text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators import text as ops
from clickscope.sources.tables import Tables

_WORDS_SQL = """
select file_name, line_no, unnest(case
  when value <> '' and rtrim(value, ' ') = '' then []::varchar[]
  else string_split(rtrim(value, ' '), ' ') end) as word
from text_lines
"""

WORD_COUNT_SQL = f"""
select word, count(*) as num from ({_WORDS_SQL}) w group by word
"""

WORD_COUNT_BY_FILE_SQL = f"""
select file_name, word, count(*) as num, count(distinct line_no) as lines
from ({_WORDS_SQL}) w group by 1, 2
"""


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies over all lines, most frequent first."""
    return ops.word_frequency_ranking(ops.word_count(Tables(spark, tables_dir).text_lines()))


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies and line counts per text file."""
    return ops.word_count_by_file(Tables(spark, tables_dir).text_lines())
