"""Raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir), works on all that the one before it
kept, and returns documents with unchanged columns; the last returns the place
of every piece in its sequence. ``tables_dir`` holds ``documents`` and the
``labels`` that the quality stage learns from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.llm.common import read_table, stored, tokenizer_file
from clickscope.llm.language_id import with_known_language
from clickscope.llm.line_quality import keep_content, learn_lines
from clickscope.llm.mixing import mix
from clickscope.llm.packing import pack_documents
from clickscope.llm.simhash import one_per_group


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rules and are mostly content lines."""
    return keep_content(docs, learn_lines(docs, read_table(spark, tables_dir, "labels")))


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told, with ``lang`` set to it."""
    return with_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's target weight takes them, with rare
    languages of a source raised and common ones lowered."""
    return mix(docs, within="lang")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's pieces, packed into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is stored as Parquet
    and read again by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
