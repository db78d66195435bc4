"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.session import new_run_folder, work_root

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in the session's shared folder and read
    back: later passes read the stored rows, also after an executor is lost."""
    folder = new_run_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint in the session's shared folder."""
    work_root(df.sparkSession)
    return df.checkpoint()


def id_fold(key: str | Column, folds: int) -> Column:
    """The fold of a row: crc32 of its id written as text, modulo ``folds``."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string").cast("binary")) % folds


def unit_hash(*keys: str | Column) -> Column:
    """A number in [0, 1) that depends only on the values of ``keys``."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 40)) / float(1 << 40)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(text, y): whole texts of about ``per_class`` documents of each value of a
    0/1 label, chosen by hash; fewer where there are fewer.

    Only the chosen ids, a bounded number, are broadcast to the documents.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    share = F.when(F.col(label) == 1, per_class / sizes.get(1, 1)).otherwise(per_class / sizes.get(0, 1))
    chosen = known.where(unit_hash("doc_id") < share).groupBy("doc_id").agg(F.max(label).alias("y"))
    return docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "y")
