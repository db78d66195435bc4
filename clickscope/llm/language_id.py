"""Language of a text: first its family, then the language within the family.

Texts are profiles of their byte pairs and triples, hashed to a fixed number of
columns. Linear support vector machines, one for every two families, vote on the
family; others, one for every two languages of it, part close relatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.common import id_fold, read_table, unit_hash
from clickscope.llm.linear_svm import fit_svm

#: Languages by family; any other language is a family of its own.
FAMILIES = {
    "germanic": ("de", "en", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "hr", "sr", "sl"),
}
COLUMNS = 4096
#: Texts the machines learn from for each language, about, chosen by hash.
TEXTS_PER_LANGUAGE = 500
UNDETERMINED = "und"


def profile(text: str, columns: int = COLUMNS) -> np.ndarray:
    """Square roots of the shares of a text's hashed byte pairs and triples: a
    vector of length one."""
    b = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    pairs = b[:-1] << 8 | b[1:]
    triples = pairs[:-1] << 8 | b[2:]
    keys = np.concatenate([pairs * np.uint32(2654435761), triples * np.uint32(2246822519)])
    counts = np.bincount(keys >> np.uint32(33 - columns.bit_length()), minlength=columns)
    return np.sqrt(counts / len(keys)).astype(np.float32)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


class LanguageModel:
    """Hierarchy of support vector machines over text profiles."""

    def __init__(self, rows: np.ndarray, languages: np.ndarray):
        self.family = {x: next((f for f, m in FAMILIES.items() if x in m), x) for x in np.unique(languages)}
        families = np.array([self.family[x] for x in languages], dtype=object)
        self.levels = {None: self._pairs(rows, families)}
        for family in sorted(set(families)):
            mine = families == family
            self.levels[family] = self._pairs(rows[mine], languages[mine])

    @staticmethod
    def _pairs(rows: np.ndarray, names: np.ndarray) -> tuple[list[str], list[tuple[int, int]], np.ndarray]:
        classes = sorted(set(names))
        pairs = list(combinations(range(len(classes)), 2))
        weights = np.zeros((rows.shape[1] + 1, len(pairs)), np.float32)
        for k, (a, b) in enumerate(pairs):
            mine = (names == classes[a]) | (names == classes[b])
            weights[:, k] = fit_svm(rows[mine], np.where(names[mine] == classes[a], 1.0, -1.0))
        return classes, pairs, weights

    def _vote(self, level: str | None, row: np.ndarray) -> tuple[str, float]:
        """The class with most votes, ties to the larger margins, and how sure
        its closest duel was."""
        classes, pairs, weights = self.levels[level]
        if not pairs:
            return classes[0], 1.0
        margins = row @ weights[:-1] + weights[-1]
        votes = np.zeros(len(classes))
        sure = np.ones(len(classes))
        for (a, b), m in zip(pairs, margins.tolist(), strict=True):
            p = 1 / (1 + np.exp(-4 * m))
            votes[a] += (m > 0) + p / len(classes)
            votes[b] += (m <= 0) + (1 - p) / len(classes)
            sure[a], sure[b] = min(sure[a], p), min(sure[b], 1 - p)
        best = int(np.argmax(votes))
        return classes[best], float(sure[best])

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score from 0 to 1); ``und`` for a text without letters."""
        if not self.family or not has_letter(text):
            return UNDETERMINED, 0.0
        row = profile(text)
        family, sure = self._vote(None, row)
        language, surer = self._vote(family, row)
        return language, sure * surer


def learn_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from (doc_id, text, lang) rows; null texts and languages are left out.

    Each language gives about ``per_language`` whole texts, or all it has; their
    profiles (a few KB each) are what reaches the driver.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, min(1.0, per_language / n)).otherwise(share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profile(t.as_py()).astype(np.float16).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.binary())], ["lang", "row"])

    sample = labelled.where(unit_hash("doc_id") < share).select("text", "lang")
    found = sample.mapInArrow(run, "lang string, row binary").toArrow().sort_by([("lang", "ascending"), ("row", "ascending")])
    rows = [np.frombuffer(x.as_py(), np.float16) for x in found["row"]]
    matrix = np.stack(rows).astype(np.float32) if rows else np.zeros((0, COLUMNS), np.float32)
    return LanguageModel(matrix, np.array(found["lang"].to_pylist(), dtype=object))


def language_of(model: LanguageModel) -> Column:
    """An expression of ``text``: struct (lang_pred, score)."""

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        names, scores = zip(*found, strict=True) if found else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
        )

    return predict("text")


def training_documents(docs: DataFrame) -> DataFrame:
    """Rows the machines may learn from; a third is held out by id."""
    return docs.where(id_fold("doc_id", 3) != 1).select("doc_id", "text", "lang")


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document and whether it was held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_languages(training_documents(docs))
    return docs.select(
        "doc_id", F.coalesce(id_fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), language_of(model).alias("found")
    ).select("doc_id", "held_out", "found.*")


def with_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` whose language can be told, with ``lang`` set to it.

    Texts that are null or have no letter are dropped.
    """
    found = language_of(learn_languages(training_documents(docs)))["lang_pred"]
    return docs.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", found)
