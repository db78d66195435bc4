"""Ranked search for texts in documents, with signatures that exclude most of them.

Every document sets bits for its terms in a Bloom signature. Signatures are kept
in slices: one row per bit, with a column per document. The rows of a term,
combined, mark every document that holds it and a few that do not, so the sum of
an item's term weights over these rows is never below the true score. Documents
whose bound stays under the item's known last rank are excluded, all others are
scored exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from clickscope.llm.common import read_table, stored
from clickscope.operators.joins import broadcast_bounded, broadcast_if_small

TOP = 20

#: Items searched in one pass over the documents.
ITEMS = 1000

#: A term that occurs so often sets bits of its own, which tightens its bound.
LEVELS = (1, 2, 4)

#: Rows that mark a term, bits of a signature per distinct term, and cells (bits
#: times documents) of one block of slices.
ROWS, BITS, CELLS = 2, 16, 1 << 23

_LOWER = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)
_MIX = np.random.default_rng(11).integers(1, 1 << 63, (len(LEVELS), ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII; A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()


def _hashes(words) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _rows(hashes: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The rows (ROWS x terms) that mark terms of a level in signatures of 2 ** ``bits`` bits."""
    return (hashes * _MIX[level][:, None] >> np.uint64(64 - bits)).astype(np.int64)


@dataclass(frozen=True)
class Items:
    """Searched items: their distinct terms, and per term the items that hold it."""

    ids: list
    vocabulary: dict[bytes, int]
    terms: list[np.ndarray]
    counts: list[np.ndarray]
    weights: np.ndarray | None = None
    n_docs: int = 0
    n_terms: int = 0
    least: np.ndarray | None = None  # lowest score of interest of each item

    @classmethod
    def of(cls, rows: list) -> Items:
        found = [Counter(terms(text)) for _, text in rows]
        vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for c in found for t in c))}
        held = [np.array([vocabulary[t] for t in c], np.int64) for c in found]
        return cls([r[0] for r in rows], vocabulary, held, [np.array(list(c.values()), np.int64) for c in found])

    def weighed(self, n_docs: int, n_terms: int, holders: dict[int, int]) -> Items:
        """With the weight of each term, from the documents that hold it."""
        held = (holders.get(i, 0) for i in range(len(self.vocabulary)))
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held]
        none = np.ones(len(self.ids), np.int64)
        return replace(self, weights=np.array(weights, np.int64), n_docs=n_docs, n_terms=n_terms, least=none)

    def damping(self, n: np.ndarray) -> np.ndarray:
        """How much a document of ``n`` terms dampens repeated terms, 100 at average length."""
        return 75 + 25 * n * self.n_docs // max(1, self.n_terms)


def _gain(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * times // (1000 * times + 12 * damping)


_SIGNATURES = (
    "docs array<{kind}>, sizes array<bigint>, most array<bigint>, slices binary, bits int, "
    "term array<bigint>, holders array<bigint>, n_docs bigint, n_terms bigint"
)


def _signatures(vocabulary: dict[bytes, int], schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of slices, and at the end the statistics of all documents of the task."""
    holders, n_docs, n_terms = np.zeros(len(vocabulary), np.int64), 0, 0
    none = dict.fromkeys(schema.names)
    for batch in batches:
        for some in (batch.slice(i, 2000) for i in range(0, len(batch), 2000)):
            found = []
            for doc, text in zip(some.column(0), some.column(1), strict=True):
                counts = Counter(terms(text.as_py()))
                if not counts:
                    continue
                known = [vocabulary[t] for t in counts.keys() & vocabulary.keys()]
                holders[known] += 1
                times = np.fromiter(counts.values(), np.int64, len(counts))
                n_docs, n_terms = n_docs + 1, n_terms + int(times.sum())
                if known:
                    found.append((doc.as_py(), times, _hashes(counts)))
            # Documents of like size share a block, so that all bits of a signature are of use.
            found.sort(key=lambda d: len(d[1]))
            while found:
                bits = max(6, (BITS * len(found[-1][1]) - 1).bit_length())
                width = max(8, CELLS >> bits)
                part, found = found[-width:], found[:-width]
                cells = np.zeros((1 << bits, len(part)), bool)
                for at, (_, times, hashes) in enumerate(part):
                    for level, least in enumerate(LEVELS):
                        cells[_rows(hashes[times >= least], level, bits).ravel(), at] = True
                yield pa.RecordBatch.from_pylist(
                    [
                        none
                        | {
                            "docs": [d for d, _, _ in part],
                            "sizes": [int(t.sum()) for _, t, _ in part],
                            "most": [int(t.max()) for _, t, _ in part],
                            "slices": np.packbits(cells, axis=1).tobytes(),
                            "bits": bits,
                        }
                    ],
                    schema,
                )
    held = np.flatnonzero(holders)
    total = {"term": held.tolist(), "holders": holders[held].tolist(), "n_docs": n_docs, "n_terms": n_terms}
    yield pa.RecordBatch.from_pylist([none | total], schema)


def _bounds(items: Items, row: dict) -> np.ndarray:
    """An upper bound of every item's score (rows) in each document of a block."""
    n = len(row["docs"])
    slices = np.frombuffer(row["slices"], np.uint8).reshape(1 << row["bits"], -1)
    hashes = _hashes(items.vocabulary)
    damping, most = items.damping(np.array(row["sizes"])), np.array(row["most"])
    gains = [_gain(np.minimum(most, top), damping) for top in (*(n - 1 for n in LEVELS[1:]), most)]
    bounds, before = np.zeros((len(items.ids), n)), 0
    for level, gain in enumerate(gains):
        marks = np.bitwise_and.reduce(slices[_rows(hashes, level, row["bits"])], axis=0)
        marks = np.unpackbits(marks, axis=1, count=n).astype(np.float32)
        for at, (held, counts) in enumerate(zip(items.terms, items.counts, strict=True)):
            bounds[at] += (items.weights[held] * counts).astype(np.float32) @ marks[held] * (gain - before)
        before = gain
    return bounds * 1.001 + 1  # above any rounding of the sums


def _promising(items: Items, top: int, kind: pa.DataType, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item, bound, doc_id): each item's documents with the highest bounds."""
    best: list[list] = [[] for _ in items.ids]
    for batch in batches:
        for row in batch.to_pylist():
            bounds = _bounds(items, row)
            for at, bound in enumerate(bounds):
                high = np.argpartition(-bound, min(top, len(bound)) - 1)[:top]
                best[at] = sorted([*best[at], *((-float(bound[i]), int(row["most"][i]), row["docs"][i]) for i in high if bound[i] > 1)], key=lambda b: b[:2])[:top]
    found = [(at, -b, doc) for at, some in enumerate(best) for b, _, doc in some]
    at, bound, docs = zip(*found, strict=True) if found else ((), (), ())
    yield pa.record_batch([pa.array(at, pa.int32()), pa.array(bound, pa.float64()), pa.array(docs, kind)], ["item", "bound", "doc_id"])


def _not_excluded(items: Items, kind: pa.DataType, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that may reach the least score of some item."""
    for batch in batches:
        for row in batch.to_pylist():
            reach = (_bounds(items, row) >= items.least[:, None]).any(axis=0)
            yield pa.record_batch([pa.array([row["docs"][i] for i in np.flatnonzero(reach)], kind)], ["doc_id"])


def _scores(items: Items, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item, doc_id, score): exact scores that reach the item's least one."""
    sizes = np.bincount(np.concatenate([*items.terms, []]).astype(np.int64), minlength=len(items.vocabulary))
    order = np.argsort(np.concatenate([*items.terms, []]), kind="stable")
    holder = np.repeat(np.arange(len(items.ids)), [len(t) for t in items.terms])[order]
    times = np.concatenate([*items.counts, []])[order]
    first = np.cumsum(sizes) - sizes
    for batch in batches:
        found, docs = [], []
        for at, text in enumerate(batch.column(1)):
            counts = Counter(terms(text.as_py()))
            held = list(counts.keys() & items.vocabulary.keys())
            if not held:
                continue
            term = np.array([items.vocabulary[t] for t in held])
            damping = items.damping(np.array(sum(counts.values())))
            worth = items.weights[term] * _gain(np.array([counts[t] for t in held]), damping)
            n = sizes[term]
            where = np.arange(n.sum()) + np.repeat(first[term] - np.cumsum(n) + n, n)
            # Doubles hold these sums exactly.
            score = np.bincount(holder[where], np.repeat(worth, n) * times[where], len(items.ids)).astype(np.int64)
            reach = np.flatnonzero(score >= items.least)
            found.append((reach, score[reach]))
            docs.append(np.full(len(reach), at))
        item, score = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.array([], int), np.array([], int))
        doc = batch.column(0).take(pa.array(np.concatenate([*docs, []]).astype(np.int64)))
        yield pa.record_batch([pa.array(item, pa.int32()), doc, pa.array(score, pa.int64())], ["item", "doc_id", "score"])


def _search(docs: DataFrame, rows: list, top: int) -> DataFrame:
    """(item, rank, doc_id, score) of one pass; ``item`` is the place in ``rows``."""
    kind = docs.schema["doc_id"].dataType
    items = Items.of(rows)
    sql = _SIGNATURES.format(kind=kind.simpleString())
    arrow = pa.schema(to_arrow_schema(StructType.fromDDL(sql)))
    doc_type = arrow.field("docs").type.value_type
    blocks = stored(docs.mapInArrow(partial(_signatures, items.vocabulary, arrow), sql), "signatures")

    n_docs, n_terms = blocks.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    holders = (
        blocks.where("term is not null")
        .select(F.explode(F.arrays_zip("term", "holders")).alias("t"))
        .groupBy("t.term")
        .agg(F.sum("t.holders"))
        .collect()
    )
    items = items.weighed(n_docs or 0, n_terms or 0, dict(map(tuple, holders)))

    slices = blocks.where("bits is not null").select("docs", "sizes", "most", "slices", "bits")
    scored = f"item int, doc_id {kind.simpleString()}, score bigint"
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))

    # The exact scores of each item's most promising documents bound its last rank from below.
    by_bound = Window.partitionBy("item").orderBy(F.desc("bound"), "doc_id")
    promising = (
        slices.mapInArrow(partial(_promising, items, top, doc_type), f"item int, bound double, doc_id {kind.simpleString()}")
        .withColumn("rank", F.row_number().over(by_bound))
        .where(F.col("rank") <= top)
        .select(F.col("doc_id").alias("wanted"))
        .distinct()
    )
    some = docs.join(broadcast_bounded(promising, top * len(rows)), F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    last = (
        some.mapInArrow(partial(_scores, items), scored)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") == top)
        .collect()
    )
    for row in last:
        items.least[row.item] = max(1, row.score)

    rest = slices.mapInArrow(partial(_not_excluded, items, doc_type), f"wanted {kind.simpleString()}").distinct()
    rest = broadcast_if_small(stored(rest, "not-excluded"))
    return (
        docs.join(rest, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
        .mapInArrow(partial(_scores, items), scored)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
    )


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of ``docs`` (doc_id,
    text) for the text of every row of ``items`` (item_id, text).

    Only scores above 0 count; equal ones rank by ascending ``doc_id``, null last.
    Null texts have no terms. Rows that repeat a ``doc_id`` rank as documents of
    their own; equal rows of ``items`` are searched once, others with one
    ``item_id`` each. Other columns are ignored. Items are searched in passes of
    about a thousand.
    """
    spark = docs.sparkSession
    docs, items = docs.select("doc_id", "text"), items.select("item_id", "text").distinct()
    passes = -(-items.count() // ITEMS)
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, passes)))
    kind = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score bigint")
    for n in range(passes):
        rows = items.where(number == n).collect()
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item int, item_id {kind}")
        part = _search(docs, rows, top).join(F.broadcast(names), "item")
        found = found.union(part.select("item_id", "rank", "doc_id", "score"))
    return found


def benchmark_search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
