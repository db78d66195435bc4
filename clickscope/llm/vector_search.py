"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are dealt into shards of similar vectors, each a forward index of
whole rows cut into blocks. For a query, the sum over all terms of the block's
best possible product (its term maximum, or minimum where the query is
negative) bounds every score in the block. Blocks are scored in the order of
their bounds until a bound falls below the query's k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.common import read_table, stored

SCALE = 64
TOP = 20
SHARD_ROWS = 16_384
BLOCK_ROWS = 512
#: Queries in one pack, about.
QUERY_ROWS = 4096


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, v): components as floor(scale * x).

    Rows with a null id, a null or empty vector, or a component that is null or not finite
    take no part.
    """
    v = F.transform("embedding", lambda x: x.cast("double"))
    fine = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & fine).select(
        F.col("vec_id").cast("long"), F.transform(v, lambda x: F.floor(x * scale)).alias("v")
    )


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors count as zero beyond their end."""
    n = np.asarray(column.value_lengths(), dtype=np.int64)
    out = np.zeros((len(n), width))
    out[np.arange(width) < n[:, None]] = np.asarray(column.flatten(), dtype=np.float64)
    return out


def _pack(width: int, most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (number, ids, rows) of up to ``most`` vectors each."""
    part, ids, rows, number = TaskContext.get().partitionId(), [], [], 0

    def flush(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        row = {"number": part << 32 | number, "ids": keys.astype("<i8").tobytes(), "rows": values.tobytes()}
        return pa.RecordBatch.from_pylist([row])

    for batch in batches:
        ids.append(np.asarray(batch.column(0)))
        rows.append(_matrix(batch.column(1), width))
        while sum(map(len, ids)) >= most:
            keys, values = np.concatenate(ids), np.concatenate(rows)
            yield flush(keys[:most], values[:most])
            ids, rows, number = [keys[most:]], [values[most:]], number + 1
    if sum(map(len, ids)):
        yield flush(np.concatenate(ids), np.concatenate(rows))


def search_shard(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, top: int, block: int = BLOCK_ROWS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vec_id, score) of each query's ``top`` best rows in one shard."""
    by_id = np.argsort(ids, kind="stable")
    tie = np.empty(len(ids), np.int64)
    tie[by_id] = np.arange(len(ids))[::-1]  # higher for smaller ids
    low_bits = 1 << len(ids).bit_length()
    cuts = range(0, len(ids), block)
    high = np.stack([rows[a : a + block].max(axis=0) for a in cuts])
    low = np.stack([rows[a : a + block].min(axis=0) for a in cuts])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    none = np.iinfo(np.int64).min
    best = np.full((len(queries), top), none)  # score and tie in one number
    for turn in range(len(cuts)):
        mine = order[:, turn]
        kth = best.min(axis=1)
        open_ = (kth == none) | (bounds[np.arange(len(queries)), mine] >= kth // low_bits)
        if not open_.any():
            break
        for b in np.unique(mine[open_]):
            who = np.flatnonzero(open_ & (mine == b))
            at = slice(b * block, b * block + block)
            found = (queries[who] @ rows[at].T).astype(np.int64) * low_bits + tie[at]
            found[query_ids[who, None] == ids[at]] = none
            both = np.concatenate([best[who], found], axis=1)
            best[who] = np.partition(both, both.shape[1] - top, axis=1)[:, -top:]
    q, k = np.nonzero(best != none)
    score, tied = np.divmod(best[q, k], low_bits)
    return query_ids[q], ids[by_id[len(ids) - 1 - tied]], score


def _search(width: int, top: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            a, b = (np.frombuffer(row[c]).reshape(-1, width) for c in ("queries", "rows"))
            keys = (np.frombuffer(row[c], "<i8") for c in ("query_ids", "ids"))
            found = search_shard(next(keys), a, next(keys), b, top)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])


def top_matches(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``top`` rows of largest
    inner product, ties to the smaller ``vec_id``, rows of its own id left out.

    Both sides have (vec_id, v) with whole numbers. Repeated rows count each;
    a repeated query id is asked once, with its largest vector. Queries meet every shard in packs, and
    each meeting is a row of bounded size that a task handles alone.
    """
    vectors = stored(vectors, "vectors")
    width, rows = vectors.agg(F.max(F.size("v")), F.count("*")).first()
    width = width or 1
    pack = "number bigint, ids binary, rows binary"
    size = F.transform("v", F.abs)
    strongest = F.array_position(size, F.array_max(size))
    kind = strongest * F.signum(F.element_at("v", F.greatest(strongest, F.lit(1)).cast("int")))
    shards = stored(
        vectors.repartitionByRange(-(-rows // SHARD_ROWS) or 1, kind, F.xxhash64("vec_id"))
        .sortWithinPartitions(kind, "v")
        .select("vec_id", "v")
        .mapInArrow(partial(_pack, width, SHARD_ROWS), pack),
        "shards",
    )
    asked = stored(queries.groupBy("vec_id").agg(F.max("v").alias("v")), "queries")
    n_packs = -(-asked.count() // QUERY_ROWS) or 1

    def whole_pack(queries: pa.Table) -> pa.Table:
        ids = np.asarray(queries["vec_id"]).astype("<i8")
        rows = _matrix(queries["v"].combine_chunks(), width)
        return pa.table({"pack": queries["pack"][:1], "query_ids": [ids.tobytes()], "queries": [rows.tobytes()]})

    packs = (
        asked.withColumn("pack", F.pmod(F.xxhash64("vec_id"), F.lit(n_packs)).cast("long"))
        .groupBy("pack")
        .applyInArrow(whole_pack, "pack bigint, query_ids binary, queries binary")
    )
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(n_packs - 1).cast("long"))
    meetings = shards.withColumn("pack", F.explode(numbers)).join(packs, "pack")
    n = max(1, vectors.sparkSession.sparkContext.defaultParallelism)
    found = meetings.repartition(n * 4, "pack", "number").mapInArrow(
        partial(_search, width, top), "query_id bigint, vec_id bigint, score bigint"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("query_id", "rank", "vec_id", "score")
    )


def top_match_report(spark: SparkSession, tables_dir: str, every: int = 20) -> DataFrame:
    """The 20 best matches of every vector whose id is divisible by ``every``."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"))
    return top_matches(vectors, vectors.where(F.col("vec_id") % every == 0))
