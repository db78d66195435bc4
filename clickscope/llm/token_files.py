"""Token files: a corpus as frequency-ranked ids in byte-aligned variable length.

Every token id is replaced by its rank in the corpus, so the 256 most frequent
tokens take one byte, the next 65,280 two. Data bytes and control bytes are
kept apart: a control byte holds the lengths of four ids, two bits each. The
reader looks a control byte up in a table of four lengths, which gives all
positions by one running sum, without branching on single ids.

A folder holds ``ranks`` (rank, id) and ``blocks``: Parquet rows of some
hundred consecutive documents in ascending ``doc_id`` order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.common import read_table, stored, tokenizer_file
from clickscope.llm.token_ids import id_type, map_token_ids
from clickscope.session import new_run_folder

#: Lengths of the four ids of every control byte.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_BLOCK_TOKENS = 1 << 18
END_ID = 2


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """(control, data) of unsigned 32-bit numbers."""
    ranks = np.ascontiguousarray(ranks, dtype="<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    codes = np.append(extra, np.zeros(-len(ranks) % 4, np.uint8)).reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control.astype(np.uint8).tobytes(), data.tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``encode_ranks`` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    starts = np.cumsum(lengths) - lengths
    source = np.frombuffer(data + b"\0\0\0", np.uint8)
    ranks = source[starts].astype("<u4")
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        ranks[longer] |= source[starts[longer] + k].astype("<u4") << np.uint32(8 * k)
    return ranks


def tokenize(docs: DataFrame, tokenizer: str, end_id: int | None = END_ID) -> DataFrame:
    """(doc_id, ids): token ids of every document, laid out as ``id_type`` says
    and closed by ``end_id``. Null text counts as empty."""
    end = b"" if end_id is None else np.array(end_id, id_type(tokenizer)).tobytes()

    def rows(keys: pa.Array, ids: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([keys, pa.array([x + end for x in ids], pa.binary())], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_token_ids(docs, tokenizer, rows, f"doc_id {kind}, ids binary")


def token_counts(tokens: DataFrame, ids_as: np.dtype) -> DataFrame:
    """(id, n): how often each token id occurs, counted per task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for some in (batch.column(0).slice(i, 1000) for i in range(0, len(batch), 1000)):
                ids = np.frombuffer(b"".join(x for x in some.to_pylist() if x), ids_as)
                found = np.bincount(ids, minlength=len(total))
                found[: len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    return tokens.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(tokens: DataFrame, folder: str, ids_as: np.dtype) -> None:
    """Write (doc_id, ids) under ``folder`` in ascending ``doc_id`` order.

    ``ids_as`` is the layout of the binary ``ids``.

    Null ids come first; repeated ids follow each other. The rank table has at
    most one row per vocabulary entry, so every task can hold it.
    """
    spark = tokens.sparkSession
    counts = token_counts(tokens, ids_as).orderBy(F.desc("n"), "id").toPandas()
    by_rank = counts["id"].to_numpy(np.uint32)
    table = spark.createDataFrame(
        [(i, int(x)) for i, x in enumerate(by_rank)], "rank bigint, id bigint"
    )
    table.coalesce(1).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def block(shard: int, position: int, keys: list, ids: list[bytes]) -> pa.RecordBatch:
        control, data = encode_ranks(rank_of[np.frombuffer(b"".join(ids), ids_as)])
        row = {"shard": shard, "position": position, "doc_ids": keys, "lengths": [len(x) // ids_as.itemsize for x in ids]}
        return pa.RecordBatch.from_pylist([row | {"control": control, "data": data}], schema=arrow)

    kind = tokens.schema["doc_id"].dataType.simpleString()
    schema = f"shard int, position bigint, doc_ids array<{kind}>, lengths array<int>, control binary, data binary"
    arrow = pa.schema(
        [
            ("shard", pa.int32()), ("position", pa.int64()),
            ("doc_ids", pa.list_(pa.int32() if kind == "int" else pa.string() if kind == "string" else pa.int64())),
            ("lengths", pa.list_(pa.int32())), ("control", pa.binary()), ("data", pa.binary()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, position = TaskContext.get().partitionId(), 0
        keys, ids, size = [], [], 0
        for batch in batches:
            for key, x in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys.append(key)
                ids.append(x.as_py() or b"")
                size += len(ids[-1]) // ids_as.itemsize
                if size >= _BLOCK_TOKENS:
                    yield block(shard, position, keys, ids)
                    keys, ids, size, position = [], [], 0, position + size
        if keys:
            yield block(shard, position, keys, ids)

    ordered = tokens.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, schema).write.option("compression", "zstd").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files, ids as
    little-endian unsigned 32-bit integers.

    ``start`` counts the ids of all documents before it.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    by_rank = spark.read.parquet(f"{folder}/ranks").orderBy("rank").toPandas()["id"].to_numpy("<u4")
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    shards = blocks.groupBy("shard").agg(F.sum(size).alias("n")).orderBy("shard").collect()
    before, total = {}, 0
    for shard, n in shards:  # a row per file
        before[shard], total = total, total + n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard, position, keys, lengths, control, data = (c[i] for c in batch.columns)
                n = np.asarray(lengths.values, dtype=np.int64)
                ends = np.cumsum(n)
                raw = by_rank[decode_ranks(control.as_py(), data.as_py(), int(ends[-1]))].tobytes()
                ids = [raw[a:b] for a, b in zip((4 * (ends - n)).tolist(), (4 * ends).tolist(), strict=True)]
                start = before[shard.as_py()] + position.as_py() + ends - n
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(start), pa.array(n), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    columns = blocks.select("shard", "position", "doc_ids", "lengths", "control", "data")
    return columns.mapInArrow(run, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary")


def token_file_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and return each
    document's place, length and checksum of its ids."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_run_folder(spark, "token-files")
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(stored(tokenize(docs, tokenizer), "tokens"), folder, id_type(tokenizer))
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
