"""Removal of passages that occur more than once in a corpus.

A byte goes when a string of at least ``min_bytes`` around it also starts
anywhere else. No machine can index a whole corpus, so strings that may be equal
are brought together first: every string of ``min_bytes`` is filed under the
smallest hash among its short byte groups, which depends on the string alone.
Neighbouring strings mostly share that key and travel as one segment, and keys
that occur once are dropped before any text moves. The segments of a key then
meet in one task, which finds repeated strings with a Burrows-Wheeler transform
(``suffix_index``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from clickscope.llm.common import read_table, stored
from clickscope.llm.suffix_index import repeated_starts

MIN_BYTES = 200

#: Longest run of string starts in one segment, so that monotonous texts are cut as well.
LONGEST_RUN = 256

#: Occurrences from which a key is refined by a second hash, which splits the
#: segments of a byte group that is frequent in many different surroundings.
FREQUENT = 4096

#: Bytes hashed at once, and bytes of segments indexed at once (more where one key has more).
PIECE = 1 << 20

_BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 63, (2, 256), dtype=np.uint64)


def string_keys(data: np.ndarray, length: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The key of the string of ``length`` bytes at every start in ``data``, and
    whether the string after it has that key from another byte group."""
    group = 1
    found = _BYTE_CODES[seed][data]
    while group * 2 <= max(1, length // 6):
        found = found[:-group] * np.uint64(0x9E3779B97F4A7C15) + found[group:]
        found ^= found >> np.uint64(29)
        group *= 2
    groups, span, width = found, 1, length - group + 1
    while span < width:
        step = min(span, width - span)
        found = np.minimum(found[:-step], found[step:])
        span += step
    moved = (groups[: len(found) - 1] == found[:-1]) & (found[1:] == found[:-1])
    return found, moved


def key_runs(texts: list[bytes], length: int, seed: int = 0) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, start, size, key, twice): runs of neighbouring string starts with one key.

    ``twice`` tells that the run may hold equal strings itself.

    Texts are hashed in pieces of bounded size; a long text is hashed in several.
    """
    pieces = [
        (i, at, text[at : at + PIECE + length - 1])
        for i, text in enumerate(texts)
        for at in range(0, max(0, len(text) - length + 1), PIECE)
    ]
    ends = np.cumsum([len(p[2]) for p in pieces], dtype=np.int64)
    for _, some in groupby(range(len(pieces)), lambda i: ends[i] // PIECE):
        part = [pieces[i] for i in some]
        sizes = np.array([len(p[2]) for p in part])
        first = np.cumsum(sizes) - sizes
        keys, moved = string_keys(np.frombuffer(b"".join(p[2] for p in part), np.uint8), length, seed)
        start = np.union1d(np.flatnonzero(keys[1:] != keys[:-1]) + 1, first)
        start = start[start < len(keys)]
        owner = np.searchsorted(first, start, side="right") - 1
        # Strings that would reach into the next text do not exist.
        stop = np.minimum(np.append(start[1:], len(keys)), (first + sizes - length + 1)[owner])
        start, stop, owner = start[stop > start], stop[stop > start], owner[stop > start]
        cuts = -(-(stop - start) // LONGEST_RUN)
        nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        start, stop, owner = np.repeat(start, cuts) + nth * LONGEST_RUN, np.repeat(stop, cuts), np.repeat(owner, cuts)
        size = np.minimum(stop - start, LONGEST_RUN)
        moves = np.append(0, np.cumsum(moved))
        twice = moves[start + size - 1] > moves[start]
        text = np.array([p[0] for p in part])[owner]
        start_in_text = start - first[owner] + np.array([p[1] for p in part])[owner]
        yield text, start_in_text, size, keys[start].view(np.int64), twice


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _digest(text: bytes) -> bytes:
    return hashlib.md5(text, usedforsecurity=False).digest()


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with their digest, compressed for the shuffle."""
    press = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        texts = _texts(batch.column(0))
        yield pa.record_batch([pa.array(map(_digest, texts)), pa.array(map(press.compress, texts))], ["text_id", "packed"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = _texts(batch.column(1))
        yield pa.record_batch([batch.column(0), pa.array(map(_digest, texts), pa.binary())], ["doc_id", "text_id"])


def _keys(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = _texts(batch.column(0))
        ids = pa.array(map(_digest, texts), pa.binary())
        for text, start, size, key, twice in key_runs(texts, length):
            columns = [pa.array(key), ids.take(pa.array(text)), pa.array(start), pa.array(size, pa.int32()), pa.array(twice)]
            yield pa.record_batch(columns, ["key", "text_id", "start", "size", "twice"])


_KEYS = "key bigint, text_id binary, start bigint, size int, twice boolean"


def _segments(row: dict, length: int) -> Iterator[tuple[int, int, bytes]]:
    """(key, start, bytes) of a text's listed runs; frequent keys are refined."""
    text = zstandard.decompress(row["packed"])
    for run in row["runs"]:
        at, size, key = run["start"], run["size"], run["key"]
        part = text[at : at + size + length - 1]
        if not run["frequent"]:
            yield key, at, part
            continue
        for _, starts, sizes, keys, _ in key_runs([part], length, seed=1):
            for s, n, k in zip(starts.tolist(), sizes.tolist(), keys.tolist(), strict=True):
                yield key ^ k, at + s, part[s : s + n + length - 1]


def _segment_texts(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, segment, body, copies): equal segments of a batch are counted, not repeated."""
    for batch in batches:
        for some in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
            found: dict[bytes, list] = {}
            for row in some.to_pylist():
                for key, _, body in _segments(row, length):
                    found.setdefault(xxh3_128_digest(body), [key, body, 0])[2] += row["copies"]
            keys, bodies, copies = zip(*found.values(), strict=True) if found else ((), (), ())
            yield pa.record_batch(
                [pa.array(keys, pa.int64()), pa.array(found, pa.binary()), pa.array(bodies, pa.binary()), pa.array(copies, pa.int64())],
                ["key", "segment", "body", "copies"],
            )


def _segment_places(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(segment, text_id, start): where each segment stands."""
    for batch in batches:
        for some in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
            found = [
                (xxh3_128_digest(body), row["text_id"], at)
                for row in some.to_pylist()
                for _, at, body in _segments(row, length)
            ]
            ids, texts, starts = zip(*found, strict=True) if found else ((), (), ())
            yield pa.record_batch(
                [pa.array(ids, pa.binary()), pa.array(texts, pa.binary()), pa.array(starts, pa.int64())],
                ["segment", "text_id", "start"],
            )


def _runs_of(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first, last + 1) of each run of set flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)


def _repeated(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(segment, first, last): runs of repeated string starts in each segment.

    Rows come sorted by key and segment. Whole keys are gathered until a block
    is full, so memory is bounded by the block or by the largest key.
    """

    def index(bodies: dict[bytes, tuple[bytes, int]]) -> pa.RecordBatch:
        parts = [b for b, _ in bodies.values()]
        starts = np.fromiter(map(len, parts), np.int64, len(parts)) - length + 1
        copies = np.array([n for _, n in bodies.values()])
        flags = repeated_starts(parts, starts, copies, length)
        found = [(s, a, b) for s, f in zip(bodies, flags, strict=True) for a, b in _runs_of(f)]
        ids, first, last = zip(*found, strict=True) if found else ((), (), ())
        columns = [pa.array(ids, pa.binary()), pa.array(first, pa.int32()), pa.array(last, pa.int32())]
        return pa.record_batch(columns, ["segment", "first", "last"])

    bodies: dict[bytes, tuple[bytes, int]] = {}
    size, key = 0, None
    for batch in batches:
        for k, segment, body, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if k != key and size >= PIECE:
                yield index(bodies)
                bodies, size = {}, 0
            key = k
            known = bodies.get(segment)
            size += 0 if known else len(body)
            bodies[segment] = (body, copies + (known[1] if known else 0))
    if bodies:
        yield index(bodies)


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs in order, with those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's removed runs and what is left of it, in the digest and, packed, whole."""
    press = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        rows = []
        for text_id, packed, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            text = zstandard.decompress(packed)
            spans = merged([(r["first"], r["last"]) for r in runs or []])
            edges = [0, *(e for s in spans for e in s), len(text)]
            left = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((text_id, len(text), [{"first": a, "last": b} for a, b in spans], press.compress(left), hashlib.sha256(left).hexdigest()))
        yield pa.RecordBatch.from_pylist([dict(zip(_KEPT_NAMES, r, strict=True)) for r in rows], _KEPT_ARROW)


_KEPT_NAMES = ("text_id", "n_bytes", "removed", "kept", "kept_sha256")
_KEPT_ARROW = pa.schema(
    list(
        zip(
            _KEPT_NAMES,
            (pa.binary(), pa.int64(), pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])), pa.binary(), pa.string()),
            strict=True,
        )
    )
)
_KEPT = "text_id binary, n_bytes bigint, removed array<struct<first: bigint, last: bigint>>, kept binary, kept_sha256 string"


def without_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """(doc_id, n_bytes, removed, kept, kept_sha256) for every row of ``docs``.

    ``removed`` lists the runs of bytes covered by strings of ``min_bytes`` that
    also start elsewhere, in the same text or another, judged on the texts as
    given. ``kept`` holds the other bytes as a zstd frame; they need not be valid
    UTF-8. Null and empty texts have no bytes; texts shorter than ``min_bytes``
    keep all. Rows that repeat a ``doc_id`` are documents of their own, and a null
    ``doc_id`` stays null. Other columns are ignored.

    Texts are moved once per digest, so copies are indexed once, with their number.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    texts = docs.select("text")
    runs = stored(texts.mapInArrow(partial(_keys, min_bytes), _KEYS), "string-keys")
    again = runs.groupBy("key").agg(F.sum(1 + F.col("twice").cast("int")).alias("n")).where("n > 1")
    listed = (
        runs.join(again.select("key", (F.col("n") > FREQUENT).alias("frequent")), "key")
        .groupBy("text_id")
        .agg(F.collect_set(F.struct("start", "size", "key", "frequent")).alias("runs"))
    )
    once = (
        texts.mapInArrow(_packed, "text_id binary, packed binary")
        .groupBy("text_id")
        .agg(F.first("packed").alias("packed"), F.count("*").alias("copies"))
        .where("text_id is not null")  # never; joins add it, and equal plans share one shuffle
    )
    holding = once.join(listed, "text_id")
    repeated = (
        holding.mapInArrow(partial(_segment_texts, min_bytes), "key bigint, segment binary, body binary, copies bigint")
        .repartition("key")
        .sortWithinPartitions("key", "segment")
        .mapInArrow(partial(_repeated, min_bytes), "segment binary, first int, last int")
    )
    spans = (
        holding.mapInArrow(partial(_segment_places, min_bytes), "segment binary, text_id binary, start bigint")
        .join(repeated, "segment")
        .select("text_id", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last") + min_bytes - 1).alias("last"))
        .groupBy("text_id")
        .agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    )
    kept = once.join(spans, "text_id", "left").select("text_id", "packed", "runs").mapInArrow(_kept, _KEPT)
    kind = docs.schema["doc_id"].dataType.simpleString()
    ids = docs.select("doc_id", "text").mapInArrow(_digests, f"doc_id {kind}, text_id binary")
    return ids.join(kept, "text_id").drop("text_id")


def repeated_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses to repeated passages of 200 bytes or more."""
    return without_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        "kept_sha256",
    )
