"""Near-duplicate documents by SimHash fingerprints.

Fingerprints at a small bit distance must agree in whole bytes: with eight
bytes and at most ``d`` differing bits, at least ``8 - d`` bytes are equal. An
inverted index over byte positions finds such pairs. Its posting lists are
keyed by the values of two positions; the seven position pairs below cover
every choice of four positions, so each pair with four equal bytes meets in
at least one list. Inside a list the shared positional bytes of each pair are
tallied, pairs below the guaranteed count are dropped, and the rest are
verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickscope.llm.common import checkpointed, read_table
from clickscope.llm.components import connected_components

SHINGLE_WORDS = 4
HASH_SEED = 42
MAX_BITS = 4

#: Positions 0-7 fall into the groups 012, 345, 67. Any four positions have two
#: in one group, and these are all pairs inside the groups.
POSITION_PAIRS = ((0, 1), (0, 2), (1, 2), (3, 4), (3, 5), (4, 5), (6, 7))

#: Fingerprints in one block of a posting list; longer lists are compared
#: block by block in separate tasks.
BLOCK = 2048


def fingerprint(text: str | None, words: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> int:
    """SimHash of a text's word shingles; 0 for a text without words."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    starts = np.append(0, ends[:-1])
    n = max(1, len(parts) - words + 1)
    spans = zip(starts[:n].tolist(), (ends[-n:] - 1).tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in spans], dtype="<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 4096):  # bounded memory for very long texts
        rows = hashes[at : at + 4096].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, words: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> DataFrame:
    """(doc_id, fp): the fingerprint of every document as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), words, seed) for t in batch.column(1)]
            fps = np.array(found, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps)], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fp bigint")


def _near(one: np.uint64, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of ``others`` share enough positional bytes with ``one`` and, of
    those, differ in few enough bits."""
    diff = others ^ one
    shared = (diff.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    near = shared >= 8 - max_bits
    near[near] = np.bitwise_count(diff[near]) <= max_bits
    return near


def _forest(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``max_bits``, at most one per fingerprint.

    Grows each group outwards from one member; a fingerprint already reached is
    not compared again, so a list of near copies gives no more links than members.
    """
    links, rest = [], np.unique(fps)
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = _near(one, rest, max_bits)
            if near.any():
                found = rest[near]
                links += [(int(one), int(x)) for x in found]
                queue += list(found)
                rest = rest[~near]
    return links


def _link_lists(max_bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each posting list (a row with an array of fingerprints)."""
    for batch in batches:
        lists = batch.column(0)
        flat = np.asarray(lists.flatten()).view(np.uint64)
        sizes = np.asarray(lists.value_lengths())
        owner = np.repeat(np.arange(len(sizes)), sizes)
        ends = np.cumsum(sizes)
        linked = np.zeros(len(sizes), bool)
        linked[sizes > 64] = True
        # All short lists at once: compare each entry with the k-th after it.
        short = np.flatnonzero(sizes[owner] <= 64)
        own, fps = owner[short], flat[short]
        for k in range(1, int(sizes[sizes <= 64].max(initial=0))):
            same = np.flatnonzero(own[k:] == own[:-k])
            diff = fps[same + k] ^ fps[same]
            linked[own[same[np.bitwise_count(diff) <= max_bits]]] = True
        links = [x for i in np.flatnonzero(linked) for x in _forest(flat[ends[i] - sizes[i] : ends[i]], max_bits)]
        pairs = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """(a, b): links that connect all distinct ``fp`` within ``max_bits`` bits.

    A posting list longer than ``block`` is dealt into blocks, and every two
    blocks meet in a row of their own, so no task holds a whole long list.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the index guarantees four equal bytes for at most four bits")
    fps = fps.select("fp")
    byte = [F.shiftrightunsigned("fp", 8 * i).bitwiseAND(255) for i in range(8)]
    keys = [
        F.lit(k << 16).bitwiseOR(F.shiftleft(byte[i], 8)).bitwiseOR(byte[j])
        for k, (i, j) in enumerate(POSITION_PAIRS)
    ]
    entries = fps.select("fp", F.explode(F.array(*keys)).alias("key"))
    # At most 7 n / block lists are long, each a row of two numbers.
    long = (
        entries.groupBy("key")
        .count()
        .where(F.col("count") > block)
        .select("key", F.ceil(F.col("count") / (block / 2)).alias("parts"))
    )
    part = F.pmod(F.xxhash64("fp"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = (
        entries.join(long, "key", "left")
        .select("fp", "key", F.coalesce("parts", F.lit(1)).alias("parts"))
        .select("fp", "key", part.alias("i"), other.alias("j"))
        .select("fp", "key", F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j"))
    )
    lists = dealt.groupBy("key", "i", "j").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    return lists.select("fps").mapInArrow(partial(_link_lists, max_bits), "a bigint, b bigint").distinct()


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Two documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest ``doc_id`` reachable over
    links, the document's own included. Null and empty texts, and texts of
    white space, have fingerprint zero and link like any other. A null
    ``doc_id`` keeps its row but never names a component that has another id.
    Equal fingerprints are joined first, so copies never reach the index.
    """
    fps = checkpointed(with_fingerprint(docs, words))
    groups = fps.groupBy("fp").agg(F.min("doc_id").alias("first"))
    groups = checkpointed(groups)
    linked = connected_components(fingerprint_links(groups, max_bits))
    named = (
        linked.join(groups, linked.node == groups.fp)
        .groupBy("component")
        .agg(F.min("first").alias("component_id"))
    )
    of_fp = groups.join(
        linked.join(named, "component").select(F.col("node").alias("fp"), "component_id"), "fp", "left"
    ).select("fp", F.coalesce("component_id", "first").alias("component_id"))
    return fps.join(of_fp, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def one_per_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest id.

    A repeated ``doc_id`` keeps one of its rows. Rows without an id cannot be
    told apart by it and all stay. The columns are those of ``docs``.
    """
    kept = near_duplicates(docs, words, max_bits).select(F.col("component_id").alias("doc_id")).distinct()
    rows = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi")
    return rows.dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))
