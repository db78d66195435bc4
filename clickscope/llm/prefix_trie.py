"""Trie of the openings that conversations share.

Conversations are sorted by their turns, so those with a common opening are
neighbours. In each block of the sorted rows, neighbours are merged by the number
of turns they share, most first, with a union-find: every merge gives the node
where they part, and climbing from one merge to the next gives the nodes between.
Only nodes on the way to a block's first and last conversation can go on in
another block. These are reduced to sums, added up over all blocks, and linked
to their parents at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.common import WORD, read_table, stored
from clickscope.operators.joins import broadcast_if_small

#: Conversations whose trie is built at once.
BLOCK = 50_000
#: Conversations of one family start with the same turns, up to this many.
FAMILY, MOST_SHARED = 20, 3

_NODE = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("depth", pa.int64()),
        ("parent_conv_id", pa.int64()),
        ("n_convs", pa.int64()),
        ("n_children", pa.int64()),
        ("n_leaves", pa.int64()),
        ("saved_tokens", pa.int64()),
        ("ends_sha256", pa.string()),
        # Only of nodes that other blocks may share, and the last for their children as well.
        ("joint", pa.binary()),
        ("words", pa.int64()),
        ("ends", pa.string()),
        ("parent_joint", pa.binary()),
    ]
)
_NODE_SQL = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, joint binary, words bigint, ends string, parent_joint binary"
)
NODE_COLUMNS = _NODE.names[:8]


def ordered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's turns as digests with their number of words.

    Sorted by ``turn`` (null first), then role and text. Null roles and texts
    count as empty. Rows without a ``conv_id`` belong to no conversation.
    """
    filled = turns.where("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    said = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    return (
        filled.select("conv_id", place.alias("at"), F.unhex(F.md5(said)).alias("said"), F.regexp_count("text", F.lit(WORD)).alias("words"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("at", "said", "words"))).alias("turns"))
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["said"].alias("said"), t["words"].cast("long").alias("words"))).alias("turns"))
    )


def with_family_opening(convs: DataFrame, family: int = FAMILY, most: int = MOST_SHARED) -> DataFrame:
    """Conversations whose first turns are those of their family's first conversation.

    ``conv_id - conv_id % family`` names that conversation, crc32 of the id as
    text gives how many turns are taken, from none to ``most``. Where the family's first
    conversation is shorter or missing, so is the opening.
    """
    shared = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most + 1)).cast("int")
    openings = convs.where(F.col("conv_id") % family == 0).select(
        F.col("conv_id").alias("head"), F.slice("turns", 1, most).alias("opening")
    )
    own = F.slice("turns", shared + 1, F.greatest(F.size("turns"), F.lit(1)))
    return (
        convs.withColumn("head", F.col("conv_id") - F.col("conv_id") % family)
        .join(openings, "head", "left")
        .select("conv_id", F.concat(F.coalesce(F.slice("opening", 1, shared), F.slice("turns", 1, 0)), own).alias("turns"))
    )


@dataclass
class _Top:
    """The highest node found so far above some neighbouring conversations."""

    depth: int
    n_convs: int
    conv_id: int
    sample: int  # a conversation below it
    edge: int | None = None  # 0 or -1: on the way to the block's first or last conversation
    ends: str | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    below: list[dict] = field(default_factory=list)  # children that still need their parent


def _joints(turns: list[bytes]) -> list[bytes]:
    """A name for every prefix of ``turns``, the empty one first."""
    names = [b""]
    for said in turns:
        names.append(hashlib.md5(names[-1] + said, usedforsecurity=False).digest())
    return names


def block_nodes(said: list[list[bytes]], words: list[list[int]], ids: list[list[int]]) -> list[dict]:
    """Nodes of the trie of distinct sorted turn lists; ``ids`` has each one's conversations."""
    last = len(said) - 1
    paths = {0: _joints(said[0]), -1: _joints(said[-1])}
    rows: list[dict] = []

    def finish(top: _Top) -> _Top:
        """Give out a node and return its parent, as far as known from below."""
        own = 0 if top.depth == 0 else words[top.sample][top.depth - 1]
        row = dict.fromkeys(_NODE.names)
        row |= {"conv_id": top.conv_id, "depth": top.depth, "n_convs": top.n_convs, "n_children": top.children}
        above = _Top(top.depth - 1, top.n_convs, top.conv_id, top.sample, top.edge)
        if top.edge is None:
            row["n_leaves"] = max(1, top.leaves)
            row["saved_tokens"] = top.saved + (top.n_convs - 1) * own
            row["ends_sha256"] = hashlib.sha256((top.ends or "").encode()).hexdigest()
            above.children, above.leaves, above.saved, above.below = 1, row["n_leaves"], row["saved_tokens"], [row]
        else:
            path = paths[top.edge]
            row |= {"n_leaves": top.leaves, "saved_tokens": top.saved, "words": own, "ends": top.ends}
            row |= {"joint": path[top.depth], "parent_joint": path[top.depth - 1] if top.depth else None}
        for child in top.below:
            child["parent_conv_id" if top.edge is None else "parent_joint"] = top.conv_id if top.edge is None else row["joint"]
        rows.append(row)
        return above

    tops = [
        _Top(len(s), len(i), i[0], at, 0 if at == 0 else -1 if at == last else None, ",".join(map(str, i)))
        for at, (s, i) in enumerate(zip(said, ids, strict=True))
    ]
    group = list(range(len(said)))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    def climbed(top: _Top, depth: int) -> _Top:
        while top.depth > depth:
            top = finish(top)
        return top

    shared = []
    for at in range(1, len(said)):
        a, b = said[at - 1], said[at]
        same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        shared.append((-same, at))
    for depth, at in sorted(shared):
        one, other = find(at - 1), find(at)
        a, b = climbed(tops[one], -depth), climbed(tops[other], -depth)
        a.n_convs, a.conv_id = a.n_convs + b.n_convs, min(a.conv_id, b.conv_id)
        a.children, a.leaves, a.saved = a.children + b.children, a.leaves + b.leaves, a.saved + b.saved
        a.below += b.below
        a.edge = a.edge if a.edge is not None else b.edge
        a.ends = a.ends if a.ends is not None else b.ends
        group[other], tops[one] = one, a
    finish(climbed(tops[find(0)], 0))
    return rows


def _blocks(block: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    said: list[list[bytes]] = []
    words: list[list[int]] = []
    ids: list[list[int]] = []
    held = 0
    for batch in batches:
        for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            mine = [t["said"] for t in turns]
            if said and said[-1] == mine:
                ids[-1].append(conv_id)
            else:
                said.append(mine)
                words.append([t["words"] for t in turns])
                ids.append([conv_id])
            held += 1
            if held == block:
                yield pa.RecordBatch.from_pylist(block_nodes(said, words, ids), _NODE)
                said, words, ids, held = [], [], [], 0
    if held:
        yield pa.RecordBatch.from_pylist(block_nodes(said, words, ids), _NODE)


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each joint's conversations, whose parts come one after the other."""
    names = ["joint", "ends_sha256"]
    joint, running = None, None
    for batch in batches:
        for name, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if name == joint:
                running.update(b"," + part.encode())
                continue
            if running:
                yield pa.record_batch([pa.array([joint]), pa.array([running.hexdigest()])], names)
            joint, running = name, hashlib.sha256(part.encode())
    if running:
        yield pa.record_batch([pa.array([joint]), pa.array([running.hexdigest()])], names)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joints with their parents, and sums over all that lies below them."""
    nodes = {row["joint"]: row for batch in batches for row in batch.to_pylist()}
    none = hashlib.sha256(b"").hexdigest()
    for row in sorted(nodes.values(), key=lambda r: -r["depth"]):
        row["n_leaves"] = max(1, row["n_leaves"])
        row["saved_tokens"] += (row["n_convs"] - 1) * row["words"]
        row["ends_sha256"] = row["ends_sha256"] or none
        above = nodes.get(row["parent_joint"])
        if above:
            row["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved_tokens"] += row["saved_tokens"]
    rows = list(nodes.values())
    for at in range(0, len(rows), 10_000):
        yield pa.RecordBatch.from_pylist(rows[at : at + 10_000], _NODE)


def prefix_trie(convs: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every distinct opening of ``convs`` (conv_id, turns) as a node.

    A node is named by its smallest conversation and its depth in turns. It has
    the conversations that start with it (``n_convs``), its children, the childless nodes
    below it (itself, if it has no child), the words that its subtree saves when
    shared turns are stored once, and the digest of the conversations that end at it. The root has no
    turns. No conversations give no nodes.

    The nodes that blocks share are at most two paths per block of ``block``
    conversations; only these are linked in one task.
    """
    rows = stored(convs, "conversations")
    nodes = stored(
        rows.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id").mapInArrow(partial(_blocks, block), _NODE_SQL),
        "trie-nodes",
    )
    shared = nodes.where("joint is not null")
    ends = (
        shared.where("ends is not null")
        .select("joint", "ends", F.substring_index("ends", ",", 1).cast("long").alias("first"))
        .repartition("joint")
        .sortWithinPartitions("joint", "first")
        .select("joint", "ends")
        .mapInArrow(_hashed_ends, "joint binary, ends_sha256 string")
    )
    total = lambda name: F.sum(name).alias(name)
    joints = (
        shared.groupBy("joint")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.max(c).alias(c) for c in ("depth", "words", "parent_joint")),
            *map(total, ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        )
        .join(ends, "joint", "left")
        .select(*(F.col(c) if c not in ("parent_conv_id", "ends") else F.lit(None).alias(c) for c in _NODE.names))
    )
    linked = stored(joints.coalesce(1).mapInArrow(_linked, _NODE_SQL), "trie-joints")
    parents = broadcast_if_small(linked.select(F.col("joint").alias("parent_joint"), F.col("conv_id").alias("above")))
    inner = (
        nodes.where("joint is null")
        .join(parents, "parent_joint", "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    )
    return inner.select(*NODE_COLUMNS).union(linked.select(*NODE_COLUMNS))


def prefix_trie_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations, each with the opening of its family."""
    return prefix_trie(with_family_opening(ordered_turns(read_table(spark, tables_dir, "conversations"))))
