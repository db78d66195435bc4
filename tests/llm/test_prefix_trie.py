"""The conversation trie against a trie built turn by turn."""

import hashlib
import re
import zlib
from collections import defaultdict

import pytest

from clickscope.llm import prefix_trie
from clickscope.llm.common import read_table

TURNS = "conv_id bigint, turn bigint, role string, text string, words int, depth string"


def expected_nodes(rows):
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(ts)] for c, ts in convs.items()}
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c in convs:
        shared = zlib.crc32(str(c).encode()) % 4
        turns = tuple(convs.get(c - c % 20, [])[:shared] + convs[c][shared:])
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in below)
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n, m in members.items()
    )


def found_nodes(turns, **kwargs):
    trie = prefix_trie.prefix_trie(prefix_trie.with_family_opening(prefix_trie.ordered_turns(turns)), **kwargs)
    assert trie.columns == prefix_trie.NODE_COLUMNS
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in trie.collect())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_trie_matches_turn_by_turn(spark, data_root, tables):
    turns = read_table(spark, f"{data_root}/{tables}", "conversations").select("conv_id", "turn", "role", "text")
    assert found_nodes(turns) == expected_nodes([tuple(r) for r in turns.collect()])


def _turns(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS)


@pytest.mark.parametrize("block", [1, 2, 7, 1000])
def test_forests_of_blocks_join(spark, block):
    # Made up: few different short texts, equal conversations, a long one, nulls and repeated rows.
    rows = [(c, t, "user", "ab c"[: (c * t) % 3 + 1]) for c in range(60) for t in range(c % 5 + 1)]
    rows += [(c, t, "user", "same words here") for c in range(100, 130) for t in range(3)]
    rows += [(7, t, None, f"long {t % 3}") for t in range(50)] + [(None, 1, "user", "x"), (8, None, None, None)] + rows[:9]
    assert found_nodes(_turns(spark, rows), block=block) == expected_nodes(rows)


def test_no_conversations(spark):
    assert found_nodes(_turns(spark, [])) == []
