"""Lexical search and repeated passages against brute force."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
import zstandard

from clickscope.llm import lexical_search, repeated_text
from clickscope.llm.common import read_table

DOCS = "doc_id bigint, text string, score double, rank int, key string, packed int"


def _terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in found]


def expected_ranks(docs, items, top):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * h + 1))) for t, h in holders.items()}
    found = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 75 + 25 * c.total() * n // max(total, 1)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in _terms(text) if t in c)
            scores.append((-score, doc is None, doc or 0, doc))
        ranked = [(item, r, d, -s) for r, (s, _, _, d) in enumerate(sorted(scores)[:top], 1) if s < 0]
        found += ranked
    return sorted(found)


def _plain(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_ranks_match_brute_force(spark, data_root, tables):
    docs = read_table(spark, f"{data_root}/{tables}", "documents")
    items = read_table(spark, f"{data_root}/{tables}", "benchmark")
    found = sorted(map(tuple, lexical_search.rank_documents(docs, items).collect()))
    texts = dict.fromkeys(_plain(items, "item_id", "text"))
    assert found == expected_ranks(_plain(docs, "doc_id", "text"), texts, 20)


def test_ranks_of_odd_rows(spark, monkeypatch):
    # Made up: ties, nulls, repeated rows, one very long text, accents and symbols.
    r = random.Random(5)
    docs = [(i, " ".join(r.choices("a b c D é x1 ß-y".split(), k=r.randint(0, 9)))) for i in range(80)]
    docs += [(None, "A b"), (80, None), (81, ""), (82, "word " * 50_000 + "rare"), docs[0], docs[1]]
    items = [(1, "a B é"), (2, None), (3, "rare!word"), (4, "none"), (1, "a B é"), (None, "x1"), (5, "a a a b")]
    table = spark.createDataFrame([(*d, 0.5, 1, "k", 2) for d in docs], DOCS)
    wanted = spark.createDataFrame([(*i, 1) for i in items], "item_id bigint, text string, rank int")
    monkeypatch.setattr(lexical_search, "ITEMS", 3)
    found = _plain(lexical_search.rank_documents(table, wanted, top=7), "item_id", "rank", "doc_id", "score")
    key = lambda rows: sorted(rows, key=lambda x: tuple((v is None, v or 0) for v in x))
    assert key(found) == key(expected_ranks_odd(docs, dict.fromkeys(items), 7))
    assert lexical_search.rank_documents(table.limit(0), wanted).count() == 0
    assert lexical_search.rank_documents(table, wanted.limit(0)).count() == 0


def expected_ranks_odd(docs, items, top):
    return [row for item in items for row in expected_ranks(docs, [item], top)]


def expected_removal(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        spans = len(re.findall(rb"\x01+", bytes(gone)))
        yield len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_removed_passages_match_brute_force(spark, data_root, tables):
    docs = _plain(read_table(spark, f"{data_root}/{tables}", "documents"), "doc_id", "text")
    found = sorted(map(tuple, repeated_text.repeated_text_report(spark, f"{data_root}/{tables}").collect()))
    expected = expected_removal([(t or "").encode() for _, t in docs], 200)
    assert found == sorted((d[0], *e) for d, e in zip(docs, expected, strict=True))


@pytest.mark.parametrize("length", [2, 5, 30])
def test_short_repeats(spark, length, monkeypatch):
    # Made up: monotonous, repeated, null and empty texts, and one with zero bytes.
    r = random.Random(length)
    texts = ["".join(r.choices("ab" if i % 2 else "abcdefghij é", k=r.randint(0, 60))) for i in range(30)]
    texts += ["a" * 3000, "long " * 500, texts[3], None, "", "x\0y\0x\0y\0", texts[5] + "z" + texts[7]]
    table = spark.createDataFrame([(i % 33, t, 0.5, 1, "k", 2) for i, t in enumerate(texts)], DOCS)
    found = repeated_text.without_repeats(table, length).collect()
    rows = sorted(
        (x.doc_id, x.n_bytes, sum(s["last"] - s["first"] for s in x.removed), len(x.removed), x.kept_sha256) for x in found
    )
    expected = expected_removal([(t or "").encode() for t in texts], length)
    assert rows == sorted((i % 33, *e) for i, e in enumerate(expected))
    assert all(hashlib.sha256(zstandard.decompress(x.kept)).hexdigest() == x.kept_sha256 for x in found)


def test_frequent_keys_are_refined():
    text = random.Random(1).randbytes(5000)
    row = {"packed": zstandard.compress(text), "runs": []}
    for _, starts, sizes, keys, _ in repeated_text.key_runs([text], 100):
        runs = zip(starts.tolist(), sizes.tolist(), keys.tolist(), strict=True)
        row["runs"] += [{"start": s, "size": n, "key": k, "frequent": True} for s, n, k in runs]
    found = [(at, len(body) - 99) for _, at, body in repeated_text._segments(row, 100)]
    assert sum(n for _, n in found) == 4901 and len(found) > len(row["runs"])


def test_no_documents(spark):
    assert repeated_text.without_repeats(spark.createDataFrame([], DOCS)).count() == 0
