"""Keep documents that are mostly content, judged line by line.

A linear-chain conditional random field labels every line of a text as content
or boilerplate. It sees each line's length, symbols, capitals, digits, ending
and repeats, and how labels follow each other; Viterbi decoding gives the most
likely sequence. A document is kept if enough of its words stand in
content lines and it passes the base rules on length and repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.common import labelled_texts, read_table

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Least share of words in content lines.
CONTENT_SHARE = 0.5
#: Labelled documents of each quality that the field learns from, about.
DOCUMENTS_PER_CLASS = 1000

_SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\v\f\r"
_DIGITS = b"0123456789"
#: Values of a line's features: words, symbols per word, and five yes/no ones.
_RADIX = (4, 4, 2, 2, 2, 2, 2)
_CODES = int(np.prod(_RADIX))


def line_codes(lines: list[bytes]) -> tuple[list[int], list[int]]:
    """(code, words) of every line; a code numbers a combination of feature values."""
    codes, sizes, seen = [], [], set()
    for line in lines:
        words = line.split()
        n = len(words)
        symbols = len(line) - len(line.translate(None, _SYMBOLS))
        code = (n > 2) + (n > 5) + (n > 15)
        code = code * 4 + (symbols > 0) + (10 * symbols > n) + (2 * symbols > n)
        code = code * 2 + line.isupper()
        code = code * 2 + (10 * (len(line) - len(line.translate(None, _DIGITS))) > len(line))
        code = code * 2 + (line.rstrip()[-1:] in b".!?:;")
        code = code * 2 + (2 * len(set(words)) < n)
        codes.append(code * 2 + (line in seen))
        sizes.append(n)
        seen.add(line)
    return codes, sizes


def _one_hot(codes: np.ndarray) -> np.ndarray:
    """Rows of 0/1, a column for each value of each feature."""
    digits = np.stack(np.unravel_index(codes, _RADIX), axis=1)
    starts = np.cumsum((0, *_RADIX[:-1]))
    out = np.zeros((len(codes), sum(_RADIX)))
    np.put_along_axis(out, digits + starts, 1.0, axis=1)
    return out


class LineLabeller:
    """A two-state linear-chain conditional random field (state 1: content)."""

    def __init__(self, emission: np.ndarray, moves: np.ndarray):
        """``emission``: score of content over boilerplate for every code;
        ``moves[a, b]``: score of label b after label a."""
        self.emission, self.moves = emission.tolist(), moves.tolist()

    def label(self, codes: list[int]) -> list[bool]:
        """Viterbi decoding: the best label sequence, content on ties."""
        (aa, ab), (ba, bb) = self.moves
        lead, back = 0.0, []  # of content over boilerplate, so far
        for i, code in enumerate(codes):
            if i:
                stay, turn = lead + bb >= ab, lead + ba > aa
                lead = (lead + bb if stay else ab) - (lead + ba if turn else aa)
                back.append((turn, stay))
            lead += self.emission[code]
        labels = [lead >= 0] if codes else []
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def fit_labeller(documents: list[tuple[list[int], int]], rounds: int = 150) -> LineLabeller:
    """Fit from (line codes, quality) of whole documents.

    Lines take their document's quality first. A fit without label moves then
    finds the lines of poor documents that look like content; they are relabelled
    before the chain is fitted. Without documents of both qualities all lines
    count as content.
    """
    documents = sorted((d for d in documents if d[0]), key=lambda d: -len(d[0]))
    if len({y for _, y in documents}) < 2:
        return LineLabeller(np.ones(_CODES), np.zeros((2, 2)))
    sizes = np.array([len(c) for c, _ in documents])
    codes = np.concatenate([c for c, _ in documents])
    quality = np.repeat([float(y) for _, y in documents], sizes)
    seen, at = np.unique(codes, return_inverse=True)
    table = _one_hot(np.arange(_CODES))
    rows = table[seen]
    # Lines of both qualities weigh the same.
    weight = np.where(quality > 0, 0.5 / quality.sum(), 0.5 / (1 - quality).sum())
    w = np.zeros(rows.shape[1])
    for _ in range(rounds * 4):
        p = 1 / (1 + np.exp(-(rows @ w)))[at]
        w += 2.0 * (rows.T @ np.bincount(at, weight * (quality - p), len(seen)) - 1e-3 * w)
    labels = np.where(quality > 0, 1, (rows @ w > 0)[at]).astype(int)

    starts = np.cumsum(sizes) - sizes
    active = [starts[: np.searchsorted(-sizes, -t, side="left")] + t for t in range(sizes[0])]
    after = np.concatenate(active[1:]) if len(active) > 1 else np.zeros(0, int)
    seen_moves = np.bincount(labels[after - 1] * 2 + labels[after], minlength=4).reshape(2, 2)
    moves = np.zeros((2, 2))
    for _ in range(rounds):
        scores = np.zeros((len(codes), 2))
        scores[:, 1] = (rows @ w)[at]
        # Forward and backward sums, all documents side by side.
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, len(active)):
            i = active[t]
            ahead[i] += np.logaddexp.reduce(ahead[i - 1][:, :, None] + moves, axis=1)
        for t in range(len(active) - 1, 0, -1):
            i = active[t]
            behind[i - 1] = np.logaddexp.reduce(moves + (scores[i] + behind[i])[:, None, :], axis=2)
        both = ahead + behind
        norm = np.logaddexp(both[:, 0], both[:, 1])
        p = np.exp(both[:, 1] - norm)
        pair = ahead[after - 1][:, :, None] + moves + (scores[after] + behind[after])[:, None, :]
        expected = np.exp(pair - norm[after][:, None, None]).sum(axis=0)
        n = len(codes)
        w += 2.0 * (rows.T @ np.bincount(at, labels - p, len(seen)) / n - 1e-3 * w)
        moves += 1.0 * ((seen_moves - expected) / n - 1e-3 * moves)
    return LineLabeller(table @ w, moves)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more in the text."""
    n = len(words)
    if n < 4:
        return 0
    last = dict(zip(words, range(n)))
    ids = np.fromiter(map(last.__getitem__, words), np.int64, n)
    if n < 1 << 21:
        keys = (ids[:-2] * n + ids[1:-1]) * n + ids[2:]
    else:
        pairs = np.unique(ids[:-2] * n + ids[1:-1], return_inverse=True)[1]
        keys = pairs * n + ids[2:]
    _, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
    if len(counts) == len(keys):
        return 0
    twice = counts[at] > 1
    inside = np.zeros(n, bool)
    for k in range(3):
        inside[k : n - 2 + k] |= twice
    return int(inside.sum())


def judge_text(labeller: LineLabeller, text: str | None) -> dict:
    """All measures of a text and the verdict; a null text has no words."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    n, repeats = len(words), repeated_words(words)
    failed = n < LEAST_WORDS or 100 * repeats > MOST_REPEATED_PERCENT * n
    codes, sizes = line_codes(lines)
    content = sum(s for s, good in zip(sizes, labeller.label(codes), strict=True) if good)
    share = content / n if n else 0.0
    return {
        "n_words": n,
        "word_chars": len(text) - (len(raw) - len(raw.translate(None, _SPACE))),
        "n_symbols": len(raw) - len(raw.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeats,
        "base_failed": failed,
        "kept": not failed and share >= CONTENT_SHARE,
        "content_share": share,
    }


_MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, content_share double"
)


def learn_lines(docs: DataFrame, labels: DataFrame, per_class: int = DOCUMENTS_PER_CLASS) -> LineLabeller:
    """Fit the field on documents that ``labels`` (doc_id, quality) rates 0 or 1.

    Their line codes, two bytes a line, are what reaches the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = ([x for x in t.as_py().encode("utf-8", "surrogatepass").split(b"\n") if x.strip()] for t in batch.column(0))
            found = [np.array(line_codes(x)[0], "<u2").tobytes() for x in lines]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["codes", "y"])

    found = labelled_texts(docs, labels, "quality", per_class).mapInArrow(run, "codes binary, y int").collect()
    rows = sorted((bytes(r.codes), r.y) for r in found)
    return fit_labeller([(np.frombuffer(c, "<u2").tolist(), y) for c, y in rows])


def judge_documents(docs: DataFrame, labeller: LineLabeller) -> DataFrame:
    """doc_id and all measures of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_pylist([judge_text(labeller, t.as_py()) for t in batch.column(1)])
            if batch.num_rows:
                yield from found.add_column(0, "doc_id", batch.column(0)).combine_chunks().to_batches()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {_MEASURES}")


def keep_content(docs: DataFrame, labeller: LineLabeller) -> DataFrame:
    """The rows of ``docs`` that are kept, unchanged."""

    @F.arrow_udf("boolean")
    def kept(texts: pa.Array) -> pa.Array:
        return pa.array([judge_text(labeller, t.as_py())["kept"] for t in texts], pa.bool_())

    return docs.where(kept("text"))


def line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return judge_documents(docs, learn_lines(docs, read_table(spark, tables_dir, "labels")))
