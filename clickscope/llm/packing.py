"""Pack documents into as few fixed-length token sequences as possible.

Pieces of equal length are interchangeable, so the packing is planned on the
number of pieces per length, which never has more entries than a sequence has
tokens, whatever the size of the corpus. The plan is found by bin completion:
take the largest piece left, fill the rest of its sequence (least waste first; of
equal sums the one with the largest pieces), use that pattern as often as pieces
allow, and go on. Branches whose waste already exceeds what a better packing may
waste are cut; best-fit decreasing gives the first incumbent, and the search ends
at the lower bound. A first search tries one filling of each sum, which soon
finds most good packings; a second one tries every filling, each as often as
pieces allow and less often, so it misses no packing unless its steps run out.
A step back that lies far behind the search is kept as a count of the options tried.
Spark then deals every piece to its place in the plan.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.common import checkpointed, read_table, tokenizer_file
from clickscope.llm.token_ids import id_type, map_token_ids

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Patterns each of the two searches may try before the best packing so far stands.
SEARCH_STEPS = 20_000
#: Pieces of one length are numbered in so many parts at once, and in one more
#: for every so many pieces.
PARTS = 64
#: Latest steps of a search that keep their options at hand (about half a MB each).
OPEN_STEPS = 32
PART_PIECES = 1_000_000

Pattern = tuple[tuple[int, int], ...]  # (length, copies), largest first


def lower_bound(counts: dict[int, int], capacity: int) -> int:
    """Sequences that any packing needs: long pieces cannot share one, and
    what fits beside them is limited."""
    n = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        n[length] = count
    many, total = np.cumsum(n), np.cumsum(n * np.arange(capacity + 1))
    best = -(-int(total[-1]) // capacity)
    half = capacity // 2
    for a in range(1, half + 1):
        alone = many[-1] - many[capacity - a]
        large = many[capacity - a] - many[half]
        room = large * capacity - (total[capacity - a] - total[half])
        small = total[half] - total[a - 1]
        best = max(best, int(alone + large + max(0, -(-(small - room) // capacity))))
    return best


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Best-fit decreasing: each piece goes where it leaves the least room."""
    open_: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in sorted(r for r in open_ if r >= length):
            while left and open_[room]:
                pattern, times = open_[room].pop()
                copies = min(room // length, left)
                used = min(times, left // copies)
                if times > used:
                    open_[room].append((pattern, times - used))
                open_[room - copies * length].append(((*pattern, (length, copies)), used))
                left -= used * copies
        each = capacity // length
        if left >= each:
            open_[capacity - each * length].append((((length, each),), left // each))
        if left % each:
            open_[capacity - left % each * length].append((((length, left % each),), 1))
    return [x for same in open_.values() for x in same]


def fillings(counts: Counter, room: int, most_waste: int, every: bool = False) -> Iterator[tuple[int, Pattern]]:
    """(waste, filling) of ``room`` from the pieces left, least waste first: for
    each sum ``every`` filling or only the one with the largest pieces."""
    lengths = sorted(x for x, n in counts.items() if n and x <= room)
    mask = (1 << room + 1) - 1
    sums = [1]  # bit s of sums[k]: the k shortest lengths can add up to s
    for length in lengths:
        reach, left, step = sums[-1], min(counts[length], room // length), 1
        while left:
            step = min(step, left)
            reach |= reach << step * length & mask
            left, step = left - step, step * 2
        sums.append(reach)

    def exact(k: int, target: int) -> Iterator[Pattern]:
        """Fillings of ``target`` from the ``k`` shortest lengths, largest pieces first."""
        if not target:
            yield ()
        while target and k and sums[k] >> target & 1:
            k -= 1
            length = lengths[k]
            for copies in range(min(counts[length], target // length), 0, -1):
                if sums[k] >> target - copies * length & 1:
                    for rest in exact(k, target - copies * length):
                        yield (length, copies), *rest

    for waste in range(min(room, most_waste) + 1):
        for filling in islice(exact(len(lengths), room - waste), None if every else 1):
            yield waste, filling


def plan_packing(
    counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, steps: int = SEARCH_STEPS
) -> list[tuple[Pattern, int]]:
    """Patterns and how often each is used, so that all pieces have a place."""
    best = best_fit(counts, capacity)
    size, floor = sum(n for _, n in best), lower_bound(counts, capacity)
    total = sum(x * n for x, n in counts.items())

    def options(every: bool) -> Iterator[tuple[int, Pattern, int]]:
        """(waste, pattern, times) for the largest piece left."""
        first = max(x for x, n in left.items() if n)
        last = path[-1][0] if every and path and path[-1][0][0][0] == first else None
        after = (capacity - sum(x * n for x, n in last), last) if last else None
        others = left - Counter({first: 1})
        for waste, rest in fillings(others, capacity - first, (size - 1) * capacity - total - spent, every):
            merged = Counter({first: 1})
            for x, n in rest:
                merged[x] += n
            pattern = tuple(sorted(merged.items(), reverse=True))
            # Patterns of the same largest piece come in order, not in every order.
            if after and (waste < after[0] or waste == after[0] and pattern >= after[1]):
                continue
            most = min(left[x] // n for x, n in pattern)
            for times in range(most, 0 if every else most - 1, -1):
                yield waste, pattern, times

    for every in (False, True):
        left, path, spent = Counter(counts), [], 0  # path: pattern, times, waste before, options tried
        choice, tried, tries = options(every), 0, steps
        at_hand: dict[int, Iterator] = {}  # options of the latest steps, by depth
        while size > floor and tries:
            tries -= 1
            waste, pattern, times = next(choice, (0, (), 0))
            tried += 1
            if pattern and spent + waste * times > (size - 1) * capacity - total:
                if every:
                    continue
                pattern = ()
            if pattern:
                for x, n in pattern:
                    left[x] -= n * times
                at_hand[len(path)] = choice
                at_hand.pop(len(path) - OPEN_STEPS, None)
                path.append((pattern, times, spent, tried))
                spent += waste * times
                if any(left.values()):
                    choice, tried = options(every), 0
                    continue
                used = sum(t for _, t, _, _ in path)
                if used < size:
                    best, size = [(p, t) for p, t, _, _ in path], used
            elif not path:
                break
            pattern, times, spent, tried = path.pop()  # take back the last pattern
            for x, n in pattern:
                left[x] += n * times
            choice = at_hand.pop(len(path), None) or islice(options(every), tried, None)
    return best


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, steps: int = SEARCH_STEPS
) -> DataFrame:
    """``pieces`` with their place: sequence_id and offset, gapless from 0.

    Needs an integer column ``length`` from 1 to ``capacity`` and keeps every
    other column; ``sequence_id``, ``offset``, ``_part`` and ``_number`` must not
    be among them. More ``steps`` search longer for a packing with fewer sequences. Only
    counts leave the tasks: one per length and part, that is at most
    ``capacity`` times ``PARTS`` and one more for every ``PART_PIECES`` pieces.
    """
    columns = pieces.columns
    pieces = checkpointed(pieces)
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    parts = F.lit([PARTS + counts.get(x, 0) // PART_PIECES for x in range(1, capacity + 1)])
    salt = F.pmod(F.xxhash64(*columns), F.element_at(parts, F.col("length").cast("int")))
    dealt = pieces.withColumn("_part", salt)
    found = sorted(map(tuple, dealt.groupBy("length", "_part").count().collect()))
    lengths, part, size = np.array(found, np.int64).reshape(-1, 3).T
    codes, before = lengths << 32 | part, np.cumsum(size) - size
    before -= before[np.searchsorted(lengths, lengths)]  # pieces of the same length in earlier parts
    given, slots, base = Counter(), [], 0
    for pattern, times in plan_packing(counts, capacity, steps):
        offset = 0
        for length, copies in pattern:
            slots.append((length << 40 | given[length], given[length], times, base, offset))
            given[length] += copies * times
            offset += copies * length
        base += times
    keys, first, times, bases, offsets = np.array(sorted(slots), np.int64).reshape(-1, 5).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, part, number = (np.asarray(batch[c], dtype=np.int64) for c in ("length", "_part", "_number"))
            rank = before[np.searchsorted(codes, length << 32 | part)] + number - 1
            at = np.searchsorted(keys, length << 40 | rank, side="right") - 1
            copy, turn = np.divmod(rank - first[at], times[at])
            places = [pa.array(bases[at] + turn), pa.array(offsets[at] + copy * length)]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), *places], [*columns, "sequence_id", "offset"]
            )

    order = Window.partitionBy("length", "_part").orderBy(*columns)
    schema = dealt.drop("_part").schema.add("sequence_id", "long").add("offset", "long")
    return dealt.withColumn("_number", F.row_number().over(order)).mapInArrow(run, schema)


def cut_documents(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """(doc_id, piece, start, length, ids): documents as pieces of at most
    ``capacity`` tokens, each document closed by ``end_id``.

    Only longer documents are cut; the first piece takes what is left over, so
    all others fill a sequence. Null text counts as empty.
    """
    ids_as = id_type(tokenizer)

    def rows(keys: pa.Array, ids: list[bytes]) -> pa.RecordBatch:
        owner, number, start, length, pieces = [], [], [], [], []
        for i, raw in enumerate(ids):
            raw, at = np.append(np.frombuffer(raw, ids_as), end_id).astype("<u4").tobytes(), 0
            n = len(raw) // 4
            for k in range(-(-n // capacity)):
                to = (n - 1) % capacity + 1 + k * capacity
                owner.append(i)
                number.append(k)
                start.append(at)
                length.append(to - at)
                pieces.append(raw[4 * at : 4 * to])
                at = to
        return pa.RecordBatch.from_arrays(
            [
                keys.take(pa.array(owner, pa.int64())), pa.array(number, pa.int32()), pa.array(start, pa.int64()),
                pa.array(length, pa.int64()), pa.array(pieces, pa.binary()),
            ],
            ["doc_id", "piece", "start", "length", "ids"],
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_token_ids(docs, tokenizer, rows, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, steps: int = SEARCH_STEPS
) -> DataFrame:
    """Every document's pieces with checksum, sequence and offset.

    The plan needs lengths only, so token ids are summed up where they are
    made and never shuffled.
    """
    pieces = cut_documents(docs, tokenizer, capacity)
    return pack_pieces(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity, steps
    )


def packing_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
