"""Strings that repeat inside a block of text, from its Burrows-Wheeler transform.

The block's suffixes are sorted once. Common prefixes of neighbours are then
derived by increasing length: an interval of suffixes that share a string is
extended by one byte to the left, and every interval that ends where no length
is known yet gives one. Stopping at a least length leaves exactly the neighbours
that share at least that much.
"""

from __future__ import annotations

import numpy as np

#: Symbols of the block beside its bytes, which are moved up by two.
END, GAP = 0, 1


def joined(parts: list[bytes]) -> np.ndarray:
    """The parts as one array of symbols, with a gap after each and an end that no part holds."""
    flat = np.frombuffer(b"\0".join([*parts, b""]), np.uint8).astype(np.int64) + 2
    flat[np.cumsum([len(p) + 1 for p in parts]) - 1] = GAP
    return np.append(flat, END)


def sorted_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, rank): suffix starts in order, and the place of each suffix.

    Doubles the compared length each round and sorts only suffixes that are
    still tied. The text must end in a symbol of its own.
    """
    n = len(text)
    bits = n.bit_length()
    padded = np.append(text, [END] * 3)
    head = padded[:n] << 27 | padded[1 : n + 1] << 18 | padded[2 : n + 2] << 9 | padded[3 : n + 3]
    if bits <= 27:
        found = np.sort(head << bits | np.arange(n))
        at, value = found & ((1 << bits) - 1), found >> bits
    else:
        at = np.argsort(head, kind="stable")
        value = head[at]
    order, rank = np.empty(n, np.int64), np.empty(n, np.int64)
    slot = np.arange(n)
    fresh = np.append(True, value[1:] != value[:-1])
    length = 4
    while True:
        # Suffixes of one value share the slot of the first until they differ.
        rank[at] = slot[np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))]
        order[slot] = at
        tied = ~(fresh & np.append(fresh[1:], True))
        at, slot = at[tied], slot[tied]
        if not len(at):
            return order, rank
        first, then = rank[at], rank[at + length]
        if 3 * bits <= 63:
            found = np.sort(first << 2 * bits | then << bits | at)
            at, value = found & ((1 << bits) - 1), found >> bits
        else:
            turn = np.lexsort((then, first))
            at, value = at[turn], first[turn] * (n + 1) + then[turn]
        fresh = np.append(True, value[1:] != value[:-1])
        length *= 2


def _ranges(low: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that start at ``low``, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(low - before, sizes)


def shared_prefix_classes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(order, group): sorted suffixes, those that share ``length`` symbols under one number."""
    order, rank = sorted_suffixes(text)
    n = len(text)
    before = order - 1  # the end's symbol stands before the first suffix
    left, symbol = rank[before], text[before]
    # The next and the last place with the same symbol in the transform.
    by_left = np.empty(n, np.int64)
    by_left[left] = np.arange(n)
    same = symbol[by_left[1:]] == symbol[by_left[:-1]]
    following, preceding = np.full(n, n), np.full(n, -1)
    following[by_left[:-1][same]] = by_left[1:][same]
    preceding[by_left[1:][same]] = by_left[:-1][same]

    known = np.zeros(n + 1, bool)  # whether a suffix shares less than `length` with the one before
    known[[0, n]] = True
    low, high = np.array([0]), np.array([n - 1])
    for _ in range(length):
        single = low == high
        alone = left[low[single]]
        low, high = low[~single], high[~single]
        sizes = high - low + 1
        inside = _ranges(low, sizes)
        # Each symbol before an interval gives one longer string: its first and
        # last suffix lie at the symbol's first and last place in the interval.
        first = left[inside[preceding[inside] < np.repeat(low, sizes)]]
        last = left[inside[following[inside] > np.repeat(high, sizes)]]
        low = np.concatenate([alone, np.sort(first)])
        high = np.concatenate([alone, np.sort(last)])
        new = ~known[high + 1]
        low, high = low[new], high[new]
        known[high + 1] = True
        if not len(low):
            break
    return order, np.cumsum(known[:n]) - 1


def repeated_starts(parts: list[bytes], starts: np.ndarray, copies: np.ndarray, length: int) -> list[np.ndarray]:
    """Per part, whether the string of ``length`` bytes at each of its first
    ``starts`` places occurs twice or more, a part counting ``copies`` times."""
    text = joined(parts)
    order, group = shared_prefix_classes(text, length)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    own = _ranges(np.cumsum(sizes) - sizes, starts)
    weight = np.zeros(len(text))
    weight[own] = np.repeat(copies, starts)
    total = np.bincount(group, weights=weight[order])
    again = np.empty(len(text), bool)
    again[order] = total[group] >= 2
    return np.split(again[own], np.cumsum(starts)[:-1])
