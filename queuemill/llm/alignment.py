"""Sequence alignment for two lists of line hashes. An alignment is an increasing list of index pairs."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np

Alignment = list[tuple[int, int]]

# A subproblem: one index range in each of the two lists.
_Region = tuple[range, range]
_Splitter = Callable[[Sequence[int], Sequence[int], range, range], list[_Region]]


def longest_common_subsequence(a: Sequence[int], b: Sequence[int]) -> Alignment:
    """Compute an LCS alignment in linear space using Hirschberg's algorithm with bit-parallel rows."""
    common = set(a) & set(b)
    a_indices, b_indices = (
        [idx for idx, line in enumerate(lines) if line in common] for lines in (a, b)
    )
    pairs = _align(
        [a[idx] for idx in a_indices], [b[idx] for idx in b_indices], _hirschberg_split
    )
    return [(a_indices[i], b_indices[j]) for i, j in pairs]


def patience_diff(a: Sequence[int], b: Sequence[int]) -> Alignment:
    """Anchor on lines that are unique in both lists, then recursively align the gaps.

    Regions with no shared unique line fall back to a longest common subsequence split.
    """
    return _align(a, b, _split_at_anchors)


def _align(a: Sequence[int], b: Sequence[int], split: _Splitter) -> Alignment:
    pairs = []
    regions = [(range(len(a)), range(len(b)))]
    while regions:
        left, right = regions.pop()
        while left and right and a[left[0]] == b[right[0]]:
            pairs.append((left[0], right[0]))
            left, right = left[1:], right[1:]
        while left and right and a[left[-1]] == b[right[-1]]:
            pairs.append((left[-1], right[-1]))
            left, right = left[:-1], right[:-1]
        if not set(a[left.start : left.stop]).isdisjoint(b[right.start : right.stop]):
            regions += split(a, b, left, right)
    return sorted(pairs)


def _split_at_anchors(
    a: Sequence[int], b: Sequence[int], left: range, right: range
) -> list[_Region]:
    unique_in_a = _unique_lines(a, left)
    unique_in_b = _unique_lines(b, right)
    matches = [
        (idx, unique_in_b[line])
        for line, idx in unique_in_a.items()
        if line in unique_in_b
    ]
    if not matches:
        return _hirschberg_split(a, b, left, right)
    boundaries = [
        (left.start, right.start),
        *_longest_increasing_subsequence(matches),
        (left.stop, right.stop),
    ]
    return [
        (range(i, k), range(j, m)) for (i, j), (k, m) in zip(boundaries, boundaries[1:])
    ]


def _unique_lines(lines: Sequence[int], indices: range) -> dict[int, int]:
    counts = Counter(lines[indices.start : indices.stop])
    return {lines[idx]: idx for idx in indices if counts[lines[idx]] == 1}


def _longest_increasing_subsequence(pairs: Alignment) -> Alignment:
    """Find the longest subsequence of pairs with increasing second values, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect.bisect(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _hirschberg_split(
    a: Sequence[int], b: Sequence[int], left: range, right: range
) -> list[_Region]:
    if len(left) == 1:
        return [(left, range(b.index(a[left[0]], right.start), right.stop))]
    middle = len(left) // 2
    a_slice = a[left.start : left.stop]
    b_slice = b[right.start : right.stop]
    forward = _lcs_prefix_lengths(a_slice[:middle], b_slice)
    backward = _lcs_prefix_lengths(a_slice[middle:][::-1], b_slice[::-1])
    split_idx = int(np.argmax(forward + backward[::-1]))
    return [(left[:middle], right[:split_idx]), (left[middle:], right[split_idx:])]


def _lcs_prefix_lengths(a: Sequence[int], b: Sequence[int]) -> np.ndarray:
    """Return the length of the longest common subsequence of ``a`` and each prefix of ``b``.

    Uses the bit-vector recurrence of Crochemore, Iliopoulos, Pinzon and Reid (2001).
    """
    positions = defaultdict(list)
    for idx, line in enumerate(b):
        positions[line].append(idx)
    match_mask = lru_cache(1024)(lambda line: sum(1 << idx for idx in positions[line]))

    row = ones = (1 << len(b)) - 1
    for line in filter(positions.__contains__, a):
        matched = row & match_mask(line)
        row = ((row + matched) | (row - matched)) & ones
    increments = np.frombuffer(
        (row ^ ones).to_bytes(len(b) // 8 + 1, "little"), np.uint8
    )
    return np.insert(
        np.unpackbits(increments, count=len(b), bitorder="little").cumsum(), 0, 0
    )
