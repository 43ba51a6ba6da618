"""Shingling, MinHash signatures, and an inverted-index similarity join over a bounded tile."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: shingle ``width`` in words and Jaccard threshold in ``percent``.

    ``coordinates`` is the signature length. ``miss_chance`` bounds the false-negative rate: the
    probability that two texts exactly at the threshold match on too few coordinates to be
    compared. That probability drops quickly above the threshold.
    """

    width: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_chance: float = 1e-5
    # Minimum number of coordinates on which two signatures must match.
    least_collisions: int = field(init=False)

    def __post_init__(self):
        n, p = self.coordinates, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        threshold = sum(cdf <= self.miss_chance for cdf in itertools.accumulate(pmf))
        object.__setattr__(self, "least_collisions", max(1, threshold))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct 64-bit shingle hashes. Text under ``width`` words is one shingle."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    num_shingles = max(len(words) - width + 1, 1)
    shingles = hashes[:num_shingles].copy()
    for offset in range(1, min(width, len(words))):
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
        shingles += hashes[offset : offset + num_shingles]
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def permutations(num_permutations: int) -> np.ndarray:
    """Return a column vector of odd multipliers, each defining a permutation of 64-bit hashes."""
    multipliers = [
        xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(num_permutations)
    ]
    return np.array(multipliers, np.uint64)[:, None]


def signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature: the minimum shingle hash under each permutation."""
    min_hashes = np.full(len(multipliers), np.iinfo(np.int64).max)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        permuted = multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]
        np.minimum(min_hashes, permuted.view(np.int64).min(axis=1), out=min_hashes)
    return min_hashes


def join_tile(
    sets: pa.Table,
    groups: np.ndarray,
    probes: np.ndarray,
    indexed: np.ndarray,
    config: SimilarityConfig,
) -> np.ndarray:
    """Join ``probes`` against the ``indexed`` sets and return group labels with matches merged.

    Each probe merges only the short posting lists in its ``prefix``, which together contain every
    match. It then looks up those candidates in its long lists by binary search (Sarawagi and
    Kirpal, "Efficient set joins on similarity predicates", 2004). Candidates with enough collisions
    are verified against their full shingle sets. Sets already in the same group are never compared.
    """
    num_sets, groups = len(sets), groups.copy()
    signatures = (
        sets["signature"].combine_chunks().flatten().to_numpy().reshape(num_sets, -1)
    )
    index_keys = signatures + np.arange(config.coordinates)
    list_ids = np.unique(index_keys, return_inverse=True)[1].reshape(num_sets, -1)
    postings = np.sort((list_ids[indexed] * num_sets + indexed[:, None]).ravel())
    set_ids = postings % num_sets
    offsets = np.searchsorted(
        postings, np.arange(list_ids.max() + 2) * num_sets
    ).tolist()
    sizes, bitmaps = _build_bitmaps(
        [np.frombuffer(buf, np.uint64) for buf in sets["shingles"].to_pylist()]
    )

    prefixes = sets["prefix"].combine_chunks()
    for probe in probes.tolist():
        in_other_group = groups != groups[probe]
        if not in_other_group[indexed].any():
            continue
        prefix = prefixes[probe].values.to_numpy()
        prefix_hits = [
            set_ids[offsets[i] : offsets[i + 1]]
            for i in list_ids[probe, prefix].tolist()
        ]
        collisions = np.bincount(np.concatenate(prefix_hits), minlength=num_sets)
        candidates = np.flatnonzero((collisions > 0) & in_other_group)
        lookup_keys = (
            np.delete(list_ids[probe], prefix)[:, None] * num_sets + candidates
        )
        found = (
            postings.take(np.searchsorted(postings, lookup_keys), mode="clip")
            == lookup_keys
        )
        matches = candidates[
            collisions[candidates] + found.sum(axis=0) >= config.least_collisions
        ]

        overlap = np.bitwise_count(bitmaps[matches] & bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )
        is_similar = 100 * overlap >= config.percent * (
            sizes[matches] + sizes[probe] - overlap
        )
        if is_similar.any():
            groups[np.isin(groups, groups[matches[is_similar]])] = groups[probe]
    return groups


def _build_bitmaps(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's size and its bitmap over the shingles that occur in multiple sets."""
    all_shingles = np.sort(np.concatenate(sets))
    repeated = all_shingles[1:][all_shingles[1:] == all_shingles[:-1]]
    shared = np.concatenate([repeated[:1], repeated[1:][repeated[1:] != repeated[:-1]]])
    bitmaps = np.zeros((len(sets), -(-len(shared) // 64)), np.uint64)
    for row, shingles in enumerate(sets if len(shared) else ()):
        positions = np.searchsorted(shared, shingles)
        bits = np.zeros(64 * bitmaps.shape[1], bool)
        bits[positions[shared.take(positions, mode="clip") == shingles]] = True
        bitmaps[row] = np.packbits(bits).view(np.uint64)
    return np.array([len(shingles) for shingles in sets]), bitmaps
