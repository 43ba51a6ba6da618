"""A support vector machine on a gap-weighted subsequence kernel, with Nyström landmarks.

The kernel follows Lodhi et al., "Text classification using string kernels", 2002: word similarity
is based on shared subsequences, each down-weighted by the number of characters it skips. This
makes it robust to character insertions.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

MAX_WORD_LENGTH = 32

_FEATURE_BITS = 22
_WORD_BATCH_SIZE = 512


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel over subsequences of the given ``lengths``, with up to ``max_gap`` skips.

    Each skipped character multiplies the weight by ``decay``. Words are padded with a boundary
    marker at each end. At least one length must be 3 or less so that every word has a subsequence.
    """

    lengths: tuple[int, ...] = (3, 4)
    max_gap: int = 2
    decay: float = 0.7
    _patterns: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def embed(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of sparse unit vectors as (word indices, feature IDs, feature values)."""
        words = np.asarray(words, object)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        for size in np.unique(sizes).tolist():
            positions, gaps = self._subsequences(size + 2)
            bucket = np.flatnonzero(sizes == size)
            for start in range(0, len(bucket), _WORD_BATCH_SIZE):
                indices = bucket[start : start + _WORD_BATCH_SIZE]
                codepoints = np.zeros((len(indices), size + 3), np.uint32)
                codepoints[:, [0, size + 1]] = ord(" ")
                codepoints[:, 1:-2] = (
                    words[indices].astype(f"U{size}")[:, None].view(np.uint32)
                )
                yield indices, *self._unit_vectors(codepoints, positions, gaps)

    def matrix(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the word-by-landmark kernel matrix by joining on feature ID."""
        lm_indices, lm_features, lm_values = (
            np.concatenate(parts)
            for parts in zip(
                *(_flatten_to_coo(*batch) for batch in self.embed(landmarks))
            )
        )
        order = np.argsort(lm_features, kind="stable")
        lm_indices = lm_indices[order]
        lm_features = lm_features[order]
        lm_values = lm_values[order]

        result = np.zeros((len(words), len(landmarks)), np.float32)
        for indices, features, values in self.embed(words):
            rows, features, values = _flatten_to_coo(
                np.arange(len(indices)), features, values
            )
            starts = np.searchsorted(lm_features, features)
            counts = np.searchsorted(lm_features, features, "right") - starts
            matches = np.arange(counts.sum()) + np.repeat(
                starts + counts - counts.cumsum(), counts
            )
            flat_indices = (
                np.repeat(rows * len(landmarks), counts) + lm_indices[matches]
            )
            products = np.repeat(values, counts) * lm_values[matches]
            sums = np.bincount(flat_indices, products, len(indices) * len(landmarks))
            result[indices] = sums.reshape(len(indices), -1)
        return result

    def _subsequences(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each subsequence's character positions, padded with -1, and its gap count."""
        if size not in self._patterns:
            subsequences = [
                (first, *rest)
                for length in self.lengths
                for first in range(size)
                for rest in itertools.combinations(
                    range(first + 1, min(size, first + length + self.max_gap)),
                    length - 1,
                )
            ]
            padded = [
                seq + (-1,) * (max(self.lengths) - len(seq)) for seq in subsequences
            ]
            gaps = [seq[-1] - seq[0] + 1 - len(seq) for seq in subsequences]
            self._patterns[size] = np.array(padded), np.array(gaps, np.uint32)
        return self._patterns[size]

    def _unit_vectors(
        self, codepoints: np.ndarray, positions: np.ndarray, gaps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # Pack the hash into the high bits and the gap count into the low bits to sort both at once.
        low_bits = 32 - _FEATURE_BITS
        packed = np.tile(gaps, (len(codepoints), 1))
        for i, column in enumerate(positions.T):
            packed ^= (
                _murmur3_fmix32(codepoints + (i << 24)) >> low_bits << low_bits
            ).take(column, axis=1)
        packed.sort(axis=1)
        features = packed >> low_bits
        gap_weights = np.float32(self.decay) ** np.arange(
            self.max_gap + 1, dtype=np.float32
        )
        values = gap_weights.take(packed & ((1 << low_bits) - 1))

        is_first = np.ones(features.shape, bool)
        is_first[:, 1:] = features[:, 1:] != features[:, :-1]
        totals = np.add.reduceat(values.ravel(), np.flatnonzero(is_first))
        feature_counts = is_first.sum(axis=1)
        norms = np.sqrt(
            np.add.reduceat(totals**2, feature_counts.cumsum() - feature_counts)
        )
        return features, values / norms[:, None]


@dataclass(frozen=True)
class KernelMachine:
    """Kernel SVM whose margin is ``bias`` plus a weighted sum of similarities to the landmarks."""

    kernel: SubsequenceKernel
    landmarks: Sequence[str] = ()
    coefficients: Sequence[float] = ()
    bias: float = -1.0

    def weights(self) -> np.ndarray:
        """Compute per-feature weights so that scoring cost is independent of the landmark count."""
        weights = np.zeros(1 << _FEATURE_BITS, np.float32)
        for indices, features, values in self.kernel.embed(self.landmarks):
            np.add.at(
                weights, features, values * np.float32(self.coefficients)[indices, None]
            )
        return weights

    def margins(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Compute each word's margin. Words must have 1 to ``MAX_WORD_LENGTH`` characters."""
        result = np.empty(len(words), np.float32)
        for indices, features, values in self.kernel.embed(words):
            result[indices] = (weights.take(features) * values).sum(axis=1) + self.bias
        return result


def fit_kernel_machine(
    kernel: SubsequenceKernel,
    landmarks: Sequence[str],
    words: Sequence[str],
    costs: np.ndarray,
) -> KernelMachine:
    """Minimize the squared hinge loss in the landmarks' span. Each cost's sign is the class label.

    The Nyström feature map reduces the problem to a linear SVM, solved in the primal with Newton's
    method (Keerthi and DeCoste, "A modified finite Newton method", 2005).
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
    above_cutoff = eigenvalues > 1e-3
    whitening = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    features = np.insert(kernel.matrix(words, landmarks) @ whitening, 0, 1, axis=1)
    features *= np.sign(costs)[:, None]
    costs = np.abs(costs).astype(np.float32)

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ np.maximum(1 - features @ weights, 0) ** 2

    weights = np.zeros(features.shape[1], np.float32)
    while True:
        is_support = features @ weights < 1
        sqrt_costs = np.sqrt(costs[is_support])
        support = features[is_support] * sqrt_costs[:, None]
        hessian = support.T @ support + np.eye(len(weights), dtype=np.float32)
        step = np.linalg.solve(hessian, sqrt_costs @ support) - weights
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(6)), key=loss
        )
        if loss(next_weights) > 0.999 * loss(weights):
            coefficients = (whitening @ weights[1:]).tolist()
            return KernelMachine(
                kernel, list(landmarks), coefficients, float(weights[0])
            )
        weights = next_weights


def _flatten_to_coo(
    row_indices: np.ndarray, features: np.ndarray, values: np.ndarray
) -> tuple:
    return np.repeat(row_indices, features.shape[1]), features.ravel(), values.ravel()


def _murmur3_fmix32(values: np.ndarray) -> np.ndarray:
    """Apply MurmurHash3's 32-bit finalizer."""
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        values = (values ^ values >> shift) * np.uint32(multiplier)
    return values ^ values >> 16
