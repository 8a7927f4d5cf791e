"""A support vector machine for words, with a gap-weighted subsequence kernel.

Word similarity is based on shared three-character subsequences, each down-weighted by the number of
characters it skips. Variants such as ``idiot``, ``idixot`` and ``iidiot`` therefore remain similar.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldcast.llm.arrays import (
    find_matching_indices,
    lengths_to_offsets,
    list_parent_indices,
    run_offsets,
    hash_integers,
)
from fieldcast.llm.tasks import chunks
from fieldcast.llm.words import get_bytes_and_offsets

_FEATURE_BITS = 22
_GAP_BITS = 4
_FEATURE_BATCH_BYTES = 1 << 14


class SparseFeatures(NamedTuple):
    """Sparse feature matrix in coordinate (COO) format, with one L2-normalised row per word."""

    word: np.ndarray
    subsequence: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel that weights each subsequence by ``decay ** gap``.

    ``gap`` is the number of skipped characters, at most ``max_gap``. Word boundaries count as
    characters, and the kernel is normalised to 1 for identical words.
    """

    decay: float = 0.7
    max_gap: int = 3

    def __post_init__(self) -> None:
        if not 0 <= self.max_gap < 1 << _GAP_BITS:
            raise ValueError(f"max_gap must be from 0 to {(1 << _GAP_BITS) - 1}")

    def features(self, words: pa.Array) -> SparseFeatures:
        text = get_bytes_and_offsets(words)[0].tobytes().decode()
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        codepoints = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        codepoints = np.insert(codepoints, np.repeat(offsets, 2)[1:-1], ord(" "))
        char_to_word = list_parent_indices(offsets + 2 * np.arange(len(offsets)))

        packed = []
        for middle, last in combinations(range(1, self.max_gap + 3), 2):
            starts = np.flatnonzero(char_to_word[:-last] == char_to_word[last:])
            trigram = (
                codepoints[starts] << 42
                | codepoints[starts + middle] << 21
                | codepoints[starts + last]
            )
            subsequence = (hash_integers(trigram) >> 64 - _FEATURE_BITS).view(np.int64)
            packed.append(
                (char_to_word[starts] << _FEATURE_BITS | subsequence) << _GAP_BITS
                | last - 2
            )
        packed = np.sort(np.concatenate(packed))
        flat_idx = packed >> _GAP_BITS
        gaps = packed & (1 << _GAP_BITS) - 1

        run_starts = run_offsets(flat_idx)[:-1]
        value = np.add.reduceat(
            (self.decay ** np.arange(self.max_gap + 1))[gaps], run_starts
        )
        word = flat_idx[run_starts] >> _FEATURE_BITS
        subsequence = flat_idx[run_starts] & (1 << _FEATURE_BITS) - 1
        return SparseFeatures(
            word, subsequence, value / np.sqrt(np.bincount(word, value * value))[word]
        )

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and ``landmarks``."""
        landmark_features = self.features(landmarks)
        landmark_features = SparseFeatures(
            *(
                column[np.argsort(landmark_features.subsequence, stable=True)]
                for column in landmark_features
            )
        )
        result = np.empty((len(words), len(landmarks)), np.float32)
        for rows in chunks(words, _FEATURE_BATCH_BYTES):
            chunk_features = self.features(words[rows])
            landmark_idx, chunk_idx = find_matching_indices(
                landmark_features.subsequence, chunk_features.subsequence
            )
            flat_idx = (
                chunk_features.word[chunk_idx] * len(landmarks)
                + landmark_features.word[landmark_idx]
            )
            products = (
                chunk_features.value[chunk_idx] * landmark_features.value[landmark_idx]
            )
            result[rows].flat = np.bincount(flat_idx, products, result[rows].size)
        return result


@dataclass(frozen=True)
class KernelMachine:
    """Kernel SVM with decision function ``bias + sum(coefficient * kernel(word, landmark))``."""

    kernel: SubsequenceKernel
    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float

    @cached_property
    def _subsequence_weights(self) -> np.ndarray:
        """Primal weights, computed once so scoring cost is independent of the landmark count."""
        word, subsequence, value = self.kernel.features(self.landmarks)
        weights = np.bincount(
            subsequence, value * self.coefficients[word], 1 << _FEATURE_BITS
        )
        return weights.astype(np.float32)

    def margins(self, words: pa.Array) -> np.ndarray:
        result = np.full(len(words), self.bias)
        for rows in chunks(words, _FEATURE_BATCH_BYTES):
            word, subsequence, value = self.kernel.features(words[rows])
            contributions = value * self._subsequence_weights[subsequence]
            result[rows] += np.bincount(word, contributions, len(words[rows]))
        return result


def fit_kernel_machine(
    kernel: SubsequenceKernel,
    words: pa.Array,
    labels: np.ndarray,
    costs: np.ndarray,
    landmarks: pa.Array,
) -> KernelMachine:
    """Fit an SVM on Nystroem features by minimising the squared hinge loss with Newton's method.

    ``labels`` are 1 or -1. ``costs`` weight each word's loss relative to the L2 regularisation.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.matrix(landmarks, landmarks).astype(float)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = kernel.matrix(words, landmarks) @ whitening.astype(np.float32)
    features = np.column_stack([features, np.ones(len(words), np.float32)])

    active = np.ones(len(words), bool)
    for _ in range(30):
        scaled = features[active] * np.sqrt(costs[active], dtype=np.float32)[:, None]
        hessian = scaled.T @ scaled + np.eye(features.shape[1])
        targets = (np.sqrt(costs) * labels)[active].astype(np.float32)
        weights = np.linalg.solve(hessian, targets @ scaled)
        active, prev_active = (
            labels * (features @ weights.astype(np.float32)) < 1,
            active,
        )
        if np.array_equal(active, prev_active):
            break
    return KernelMachine(
        kernel, landmarks, whitening @ weights[:-1], float(weights[-1])
    )
