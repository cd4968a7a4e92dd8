"""A gap-weighted subsequence kernel on words (Lodhi et al., 2002) and an SVM using its Nystroem approximation."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketlake.llm.arrays import (
    HASH_BASE,
    batch_slices,
    segment_ids,
    ranges,
    run_starts,
    hash_to_bits,
)
from basketlake.llm.classifiers import padded_code_points

FEATURE_BITS = 22
_GAP_BITS = 4
_BATCH_CHARS = 1 << 13
_BATCH_WORDS = 512
_NEWTON_ITERATIONS = 30


@dataclass(frozen=True)
class SubsequenceKernel:
    """Measures word similarity by shared character subsequences of the given ``lengths``, including word boundaries.

    An occurrence may skip up to ``most_skipped`` characters, and its weight is multiplied by ``decay`` for each one.
    The kernel is normalised so that every word has similarity 1 to itself.
    """

    lengths: tuple[int, ...] = (3, 4)
    most_skipped: int = 2
    decay: float = 0.7

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the kernel's L2-normalised feature vectors in COO format: word index, hashed subsequence, weight."""
        code_points, word_lengths = padded_code_points(words)
        remaining = np.repeat(word_lengths, word_lengths) - ranges(0, word_lengths)
        word_bits = segment_ids(word_lengths) << FEATURE_BITS + _GAP_BITS
        padded = np.pad(code_points, (0, max(self.lengths) + self.most_skipped))
        occurrences = []
        for length in self.lengths:
            for offsets in combinations(
                range(1, length + self.most_skipped), length - 1
            ):
                hashes = code_points
                for offset in offsets:
                    hashes = (
                        hashes * np.uint64(HASH_BASE)
                        + padded[offset : offset + len(code_points)]
                    )
                n_skipped = offsets[-1] - length + 1
                in_bounds = remaining > offsets[-1]
                occurrences.append(
                    (
                        word_bits
                        | hash_to_bits(hashes, FEATURE_BITS) << _GAP_BITS
                        | n_skipped
                    )[in_bounds]
                )
        packed = np.sort(np.concatenate(occurrences))
        group_starts = run_starts(packed >> _GAP_BITS)
        decays = self.decay ** np.arange(1 << _GAP_BITS)
        weights = np.add.reduceat(decays[packed & (1 << _GAP_BITS) - 1], group_starts)
        word_ids, feature_ids = np.divmod(
            packed[group_starts] >> _GAP_BITS, 1 << FEATURE_BITS
        )
        return (
            word_ids,
            feature_ids,
            weights / np.sqrt(np.bincount(word_ids, np.square(weights)))[word_ids],
        )

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and ``landmarks``."""
        landmark_ids, landmark_feats, landmark_weights = self.features(landmarks)
        idx = np.argsort(landmark_feats)
        landmark_ids = landmark_ids[idx]
        landmark_feats = landmark_feats[idx]
        landmark_weights = landmark_weights[idx]
        similarities = np.empty((len(words), len(landmarks)))
        for batch in _word_batch_slices(words):
            word_ids, feature_ids, weights = self.features(words[batch])
            match_starts = np.searchsorted(landmark_feats, feature_ids)
            match_counts = (
                np.searchsorted(landmark_feats, feature_ids, "right") - match_starts
            )
            matches = ranges(match_starts, match_counts)
            flat_indices = (
                np.repeat(word_ids, match_counts) * len(landmarks)
                + landmark_ids[matches]
            )
            products = np.repeat(weights, match_counts) * landmark_weights[matches]
            similarities[batch].flat = np.bincount(
                flat_indices, products, similarities[batch].size
            )
        return similarities

    def project(self, words: pa.Array, weight_vector: np.ndarray) -> np.ndarray:
        """Return the dot product of each word's features with a dense vector over the hashed subsequences."""
        products = np.empty(len(words))
        for batch in _word_batch_slices(words):
            word_ids, feature_ids, weights = self.features(words[batch])
            products[batch] = np.bincount(
                word_ids, weights * weight_vector[feature_ids], batch.stop - batch.start
            )
        return products

    def combine(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the words' features as a dense vector over the hashed subsequences."""
        total = np.zeros(1 << FEATURE_BITS, np.float32)
        for batch in _word_batch_slices(words):
            word_ids, feature_ids, weights = self.features(words[batch])
            np.add.at(
                total,
                feature_ids,
                (weights * coefficients[batch][word_ids]).astype(np.float32),
            )
        return total


@dataclass(frozen=True)
class WordMachine:
    """A word-level support vector machine. The weighted sum of its landmarks is stored as one sparse vector, so the
    cost of computing a margin is independent of the number of landmarks."""

    kernel: SubsequenceKernel
    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        words: pa.Array,
        labels: np.ndarray,
        costs: np.ndarray,
        landmarks: pa.Array,
    ) -> "WordMachine":
        """Minimise the squared hinge loss in the subspace spanned by the landmarks (Williams and Seeger, 2001)."""
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
        whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )
        samples = np.ones((len(words), whitening.shape[1] + 1))
        for start in range(0, len(words), _BATCH_WORDS):
            batch = slice(start, start + _BATCH_WORDS)
            samples[batch, :-1] = kernel.matrix(words[batch], landmarks) @ whitening
        coef = _fit_squared_hinge_svm(samples, labels, costs)
        weight_vector = kernel.combine(landmarks, whitening @ coef[:-1])
        nonzero_features = np.flatnonzero(weight_vector)
        return cls(
            kernel,
            nonzero_features.astype(np.int32),
            weight_vector[nonzero_features],
            float(coef[-1]),
        )

    def margins(self, words: pa.Array) -> np.ndarray:
        weight_vector = np.zeros(1 << FEATURE_BITS, np.float32)
        weight_vector[self.features] = self.weights
        return self.kernel.project(words, weight_vector) + self.bias


def _word_batch_slices(words: pa.Array):
    return batch_slices(pc.binary_length(words).to_numpy() + 2, _BATCH_CHARS)


def _fit_squared_hinge_svm(
    samples: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit by Newton's method in the primal (Chapelle, 2007): iterated ridge regression on samples inside the margin."""
    active = np.ones(len(samples), bool)
    for _ in range(_NEWTON_ITERATIONS):
        sqrt_cost = np.sqrt(costs[active])
        support = samples[active] * sqrt_cost[:, None]
        coef = np.linalg.solve(
            support.T @ support + np.eye(samples.shape[1]),
            support.T @ (labels[active] * sqrt_cost),
        )
        prev_active = active
        active = labels * (samples @ coef) < 1
        if (prev_active == active).all():
            break
    return coef
