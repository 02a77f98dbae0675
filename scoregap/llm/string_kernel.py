"""A gap-weighted subsequence kernel on words, and a support vector machine (SVM) using its Nystroem approximation."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoregap.llm.batches import to_code_points

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Longer words get an extra length penalty, so repeating a subsequence many times can't inflate their similarity.
_LONG_WORD_LENGTH = 24


def _batch_words(words: pa.Array, size: int) -> Iterator[tuple[slice, pa.Array]]:
    return (
        (slice(start, start + size), words[start : start + size])
        for start in range(0, len(words), size)
    )


@dataclass(frozen=True)
class SubsequenceKernel:
    """A string kernel that measures word similarity by shared subsequences of `shortest` to `longest` characters.

    A subsequence may skip up to `max_skipped` characters, and each skip multiplies its weight by `decay`. Word
    boundaries count as characters. Vectors are normalized by word length, so a word with no repeated subsequence
    has a self-similarity of 1. Subsequences are mapped to buckets by a hash of `bits` bits (feature hashing).
    """

    shortest: int = 3
    longest: int = 5
    max_skipped: int = 2
    decay: float = 0.6
    bits: int = 20

    def _extend(
        self, code_points: np.ndarray, hashes: np.ndarray, length: int, span: int
    ) -> Iterator[tuple]:
        """Recursively enumerate skip patterns, yielding each one's hash bucket at every position, span and weight."""
        skipped = span - length
        if length >= self.shortest:
            yield (hashes >> np.uint32(32 - self.bits)).astype(
                np.intp
            ), span, np.float32(self.decay**skipped)
        if length < self.longest:
            for offset in range(span, span + self.max_skipped - skipped + 1):
                next_hashes = (
                    hashes ^ code_points[offset : offset + len(hashes)]
                ) * _HASH_MULTIPLIER
                yield from self._extend(
                    code_points, next_hashes, length + 1, offset + 1
                )

    def _spell(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, Iterator[tuple]]:
        """Return word lengths (with boundaries), each position's word index and remaining length, and skip patterns."""
        lengths = pc.utf8_length(words).to_numpy() + 2
        word_ids = np.repeat(np.arange(len(words)), lengths)
        remaining = np.cumsum(lengths)[word_ids] - np.arange(len(word_ids))
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "$^")[
            0
        ].as_py()
        chars = to_code_points(f"^{joined}" + "$" * (self.longest + self.max_skipped))
        return (
            lengths,
            word_ids,
            remaining,
            self._extend(chars, chars[: len(word_ids)] * _HASH_MULTIPLIER, 1, 1),
        )

    def _scales(self, lengths: np.ndarray) -> np.ndarray:
        empty = np.zeros(0, np.uint32)
        counts = Counter(pattern[1:] for pattern in self._extend(empty, empty, 1, 1))
        sq_norms = sum(
            n * weight**2 * np.maximum(lengths - span + 1, 0)
            for (span, weight), n in counts.items()
        )
        return (
            np.maximum(sq_norms, 1) * np.maximum(lengths / _LONG_WORD_LENGTH, 1) ** 2
        ) ** -0.5

    def _features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the words' sparse feature vectors in COO format: row indices, hash buckets and values."""
        lengths, word_ids, remaining, patterns = self._spell(words)
        scales = self._scales(lengths).astype(np.float32)
        entries = []
        for buckets, span, weight in patterns:
            rows = word_ids[remaining >= span]
            entries.append((rows, buckets[remaining >= span], scales[rows] * weight))
        return tuple(map(np.concatenate, zip(*entries, strict=True)))

    def combine(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the words' feature vectors, with one value per hash bucket."""
        table = np.zeros(2**self.bits, np.float32)
        for batch_slice, batch in _batch_words(words, 1024):
            rows, buckets, values = self._features(batch)
            np.add.at(
                table,
                buckets,
                values * coefficients[batch_slice].astype(np.float32)[rows],
            )
        return table

    def project(self, words: pa.Array, table: np.ndarray) -> np.ndarray:
        """Return each word's dot product with a `combine` result. Cost is independent of how many words were summed."""
        result = np.zeros(len(words))
        for batch_slice, batch in _batch_words(words, 4096):
            lengths, word_ids, remaining, patterns = self._spell(batch)
            sums_by_span = defaultdict(float)
            for buckets, span, weight in patterns:
                sums_by_span[span] += table.take(buckets, mode="wrap") * weight
            sums = sum(
                values * (remaining >= span) for span, values in sums_by_span.items()
            )
            result[batch_slice] = np.bincount(word_ids, sums) * self._scales(lengths)
        return result

    def gram(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the Gram matrix of words against landmarks, using dense products over their shared hash buckets."""

        def to_dense(
            features: tuple[np.ndarray, ...], n_rows: int, columns: np.ndarray
        ) -> np.ndarray:
            rows, buckets, values = features
            matrix = np.zeros((n_rows, columns.max() + 1), np.float32)
            np.add.at(matrix.ravel(), rows * matrix.shape[1] + columns[buckets], values)
            return matrix[:, 1:]

        basis = self._features(landmarks)
        in_basis = np.bincount(basis[1], minlength=2**self.bits) > 0
        result = np.zeros((len(words), len(landmarks)), np.float32)
        for batch_slice, batch in _batch_words(words, 128):
            features = self._features(batch)
            shared_buckets = np.unique(features[1][in_basis[features[1]]])
            columns = np.zeros(2**self.bits, np.int32)
            columns[shared_buckets] = np.arange(1, len(shared_buckets) + 1)
            result[batch_slice] = (
                to_dense(features, len(batch), columns)
                @ to_dense(basis, len(landmarks), columns).T
            )
        return result


def _solve_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise |w|^2 + sum(cost * max(0, 1 - label * (w @ x))^2) by Newton's method until it stops improving."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - labels * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1], np.float32)
    while True:
        is_support = labels * (features @ weights) < 1
        sqrt_costs = np.sqrt(costs[is_support]).astype(np.float32)
        support = features[is_support]
        support *= sqrt_costs[:, None]
        rhs = support.T @ (sqrt_costs * labels[is_support]).astype(np.float32)
        step = (
            np.linalg.solve(support.T @ support + np.eye(len(weights)), rhs).astype(
                np.float32
            )
            - weights
        )
        best_weights = min(
            (weights + step / 2**halvings for halvings in range(6)), key=objective
        )
        if objective(best_weights) >= objective(weights) * (1 - 1e-3):
            return best_weights
        weights = best_weights


def fit_nystroem_svm(
    kernel: SubsequenceKernel,
    words: pa.Array,
    labels: np.ndarray,
    costs: np.ndarray,
    landmarks: pa.Array,
) -> tuple[np.ndarray, float]:
    """Fit the SVM and return landmark coefficients and a bias. A word's margin is `sum(coefficient * kernel) + bias`.

    A linear SVM is fitted on the feature map `K(word, landmarks) @ K(landmarks, landmarks)^(-1/2)`.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.gram(landmarks, landmarks))
    is_stable = eigenvalues > 1e-3
    whitening = eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])
    features = np.ones((len(words), whitening.shape[1] + 1), np.float32)
    features[:, 1:] = kernel.gram(words, landmarks) @ whitening
    weights = _solve_svm(features, labels, costs)
    return whitening @ weights[1:], float(weights[0])
