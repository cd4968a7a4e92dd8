import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from basketlake.llm.string_kernel import SubsequenceKernel, WordMachine

WORDS = ["cart", "carat", "cat", "a", "banana", "bandana", "étagère"]


def _compute_subsequence_weights(
    word: str, kernel: SubsequenceKernel
) -> dict[str, float]:
    padded, weights = f" {word} ", Counter()
    for length in kernel.lengths:
        for positions in combinations(range(len(padded)), length):
            if (
                skipped := positions[-1] - positions[0] + 1 - length
            ) <= kernel.most_skipped:
                weights["".join(padded[position] for position in positions)] += (
                    kernel.decay**skipped
                )
    return {
        subsequence: weight / math.hypot(*weights.values())
        for subsequence, weight in weights.items()
    }


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel((2,), most_skipped=9, decay=0.5)]
)
def test_kernel_matches_sum_over_all_subsequences(kernel):
    vectors = [_compute_subsequence_weights(word, kernel) for word in WORDS]
    expected = [
        [
            sum(left[subsequence] * right.get(subsequence, 0) for subsequence in left)
            for right in vectors
        ]
        for left in vectors
    ]
    assert kernel.matrix(pa.array(WORDS), pa.array(WORDS)) == pytest.approx(
        np.array(expected)
    )


def test_svm_reaches_exact_optimum_when_all_words_are_landmarks():
    kernel = SubsequenceKernel()
    words = pa.array(WORDS)
    labels = np.array([1.0, 1, -1, -1, -1, 1, -1])
    model = WordMachine.fit(
        kernel, words, labels, np.full(len(WORDS), 5.0), landmarks=words
    )
    margins = model.margins(words)
    multipliers = 5 * labels * np.maximum(1 - labels * margins, 0)
    assert margins == pytest.approx(
        (kernel.matrix(words, words) + 1) @ multipliers, abs=1e-5
    )
