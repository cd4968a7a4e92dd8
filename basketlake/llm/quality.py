"""A fastText-style quality classifier on subword embeddings (Joulin et al., 2016; Bojanowski et al., 2017).

Words, word bigrams and character n-grams are hashed into an embedding table. A text is represented by the mean of its
embeddings, which a softmax layer maps to class probabilities. Both layers are trained by stochastic gradient descent
on a bounded labelled sample. Scoring takes one pass over the corpus and needs no shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from basketlake.llm.arrays import (
    HASH_BASE,
    batch_slices,
    offsets,
    segment_ids,
    modular_powers,
    ranges,
    hash_to_bits,
)
from basketlake.llm.classifiers import (
    LabelledSample,
    Words,
    sample_labelled_texts,
    padded_code_points,
    probability,
)

_BASE = np.uint64(HASH_BASE)
_BATCH_BYTES = 768 << 10


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters of the quality classifier.

    The model is fitted on at most ``sample_rows`` labelled texts totalling at most ``sample_bytes``. Training runs
    for ``epochs`` epochs, or more if needed to reach ``least_steps`` updates.
    """

    sample_rows: int = 4000
    sample_bytes: int = 10 << 20
    bucket_bits: int = 19
    dimensions: int = 8
    gram_lengths: tuple[int, ...] = (2, 3, 4)
    epochs: int = 5
    least_steps: int = 10_000
    learning_rate: float = 0.2
    seed: int = 42


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. ``embeddings`` has a row per hash bucket; ``output`` and ``bias`` a column per class."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    settings: QualitySettings

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for each full text. Null and blank texts are scored on the bias alone."""
        # With two classes and linear layers only the logit difference matters, so each bucket reduces to one weight.
        weights = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        bias = float(self.bias[1] - self.bias[0])
        settings = self.settings
        return probability(
            text,
            lambda texts: _HashedFeatures(texts, settings).means(weights) + bias,
            _BATCH_BYTES,
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit a classifier that predicts ``label`` (0 or 1, joined on ``doc_id``) from the text alone.

    If either class is missing, every text scores the smoothed prior of label 1, or 0.5 if there are no labels.
    """
    sample = sample_labelled_texts(
        documents, labels, settings.sample_rows, settings.sample_bytes, settings.seed
    )
    return _train(sample, settings)


class _HashedFeatures:
    """Hashed features for a batch of texts. Subwords are computed once per distinct word."""

    def __init__(self, texts: pa.Array, settings: QualitySettings):
        self._n_texts = len(texts)
        self._words = Words.of(texts)
        code_points, lengths = padded_code_points(self._words.vocabulary)
        positions = ranges(0, lengths)
        remaining = np.repeat(lengths, lengths) - positions
        powers = modular_powers(HASH_BASE, lengths.max(initial=0))
        word_hashes = np.add.reduceat(
            code_points * powers[positions], offsets(lengths)[:-1]
        )

        hashes = [np.repeat(word_hashes, lengths)]
        masks = [positions == 0]
        ngram_hashes = np.ones_like(code_points)
        for length in range(1, max(settings.gram_lengths) + 1):
            ngram_hashes = ngram_hashes * _BASE + np.roll(code_points, 1 - length)
            if length in settings.gram_lengths:
                hashes.append(ngram_hashes)
                masks.append(remaining >= length)
        self._subwords = hash_to_bits(
            np.column_stack(hashes)[np.column_stack(masks)], settings.bucket_bits
        )
        self._n_subwords = 1 + sum(
            (lengths - length + 1).clip(0) for length in settings.gram_lengths
        )

        # Key each bigram by the difference of its word hashes, so all immediately repeated words share one bucket.
        token_hashes = word_hashes[self._words.codes]
        has_prev = np.diff(self._words.text_of, prepend=-1) == 0
        self._pairs = hash_to_bits(
            (token_hashes - np.roll(token_hashes, 1) * has_prev) * _BASE,
            settings.bucket_bits,
        )

    def means(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of ``values`` over each text's buckets, or 0 for a text with no features."""
        codes = self._words.codes
        text_indices = self._words.text_of
        word_sums = np.bincount(
            segment_ids(self._n_subwords), values[self._subwords], len(self._n_subwords)
        )
        text_sums = np.bincount(
            text_indices, word_sums[codes] + values[self._pairs], self._n_texts
        )
        return text_sums / np.bincount(
            text_indices, self._n_subwords[codes] + 1, self._n_texts
        ).clip(1)

    def bags(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's bag of features: its distinct buckets and their relative frequencies."""
        subword_offsets = offsets(self._n_subwords)
        bounds = np.searchsorted(self._words.text_of, np.arange(1, self._n_texts))
        feature_bags = []
        for codes, bigrams in zip(
            np.split(self._words.codes, bounds), np.split(self._pairs, bounds)
        ):
            features = np.append(
                self._subwords[ranges(subword_offsets[codes], self._n_subwords[codes])],
                bigrams,
            )
            buckets, counts = np.unique(features.astype(np.int32), return_counts=True)
            feature_bags.append(
                (buckets, (counts / max(len(features), 1)).astype(np.float32))
            )
        return feature_bags


def _train(sample: LabelledSample, settings: QualitySettings) -> QualityModel:
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    output = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, 2)
    ).astype(np.float32)
    if not sample.has_both_classes:
        return QualityModel(embeddings, output, np.array([0, sample.prior]), settings)

    batches = batch_slices(pc.binary_length(sample.texts).to_numpy(), _BATCH_BYTES)
    bags = [
        bag
        for batch in batches
        for bag in _HashedFeatures(sample.texts[batch], settings).bags()
    ]
    # Averaging thousands of embeddings dilutes each update, so scale up their step size to compensate.
    squared_norms = np.array([frequencies @ frequencies for _, frequencies in bags])
    step_scales = (1 / np.maximum(squared_norms, np.median(squared_norms) or 1)).astype(
        np.float32
    )

    bias = np.zeros(2, np.float32)
    epochs = max(settings.epochs, math.ceil(settings.least_steps / len(bags)))
    example_order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, example_index in enumerate(example_order.tolist()):
        buckets, frequencies = bags[example_index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        logits = hidden @ output + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[sample.labels[example_index]] -= 1
        error *= settings.learning_rate * (1 - step / len(example_order))
        embeddings[buckets] = vectors - np.outer(
            frequencies, step_scales[example_index] * output @ error
        )
        output -= np.outer(hidden, error)
        bias -= error
    return QualityModel(
        embeddings, output, bias + np.array([0, sample.prior_shift]), settings
    )
