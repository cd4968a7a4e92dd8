"""Toxicity scoring with a string-kernel support vector machine (SVM) trained on labelled sentences.

A sentence is a bag of words whose margin is the maximum word margin (Andrews et al., 2002). Every word of a clean
sentence must be classified as clean, and one word of a toxic sentence, its *witness*, as toxic. The kernel compares
words by gapped subsequences, so an insult with inserted or doubled letters stays similar to the original.
Punctuation inside a word is ignored, and runs of single letters separated by spaces are joined into one word.

Labels may apply to sentences or to whole documents. All sentences of a clean text are treated as clean. In a toxic
text, the highest-scoring sentences are treated as toxic, ranked first by their words' frequency ratios between the
classes and later also by SVM margins. A text's score uses the mean of its top word margins, or the margin of a
high-confidence toxic word if that is higher, so no amount of clean text can dilute such a word.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.arrays import lists, offsets, ranges, run_starts
from basketlake.llm.classifiers import (
    LabelledSample,
    Words,
    sample_labelled_texts,
    logistic,
    probability,
)
from basketlake.llm.string_kernel import SubsequenceKernel, WordMachine

_SENTENCE_BREAK_PATTERN = r"[.!?]+\s+|\n"
_MIN_SPELT_OUT_LENGTH = 3
_SHORT_TEXT_WORDS = 40
_MAX_TOP_WORDS = 3
# A word is confirmed toxic if the smoothed odds that a text containing it is toxic reach 19:1 (95%).
_CONFIRMED_TOXIC_ODDS = 19
_CALIBRATION_ITERATIONS = 50
# The kernel is evaluated once per distinct word, so larger batches are cheaper.
_BATCH_BYTES = 6 << 20


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. The SVM is fitted on at most ``sample_rows`` labelled texts and ``sample_bytes`` in total.

    Each of the ``passes`` reselects the witnesses and adds the ``hard_words`` highest-scoring clean words as hard
    negatives. Each witness is augmented with ``disguises`` obfuscated variants that have one inserted character.
    """

    sample_rows: int = 6000
    sample_bytes: int = 12 << 20
    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 768
    passes: int = 3
    hard_words: int = 1000
    disguises: int = 6
    cost: float = 3.0
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated toxicity classifier.

    ``slope`` and ``intercept`` convert a text's margin to log-odds. If ``machine`` is None, only the intercept is used.
    A word is toxic with high confidence if it is listed in ``proven`` or its margin exceeds ``certain_above``, a
    threshold that no word in a clean training text exceeded.
    """

    machine: WordMachine | None
    slope: float
    intercept: float
    proven: tuple[str, ...] = ()
    certain_above: float = 1.0

    def score(self, text: Column) -> Column:
        """Return the probability that each text is toxic. Null texts and texts without words get the lowest score."""
        if self.machine is None:
            return F.lit(float(logistic(np.float64(self.intercept))))
        return probability(text, self._log_odds, _BATCH_BYTES)

    def _log_odds(self, texts: pa.Array) -> np.ndarray:
        words = _tokenize(texts)
        margins = self.machine.margins(words.vocabulary)
        return self.slope * self._pooled(words, margins, len(texts)) + self.intercept

    def _pooled(self, words: Words, margins: np.ndarray, n_texts: int) -> np.ndarray:
        """Return each text's pooled margin, or the margin of its top high-confidence toxic word if that is higher."""
        is_confirmed = pc.is_in(
            words.vocabulary, pa.array(self.proven, words.vocabulary.type)
        )
        is_high_confidence = is_confirmed.to_numpy(zero_copy_only=False) | (
            margins > self.certain_above
        )
        positions = np.flatnonzero(is_high_confidence[words.codes])
        pooled = _text_margins(margins, words.codes, words.text_of, n_texts)
        np.maximum.at(
            pooled,
            words.text_of[positions],
            np.minimum(margins[words.codes[positions]], 1),
        )
        return pooled


def fit_toxicity(
    texts: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model that predicts ``label`` (1 for toxic, joined on ``doc_id``) from sentences or documents.

    If a class has no examples, or no word distinguishes the toxic texts, every text is scored with the smoothed
    positive rate, or 0.5 if there are no labels.
    """
    sample = sample_labelled_texts(
        texts, labels, settings.sample_rows, settings.sample_bytes, settings.seed
    )
    return _train(sample, settings)


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words, replacing a spelt-out word's first letter with the full word."""
    raw = Words.of(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw.vocabulary), r"[^\pL\pM\pN]+", ""
    ).dictionary_encode()
    words = Words(
        normalized.dictionary, normalized.indices.to_numpy()[raw.codes], raw.text_of
    ).non_empty()

    letter_positions = np.flatnonzero(
        (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.codes]
    )
    starts = run_starts(
        letter_positions
        - np.arange(len(letter_positions))
        + words.text_of[letter_positions]
    )
    lengths = np.diff(starts, append=len(letter_positions))
    starts = letter_positions[starts[lengths >= _MIN_SPELT_OUT_LENGTH]]
    lengths = lengths[lengths >= _MIN_SPELT_OUT_LENGTH]
    letter_runs = lists(
        offsets(lengths), words.vocabulary.take(words.codes[ranges(starts, lengths)])
    )
    words.codes[starts] = len(words.vocabulary) + np.arange(len(starts))
    joined_words = pc.binary_join(letter_runs, pa.scalar("", words.vocabulary.type))
    return Words(
        pa.concat_arrays([words.vocabulary, joined_words]), words.codes, words.text_of
    )


def _text_margins(
    margins: np.ndarray, codes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return each text's margin in [-1, 1]: the maximum word margin for short texts, or the top-k mean for longer ones.

    Longer texts use a mean because one word among thousands may score as toxic by chance.
    """
    positions = np.flatnonzero((margins > -1)[codes])
    groups = text_ids[positions]
    clipped = np.minimum(margins[codes[positions]], 1)
    top_k = _top_word_counts(text_ids, n_texts)
    return (
        np.bincount(
            groups,
            (clipped + 1) * (_rank_within_groups(groups, clipped) < top_k[groups]),
            n_texts,
        )
        / top_k
        - 1
    )


def _top_word_counts(text_ids: np.ndarray, n_texts: int = 0) -> np.ndarray:
    """Return the number of top-scoring words to pool for each text."""
    return np.minimum(
        1 + np.bincount(text_ids, minlength=n_texts) // _SHORT_TEXT_WORDS,
        _MAX_TOP_WORDS,
    )


def _rank_within_groups(groups: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return each score's zero-based descending rank within its group. ``groups`` must be sorted ascending."""
    ranks = np.empty(len(groups), np.int64)
    ranks[np.lexsort((-scores, groups))] = np.arange(len(groups)) - np.searchsorted(
        groups, groups
    )
    return ranks


class _SentenceIndex:
    """Index of a sample's words by sentence and text, with per-class document frequencies.

    A word with the same two neighbours counts once per class, so duplicated passages do not inflate the counts.
    """

    def __init__(self, sample: LabelledSample):
        sentences = pc.split_pattern_regex(sample.texts, _SENTENCE_BREAK_PATTERN)
        words = _tokenize(sentences.flatten())
        self.vocabulary = words.vocabulary
        self.codes = words.codes
        self.sentence_of = words.text_of
        self.text_of = sentences.value_parent_indices().to_numpy()[self.sentence_of]
        self.in_toxic_text = (sample.labels == 1)[self.text_of]
        vocab_size = max(len(self.vocabulary), 1)
        self._contexts = (
            np.roll(self.codes, 1) * np.int64(vocab_size) + np.roll(self.codes, -1)
        ) * vocab_size + self.codes
        _, unique_indices = np.unique(
            2 * self._contexts + self.in_toxic_text, return_index=True
        )
        text_word_keys = np.sort(
            self.text_of[unique_indices] * vocab_size + self.codes[unique_indices]
        )
        text_ids, codes = np.divmod(
            text_word_keys[run_starts(text_word_keys)], vocab_size
        )
        self.n_clean, self.n_toxic = (
            np.bincount(
                codes[sample.labels[text_ids] == label], minlength=len(self.vocabulary)
            )
            for label in (0, 1)
        )

    def suspicion(self, kernel: SubsequenceKernel) -> np.ndarray:
        """Score each word by combining its toxic-to-clean log-ratio with the mean log-ratio of its subsequences."""
        class_ratio = (self.n_toxic.sum() + 1) / (self.n_clean.sum() + 1)
        toxic, clean = (
            kernel.combine(self.vocabulary, counts)
            for counts in (self.n_toxic, self.n_clean)
        )
        lift = np.log((toxic + 0.2) / (np.float32(class_ratio) * clean + 0.2))
        total_weight = kernel.project(self.vocabulary, np.ones_like(lift)).clip(1)
        word_log_ratio = np.log((self.n_toxic + 1) / (class_ratio * self.n_clean + 1))
        return word_log_ratio + 2 * kernel.project(self.vocabulary, lift) / total_weight

    def possible_witnesses(self, word_scores: np.ndarray) -> np.ndarray:
        """Return a mask of words that are rare in clean texts and exceed half the lower-quartile top score of toxic texts."""
        text_ids = self.text_of[self.in_toxic_text]
        scores = word_scores[self.codes[self.in_toxic_text]]
        lower_quartile = (
            np.quantile(np.maximum.reduceat(scores, run_starts(text_ids)), 0.25)
            if len(text_ids)
            else 0
        )
        return (word_scores > lower_quartile / 2) & (self.n_toxic > 2 * self.n_clean)

    def witnesses(
        self, scores: np.ndarray, is_high_confidence: np.ndarray
    ) -> np.ndarray:
        """Return the code of the top-scoring word in each toxic sentence.

        A sentence in a toxic text counts as toxic if it ranks in the text's top k or its top word is high-confidence.
        """
        positions = np.flatnonzero(self.in_toxic_text & np.isfinite(scores)[self.codes])
        positions = positions[
            _rank_within_groups(
                self.sentence_of[positions], scores[self.codes[positions]]
            )
            == 0
        ]
        codes = self.codes[positions]
        text_ids = self.text_of[positions]
        is_toxic = (
            _rank_within_groups(text_ids, scores[codes])
            < _top_word_counts(self.text_of)[text_ids]
        ) | is_high_confidence[codes]
        _, unique_indices = np.unique(
            self._contexts[positions[is_toxic]], return_index=True
        )
        return codes[is_toxic][unique_indices]


def _train(sample: LabelledSample, settings: ToxicitySettings) -> ToxicityModel:
    if not sample.has_both_classes:
        return ToxicityModel(None, 0.0, sample.prior)
    sentences = _SentenceIndex(sample)
    word_scores = sentences.suspicion(settings.kernel)
    is_candidate = sentences.possible_witnesses(word_scores)
    clean_codes = np.flatnonzero((sentences.n_clean > 0) & ~is_candidate)
    if not is_candidate.any() or not len(clean_codes):
        return ToxicityModel(None, 0.0, sample.prior)

    hard_negatives = _top_k_codes(clean_codes, sentences.n_clean, settings.hard_words)
    margins = np.zeros(len(word_scores))
    for _ in range(settings.passes):
        witnesses = sentences.witnesses(
            np.where(is_candidate, word_scores + margins, -np.inf), margins > 0.5
        )
        svm = _fit_svm(
            sentences,
            witnesses,
            _top_k_codes(hard_negatives, margins, len(hard_negatives)),
            settings,
        )
        margins = svm.margins(sentences.vocabulary)
        hard_negatives = np.union1d(
            hard_negatives, _top_k_codes(clean_codes, margins, settings.hard_words)
        )

    is_confirmed = (margins > 0) & (
        sentences.n_toxic + 1 >= _CONFIRMED_TOXIC_ODDS * (sentences.n_clean + 1)
    )
    confirmed_words = tuple(sentences.vocabulary.filter(is_confirmed).to_pylist())
    model = ToxicityModel(
        svm,
        1.0,
        0.0,
        confirmed_words,
        float(margins[sentences.n_clean > 0].max(initial=1)),
    )
    words = Words(sentences.vocabulary, sentences.codes, sentences.text_of)
    slope, intercept = _calibrate(
        model._pooled(words, margins, len(sample.labels)), sample.labels
    )
    return replace(model, slope=slope, intercept=intercept + sample.prior_shift)


def _top_k_codes(codes: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return codes[np.argsort(-scores[codes], kind="stable")[:k]]


def _fit_svm(
    sentences: _SentenceIndex,
    witnesses: np.ndarray,
    clean_codes: np.ndarray,
    settings: ToxicitySettings,
) -> WordMachine:
    """Fit the SVM, using the most frequent witnesses and the leading ``clean_codes`` as landmarks."""
    witness_counts = np.bincount(witnesses)
    toxic_codes = _top_k_codes(
        np.flatnonzero(witness_counts), witness_counts, settings.hard_words
    )
    landmarks = np.concatenate([toxic_codes[: settings.landmarks // 2], clean_codes])[
        : settings.landmarks
    ]
    original_words = sentences.vocabulary.take(
        np.concatenate([clean_codes, toxic_codes])
    )
    words = pa.concat_arrays(
        [
            original_words,
            _obfuscate_words(
                sentences.vocabulary.take(toxic_codes), settings.disguises
            ),
        ]
    )
    signs = np.where(np.arange(len(words)) < len(clean_codes), -1.0, 1.0)
    variant_counts = np.repeat(witness_counts[toxic_codes], settings.disguises) / max(
        settings.disguises, 1
    )
    weights = np.sqrt(
        np.concatenate(
            [
                sentences.n_clean[clean_codes],
                witness_counts[toxic_codes],
                variant_counts,
            ]
        )
    )
    return WordMachine.fit(
        settings.kernel,
        words,
        signs,
        settings.cost * weights,
        sentences.vocabulary.take(landmarks),
    )


def _obfuscate_words(words: pa.Array, n_variants: int) -> pa.Array:
    """Return ``n_variants`` variants per word, inserting ``*`` (which no word contains) at evenly spaced positions."""
    insertions = (
        (word, 1 + i * (len(word) - 1) // n_variants)
        for word in words.to_pylist()
        for i in range(n_variants)
    )
    return pa.array(
        [f"{word[:position]}*{word[position:]}" for word, position in insertions],
        words.type,
    )


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the Platt scaling slope and intercept from a logistic fit to smoothed labels (Platt, 1999)."""
    n_toxic = labels.sum()
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(_CALIBRATION_ITERATIONS):
        fitted = logistic(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * (fitted * (1 - fitted))
        ) @ design_matrix + 0.1 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, design_matrix.T @ (fitted - targets))
    return float(coefficients[0]), float(coefficients[1])
