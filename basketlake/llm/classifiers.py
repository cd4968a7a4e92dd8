"""Shared text classifier utilities: bounded training samples, tokenization, and scoring on the executors."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.arrays import batch_slices, code_points
from basketlake.llm.corpus import deduplicate_by_key, stored


@dataclass(frozen=True)
class LabelledSample:
    """Labelled training texts. Add ``prior_shift`` to the fitted log-odds to correct for class balancing."""

    texts: pa.Array
    labels: np.ndarray
    prior_shift: float

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)

    @property
    def prior(self) -> float:
        """The smoothed log-odds of label 1 among all labelled rows."""
        return _log_odds(self.labels.sum(), len(self.labels)) + self.prior_shift


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, most_rows: int, most_bytes: int, seed: int
) -> LabelledSample:
    """Take a seeded stratified sample of whole texts, capping each class at half of ``most_rows`` and ``most_bytes``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 and labels without a document are ignored, and
    1 takes precedence if a document has both. The sample does not depend on how the tables are partitioned.
    """
    texts = deduplicate_by_key(documents.select("doc_id", "text"))
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    valid_labels = valid_labels.join(texts, "doc_id", "left_semi")
    class_counts = {0: 0, 1: 0} | dict(valid_labels.groupBy("label").count().collect())

    def sample_class(label: int) -> DataFrame:
        # Downsample by hash to about twice the per-class limit before any shuffle.
        sample_key = F.pmod(
            F.xxhash64(F.lit(seed), "doc_id"), F.lit(class_counts[label] + 1)
        )
        downsampled = valid_labels.filter(
            (F.col("label") == label) & (sample_key <= most_rows)
        ).withColumn("ticket", sample_key)
        return downsampled.orderBy("ticket", "doc_id").limit(most_rows // 2)

    candidates = texts.join(
        F.broadcast(sample_class(0).union(sample_class(1))), "doc_id"
    ).withColumn("text", _sanitize_utf8(F.col("text")))
    candidates = stored(
        candidates.withColumn("size", F.octet_length("text")), "labelled"
    )
    remaining_bytes = [most_bytes // 2] * 2
    selected_ids = []
    for _, doc_id, label, size in sorted(
        candidates.select("ticket", "doc_id", "label", "size").collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_ids.append(doc_id)
    selected_df = documents.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    table = (
        candidates.join(F.broadcast(selected_df), "doc_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )
    sampled_labels = table["label"].to_numpy()
    prior_shift = _log_odds(
        class_counts[1], class_counts[0] + class_counts[1]
    ) - _log_odds(sampled_labels.sum(), len(sampled_labels))
    return LabelledSample(table["text"].combine_chunks(), sampled_labels, prior_shift)


def probability(
    text: Column, predict_log_odds: Callable[[pa.Array], np.ndarray], batch_bytes: int
) -> Column:
    """Return the sigmoid of ``predict_log_odds``, called on whole texts in batches of about ``batch_bytes``."""

    @F.arrow_udf("double")
    def classify(texts: pa.Array) -> pa.Array:
        log_odds = np.empty(len(texts))
        for chunk in batch_slices(pc.binary_length(texts).to_numpy(), batch_bytes):
            log_odds[chunk] = predict_log_odds(texts[chunk])
        return pa.array(logistic(log_odds))

    return classify(_sanitize_utf8(text))


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. For each word, ``codes`` holds its ``vocabulary`` index and ``text_of`` its text index."""

    vocabulary: pa.Array
    codes: np.ndarray
    text_of: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize non-null texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            tokens.value_parent_indices().to_numpy(),
        ).non_empty()

    def non_empty(self) -> "Words":
        is_non_empty = (pc.binary_length(self.vocabulary).to_numpy() > 0)[self.codes]
        return Words(
            self.vocabulary, self.codes[is_non_empty], self.text_of[is_non_empty]
        )


def padded_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each word with a space on both sides and return the concatenated code points and the padded lengths."""
    space = pa.scalar(" ", words.type)
    separator = pa.scalar("", words.type)
    padded = pc.binary_join_element_wise(space, words, space, separator)
    return code_points(padded), pc.utf8_length(padded).to_numpy().astype(np.int64)


def _sanitize_utf8(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _log_odds(positives: int, total: int) -> float:
    return math.log((positives + 0.5) / (total - positives + 0.5))
