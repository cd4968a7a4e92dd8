"""Remove exact and near-duplicate lines from a corpus, using character-level and word-level edit distance.

1. Deduplicate identical lines by a 128-bit digest, so each distinct line is processed once.
2. Use lossless blocking to prune lines that cannot have a near-duplicate: ``k`` edits leave at least one of a line's
   ``k + 1`` segments unchanged, so near-duplicates share a segment.
3. Emit the full deletion neighbourhood of each remaining line as hashed keys. Self-join the keys in buckets of
   bounded size, pairing each line with the earliest line for each of its keys.
4. Verify the edit distance of every candidate pair on the actual text.

Steps 2 to 4 run at both character and word level, and a match at either level marks the line as a duplicate.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.arrays import batch_slices, lists, run_starts, hash_to_bits
from basketlake.llm.corpus import (
    deduplicate_by_key,
    let,
    repartition_if_small,
    stored,
    join_annotation,
)
from basketlake.llm.edit_variants import (
    estimate_variant_count,
    iter_variant_hashes,
    within_edit_distance,
)
from basketlake.llm.sparse_join import sparse_join
from basketlake.operators.joins import broadcast_if_small, lookup_join

KEYS_PER_BUCKET = 1 << 18
# Below this length, lines that differ by one word are usually false positives.
MIN_WORDS = 5
WHITESPACE = " \t\r\f\v"
_WORD_BREAK_PATTERN = f"[{WHITESPACE}]+"
_LINE_KEY = ["doc_id", "line_no"]
_DIGEST_KEY = ["digest", "check"]


@dataclass(frozen=True)
class _MatchThresholds:
    """Maximum edit distances and minimum line lengths for near-duplicate matching."""

    max_edits: int
    min_chars: int
    max_word_edits: int
    min_words: int

    def __post_init__(self):
        if min(self.max_edits, self.max_word_edits) < 0:
            raise ValueError("max_edits and max_word_edits must not be negative")

    def hold(self, left: str, right: str) -> bool:
        """Return whether two lines are near-duplicates. Assumes both have at least ``min_chars`` characters."""
        if within_edit_distance(left, right, self.max_edits):
            return True
        words = [re.split(_WORD_BREAK_PATTERN, line) for line in (left, right)]
        return min(map(len, words)) >= self.min_words and within_edit_distance(
            *words, self.max_word_edits
        )


def dedup_lines(
    documents: DataFrame,
    max_edits: int = 1,
    min_chars: int = 16,
    count_column: str = "n_removed_lines",
    max_word_edits: int = 1,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Remove the lines flagged by ``find_duplicate_lines`` and record the count per document in ``count_column``.

    All documents are returned. Text with no duplicates, including null text, is unchanged. If every line is removed,
    the text becomes an empty string.
    """
    documents = deduplicate_by_key(documents)
    duplicates = _find_duplicates(
        documents,
        _MatchThresholds(max_edits, min_chars, max_word_edits, min_words),
        KEYS_PER_BUCKET,
    )
    annotated, removed_line_nos = join_annotation(
        documents, duplicates.groupBy("doc_id").agg(F.collect_list("line_no"))
    )

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_line_nos
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = F.when(F.isnull(removed_line_nos), F.col("text")).otherwise(
        let(F.split("text", "\n"), rebuild_text)
    )
    return annotated.withColumns(
        {
            "text": text,
            count_column: F.coalesce(F.array_size(removed_line_nos), F.lit(0)),
        }
    ).drop(removed_line_nos)


def find_duplicate_lines(
    documents: DataFrame,
    max_edits: int = 1,
    min_chars: int = 16,
    bucket_keys: int = KEYS_PER_BUCKET,
    max_word_edits: int = 1,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and zero-based ``line_no`` for every exact or near-duplicate of an earlier line.

    Near-duplicates are within ``max_edits`` character edits or ``max_word_edits`` word edits (insertions, deletions or
    substitutions). Lines are ordered by ``doc_id``, then ``line_no``, and the earlier line may itself be a duplicate.
    Leading and trailing whitespace is ignored, and blank lines are never duplicates. Because one edit can change a
    short line's meaning, lines under ``min_chars`` characters must match exactly, and lines under ``min_words`` words
    are compared only at character level.
    At either level, a line has about ``(2 * length) ** k`` variants for ``k`` edits, so thresholds above 1 are best
    suited to short lines. ``bucket_keys`` limits memory per task and does not affect the result.
    """
    return _find_duplicates(
        deduplicate_by_key(documents),
        _MatchThresholds(max_edits, min_chars, max_word_edits, min_words),
        bucket_keys,
    )


def _find_duplicates(
    documents: DataFrame, thresholds: _MatchThresholds, bucket_keys: int
) -> DataFrame:
    lines = _explode_lines(repartition_if_small(documents.select("doc_id", "text")))
    char_keys = _blocking_keys(
        F.col("line"), F.col("chars"), F.substring, thresholds.max_edits
    )
    word_keys = _blocking_keys(
        F.col("words"), F.size("words"), F.slice, thresholds.max_word_edits
    )
    blocking_keys = F.concat(
        char_keys, F.when(_has_min_words(thresholds), word_keys).otherwise(F.array())
    )
    digests = _with_length_and_words(lines).select(
        *_LINE_KEY,
        F.xxhash64("line").alias("digest"),
        F.xxhash64("chars", "line").alias("check"),
        F.when(F.col("chars") >= thresholds.min_chars, blocking_keys).alias("pieces"),
    )
    digests = stored(digests, "line-digests")
    digest_groups = digests.groupBy(*_DIGEST_KEY).agg(
        F.min(F.struct(*_LINE_KEY, "pieces")).alias("first"), F.count("*").alias("n")
    )
    first_occurrences = stored(
        digest_groups.select(*_DIGEST_KEY, "n", "first.*"), "first-lines"
    )

    duplicate_digests = first_occurrences.filter("n > 1").select(
        *_DIGEST_KEY, F.struct(*_LINE_KEY).alias("first")
    )
    exact_duplicates = (
        lookup_join(digests, duplicate_digests, _DIGEST_KEY, "inner")
        .filter(F.struct(*_LINE_KEY) != F.col("first"))
        .select(*_LINE_KEY)
    )
    if not thresholds.max_edits and not thresholds.max_word_edits:
        return exact_duplicates
    candidates = stored(
        sparse_join(
            lines, _find_candidate_lines(first_occurrences), _LINE_KEY, "inner"
        ),
        "suspect-lines",
    )
    return exact_duplicates.union(
        _find_near_duplicates(candidates, thresholds, bucket_keys)
    )


def _explode_lines(documents: DataFrame) -> DataFrame:
    lines = documents.select(
        F.col("doc_id").cast("long"),
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    return lines.withColumn("line", F.btrim("line", F.lit(WHITESPACE))).filter(
        F.col("line") != ""
    )


def _with_length_and_words(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {"chars": F.length("line"), "words": F.split("line", _WORD_BREAK_PATTERN)}
    )


def _has_min_words(thresholds: _MatchThresholds) -> Column:
    return F.lit(thresholds.max_word_edits > 0) & (
        F.size("words") >= thresholds.min_words
    )


def _blocking_keys(
    line: Column,
    size: Column,
    slice_fn: Callable[[Column, Column, Column], Column],
    max_edits: int,
) -> Column:
    """Return segment hashes such that any two lines within ``max_edits`` share at least one.

    ``slice_fn`` extracts a segment of characters or words. Lengths are rounded down into bins, and each line also gets
    keys for the bin of its shortest possible match. The first and last segments are anchored to the ends of the line.
    Middle segments are hashed at every offset that edits could shift them to.
    """
    bin_width = 4 * max(max_edits, 1)

    def hash_segments(length: Column) -> Column:
        width = F.floor(length / (max_edits + 1)).cast("int")
        starts = [(0, F.lit(0)), (max_edits, size - width)]
        for segment_no in range(1, max_edits):
            shifts = range(-max_edits, max_edits + 1)
            starts += [
                (segment_no, F.greatest(segment_no * width + shift, F.lit(0)))
                for shift in shifts
            ]
        return F.array(
            *(
                F.xxhash64(length, F.lit(segment_no), slice_fn(line, start + 1, width))
                for segment_no, start in starts
            )
        )

    min_length = F.greatest(size - max_edits, F.lit(0))
    line_bin, min_bin = (
        length - F.pmod(length, F.lit(bin_width)) for length in (size, min_length)
    )
    return F.array_union(
        hash_segments(line_bin),
        F.when(min_bin != line_bin, hash_segments(min_bin)).otherwise(F.array()),
    )


def _find_candidate_lines(first_occurrences: DataFrame) -> DataFrame:
    blocking_keys = first_occurrences.select(
        *_LINE_KEY, F.explode("pieces").alias("piece")
    )
    shared_keys = (
        blocking_keys.groupBy("piece").count().filter("count > 1").select("piece")
    )
    return (
        lookup_join(
            blocking_keys, broadcast_if_small(shared_keys), "piece", "left_semi"
        )
        .select(*_LINE_KEY)
        .distinct()
    )


def _find_near_duplicates(
    candidates: DataFrame, thresholds: _MatchThresholds, bucket_keys: int
) -> DataFrame:
    """Return ``doc_id`` and ``line_no`` for each distinct line that is a near-duplicate of an earlier one."""
    word_hashes = F.when(
        _has_min_words(thresholds), F.transform("words", lambda word: F.xxhash64(word))
    )
    n_char_variants = estimate_variant_count(
        F.col("chars").cast("double"), thresholds.max_edits
    )
    n_word_variants = estimate_variant_count(
        F.size("words").cast("double"), thresholds.max_word_edits
    )
    n_keys = (
        _with_length_and_words(candidates)
        .agg(F.sum(n_char_variants + n_word_variants))
        .first()[0]
        or 1
    )
    edits = {"line": thresholds.max_edits, "words": thresholds.max_word_edits}
    emit = partial(
        _emit_variants,
        edits=edits,
        n_buckets=math.ceil(n_keys / bucket_keys),
        at_once=bucket_keys,
    )
    pairs = (
        _with_length_and_words(repartition_if_small(candidates))
        .withColumn("words", word_hashes)
        .mapInArrow(
            emit, "bucket long, key array<long>, doc_id array<long>, line_no array<int>"
        )
        .groupBy("bucket")
        .applyInArrow(
            _join_variants, "doc_id long, line_no int, earlier_id long, earlier_no int"
        )
        .distinct()
    )
    earlier_lines = candidates.toDF("earlier_id", "earlier_no", "earlier_line")
    text_pairs = lookup_join(
        pairs, earlier_lines, ["earlier_id", "earlier_no"], "inner"
    ).join(candidates, _LINE_KEY)

    @F.arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [thresholds.hold(a.as_py(), b.as_py()) for a, b in zip(left, right)],
            pa.bool_(),
        )

    return (
        text_pairs.filter(is_near_duplicate("line", "earlier_line"))
        .select(*_LINE_KEY)
        .distinct()
    )


def _emit_variants(
    batches: Iterator[pa.RecordBatch],
    edits: dict[str, int],
    n_buckets: int,
    at_once: int,
) -> Iterator[pa.RecordBatch]:
    """Yield variant hashes and their line keys for the columns in ``edits``, with one row per bucket per chunk."""
    column_batches = (
        (batch.filter(batch[column].is_valid()), column)
        for batch in batches
        for column in edits
    )
    for batch, column in column_batches:
        for chunk in batch_slices(
            pc.binary_length(batch["line"]).to_numpy(), at_once // 2
        ):
            lines = batch[chunk]
            for keys, row_idx in iter_variant_hashes(
                lines[column], edits[column], at_once
            ):
                buckets = hash_to_bits(keys, 48) % n_buckets
                order = np.argsort(
                    buckets.astype(np.min_scalar_type(n_buckets)), kind="stable"
                )
                starts = run_starts(buckets[order])
                offsets = np.append(starts, len(order))
                line_key_columns = {
                    name: lists(offsets, lines[name].take(row_idx[order]))
                    for name in _LINE_KEY
                }
                variant_columns = {
                    "bucket": buckets[order[starts]],
                    "key": lists(offsets, keys[order].view(np.int64)),
                }
                yield pa.record_batch(variant_columns | line_key_columns)


def _join_variants(bucket: pa.Table) -> pa.Table:
    """Pair each line with the earliest line that has the same variant hash, excluding self-pairs."""
    keys, doc_ids, line_nos = (
        pc.list_flatten(bucket[name]).to_numpy() for name in ("key", *_LINE_KEY)
    )
    sorted_keys = np.sort(keys)
    is_shared = pc.is_in(
        keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    )
    shared_idx = np.flatnonzero(is_shared.to_numpy(zero_copy_only=False))
    shared_idx = shared_idx[
        np.lexsort((line_nos[shared_idx], doc_ids[shared_idx], keys[shared_idx]))
    ]
    earliest_idx = shared_idx[np.searchsorted(keys[shared_idx], keys[shared_idx])]
    is_later = (doc_ids[shared_idx] != doc_ids[earliest_idx]) | (
        line_nos[shared_idx] != line_nos[earliest_idx]
    )
    later_idx = shared_idx[is_later]
    earliest_idx = earliest_idx[is_later]
    columns = [
        doc_ids[later_idx],
        line_nos[later_idx],
        doc_ids[earliest_idx],
        line_nos[earliest_idx],
    ]
    return pa.table(columns, [*_LINE_KEY, "earlier_id", "earlier_no"])
