"""Exact substring deduplication of a corpus, using suffix arrays over size-bounded buckets.

The column-wise construction in ``collection_bwt`` takes one iteration per byte of its longest string, so it runs on
the short segments from ``anchored_segments``. Equal windows have equal anchors, which allows three exact steps.

1. Skip segments with a unique anchor, since they cannot contain a duplicate.
2. Mark identical segments, matched by 128 bits of hashes, as full duplicates and keep one representative.
3. Assign distinct segments that share an anchor to the same bucket and build a suffix array per bucket. A duplicate
   window appears as a suffix that shares a long common prefix with its neighbour.

If an anchor has too many distinct segments for one task, they are split again using longer anchors and finally whole
windows, at which point step 2 leaves a single string per anchor.
"""

import io
import math
import tempfile
from functools import partial
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm.anchored_segments import (
    SEGMENT_SCHEMA,
    compress_anchors,
    cut_segments,
)
from basketlake.llm.arrays import flatten_bytes
from basketlake.llm.collection_bwt import build_suffix_table
from basketlake.llm.corpus import (
    deduplicate_by_key,
    let,
    repartition_if_small,
    stored,
    join_annotation,
)
from basketlake.llm.spans import span_gaps, merge_spans, collect_spans
from basketlake.llm.sparse_join import sparse_join
from basketlake.operators.frames import union_all
from basketlake.operators.joins import lookup_join
from basketlake.session import get_fan_out_partitions, get_shared_dir
from basketlake.sources.files import HadoopFiles

MIN_BYTES = 200
BUCKET_BYTES = 1 << 20
_SEGMENT_KEY = ["anchor", "content"]
_TEXT_KEY = ["doc_id", "origin"]


def remove_repeats(
    documents: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return all documents with ``removed`` (maximal duplicate UTF-8 byte spans) and ``kept`` (the remaining bytes).

    A byte is removed if it lies in a substring of length ``min_bytes`` that also occurs elsewhere, in the same document
    or another. All occurrences are removed, including overlapping ones, and a match never spans a document boundary.
    Null text is treated as empty. A span can split a multi-byte character, so ``kept`` is binary. ``bucket_bytes``
    limits task size and does not affect the result.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    documents = deduplicate_by_key(documents)
    spans = merge_spans(_find_duplicate_spans(documents, min_bytes, bucket_bytes))
    annotated, annotation_col = join_annotation(
        documents, spans.groupBy("doc_id").agg(collect_spans())
    )
    removed = F.coalesce(annotation_col, F.array())

    def remove_spans(data: Column) -> Column:
        parts = F.transform(
            span_gaps(removed, F.length(data)),
            lambda gap: F.substring(data, gap.start + 1, gap.length),
        )
        return F.array_join(parts.cast("array<string>"), "").cast("binary")

    return annotated.withColumns(
        {"removed": removed, "kept": let(_to_bytes("text"), remove_spans)}
    ).drop(annotation_col)


def _to_bytes(text_col: str) -> Column:
    return F.coalesce(text_col, F.lit("")).cast("binary")


def _find_duplicate_spans(
    documents: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the duplicate windows."""
    texts = repartition_if_small(
        documents.select(
            F.col("doc_id").cast("long"), F.lit(0), _to_bytes("text")
        ).toDF(*_TEXT_KEY, "data")
    )
    span_dfs = []
    for gram in sorted({math.ceil(0.5 * window), math.ceil(0.9 * window), window}):
        # The segments are nearly as large as the texts, so compute them twice instead of persisting them.
        segments = texts.mapInArrow(
            partial(cut_segments, window=window, gram=gram), SEGMENT_SCHEMA
        )
        repeated_anchors = segments.groupBy("anchor").count().filter("count > 1")
        shared_segments = stored(
            lookup_join(segments, repeated_anchors, "anchor", "left_semi"),
            "shared-segments",
        )
        first_values = [
            F.first(name).alias(name) for name in (*_TEXT_KEY, "start", "size")
        ]
        distinct_segments = stored(
            shared_segments.groupBy(*_SEGMENT_KEY).agg(
                F.count("*").alias("copies"), *first_values
            ),
            "distinct-segments",
        )
        duplicates = lookup_join(
            shared_segments,
            distinct_segments.filter("copies > 1").select(*_SEGMENT_KEY),
            _SEGMENT_KEY,
            "left_semi",
        )
        span_dfs.append(
            duplicates.select(
                "doc_id", "start", (F.col("start") + F.col("extent")).alias("end")
            )
        )

        candidates = stored(
            _with_bytes(_find_candidate_segments(distinct_segments), texts),
            "rival-segments",
        )
        is_oversized = (F.col("anchor_bytes") > bucket_bytes) & F.lit(gram < window)
        n_bytes, n_oversized = candidates.agg(
            F.sum(F.when(~is_oversized, F.col("size"))), F.count_if(is_oversized)
        ).first()
        if n_bytes:
            span_dfs.append(
                _search_buckets(
                    candidates.filter(~is_oversized),
                    math.ceil(n_bytes / bucket_bytes),
                    window,
                    gram,
                )
            )
        if not n_oversized:
            break
        texts = candidates.filter(is_oversized).select(
            "doc_id", F.col("start").alias("origin"), "data"
        )
    return union_all(span_dfs)


def _find_candidate_segments(distinct_segments: DataFrame) -> DataFrame:
    """Return the segments that need a suffix array search, with the total bytes of their anchor.

    An anchor qualifies if it has several distinct segments and at least one is not already a known duplicate.
    """
    needs_search = (F.count("*") > 1) & (F.min("copies") == 1)
    anchors = distinct_segments.groupBy("anchor").agg(
        needs_search.alias("is_open"), F.sum("size").alias("anchor_bytes")
    )
    return lookup_join(distinct_segments, anchors.filter("is_open"), "anchor", "inner")


def _with_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    segments_by_text = segments.groupBy(*_TEXT_KEY).agg(
        F.collect_list(F.struct("start", "size", "anchor", "anchor_bytes")).alias(
            "segments"
        )
    )

    def extract_segments(data: Column) -> Column:
        def attach_bytes(segment: Column) -> Column:
            return segment.withField(
                "data",
                F.substring(data, segment.start - F.col("origin") + 1, segment["size"]),
            )

        return F.transform(F.sort_array("segments"), attach_bytes)

    return sparse_join(texts, segments_by_text, _TEXT_KEY, "inner").select(
        "doc_id", F.inline(let(F.col("data"), extract_segments))
    )


def _search_buckets(
    segments: DataFrame, n_buckets: int, window: int, gram: int
) -> DataFrame:
    spark = segments.sparkSession
    bucket_id = F.pmod(
        F.xxhash64("anchor"),
        F.lit(max(n_buckets, spark.sparkContext.defaultParallelism)),
    )
    bucketed = segments.select(
        bucket_id.cast("int").alias("bucket"), "doc_id", "start", "data"
    )
    temp_dir = _get_mounted_shared_dir(spark)

    def search_bucket(bucket: pa.Table) -> pa.Table:
        return _find_duplicates_in_bucket(bucket, window, gram, temp_dir)

    grouped = bucketed.repartitionById(get_fan_out_partitions(spark), "bucket").groupBy(
        "bucket"
    )
    return grouped.applyInArrow(search_bucket, "doc_id long, start int, end int")


def _get_mounted_shared_dir(spark: SparkSession) -> str | None:
    """Return the shared directory as a local path, or None if it is on storage that only Spark can access."""
    uri = urlparse(HadoopFiles(spark).qualified(get_shared_dir(spark)))
    return uri.path if uri.scheme == "file" else None


def _find_duplicates_in_bucket(
    bucket: pa.Table, window: int, gram: int, temp_dir: str | None
) -> pa.Table:
    """Return one span per run of duplicate windows.

    The suffix table uses anonymous temporary files in ``temp_dir``, or in-memory buffers if it is None.
    """
    data, bounds, match_length = compress_anchors(
        *flatten_bytes(bucket["data"].combine_chunks()), window, gram
    )
    open_file = (
        io.BytesIO
        if temp_dir is None
        else partial(tempfile.TemporaryFile, dir=temp_dir)
    )
    is_duplicate = np.zeros(len(data) + 1, bool)
    previous_start = -1
    for starts, lcp_lengths in build_suffix_table(
        data,
        bounds,
        open_file,
        longest_prefix=match_length,
        shortest_suffix=match_length,
    ):
        matches = np.flatnonzero(lcp_lengths == match_length)
        is_duplicate[starts[matches]] = is_duplicate[
            np.append(previous_start, starts)[matches]
        ] = True
        previous_start = starts[-1]

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    row_indices = np.searchsorted(bounds, run_starts, "right") - 1
    shift = bucket["start"].to_numpy()[row_indices] - bounds[row_indices]
    spans = {"start": run_starts + shift, "end": run_ends + shift + window - 1}
    return pa.table(
        {"doc_id": bucket["doc_id"].take(row_indices)}
        | {name: positions.astype(np.int32) for name, positions in spans.items()}
    )
