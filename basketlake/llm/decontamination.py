"""Find and remove benchmark passages in training text, using only built-in Spark functions.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Every ``window``
consecutive words of a benchmark item form an n-gram. A shorter item with at least one word forms a single n-gram.

The corpus is scanned once. Each position is prefiltered against a broadcast set of hashed n-gram prefixes, whose
size is bounded by construction. The few remaining candidates are joined on the full n-gram hash, and matches are
verified word by word. That second join is also a broadcast if the measured size allows, and a shuffle otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.corpus import (
    deduplicate_by_key,
    let,
    repartition_if_small,
    join_annotation,
    exclude_documents,
)
from basketlake.llm.spans import span_gaps, merge_spans, collect_spans
from basketlake.operators.joins import broadcast_if_small, lookup_join

NGRAM_SIZE = 10
_PREFIX_WORDS = 3
_PREFIX_SLOTS = 1 << 21
_MAX_NGRAM_SIZE = 62

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = NGRAM_SIZE
) -> DataFrame:
    """Return each document's ``n_words``, ``n_hit`` (words in benchmark n-grams), and matched ``spans`` and ``items``.

    ``benchmark`` has ``item_id`` and ``text``. ``spans`` use word offsets, and ``items`` are distinct ids sorted as
    strings. Null texts have no words. An item with a null id still matches but is omitted from ``items``.
    """
    if not 1 <= window <= _MAX_NGRAM_SIZE:
        raise ValueError(f"window must lie between 1 and {_MAX_NGRAM_SIZE}")
    matches = _find_ngram_matches(
        repartition_if_small(deduplicate_by_key(documents.select("doc_id", "text"))),
        _build_ngram_index(benchmark, window),
        window,
    )
    items = F.array_distinct(F.flatten(F.collect_set("items")))
    return (
        merge_spans(matches, F.max("n_words").alias("n_words"), items.alias("items"))
        .groupBy("doc_id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            collect_spans().alias("spans"),
            F.sort_array(items).alias("items"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = NGRAM_SIZE
) -> DataFrame:
    """Return the documents that contain no benchmark n-gram."""
    return exclude_documents(
        deduplicate_by_key(documents),
        find_contamination(documents, benchmark, window).filter("n_hit > 0"),
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window: int = NGRAM_SIZE
) -> DataFrame:
    """Return all documents with matched words and their preceding separators removed. Other text is unchanged."""
    contaminated = (
        find_contamination(documents, benchmark, window)
        .filter("n_hit > 0")
        .select("doc_id", "spans")
    )
    annotated, spans_col = join_annotation(deduplicate_by_key(documents), contaminated)

    def build_clean_text(tokens: Column) -> Column:
        gaps = span_gaps(F.col(spans_col), F.size(tokens))
        return F.array_join(
            F.flatten(
                F.transform(
                    gaps, lambda gap: F.slice(tokens, gap.start + 1, gap.length)
                )
            ),
            "",
        )

    tokens = F.regexp_extract_all(
        "text", F.lit(f"[{_SEPARATORS}]*+[^{_SEPARATORS}]+|[{_SEPARATORS}]+"), 0
    )
    text = F.when(F.isnull(spans_col), F.col("text")).otherwise(
        let(tokens, build_clean_text)
    )
    return annotated.withColumn("text", text).drop(spans_col)


def _words(text_col: str) -> Column:
    lowercased = F.translate(
        F.coalesce(text_col, F.lit("")), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    return F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0)


def _build_ngram_index(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct ``ngram`` with its hash ``key`` and the ``items`` that contain it."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _words("text").alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    ngrams = (
        items.withColumn("start", F.explode(starts))
        .groupBy(F.slice("words", F.col("start"), window).alias("ngram"))
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    return broadcast_if_small(ngrams.withColumn("key", F.xxhash64("ngram")))


def _find_ngram_matches(
    documents: DataFrame, ngrams: DataFrame, window: int
) -> DataFrame:
    """Return one span per n-gram match, plus an empty span at 0 so that unmatched documents keep their word count."""
    prefix_length = min(
        _PREFIX_WORDS, ngrams.agg(F.min(F.size("ngram"))).first()[0] or 1
    )

    def hash_prefix(words_col: str, start: Column) -> Column:
        return F.xxhash64(
            *(F.get(words_col, start + i) for i in range(prefix_length))
        ).bitwiseAND(_PREFIX_SLOTS - 1)

    prefix_index = ngrams.groupBy(hash_prefix("ngram", F.lit(0)).alias("slot")).agg(
        F.expr("bit_or(shiftleft(1L, size(ngram)))").alias("lengths")
    )
    start = F.col("start")
    is_first = F.col("start") == 0
    positions = (
        documents.select("doc_id", _words("text").alias("words"))
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.lit(0), F.greatest(F.size("words") - prefix_length, F.lit(0))
                )
            ),
        )
        .withColumn("slot", hash_prefix("words", start))
    )
    candidates = (
        positions.join(F.broadcast(prefix_index), "slot", "left")
        .filter(F.isnotnull("lengths") | is_first)
        .withColumn("length", F.explode(F.sequence(F.lit(0), F.lit(window))))
        .filter(
            (F.bit_get("lengths", F.col("length")) == 1)
            | (is_first & (F.col("length") == 0))
        )
        .filter(start + F.col("length") <= F.size("words"))
        .select(
            "doc_id",
            F.size("words").alias("n_words"),
            "start",
            (start + F.col("length")).alias("end"),
            F.slice("words", start + 1, F.col("length")).alias("window"),
        )
    )
    matched = lookup_join(
        candidates.withColumn("key", F.xxhash64("window")), ngrams, "key"
    )
    verified = matched.filter((F.col("window") == F.col("ngram")) | (F.col("end") == 0))
    return verified.select("doc_id", "n_words", "start", "end", "items")
