"""Runs the corpus operators with their production settings on the tables in a data directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm.corpus import read_table, repartition_if_small
from basketlake.llm.decontamination import find_contamination
from basketlake.llm.line_dedup import dedup_lines
from basketlake.llm.neighbours import nearest_neighbours
from basketlake.llm.packing import pack_sequences, sequence_pieces
from basketlake.llm.quality import QualityModel, fit_quality
from basketlake.llm.sharding import assign_shards
from basketlake.llm.simhash import near_duplicates
from basketlake.llm.substring_dedup import remove_repeats
from basketlake.llm.toxicity import fit_toxicity

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
QUERY_STRIDE = 100
N_NEIGHBOURS = 10
N_SHARDS = 8
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), split AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), ngrams AS (
    SELECT item, least(len(words), 10) AS n,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS ngram
    FROM split WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, n, unnest(generate_series(1, len(words) - n + 1)) AS start,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN generate_series(1, len(words) - n + 1)]) AS ngram
    FROM split, (SELECT DISTINCT n FROM ngrams) AS lengths WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + n)) AS word FROM windows JOIN ngrams USING (n, ngram)
), found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (doc_id) WHERE doc_id IS NOT NULL
"""


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding, excluding itself, with exact Euclidean distances."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), N_NEIGHBOURS
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained with one of three folds held out."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_toxicity(
        documents, _read_training_labels(spark, sf_dir, "toxic", held_out)
    )
    return _predict(documents, held_out, model.score(F.col("text")), TOXICITY_THRESHOLD)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, with a digest of the matched items."""
    matches = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = near_duplicates(read_table(spark, sf_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of nearly equal byte size. Identical texts share a shard."""
    return assign_shards(read_table(spark, sf_dir, "documents"), N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality, using a model trained with one of five folds held out."""
    score = train_quality_model(spark, sf_dir).score(F.col("text"))
    return _predict(
        read_table(spark, sf_dir, "documents"),
        _in_fold(0, of=5),
        score,
        QUALITY_THRESHOLD,
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return sequence_pieces(
        build_training_sequences(read_table(spark, sf_dir, "documents"))
    ).drop("ids")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove and count each document's lines that are within one character or word edit of an earlier line."""
    return dedup_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, with a digest of the remaining text."""
    deduplicated = remove_repeats(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def train_quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents in ``sf_dir``, holding out one of five folds."""
    labels = _read_training_labels(spark, sf_dir, "quality", _in_fold(0, of=5))
    return fit_quality(read_table(spark, sf_dir, "documents"), labels)


def build_training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` env variable."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_sequences(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold


def _read_training_labels(
    spark: SparkSession, sf_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, sf_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _predict(
    documents: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    texts = repartition_if_small(documents.select("doc_id", "text"))
    scored = texts.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
