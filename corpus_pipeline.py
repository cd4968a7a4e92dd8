"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate, pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. All stages except the last preserve their input columns. See ``basketlake.llm`` for how null
texts, duplicate ids, extra columns and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm.corpus import (
    read_table,
    repartition_if_small,
    stored,
    unique_column_name,
)
from basketlake.llm.decontamination import drop_contaminated
from basketlake.llm.line_dedup import WHITESPACE, dedup_lines
from basketlake.llm.packing import sequence_pieces
from basketlake.llm.queries import (
    QUALITY_THRESHOLD,
    train_quality_model,
    build_training_sequences,
)
from basketlake.llm.simhash import drop_near_duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. If there are no labels, all documents are kept."""
    return repartition_if_small(docs).filter(
        train_quality_model(spark, sf_dir).score(F.col("text")) >= QUALITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within one character or word edit of an earlier line, and drop documents that become blank.

    ``n_chars`` is recomputed for modified texts.
    """
    removed_count_col = unique_column_name(docs, "lost")
    is_unchanged = F.col(removed_count_col) == 0
    deduped_df = dedup_lines(docs, count_column=removed_count_col).filter(
        is_unchanged | (F.btrim("text", F.lit(WHITESPACE + "\n")) != "")
    )
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(text_length)
        )
    return deduped_df.drop(removed_count_col)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (SimHash of four-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment with its position and token ids."""
    return sequence_pieces(build_training_sequences(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
