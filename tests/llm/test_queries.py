"""Test the LLM queries and the corpus pipeline on the shared datasets."""

import hashlib
import os
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from basketlake.llm import queries
from basketlake.llm.corpus import read_table, stored
from basketlake.session import map_concurrently, run_concurrently
from tests.helpers import assert_same_rows, records, select
from tests.llm.helpers import (
    reference_components,
    reference_fingerprint,
    reference_repeats,
)

MEDIUM_DATASET_QUERIES = [
    queries.embedding_neighbours,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.balanced_shards,
]
SMALL_DATASET_QUERIES = [
    queries.simhash_groups,
    queries.packed_pieces,
    queries.deduplicated_lines,
    queries.repeated_substrings,
]


@pytest.fixture(scope="module")
def result(spark, small, medium) -> dict:
    def run_query(query) -> pd.DataFrame:
        pdf = query(
            spark, medium if query in MEDIUM_DATASET_QUERIES else small
        ).toPandas()
        return pdf.sort_values(list(pdf.columns[:2]), ignore_index=True)

    return dict(
        zip(
            MEDIUM_DATASET_QUERIES + SMALL_DATASET_QUERIES,
            map_concurrently(run_query, MEDIUM_DATASET_QUERIES + SMALL_DATASET_QUERIES),
        )
    )


@pytest.fixture(scope="module")
def texts(small) -> list[str]:
    return (
        pd.read_parquet(f"{small}/documents.parquet")
        .sort_values("doc_id")["text"]
        .tolist()
    )


def test_embedding_neighbours_meet_recall_target(result, medium):
    embeddings = np.stack(
        pd.read_parquet(f"{medium}/embeddings.parquet").sort_values("vec_id")[
            "embedding"
        ]
    ).astype(float)
    expected = {
        (query_id, neighbour_id)
        for query_id in range(0, len(embeddings), 100)
        for neighbour_id in np.argsort(
            np.linalg.norm(embeddings - embeddings[query_id], axis=1)
        )[1:11]
    }
    actual = result[queries.embedding_neighbours]
    assert len(actual) == len(expected) and len(
        expected & set(zip(actual.query_id, actual.vec_id))
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.7),
        (queries.quality_scores, "quality", 5, 0, 0.3),
    ],
)
def test_classifiers_are_accurate_on_held_out_labels(
    result, medium, query, label, folds, fold, threshold
):
    actual = result[query]
    assert actual.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in actual.doc_id
    ]
    assert (
        actual.score.between(0, 1).all()
        and (actual.predicted == (actual.score >= threshold)).all()
    )
    held_out = actual[actual.held_out].merge(
        pd.read_parquet(f"{medium}/labels.parquet")
    )
    assert (held_out.predicted == held_out[label]).mean() >= 0.96


def test_shards_are_balanced_by_size(result):
    sizes = result[queries.balanced_shards].groupby("shard")["size"].sum()
    assert sizes.index.tolist() == list(range(8)) and sizes.max() < 1.01 * sizes.min()


def test_contamination_matches_reference_sql(spark, medium):
    expected = select(medium, queries.CONTAMINATION_SQL)
    assert_same_rows(records(queries.benchmark_contamination(spark, medium)), expected)
    assert any(row["contaminated"] for row in expected)


def test_simhash_groups_match_brute_force(result, texts):
    actual = result[queries.simhash_groups]
    expected = [reference_fingerprint(text) for text in texts]
    assert actual.fingerprint.tolist() == [f"{value:016x}" for value in expected]
    assert actual.component_id.tolist() == reference_components(expected, 4)


def test_piece_checksums_match_tokenizer(result, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    ids = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4")
        for text in texts
    ]
    pieces = result[queries.packed_pieces]
    expected = [
        zlib.crc32(ids[piece.doc_id][piece.start : piece.start + piece.length])
        for piece in pieces.itertuples()
    ]
    assert pieces.ids_crc32.tolist() == expected
    assert (
        sum(map(len, ids))
        == pieces.length.sum()
        > 0.98 * 2048 * pieces.sequence_id.nunique()
    )


def test_removes_duplicate_lines(result, texts):
    actual = result[queries.deduplicated_lines]
    before, after = (
        list(filter(str.strip, "\n".join(corpus).split("\n")))
        for corpus in (texts, actual.text)
    )
    assert (
        len(after)
        == len(set(after))
        == len(before) - actual.n_removed_lines.sum()
        > 0.99 * len(set(before))
    )


def test_repeated_substrings_match_brute_force(result, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (text, (spans, retained_bytes)) in enumerate(
            zip(texts, reference_repeats(texts, 200))
        )
    ]
    assert list(result[queries.repeated_substrings].itertuples(index=False)) == expected


def test_pipeline_stages_process_edge_case_and_empty_input(spark, small):
    base_df = read_table(spark, small, "documents")
    nulls_df = spark.createDataFrame(
        [(-1, None, None, None, None), (None, "x", None, None, None)], base_df.schema
    )
    edge_case_df = (
        base_df.union(base_df.where("doc_id < 5"))
        .union(nulls_df)
        .withColumns({"lost": F.lit("kept"), "note": F.lit(3)})
    )

    def run_stages(docs_df) -> list[pd.DataFrame]:
        outputs = []
        for name, stage in corpus_pipeline.STAGES:
            docs_df = stored(stage(spark, docs_df, small), name)
            outputs.append(docs_df.toPandas())
        return outputs

    stage_outputs, empty_outputs, pipeline_output, contaminated = run_concurrently(
        lambda: run_stages(edge_case_df),
        lambda: run_stages(edge_case_df.limit(0)),
        lambda: corpus_pipeline.run(spark, small).toPandas(),
        lambda: queries.benchmark_contamination(spark, small)
        .where("contaminated")
        .toPandas(),
    )
    quality_filtered, deduped, near_deduped, decontaminated, pieces = stage_outputs
    assert [list(pdf.columns) for pdf in stage_outputs[:4]] == [
        edge_case_df.columns
    ] * 4 and set(decontaminated.lost) == {"kept"}
    assert [(list(pdf.columns), 0) for pdf in stage_outputs] == [
        (list(pdf.columns), len(pdf)) for pdf in empty_outputs
    ]

    labels = pd.read_parquet(f"{small}/labels.parquet")
    assert (
        labels.doc_id.isin(quality_filtered.doc_id) == labels.quality
    ).mean() >= 0.95
    assert deduped.text.is_unique
    assert (
        deduped.n_chars.sum()
        == deduped.text.str.len().sum()
        < quality_filtered.n_chars.sum()
    )
    deduped = deduped.sort_values("doc_id")
    roots = reference_components(
        [reference_fingerprint(text) for text in deduped.text], 4
    )
    assert set(near_deduped.doc_id) == set(deduped.doc_id.iloc[roots])
    assert (
        set()
        < set(near_deduped.doc_id) - set(decontaminated.doc_id)
        <= set(contaminated.doc_id)
    )
    assert (pieces.ids.map(len) == 4 * pieces.length).all()
    assert set(pieces.doc_id) == set(decontaminated.doc_id) and set(
        pipeline_output.doc_id
    ) == set(decontaminated.doc_id) - {-1}
