"""Test cross-document operators with null IDs, duplicate IDs, conflicting column names and empty input."""

import pytest
from pyspark.sql import functions as F

from basketlake.llm.decontamination import remove_contaminated_spans, drop_contaminated
from basketlake.llm.licenses import scan_licenses
from basketlake.llm.line_dedup import dedup_lines
from basketlake.llm.packing import sequence_pieces
from basketlake.llm.queries import build_training_sequences
from basketlake.llm.sharding import assign_shards
from basketlake.llm.simhash import drop_near_duplicates
from basketlake.llm.substring_dedup import remove_repeats
from basketlake.session import map_concurrently

CONFLICTING_COLUMNS = "note Note_ unwanted row rank rows count line words size group run cohort data start fingerprint a.b".split()


def _make_benchmark(df):
    return df.sparkSession.createDataFrame(
        [(1, "never seen")], "item_id long, text string"
    )


ROW_PRESERVING_OPERATORS = {
    "lines": dedup_lines,
    "near_duplicates": drop_near_duplicates,
    "repeats": remove_repeats,
    "dropped_leaks": lambda df: drop_contaminated(df, _make_benchmark(df)),
    "cut_leaks": lambda df: remove_contaminated_spans(df, _make_benchmark(df)),
}
OPERATORS = ROW_PRESERVING_OPERATORS | {
    "licences": scan_licenses,
    "shards": lambda df: assign_shards(df, 8),
    "pieces": lambda df: sequence_pieces(build_training_sequences(df)),
}


@pytest.fixture(scope="module")
def results(spark) -> dict:
    input_rows = [(1, "alpha beta")] * 2 + [
        (-2, "lesser"),
        (-2, "the greater"),
        (None, "no id"),
        (1 << 60, None),
    ]
    edge_case_df = spark.createDataFrame(
        input_rows, "doc_id long, text string"
    ).withColumn("path", F.lit("a/b"))
    edge_case_df = edge_case_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )

    def run_case(case: tuple[str, bool]) -> tuple:
        result_df = OPERATORS[case[0]](edge_case_df.filter(F.lit(case[1])))
        return result_df.dtypes, result_df.toArrow().sort_by("doc_id").to_pylist()

    cases = [(name, has_rows) for name in OPERATORS for has_rows in (True, False)]
    return dict(zip(cases, map_concurrently(run_case, cases)))


@pytest.mark.parametrize("name", OPERATORS)
def test_drops_null_and_duplicate_ids(results, name):
    assert [row["doc_id"] for row in results[name, True][1]] == [-2, 1, 1 << 60]


@pytest.mark.parametrize("name", ROW_PRESERVING_OPERATORS)
def test_other_columns_pass_through(results, name):
    _, actual = results[name, True]
    assert [row["text"] for row in actual] == ["the greater", "alpha beta", None]
    assert all(
        row[column] == column for row in actual for column in CONFLICTING_COLUMNS
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows_with_same_output_schema(results, name):
    assert results[name, False] == (results[name, True][0], [])
