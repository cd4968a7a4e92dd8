import pytest
from pyspark.sql import functions as F

from basketlake.llm import sparse_join as module
from basketlake.llm.line_dedup import dedup_lines
from basketlake.llm.sparse_join import sparse_join
from basketlake.llm.substring_dedup import remove_repeats
from basketlake.operators import joins
from basketlake.session import run_concurrently
from tests.helpers import rows, settings, count_shuffled_rows
from tests.llm.helpers import collect_by_doc_id, documents, reference_repeats

N_ROWS = 20_000


@pytest.fixture(autouse=True)
def nothing_fits(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def texts(spark):
    """Return rows with an int join key (bigint in `notes`), one null key, and conflicting column names around the key."""
    join_key = F.nullif(F.col("id"), F.lit(7)).cast("int").alias("doc_id")
    return spark.range(N_ROWS).select(
        F.lit(1).alias("row"), join_key, F.lit(2).alias("block"), F.lit(3).alias("a.b")
    )


@pytest.fixture
def notes(spark):
    return spark.range(0, N_ROWS, 20).select(
        F.col("id").alias("doc_id"), (-F.col("id")).alias("note")
    )


@pytest.mark.parametrize("most_blocks", [1, 8, 1000])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_matches_regular_join_regardless_of_filter_saturation(
    texts, notes, monkeypatch, how, most_blocks
):
    monkeypatch.setattr(module, "MOST_BLOCKS", most_blocks)
    columns = ["row", "doc_id", "block", "`a.b`"] + ["note"] * (how != "left_anti")
    assert rows(sparse_join(texts, notes, ["doc_id"], how)) == rows(
        texts.join(notes, "doc_id", how), *columns
    )


def test_anti_join_with_empty_table_keeps_all_rows(texts, notes):
    assert sparse_join(texts, notes.limit(0), ["doc_id"], "left_anti").count() == N_ROWS


def test_shuffles_few_unmatched_rows(texts, notes):
    match_count = notes.count()
    assert (
        2 * match_count
        <= count_shuffled_rows(sparse_join(texts, notes, ["doc_id"], "left"))
        < 2 * match_count + 0.03 * N_ROWS
    )


def test_applies_edits_too_large_to_broadcast(spark):
    texts = [
        "the same words on a line\nfirst",
        None,
        "second\nthe same words on a lime",
        "clean",
    ]
    docs_df = documents(spark, texts)
    deduped_texts, retained_bytes = run_concurrently(
        lambda: collect_by_doc_id(dedup_lines(docs_df), "text"),
        lambda: collect_by_doc_id(remove_repeats(docs_df, min_bytes=12), "kept"),
    )
    assert deduped_texts == [texts[0], None, "second", "clean"]
    assert retained_bytes == [
        remainder for _, remainder in reference_repeats(texts, 12)
    ]
