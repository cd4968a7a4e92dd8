import re
from random import Random

import pytest

from basketlake.llm.decontamination import (
    find_contamination,
    remove_contaminated_spans,
    drop_contaminated,
)
from basketlake.operators import joins
from tests.helpers import get_final_plan, settings
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)


def _words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def _reference_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = _words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        n = min(len(_words(item_text)), 10)
        ngrams = {
            tuple(_words(item_text)[i : i + n])
            for i in range(len(_words(item_text)) - n + 1)
            if n
        }
        for start in range(len(words) - n + 1):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize(
    ("short_items", "broadcast_bytes"),
    [([], 1 << 20), (["ONE", "çödé \U0001f600", "σοφος"], 0)],
)
def test_contamination_matches_brute_force_with_and_without_broadcast(
    spark, monkeypatch, short_items, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = Random(4)
    passages = [generate_prose(rng, n_words) for n_words in (30, 10, 9, 25, 14)]
    items = [
        *enumerate([*passages, passages[0], None, "...", *short_items], 7),
        (7, passages[0]),
        (None, passages[4]),
    ]
    texts = [
        *(
            f"{generate_prose(rng, 20)} {passage.upper().replace(' ', ',_ ')} {generate_prose(rng, 5)}"
            for passage in passages
        ),
        *(f"{passage} {passage}" for passage in passages),
        " ".join(passages[0].split()[5:14]),
        " ".join(passages[0].split()[5:15]),
        f"{generate_prose(rng, 20_000)} {passages[3]}",
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_by_doc_id(
            find_contamination(documents(spark, texts), benchmark_df),
            "n_words",
            "n_hit",
            "items",
        )
    assert actual == [_reference_contamination(text, items) for text in texts]


def test_removes_contaminated_spans_or_documents_without_python_udfs(spark):
    benchmark_df = spark.createDataFrame(
        [(1, "What is the capital?")], "item_id long, text string"
    )
    docs_df = documents(
        spark,
        [
            "Quiz: WHAT is the capital? Nobody knows.",
            "What is it?",
            "is the capital",
            None,
        ],
    )
    cleaned_df = remove_contaminated_spans(docs_df, benchmark_df, window=3)
    assert collect_by_doc_id(cleaned_df, "text") == [
        "Quiz? Nobody knows.",
        "What is it?",
        "",
        None,
    ]
    assert collect_by_doc_id(
        drop_contaminated(docs_df, benchmark_df, window=3), "doc_id"
    ) == [1, 3]
    assert not re.search(
        "Python|Arrow|Pandas|SortMergeJoin",
        get_final_plan(find_contamination(docs_df, benchmark_df)),
    )
    assert collect_by_doc_id(
        find_contamination(docs_df, benchmark_df.limit(0)), "n_words", "n_hit"
    ) == [(7, 0), (3, 0), (3, 0), (0, 0)]
