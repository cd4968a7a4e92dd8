from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlake.llm.edit_variants import iter_variant_hashes, within_edit_distance
from basketlake.llm.line_dedup import dedup_lines, find_duplicate_lines
from tests.helpers import rows
from tests.llm.helpers import (
    collect_by_doc_id,
    documents,
    edit_distance,
    generate_prose,
)

WORDS = st.text("aé\x00", max_size=7)


@settings(deadline=None, max_examples=300, database=None)
@given(WORDS, WORDS, st.integers(1, 3))
def test_strings_share_variant_hash_iff_within_edit_distance(left, right, max_edits):
    hash_sets = [set(), set()]
    for hashes, row_indices in iter_variant_hashes(
        pa.array([left, right]), max_edits, at_once=50
    ):
        for variant_hash, row_index in zip(hashes.tolist(), row_indices.tolist()):
            hash_sets[row_index].add(variant_hash)
    assert (
        bool(hash_sets[0] & hash_sets[1])
        == within_edit_distance(left, right, max_edits)
        == (edit_distance(left, right) <= max_edits)
    )


def _apply_random_edits(rng: Random, line: str) -> str:
    for _ in range(rng.randint(0, 3)):
        pos = rng.choice(
            [0, len(line), rng.randint(0, len(line)), rng.randint(0, len(line))]
        )
        line = line[:pos] + rng.choice(["", "q", "ß"]) + line[pos + rng.randint(0, 1) :]
    return line


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_duplicate_lines_match_brute_force(spark, max_edits):
    rng = Random(max_edits)
    base_lines = [generate_prose(rng, rng.randint(1, 6)) for _ in range(120)] + [
        "",
        "  ",
    ]
    texts = [
        "\n".join(_apply_random_edits(rng, rng.choice(base_lines)) for _ in range(6))
        for _ in range(60)
    ]
    lines = [
        (doc_id, i, line.strip())
        for doc_id, text in enumerate(texts)
        for i, line in enumerate(text.split("\n"))
    ]

    def is_near_duplicate(left: str, right: str) -> bool:
        lengths_comparable = (
            min(len(left), len(right)) >= 8 and abs(len(left) - len(right)) <= max_edits
        )
        words = left.split(), right.split()
        within_one_word_edit = min(map(len, words)) >= 5 and edit_distance(*words) <= 1
        return (
            left == right
            or within_one_word_edit
            or lengths_comparable
            and edit_distance(left, right) <= max_edits
        )

    expected = [
        (doc_id, line_number)
        for index, (doc_id, line_number, line) in enumerate(lines)
        if line
        and any(is_near_duplicate(line, earlier) for _, _, earlier in lines[:index])
    ]
    assert (
        rows(
            find_duplicate_lines(
                documents(spark, texts), max_edits, min_chars=8, bucket_keys=5000
            )
        )
        == expected
    )


def test_removes_only_duplicate_lines(spark):
    long_line = generate_prose(Random(3), 40_000)
    texts = [
        f"Subscribe to our newsletter\n\n{long_line}\nshort",
        "first words\r\n  Subscribe to our newsletter!\r\n\nshirt\nshort\n",
        f"{long_line[:99_000]}#{long_line[99_000:]}",
        None,
        "\n\n",
    ]
    assert collect_by_doc_id(
        dedup_lines(documents(spark, texts)), "text", "n_removed_lines"
    ) == [
        (texts[0], 0),
        ("first words\r\n\nshirt\n", 2),
        ("", 1),
        (None, 0),
        ("\n\n", 0),
    ]


def test_line_within_one_word_edit_is_a_duplicate(spark):
    line = "Fresh bread is delivered to every store before seven each morning"
    near_duplicates = [
        line.replace("bread", "vegetables"),
        line.replace("Fresh ", ""),
        f"{line} nowadays",
    ]
    distinct_lines = [
        line.replace("store before", "branch after"),
        "Shipping is included",
        "Shipping is extra",
    ]
    assert collect_by_doc_id(
        dedup_lines(documents(spark, [line, *near_duplicates, *distinct_lines])), "text"
    ) == [line, "", "", "", *distinct_lines]


@pytest.mark.parametrize(("max_word_edits", "min_words"), [(1, 7), (2, 1)])
def test_word_level_near_duplicates_match_brute_force(spark, max_word_edits, min_words):
    rng = Random(max_word_edits)
    base_lines = [generate_prose(rng, rng.randint(1, 18)).split() for _ in range(40)]

    def apply_random_word_edits(words: list[str]) -> list[str]:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(words))
            words = (
                words[:pos]
                + generate_prose(rng, rng.randint(0, 1)).split()
                + words[pos + rng.randint(0, 1) :]
            )
        return words

    def is_near_duplicate(left: list[str], right: list[str]) -> bool:
        return (
            left == right
            or min(len(left), len(right)) >= min_words
            and edit_distance(left, right) <= max_word_edits
        )

    lines = [apply_random_word_edits(rng.choice(base_lines)) for _ in range(200)]
    expected = [
        (i, 0)
        for i, line in enumerate(lines)
        if line and any(is_near_duplicate(line, earlier) for earlier in lines[:i])
    ]
    duplicates_df = find_duplicate_lines(
        documents(spark, map(" ".join, lines)), 0, 1, 5000, max_word_edits, min_words
    )
    assert rows(duplicates_df) == expected
