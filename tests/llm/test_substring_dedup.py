import io
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlake.llm.arrays import offsets
from basketlake.llm.collection_bwt import build_suffix_table
from basketlake.llm.substring_dedup import remove_repeats
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    reference_repeats,
    generate_prose,
)

STRINGS = st.lists(
    st.lists(st.sampled_from([0, 97, 98, 255]), max_size=14).map(bytes),
    min_size=1,
    max_size=6,
)


@settings(deadline=None, max_examples=150, database=None)
@given(
    STRINGS,
    st.sampled_from([3, 7, 1000]),
    st.sampled_from([2, 5, 300]),
    st.sampled_from([1, 4]),
)
def test_suffix_table_matches_sorted_suffixes(
    strings, block_rows, max_lcp, min_suffix_length
):
    bounds = offsets(np.array([len(string) for string in strings]))
    data = np.frombuffer(b"".join(strings), np.uint8)
    blocks = build_suffix_table(
        data, bounds, io.BytesIO, max_lcp, min_suffix_length, block_rows
    )
    suffix_array, lcp_array = (
        np.concatenate(column).tolist() for column in zip(*blocks)
    )

    suffixes = sorted(
        (text[i:], offset + i)
        for text, offset in zip(strings, bounds)
        for i in range(len(text) + 1)
    )
    texts = [text for text, _ in suffixes]
    assert suffix_array == [
        start if len(text) >= min_suffix_length else -1 for text, start in suffixes
    ]
    assert lcp_array == [
        min(len(commonprefix(pair)), max_lcp) for pair in zip([b"", *texts], texts)
    ]


@pytest.mark.parametrize(
    ("min_bytes", "bucket_bytes"), [(200, 1 << 20), (200, 700), (9, 2000)]
)
def test_removed_bytes_match_brute_force(spark, min_bytes, bucket_bytes):
    rng = Random(min_bytes)
    passage = generate_prose(rng, 60)
    duplicate_text = generate_prose(rng, 200)
    digits = "".join(map(str, range(1000, 1200)))
    texts = [
        *(
            generate_prose(rng, rng.randint(0, 40))
            + passage
            + generate_prose(rng, rng.randint(0, 40))
            for _ in range(40)
        ),
        *[duplicate_text] * 5,
        duplicate_text[:500] + "é" + duplicate_text[501:],
        duplicate_text[:500] + "è" + duplicate_text[502:],
        f"<{digits[:200]}>{digits[300:499]}!",
        f"({digits[:200]}){digits[300:499]}?",
        digits[500:620],
        digits[620:800],
        digits[500:800],
        "x" * 200,
        "y" * 201,
        "ab" * 5000 + generate_prose(rng, 50) + "Is on. " * 300,
        generate_prose(rng, 30_000 if min_bytes == 200 else 300) + passage,
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_doc_id(
        remove_repeats(documents(spark, texts), min_bytes, bucket_bytes),
        "removed",
        "kept",
    )
    assert [
        ([tuple(span) for span in spans], retained_bytes)
        for spans, retained_bytes in actual
    ] == reference_repeats(texts, min_bytes)
