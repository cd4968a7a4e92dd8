import os
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketlake.llm.packing import find_optimal_cuts, pack_sequences
from basketlake.llm.token_encoder import TokenEncoder
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, generate_prose

FRAGMENTS = [
    *"aZ7é語.,!?'s \n\t\r\u00a0\u0085\u2003\u3000\x1c",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
    "\U0001f600",
]


def _tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_ids_match_tokenizer(name):
    rng = Random(8)
    tokenizer = Tokenizer.from_file(_tokenizer_file(name))
    encoder = TokenEncoder(
        Path(_tokenizer_file(name)).read_text(encoding="utf-8"), memo_words=300
    )
    for count in (2000, 1, 0, 2000):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(count)
        ]
        ids, bounds = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=30)
)
def test_optimal_cuts_minimize_cost(segments):
    positions = list(accumulate((length for length, _ in segments), initial=0))
    penalties = dict(zip(positions, [0, *(cost for _, cost in segments)]))
    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = penalties[end] + min(
            cost + 10 - (end - start)
            for start, cost in min_cost.items()
            if end - start <= 10
        )
    cuts = find_optimal_cuts(positions, list(penalties.values()), 10)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(np.diff(cuts)) <= 10
    assert (
        sum(penalties[end] + 10 - (end - start) for start, end in pairwise(cuts))
        == min_cost[positions[-1]]
    )


def test_sequences_contain_every_token_once_in_order(spark):
    rng = Random(9)
    tokenizer = Tokenizer.from_file(_tokenizer_file())
    texts = [
        *(generate_prose(rng, rng.randint(1, 300)) for _ in range(300)),
        *EDGE_CASE_TEXTS,
        "unbroken" * 9000,
    ]
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]

    def pack(num_partitions: int) -> list:
        df = documents(spark, texts).repartition(num_partitions)
        return sorted(
            pack_sequences(
                df, _tokenizer_file(), 1024, end_id=1, run_bytes=100_000
            ).collect()
        )

    sequences = pack(2)
    assert sequences == pack(5)
    ids = [np.frombuffer(sequence.ids, "<u4").tolist() for sequence in sequences]
    assert sum(ids, []) == sum(expected, [])
    assert max(map(len, ids)) <= 1024 and sum(map(len, ids)) > 0.96 * 1024 * len(ids)
    for sequence, tokens in zip(sequences, ids):
        pieces = [
            expected[piece.doc_id][piece.start : piece.start + piece.length]
            for piece in sequence.pieces
        ]
        assert sum(pieces, []) == tokens and sequence.n_tokens == len(tokens)
        assert [piece.offset for piece in sequence.pieces] == list(
            accumulate(map(len, pieces[:-1]), initial=0)
        )
        assert all(
            piece.doc_tokens == len(expected[piece.doc_id]) for piece in sequence.pieces
        )
    last_tokens = [
        tokens[-1]
        for sequence, tokens in zip(sequences, ids)
        if sequence.pieces[-1].doc_id < 300
    ]
    assert np.isin(last_tokens, [1, tokenizer.token_to_id(".")]).mean() > 0.9


@pytest.mark.parametrize(
    "texts",
    [[], [""], [*EDGE_CASE_TEXTS[1:], generate_prose(Random(3), 400), "", "one more."]],
)
def test_encoder_ids_are_independent_of_batch_size(texts):
    tokenizer_json = Path(_tokenizer_file()).read_text(encoding="utf-8")
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = TokenEncoder(tokenizer_json, memo_words=20)
    for batch_bytes in (1, 40, 1 << 20):
        ids, bounds = encoder.encode(pa.array(texts, pa.string()), batch_bytes)
        assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == [
            encoding.ids for encoding in expected
        ]
