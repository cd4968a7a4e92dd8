"""Batch tokenization that encodes each distinct word only once."""

import json
import os
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from basketlake.llm.arrays import (
    batch_slices,
    split_bytes,
    flatten_bytes,
    lists,
    offsets,
)

WORD_CACHE_SIZE = 200_000
BATCH_BYTES = 1536 << 10
_BATCH_PIECES = 256


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_WHITESPACE = _byte_class(b" \n")
_PUNCTUATION = _byte_class(b".,;:!?")
_VISIBLE = _byte_class(bytes(range(0x21, 0x7F)))
_LETTER = _byte_class(bytes(byte for byte in range(0x80) if chr(byte).isalpha()))
# UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
_VISIBLE_TWO_BYTE_LEAD = _byte_class(bytes(range(0xC3, 0xE0)))


class TokenEncoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer always splits between a visible character and following whitespace, and between a
    letter and following punctuation. Texts are split at those boundaries, and the ids of the first ``memo_words``
    distinct pieces are cached across calls. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, definition: str, memo_words: int = WORD_CACHE_SIZE):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _is_plain_byte_level(json.loads(definition))
        self._memo_words = memo_words if self._cuts_words else 0
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

        all_ids = [
            [token_id]
            for token_id in range(max(self._tokenizer.get_vocab().values()) + 1)
        ]
        self._n_bytes = np.array(
            [
                len(self._tokenizer.id_to_token(token_id) or "")
                for (token_id,) in all_ids
            ]
        )
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._n_bytes[token_id] = len(added_token.content.encode())
        decoded_tokens = self._tokenizer.decode_batch(all_ids)
        self._stops = np.array(
            [text.rstrip("\"')] ").endswith((".", "!", "?")) for text in decoded_tokens]
        )
        self._breaks = np.array(
            [text.endswith(("\n", "。")) for text in decoded_tokens]
        )
        self._opens_word = np.array(
            [text[:1].isspace() or not self._cuts_words for text in decoded_tokens]
        )

    def encode(
        self, texts: pa.Array, batch_bytes: int = BATCH_BYTES
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and each text's offset into them.

        Whole texts are processed in batches of about ``batch_bytes``, which limits memory without affecting the ids.
        """
        batches = list(
            batch_slices(pc.binary_length(texts).to_numpy(), batch_bytes)
        ) or [slice(0)]
        ids, lengths = zip(*(self._encode_together(texts[batch]) for batch in batches))
        return np.concatenate(ids), offsets(np.concatenate(lengths))

    def ends_sentence(self, ids: np.ndarray) -> np.ndarray:
        """Return a mask of tokens that end a line, or that end in ``.``, ``?`` or ``!`` and precede whitespace."""
        return self._breaks[ids] | self._stops[ids] & np.roll(self._opens_word[ids], -1)

    def _encode_together(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode one batch and return the concatenated token ids and the token count of each text."""
        data, bounds = flatten_bytes(texts)
        is_boundary = (
            _token_boundary_mask(data)
            if self._cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[bounds] = True
        split_offsets = np.flatnonzero(is_boundary)

        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, split_bytes(data, split_offsets)]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode_each(dict_encoded.dictionary[n_cached:])]
        )
        self._words, self._ids = (
            dict_encoded.dictionary[: self._memo_words],
            ids[: self._memo_words],
        )
        ids_by_piece = ids.take(dict_encoded.indices[n_cached:])
        text_offsets = offsets(ids_by_piece.value_lengths().to_numpy())[
            np.searchsorted(split_offsets, bounds)
        ]
        return ids_by_piece.flatten().to_numpy(), np.diff(text_offsets)

    def _encode_each(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids. Words are encoded in concatenated batches, then split by token byte length."""
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        if not self._cuts_words:
            return pa.array(
                [encode([piece.as_py().decode()])[0].ids for piece in pieces],
                self._ids.type,
            )
        data, bounds = flatten_bytes(pieces)
        is_batch_boundary = ~_token_boundary_mask(data)[bounds]
        is_batch_boundary[::_BATCH_PIECES] = True
        ids = []
        for batch in split_bytes(data, bounds[is_batch_boundary]):
            ids += encode([batch.as_py().decode()])[0].ids
        ids = np.array(ids, np.uint32)
        return lists(np.searchsorted(offsets(self._n_bytes[ids]), bounds), ids)


def _token_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return whether each byte offset, including the end, is a token boundary regardless of the wider context."""
    positions = np.flatnonzero((_WHITESPACE | _PUNCTUATION)[data[2:]]) + 2
    current = data[positions]
    previous = data[positions - 1]
    after_visible = _VISIBLE[previous] | _VISIBLE_TWO_BYTE_LEAD[data[positions - 2]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(
        _WHITESPACE[current], after_visible, _LETTER[previous]
    )
    return is_boundary


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens_are_unsplit = all(
        not (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,;:!?")
        )
        for token in definition.get("added_tokens", [])
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and added_tokens_are_unsplit
    )
