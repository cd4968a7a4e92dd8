"""Hashed deletion neighbourhoods of strings, and a bounded edit distance check.

A variant of a string has ``k`` markers. Each either replaces a deleted character or sits between two characters,
where the other string may have an extra one. Two strings are within ``k`` edits if and only if they share a variant.
Recording the deletion positions (Bocek et al., 2007) guarantees that all strings sharing a variant are within ``k``
edits of each other, so each only needs to be paired with the earliest. The same applies to lists of words.
"""

import math
from collections.abc import Iterator, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketlake.llm.arrays import (
    HASH_BASE,
    batch_slices,
    code_points,
    offsets,
    segment_ids,
    modular_powers,
    ranges,
)

_SENTINEL = np.uint64(0x110001)


def estimate_variant_count(length, edits: int):
    """Estimate the number of variants of a string of ``length`` characters. ``length`` may be a Column."""
    return (2 * length + edits) ** edits / math.factorial(edits)


def iter_variant_hashes(
    strings: pa.Array, edits: int, at_once: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the polynomial hashes of all variants with their source row indices, in batches of about ``at_once``.

    Variants are never materialized: each hash is built from prefix sums, one marker at a time. ``strings`` may
    also contain lists of 64-bit word hashes, in which case each hash is treated as one character.
    """
    if isinstance(strings, pa.ListArray | pa.LargeListArray):
        lengths = pc.list_value_length(strings).to_numpy()
        symbols = strings.flatten().to_numpy().view(np.uint64)
    else:
        lengths = pc.utf8_length(strings).to_numpy()
        symbols = code_points(strings)
    bounds = offsets(lengths)
    powers = modular_powers(HASH_BASE, int(lengths.max(initial=0)) + edits + 1)
    prefix_sums = np.zeros(bounds[-1] + 1, np.uint64)
    np.cumsum(
        (symbols + np.uint64(1)) * powers[ranges(0, lengths)], out=prefix_sums[1:]
    )

    def expand_variants(row_ids, hashes, cursors, shifts, remaining_edits):
        if not remaining_edits:
            yield hashes + (
                prefix_sums[bounds[row_ids + 1]] - prefix_sums[cursors]
            ) * powers[shifts], row_ids
            return
        n_choices = 2 * (bounds[row_ids + 1] - cursors) + 1
        for chunk in batch_slices(n_choices, at_once):
            parent_idx = chunk.start + segment_ids(n_choices[chunk])
            choice_idx = ranges(0, n_choices[chunk])
            parent_rows = row_ids[parent_idx]
            starts = cursors[parent_idx]
            parent_shifts = shifts[parent_idx]
            positions = starts + (choice_idx >> 1)
            is_deletion = choice_idx & 1
            segment_hashes = (prefix_sums[positions] - prefix_sums[starts]) * powers[
                parent_shifts
            ]
            next_hashes = (
                hashes[parent_idx]
                + segment_hashes
                + _SENTINEL * powers[positions - bounds[parent_rows] + parent_shifts]
            )
            yield from expand_variants(
                parent_rows,
                next_hashes,
                positions + is_deletion,
                parent_shifts + 1 - is_deletion,
                remaining_edits - 1,
            )

    all_row_ids = np.arange(len(strings))
    yield from expand_variants(
        all_row_ids,
        np.zeros(len(strings), np.uint64),
        bounds[:-1],
        np.zeros_like(all_row_ids),
        edits,
    )


def within_edit_distance(left: Sequence[str], right: Sequence[str], edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings or word lists is at most ``edits``."""
    if left == right:
        return True
    if not edits or abs(len(left) - len(right)) > edits:
        return False
    prefix_length = len(commonprefix([left, right]))
    return any(
        within_edit_distance(
            left[prefix_length + i :], right[prefix_length + j :], edits - 1
        )
        for i, j in ((1, 1), (1, 0), (0, 1))
    )
