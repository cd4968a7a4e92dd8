"""Split texts into short overlapping segments, so that duplicate byte windows can be found within each bucket.

A window's *anchor* is its minimizer: the smallest hash among its substrings of ``gram`` bytes (Roberts et al.,
2004). It depends only on the window's content, so equal windows have equal anchors. Consecutive windows with the
same anchor form a *segment*, and every window belongs to exactly one segment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from basketlake.llm.arrays import (
    HASH_BASE,
    HASH_BASE_INVERSE,
    batch_slices,
    flatten_bytes,
    modular_powers,
    run_starts,
)

SEGMENT_SCHEMA = "doc_id long, origin int, start int, size int, extent int, anchor long, content long"
_BATCH_BYTES = 2 << 20
_BATCH_WINDOWS = 1 << 15
_CODE_DIGITS = 4
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def cut_segments(
    texts: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield segments for rows of ``doc_id``, ``data`` and ``origin`` (the offset of ``data`` in the document).

    A segment covers ``size`` bytes from ``start``, and ``content`` is their hash. Periodic text produces a run of
    identical segments: only the first two are emitted, and the ``extent`` of the second covers the rest of the run.
    """
    sliced_batches = (
        (batch, batch_slices(pc.binary_length(batch["data"]).to_numpy(), _BATCH_BYTES))
        for batch in texts
    )
    for batch in (batch[chunk] for batch, slices in sliced_batches for chunk in slices):
        data, bounds = flatten_bytes(batch["data"])
        if len(data) < window:
            continue
        change_points, _, anchors = _find_anchor_changes(data, window, gram)
        split_points = np.unique(
            np.concatenate([change_points, bounds, np.maximum(bounds - window + 1, 0)])
        )
        row_ids = np.searchsorted(bounds, split_points[:-1], "right") - 1
        in_bounds = split_points[:-1] + window <= bounds[row_ids + 1]
        row_ids, starts, ends = (
            row_ids[in_bounds],
            split_points[:-1][in_bounds],
            split_points[1:][in_bounds] + window - 1,
        )
        if not len(row_ids):
            continue

        view, digest = memoryview(data), xxhash.xxh3_64_intdigest
        hashes = np.array(
            [
                digest(view[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
            np.uint64,
        )
        is_duplicate = np.append(
            False, (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
        )
        keep_idx = np.flatnonzero(~(is_duplicate & np.roll(is_duplicate, 1)))
        row_ids, starts, origins = (
            row_ids[keep_idx],
            starts[keep_idx],
            batch["origin"].to_numpy()[row_ids[keep_idx]],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_ids),
                "origin": origins,
                "start": (origins + starts - bounds[row_ids]).astype(np.int32),
                "size": (ends[keep_idx] - starts).astype(np.int32),
                "extent": (np.maximum.reduceat(ends, keep_idx) - starts).astype(
                    np.int32
                ),
                "anchor": anchors[
                    np.searchsorted(change_points, starts, "right") - 1
                ].view(np.int64),
                "content": hashes[keep_idx].view(np.int64),
            }
        )


def compress_anchors(
    data: np.ndarray, bounds: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Dictionary-encode each segment's anchor bytes and return the compressed data, bounds and window size.

    Every window of a segment contains the whole anchor. A code is a reserved marker symbol followed by the
    anchor's index among the distinct anchors, so windows are equal after encoding if and only if they were before.
    """
    if gram <= _CODE_DIGITS:
        return data, bounds, window
    change_points, positions, _ = _find_anchor_changes(data, window, gram)
    anchor_idx = positions[
        np.searchsorted(change_points, bounds[:-1], "right") - 1, None
    ] + np.arange(gram)
    _, codes = np.unique(data[anchor_idx].view(f"V{gram}").ravel(), return_inverse=True)
    symbols = data.astype(np.uint16)
    symbols[anchor_idx[:, 0]] = max(symbols.max(), 0x7F) + 1
    symbols[anchor_idx[:, 1 : _CODE_DIGITS + 1]] = (
        codes[:, None] >> 7 * np.arange(_CODE_DIGITS) & 0x7F
    )
    n_removed = gram - _CODE_DIGITS - 1
    compressed = np.delete(symbols, anchor_idx[:, gram - n_removed :].ravel())
    return compressed, bounds - n_removed * np.arange(len(bounds)), window - n_removed


def _find_anchor_changes(data: np.ndarray, window: int, gram: int) -> list[np.ndarray]:
    """Return the window offsets at which the anchor position changes, with those anchors' positions and hashes."""
    n_powers = _BATCH_WINDOWS + window
    powers = modular_powers(HASH_BASE, n_powers)
    inverses = modular_powers(HASH_BASE_INVERSE, n_powers) * np.uint64(HASH_BASE)
    window_starts, positions, anchors = [], [], []
    for offset in range(0, len(data) - window + 1, _BATCH_WINDOWS):
        chunk = data[offset : offset + _BATCH_WINDOWS + window - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        hashes = (prefix_sums[gram:] - prefix_sums[:-gram]) * inverses[
            : len(chunk) - gram + 1
        ]
        packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minima = _sliding_minimum(packed, window - gram + 1)
        change_idx = run_starts(minima)
        chunk_positions = (minima[change_idx] & _POSITION_MASK).view(np.int64)
        window_starts.append(offset + change_idx)
        positions.append(offset + chunk_positions)
        anchors.append(hashes[chunk_positions])
    change_idx = run_starts(np.concatenate(positions))
    return [
        np.concatenate(arrays)[change_idx]
        for arrays in (window_starts, positions, anchors)
    ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
