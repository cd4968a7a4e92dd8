"""Column-wise suffix array construction for a collection of strings (Bauer, Cox, Rosone and Sciortino, 2012).

The suffix table has three columns: the symbol before each suffix (the Burrows-Wheeler transform, BWT), the length
of its longest common prefix (LCP) with the previous row, and its start offset. The table is initialized with the
empty suffix of every string. Each iteration extends every string's latest suffix by one symbol. One sequential
scan of the files computes the rows and LCP values of the new suffixes, and a second one merges them in. Suffixes
are never compared directly, and only the strings and one block of the table are held in memory.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from typing import BinaryIO

import numpy as np

BLOCK_ROWS = 1 << 17


class _DoubleBufferedColumn:
    """A suffix table column backed by a read file and a write file, which ``turn`` swaps."""

    def __init__(self, files: list[BinaryIO], values: np.ndarray, block_rows: int):
        self._read, self._written = files
        self._dtype = values.dtype
        self._block_bytes = block_rows * values.itemsize
        self._read.write(values)

    def blocks(self) -> Iterator[np.ndarray]:
        self._read.seek(0)
        while data := self._read.read(self._block_bytes):
            yield np.frombuffer(data, self._dtype)

    def write(self, block: np.ndarray) -> None:
        self._written.write(block)

    def turn(self) -> None:
        self._read, self._written = self._written, self._read
        self._written.seek(0)


def build_suffix_table(
    data: np.ndarray,
    bounds: np.ndarray,
    open_temp_file: Callable[[], BinaryIO],
    longest_prefix: int,
    shortest_suffix: int = 1,
    block_rows: int = BLOCK_ROWS,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of start offsets and LCP values for the sorted suffixes of each ``data[bounds[i]:bounds[i + 1]]``.

    LCP values are capped at ``longest_prefix``. Suffixes shorter than ``shortest_suffix`` bytes get the offset -1,
    so early iterations can skip that column. ``open_temp_file`` must create an empty file that is deleted on close.
    """
    n_strings = len(bounds) - 1
    # Prefix every string with the sentinel 0. A cursor is the position of a string's latest suffix.
    symbols = np.insert(
        data.astype(np.min_scalar_type(int(data.max(initial=0)) + 1)) + 1,
        bounds[:-1],
        0,
    )
    separators = bounds[:-1] + np.arange(n_strings)
    rows = np.arange(n_strings)
    cursors = bounds[1:] + np.arange(1, n_strings + 1)
    counts = np.zeros(int(symbols.max(initial=0)) + 1, np.int64)
    counts[0] = n_strings

    with ExitStack() as stack:

        def create_column(values: np.ndarray) -> _DoubleBufferedColumn:
            return _DoubleBufferedColumn(
                [stack.enter_context(open_temp_file()) for _ in range(2)],
                values,
                block_rows,
            )

        n_short_suffixes = int(np.minimum(np.diff(bounds) + 1, shortest_suffix).sum())
        bwt = create_column(symbols[cursors - 1])
        lcp = create_column(np.zeros(n_strings, np.min_scalar_type(longest_prefix)))
        starts = create_column(np.full(n_short_suffixes, -1, np.int32))
        for length in range(1, int(np.diff(bounds).max(initial=0)) + 1):
            is_active = symbols[cursors - 1] != 0
            rows, cursors = rows[is_active], cursors[is_active] - 1
            counts += np.bincount(symbols[cursors], minlength=len(counts))
            (rows, cursors), lcp_updates = _locate(
                bwt, lcp, rows, cursors, np.cumsum(counts) - counts, longest_prefix
            )
            updates = {bwt: (rows, symbols[cursors - 1]), lcp: lcp_updates}
            if length >= shortest_suffix:
                updates[starts] = (rows, cursors - np.searchsorted(separators, cursors))
            _merge_rows(rows, updates)
        yield from zip(starts.blocks(), lcp.blocks())


def _locate(
    bwt: _DoubleBufferedColumn,
    lcp: _DoubleBufferedColumn,
    rows: np.ndarray,
    cursors: np.ndarray,
    next_row: np.ndarray,
    max_lcp: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the target rows and cursors of the suffixes in ``rows`` after extension, and the LCP updates.

    Uses the LF mapping: the n-th row with BWT symbol ``c`` maps to the n-th row that starts with ``c``. Its LCP
    is one more than the minimum LCP since the previous occurrence of ``c``.
    """
    alphabet = np.arange(len(next_row))
    carry_lcp = np.zeros(len(alphabet), np.int64)
    insertions, lcp_updates, offset = [], [], 0
    for bwt_block, lcp_block in zip(bwt.blocks(), lcp.blocks()):
        size = len(bwt_block)
        order = np.argsort(bwt_block, kind="stable")
        bucket_starts = np.searchsorted(
            bwt_block, alphabet.astype(bwt_block.dtype), sorter=order
        )
        bucket_ends = np.append(bucket_starts[1:], size)
        is_present = bucket_ends > bucket_starts

        block_slice = slice(*np.searchsorted(rows, [offset, offset + size]))
        is_latest = np.zeros(size, bool)
        cursor_by_row = np.empty(size, np.int32)
        (
            is_latest[rows[block_slice] - offset],
            cursor_by_row[rows[block_slice] - offset],
        ) = (True, cursors[block_slice])
        latest_ranks = np.flatnonzero(is_latest.take(order, mode="clip"))

        # Always recompute a symbol's first row in a block, since it may follow a new row from an earlier block.
        ranks = np.concatenate(
            [latest_ranks, latest_ranks + 1, bucket_starts[is_present]]
        )
        ranks = ranks[(ranks >= bucket_ends[0]) & (ranks < size)]
        symbols = bwt_block[order[ranks]]
        is_first = ranks == bucket_starts[symbols]
        range_starts = np.concatenate(
            [
                np.where(is_first, 0, order[ranks - 1] + 1),
                np.where(is_present, order[bucket_ends - 1] + 1, 0),
            ]
        )
        range_ends = np.concatenate([order[ranks] + 1, np.full(len(alphabet), size)])
        extended_lcp = np.minimum(
            _range_minima(lcp_block, range_starts, range_ends, max_lcp) + 1, max_lcp
        )
        local_lcp = extended_lcp[: len(ranks)]
        tail_lcp = extended_lcp[len(ranks) :]

        target_rows = next_row[symbols] + ranks - bucket_starts[symbols]
        insertions.append(
            (target_rows[: len(latest_ranks)], cursor_by_row[order[latest_ranks]])
        )
        lcp_updates.append(
            (
                target_rows,
                np.where(
                    is_first, np.minimum(local_lcp, carry_lcp[symbols]), local_lcp
                ),
            )
        )
        carry_lcp = np.where(is_present, tail_lcp, np.minimum(carry_lcp, tail_lcp))
        next_row = next_row + bucket_ends - bucket_starts
        offset += size
    return _sort_by_row(insertions), _sort_by_row(lcp_updates)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, default: int
) -> np.ndarray:
    """Return the minimum of each ``values[start:end]``. Only a range at the very end may be empty, giving ``default``."""
    # Sort by descending start so that the gaps between ranges are empty and add no work to ``reduceat``.
    order = np.argsort(-starts)
    padded = np.append(values, values.dtype.type(default))
    minima = np.empty(len(order), np.int64)
    minima[order] = np.minimum.reduceat(
        padded, np.column_stack([starts[order], ends[order]]).ravel()
    )[::2]
    return minima


def _sort_by_row(
    chunks: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(np.concatenate([rows << 32 | values for rows, values in chunks]))
    return packed >> 32, packed & 0xFFFFFFFF


def _merge_rows(
    new_rows: np.ndarray,
    updates: dict[_DoubleBufferedColumn, tuple[np.ndarray, np.ndarray]],
) -> None:
    """Copy each column to its write file, inserting ``new_rows`` and applying ``updates``, then swap the files."""
    old_rows_before = new_rows - np.arange(len(new_rows))
    n_copied = n_inserted = 0
    for blocks in zip(*(column.blocks() for column in updates)):
        offset = n_copied + n_inserted
        n_copied += len(blocks[0])
        rows_to_insert = new_rows[
            n_inserted : np.searchsorted(old_rows_before, n_copied, "right")
        ]
        n_inserted += len(rows_to_insert)
        is_old = np.ones(n_copied + n_inserted - offset, bool)
        is_old[rows_to_insert - offset] = False
        for block, (column, (rows, values)) in zip(blocks, updates.items()):
            merged = np.empty(len(is_old), block.dtype)
            merged[is_old] = block
            block_slice = slice(*np.searchsorted(rows, [offset, n_copied + n_inserted]))
            merged[rows[block_slice] - offset] = values[block_slice]
            column.write(merged)
    for column in updates:
        column.turn()
