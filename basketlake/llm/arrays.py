"""NumPy and Arrow helpers for code that runs on the executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# An odd 64-bit multiplier, so that it has an inverse modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_BASE_INVERSE = pow(HASH_BASE, -1, 1 << 64)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of every element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def batch_slices(costs: np.ndarray, max_cost: int) -> Iterator[slice]:
    """Yield consecutive slices that each cost at most ``max_cost`` or contain a single element."""
    cumulative_costs, start = offsets(costs), 0
    while start < len(costs):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + max_cost, "right"
                )
            )
            - 1,
        )
        yield slice(start, end)
        start = end


def modular_powers(base: int, count: int) -> np.ndarray:
    """Return ``base`` raised to the powers 0 to ``count - 1``, modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def hash_to_bits(keys: np.ndarray, bits: int) -> np.ndarray:
    """Return a well-mixed hash of ``bits`` bits for each unsigned 64-bit key."""
    mixed = (keys ^ (keys >> np.uint64(29))) * np.uint64(HASH_BASE)
    return (mixed >> np.uint64(64 - bits)).view(np.int64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their offsets."""
    binary = values.cast(pa.large_binary())
    _, bounds, data = binary.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``data`` into a binary array at the byte offsets ``bounds``, without copying it."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def code_points(strings: pa.Array) -> np.ndarray:
    """Return the concatenated Unicode code points of non-null strings as unsigned 64-bit integers."""
    text = flatten_bytes(strings)[0].tobytes().decode()
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)


def lists(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Split ``values`` into a list array at the offsets ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
