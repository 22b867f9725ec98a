"""Utilities for ragged arrays: variable-length lists stored as flat values plus ``offsets``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to 0."""
    dtype = np.int64 if values.dtype.kind in "bi" else values.dtype
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        totals[non_empty] = np.add.reduceat(
            values[: offsets[-1]], offsets[non_empty], dtype=dtype
        )
    return totals


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2].copy(), boundaries[1::2].copy()


def true_runs_within(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`true_runs`, but split runs at list boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def split_ranges(
    starts: np.ndarray, ends: np.ndarray, stride: int, overlap: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of up to ``stride + overlap`` positions, starting ``stride`` apart.

    Returns each chunk's range index, start and end.
    """
    n_chunks = np.maximum(1, -((starts + overlap - ends) // stride))
    range_ids = np.repeat(np.arange(len(starts)), n_chunks)
    chunk_starts = starts[range_ids] + stride * concat_ranges(0, n_chunks)
    return (
        range_ids,
        chunk_starts,
        np.minimum(chunk_starts + stride + overlap, ends[range_ids]),
    )


def order_by_length_desc(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a longest-first order for lockstep iteration, and the active list count per step."""
    order = np.argsort(-sizes, kind="stable")
    return order, len(sizes) - np.cumsum(np.bincount(sizes))[:-1]


def batch_slices(sizes: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Batch consecutive lists up to ``max_elements`` in total. A larger list gets its own batch."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + max_elements, "right") - 1,
        )
        yield slice(start, stop)
        start = stop


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    return lists.flatten(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
