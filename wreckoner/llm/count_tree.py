"""R-tree over token count vectors, used to generate candidates for set similarity search.

Tokens are hashed into buckets, and each set is represented by its token count per bucket. The
intersection size of two sets is at most the sum of the element-wise minimum of their vectors.
Computed against a bounding box's upper corner, that sum bounds the overlap with every set inside.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from wreckoner.llm.ragged import sizes_to_offsets, parent_indices
from wreckoner.llm.words import to_binary

FAN_OUT = 16
MIN_GROUPS = 32


def build_count_vectors(
    tokens: np.ndarray, offsets: np.ndarray, tokens_per_bucket: int
) -> pa.Array:
    """Build a count vector per set, with one byte per bucket. Smaller buckets tighten the bound.

    The number of buckets is a power of two, so a longer vector can be folded to match a shorter one.
    """
    min_buckets = np.maximum(MIN_GROUPS, np.diff(offsets) / tokens_per_bucket)
    n_buckets = 1 << np.ceil(np.log2(min_buckets)).astype(np.int64)
    set_ids = parent_indices(offsets)
    starts = sizes_to_offsets(n_buckets)
    bucket_idx = starts[set_ids] + (tokens.view(np.int64) & (n_buckets[set_ids] - 1))
    return to_binary(
        np.bincount(bucket_idx, minlength=starts[-1]).astype(np.uint8), starts
    )


def fold_to_common_dimension(vectors: list[bytes]) -> np.ndarray:
    """Fold count vectors to the smallest dimension among them and stack them as matrix rows."""
    n_buckets = min(map(len, vectors))
    chunks = np.frombuffer(b"".join(vectors), np.uint8).reshape(-1, n_buckets)
    starts = sizes_to_offsets([len(vector) // n_buckets for vector in vectors])[:-1]
    return np.add.reduceat(chunks, starts, dtype=np.int32)


def is_similar(
    overlap: np.ndarray, size: int, other_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether sets with the given sizes and ``overlap`` meet the Jaccard ``threshold``."""
    return (
        overlap * threshold.denominator
        >= (size + other_sizes - overlap) * threshold.numerator
    )


class CountTree:
    """Packed R-tree over selected rows of ``vectors``. Supports deletion but not insertion."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray):
        self.rows = _sort_spatially(vectors, rows)
        self.slot_of = np.full(len(vectors), -1)
        self.slot_of[self.rows] = np.arange(len(rows))
        corners = vectors[self.rows]
        min_sizes = corners.sum(axis=1)
        live_counts = np.ones(len(rows), np.int64)
        # Levels from the leaves up: each node's upper corner, minimum set size and live row count.
        self.levels = [(corners, min_sizes, live_counts)]
        while len(corners) > FAN_OUT:
            starts = np.arange(0, len(corners), FAN_OUT)
            corners = np.maximum.reduceat(corners, starts)
            min_sizes = np.minimum.reduceat(min_sizes, starts)
            live_counts = np.add.reduceat(live_counts, starts)
            self.levels.append((corners, min_sizes, live_counts))

    def candidates(self, query: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return the live rows whose similarity upper bound with ``query`` meets the threshold."""
        size, nodes = query.sum(), np.zeros(1, np.int64)
        for corners, min_sizes, live_counts in reversed(self.levels):
            nodes = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            nodes = nodes[nodes < len(live_counts)]
            nodes = nodes[live_counts[nodes] > 0]
            bound = np.minimum(corners[nodes], query).sum(axis=1)
            nodes = nodes[
                is_similar(bound, size, np.maximum(min_sizes[nodes], bound), threshold)
            ]
        return self.rows[nodes]

    def strike_off(self, rows: np.ndarray) -> None:
        """Mark rows as deleted so later searches skip them. Each row may be deleted only once."""
        nodes = self.slot_of[rows]
        nodes = nodes[nodes >= 0]
        for _, _, live_counts in self.levels:
            np.subtract.at(live_counts, nodes, 1)
            nodes = nodes // FAN_OUT


def _sort_spatially(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sort rows for spatial locality by recursively splitting on the widest dimension."""
    if len(rows) <= FAN_OUT:
        return rows
    split_dim = np.ptp(vectors[rows], axis=0).argmax()
    rows = rows[np.argsort(vectors[rows, split_dim], kind="stable")]
    split = 1 << ((len(rows) - 1).bit_length() - 1)
    return np.concatenate(
        [_sort_spatially(vectors, rows[:split]), _sort_spatially(vectors, rows[split:])]
    )
