"""Next-symbol statistics for each context in a corpus, in a table that grows with the corpus.

A *slot* is a hash of a predictor, its context and a node of the byte code. A *cell* is a slot with
the four bits of a symbol appended. The most frequent slots are broadcast and the rest are joined.
Cells are shuffled as lists, one per *bucket* of adjacent slots, which is far cheaper than one row
per cell.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wreckoner.llm.ragged import (
    from_lists,
    sizes_to_offsets,
    parent_indices,
    run_offsets,
    batch_slices,
    to_lists,
)
from wreckoner.llm.tasks import iter_blocks, checkpoint_to_storage
from wreckoner.llm.words import GOLDEN_GAMMA, to_binary, to_bytes

SLOT_BITS = 59
COMMON_SLOTS = 1 << 20
# Maximum bytes of training text per bucket, which keeps buckets small at any corpus size.
BUCKET_BYTES = 1 << 19
CELLS_AT_ONCE = 1 << 21
CELLS_PER_BATCH = 1 << 17
RECENT_BITS = 21
# Number of cached predictions read per chunk, sized to fit in the CPU cache.
RECENT_AT_ONCE = 1 << 13

# A symbol is a path in a binary tree with 15 forks (internal nodes). Each bit has a fork and side.
_BITS = np.arange(4)
_LEAVES = np.arange(16)[:, None]
FORKS = (1 << _BITS) - 1 + (_LEAVES >> (4 - _BITS))
SIDES = (_LEAVES >> (3 - _BITS)) & 1
LOGIT_UNITS = 12

# Yields the cells of an array of texts in chunks.
CellExtractor = Callable[[pa.Array], Iterator[np.ndarray]]
CellCounts = tuple[np.ndarray, np.ndarray]
CellCounter = Callable[[Iterator[pa.RecordBatch]], Iterator[CellCounts]]
NO_TALLY = np.zeros(0, np.int64), np.zeros(0, np.int64)


class SlotLogits:
    """Lookup table of symbol logits per slot, derived from the logit of a zero bit at each fork."""

    def __init__(self, slots: np.ndarray, forks: np.ndarray):
        self.slots = slots
        self.forks = forks
        self.index = _HashIndex(slots)
        logits = np.zeros((len(slots) + 1, 64), np.int8)
        forks.take(FORKS.ravel(), axis=1, out=logits[:-1], mode="clip")
        logits *= (1 - 2 * SIDES.ravel()).astype(np.int8)
        self.logits = logits.view(np.int32).ravel()

    @classmethod
    def of_rows(cls, rows: pa.Table) -> "SlotLogits":
        """Build from rows of ``slot`` and ``forks``."""
        return cls(rows["slot"].to_numpy(), _unpack_forks(rows))

    @classmethod
    def of_lists(cls, rows: pa.Table) -> "SlotLogits":
        """Build from rows that each hold a list of ``slots`` and their concatenated ``forks``."""
        return cls(
            rows["slots"].combine_chunks().flatten().to_numpy(), _unpack_forks(rows)
        )

    @classmethod
    def of_counts(cls, cells: np.ndarray, counts: np.ndarray) -> "SlotLogits":
        """Build from cells and their positive counts. Duplicate cells are summed."""
        return cls.of_rows(
            pa.Table.from_batches(_build_slot_rows(*add_tallies((cells, counts))))
        )

    def look_up(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each cell's four packed int8 logits (0 if missing) and the indices of misses."""
        indices, missing = self.index.find(cells >> 4)
        indices <<= 4
        indices |= cells & 15
        return self.logits.take(indices, mode="wrap"), missing

    def absent(self, cells: np.ndarray) -> np.ndarray:
        """Return the indices of the cells whose slots are not in this table."""
        return self.index.find(cells >> 4)[1]

    def __reduce__(self):
        # Unlike unpickled arrays, NumPy-allocated ones use huge pages, which speed up random reads.
        return type(self), (self.slots, self.forks)


class CellLogits:
    """Lookup table of the logits returned by :meth:`RareSlotStore.fetch` for one block."""

    def __init__(self, rows: pa.Table):
        cells, logits = (
            rows[n].combine_chunks().flatten().to_numpy() for n in ("cells", "logits")
        )
        self.index = _HashIndex(cells)
        self.logits = np.append(logits, np.int32(0))

    def look_up(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """See :meth:`SlotLogits.look_up`. Cells with a context unseen in training are missing."""
        indices, missing = self.index.find(cells)
        return self.logits.take(indices), missing


class LogitCache:
    """Fixed-size, per-process cache of all predictors' logits for recently seen cells.

    A hit saves one lookup per predictor and never changes the result. A pickled copy starts empty.
    """

    def __init__(self, n_predictors: int):
        self.n_predictors = n_predictors
        # Each row holds a cell and its logits. NumPy fetches rows of 16 or 32 bytes fastest.
        self.rows = np.zeros(
            (1 << RECENT_BITS, 1 << (n_predictors + 1).bit_length()), np.int32
        )
        # An empty row reads as cell 0, which maps to row 0, so only that row needs a sentinel.
        self.rows[0] = -1

    def look_up(
        self, cells: np.ndarray, loader: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return each predictor's packed logits. ``loader`` fetches cache misses by cell index."""
        cache_indices = cells >> (SLOT_BITS + 4 - RECENT_BITS)
        cache_indices ^= cells & 15
        logit_cols = slice(2, 2 + self.n_predictors)
        logits = np.empty((self.n_predictors, len(cells)), np.int32)
        is_miss = np.empty(len(cells), bool)
        for start in range(0, len(cells), RECENT_AT_ONCE):
            chunk = slice(start, start + RECENT_AT_ONCE)
            rows = self.rows.take(cache_indices[chunk], axis=0, mode="wrap")
            np.not_equal(rows.view(np.int64)[:, 0], cells[chunk], out=is_miss[chunk])
            logits[:, chunk] = rows[:, logit_cols].T
        misses = np.flatnonzero(is_miss)
        codes, unique_cells = pd.factorize(cells.take(misses))
        unique_misses = np.empty(len(unique_cells), np.int64)
        unique_misses[codes] = misses
        rows = np.empty((len(unique_misses), self.rows.shape[1]), np.int32)
        rows.view(np.int64)[:, 0] = unique_cells
        for output, column, loaded in zip(
            logits, rows[:, logit_cols].T, loader(unique_misses)
        ):
            output[misses], column[:] = loaded.take(codes), loaded
        row_dtype = f"V{4 * rows.shape[1]}"
        self.rows.view(row_dtype).put(
            cache_indices.take(unique_misses), rows.view(row_dtype)
        )
        return logits

    def __reduce__(self):
        return type(self), (self.n_predictors,)


@dataclass(frozen=True)
class RareSlotStore:
    """The stored ``slot`` and ``forks`` of the contexts that are not broadcast."""

    rows: DataFrame
    bucket_shift: int

    def fetch(self, texts: DataFrame, extract_cells: CellExtractor) -> DataFrame:
        """Return lists of ``cells`` and their ``logits`` for each ``block`` of ``texts``."""
        shift = self.bucket_shift

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, group in _group_batches_by("block", batches):
                for cells, _ in aggregate_cell_counts(group, extract_cells):
                    for rows in _to_buckets(shift, cells=cells):
                        yield rows.append_column(
                            "block", pa.array(np.full(len(rows), block))
                        )

        def bucket_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slots = batch["slot"].to_numpy()
                bounds, (forks, offsets) = run_offsets(slots >> shift), to_bytes(
                    batch["forks"]
                )
                lists = {
                    "slots": to_lists(slots, bounds),
                    "forks": to_binary(forks, offsets[bounds]),
                }
                yield pa.record_batch({"bucket": slots[bounds[:-1]] >> shift, **lists})

        def resolve_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, group in _group_batches_by("bucket", batches):
                slot_batches, table = [], None
                for batch in group:
                    # Slot rows have a null block, so they sort before the bucket's requests.
                    n_slot_rows = batch["block"].null_count
                    if table is None:
                        slot_batches.append(batch[:n_slot_rows])
                    if len(requests := batch[n_slot_rows:]):
                        table = table or SlotLogits.of_lists(
                            pa.Table.from_batches(slot_batches)
                        )
                        yield _lookup_logits(requests, table)

        requests_df = texts.select("block", "text").mapInArrow(
            build_requests, "bucket bigint, cells array<bigint>, block bigint"
        )
        slots_df = self.rows.select("slot", "forks").mapInArrow(
            bucket_slots, "bucket bigint, slots array<bigint>, forks binary"
        )
        return (
            slots_df.unionByName(requests_df, allowMissingColumns=True)
            .repartition("bucket")
            .sortWithinPartitions("bucket", "block")
            .mapInArrow(
                resolve_requests, "block bigint, cells array<bigint>, logits array<int>"
            )
        )


def count_contexts(
    texts: DataFrame,
    count_cells: CellCounter,
    n_bytes: int,
    common_slots: int = COMMON_SLOTS,
) -> tuple[SlotLogits, RareSlotStore]:
    """Count all cells in ``n_bytes`` of text and collect up to ``common_slots`` frequent slots."""
    shift = SLOT_BITS - (n_bytes // BUCKET_BYTES).bit_length()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells, counts in count_cells(batches):
            yield from _to_buckets(shift, cells=cells, counts=counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in _group_batches_by("bucket", batches):
            partials = (
                [b[n].flatten().to_numpy() for n in ("cells", "counts")] for b in group
            )
            yield from _build_slot_rows(*reduce(add_tallies, partials, NO_TALLY))

    slots = checkpoint_to_storage(
        texts.mapInArrow(
            count_partition, "bucket bigint, cells array<bigint>, counts array<bigint>"
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(merge_counts, "slot bigint, level int, forks binary")
    )
    is_common = col("level") > _highest_rare_level(slots, common_slots)
    common_rows = slots.where(is_common).toArrow().sort_by([("level", "descending")])
    return SlotLogits.of_rows(common_rows), RareSlotStore(
        slots.where(~is_common), shift
    )


class _HashIndex:
    """Hash index over non-negative integer keys. Earlier keys are faster to look up.

    A colliding key goes to a smaller overflow index with a different hash. The hash uses all bits
    of a key, since slots in the same bucket share their high bits.
    """

    def __init__(self, keys: np.ndarray, depth: int = 1):
        self.home_bits = len(keys).bit_length() + 2
        self.multiplier = np.uint64(pow(int(GOLDEN_GAMMA), depth, 1 << 64))
        self.keys = np.append(keys, np.int64(-1))
        hashes = self._homes(self.keys[:-1])
        self.firsts = np.full(1 << self.home_bits, len(keys), np.int32)
        np.minimum.at(self.firsts, hashes, np.arange(len(keys), dtype=np.int32))
        collisions = np.flatnonzero(self.keys.take(self.firsts.take(hashes)) != keys)
        self.later = np.append(collisions, -1)
        self.rest = (
            _HashIndex(keys.take(collisions), depth + 1) if len(collisions) else None
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's stored position (-1 if missing) and the indices of missing keys."""
        positions = self.firsts.take(self._homes(keys), mode="wrap").astype(np.int64)
        unmatched = np.flatnonzero(self.keys.take(positions, mode="wrap") != keys)
        if self.rest is None or not len(unmatched):
            positions[unmatched] = -1
            return positions, unmatched
        overflow_positions, missing = self.rest.find(keys.take(unmatched))
        positions[unmatched] = self.later.take(overflow_positions)
        return positions, unmatched.take(missing)

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * self.multiplier
        hashes >>= 64 - self.home_bits
        return hashes.view(np.int64)


def _highest_rare_level(slots: DataFrame, limit: int) -> int:
    """Return the lowest level that at most ``limit`` slots exceed."""
    for level, n_slots in sorted(
        slots.groupBy("level").count().collect(), reverse=True
    ):
        limit -= n_slots
        if limit < 0:
            return level
    return -1


def _group_batches_by(
    key_col: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by ``key_col``, yielding each key with its batch slices."""
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_offsets(batch[key_col].to_numpy()))
    )
    return groupby(slices, lambda batch_slice: batch_slice[key_col][0].as_py())


def aggregate_cell_counts(
    batches: Iterable[pa.RecordBatch], extract_cells: CellExtractor
) -> Iterator[CellCounts]:
    """Yield sorted cells and their partial counts, flushing whenever the accumulator is full."""

    def merge_buffer() -> CellCounts:
        cells = np.concatenate([NO_TALLY[0], *buffer])
        cells.sort()
        offsets = run_offsets(cells)
        return add_tallies(acc, (cells[offsets[:-1]], np.diff(offsets)))

    acc, buffer, n_buffered = NO_TALLY, [], 0
    for cells in (
        cells
        for block in iter_blocks(batches)
        for cells in extract_cells(block["text"])
    ):
        buffer.append(cells)
        n_buffered += len(cells)
        if n_buffered >= 2 * CELLS_AT_ONCE:
            acc, buffer, n_buffered = merge_buffer(), [], 0
        if len(acc[0]) >= CELLS_AT_ONCE:
            yield acc
            acc = NO_TALLY
    yield merge_buffer()


def add_tallies(*tallies: CellCounts, kind: str = "stable") -> CellCounts:
    """Sum counts by cell and sort by cell. Inputs may be unsorted; stable sort suits sorted ones."""
    cells, counts = map(np.concatenate, zip(*tallies))
    order = np.argsort(cells, kind=kind)
    return sum_runs(cells.take(order), counts.take(order))


def sum_runs(cells: np.ndarray, counts: np.ndarray) -> CellCounts:
    """Collapse consecutive duplicate cells, summing their counts."""
    offsets = run_offsets(cells)
    return cells.take(offsets[:-1]), np.diff(sizes_to_offsets(counts).take(offsets))


def _to_buckets(shift: int, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Group columns into one row of lists per ``bucket``. The input must be sorted by ``cells``."""
    buckets = columns["cells"] >> (shift + 4)
    offsets = run_offsets(buckets)
    for chunk in batch_slices(np.diff(offsets), CELLS_PER_BATCH):
        bounds = offsets[chunk.start : chunk.stop + 1]
        lists = {
            n: to_lists(v[bounds[0] : bounds[-1]], bounds - bounds[0])
            for n, v in columns.items()
        }
        yield pa.record_batch({"bucket": buckets[bounds[:-1]], **lists})


def _build_slot_rows(cells: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Convert sorted cell counts to rows of ``slot``, log-scaled count ``level`` and ``forks``."""
    branch_masks = np.zeros((2, 16, 15))
    branch_masks[SIDES, _LEAVES, FORKS] = 1
    offsets = run_offsets(cells >> 4)
    for chunk in batch_slices(np.diff(offsets), CELLS_PER_BATCH):
        bounds = offsets[chunk.start : chunk.stop + 1]
        table = np.zeros((len(bounds) - 1, 16))
        table[parent_indices(bounds), cells[bounds[0] : bounds[-1]] & 15] = counts[
            bounds[0] : bounds[-1]
        ]
        zeros, ones = table @ branch_masks
        forks = np.rint(np.log((zeros + 0.4) / (ones + 0.4)) * LOGIT_UNITS).clip(
            -127, 127
        )
        yield pa.record_batch(
            {
                "slot": cells[bounds[:-1]] >> 4,
                "level": (8 * np.log2(zeros[:, 0] + ones[:, 0])).astype(np.int32),
                "forks": to_binary(
                    forks.astype(np.int8).ravel(), 15 * np.arange(len(bounds))
                ),
            }
        )


def _unpack_forks(rows: pa.Table) -> np.ndarray:
    return (
        to_bytes(rows["forks"].combine_chunks())[0][:-8].view(np.int8).reshape(-1, 15)
    )


def _lookup_logits(requests: pa.RecordBatch, table: SlotLogits) -> pa.RecordBatch:
    cells, offsets = from_lists(requests["cells"])
    cells = cells.to_numpy()
    logits, missing = table.look_up(cells)
    offsets = offsets - np.searchsorted(missing, offsets)
    return pa.record_batch(
        {
            "block": requests["block"],
            "cells": to_lists(np.delete(cells, missing), offsets),
            "logits": to_lists(np.delete(logits, missing), offsets),
        }
    )
