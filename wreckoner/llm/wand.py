"""Threshold retrieval from an inverted index by block-max WAND (Ding and Suel, 2011).

All posting lists share the same block boundaries (Dimopoulos, Nepomnyachiy and Suel, 2013), so one
sum of block maxima determines which blocks a query can skip, and WAND evaluates the rest. The
threshold is fixed, so blocks and queries are independent and all cursors advance in lockstep.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wreckoner.llm.ragged import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    batch_slices,
    sums,
)

ENTRIES_PER_BLOCK = 8
BOUNDS_PER_BATCH = 1 << 18


class BlockMaxIndex:
    """Posting lists sorted by ascending entry id, with the maximum impact of each block.

    Impacts are integers, so that bounds and scores sum without rounding error.
    """

    def __init__(self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray):
        vocabulary, terms = np.unique(terms, return_inverse=True)
        self.vocabulary = pa.array(vocabulary)
        self.n_ranges = int(entries.max()) // ENTRIES_PER_BLOCK + 1
        keys = terms * self.n_ranges * ENTRIES_PER_BLOCK + entries
        order = np.argsort(keys)
        self.keys = keys[order]
        self.entries = entries[order]
        self.impacts = impacts[order]
        self.block_offsets = run_offsets(self.keys // ENTRIES_PER_BLOCK)
        block_starts = self.block_offsets[:-1]
        self.block_max = np.maximum.reduceat(self.impacts, block_starts)
        self.block_range = self.entries[block_starts] // ENTRIES_PER_BLOCK
        self.term_offsets = run_offsets(terms[order][block_starts])

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's id (the index of its posting list), or -1 if it is not indexed."""
        return (
            pc.index_in(terms, self.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def retrieve(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return (query, entry, score) rows for all scores that reach the positive ``threshold``.

        ``query_ids`` and ``terms`` are parallel arrays that give each query its set of term ids.
        """
        pairs = np.sort((query_ids << 32) | terms)
        pairs = pairs[run_offsets(pairs)[:-1]]
        query_ids = pairs >> 32
        terms = pairs.astype(np.uint32)
        offsets = run_offsets(query_ids)
        n_blocks = np.diff(self.term_offsets)[terms]
        blocks_per_query = sums(n_blocks, offsets)
        results = [np.zeros((0, 3), np.int64)]
        for batch in batch_slices(blocks_per_query + self.n_ranges, BOUNDS_PER_BATCH):
            rows = slice(offsets[batch.start], offsets[batch.stop])
            blocks = concat_ranges(self.term_offsets[terms[rows]], n_blocks[rows])
            # A search id identifies one (query, entry range) pair.
            search_ids = np.repeat(
                np.arange(batch.stop - batch.start) * self.n_ranges,
                blocks_per_query[batch],
            )
            search_ids += self.block_range[blocks]
            is_live = (np.bincount(search_ids, self.block_max[blocks]) >= threshold)[
                search_ids
            ]
            hits = self._pivot_through(search_ids[is_live], blocks[is_live], threshold)
            for search_id, entry, score in hits:
                query_id = query_ids[offsets[batch.start + search_id // self.n_ranges]]
                results.append(np.column_stack([query_id, entry, score]))
        return np.concatenate(results)

    def _pivot_through(
        self, search_ids: np.ndarray, blocks: np.ndarray, threshold: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run WAND with a cursor per block of each search. Yield search ids, entries and scores."""
        cursors = self.block_offsets[blocks]
        while len(cursors):
            order = np.argsort((search_ids << 32) | self.entries[cursors])
            search_ids = search_ids[order]
            blocks = blocks[order]
            cursors = cursors[order]
            entries = self.entries[cursors]
            offsets = run_offsets(search_ids)
            starts = offsets[:-1]
            search_indices = parent_indices(offsets)

            # The pivot is the first entry whose cumulative upper bound reaches the threshold.
            # It is scored once all preceding cursors point to it.
            cumulative_bounds = sizes_to_offsets(self.block_max[blocks])
            pivots = entries[
                np.searchsorted(
                    cumulative_bounds, cumulative_bounds[starts] + threshold
                )
                - 1
            ]
            aligned = entries[starts] == pivots
            scores = sums(
                self.impacts[cursors] * (entries == pivots[search_indices]), offsets
            )
            hits = aligned & (scores >= threshold)
            yield search_ids[starts[hits]], pivots[hits], scores[hits]

            lag = (pivots + aligned)[search_indices] - entries
            lagging = np.flatnonzero(lag > 0)
            cursors[lagging] = np.searchsorted(
                self.keys, self.keys[cursors[lagging]] + lag[lagging]
            )
            has_postings = cursors < self.block_offsets[blocks + 1]
            can_reach_threshold = (
                sums(self.block_max[blocks] * has_postings, offsets) >= threshold
            )
            active = has_postings & can_reach_threshold[search_indices]
            search_ids = search_ids[active]
            blocks = blocks[active]
            cursors = cursors[active]
