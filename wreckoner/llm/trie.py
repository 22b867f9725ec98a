"""A trie for finding all vocabulary entries that end at given positions of a text."""

from collections.abc import Iterator, Sequence

import numpy as np

DEAD, ROOT = 0, 1


class SuffixTrie:
    """A trie of reversed entries. Each transition consumes one nibble to keep the table small."""

    def __init__(self, entries: Sequence[bytes]):
        children: dict[int, int] = {}
        entry_at: dict[int, int] = {}
        for entry_id, entry in enumerate(entries):
            node = ROOT
            for byte in reversed(entry):
                node = children.setdefault(node * 16 + (byte >> 4), len(children) + 2)
                node = children.setdefault(node * 16 + (byte & 15), len(children) + 2)
            entry_at[node] = entry_id
        self.children = np.full(16 * (len(children) + 2), DEAD, np.int32)
        self.children[list(children)] = list(children.values())
        self.entry_at = np.full(len(children) + 2, -1, np.int32)
        self.entry_at[list(entry_at)] = list(entry_at.values())

    def matches(
        self, data: np.ndarray, ends: np.ndarray, max_length: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Find the entries ending just before ``ends``, for each length from 1 to ``max_length``.

        Yields the length, the matching indices into ``ends`` and the entry ids.
        """
        rows = np.arange(len(ends))
        nodes = np.full(len(ends), ROOT, np.int32)
        for length in range(1, max_length + 1):
            byte = data.take(ends - length)
            nodes = self.children.take(nodes * 16 + (byte >> 4))
            nodes = self.children.take(nodes * 16 + (byte & 15))
            active = np.flatnonzero(nodes)
            if not len(active):
                return
            rows = rows[active]
            nodes = nodes[active]
            ends = ends[active]
            entry_ids = self.entry_at.take(nodes)
            matched = np.flatnonzero(entry_ids >= 0)
            yield length, rows[matched], entry_ids[matched]
