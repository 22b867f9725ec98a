"""A byte-level BPE vocabulary that computes the last token of every prefix of a piece of text.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes. Each prefix therefore has exactly one valid last token: the one that ends there
and forms a valid pair with the last token of the preceding prefix. Backtracking through these
tokens from the end gives the encoding.
"""

import base64
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from wreckoner.llm.ragged import order_by_length_desc
from wreckoner.llm.trie import SuffixTrie
from wreckoner.llm.words import to_bytes

NO_MERGE_RANK = 2**31 - 1
# Prefixes up to this size are vectorized across pieces; the rest are processed byte by byte.
SHORT_PIECE_BYTES = 64


class Vocabulary:
    """Tokens in order of rank. A token's id is its rank, and lower ranks are merged first."""

    def __init__(self, tokens: Sequence[bytes]):
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.tokens = pa.array(tokens, pa.binary())
        self.sizes = np.array([len(token) for token in tokens])
        self.trie = SuffixTrie(tokens)
        self.left, self.right = np.array(
            [self._halves(token) for token in tokens]
        ).T.copy()
        merged_ids = np.flatnonzero(self.sizes > 1)
        pair_keys = self.left[merged_ids] * len(tokens) + self.right[merged_ids]
        self.pairs = np.append(np.sort(pair_keys), len(tokens) ** 2)
        self.merged = np.append(merged_ids[np.argsort(pair_keys)], NO_MERGE_RANK)

    @classmethod
    def read(cls, rank_file: str) -> "Vocabulary":
        """Load a file with one base64 token and rank per line. Ranks must be contiguous from 0."""
        lines = filter(None, Path(rank_file).read_bytes().splitlines())
        tokens = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, lines)
        }
        return cls([tokens[rank] for rank in range(len(tokens))])

    def last_tokens(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the last token of every byte prefix of each piece, and the piece offsets."""
        data, offsets = to_bytes(pieces)
        sizes = np.diff(offsets)
        table = np.full(offsets[-1], -1, np.int32)
        order, active_counts = order_by_length_desc(
            np.minimum(sizes, SHORT_PIECE_BYTES)
        )
        for prefix_len, n_active in enumerate(active_counts, 1):
            ends = offsets[order[:n_active]] + prefix_len
            selected = np.full(n_active, -1, np.int32)
            for size, rows, tokens in reversed(
                list(self.trie.matches(data, ends, prefix_len))
            ):
                is_unresolved = selected[rows] < 0
                rows = rows[is_unresolved]
                tokens = tokens[is_unresolved]
                # Skip validation if the token spans the whole prefix or is the last candidate.
                if 1 < size < prefix_len:
                    is_valid = self._may_follow(table[ends[rows] - size - 1], tokens)
                    rows, tokens = rows[is_valid], tokens[is_valid]
                selected[rows] = tokens
            table[ends - 1] = selected
        for piece_idx in np.flatnonzero(sizes > SHORT_PIECE_BYTES):
            start, end = offsets[piece_idx : piece_idx + 2]
            partial_table = table[start : start + SHORT_PIECE_BYTES].tolist()
            table[start:end] = self.extend(partial_table, data[start:end].tobytes())
        return table, offsets

    def extend(self, partial_table: list[int], piece: bytes) -> list[int]:
        """Complete a piece's prefix table, given the entries for its leading bytes."""
        table = list(partial_table)
        max_token_size = int(self.sizes.max())
        validity_cache = {}
        for end in range(len(table) + 1, len(piece) + 1):
            for start in range(max(0, end - max_token_size), end):
                token = self.ranks.get(piece[start:end])
                if token is None:
                    continue
                pair = (table[start - 1], token) if start else None
                if pair not in validity_cache:
                    validity_cache[pair] = pair is None or self._stay_apart(*pair)
                if validity_cache[pair]:
                    table.append(token)
                    break
        return table

    def token_ends(self, table: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices in ``table`` where tokens end, backtracking from each piece's end."""
        is_token_end = np.zeros(len(table), bool)
        positions, starts = offsets[1:] - 1, offsets[:-1]
        while len(positions):
            in_bounds = positions >= starts
            positions = positions[in_bounds]
            starts = starts[in_bounds]
            is_token_end[positions] = True
            positions = positions - self.sizes[table[positions]]
        return np.flatnonzero(is_token_end)

    def _may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Vectorized :meth:`_stay_apart`: validate pairs by undoing their merges in reverse order.

        A pair is invalid if, at any step, the two tokens at the boundary would have been merged
        before the merge that was just undone. Ties in rank go to the leftmost merge.
        """
        vocab_size = len(self.sizes)
        encoded_pairs = pa.array(
            first.astype(np.int64) * vocab_size + second
        ).dictionary_encode()
        first, second = np.divmod(encoded_pairs.dictionary.to_numpy(), vocab_size)
        is_valid = np.ones(len(first), bool)
        rows = np.arange(len(first))
        limit = np.full(len(first), NO_MERGE_RANK)
        while len(rows):
            boundary_keys = first * vocab_size + second
            idx = np.searchsorted(self.pairs, boundary_keys)
            would_merge = (self.pairs[idx] == boundary_keys) & (
                self.merged[idx] < limit
            )
            is_valid[rows[would_merge]] = False
            first_rank = np.where(self.sizes[first] > 1, first, -1)
            second_rank = np.where(self.sizes[second] > 1, second, -1)
            undo_first = first_rank > second_rank
            limit = np.where(undo_first, first, second + 1)
            first = np.where(undo_first, self.right[first], first)
            second = np.where(undo_first, second, self.left[second])
            active = ~would_merge & (np.maximum(first_rank, second_rank) >= 0)
            rows = rows[active]
            first = first[active]
            second = second[active]
            limit = limit[active]
        return is_valid[encoded_pairs.indices.to_numpy()]

    def _stay_apart(self, first: int, second: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode back to the same pair."""
        pair = [self.tokens[first].as_py(), self.tokens[second].as_py()]
        return self._merge(b"".join(pair), NO_MERGE_RANK) == pair

    def _halves(self, token: bytes) -> tuple[int, int]:
        """Return the ids of the pair that merges into ``token``, or a single byte's id twice."""
        parts = self._merge(token, self.ranks[token])
        if len(parts) > 2:
            raise ValueError(
                f"token {token!r} is not a merge of two tokens of lower rank"
            )
        return self.ranks[parts[0]], self.ranks[parts[-1]]

    def _merge(self, data: bytes, rank_limit: int) -> list[bytes]:
        """Apply the merges ranked below ``rank_limit`` to a short byte string."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [
                self.ranks.get(a + b, NO_MERGE_RANK) for a, b in zip(parts, parts[1:])
            ]
            idx = ranks.index(min(ranks))
            if ranks[idx] >= rank_limit:
                break
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts
