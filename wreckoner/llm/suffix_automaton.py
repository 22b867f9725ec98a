"""A word-level suffix automaton for computing the matching statistics of texts."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wreckoner.llm.ragged import (
    ranges_to_mask,
    split_ranges,
    order_by_length_desc,
    true_runs_within,
)
from wreckoner.llm.words import Spans, split_words

# Long texts are split into overlapping chunks, which are matched in lockstep.
CHUNK_WORDS = 128


class SuffixAutomaton:
    """Recognises the word sequences that occur at least twice in a set of passages.

    ``passage_counts`` is the number of occurrences of each passage. The construction follows
    Blumer et al., "The smallest automaton recognizing the subwords of a text", 1985.
    """

    def __init__(self, passages: pa.Array, passage_counts: np.ndarray):
        words = split_words(passages)
        encoded = words.values().dictionary_encode()
        self.vocabulary = encoded.dictionary
        separator = len(encoded.dictionary)
        symbols = np.insert(encoded.indices.to_numpy(), words.offsets[1:], separator)
        transitions, links, lengths, prefix_states = _build_states(symbols.tolist())
        self.links = np.array(links, np.int32)
        self.lengths = np.array(lengths, np.int32)

        sources = np.repeat(
            np.arange(len(transitions)), np.fromiter(map(len, transitions), np.int64)
        )
        keys = self._key(
            sources, np.fromiter(chain.from_iterable(transitions), np.int64)
        )
        order = np.argsort(keys)
        self.keys = np.append(keys[order], self._key(len(transitions), 0))
        self.targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )[order]

        # A state is repeated if it is the target of a suffix link or ends in a duplicated passage.
        is_repeated = np.zeros(len(transitions), bool)
        is_repeated[self.links[1:]] = True
        is_repeated[
            np.array(prefix_states, np.int64)[
                np.repeat(passage_counts > 1, words.counts + 1)
            ]
        ] = True
        self.repeated_lengths = np.where(
            is_repeated, self.lengths, self.lengths[self.links]
        )

    def repeated_words(self, words: Spans, min_words: int) -> np.ndarray:
        """Return a mask of the words inside a repeated sequence of at least ``min_words`` words."""
        symbols = pc.index_in(words.values(), self.vocabulary).fill_null(-1).to_numpy()
        starts, ends = true_runs_within(symbols >= 0, words.offsets)
        long_enough = ends - starts >= min_words
        _, starts, ends = split_ranges(
            starts[long_enough], ends[long_enough], CHUNK_WORDS, min_words - 1
        )
        statistics = self.matching_statistics(symbols, starts, ends)
        match_ends = np.flatnonzero(statistics >= min_words)
        return ranges_to_mask(
            match_ends + 1 - statistics[match_ends], match_ends + 1, len(symbols)
        )

    def matching_statistics(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest repeat ending at each word of in-vocabulary ranges."""
        statistics = np.zeros(len(symbols), np.int64)
        order, active_counts = order_by_length_desc(ends - starts)
        starts = starts[order]
        states, match_lengths = np.zeros((2, len(order)), np.int64)
        for step, n_active in enumerate(active_counts):
            positions = starts[:n_active] + step
            pending = np.arange(n_active)
            while len(pending):
                keys = self._key(states[pending], symbols[positions[pending]])
                key_indices = np.searchsorted(self.keys, keys)
                has_transition = self.keys[key_indices] == keys
                states[pending[has_transition]] = self.targets[
                    key_indices[has_transition]
                ]
                pending = pending[~has_transition]
                states[pending] = self.links[states[pending]]
                match_lengths[pending] = self.lengths[states[pending]]
            match_lengths[:n_active] += 1
            repeat_lengths = np.minimum(
                match_lengths[:n_active], self.repeated_lengths[states[:n_active]]
            )
            statistics[positions] = np.maximum(statistics[positions], repeat_lengths)
        return statistics

    def _key(self, states, symbols):
        return states * (len(self.vocabulary) + 1) + symbols


def _build_states(
    symbols: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Return each state's transitions, suffix link and maximum length, and each prefix's state."""
    transitions = [{}]
    links = [-1]
    lengths = [0]
    prefix_states = []
    last = 0
    for length, symbol in enumerate(symbols, 1):
        state, last = last, len(transitions)
        transitions.append({})
        links.append(0)
        lengths.append(length)
        prefix_states.append(last)
        while (
            state >= 0
            and (target := transitions[state].setdefault(symbol, last)) == last
        ):
            state = links[state]
        if state < 0:
            continue
        if lengths[target] == lengths[state] + 1:
            links[last] = target
            continue
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        links[target] = links[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = links[state]
    return transitions, links, lengths, prefix_states
