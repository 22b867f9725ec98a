"""Vectorised tokenisation and hashing of text batches, without a Python object per word."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wreckoner.llm.ragged import sizes_to_offsets, concat_ranges, true_runs

# The multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([(1 << (8 * count)) - 1 for count in range(9)], np.uint64)
# Longer spans are hashed individually, which is faster for them than the vectorised path.
SHORT_SPAN_BYTES = 40


class Spans(NamedTuple):
    """Byte ranges of ``data``, grouped by text. The spans of text ``i`` start at ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each span in bytes."""
        return self.ends - self.starts

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        windows = sliding_uint64_view(self.data)
        starts = self.starts
        sizes = self.sizes
        prefixes = windows[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(prefixes + (sizes + 1).astype(np.uint64) * GOLDEN_GAMMA)
        pending = np.flatnonzero(sizes > 8)
        for byte_offset in range(8, SHORT_SPAN_BYTES, 8):
            remaining = sizes[pending] - byte_offset
            chunks = (
                windows[starts[pending] + byte_offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        view = memoryview(self.data)
        bounds = zip(starts[pending].tolist(), self.ends[pending].tolist())
        hashes[pending] = [
            xxhash.xxh3_64_intdigest(view[start:end]) for start, end in bounds
        ]
        return hashes

    def values(self) -> pa.Array:
        """Return the spans as an Arrow binary array. They must be sorted and non-overlapping."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return to_binary(self.data, bounds).take(np.arange(0, len(bounds) - 1, 2))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated text bytes, padded with eight zeros, and each text's offset."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    data = np.zeros(offsets[-1] + 8, np.uint8)
    if offsets[-1]:
        _, offsets_buffer, data_buffer = texts.buffers()
        first_offset = np.frombuffer(offsets_buffer, np.int64)[texts.offset]
        data[:-8] = np.frombuffer(data_buffer, np.uint8, offsets[-1], first_offset)
    return data, offsets


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes between consecutive offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`to_bytes`, but append a newline to each text to separate it from the next."""
    return to_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def split_words(texts: pa.Array) -> Spans:
    """Split texts on ASCII whitespace, without normalising the words."""
    data, offsets = to_terminated_bytes(texts)
    return _mask_to_spans(data, offsets, ~is_space(data[:-8]))


def split_terms(texts: pa.Array, categories: str = "LMN") -> Spans:
    """Case-fold texts and return the maximal runs of characters in the Unicode ``categories``.

    The default categories are letters, marks and numbers, so punctuation is dropped.
    """
    casefolded = pa.array(
        [(text or "").casefold() for text in texts.to_pylist()], pa.string()
    )
    data, offsets = to_terminated_bytes(casefolded)
    return _mask_to_spans(data, offsets, in_categories(data, tuple(categories))[:-8])


def in_categories(data: np.ndarray, categories: tuple[str, ...]) -> np.ndarray:
    """Return a byte mask over padded UTF-8 for characters in ``categories``, matched by prefix."""

    def match_categories(code_points: list[int]) -> np.ndarray:
        return np.array(
            [unicodedata.category(chr(p)).startswith(categories) for p in code_points],
            bool,
        )

    ascii_table = match_categories(list(range(0x80))).tobytes().ljust(256, b"\0")
    mask = np.frombuffer(bytearray(data).translate(ascii_table), bool)
    lead_positions = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    encoded = pa.array(
        sliding_uint64_view(data)[lead_positions] & LOW_BYTE_MASKS[sizes]
    ).dictionary_encode()
    characters = (code.to_bytes(4, "little") for code in encoded.dictionary.to_pylist())
    dictionary_mask = match_categories(
        [ord(character.decode(errors="replace")[0]) for character in characters]
    )
    is_match = dictionary_mask[encoded.indices.to_numpy()]
    mask[concat_ranges(lead_positions[is_match], sizes[is_match])] = True
    return mask


def sliding_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` words, including those that cross text boundaries."""
    n_windows = max(0, len(hashes) - size + 1)
    acc = np.zeros(n_windows, np.uint64)
    for step in range(size):
        acc *= GOLDEN_GAMMA
        acc += hashes[step : step + n_windows]
    return mix64(acc)


def window_starts(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts of the ``size``-word windows within each text, and per-text offsets."""
    counts = np.maximum(0, np.diff(offsets) - size + 1)
    return concat_ranges(offsets[:-1], counts), sizes_to_offsets(counts)


def _mask_to_spans(data: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> Spans:
    starts, ends = true_runs(mask)
    return Spans(data, starts, ends, np.searchsorted(starts, offsets))
