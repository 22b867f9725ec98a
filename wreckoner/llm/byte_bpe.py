"""Byte-level BPE column functions: encoding, decoding, and exact incremental appends and edits."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import length

from wreckoner.llm.bpe_vocabulary import Vocabulary
from wreckoner.llm.ragged import from_lists, sizes_to_offsets, to_lists, to_struct
from wreckoner.llm.tasks import block_udf, share
from wreckoner.llm.words import to_binary, to_bytes

# The GPT-2 pre-tokenization pattern: contractions, letters, numbers, other symbols, whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PREFIX_TABLE_SCHEMA = "text string, last_tokens array<int>"
# Words are deduplicated per block, so larger blocks save more encoding work.
BLOCK_BYTES = 9 << 20


class Tokenizer:
    """Column functions for one vocabulary. Each match of ``SPLIT_PATTERN`` is encoded separately.

    There are no special tokens. A null text, table or list of ids is treated as empty.
    """

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        self._coder = share(
            spark, _ArrowCodec(vocabulary, regex.compile(SPLIT_PATTERN))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a text as token ids."""
        return self._apply("encode", "array<int>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null ids are skipped, and unknown ids fail the job."""
        return self._apply("decode", "binary", ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of a text's token ``ids`` and their ``decoded`` bytes.

        Selecting both :meth:`encode` and its :meth:`decode` would make Spark encode the text twice.
        """
        return self._apply("round_trip", "ids array<int>, decoded binary", text)

    def prefix_table(self, text: Column | str) -> Column:
        """Return a text with the last token of each of its byte prefixes, for incremental edits."""
        return self._apply("prefix_table", PREFIX_TABLE_SCHEMA, text)

    def edit(
        self, table: Column, start: Column, end: Column, replacement: Column
    ) -> Column:
        """Return the prefix table after replacing the zero-based character range ``[start, end)``.

        Entries are recomputed only from the first changed byte to where the pattern's matches
        realign with the old ones. A null position means the end of the text.
        """
        columns = table["text"], table["last_tokens"], start, end, replacement
        return self._apply("edit", PREFIX_TABLE_SCHEMA, *columns)

    def append(self, table: Column, suffix: Column) -> Column:
        """Return the prefix table after appending ``suffix`` to the text."""
        return self.edit(table, length(table["text"]), length(table["text"]), suffix)

    def ids(self, table: Column) -> Column:
        """Extract the token ids from a prefix table."""
        return self._apply("read_ids", "array<int>", table["last_tokens"])

    def _apply(
        self, method_name: str, return_type: str, *columns: Column | str
    ) -> Column:
        codec = self._coder

        def call_codec(*arrays: pa.Array) -> pa.Array:
            return getattr(codec.value, method_name)(*arrays)

        return block_udf(call_codec, return_type, BLOCK_BYTES)(*columns)


@dataclass(frozen=True)
class _ArrowCodec:
    """Implements the :class:`Tokenizer` operations on Arrow arrays."""

    vocabulary: Vocabulary
    pattern: regex.Pattern

    def encode(self, texts: pa.Array) -> pa.Array:
        words, word_indices, offsets = _dictionary_encode_words(texts)
        return _concat_selected_lists(
            self.read_ids(self._tables(words)), word_indices, offsets
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        values, offsets = from_lists(ids)
        tokens = self.vocabulary.tokens.take(values).fill_null(b"")
        return pc.binary_join(to_lists(tokens, offsets), b"")

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return to_struct(ids=ids, decoded=self.decode(ids))

    def prefix_table(self, texts: pa.Array) -> pa.Array:
        words, word_indices, offsets = _dictionary_encode_words(texts)
        tables = _concat_selected_lists(self._tables(words), word_indices, offsets)
        return to_struct(text=texts.fill_null(""), last_tokens=tables)

    def read_ids(self, tables: pa.Array) -> pa.Array:
        table, offsets = from_lists(tables)
        ends = self.vocabulary.token_ends(table.to_numpy(), offsets)
        return to_lists(table.take(ends), np.searchsorted(ends, offsets))

    def edit(self, *columns: pa.Array) -> pa.Array:
        texts, tables = [], []
        for text, table, start, end, replacement in zip(
            *(c.to_pylist() for c in columns)
        ):
            text = text or ""
            edited = (
                text[:start] + (replacement or "") + ("" if end is None else text[end:])
            )
            texts.append(edited)
            tables.append(self._mend(text, table or [], edited))
        return to_struct(
            text=pa.array(texts), last_tokens=pa.array(tables, pa.list_(pa.int32()))
        )

    def _mend(self, text: str, table: list[int], edited: str) -> list[int]:
        """Build the prefix table of ``edited``, reusing the entries before and after the change."""
        old, new = (
            [piece.encode() for piece in self.pattern.findall(t)]
            for t in (text, edited)
        )
        n_prefix = len(commonprefix([old, new]))
        n_suffix = len(commonprefix([old[n_prefix:][::-1], new[n_prefix:][::-1]]))
        prefix_end = sum(map(len, old[:n_prefix]))
        suffix_start = sum(map(len, old[: len(old) - n_suffix]))
        n_reused = len(
            commonprefix([b"".join(p[n_prefix : n_prefix + 1]) for p in (old, new)])
        )
        new_table = table[:prefix_end]
        partial_table = table[prefix_end : prefix_end + n_reused]
        for piece in new[n_prefix : len(new) - n_suffix]:
            new_table += self.vocabulary.extend(partial_table, piece)
            partial_table = []
        return new_table + table[suffix_start:]

    def _tables(self, texts: pa.Array) -> pa.Array:
        """Build each text's prefix table by concatenating those of its matches, which cover it."""
        matches = (
            self.pattern.findall(text, concurrent=False) for text in texts.to_pylist()
        )
        pieces = pa.array(list(chain.from_iterable(matches)), pa.string())
        table, _ = self.vocabulary.last_tokens(pieces)
        return to_lists(table, sizes_to_offsets(pc.binary_length(texts).to_numpy()))


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into words and return the distinct words, dictionary indices and text offsets.

    A space next to a visible ASCII character always starts a pattern match, and the matches on
    either side are independent. Splitting there lets duplicate words be encoded only once.
    """
    data, offsets = to_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = (data == 0x20) & (np.roll(is_visible, 1) | np.roll(is_visible, -1))
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    encoded = to_binary(data, starts).dictionary_encode()
    words = encoded.dictionary.cast(pa.string())
    return words, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)


def _concat_selected_lists(
    lists: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Concatenate the lists at ``indices`` into one list per text, delimited by ``offsets``."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)
