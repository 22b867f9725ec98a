"""A prefix code that encodes a byte as one to three 4-bit symbols, using one for the most frequent.

A bitwise model then makes about five decisions per byte of text instead of eight. A symbol's id is
16 * node + its 4-bit value, in a tree whose 256 leaves are the bytes.
"""

import numpy as np

# Escape symbols that point to internal nodes 1 to 16. Node 0 is the root.
ESCAPES = [*range(12, 16), *range(68, 80)]
N_SYMBOLS = 16 * (len(ESCAPES) + 1)
MAX_SYMBOLS = 3


def build_codebook(byte_counts: np.ndarray) -> np.ndarray:
    """Build a codebook from byte frequencies, with one row of symbols per byte, padded with -1."""
    codebook = np.full((256, 4), -1, np.int16)
    leaves = (symbol for symbol in range(N_SYMBOLS) if symbol not in ESCAPES)
    for byte, leaf in zip(np.argsort(-byte_counts, kind="stable"), leaves):
        path = [leaf]
        while path[0] >= 16:
            path.insert(0, ESCAPES[path[0] // 16 - 1])
        codebook[byte, : len(path)] = path
    return codebook


def encode_bytes(
    data: np.ndarray, spellings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode bytes with the ``spellings`` codebook, returning each symbol's byte index and id."""
    padded = spellings.take(data, axis=0).ravel()
    symbol_indices = np.flatnonzero(padded >= 0)
    return symbol_indices >> 2, padded.take(symbol_indices)
