"""Candidate filters and exact verification for matching lines within a small edit distance."""

import numpy as np

from wreckoner.llm.ragged import sizes_to_offsets, parent_indices
from wreckoner.llm.words import GOLDEN_GAMMA, MIX_MULTIPLIERS, mix64

# One edit removes at most two character bigrams and adds at most two.
BITS_PER_EDIT = 4


def segment_signatures(
    characters: np.ndarray, offsets: np.ndarray, max_edits: int, chars_per_edit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the signatures, their per-line offsets, and the number to index for each line.

    A line's index signatures come first. A line that allows ``k`` edits is indexed under ``k + 1``
    segments, at least one of which is unchanged by those edits. For every length up to ``k`` below
    its own, it probes with the substrings that could match that segment: segment ``i`` shifts by
    at most ``i`` from the left end and by at most ``k - i`` from the right (Li, Deng, Wang and
    Feng, "Pass-Join", 2011).
    """
    lengths = np.diff(offsets)
    hasher = _SubstringHasher(characters)
    probes = [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shift - length_diff) <= max_edits - segment
    ]
    probes.sort(key=lambda probe: (probe[0], probe[2] != 0))
    signatures = np.zeros((len(lengths), len(probes)), np.uint64)
    valid_mask = np.zeros(signatures.shape, bool)
    layouts = [
        _compute_segment_layout(lengths - diff, max_edits, chars_per_edit)
        for diff in range(max_edits + 1)
    ]
    for column, (length_diff, segment, shift) in enumerate(probes):
        edits, span = layouts[length_diff]
        eligible = (length_diff <= edits) & (
            abs(shift - length_diff) <= edits - segment
        )
        if length_diff:
            longer_edits, longer_span = layouts[length_diff - 1]
            same_layout = (edits == longer_edits) & (span == longer_span)
            eligible &= ~(
                same_layout & (abs(shift - length_diff + 1) <= edits - segment)
            )
        rows = np.flatnonzero(eligible)
        edits, span, origin = edits[rows], span[rows], offsets[rows] + shift
        start, end = (
            origin + span * boundary // (edits + 1)
            for boundary in (segment, segment + 1)
        )
        segment_key = (
            (span * (max_edits + 1) + edits) * (max_edits + 1) + segment
        ).astype(np.uint64)
        signatures[rows, column] = mix64(hasher.hashes(start, end) + mix64(segment_key))
        valid_mask[rows, column] = True
    return (
        signatures[valid_mask],
        sizes_to_offsets(valid_mask.sum(axis=1)),
        layouts[0][0] + 1,
    )


def bigram_parities(characters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 256-bit bigram parity fingerprint per line, as a ``(4, n_lines)`` uint64 array.

    One edit flips at most ``BITS_PER_EDIT`` bits.
    """
    previous = np.roll(characters, 1).astype(np.uint64)
    previous[offsets[:-1]] = 0
    bits = (((previous * GOLDEN_GAMMA + characters) * MIX_MULTIPLIERS[0]) >> 56).astype(
        np.int64
    )
    counts = np.zeros((len(offsets) - 1) * 256, np.uint8)
    np.add.at(counts, parent_indices(offsets) * 256 + bits, np.uint8(1))
    return np.packbits(counts & 1).view(np.uint64).reshape(-1, 4).T.copy()


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``.

    Only the ``2 * max_edits + 1`` central diagonals of the edit matrix are stored, one per bit, so
    each column takes a few word operations (Hyyrö, "A bit-vector algorithm for computing
    Levenshtein and Damerau edit distances", 2003).
    """
    if abs(len(left) - len(right)) > max_edits:
        return False
    columns, rows = sorted(_strip_common_affixes(left, right), key=len)
    if len(rows) <= max_edits:
        return True
    band_mask = (1 << (2 * max_edits + 1)) - 1
    bottom_row_bit = 1 << (2 * max_edits)
    # Bit b is b - max_edits rows below the main diagonal. The final cell lies on `target_diagonal`.
    distance = len(rows) - len(columns)
    target_diagonal = 1 << (max_edits + distance)
    vert_pos = (band_mask >> max_edits) << max_edits
    vert_neg = 0
    # Per character: its match bitmask within the band, and the column where it was last updated.
    char_masks: dict[int, tuple[int, int]] = {}
    for column in range(-max_edits, len(columns)):
        if column + max_edits < len(rows):
            bits, last_column = char_masks.get(rows[column + max_edits], (0, column))
            char_masks[rows[column + max_edits]] = (
                bits >> (column - last_column)
            ) | bottom_row_bit, column
        if column < 0:
            continue
        bits, last_column = char_masks.get(columns[column], (0, column))
        matches = bits >> (column - last_column)
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        distance += not diag_zero & target_diagonal
        if distance > max_edits:
            return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_neg = (diag_zero >> 1) & horiz_pos
        vert_pos = (horiz_neg | ~((diag_zero >> 1) | horiz_pos)) & band_mask
    return True


class _SubstringHasher:
    """Computes polynomial substring hashes in constant time. Collisions only add candidates."""

    def __init__(self, characters: np.ndarray):
        self.powers = np.cumprod(np.full(len(characters) + 1, GOLDEN_GAMMA))
        self.sums = np.zeros(len(characters) + 1, np.uint64)
        np.cumsum(characters * self.powers[:-1], out=self.sums[1:])
        self.unscale = np.uint64(pow(int(self.powers[-1]), -1, 2**64))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            (self.sums[ends] - self.sums[starts])
            * self.powers[-1 - starts]
            * self.unscale
        )


def _compute_segment_layout(
    lengths: np.ndarray, max_edits: int, chars_per_edit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allowed edit count and the total segment span for each line length.

    The span is the length rounded down to four significant bits. Similar lengths then usually
    share segment boundaries, which halves the number of probes.
    """
    dropped_bits = np.maximum(0, np.frexp(lengths)[1] - 4)
    return (
        np.minimum(max_edits, lengths // chars_per_edit),
        (lengths >> dropped_bits) << dropped_bits,
    )


def _strip_common_affixes(
    left: np.ndarray, right: np.ndarray
) -> tuple[list[int], list[int]]:
    for _ in ("front", "back"):
        size = min(len(left), len(right))
        prefix_length = np.append(left[:size] != right[:size], True).argmax()
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return left.tolist(), right.tolist()
