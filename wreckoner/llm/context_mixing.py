"""Score texts with PAQ-style context mixing: online logistic mixing of bit predictors.

Each predictor estimates the probability of the next bit from a hashed context of the preceding
bytes, using counts aggregated over the whole training corpus. A mixer sums the predictors' logits
with gate-selected weights, and an adaptive probability map (APM) corrects the result. The weights
and the APM are updated online within each text. Every text starts from the same state and each
chunk is scored before it is trained on, so a score is a true probability that is independent of
the other scored rows.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wreckoner.llm.byte_code import MAX_SYMBOLS, N_SYMBOLS, encode_bytes, build_codebook
from wreckoner.llm.context_counts import (
    COMMON_SLOTS,
    LOGIT_UNITS,
    SLOT_BITS,
    CellLogits,
    RareSlotStore,
    LogitCache,
    SlotLogits,
    CellCounts,
    add_tallies,
    count_contexts,
    sum_runs,
    aggregate_cell_counts,
)
from wreckoner.llm.ragged import (
    order_by_length_desc,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from wreckoner.llm.tasks import (
    DOC_KEY,
    iter_blocks,
    key_columns,
    share,
    checkpoint_to_storage,
    aggregate_arrays,
)
from wreckoner.llm.words import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    sliding_uint64_view,
    mix64,
    to_bytes,
)
from wreckoner.sources.scratch import temporary_folder

# Start padding and end marker for every text. Neither byte occurs in UTF-8.
BEFORE, END = b"\xfe" * 8, b"\xff"
FOLDED = bytes.maketrans(b"\t\n\v\f\r", b" " * 5).lower()
# Chunk size: the mixer is updated after this many symbols of a text.
STEP_SYMBOLS = 320
# Chunks are predicted in large batches, then mixed in smaller batches that fit the CPU cache.
STRETCHES_AT_ONCE, TEXTS_IN_MIX = 256, 32
GRAMS_AT_ONCE = 1 << 19
SPELT_AT_ONCE = 1 << 15
MAX_LOGIT = 12
MIXER_RATE, REFINER_RATE = 0.004, 0.01
MAX_NUDGE = 0.2
# Use larger blocks here, because a block's longest text determines its number of steps.
BLOCK_BYTES = 9 << 19

# Per-order XOR masks from a context hash to a symbol's cell. Each code tree node has its own slot.
_SYMBOLS = np.arange(N_SYMBOLS, dtype=np.uint64)
_ORDERS = np.arange(9, dtype=np.uint64)[:, None]
_SALTS = mix64((_ORDERS << 8) | (_SYMBOLS >> 4)) >> (64 - SLOT_BITS)
CELL_OF_SYMBOL = ((_SALTS << 4) | (_SYMBOLS & 15)).view(np.int64)
# One gate each for a word's first byte, second byte and later bytes, and for continuation symbols.
GATES = 4
GATE_AFTER = np.full((256, 256), 2, np.uint8)
GATE_AFTER[:, [0x20, BEFORE[0]]] = 1
GATE_AFTER[[0x20, BEFORE[0]]] = 0
EACH_GATE = np.arange(GATES, dtype=np.uint8)[:, None]
FIRST_FEW = np.tri(STEP_SYMBOLS, dtype=bool)
# Per-text offsets into a batch's weights and corrections. Stored at full shape, because NumPy
# adds arrays faster without broadcasting.
_TEXTS = np.indices((TEXTS_IN_MIX, STEP_SYMBOLS, 4), np.int16)[0]
FIRST_GATES = _TEXTS[..., 0] * GATES
MIDDLE_KNOTS = _TEXTS * (2 * MAX_LOGIT + 1) + MAX_LOGIT


@dataclass(frozen=True)
class MixingModel:
    """Trained predictors and the initial mixer state used for every text.

    Predictor slots are either ``common`` (held in memory) or ``rare`` (persisted until the
    application ends). Each task receives the rare entries its texts need as ``joined``. If no
    predictor has seen a context, all return ``fallback``, the logits of the byte frequencies.
    ``recent`` caches the most recent lookups.
    ``weights`` is indexed by predictor, gate and bit.
    ``corrections`` is the APM, indexed by the mixer's rounded logit. It is antisymmetric, so
    probabilities still sum to 1.
    """

    orders: tuple[int, ...]
    spellings: np.ndarray
    common: SlotLogits
    rare: RareSlotStore | None
    fallback: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray
    recent: LogitCache
    joined: CellLogits | None = None

    def read(
        self, texts: pa.Array, scoring: bool = True
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's encoded byte count, log loss in bits, final weights and corrections.

        If ``scoring`` is false, the mixer is still updated but the losses are left at 0.
        """
        if self.rare is not None:
            raise ValueError(
                "some of this model's contexts must be joined: use mixing_scores"
            )
        data, starts, ends = _to_stream(texts)
        history, symbols, offsets = _build_symbol_windows(data, ends, self.spellings)
        order, active_counts = order_by_length_desc(
            -(-np.diff(offsets) // STEP_SYMBOLS)
        )
        weights = np.repeat(self.weights[:, None], len(order), axis=1)
        corrections = np.repeat(self.corrections[None], len(order), axis=0)
        # Order chunks by step: all first chunks, then all second chunks, and so on.
        steps = parent_indices(sizes_to_offsets(active_counts))
        text_ids = concat_ranges(0, active_counts)
        chunk_starts = offsets[order][text_ids] + steps * STEP_SYMBOLS
        remaining = offsets[order + 1][text_ids] - chunk_starts
        nats = np.zeros(len(steps))
        for batch_start in range(0, len(steps), STRETCHES_AT_ONCE):
            batch = slice(batch_start, batch_start + STRETCHES_AT_ONCE)
            idx = chunk_starts[batch]
            valid_mask = FIRST_FEW.take(remaining[batch] - 1, axis=0, mode="clip")
            nats[batch] = self._step(
                history[idx],
                symbols[idx],
                valid_mask,
                weights,
                corrections,
                scoring,
                text_ids[batch],
            )
        losses = np.bincount(text_ids, nats, len(order))
        inverse = np.argsort(order)
        return (
            ends - starts,
            losses[inverse] / math.log(2),
            weights[:, inverse],
            corrections[inverse],
        )

    def _predict(self, history: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the logits of the observed bits per predictor and symbol, packed as signed bytes.

        The longest context contains all shorter ones, so its cell is the cache key for every
        predictor.
        """
        return self.recent.look_up(
            _cells(history, symbols, [max(self.orders)]),
            lambda indices: self._look_up(history.take(indices), symbols.take(indices)),
        ).reshape(-1, *symbols.shape)

    def _look_up(self, history: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        cells = _cells(history, symbols, self.orders)
        logits, missing = self.common.look_up(cells)
        if self.joined is not None:
            logits[missing], still_missing = self.joined.look_up(cells.take(missing))
            missing = missing.take(still_missing)
        logits = logits.reshape(len(self.orders), -1)
        fallback_idx = np.flatnonzero(
            np.bincount(missing % symbols.size) == len(self.orders)
        )
        logits[:, fallback_idx] = self.fallback.take(symbols.take(fallback_idx))
        return logits

    def _step(
        self,
        history: np.ndarray,
        symbols: np.ndarray,
        valid_mask: np.ndarray,
        weights: np.ndarray,
        corrections: np.ndarray,
        scoring: bool = True,
        text_ids: np.ndarray | None = None,
    ) -> np.ndarray:
        """Score chunks in nats, updating each text's mixer state in place before its next chunk.

        ``text_ids`` maps each chunk to its text. The default is one chunk per text.
        """
        logits = self._predict(history, symbols)
        padded_chunks = np.flatnonzero(~valid_mask.all(axis=1))
        logits[:, padded_chunks] *= valid_mask[padded_chunks]
        gates = GATE_AFTER.take((history >> 48).view(np.int64), mode="wrap")
        gates |= (symbols >= 16).view(np.uint8) * np.uint8(3)
        chunk_ids = np.arange(len(symbols))
        losses = np.zeros(len(symbols), np.float32)
        text_ids = chunk_ids if text_ids is None else text_ids
        for start, end in pairwise(run_offsets(text_ids - chunk_ids).tolist()):
            run = slice(start, end)
            text_slice = slice(text_ids[start], text_ids[end - 1] + 1)
            state = weights[:, text_slice], corrections[text_slice]
            losses[run] = _score_and_update(
                logits[:, run], gates[run], valid_mask[run], *state, scoring
            )
        return losses


def train_mixing_model(
    docs: DataFrame,
    orders: Sequence[int] = (3, 4, 6),
    common_slots: int = COMMON_SLOTS,
    warm_up_rounds: int = 3,
) -> MixingModel:
    """Train a model on ``docs``, with one predictor per context length in ``orders``.

    Every context has its own counts. At most ``common_slots`` slots are broadcast and the rest are
    joined, which does not change the result. The codebook that encodes bytes as bits is built from
    the corpus byte frequencies. Each of the ``warm_up_rounds`` passes sets the mixer's initial
    state to its average final state over the distinct texts.
    """
    if not all(1 <= order <= 8 for order in orders):
        raise ValueError("a context has from 1 to 8 bytes")

    def count_bytes(histogram: np.ndarray, block: pa.RecordBatch) -> None:
        histogram += np.bincount(_to_stream(block["text"])[0][:-8], minlength=256)

    texts = docs.select("text")
    frequencies = aggregate_arrays(texts, count_bytes, 256)
    spellings = build_codebook(frequencies)
    count_cells = partial(_count_cells, orders=orders, spellings=spellings)
    common, rare = count_contexts(
        texts, count_cells, int(frequencies.sum()), common_slots
    )
    model = MixingModel(
        tuple(orders),
        spellings,
        common,
        None if rare.rows.isEmpty() else rare,
        _compute_fallback_logits(frequencies, spellings),
        np.full((len(orders), GATES, 4), 1 / len(orders), np.float32),
        np.zeros(2 * MAX_LOGIT + 1, np.float32),
        LogitCache(len(orders)),
    )
    with _open_block_mapper(texts.distinct(), model) as block_mapper:
        for _ in range(warm_up_rounds):
            model = _warm_up(model, block_mapper)
    return model


def mixing_scores(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Return ``doc_id``, ``DOC_KEY``, log10 ``score``, ``n_bytes`` and ``bits_per_byte`` per row.

    Texts are normalized first: ASCII letters are lowercased, whitespace is trimmed and collapsed,
    and an end marker is appended. A null or empty text is scored as the end marker alone.
    """

    def score_block(task_model: MixingModel, rows: pa.Table) -> pa.Table:
        sizes, bits, _, _ = task_model.read(rows["text"].combine_chunks())
        scores = {
            "score": -bits * math.log10(2),
            "n_bytes": sizes,
            "bits_per_byte": bits / sizes,
        }
        return pa.table(
            {**{name: rows[name] for name in ("doc_id", *DOC_KEY)}, **scores}
        )

    texts = docs.select("doc_id", *key_columns(), "text")
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
    )
    with _open_block_mapper(texts, model) as block_mapper:
        output_schema = (
            f"{key_schema}, score double, n_bytes bigint, bits_per_byte double"
        )
        return checkpoint_to_storage(block_mapper(score_block, output_schema))


@contextmanager
def _open_block_mapper(
    texts: DataFrame, model: MixingModel
) -> Iterator[Callable[..., DataFrame]]:
    """Yield a reusable mapper that applies a function to each block of ``texts``.

    The function also receives the model, with any rare cells that the block needs joined in.
    """

    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            iter_blocks(batches, block_bytes=BLOCK_BYTES), first_id
        ):
            yield block.append_column("block", pa.array(np.full(len(block), block_id)))

    def find_rare_cells(block: pa.Array) -> Iterator[np.ndarray]:
        return _rare_cells(block, broadcast_model.value)

    def map_without_join(
        func: Callable[..., pa.Table], output_schema: str
    ) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_blocks(batches, block_bytes=BLOCK_BYTES):
                yield from func(broadcast_model.value, pa.table(block)).to_batches()

        return texts.mapInArrow(process_partition, output_schema)

    def map_with_join(func: Callable[..., pa.Table], output_schema: str) -> DataFrame:
        def process_block(rows: pa.Table, rare_logits: pa.Table) -> pa.Table:
            return func(
                replace(broadcast_model.value, joined=CellLogits(rare_logits)), rows
            )

        cogrouped = blocks_df.groupBy("block").cogroup(rare_logits_df.groupBy("block"))
        return cogrouped.applyInArrow(process_block, output_schema)

    broadcast_model = share(texts.sparkSession, replace(model, rare=None))
    if model.rare is None:
        yield map_without_join
    else:
        with temporary_folder(texts.sparkSession) as temp_dir:
            schema = texts.withColumn("block", lit(0).cast("bigint")).schema
            blocks_df = checkpoint_to_storage(
                texts.mapInArrow(assign_block_ids, schema), temp_dir
            )
            rare_logits_df = checkpoint_to_storage(
                model.rare.fetch(blocks_df, find_rare_cells), temp_dir
            )
            yield map_with_join
    broadcast_model.destroy()


def _warm_up(model: MixingModel, block_mapper: Callable[..., DataFrame]) -> MixingModel:
    """Return a model initialized to the length-weighted mean of the texts' final mixer states."""
    initial_state = {"weights": model.weights, "corrections": model.corrections}

    def sum_states(task_model: MixingModel, rows: pa.Table) -> pa.Table:
        texts = rows["text"].combine_chunks()
        sizes, _, weights, corrections = replace(task_model, **initial_state).read(
            texts, scoring=False
        )
        states = np.tensordot(sizes, weights, (0, 1)), np.tensordot(
            sizes, corrections, (0, 0)
        )
        totals = np.concatenate([[sizes.sum()], *map(np.ravel, states)])
        return pa.table({"place": np.arange(len(totals)), "total": totals})

    totals_df = (
        block_mapper(sum_states, "place bigint, total double")
        .groupBy("place")
        .sum("total")
    )
    with temporary_folder(totals_df.sparkSession) as temp_dir:
        totals = np.array(
            [
                total
                for _, total in sorted(
                    checkpoint_to_storage(totals_df, temp_dir).collect()
                )
            ]
        )
    if not len(totals):
        return model
    weights, corrections = np.split(
        (totals[1:] / totals[0]).astype(np.float32), [model.weights.size]
    )
    return replace(
        model,
        weights=weights.reshape(model.weights.shape),
        corrections=corrections.reshape(model.corrections.shape),
    )


def _score_and_update(
    logits: np.ndarray,
    gates: np.ndarray,
    valid_mask: np.ndarray,
    weights: np.ndarray,
    corrections: np.ndarray,
    scoring: bool,
) -> np.ndarray:
    """Compute the log loss in nats of one chunk per text, then update the mixer state in place."""
    losses = np.zeros(len(gates), np.float32)
    scaled_weights = weights / LOGIT_UNITS
    weight_grads = np.empty_like(weights)
    correction_grads = np.empty(corrections.shape)
    for start in range(0, len(gates), TEXTS_IN_MIX):
        batch = slice(start, start + TEXTS_IN_MIX)
        odds, errors, weight_grads[:, batch], correction_grads[batch] = (
            _mix_predictions(
                logits[:, batch],
                gates[batch],
                scaled_weights[:, batch],
                corrections[batch],
            )
        )
        if scoring:
            odds *= errors
            log_probs = valid_mask[batch, None].astype("f") @ np.log(odds, out=odds)
            losses[batch] = -log_probs.sum(axis=(1, 2))
    weights += _clip_in_place(MIXER_RATE / LOGIT_UNITS * weight_grads, MAX_NUDGE)
    correction_grads *= REFINER_RATE
    corrections += _clip_in_place(
        correction_grads - correction_grads[:, ::-1], MAX_NUDGE
    )
    _clip_in_place(corrections, MAX_LOGIT)
    return losses


def _mix_predictions(
    logits: np.ndarray, gates: np.ndarray, weights: np.ndarray, corrections: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each bit's odds and error (1 - p), and the weight and correction gradients."""
    n_texts, n_symbols = gates.shape
    inputs = logits[..., None].view(np.int8).astype(np.float32)
    gate_weights = weights.reshape(len(weights), -1, 4)
    gate_idx = gates.astype(np.int16)
    gate_idx += FIRST_GATES[:n_texts, :n_symbols]
    mixed = np.einsum(
        "ptsb,ptsb->tsb", gate_weights.take(gate_idx, axis=1, mode="wrap"), inputs
    )
    mixed.clip(-MAX_LOGIT, MAX_LOGIT, out=mixed)

    rounded = np.rint(mixed)
    bins = (rounded.astype(np.int16) + MIDDLE_KNOTS[:n_texts, :n_symbols]).astype(
        np.int64
    )
    mixed += corrections.take(bins, mode="wrap", out=rounded)
    odds = np.exp(mixed, out=mixed)
    errors = np.divide(1, np.add(odds, 1, out=rounded), out=rounded)
    correction_grads = np.bincount(bins.ravel(), errors.ravel(), corrections.size)

    inputs *= errors
    gate_mask = (gates[:, None] == EACH_GATE).view(np.int8)
    return (
        odds,
        errors,
        gate_mask.astype(np.float32) @ inputs,
        correction_grads.reshape(corrections.shape),
    )


def _clip_in_place(values: np.ndarray, limit: float) -> np.ndarray:
    """Clip to ``[-limit, limit]`` in place. Faster than ``np.clip`` for small arrays."""
    return np.maximum(np.minimum(values, limit, out=values), -limit, out=values)


def _compute_fallback_logits(
    frequencies: np.ndarray, spellings: np.ndarray
) -> np.ndarray:
    """Compute each symbol's packed order-0 logits from byte counts with add-one smoothing."""
    counts = frequencies.astype(np.int64) + 1
    counts[BEFORE[0]] = 1
    byte_idx, symbols = encode_bytes(np.arange(256), spellings)
    return SlotLogits.of_counts(symbols, counts[byte_idx]).look_up(
        np.arange(N_SYMBOLS)
    )[0]


def _to_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized texts as one byte stream, with each text's start and end offsets."""
    trimmed = pc.ascii_trim_whitespace(texts).cast(pa.binary()).fill_null(b"")
    data, offsets = to_bytes(pc.binary_join_element_wise(BEFORE, trimmed, END, b""))
    data = np.frombuffer(bytearray(data).translate(FOLDED), np.uint8)
    is_space = data == 0x20
    extra_spaces = np.flatnonzero(is_space[:-1] & is_space[1:])
    offsets -= np.searchsorted(extra_spaces, offsets)
    return np.delete(data, extra_spaces), offsets[:-1] + len(BEFORE), offsets[1:]


def _encode_stream(
    data: np.ndarray, spellings: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Encode a stream in batches, yielding each symbol's eight-byte history and the symbol."""
    spellings = spellings.copy()
    spellings[BEFORE[0]] = -1
    for start in range(0, len(data) - 16, SPELT_AT_ONCE):
        batch = slice(start, start + SPELT_AT_ONCE)
        byte_idx, symbols = encode_bytes(data[8:-8][batch], spellings)
        yield sliding_uint64_view(data)[batch].copy().take(byte_idx), symbols


def _build_symbol_windows(
    data: np.ndarray, ends: np.ndarray, spellings: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return chunk-sized sliding windows of histories and symbols, and each text's offset."""
    capacity = MAX_SYMBOLS * len(data) + STEP_SYMBOLS
    size = 0
    history = np.zeros(capacity, np.uint64)
    symbols = np.zeros(capacity, np.int16)
    for contexts, encoded in _encode_stream(data, spellings):
        history[size : size + len(encoded)], symbols[size : size + len(encoded)] = (
            contexts,
            encoded,
        )
        size += len(encoded)
    # The last chunk reads past the end, so its padding must only use cells joined for this stream.
    for array in history, symbols:
        array[size : size + STEP_SYMBOLS] = array[0]
    end_markers = np.flatnonzero(symbols[:size] == spellings[END[0]].max())
    offsets = np.append(
        0, end_markers[np.searchsorted(np.flatnonzero(data == END[0]), ends - 1)] + 1
    )
    return (
        *(sliding_window_view(array, STEP_SYMBOLS) for array in (history, symbols)),
        offsets,
    )


def _text_cells(
    texts: pa.Array, orders: Sequence[int], spellings: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the cells of every symbol in ``texts``, in batches."""
    data, _, _ = _to_stream(texts)
    for history, symbols in _encode_stream(data, spellings):
        yield _cells(history, symbols, orders)


def _count_cells(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int], spellings: np.ndarray
) -> Iterator[CellCounts]:
    """Yield partial cell counts for all symbols in the input texts.

    An n-gram here is a byte plus its longest context. If that fits in eight bytes, n-grams are
    pre-aggregated so that only distinct ones are encoded and hashed for each predictor.
    """

    def extract_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
        windows = sliding_uint64_view(_to_stream(texts)[0])[:-8]
        for start in range(0, len(windows), SPELT_AT_ONCE):
            batch_windows = windows[start : start + SPELT_AT_ONCE]
            yield (batch_windows & ~LOW_BYTE_MASKS[7 - max(orders)]).view(np.int64)

    if max(orders) == 8:
        yield from aggregate_cell_counts(
            batches, partial(_text_cells, orders=orders, spellings=spellings)
        )
        return
    for ngrams, counts in aggregate_cell_counts(batches, extract_ngrams):
        for start in range(0, len(ngrams), GRAMS_AT_ONCE):
            batch = slice(start, start + GRAMS_AT_ONCE)
            unsorted_counts = _count_ngram_cells(
                ngrams[batch], counts[batch], orders, spellings
            )
            yield add_tallies(*unsorted_counts, kind="quicksort")


def _count_ngram_cells(
    ngrams: np.ndarray, counts: np.ndarray, orders: Sequence[int], spellings: np.ndarray
) -> Iterator[CellCounts]:
    """Yield each predictor's cells and counts. Sorted n-grams that share a suffix are adjacent."""
    is_encoded = ngrams.view(np.uint64) >> 56 != BEFORE[0]
    ngrams = ngrams[is_encoded].view(np.uint64)
    counts = counts[is_encoded]
    for order in sorted(orders, reverse=True):
        ngrams, counts = sum_runs(ngrams & ~LOW_BYTE_MASKS[7 - order], counts)
        byte_idx, symbols = encode_bytes((ngrams >> 56).astype(np.uint8), spellings)
        yield _cells(ngrams.take(byte_idx) << 8, symbols, [order]), counts.take(
            byte_idx
        )


def _rare_cells(texts: pa.Array, model: MixingModel) -> Iterator[np.ndarray]:
    """Yield the cells in ``texts`` whose slots are missing from ``model.common``.

    A context is at least as frequent as any longer context it is a suffix of, so it is looked up
    only if the next longer one is rare. Likewise, a byte is encoded only if its last symbol's slot
    is rare.
    """
    data, _, _ = _to_stream(texts)
    windows = sliding_uint64_view(data)[:-9]
    next_bytes = data[8:-8]
    last_symbols = model.spellings.max(axis=1)
    is_rare = np.zeros(len(next_bytes), bool)
    for start in range(0, len(next_bytes), SPELT_AT_ONCE):
        batch = slice(start, start + SPELT_AT_ONCE)
        cells = _cells(
            windows[batch].copy(),
            last_symbols.take(next_bytes[batch]),
            [max(model.orders)],
        )
        is_rare[batch][model.common.absent(cells)] = True
    rare_idx = np.flatnonzero(is_rare & (next_bytes != BEFORE[0]))
    for start in range(0, len(rare_idx), SPELT_AT_ONCE):
        positions = rare_idx[start : start + SPELT_AT_ONCE]
        byte_idx, symbols = encode_bytes(next_bytes[positions], model.spellings)
        history = windows[positions[byte_idx]]
        for order in sorted(model.orders, reverse=True):
            cells = _cells(history, symbols, [order])
            missing = model.common.absent(cells)
            yield cells.take(missing)
            history = history.take(missing)
            symbols = symbols.take(missing)


def _cells(
    history: np.ndarray, symbols: np.ndarray, orders: Sequence[int]
) -> np.ndarray:
    """Compute each symbol's cell from its eight-byte history, flattened predictor by predictor."""
    cells = np.empty((len(orders), *symbols.shape), np.int64)
    symbol_idx = symbols.astype(np.int64)
    for row, order in zip(cells, orders):
        slots = np.right_shift(history, 64 - 8 * order, out=row.view(np.uint64))
        slots *= GOLDEN_GAMMA
        slots >>= 64 - SLOT_BITS
        slots <<= 4
        row ^= CELL_OF_SYMBOL[order].take(symbol_idx, mode="wrap")
    return cells.ravel()
