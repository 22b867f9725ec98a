"""Spark helpers for the corpus operators: batching, model broadcasts, join keys and checkpoints."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from wreckoner.llm.ragged import batch_slices, to_lists
from wreckoner.operators.joins import join_aggregated
from wreckoner.sources.scratch import materialise

# Maximum bytes of text that a task processes at a time, unless a single text is larger.
BLOCK_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CELLS_PER_ROW = 4096
BITMAP_BITS = 1 << 25

# Composite key: the document id, plus a text hash to distinguish rows with a duplicate or null id.
DOC_KEY = ["_doc", "_version"]
NULL_ID_SENTINEL = 2**63 - 1


def key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns, derived from ``doc_id`` and ``text``. They are never null."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL))
    return [doc_id.alias("_doc"), F.hash("text").alias("_version")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` and ``text`` of each document."""
    return docs.select(*key_columns(), "text")


def join_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    how: str = "left",
    *,
    may_broadcast: bool = False
) -> DataFrame:
    """Join ``annotations`` on ``DOC_KEY``, nesting ``docs`` in ``row`` to avoid name collisions."""
    keyed_docs = docs.select(struct("*").alias("row"), *key_columns())
    return join_aggregated(
        keyed_docs, annotations, DOC_KEY, how, may_broadcast=may_broadcast
    )


def join_texts(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Add ``text`` to the materialised ``selected`` rows by joining on ``DOC_KEY``.

    A fixed-size bitmap is broadcast first to filter out most unmatched texts before the shuffle.
    """
    bucket = pmod(xxhash64(*DOC_KEY), lit(BITMAP_BITS))
    word_index = shiftright(bucket, 6).alias("_word")
    bit_index = (bucket % 64).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = selected.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    in_bitmap = (word_index == col("_word")) & (getbit("_bits", bit_index) == 1)
    return join_aggregated(
        select_keyed_texts(docs).join(broadcast(bitmap), in_bitmap, "left_semi"),
        selected,
        DOC_KEY,
    )


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
    size_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks based on the estimated byte size of ``size_column``."""
    for batch in batches:
        for block_slice in batch_slices(
            _estimate_byte_sizes(batch[size_column]), block_bytes
        ):
            yield batch[block_slice]


def map_blocks(
    docs: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Map each block of ``docs``, sized by its ``text`` column, to any number of output rows."""
    _limit_arrow_batch_size(docs.sparkSession)
    return docs.mapInArrow(lambda batches: map(function, iter_blocks(batches)), schema)


def block_udf(
    function: Callable[..., pa.Array], return_type: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` on blocks sized by its first argument."""
    _limit_arrow_batch_size(SparkSession.active())

    def apply_in_blocks(*columns):
        slices = batch_slices(_estimate_byte_sizes(columns[0]), block_bytes)
        return pa.concat_arrays(
            [function(*(column[rows] for column in columns)) for rows in slices]
        )

    return arrow_udf(apply_in_blocks, return_type)


def aggregate_arrays(
    docs: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    n_cells: int,
) -> np.ndarray:
    """Aggregate ``docs`` into an array of ``n_cells``; ``accumulate`` adds each block in place.

    Per-partition arrays are summed in a shuffle, so the driver collects only one array regardless
    of the number of partitions.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape)
        for block in iter_blocks(batches):
            accumulate(acc.reshape(-1)[:n_cells], block)
        yield from _to_cell_batches(
            {row: acc[row] for row in np.flatnonzero(acc.any(axis=1))}
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, values in zip(batch["row"].to_pylist(), _cells_to_numpy(batch)):
                totals[row] = totals.get(row, 0) + values
        yield from _to_cell_batches(totals)

    _limit_arrow_batch_size(docs.sparkSession)
    shape = (-(-n_cells // CELLS_PER_ROW), CELLS_PER_ROW)
    schema = "row bigint, cells array<double>"
    merged = (
        docs.mapInArrow(aggregate_partition, schema)
        .repartition("row")
        .mapInArrow(merge_partials, schema)
    )
    total = np.zeros(shape)
    for batch in merged.toArrow().to_batches():
        total[batch["row"].to_numpy()] = _cells_to_numpy(batch)
    return total.reshape(-1)[:n_cells]


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, together with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(cloudpickle.dumps(model)))


def checkpoint_to_storage(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, removing its shuffle files to free disk."""
    conf = df.sparkSession.conf
    if conf.get(SHUFFLE_CLEANUP_SETTING) == "true":
        return materialise(df, folder)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialise(df, folder)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, "false")


def deterministic_rand(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return pmod(xxhash64(*columns), lit(1 << 40)) / (1 << 40)


class _PickleByValue:
    """Unpickles as the wrapped object. A plain broadcast would pickle its class by reference."""

    def __init__(self, pickled: bytes):
        self.pickled = pickled

    def __reduce__(self):
        return cloudpickle.loads, (self.pickled,)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. Spark's default assumes short rows."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(4 * BLOCK_BYTES))


def _estimate_byte_sizes(column: pa.Array) -> np.ndarray:
    """Estimate the bytes needed to process each text or list of ids."""
    is_list = pa.types.is_list(column.type)
    lengths = pc.list_value_length(column) if is_list else pc.binary_length(column)
    return lengths.fill_null(0).to_numpy().astype(np.int64) * (4 if is_list else 1) + 64


def _to_cell_batches(rows: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    row_ids = list(rows)
    for batch_slice in batch_slices(
        np.full(len(row_ids), 8 * CELLS_PER_ROW), BLOCK_BYTES
    ):
        values = np.concatenate([rows[row_id] for row_id in row_ids[batch_slice]])
        cells = to_lists(values, np.arange(0, len(values) + 1, CELLS_PER_ROW))
        yield pa.record_batch(
            {"row": pa.array(row_ids[batch_slice], pa.int64()), "cells": cells}
        )


def _cells_to_numpy(batch: pa.RecordBatch) -> np.ndarray:
    return batch["cells"].flatten().to_numpy().reshape(-1, CELLS_PER_ROW)
