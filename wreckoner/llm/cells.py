"""Candidate grouping for similarity joins, without enumerating candidate pairs.

An item is indexed under some signatures and probes with those and a few more. Each indexed
signature has one item as its pivot, and all items that probe it are assigned to that pivot's
*cell*. Any two potentially similar items thus share a cell, while a group of near-duplicates
occupies only a few cells.

A cell of any size is searched in *tiles* of bounded weight. The first pass compares within blocks.
Only the members still unresolved then probe the other blocks of their cell, so a large group is
cheap if its members match each other, and is split into many small tasks if they do not.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    when,
    xxhash64,
)

from wreckoner.llm.ragged import run_offsets
from wreckoner.llm.tasks import iter_blocks, checkpoint_to_storage
from wreckoner.operators.joins import join_adaptive_skew

MEMBER_BITS = 56
MEMBER_MASK = (1 << MEMBER_BITS) - 1

# Takes a batch of complete tiles and the row offset of each tile in the batch.
TileSearch = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def find_candidate_cells(items: DataFrame) -> DataFrame:
    """Return one row per ``member`` of each ``cell`` that has at least two members.

    ``items`` has a ``member``, which is a hash of ``MEMBER_BITS`` bits, and an array of
    ``signatures`` of which the first ``n_indexed`` are indexed. A signature's pivot is the item
    that has it at the lowest array position.
    """
    indexed = items.select(
        "member",
        posexplode(F.slice("signatures", 1, "n_indexed")).alias("place", "signature"),
    )
    rank = shiftleft(least("place", lit(127)).cast("bigint"), MEMBER_BITS) + col(
        "member"
    )
    pivots = indexed.groupBy("signature").agg(
        F.min(rank).bitwiseAND(MEMBER_MASK).alias("cell")
    )
    probes = items.select("member", explode("signatures").alias("signature"))
    return (
        join_adaptive_skew(probes, pivots, ["signature"])
        .filter(col("member") != col("cell"))
        .select("cell", explode(array("member", "cell")).alias("member"))
        .distinct()
    )


def split_into_blocks(
    members: DataFrame,
    items: DataFrame,
    weight: Column,
    block_weight: int,
    checkpoint_dir: str | None,
) -> DataFrame:
    """Add each cell's number of ``blocks``, and each member's ``block`` and ``weight``."""
    weights = items.groupBy("member").agg(F.sum(weight).alias("weight"))
    members = join_adaptive_skew(members, weights, ["member"])
    joined = join_adaptive_skew(
        members, _parts_per_cell(members, block_weight, "blocks"), ["cell"]
    )
    return checkpoint_to_storage(
        joined.withColumn("block", pmod(xxhash64("cell", "member"), "blocks")),
        checkpoint_dir,
    )


def build_intra_block_tiles(assignments: DataFrame) -> DataFrame:
    """Build one ``tile`` per block, with ``probes`` and ``indexed`` set for every ``member``."""
    return assignments.select(
        "member", *_tile_columns(lit(-1), probes=True, indexed=True)
    )


def replicate_pivots(assignments: DataFrame) -> DataFrame:
    """Replicate each cell's pivot to all blocks of the cell, so that it can connect them."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    block_ids = when(col("member") == col("cell"), all_blocks).otherwise(array("block"))
    return assignments.withColumn("block", explode(block_ids))


def build_cross_block_tiles(
    assignments: DataFrame, unresolved: DataFrame, block_weight: int
) -> DataFrame:
    """Build tiles where ``unresolved`` rows of ``assignments`` probe their cells' other blocks."""
    waves = _parts_per_cell(unresolved, block_weight, "waves")
    index_side = join_adaptive_skew(assignments, waves, ["cell"]).withColumn(
        "wave", _explode_range("waves")
    )
    probe_side = (
        join_adaptive_skew(
            unresolved.withColumnRenamed("block", "home"), waves, ["cell"]
        )
        .withColumn("block", _explode_range("blocks"))
        .filter(col("block") != col("home"))
        .withColumn("wave", pmod(xxhash64("member"), "waves"))
    )
    return index_side.select(
        "member", *_tile_columns(col("wave"), probes=False, indexed=True)
    ).union(
        probe_side.select(
            "member", *_tile_columns(col("wave"), probes=True, indexed=False)
        )
    )


def search_tiles(
    tiles: DataFrame,
    items: DataFrame,
    search_fn: TileSearch,
    schema: str,
    payload: str = "text",
) -> DataFrame:
    """Join ``tiles`` to ``items`` by member and run ``search_fn`` on batches of complete tiles."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for block in iter_blocks(batches, payload):
            rows = pa.concat_batches([*buffer, block])
            offsets = run_offsets(rows["tile"].to_numpy())[:-1]
            if offsets[-1]:
                yield search_fn(rows[: offsets[-1]], offsets)
            buffer = [rows[offsets[-1] :]]
        for rows in buffer:
            yield search_fn(rows, np.array([0, len(rows)]))

    tile_items = join_adaptive_skew(tiles, items, ["member"]).repartition("tile")
    return tile_items.sortWithinPartitions("tile").mapInArrow(search_partition, schema)


def _parts_per_cell(
    members: DataFrame, block_weight: int, output_col: str
) -> DataFrame:
    return members.groupBy("cell").agg(
        ceil(F.sum("weight") / block_weight).alias(output_col)
    )


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _tile_columns(wave: Column, probes: bool, indexed: bool) -> list[Column]:
    tile = xxhash64("cell", "block", wave).alias("tile")
    return [
        col("cell"),
        tile,
        lit(probes).alias("probes"),
        lit(indexed).alias("indexed"),
    ]
