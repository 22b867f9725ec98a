"""Partition a corpus into size-balanced shards, co-locating linked documents where capacity allows.

Uses balanced label propagation (Ugander and Backstrom, 2013). Identical texts are first merged into
one node. In each round, linked nodes propose a move to the shard holding most of their edge weight,
and the highest-gain moves are accepted subject to shard capacity. Isolated nodes are assigned last
to balance the shard sizes.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    crc32,
    explode,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wreckoner.llm.tasks import checkpoint_to_storage
from wreckoner.operators.joins import join_aggregated, join_adaptive_skew
from wreckoner.sources.scratch import temporary_folder

# Move proposals are aggregated per shard pair and gain level, then collected to the driver.
MAX_SHARDS = 256
GAIN_LEVELS = 8
REQUEST_BUCKETS = 4096
# A node is heavy above this fraction of a shard, so each shard has fewer than
# 1 / HEAVY_NODE_FRACTION heavy nodes.
HEAVY_NODE_FRACTION = 1 / 128
PREFIX_SUM_BUCKETS = 1 << 14


def build_shared_line_links(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Link document ``a`` to ``b``, the lowest-id document containing each of its long lines.

    ``weight`` counts those lines. Linking only to the lowest id avoids a quadratic number of pairs
    for common lines. Documents with a null id have no links.
    """
    lines = (
        docs.select(
            col("doc_id").alias("a"), explode(split("text", "\n")).alias("line")
        )
        .filter(octet_length("line") >= min_bytes)
        .withColumn("line", xxhash64("line"))
    )
    with temporary_folder(docs.sparkSession) as temp_dir:
        lines = checkpoint_to_storage(lines, temp_dir)
        id_bounds = lines.groupBy("line").agg(
            F.min("a").alias("b"), F.max("a").alias("last")
        )
        pairs = join_adaptive_skew(
            lines, id_bounds.filter("b < last"), ["line"]
        ).filter("a != b")
        return checkpoint_to_storage(
            pairs.groupBy("a", "b").agg(count("*").alias("weight"))
        )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int,
    max_imbalance: float = 0.01,
    max_rounds: int = 6,
) -> DataFrame:
    """Assign every row a zero-based ``shard`` and a ``slot``, its zero-based index in that shard.

    ``links`` has document ids ``a`` and ``b`` and a positive ``weight``. A row's ``size`` is its
    text's UTF-8 byte length plus one, and ``text_crc32`` is a checksum for readers to verify. No
    move grows a shard beyond ``1 + max_imbalance`` times the mean shard size. Identical texts stay
    in one shard unless their total size exceeds that mean.
    """
    if not 0 < n_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_SHARDS}")
    text_hash = xxhash64(coalesce("text", lit(""))).alias("text")
    rows = docs.select("doc_id", *_size_and_checksum(), text_hash)
    with temporary_folder(docs.sparkSession) as temp_dir:
        rows = checkpoint_to_storage(rows, temp_dir)
        target_size = (rows.agg(F.sum("size")).first()[0] or 1) / n_shards
        rows = checkpoint_to_storage(_with_node_id(rows, target_size), temp_dir)
        edges = checkpoint_to_storage(_build_node_edges(rows, links), temp_dir)
        weighted_degrees = edges.groupBy("node").agg(F.sum("weight").alias("strength"))
        sizes = rows.groupBy("node").agg(F.sum("size").alias("size"))
        nodes = checkpoint_to_storage(
            join_aggregated(sizes, weighted_degrees, ["node"], "left"), temp_dir
        )
        is_heavy = col("size") > HEAVY_NODE_FRACTION * target_size
        has_edges = isnotnull("strength")

        assigned = _assign_heavy_nodes(nodes.filter(is_heavy), n_shards)
        assigned = checkpoint_to_storage(
            _assign_light_nodes(
                assigned, nodes.filter(~is_heavy & has_edges), n_shards
            ),
            temp_dir,
        )
        for round_number in range(max_rounds):
            proposals = checkpoint_to_storage(
                _propose_moves(assigned, edges, round_number, n_shards), temp_dir
            )
            accepted = _accept_moves(
                proposals,
                _collect_shard_loads(assigned, n_shards),
                target_size * (1 + max_imbalance),
            )
            if accepted is None:
                break
            reassigned = join_aggregated(
                assigned, accepted.select("node", "target"), ["node"], "left"
            )
            reassigned = reassigned.withColumn("shard", coalesce("target", "shard"))
            assigned = checkpoint_to_storage(reassigned.drop("target"), temp_dir)
        assigned = _assign_light_nodes(
            assigned, nodes.filter(~is_heavy & ~has_edges), n_shards
        )

        sharded = checkpoint_to_storage(
            join_adaptive_skew(rows, assigned.select("node", "shard"), ["node"]),
            temp_dir,
        )
        indexed = _with_prefix_sum(
            sharded, lit(1), ["doc_id", "text"], col("shard"), n_shards
        )
        return checkpoint_to_storage(
            indexed.select(
                "doc_id", "size", "text_crc32", "shard", col("before").alias("slot")
            )
        )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the texts to a new ``path`` as Parquet, partitioned by shard and sorted by slot.

    Large shards are written by multiple tasks.
    """
    join_key = struct("doc_id", "size", "text_crc32").alias("key")
    texts = (
        docs.select("doc_id", "text", *_size_and_checksum())
        .select(join_key, "text")
        .distinct()
    )
    rows = join_adaptive_skew(
        assignment.select(join_key, "shard", "slot"), texts, ["key"]
    )
    rows = rows.select("shard", "slot", "key.doc_id", "text").orderBy("shard", "slot")
    rows.write.partitionBy("shard").parquet(path)


def _size_and_checksum() -> list[Column]:
    text = coalesce("text", lit(""))
    size = octet_length(text).cast("bigint") + 1
    return [size.alias("size"), crc32(text).alias("text_crc32")]


def _with_node_id(rows: DataFrame, target_size: float) -> DataFrame:
    """Add one ``node`` id per distinct text, salting groups larger than a shard into light nodes."""
    total_size = F.sum("size")
    n_salts = when(
        total_size > target_size,
        ceil(2 * total_size / (HEAVY_NODE_FRACTION * target_size)),
    )
    # Safe to broadcast: there are fewer oversized groups than shards.
    oversized = rows.groupBy("text").agg(n_salts.alias("parts")).dropna()
    node_id = xxhash64("text", pmod(xxhash64("doc_id"), "parts"))
    return (
        rows.join(broadcast(oversized), "text", "left")
        .withColumn("node", node_id)
        .drop("parts")
    )


def _build_node_edges(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Return the total ``weight`` from each ``node`` to each ``neighbour``, in both directions."""

    def join_node_ids(links: DataFrame, endpoint: str) -> DataFrame:
        nodes = rows.select(
            col("doc_id").alias(endpoint), col("node").alias(f"node_{endpoint}")
        )
        return join_adaptive_skew(links, nodes.distinct(), [endpoint])

    def make_edge(source: str, target: str) -> Column:
        return struct(col(source).alias("node"), col(target).alias("neighbour"))

    return (
        reduce(join_node_ids, "ab", links.select("a", "b", "weight"))
        .filter("node_a != node_b AND weight > 0")
        .select(
            inline(array(make_edge("node_a", "node_b"), make_edge("node_b", "node_a"))),
            "weight",
        )
        .groupBy("node", "neighbour")
        .agg(F.sum("weight").alias("weight"))
    )


def _collect_shard_loads(assigned: DataFrame, n_shards: int) -> np.ndarray:
    loads = dict(assigned.groupBy("shard").agg(F.sum("size")).collect())
    return np.array([loads.get(shard, 0) for shard in range(n_shards)], np.int64)


def _assign_heavy_nodes(nodes: DataFrame, n_shards: int) -> DataFrame:
    """Greedily assign the few heavy nodes, largest first, to the least-loaded shard."""
    heavy_nodes = nodes.toArrow().sort_by(
        [("size", "descending"), ("node", "ascending")]
    )
    loads, shards = np.zeros(n_shards, np.int64), []
    for size in heavy_nodes["size"].to_pylist():
        shards.append(loads.argmin())
        loads[shards[-1]] += size
    return nodes.sparkSession.createDataFrame(
        heavy_nodes.append_column("shard", pa.array(shards, pa.int32()))
    )


def _assign_light_nodes(
    assigned: DataFrame, nodes: DataFrame, n_shards: int
) -> DataFrame:
    """Add light nodes, range-partitioning them by cumulative size to balance the shard loads."""
    loads = _collect_shard_loads(assigned, n_shards)
    total_size = nodes.agg(F.sum("size")).first()[0] or 0
    target_load = (
        (np.cumsum(np.sort(loads)) + total_size) / np.arange(1, n_shards + 1)
    ).min()
    boundaries = lit(np.cumsum(np.maximum(0, target_load - loads))[:-1].tolist()).cast(
        "array<double>"
    )
    midpoint = col("before") + col("size") / 2
    shard = F.size(F.filter(boundaries, lambda boundary: boundary <= midpoint)).alias(
        "shard"
    )
    with_offsets = _with_prefix_sum(nodes, col("size"), ["node"], lit(0), 1)
    return assigned.unionByName(with_offsets.select(*nodes.columns, shard))


def _with_prefix_sum(
    df: DataFrame, value: Column, keys: list[str], group: Column, n_groups: int
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` per group, in hashed ``keys`` order.

    Rows are summed within a fixed number of hash buckets, so only the bucket totals need a
    group-wide window.
    """
    bucket = pmod(xxhash64(*keys), lit(PREFIX_SUM_BUCKETS // n_groups))
    df = df.withColumns({"group": group, "bucket": bucket, "amount": value})

    def sum_preceding(window: WindowSpec) -> Column:
        return zeroifnull(
            F.sum("amount").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    bucket_offsets = (
        df.groupBy("group", "bucket")
        .agg(F.sum("amount").alias("amount"))
        .select(
            "group",
            "bucket",
            sum_preceding(Window.partitionBy("group").orderBy("bucket")).alias("start"),
        )
    )
    offset_in_bucket = sum_preceding(
        Window.partitionBy("group", "bucket").orderBy(*keys)
    )
    return df.join(broadcast(bucket_offsets), ["group", "bucket"]).withColumn(
        "before", col("start") + offset_in_bucket
    )


def _propose_moves(
    assigned: DataFrame, edges: DataFrame, round_number: int, n_shards: int
) -> DataFrame:
    """Return node moves that reduce the edge cut, each with a ``target`` shard and ``priority``.

    A node only moves to a shard with a higher-ranked neighbour, which prevents two neighbours from
    simply swapping shards.
    """
    tiebreaker = xxhash64("node", lit(round_number))
    rank = struct("strength", tiebreaker.alias("luck"))
    neighbours = assigned.select(
        col("node").alias("neighbour"), col("shard").alias("target"), rank.alias("rank")
    )
    shard_weights = (
        join_adaptive_skew(edges, neighbours, ["neighbour"])
        .groupBy("node", "target")
        .agg(F.sum("weight").alias("pull"), F.max("rank").alias("top"))
    )
    is_current_shard = col("target") == col("shard")
    candidates = (
        join_aggregated(shard_weights, assigned, ["node"])
        .groupBy("node", "size", "shard")
        .agg(
            F.max(
                when(
                    ~is_current_shard & (col("top") > rank),
                    struct("pull", "top", "target"),
                )
            ).alias("best"),
            zeroifnull(F.max(when(is_current_shard, col("pull")))).alias("hold"),
        )
    )
    gain = col("best.pull") - col("hold")
    n_buckets = max(1, REQUEST_BUCKETS // n_shards**2)
    gain_level = least(floor(log2(gain + 1)), lit(GAIN_LEVELS - 1))
    priority = gain_level * n_buckets + pmod(tiebreaker, lit(n_buckets))
    return candidates.filter(gain > 0).select(
        "node", "size", "shard", "best.target", priority.alias("priority")
    )


def _accept_moves(
    proposals: DataFrame, loads: np.ndarray, capacity: float
) -> DataFrame | None:
    """Return the proposals that fit within ``capacity``, or None. Outgoing moves free capacity."""
    bucket_keys = ["priority", "shard", "target"]
    totals = proposals.groupBy(*bucket_keys).agg(F.sum("size").alias("size")).toArrow()
    totals = totals.sort_by([(name, "ascending") for name in bucket_keys])
    sources, targets, sizes = (
        totals[name].to_numpy() for name in ("shard", "target", "size")
    )
    is_accepted = np.ones(len(sizes), bool)
    headroom = np.maximum(0, capacity - loads)
    while is_accepted.any():
        flows = [
            np.bincount(shards, sizes * is_accepted, len(loads))
            for shards in (targets, sources)
        ]
        excess = flows[0] - flows[1] - headroom
        if (excess <= 0).all():
            accepted_buckets = proposals.sparkSession.createDataFrame(
                totals.filter(is_accepted).select(bucket_keys)
            )
            return proposals.join(broadcast(accepted_buckets), bucket_keys, "left_semi")
        for shard in np.flatnonzero(excess > 0):
            incoming = np.flatnonzero(is_accepted & (targets == shard))
            is_accepted[
                incoming[
                    : np.searchsorted(np.cumsum(sizes[incoming]), excess[shard]) + 1
                ]
            ] = False
    return None
