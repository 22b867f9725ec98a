"""Connected components by recursive graph contraction."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    xxhash64,
)

from wreckoner.operators.joins import join_salted
from wreckoner.sources.scratch import materialise, temporary_folder

EDGES_PER_TASK = 250_000
# Once every core has a task, task size grows by up to this factor before more tasks are added.
MAX_TASK_GROWTH = 16

# Pickle the task function by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_component(
    nodes: DataFrame,
    node: str,
    edges: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
    folder: str | None = None,
) -> DataFrame:
    """Add a ``component`` column holding the smallest node reachable from each row's ``node``.

    ``edges`` has two columns of the nodes' type. An isolated node is its own component.
    Intermediate tables are deleted; only the final labels are kept, under ``folder``.
    """
    components = _find_components(edges.toDF("a", "b"), edges_per_task, folder)
    return nodes.join(
        components.withColumnRenamed("node", node), node, "left"
    ).withColumn("component", coalesce("component", node))


def _find_components(
    edges: DataFrame, edges_per_task: int, folder: str | None, depth: int = 0
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has an edge.

    Each task merges a bounded partition of the edges into local components. A node that appears in
    several partitions links their components, and those links form a smaller graph that is solved
    recursively. A chain shrinks by a constant factor at each level, regardless of its length.
    """
    with temporary_folder(edges.sparkSession) as temp_dir:
        edges = materialise(edges.filter(col("a") != col("b")).distinct(), temp_dir)
        n_chunks = max(1, math.ceil(edges.count() / edges_per_task))
        parallelism = edges.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(min(n_chunks, parallelism), math.ceil(n_chunks / MAX_TASK_GROWTH))
        # Range partitioning on endpoint hashes co-locates adjacent edges but can still split a
        # high-degree node across partitions.
        hashes = [xxhash64(lit(depth), endpoint) for endpoint in ("a", "b")]
        local = edges.repartitionByRange(
            n_tasks, least(*hashes), greatest(*hashes)
        ).mapInArrow(_label_local_components, edges.toDF("node", "component").schema)
        if n_tasks == 1:
            return materialise(local, folder)
        # A node has at most one local component per task.
        merged = local.groupBy("node").agg(collect_set("component").alias("locals"))
        merged = materialise(merged, temp_dir)
        links = merged.select(
            array_min("locals").alias("a"), explode("locals").alias("b")
        )
        parents = merged.select("node", array_min("locals").alias("parent"))
        parent_labels = _find_components(links, edges_per_task, temp_dir, depth + 1)
        joined = join_salted(
            parents, parent_labels.toDF("parent", "component"), ["parent"], "left"
        )
        component = coalesce("component", "parent").alias("component")
        return materialise(joined.select("node", component), folder)


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node in a partition with the smallest node reachable within that partition."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.chunked_array(
        [batch[endpoint] for endpoint in ("a", "b") for batch in batches]
    )
    nodes = pc.unique(endpoints).sort()
    src, dst = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})
