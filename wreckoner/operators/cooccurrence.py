"""Detection of item pairs that co-occur in multiple groups, without enumerating each group's pairs.

Two items that share two groups form a 4-cycle in the bipartite membership graph. Each cycle is
found by following wedges (two-edge paths) from its highest-degree node (Chiba and Nishizeki,
"Arboricity and subgraph listing algorithms", 1985). A very large group has a higher degree than its
members, so wedges start from it but do not pass through it, and its cost is linear, not quadratic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, greatest, least, struct

from wreckoner.operators.joins import join_salted, join_adaptive_skew, semi_join
from wreckoner.operators.keyed import union_by_name
from wreckoner.sources.scratch import materialise


def find_repeated_cooccurrences(df: DataFrame, item: str, group: str) -> DataFrame:
    """Return one row per ``group`` shared by ``item_a`` < ``item_b``, for pairs sharing several."""
    edges = (
        df.select(col(item).alias("item"), col(group).alias("group"))
        .dropna()
        .distinct()
    )
    edges = materialise(
        join_adaptive_skew(edges, _candidate_node_degrees(edges, "item"), ["item"])
    )
    edges = materialise(
        join_salted(edges, _candidate_node_degrees(edges, "group"), ["group"])
    )
    item_outranks_group = col("item_degree") >= col("group_degree")

    pairs_from_items = _find_four_cycle_wedges(
        edges, "item", "group", item_outranks_group
    ).select(
        least("top", "far").alias("item_a"),
        greatest("top", "far").alias("item_b"),
        col("middle").alias(group),
    )
    # Items in the same two groups all co-occur twice, so every such pair belongs in the result.
    group_wedges = materialise(
        _find_four_cycle_wedges(edges, "group", "item", ~item_outranks_group)
    )
    left, right = (
        group_wedges.withColumnRenamed("middle", name) for name in ("item_a", "item_b")
    )
    pairs_from_groups = (
        join_adaptive_skew(left, right, ["top", "far"])
        .filter(col("item_a") < col("item_b"))
        .select("item_a", "item_b", explode(array("top", "far")).alias(group))
    )
    return union_by_name([pairs_from_items, pairs_from_groups]).distinct()


def _candidate_node_degrees(edges: DataFrame, node_col: str) -> DataFrame:
    """Return the degrees of ``node_col`` nodes, dropping those with too few edges for a 4-cycle."""
    degree_col = f"{node_col}_degree"
    return (
        edges.groupBy(node_col)
        .agg(count("*").alias(degree_col))
        .filter(col(degree_col) > 1)
    )


def _find_four_cycle_wedges(
    edges: DataFrame, end: str, middle: str, is_start: Column
) -> DataFrame:
    """Return wedges ``top`` -> ``middle`` -> ``far`` that share both endpoints with another."""

    def select_edges(df: DataFrame, alias: str) -> DataFrame:
        return df.select(middle, struct(f"{end}_degree", end)).toDF("middle", alias)

    wedges = (
        join_adaptive_skew(
            select_edges(edges, "far"),
            select_edges(edges.filter(is_start), "top"),
            ["middle"],
        )
        .filter(col("far") < col("top"))
        .select(col("top")[end].alias("top"), col("far")[end].alias("far"), "middle")
    )
    cycle_endpoints = wedges.groupBy("top", "far").count().filter(col("count") > 1)
    return semi_join(wedges, cycle_endpoints, ["top", "far"])
