"""Detect and handle hot keys, which have too many rows for a single task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, ceil, col, desc, least, lit, struct

ROWS_PER_SHARE = 50_000
SAMPLED_PER_SHARE = 100
MAX_HOT_KEYS = 10_000
MAX_SHARES = 100_000


def find_hot_keys(
    df: DataFrame, key: Sequence[str], rows_per_share: int = ROWS_PER_SHARE
) -> DataFrame | None:
    """Return each ``_hot_key`` above about ``rows_per_share`` rows and its split count, ``_shares``.

    Returns None if there are no hot keys. Counts are estimated from a sample; they only affect
    partitioning, never results. The list is collected eagerly, so all consumers see the same keys
    even if tasks are retried. It has a broadcast hint, as it is capped at the ``MAX_HOT_KEYS``
    largest keys; a key beyond the cap holds less than ``1 / MAX_HOT_KEYS`` of the rows.
    """
    fraction = min(1.0, SAMPLED_PER_SHARE / rows_per_share)
    num_splits = least(
        ceil(col("count") / (rows_per_share * fraction)), lit(MAX_SHARES)
    )
    hot_keys = (
        df.select(struct(*key).alias("_hot_key"))
        .sample(fraction, seed=0)
        .groupBy("_hot_key")
        .count()
        .filter(num_splits > 1)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .select("_hot_key", num_splits.alias("_shares"))
    )
    arrow_table = hot_keys.toArrow()
    if not arrow_table.num_rows:
        return None
    return broadcast(df.sparkSession.createDataFrame(arrow_table, hot_keys.schema))


def has_hot_key(key: Sequence[str]) -> Column:
    """Return the join condition for the hot keys. Comparing structs makes it null-safe."""
    return struct(*key) == col("_hot_key")


def summarise_by_key(
    df: DataFrame,
    key: Sequence[str],
    summarise: Callable[[DataFrame], DataFrame],
    rows_per_task: int,
) -> DataFrame:
    """Compute ``summarise(df)`` with skew handling. All its groupings and joins must include ``key``.

    All steps reuse one shuffle on the key. Spark would size partitions by compressed bytes,
    regardless of group count; here the number of partitions scales with the row count. Hot keys
    are shuffled at each step instead, to distribute their rows. ``df`` is read several times.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(df.count() / rows_per_task))
    hot_keys = find_hot_keys(df, key)
    if hot_keys is None:
        return summarise(df.repartition(num_partitions, *key))
    regular_df, hot_df = (
        df.join(hot_keys, has_hot_key(key), how) for how in ("left_anti", "left_semi")
    )
    return summarise(regular_df.repartition(num_partitions, *key)).union(
        summarise(hot_df)
    )
