"""Equi-joins between two large tables whose join keys may be skewed.

Null keys never match. By default, Spark broadcasts a side that it estimates to be small, and
estimates based on compressed file size can let tens of millions of keys qualify. These joins
therefore hint a sort-merge join. ``may_broadcast`` defers to Spark's broadcast threshold instead,
and is intended for a heavily filtered right side.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    isnull,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import LongType

from wreckoner.operators.repeats import FINGERPRINT_COLUMNS, deduplicate_by_fingerprint
from wreckoner.operators.skew import ROWS_PER_SHARE, find_hot_keys, has_hot_key


def join_aggregated(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    may_broadcast: bool = False,
) -> DataFrame:
    """Join DataFrames with few rows per key. A side grouped by the join key is not reshuffled."""
    return left.join(right if may_broadcast else right.hint("merge"), list(on), how)


def join_adaptive_skew(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    may_broadcast: bool = False,
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split skewed partitions.

    AQE only splits joins that have a dedicated shuffle, and an aggregation or a second join on
    the same key would reuse it. Joining on a derived key prevents that reuse. This needs no extra
    pass over the data, so it suits keys that are usually evenly distributed.
    """
    first_key = on[0]
    if all(side.schema[first_key].dataType == LongType() for side in (left, right)):
        # Bitwise NOT adds no data to the shuffle and still lets Spark use its fastest sort.
        inverted_key = {first_key: bitwise_not(first_key)}
        left, right = left.withColumns(inverted_key), right.withColumns(inverted_key)
        return join_aggregated(
            left, right, on, how, may_broadcast=may_broadcast
        ).withColumns(inverted_key)
    key_hash = F.hash(col(first_key).cast("string"))
    left, right = left.withColumn("_route", key_hash), right.withColumn(
        "_route", key_hash
    )
    joined_df = join_aggregated(
        left, right, [*on, "_route"], how, may_broadcast=may_broadcast
    )
    return joined_df.drop("_route")


def semi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], *, may_broadcast: bool = False
) -> DataFrame:
    """Return each row of ``left`` whose key is in ``right`` once, regardless of match count."""
    keys_df = right.select(*on).distinct()
    return join_adaptive_skew(
        left, keys_df, on, "left_semi", may_broadcast=may_broadcast
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    may_broadcast: bool = False,
    rows_per_salt: int = ROWS_PER_SHARE,
) -> DataFrame:
    """Join with salting on a key known to be skewed in ``df``; ``lookup_df`` has few rows per key.

    A key with more than ``rows_per_salt`` rows is spread over as many salts as it needs, and its
    lookup rows are replicated to each. The salt is a hash of the row, so it is deterministic
    across task retries. Exact duplicates share a salt and are left for AQE to split.
    """
    hot_keys = find_hot_keys(df, on, rows_per_salt)
    return join_salted_with_hot_keys(
        df, lookup_df, on, hot_keys, how, may_broadcast=may_broadcast
    )


def join_salted_with_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    hot_keys: DataFrame | None,
    how: str = "inner",
    *,
    may_broadcast: bool = False,
) -> DataFrame:
    """Join like :func:`join_salted`, with precomputed ``hot_keys`` to avoid recomputing ``df``."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be of type {how!r}")
    if hot_keys is None:
        return join_adaptive_skew(df, lookup_df, on, how, may_broadcast=may_broadcast)
    num_salts = coalesce("_shares", lit(1))
    salted_df = df.join(hot_keys, has_hot_key(on), "left").select(
        df["*"], pmod(xxhash64("*"), num_salts).alias("_salt")
    )
    replicated_df = lookup_df.join(hot_keys, has_hot_key(on), "left").select(
        lookup_df["*"], explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    joined_df = join_aggregated(
        salted_df, replicated_df, [*on, "_salt"], how, may_broadcast=may_broadcast
    )
    return joined_df.drop("_salt")


def count_join_pairs(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    rows_per_task: int = ROWS_PER_SHARE,
) -> DataFrame:
    """Return the distinct rows of the inner join, with the count of each in ``pairs``.

    Each side is pre-aggregated by its columns and the counts are multiplied, which avoids row
    explosion on many-to-many keys. Apart from the join key, pass only flag and label columns.
    Rows with a fingerprint are counted once per fingerprint.

    Deduplication, counting and the join share one shuffle and one sort per side. A hot key with
    more than about ``rows_per_task`` rows is shuffled at each step instead, which distributes it
    across all tasks.
    """
    sides = [side.dropna(subset=on) for side in (left, right)]
    hot_keys = find_hot_keys(
        sides[0].select(*on).union(sides[1].select(*on)), on, rows_per_task
    )
    if hot_keys is None:
        return _multiply_counts(*(_count_by_sorting(side, on) for side in sides), on)
    regular_counts = (
        _count_by_sorting(s.join(hot_keys, has_hot_key(on), "left_anti"), on)
        for s in sides
    )
    hot_counts = (
        _count_by_grouping(s.join(hot_keys, has_hot_key(on), "left_semi"))
        for s in sides
    )
    return _multiply_counts(*regular_counts, on).union(
        _multiply_counts(*hot_counts, on)
    )


def _count_by_sorting(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Count identical rows in the join's sort order. Grouping would add four hash tables."""
    fingerprint_cols = [name for name in FINGERPRINT_COLUMNS if name in df.columns]
    label_cols = [name for name in df.columns if name not in (*on, *fingerprint_cols)]
    window = Window.partitionBy(*on, *label_cols).orderBy(*(fingerprint_cols or on))
    running_count = (
        (dense_rank() if fingerprint_cols else row_number()).over(window).cast("bigint")
    )
    next_key = lead(on[0]).over(window)
    counted_df = df.repartition(*on).withColumns(
        {"_rows": running_count, "_next": next_key}
    )
    return counted_df.filter(isnull("_next")).drop("_next", *fingerprint_cols)


def _count_by_grouping(df: DataFrame) -> DataFrame:
    df = deduplicate_by_fingerprint(df)
    return df.groupBy(*df.columns).agg(count("*").alias("_rows"))


def _multiply_counts(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    return (
        join_aggregated(left, right.withColumnRenamed("_rows", "_partners"), on)
        .withColumn("pairs", col("_rows") * col("_partners"))
        .drop("_rows", "_partners")
    )
