"""Aggregations that reduce a DataFrame to one row per key.

These are plain aggregations, which Spark partially aggregates before the shuffle, so a hot key
costs no more than any other.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the ``key`` and ``order`` columns of each key's first row, ascending with nulls last.

    Every returned non-key column is part of the sort key, so the result is deterministic.
    """
    sort_key = []
    for name in order:
        sort_key += [isnull(name).alias(f"_no_{name}"), name]
    first_df = df.groupBy(*key).agg(F.min(struct(*sort_key)).alias("_first"))
    return first_df.select(*key, *(f"_first.{name}" for name in order))


def keys_without_match(
    df: DataFrame, key: Sequence[str], condition: Column
) -> DataFrame:
    """Return the keys in ``df`` for which no row satisfies ``condition``."""
    match_counts_df = df.groupBy(*key).agg(count_if(condition).alias("_matches"))
    return match_counts_df.filter(col("_matches") == 0).select(*key)


def intersect_keys(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct keys without nulls found in both DataFrames, using a single shuffle."""
    tagged_df = union_by_name(
        df.select(*key, lit(side).alias("_side"))
        for side, df in enumerate([left, right])
    )
    keys_df = (
        tagged_df.dropna()
        .groupBy(*key)
        .agg((F.min("_side") < F.max("_side")).alias("_both"))
    )
    return keys_df.filter("_both").select(*key)


def pivot_two_row_groups(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return keys with exactly two rows, pivoting ``columns`` into ``lower`` and ``higher``."""
    row_struct = struct(*columns)
    groups_df = df.groupBy(*key).agg(
        count("*").alias("_rows"),
        F.min(row_struct).alias("lower"),
        F.max(row_struct).alias("higher"),
    )
    return groups_df.filter(col("_rows") == 2).drop("_rows")


def flag_keys(df: DataFrame, key: Sequence[str], flag_col: str) -> DataFrame:
    """Return the distinct keys with ``flag_col`` set to true, to mark matches in a left join."""
    return df.select(*key).distinct().withColumn(flag_col, lit(True))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
