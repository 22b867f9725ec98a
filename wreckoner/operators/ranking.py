"""Rankings over aggregated totals with one row per label.

All rankings use the same sort order, so results do not depend on partitioning: measure descending
with nulls last, then label ascending with nulls first. ``by`` lists the columns that partition
the totals into separate rankings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    struct,
)


def ranking_order(measure_col: str, label_col: str) -> list[Column]:
    """Return the sort keys shared by all rankings."""
    return [desc_nulls_last(measure_col), asc_nulls_first(label_col)]


def ranking_window(
    measure_col: str, label_col: str, by: Sequence[str] = ()
) -> WindowSpec:
    """Return a window partitioned on ``by`` and sorted with the highest measure first."""
    return Window.partitionBy(*by).orderBy(*ranking_order(measure_col, label_col))


def with_rank(
    df: DataFrame, measure_col: str, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each label's 1-based rank as ``place``.

    Each ranking is sorted in a single task, so labels must have low cardinality, such as makes or
    states. For free text, use :func:`top_k` or :func:`with_tied_rank`.
    """
    return df.withColumn(
        "place", row_number().over(ranking_window(measure_col, label_col, by))
    )


def top_k(
    df: DataFrame, k: int, measure_col: str, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` labels with their ``place``. Each task emits only its local top ``k``."""
    if not by:
        df = df.orderBy(*ranking_order(measure_col, label_col)).limit(k)
    return with_rank(df, measure_col, label_col, by).filter(col("place") <= k)


def filter_rank_range(
    df: DataFrame,
    min_rank: int,
    max_rank: int,
    measure_col: str,
    label_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the labels whose ``place`` is between ``min_rank`` and ``max_rank``, inclusive."""
    return top_k(df, max_rank, measure_col, label_col, by).filter(
        col("place") >= min_rank
    )


def filter_by_top_k_lists(
    df: DataFrame, top_k_df: DataFrame, by: Sequence[str], **columns: str
) -> DataFrame:
    """Keep rows where each of ``columns`` matches a ``label`` in the list named by its keyword.

    ``top_k_df`` holds top-k rankings identified by ``list_name``, so it is small enough to
    broadcast, and all joins reuse one broadcast. A null label can be ranked but matches no row.
    """
    entries_df = top_k_df.dropna(subset="label").select(
        struct("list_name", "label", *by).alias("_entry")
    )
    for list_name, column in columns.items():
        join_key = struct(
            lit(list_name).alias("list_name"), col(column).alias("label"), *by
        )
        df = df.join(broadcast(entries_df), join_key == col("_entry"), "left_semi")
    return df


def with_tied_rank(df: DataFrame, count_col: str) -> DataFrame:
    """Add ``place`` as in SQL ``RANK``: one plus the number of labels with a higher count.

    This scales to any number of labels, since only the distinct counts are sorted and broadcast.
    Counts that sum to n have at most sqrt(2n) distinct positive values.
    """
    preceding_window = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    num_higher_labels = coalesce(F.sum("_labels").over(preceding_window), lit(0))
    ranks_df = (
        df.groupBy(count_col)
        .agg(count("*").alias("_labels"))
        .select(count_col, (num_higher_labels + 1).cast("int").alias("place"))
    )
    return df.join(broadcast(ranks_df), count_col).select(*df.columns, "place")
