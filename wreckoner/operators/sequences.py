"""Ordered window calculations that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from wreckoner.operators.keyed import union_by_name
from wreckoner.operators.skew import has_hot_key
from wreckoner.sources.scratch import materialise


def sequence_rows(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    hot_keys: DataFrame | None,
    flag: Column | None = None,
) -> DataFrame:
    """Sort each key's rows ascending by ``order``, which must have no ties, and add:

    - ``position``: the 1-based row number;
    - ``flagged_before``: the number of preceding rows that satisfy the ``flag`` condition;
    - ``previous`` and ``next``: the lag and lead of the ``order`` columns, null at either end.

    A window sends all rows of a key to one task, so rows with ``hot_keys``, as returned by
    :func:`wreckoner.operators.skew.find_hot_keys`, are range-partitioned across tasks instead.
    """
    flag = lit(False) if flag is None else flag
    if hot_keys is None:
        return _sequence_within_groups(df, key, order, flag)
    regular_df, hot_df = (
        df.join(hot_keys, has_hot_key(key), how) for how in ("left_anti", "left_semi")
    )
    return union_by_name(
        [
            _sequence_within_groups(regular_df, key, order, flag),
            _sequence_across_partitions(hot_df, key, order, flag),
        ]
    )


def _sequence_within_groups(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], flag: Column
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {
            "position": row_number().over(window).cast("bigint"),
            "flagged_before": count_if(flag).over(preceding_window),
            "previous": lag(struct(*order)).over(window),
            "next": lead(struct(*order)).over(window),
        }
    )


def _sequence_across_partitions(
    df: DataFrame, key: Sequence[str], order: Sequence[str], flag: Column
) -> DataFrame:
    """Range-partition the rows evenly and evaluate the windows within each partition.

    Only the first and last key of a partition can span other partitions. The offsets and boundary
    values therefore take at most one row per hot key plus one per partition, and are broadcast.
    """
    partitioned_df = materialise(
        df.repartitionByRange(*key, *order).withColumn("_slice", spark_partition_id())
    ).withColumn("_key", struct(*key))
    window = Window.partitionBy("_key").orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = partitioned_df.groupBy("_key", "_slice").agg(
        F.sum(count("*")).over(preceding_window).alias("_rows"),
        F.sum(count_if(flag)).over(preceding_window).alias("_flagged"),
        lag(F.max(struct(*order))).over(window).alias("_previous"),
        lead(F.min(struct(*order))).over(window).alias("_next"),
    )
    local_sequence_df = _sequence_within_groups(
        partitioned_df, [*key, "_slice"], order, flag
    )
    return local_sequence_df.join(broadcast(offsets_df), ["_key", "_slice"]).select(
        *df.columns,
        (col("position") + zeroifnull("_rows")).alias("position"),
        (col("flagged_before") + zeroifnull("_flagged")).alias("flagged_before"),
        coalesce("previous", "_previous").alias("previous"),
        coalesce("next", "_next").alias("next"),
    )
