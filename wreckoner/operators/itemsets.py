"""Frequent itemset mining for small baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bit_get,
    col,
    explode,
    lit,
    sequence,
    size,
    sort_array,
)

from wreckoner.sources.scratch import materialise


def frequent_itemsets(
    df: DataFrame, basket_col: str, weight_col: str, one_in: int
) -> DataFrame:
    """Return all non-empty itemsets with support of at least ``1 / one_in``, using exact counts.

    ``basket_col`` is an array of items, in which nulls and duplicates are ignored. ``weight_col``
    is the number of rows that each input row represents. Identical baskets are aggregated first,
    then each distinct basket is exploded into its subsets. This needs one pass over the data and
    no per-item tree, but is only suitable for baskets of up to about ten items.
    """
    items = sort_array(array_distinct(array_compact(basket_col)))
    baskets_df = materialise(
        df.groupBy(items.alias("basket")).agg(F.sum(weight_col).alias("count"))
    )
    total_rows = baskets_df.agg(F.sum("count")).scalar()
    masks = sequence(lit(1), F.pow(lit(2), size("basket")).cast("int") - 1)
    subset = F.filter("basket", lambda _, index: bit_get("mask", index) == 1)
    return (
        baskets_df.filter(size("basket") > 0)
        .withColumn("mask", explode(masks))
        .groupBy(subset.alias("items"))
        .agg(F.sum("count").alias("rows"))
        .filter(col("rows") * one_in >= total_rows)
        .withColumn("support", col("rows") / total_rows)
    )
