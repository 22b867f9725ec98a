"""A mergeable quantile sketch with bounded relative error, stored as DataFrame rows.

Values are counted in logarithmically spaced buckets (Masson, Rim and Lee, "DDSketch", 2019).
Sketches merge by adding their counts, so results are independent of row order and partitioning.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, isnotnull, lit, log, when

RELATIVE_ERROR = 0.01
GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values at or below this threshold go in bucket 0 and are estimated as zero.
ZERO_THRESHOLD = 1e-6


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count non-negative values per ``bucket``, grouped by ``keys``. Nulls are skipped."""
    log_value = log(greatest(col(value_col) / ZERO_THRESHOLD, lit(1.0))) / math.log(
        GROWTH
    )
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, ceil(log_value).alias("bucket"))
        .count()
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, to roll up finer-grained groups or combine multiple runs."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return the value ``count`` and one column per named quantile, grouped by ``keys``."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_center = F.pow(lit(GROWTH), "bucket") * (2 * ZERO_THRESHOLD / (GROWTH + 1))
    estimate = when(col("bucket") > 0, bucket_center).otherwise(0.0)
    quantiles = (
        F.min(when(col("reached") >= q, estimate)).alias(name)
        for name, q in levels.items()
    )
    with_cdf = sketches.withColumn("reached", cdf)
    return with_cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *quantiles)
