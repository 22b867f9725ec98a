"""Detection of driver ZIP codes with more alcohol-related crashes than expected by chance.

Counts favour large ZIP codes and raw shares favour small ones. An empirical Bayes estimate shrinks
each share toward the global mean, more strongly when it is based on fewer crashes (Marshall,
"Mapping disease and mortality rates using empirical Bayes estimators", 1991).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from wreckoner.plans.details import compute_alcohol_crash_rates
from wreckoner.sources.scratch import materialise
from wreckoner.sources.tables import open_tables


def smooth_alcohol_shares(zip_rates: DataFrame) -> DataFrame:
    """Add each ZIP code's ``smoothed_share`` and its ``excess_crashes`` over the overall share."""
    zip_rates = materialise(zip_rates)
    crashes, share = col("crashes"), col("share")
    mean = F.sum("alcohol_crashes") / F.sum(crashes)
    variance = F.sum(crashes * share * share) / F.sum(crashes) - mean * mean
    excess_variance = greatest(variance - mean * (1 - mean) / avg(crashes), lit(0.0))
    prior = zip_rates.agg(
        struct(mean.alias("mean"), excess_variance.alias("variance"))
    ).scalar()

    prior_mean = col("prior.mean")
    prior_variance = col("prior.variance")
    weight = try_divide(
        prior_variance, prior_variance + prior_mean * (1 - prior_mean) / crashes
    )
    excess_share = zeroifnull(weight) * (share - prior_mean)
    return zip_rates.withColumn("prior", prior).select(
        *zip_rates.columns,
        (prior_mean + excess_share).alias("smoothed_share"),
        (crashes * excess_share).alias("excess_crashes"),
    )


def alcohol_zip_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate excess alcohol-related crashes per ZIP code, adjusting for size and noise."""
    return smooth_alcohol_shares(
        compute_alcohol_crash_rates(open_tables(spark, data_dir))
    )
