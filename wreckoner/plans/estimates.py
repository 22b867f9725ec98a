"""Sketch-based estimates with a bounded shuffle size per group, regardless of cardinality."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    substring_index,
    theta_sketch_agg,
    theta_sketch_estimate,
    to_date,
    when,
    xxhash64,
)

from wreckoner.functions import conditions as C
from wreckoner.functions.measures import report_delay
from wreckoner.schema import UNITS
from wreckoner.sources.files import publish
from wreckoner.sources.tables import CrashTables, open_tables

# 2^14 entries give a standard error of 0.8%, so 5% is more than six standard errors.
SKETCH_LOG_SIZE = 14
QUANTILE_ACCURACY = 2_000
DELAY_PERCENTILES = (50, 90, 99)


def estimate_vehicles_per_make(tables: CrashTables) -> DataFrame:
    """Estimate distinct VINs per make for all units, two-wheelers and hit-and-runs, within 5%.

    Theta sketches are exact at low cardinality and do not depend on row order.
    """

    def estimate_distinct_vins(condition: Column) -> Column:
        vin_hash = when(condition, _hash_for_sketch("vin"))
        return theta_sketch_estimate(theta_sketch_agg(vin_hash, SKETCH_LOG_SIZE))

    return tables.units.groupBy("veh_make_id").agg(
        estimate_distinct_vins(lit(True)).alias("vehicles"),
        estimate_distinct_vins(C.is_two_wheeler()).alias("two_wheelers"),
        estimate_distinct_vins(C.is_hit_and_run()).alias("hit_and_run_vehicles"),
    )


def build_monthly_sketches(tables: CrashTables) -> DataFrame:
    """Build HyperLogLog sketches (about 16 kB each) of VINs and crash IDs per calendar month."""
    month = date_format(to_date("crash_ts"), "yyyy-MM").alias("month")
    return (
        tables.units.dropna(subset="crash_ts")
        .groupBy(month)
        .agg(
            hll_sketch_agg(_hash_for_sketch("vin"), SKETCH_LOG_SIZE).alias("vehicles"),
            hll_sketch_agg("crash_id", SKETCH_LOG_SIZE).alias("crashes"),
        )
    )


def roll_up_months(sketches: DataFrame) -> DataFrame:
    """Merge sketches into monthly, yearly and overall vehicle and crash estimates, within 5%."""
    periods = array("month", substring_index("month", "-", 1), lit("all"))
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("vehicles", "crashes")
    ]
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(*estimates)
    )


def estimate_frequent_charges(
    tables: CrashTables, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Estimate counts for charge texts that make up at least ``min_share`` of all charges.

    Texts with a share below ``min_share - tolerance`` are never returned. The error in each count
    is at most ``tolerance / 2`` times the total number of charges.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("the error must be positive and smaller than the share")
    share_threshold = min_share - tolerance / 2
    # The sketch overcounts by less than 4 / max_items of the total row count.
    max_items = math.ceil(8 / tolerance)
    k = min(max_items, math.ceil(1 / (min_share - tolerance)))
    top_charges = call_function("approx_top_k", col("charge"), lit(k), lit(max_items))
    return (
        tables.distinct.charges.dropna(subset="charge")
        .agg(top_charges.alias("commonest"), count("*").alias("all_rows"))
        .select(inline("commonest"), "all_rows")
        .filter(col("count") >= col("all_rows") * share_threshold)
        .select(col("item").alias("charge"), col("count").alias("charge_rows"))
    )


def estimate_report_delays(tables: CrashTables) -> DataFrame:
    """Estimate crash-to-report delay percentiles in seconds per state, within 0.05% rank error."""
    probabilities = [percentile / 100 for percentile in DELAY_PERCENTILES]
    delay_seconds = report_delay().cast("bigint")
    quantiles = percentile_approx("seconds", probabilities, QUANTILE_ACCURACY)
    return (
        tables.records(UNITS, "veh_lic_state_id", delay_seconds.alias("seconds"))
        .dropna(subset="seconds")
        .groupBy("veh_lic_state_id")
        .agg(
            count("*").alias("unit_rows"),
            *(
                quantiles[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(DELAY_PERCENTILES)
            ),
        )
    )


def _hash_for_sketch(text: str) -> Column:
    """Hash non-null strings, because sketches would otherwise skip empty strings like nulls."""
    return when(isnotnull(text), xxhash64(text))


# Entry points


def approx_vehicle_rollup(
    spark: SparkSession, data_dir: str, sketch_path: str | None = None
) -> DataFrame:
    """Store monthly sketches and roll them up into vehicle and crash estimates per period."""
    return roll_up_months(
        publish(build_monthly_sketches(open_tables(spark, data_dir)), sketch_path)
    )


def approx_vehicles_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles, two-wheelers and hit-and-run vehicles per make in one pass."""
    return estimate_vehicles_per_make(open_tables(spark, data_dir))


def approx_frequent_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent values in the high-cardinality charge column."""
    return estimate_frequent_charges(open_tables(spark, data_dir))


def approx_report_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting delays per state to help determine when a period's data is complete."""
    return estimate_report_delays(open_tables(spark, data_dir))
