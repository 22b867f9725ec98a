"""Nowcasting of monthly unit counts, adjusted for late-arriving reports.

Reporting delays leave recent months undercounted. The chain-ladder method corrects for this by
estimating, from older months, what share of the reports known after d months arrived in month d.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    product,
    sequence,
    to_date,
    try_divide,
)

from wreckoner.functions.measures import crash_month, month_number, sum_where
from wreckoner.schema import UNITS
from wreckoner.sources.scratch import materialise
from wreckoner.sources.tables import CrashTables, open_tables

# Months below this share of the average monthly count are assumed to contain only misdated records.
STRAY_SHARE = 0.1


def nowcast_units(tables: CrashTables, as_of: date | None = None) -> DataFrame:
    """Return reported and expected units per crash month, as of the end of month ``as_of``.

    The cutoff defaults to the latest month with crashes, ignoring months that have very few records
    or fall after the latest report. Reports after the cutoff are excluded from the estimate and
    returned as ``later_units`` for backtesting.
    """
    month = crash_month().alias("crash_month")
    # A report dated before its crash is treated as having zero delay.
    delay = greatest(month_number("report_ts") - month_number("crash_ts"), lit(0))
    has_timestamps = isnotnull("crash_ts") & isnotnull("report_ts")
    records = tables.records(
        UNITS, month, delay.alias("delay"), "report_ts", where=has_timestamps
    )
    # Aggregating to one row per month and delay bounds the row count by the date range.
    aggregations = count("*").alias("count"), F.max("report_ts").alias("report_ts")
    cells = materialise(records.groupBy("crash_month", "delay").agg(*aggregations))
    cutoff_month = lit(as_of or _get_last_reported_month(cells)).cast("date")
    cells = cells.withColumn(
        "age", month_number(cutoff_month) - month_number("crash_month")
    )

    is_reported = col("delay") <= col("age")
    monthly_counts = cells.groupBy("crash_month", "age").agg(
        sum_where("count", is_reported).alias("reported_units"),
        sum_where("count", ~is_reported).alias("later_units"),
    )
    return (
        monthly_counts.filter(col("age") >= 0)
        .join(_estimate_completeness(cells.filter(is_reported)), "age", "left")
        .withColumn("expected_units", try_divide("reported_units", "completeness"))
        .drop("age")
    )


def _get_last_reported_month(cells: DataFrame) -> date | None:
    monthly_counts = cells.groupBy("crash_month").agg(F.sum("count").alias("units"))
    is_reported = col("crash_month") <= cells.agg(to_date(F.max("report_ts"))).scalar()
    has_enough_units = (
        col("units") >= STRAY_SHARE * monthly_counts.agg(avg("units")).scalar()
    )
    return (
        monthly_counts.filter(is_reported & has_enough_units)
        .agg(F.max("crash_month"))
        .first()[0]
    )


def _estimate_completeness(reported_cells: DataFrame) -> DataFrame:
    """Estimate the share of a month's reports received by each ``age`` in months."""
    earlier_share = sum_where("count", col("delay") < col("age")) / F.sum("count")
    window = Window.orderBy(desc("age")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        reported_cells.withColumn("age", explode(sequence("delay", "age")))
        .groupBy("age")
        .agg(
            coalesce(product(earlier_share).over(window), lit(1.0)).alias(
                "completeness"
            )
        )
    )


def late_report_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the final unit counts for months whose reports are still arriving."""
    return nowcast_units(open_tables(spark, data_dir))
