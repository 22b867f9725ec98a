"""Occupant protection ratings for vehicle makes, estimated from pairwise comparisons.

Each comparison (contest) is a crash between two units of different known makes in which only one,
the loser, had casualties. Ratings are Bradley-Terry strengths: a make rated r beats one rated s
with probability r / (r + s). As a prior, each make gets one win and one loss against a baseline
rated 1, which fixes the scale and keeps the rating of an undefeated make finite.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnotnull, when

from wreckoner.functions import conditions as C
from wreckoner.functions.measures import casualties, sum_where
from wreckoner.models.newton import minimise_lbfgs, sigmoid
from wreckoner.operators.keyed import pivot_two_row_groups
from wreckoner.schema import CRASH_KEY, UNITS
from wreckoner.sources.scratch import materialise, temporary_folder
from wreckoner.sources.tables import CrashTables, open_tables

# Relative convergence tolerance between each make's expected and observed wins.
TOLERANCE = 1e-11


def count_pairwise_outcomes(tables: CrashTables) -> DataFrame:
    """Count the ``contests`` for each ``winner`` and ``loser`` pair."""
    units = tables.records(
        UNITS,
        "crash_id",
        casualties().alias("casualties"),
        when(C.has_known_make(), col("veh_make_id")).alias("make"),
        where=isnotnull("crash_id"),
    )
    return (
        pivot_two_row_groups(units, CRASH_KEY, ["casualties", "make"])
        .filter((col("lower.casualties") == 0) & (col("higher.casualties") > 0))
        .filter(col("lower.make") != col("higher.make"))
        .groupBy(col("lower.make").alias("winner"), col("higher.make").alias("loser"))
        .agg(count("*").alias("contests"))
    )


def fit_make_ratings(tables: CrashTables) -> DataFrame:
    """Return the contest count, win count and fitted rating of each make that has a contest.

    Make pairs stay distributed and are aggregated once per iteration. Only the model itself, one
    parameter per make, is held in driver memory.
    """
    spark = tables.units.sparkSession
    is_winner = col("veh_make_id") == col("winner")

    def aggregate_by_make(pairs: DataFrame, *aggregations: Column) -> pa.Table:
        exploded = pairs.withColumn("veh_make_id", explode(array("winner", "loser")))
        return (
            exploded.groupBy("veh_make_id")
            .agg(*aggregations)
            .toArrow()
            .sort_by("veh_make_id")
        )

    def compute_derivatives(log_ratings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient (expected minus observed wins per make) and the Hessian diagonal."""
        ratings = spark.createDataFrame(
            pa.table([makes[0], np.exp(log_ratings)], ["make", "r"])
        )
        pairs = counts.join(ratings.toDF("winner", "r"), "winner")
        pairs = pairs.join(ratings.toDF("loser", "s"), "loser")
        p_loss = col("s") / (col("r") + col("s"))
        sums = aggregate_by_make(
            pairs,
            F.sum(when(is_winner, -p_loss).otherwise(p_loss) * col("contests")).alias(
                "excess"
            ),
            F.sum(p_loss * (1 - p_loss) * col("contests")).alias("slope"),
        )
        p_beats_baseline = sigmoid(log_ratings)
        return (
            sums["excess"].to_numpy() + 2 * p_beats_baseline - 1,
            sums["slope"].to_numpy() + 2 * p_beats_baseline * (1 - p_beats_baseline),
        )

    with temporary_folder(spark) as folder:
        counts = materialise(count_pairwise_outcomes(tables), folder)
        makes = aggregate_by_make(
            counts,
            F.sum("contests").alias("contests"),
            sum_where("contests", is_winner).alias("wins"),
        )
        params = minimise_lbfgs(
            compute_derivatives, TOLERANCE * (makes["wins"].to_numpy() + 1)
        )
    return spark.createDataFrame(makes.append_column("rating", [np.exp(params)]))


def make_protection_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate vehicle makes using two-unit crashes in which only one unit had casualties."""
    return fit_make_ratings(open_tables(spark, data_dir))
