"""Adjusted odds ratios for driver fatality risk factors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from wreckoner.functions import conditions as C
from wreckoner.functions.measures import sum_where
from wreckoner.models.newton import minimise, sigmoid
from wreckoner.operators.joins import count_join_pairs
from wreckoner.schema import PERSONS, UNIT_KEY, UNITS
from wreckoner.sources.tables import CrashTables, open_tables

UNIT_TERMS = {
    "alcohol": C.involves_alcohol,
    "speed": C.involves_speed,
    "two_wheeler": C.is_two_wheeler,
}
PERSON_TERMS = {
    "unbelted": C.is_unbelted,
    "no_airbag": C.airbag_not_deployed,
    "male": C.is_male,
}
TERMS = (*UNIT_TERMS, *PERSON_TERMS)

_SCHEMA = pa.schema(
    {"term": pa.string(), "drivers": pa.int64(), "odds_ratio": pa.float64()}
)


def count_outcomes(tables: CrashTables) -> DataFrame:
    """Count drivers and deaths for each observed combination of model terms."""
    units = tables.fingerprinted(
        UNITS,
        *UNIT_KEY,
        *(predicate().alias(term) for term, predicate in UNIT_TERMS.items()),
    )
    drivers = tables.fingerprinted(
        PERSONS,
        *UNIT_KEY,
        *(predicate().alias(term) for term, predicate in PERSON_TERMS.items()),
        C.was_killed().alias("died"),
        where=C.is_driver() & isnotnull("death_cnt"),
    )
    return (
        count_join_pairs(units, drivers, UNIT_KEY)
        .fillna(False)
        .groupBy(*TERMS)
        .agg(
            F.sum("pairs").alias("drivers"), sum_where("pairs", "died").alias("deaths")
        )
    )


def fit_fatality_odds(tables: CrashTables, l2_penalty: float = 1.0) -> DataFrame:
    """Fit a logistic regression and return its odds ratios.

    The result is empty unless some drivers died and some survived. The loss adds ``l2_penalty / 2``
    times the squared coefficients, excluding the intercept. Six binary terms have 64 combinations,
    so a single pass collects the sufficient statistics in at most 64 rows.
    """
    spark = tables.units.sparkSession
    counts = np.array(count_outcomes(tables).collect(), dtype=np.int64).reshape(
        -1, len(TERMS) + 2
    )
    drivers, deaths = counts[:, -2], counts[:, -1]
    if not 0 < deaths.sum() < drivers.sum():
        return spark.createDataFrame(_SCHEMA.empty_table())
    design = np.column_stack([counts[:, :-2], np.ones_like(drivers)])
    penalties = np.array([l2_penalty] * len(TERMS) + [0.0])

    def compute_derivatives(coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        risk = sigmoid(design @ coefficients)
        gradient = design.T @ (drivers * risk - deaths) + penalties * coefficients
        hessian = (design.T * (drivers * risk * (1 - risk))) @ design + np.diag(
            penalties
        )
        return gradient, hessian

    odds_ratios = np.exp(minimise(compute_derivatives, len(penalties)))
    columns = [[*TERMS, "intercept"], design.T @ drivers, odds_ratios]
    return spark.createDataFrame(pa.table(columns, schema=_SCHEMA))


def fatality_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of alcohol, speed, belts, airbags, gender and two-wheelers on death."""
    return fit_fatality_odds(open_tables(spark, data_dir))
