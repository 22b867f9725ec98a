"""A model of the probability that a unit has casualties, trained on earlier crashes.

The features describe the vehicle, its damage and its occupant protection. Crash id, ethnicity,
injury severity and all casualty counts are deliberately excluded.

All features are categorical, so units are aggregated by feature combination and the counts are used
as sample weights. The cost of an iteration is then independent of the number of units.
"""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    isnotnull,
    lit,
    trim,
    upper,
    when,
    year,
)

from wreckoner.functions import conditions as C
from wreckoner.functions.measures import any_row, damage_level, sum_or_zero, sum_where
from wreckoner.operators.keyed import union_by_name
from wreckoner.schema import UNIT_KEY
from wreckoner.sources.scratch import materialise, temporary_folder
from wreckoner.sources.tables import CrashTables, open_tables

FIRST_HELD_OUT_YEAR = 2023
# L2 penalty, relative to the loss summed over units. It shrinks rare categories towards no effect.
PENALTY_UNITS = 4.0
MAX_ITERATIONS = 500
NOT_RECORDED = -1

INPUTS = (
    "damage",
    "style",
    "make",
    "alcohol",
    "speed",
    "person",
    "airbag",
    "restraint",
)


def build_unit_features(tables: CrashTables, first_held_out_year: int) -> DataFrame:
    """Return one row per unit key with the ``hurt`` label, ``held_out`` flag and model features.

    Features are encoded as integers, since aggregating strings would force a sort aggregation.
    """

    def hash_category(col_name: str) -> Column:
        return when(isnotnull(col_name), F.hash(upper(trim(col_name))))

    units = tables.units.select(
        *UNIT_KEY,
        lit(True).alias("is_unit"),
        (C.has_injuries() | C.has_deaths()).alias("hurt"),
        "crash_ts",
        damage_level().alias("damage"),
        hash_category("veh_body_styl_id").alias("style"),
        hash_category("veh_make_id").alias("make"),
        C.involves_alcohol().cast("int").alias("alcohol"),
        C.involves_speed().cast("int").alias("speed"),
    )
    persons = tables.persons.select(
        *UNIT_KEY,
        hash_category("prsn_type_id").alias("person"),
        hash_category("prsn_airbag_id").alias("airbag"),
        hash_category("prsn_rest_id").alias("restraint"),
    )
    return (
        union_by_name([units, persons])
        .dropna(subset=UNIT_KEY)
        .groupBy(*UNIT_KEY)
        .agg(
            any_row("is_unit").alias("is_unit"),
            any_row("hurt").alias("hurt"),
            (year(F.min("crash_ts")) >= first_held_out_year).alias("held_out"),
            *(F.max(name).alias(name) for name in INPUTS),
        )
        .filter("is_unit")
        .drop("is_unit")
        .fillna({"held_out": False, "alcohol": 0, "speed": 0})
        .fillna(NOT_RECORDED)
    )


def fit_risk_model(train_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit a logistic regression on unit features and return a function that adds ``risk``.

    Each category gets a coefficient, and categories unseen in training have no effect. If the
    training set is empty, every risk is 0.5.
    """
    terms = array(*(concat(lit(f"{name}="), name) for name in INPUTS))
    with temporary_folder(train_df.sparkSession) as folder:
        counts = materialise(train_df.groupBy(*INPUTS, "hurt").count(), folder)
        n_groups, n_units, n_positive = counts.agg(
            count("*"), sum_or_zero("count"), sum_where("count", "hurt")
        ).first()
        if n_positive in (0, n_units):
            return lambda df: df.withColumn(
                "risk", lit(n_positive / n_units if n_units else 0.5)
            )
        counts = counts.withColumns(
            {"terms": terms, "label": col("hurt").cast("double")}
        )
        vocab_size = min(n_groups * len(INPUTS), 2**31 - 1)
        vectorizer = CountVectorizer(
            inputCol="terms", outputCol="features", vocabSize=vocab_size
        )
        encoder = vectorizer.fit(counts)
        model = LogisticRegression(
            weightCol="count",
            regParam=PENALTY_UNITS / n_units,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=1e-4,
        ).fit(encoder.transform(counts))
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise ArithmeticError(f"the fit did not converge in {MAX_ITERATIONS} steps")
        # The training summary references the session, which is not serialisable once it has been
        # used to observe metrics. Saving and reloading the model drops the summary.
        model.save(f"{folder}/model")
        model = LogisticRegressionModel.load(f"{folder}/model")
    risk = vector_to_array(col("probability"))[1]
    return lambda df: model.transform(
        encoder.transform(df.withColumn("terms", terms))
    ).withColumn("risk", risk)


def score_injury_risk(
    tables: CrashTables, first_held_out_year: int = FIRST_HELD_OUT_YEAR
) -> DataFrame:
    """Score each unit's ``risk`` with a model trained on units before ``first_held_out_year``."""
    units = materialise(build_unit_features(tables, first_held_out_year))
    with_risk = fit_risk_model(units.filter(~col("held_out")))
    return with_risk(units).select(*UNIT_KEY, "hurt", "held_out", "risk")


def injury_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each unit's probability of casualties, holding out units from 2023 onwards."""
    return score_injury_risk(open_tables(spark, data_dir))
