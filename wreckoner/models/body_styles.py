"""Vehicle body style prediction from VIN prefixes.

A VIN's first three characters identify the make, the first four a model family and the first eight
a model. Each model's style is chosen by a vote of its vehicles with a known style. The family's
style distribution is added as pseudo-counts, so that a data entry error in a model seen only once
or twice cannot outweigh it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, substring, when

from wreckoner.functions import conditions as C
from wreckoner.functions.measures import most_frequent
from wreckoner.operators.joins import join_salted
from wreckoner.operators.keyed import union_by_name
from wreckoner.schema import UNITS
from wreckoner.sources.scratch import materialise
from wreckoner.sources.tables import CrashTables, open_tables

FAMILY_CODE_LENGTH = 4
MODEL_CODE_LENGTH = 8
FAMILY_VOTES = 2
HELD_OUT_VINS = "[0-4]$"


def get_known_styles(tables: CrashTables) -> DataFrame:
    """Return each usable VIN with its most frequent known body style, or null if it has none."""
    style = when(C.has_known_body_style(), col("veh_body_styl_id"))
    return (
        tables.records(UNITS, "vin", style.alias("style"), where=C.has_usable_vin())
        .groupBy("vin", "style")
        .agg(count("style").alias("rows"))
        .groupBy("vin")
        .agg(most_frequent("style", "rows").alias("known_style"))
    )


def predict_body_styles(
    tables: CrashTables, holdout_pattern: str = HELD_OUT_VINS
) -> DataFrame:
    """Return a ``predicted_style`` for each usable VIN.

    VINs that match ``holdout_pattern`` are excluded from training. Vehicles from an unseen family
    fall back to the most frequent style overall.
    """
    vehicles = materialise(get_known_styles(tables)).withColumns(
        {
            "held_out": col("vin").rlike(holdout_pattern),
            "model": substring("vin", 1, MODEL_CODE_LENGTH),
        }
    )
    label = when(~col("held_out"), col("known_style"))
    style_counts = materialise(
        vehicles.groupBy("model", label.alias("style")).agg(count(label).alias("votes"))
    ).withColumn("family", substring("model", 1, FAMILY_CODE_LENGTH))
    votes = style_counts.dropna(subset="style")

    family_share = F.sum("votes") / F.sum(F.sum("votes")).over(
        Window.partitionBy("family")
    )
    family_prior = (
        votes.groupBy("family", "style")
        .agg((family_share * FAMILY_VOTES).alias("votes"))
        .join(style_counts.select("family", "model").distinct(), "family")
    )
    model_styles = materialise(
        union_by_name([votes, family_prior])
        .groupBy("model", "style")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("model")
        .agg(most_frequent("style", "votes").alias("style"))
    )
    global_votes = votes.groupBy("style").agg(F.sum("votes").alias("votes"))
    prediction = coalesce(
        "style", global_votes.agg(most_frequent("style", "votes")).scalar()
    )
    return join_salted(
        vehicles, model_styles, ["model"], "left", may_broadcast=True
    ).select("vin", "known_style", "held_out", prediction.alias("predicted_style"))


def body_style_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vehicle's body style to impute those recorded as unknown."""
    return predict_body_styles(open_tables(spark, data_dir))
