"""Anomaly scoring for unit records, to flag implausible feature combinations for manual review.

A rare feature value is not anomalous in itself, but two common values that rarely co-occur are,
such as a death in an undamaged car. For each pair of related features, the surprisal of two values
is log2(expected count / observed count), where the expected count assumes independence.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    isnotnull,
    lit,
    log2,
    struct,
    trim,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from wreckoner import labels
from wreckoner.functions import conditions as C
from wreckoner.functions.measures import age_band, casualties, damage_level
from wreckoner.operators.joins import join_adaptive_skew
from wreckoner.schema import UNIT_KEY, UNITS
from wreckoner.sources.scratch import materialise, temporary_folder
from wreckoner.sources.tables import CrashTables, open_tables

RELATED_TRAITS = (
    ("make", "style"),
    ("style", "person"),
    ("style", "airbag"),
    ("style", "restraint"),
    ("damage", "airbag"),
    ("damage", "outcome"),
    ("outcome", "severity"),
    ("severity", "person_deaths"),
    ("person", "licence"),
    ("age", "licence"),
)
RECORD_COLUMNS = (*UNIT_KEY, "vin", "report_ts")


def extract_record_features(tables: CrashTables) -> DataFrame:
    """Return unit records with a ``unit`` struct of key and features; unknown values are null."""
    outcome = (
        when(C.has_deaths(), "DEATH")
        .when(C.has_injuries(), "INJURY")
        .when(casualties() == 0, "NO CASUALTY")
    )
    unit = struct(
        *UNIT_KEY,
        _known_label("veh_make_id").alias("make"),
        _known_label("veh_body_styl_id").alias("style"),
        damage_level().cast("string").alias("damage"),
        outcome.alias("outcome"),
    )
    return tables.records(UNITS, *RECORD_COLUMNS, unit.alias("unit"))


def join_person_features(records: DataFrame, tables: CrashTables) -> DataFrame:
    """Left join each distinct ``unit`` and its features to the distinct person features.

    Both sides are deduplicated first to limit join fan-out on duplicate keys.
    """
    persons = tables.persons.select(
        *UNIT_KEY,
        _known_label("prsn_type_id").alias("person"),
        _known_label("prsn_airbag_id").alias("airbag"),
        _known_label("prsn_rest_id").alias("restraint"),
        _known_label("prsn_injry_sev_id").alias("severity"),
        _known_label("drvr_lic_cls_id").alias("licence"),
        col("death_cnt").cast("string").alias("person_deaths"),
        age_band().cast("string").alias("age"),
    )
    units = records.select("unit").distinct().select("unit", "unit.*")
    return join_adaptive_skew(units, persons.distinct(), UNIT_KEY, "left")


def compute_pair_surprisal(records: DataFrame) -> DataFrame:
    """Return each value pair (``mix``) that is rarer than expected and its surprisal (``bits``)."""

    def marginal_count(*partition_cols: str) -> Column:
        return F.sum("count").over(Window.partitionBy("mix.pair", *partition_cols))

    # Add-one smoothing keeps a single record with two rare values from looking anomalous.
    expected = (
        marginal_count("mix.one") / marginal_count() * marginal_count("mix.other")
    )
    return (
        records.select(explode(array(*_feature_pairs())).alias("mix"))
        .filter(isnotnull("mix.one") & isnotnull("mix.other"))
        .groupBy("mix")
        .count()
        .select("mix", log2((expected + 1) / (col("count") + 1)).alias("bits"))
        .filter(col("bits") > 0)
    )


def score_records(tables: CrashTables) -> DataFrame:
    """Return unit records with total surprisal as ``score`` and its top contributor as ``reason``.

    A unit with multiple person rows gets the highest of their scores.
    """
    records = materialise(extract_record_features(tables))
    with temporary_folder(records.sparkSession) as folder:
        scored = _score_features(
            materialise(join_person_features(records, tables), folder), folder
        )
        max_scores = scored.groupBy("unit").agg(
            F.max(struct("score", "reason")).alias("worst")
        )
        max_scores = materialise(max_scores)
    return join_adaptive_skew(records, max_scores, ["unit"]).select(
        *RECORD_COLUMNS, "worst.*"
    )


def _score_features(records: DataFrame, folder: str) -> DataFrame:
    # Feature values come from code lists, so this table is small enough for Spark to broadcast.
    surprisals = compute_pair_surprisal(records).select(
        xxhash64("mix").alias("mix"), "bits"
    )
    surprisals = materialise(surprisals, folder)
    reasons = {}
    for pair_id, (left, right) in enumerate(RELATED_TRAITS):
        both_known = isnotnull(left) & isnotnull(right)
        join_condition = when(both_known, xxhash64(lit(pair_id), left, right)) == col(
            "mix"
        )
        bits_col = f"bits_{pair_id}"
        records = records.join(
            surprisals.toDF("mix", bits_col), join_condition, "left"
        ).drop("mix")
        reasons[bits_col] = concat(lit(f"{left}="), left, lit(f" with {right}="), right)
    max_bits = greatest(*reasons)
    reason = coalesce(
        *(when(col(name) == max_bits, text) for name, text in reasons.items())
    )
    score = sum(map(zeroifnull, reasons))
    return records.select("unit", score.alias("score"), reason.alias("reason"))


def _known_label(col_name: str) -> Column:
    value = upper(trim(col_name))
    return when(~value.isin(labels.UNKNOWN, labels.NOT_REPORTED), value)


def _feature_pairs() -> list[Column]:
    return [
        struct(
            lit(index).alias("pair"), col(left).alias("one"), col(right).alias("other")
        )
        for index, (left, right) in enumerate(RELATED_TRAITS)
    ]


def unusual_unit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each unit record for inconsistent vehicle, damage, casualty and person features."""
    return score_records(open_tables(spark, data_dir))
