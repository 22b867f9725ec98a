"""Intermediate steps of the analyses, exposed as standalone extracts.

Use these to debug a result by inspecting its underlying rows and aggregates. Listings return
rows as stored, including duplicates; counts and sums use deduplicated records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, when

from wreckoner import labels
from wreckoner.functions import conditions as C
from wreckoner.functions.measures import casualties, damage_level, numeric_state
from wreckoner.operators.joins import join_salted, join_adaptive_skew
from wreckoner.operators.keyed import keys_without_match
from wreckoner.operators.ranking import filter_rank_range, ranking_order, top_k
from wreckoner.plans import analyses, marts
from wreckoner.schema import (
    CRASH_KEY,
    DAMAGE_COLUMNS,
    FACTOR_COLUMNS,
    PERSONS,
    UNIT_KEY,
    UNITS,
)
from wreckoner.sources.tables import open_tables

# Projections


def vehicle_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns that identify each unit's vehicle."""
    return open_tables(spark, data_dir).units.select(
        *UNIT_KEY, "vin", "veh_make_id", "veh_body_styl_id", "veh_color_id"
    )


def unit_damage_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's two damage ratings and the derived damage level."""
    units = open_tables(spark, data_dir).units.select(*UNIT_KEY, *DAMAGE_COLUMNS)
    return units.withColumn("damage_level", damage_level())


def unit_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's injury count, death count and their sum."""
    return open_tables(spark, data_dir).units.select(
        *UNIT_KEY, "tot_injry_cnt", "death_cnt", casualties().alias("casualties")
    )


def female_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag female persons with 1 and all others, including unknown genders, with 0."""
    return open_tables(spark, data_dir).persons.select(
        *UNIT_KEY, "prsn_gndr_id", when(C.is_female(), 1).otherwise(0).alias("female")
    )


def state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's licence state and its parsed numeric code, if any."""
    return open_tables(spark, data_dir).units.select(
        *UNIT_KEY, "veh_lic_state_id", numeric_state().alias("state_code")
    )


# Filters


def distinct_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the deduplicated unit records."""
    return open_tables(spark, data_dir).distinct.units


def injurious_hit_and_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hit-and-run units with a recorded colour and at least one injured occupant."""
    units = open_tables(spark, data_dir).units
    return units.filter(C.is_hit_and_run() & C.has_colour() & C.has_injuries()).select(
        *UNIT_KEY, "vin", "veh_color_id", "tot_injry_cnt"
    )


def unprotected_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unlicensed persons who died without a seat belt or without a deployed airbag."""
    persons = open_tables(spark, data_dir).persons
    is_unprotected = C.is_unbelted() | C.airbag_not_deployed()
    return persons.filter(
        C.was_killed() & is_unprotected & ~C.has_licence_class()
    ).select(*UNIT_KEY, "prsn_rest_id", "prsn_airbag_id", "drvr_lic_cls_id")


def two_wheeler_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the units that are two-wheelers."""
    units = open_tables(spark, data_dir).units
    return units.filter(C.is_two_wheeler()).select(*UNIT_KEY, "vin", "veh_body_styl_id")


def units_of_known_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the units whose body style is neither null nor a placeholder."""
    units = open_tables(spark, data_dir).units
    return units.filter(C.has_known_body_style()).select(*UNIT_KEY, "veh_body_styl_id")


def young_persons(
    spark: SparkSession, data_dir: str, youngest: int = 16, oldest: int = 24
) -> DataFrame:
    """List the persons within an inclusive age range."""
    persons = open_tables(spark, data_dir).persons
    return persons.filter(col("prsn_age").between(youngest, oldest)).select(
        *UNIT_KEY, "prsn_type_id", "prsn_age"
    )


def units_without_vin(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the units with a null VIN, which are excluded from all vehicle counts."""
    units = open_tables(spark, data_dir).units
    return units.filter(isnull("vin")).select(
        *UNIT_KEY, "veh_make_id", "veh_body_styl_id"
    )


def persons_with_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the persons with a non-null ZIP code."""
    persons = open_tables(spark, data_dir).persons
    return persons.dropna(subset="drvr_zip").select(*UNIT_KEY, "drvr_zip")


def alcohol_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the units with alcohol in any of their contributing factors."""
    units = open_tables(spark, data_dir).units
    return units.filter(C.involves_alcohol()).select(*UNIT_KEY, *FACTOR_COLUMNS)


def speeding_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the charges classified as speeding."""
    charges = open_tables(spark, data_dir).charges
    return charges.filter(C.is_speeding_charge()).select(*UNIT_KEY, "charge")


def units_by_cover(
    spark: SparkSession, data_dir: str, pattern: str = f"%{labels.INSURANCE}%"
) -> DataFrame:
    """Filter units by a LIKE pattern on financial responsibility type (insured by default)."""
    units = open_tables(spark, data_dir).units
    coverage_type = col("fin_resp_type_id")
    return units.filter(coverage_type.like(pattern)).select(*UNIT_KEY, coverage_type)


# Joins


def persons_with_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join person records to unit records on the unit key."""
    tables = open_tables(spark, data_dir)
    persons = tables.records(PERSONS, *UNIT_KEY, "prsn_type_id", "prsn_ethnicity_id")
    units = tables.records(UNITS, *UNIT_KEY, "vin", "veh_body_styl_id")
    return join_adaptive_skew(persons, units, UNIT_KEY)


def person_and_unit_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join persons to units and return both ``death_cnt`` columns under separate aliases."""
    tables = open_tables(spark, data_dir)
    persons = tables.records(PERSONS, *UNIT_KEY, "death_cnt").alias("person")
    units = tables.records(UNITS, *UNIT_KEY, "death_cnt").alias("unit")
    return join_adaptive_skew(persons, units, UNIT_KEY).select(
        *UNIT_KEY,
        col("person.death_cnt").alias("person_deaths"),
        col("unit.death_cnt").alias("unit_deaths"),
    )


def units_in_no_female_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the units and their licence states for crashes that involve no female."""
    tables = open_tables(spark, data_dir)
    units = tables.units.select(*UNIT_KEY, "veh_lic_state_id").distinct()
    no_female_crashes = keys_without_match(tables.persons, CRASH_KEY, C.is_female())
    return join_salted(units, no_female_crashes, CRASH_KEY, "left_semi")


def units_with_damage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every unit with its crash's damage record counts, or nulls if there are no records."""
    tables = open_tables(spark, data_dir)
    reports = tables.distinct.damages.groupBy("crash_id").agg(
        count("*").alias("damage_rows"),
        count_if(C.has_no_damaged_property()).alias("clear_rows"),
    )
    return join_salted(
        tables.units.select(*UNIT_KEY).distinct(), reports, CRASH_KEY, "left"
    )


def licensed_speeding_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the speeding charges against licensed persons, with person and vehicle details."""
    charges = marts.enrich_charges(open_tables(spark, data_dir))
    return charges.filter(C.is_speeding_charge() & C.has_driving_licence())


def top_speeding_make_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five makes from analysis 10 with the counts omitted from its output."""
    return analyses.rank_speeding_makes(open_tables(spark, data_dir))


# Aggregations


def first_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single unit and state to which each crash is attributed."""
    return analyses.get_crash_states(open_tables(spark, data_dir))


def crashes_without_female(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the crashes that have person rows, but none for a female."""
    return keys_without_match(
        open_tables(spark, data_dir).persons, CRASH_KEY, C.is_female()
    )


def units_per_make_and_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unit records by make and colour."""
    units = open_tables(spark, data_dir).records(UNITS, "veh_make_id", "veh_color_id")
    return units.groupBy("veh_make_id", "veh_color_id").agg(
        count("*").alias("unit_rows")
    )


def deaths_per_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum person death counts per crash; the sum is null if all counts are null."""
    persons = open_tables(spark, data_dir).records(PERSONS, "crash_id", "death_cnt")
    return persons.groupBy("crash_id").agg(F.sum("death_cnt").alias("deaths"))


def crashes_with_known_toll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the crashes with a non-null death count."""
    return deaths_per_crash(spark, data_dir).agg(count("deaths").alias("crashes"))


def multiple_death_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the crashes with more than one death."""
    return deaths_per_crash(spark, data_dir).filter(col("deaths") > 1)


def vehicle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct VINs."""
    return open_tables(spark, data_dir).units.agg(
        count_distinct("vin").alias("vehicles")
    )


def vehicles_per_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct VINs per make."""
    units = open_tables(spark, data_dir).units
    return units.groupBy("veh_make_id").agg(count_distinct("vin").alias("vehicles"))


# Rankings


def makes_by_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all makes by descending vehicle count, then by name."""
    return vehicles_per_make(spark, data_dir).orderBy(
        *ranking_order("vehicles", "veh_make_id")
    )


def commonest_colours(
    spark: SparkSession, data_dir: str, k: int = analyses.TOP_COLOURS
) -> DataFrame:
    """Return the top ``k`` colours by unit count."""
    colour_counts = analyses.units_per_colour(open_tables(spark, data_dir))
    return top_k(colour_counts, k, "unit_count", "veh_color_id")


def runner_up_states(
    spark: SparkSession, data_dir: str, first: int = 2, last: int = 5
) -> DataFrame:
    """Return the states ranked ``first`` through ``last`` by number of charged units."""
    state_counts = analyses.charged_units_per_state(open_tables(spark, data_dir))
    return filter_rank_range(
        state_counts, first, last, "unit_count", "veh_lic_state_id"
    )


def commonest_colour_per_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent colour for each make."""
    unit_counts = units_per_make_and_colour(spark, data_dir)
    return top_k(unit_counts, 1, "unit_rows", "veh_color_id", ["veh_make_id"]).drop(
        "place"
    )
