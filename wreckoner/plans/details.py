"""Detail tables underlying the report's ten analyses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    try_divide,
    when,
    zeroifnull,
)

from wreckoner import labels
from wreckoner.functions import conditions as C
from wreckoner.functions.measures import any_row, casualties, sum_where
from wreckoner.operators.joins import (
    count_join_pairs,
    join_aggregated,
    join_adaptive_skew,
    semi_join,
)
from wreckoner.operators.keyed import flag_keys
from wreckoner.operators.ranking import ranking_window, with_rank
from wreckoner.plans import analyses
from wreckoner.schema import CRASH_KEY, PERSONS, UNIT_KEY, UNITS
from wreckoner.sources.tables import CrashTables, open_tables


def list_male_fatality_crashes(
    tables: CrashTables, threshold: int = analyses.MALE_DEATH_THRESHOLD
) -> DataFrame:
    """Return death counts by gender for crashes with more than ``threshold`` male deaths."""
    killed = C.was_killed()
    male_deaths = count_if(killed & C.is_male())
    female_deaths = count_if(killed & C.is_female())
    return (
        tables.records(PERSONS, "crash_id", "prsn_gndr_id", "death_cnt")
        .groupBy("crash_id")
        .agg(
            male_deaths.alias("males_killed"),
            female_deaths.alias("females_killed"),
            (count_if(killed) - male_deaths - female_deaths).alias("others_killed"),
            count("*").alias("person_rows"),
        )
        .filter(col("males_killed") > threshold)
    )


def list_two_wheelers(tables: CrashTables) -> DataFrame:
    """Count total crashes and crashes with a charge for each two-wheeler VIN."""
    two_wheelers = tables.units.filter(C.is_two_wheeler()).dropna(subset="vin")
    charged_units = flag_keys(tables.charges, UNIT_KEY, "booked")
    return (
        join_adaptive_skew(two_wheelers, charged_units, UNIT_KEY, "left")
        .groupBy("vin", "crash_id")
        .agg(
            any_row(col("veh_body_styl_id") == labels.POLICE_MOTORCYCLE).alias(
                "police"
            ),
            any_row("booked").alias("booked"),
        )
        .groupBy("vin")
        .agg(
            count("crash_id").alias("crashes"),
            any_row("police").alias("police"),
            count_if("booked").alias("booked_crashes"),
        )
    )


def compute_airbag_fatality_rates(tables: CrashTables) -> DataFrame:
    """Compute the fatality rate of car drivers by make and airbag status."""
    died = C.was_killed().alias("died")
    drivers = tables.fingerprinted(
        PERSONS, *UNIT_KEY, "prsn_airbag_id", died, where=C.is_driver()
    )
    cars = tables.fingerprinted(UNITS, *UNIT_KEY, "veh_make_id", where=C.is_car())
    return (
        count_join_pairs(cars, drivers, UNIT_KEY)
        .groupBy("veh_make_id", "prsn_airbag_id")
        .agg(
            F.sum("pairs").alias("drivers"), sum_where("pairs", "died").alias("killed")
        )
        .withColumn("death_rate", col("killed") / col("drivers"))
    )


def list_hit_and_runs(tables: CrashTables) -> DataFrame:
    """Return each hit-and-run unit with its driver's licence status and its charge count."""
    cases = (
        tables.units.filter(C.is_hit_and_run())
        .dropna(subset=UNIT_KEY)
        .groupBy(*UNIT_KEY)
        .agg(F.min("vin").alias("vin"))
    )
    status = when(any_row(C.has_licence_class()), "licensed").otherwise("not_licensed")
    drivers = (
        tables.persons.filter(C.is_driver())
        .groupBy(*UNIT_KEY)
        .agg(status.alias("driver_status"))
    )
    charges = tables.distinct.charges.groupBy(*UNIT_KEY).agg(
        count("*").alias("charge_rows")
    )
    for unit_summary in (drivers, charges):
        cases = join_aggregated(cases, unit_summary, UNIT_KEY, "left")
    return cases.fillna({"driver_status": "unknown", "charge_rows": 0})


def compute_no_female_crash_rates(tables: CrashTables) -> DataFrame:
    """Compute the count and share of crashes whose person rows include no female, per state."""
    genders = tables.persons.groupBy("crash_id").agg(
        (~any_row(C.is_female())).alias("no_female")
    )
    return (
        join_aggregated(analyses.get_crash_states(tables), genders, CRASH_KEY)
        .groupBy("veh_lic_state_id")
        .agg(
            count("*").alias("crashes"),
            count_if("no_female").alias("no_female_crashes"),
        )
        .withColumn("share", col("no_female_crashes") / col("crashes"))
    )


def rank_all_makes(tables: CrashTables) -> DataFrame:
    """Rank all makes by injuries plus deaths, with the cumulative share at each rank."""
    window = ranking_window("casualties", "veh_make_id")
    total = F.sum(zeroifnull("casualties"))
    running_total = total.over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    grand_total = total.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    make_totals = (
        tables.records(UNITS, "veh_make_id", casualties().alias("casualties"))
        .groupBy("veh_make_id")
        .agg(count("*").alias("unit_rows"), F.sum("casualties").alias("casualties"))
    )
    ranked_makes = with_rank(make_totals, "casualties", "veh_make_id")
    return ranked_makes.withColumn(
        "running_share", try_divide(running_total, grand_total)
    )


def compute_ethnicity_shares(tables: CrashTables) -> DataFrame:
    """Compute each ethnic group's count, share and rank within each body style."""
    style_total = F.sum("persons").over(Window.partitionBy("veh_body_styl_id"))
    shares = analyses.persons_per_style_and_ethnicity(tables).withColumn(
        "share", col("persons") / style_total
    )
    return with_rank(shares, "persons", "prsn_ethnicity_id", ["veh_body_styl_id"])


def compute_alcohol_crash_rates(tables: CrashTables) -> DataFrame:
    """Compute alcohol-related and total car crash counts, and their ratio, per driver ZIP code."""
    car_occupants = semi_join(
        tables.persons.dropna(subset="drvr_zip"),
        tables.units.filter(C.is_car()),
        UNIT_KEY,
    )
    return (
        car_occupants.groupBy("drvr_zip")
        .agg(count_distinct("crash_id").alias("crashes"))
        .join(analyses.alcohol_crashes_per_zip(tables), "drvr_zip", "left")
        .fillna({"alcohol_crashes": 0})
        .withColumn("share", col("alcohol_crashes") / col("crashes"))
    )


def list_severe_insured_crashes(
    tables: CrashTables, min_damage_level: int = labels.SEVERE_DAMAGE_LEVEL
) -> DataFrame:
    """Return crashes with a severely damaged insured car and evidence of no property damage.

    ``evidence`` is ``no_rows`` if the crash has no damage records, ``clear`` if none of its
    records reports damaged property, or ``mixed`` if only some do.
    """
    crashes = (
        analyses.severely_damaged_insured_cars(tables, min_damage_level)
        .dropna(subset="crash_id")
        .groupBy("crash_id")
        .agg(count_distinct("unit_nbr").alias("severe_units"))
    )
    damage_flags = tables.damages.groupBy("crash_id").agg(
        bool_or(C.has_no_damaged_property()).alias("any_clear"),
        bool_and(C.has_no_damaged_property()).alias("all_clear"),
    )
    evidence = (
        when(isnull("any_clear"), "no_rows")
        .when(col("all_clear"), "clear")
        .when(col("any_clear"), "mixed")
    )
    return (
        join_aggregated(crashes, damage_flags, CRASH_KEY, "left")
        .select("crash_id", "severe_units", evidence.alias("evidence"))
        .dropna(subset="evidence")
    )


def list_top_states_and_colours(
    tables: CrashTables,
    top_states: int = analyses.TOP_STATES,
    top_colours: int = analyses.TOP_COLOURS,
) -> DataFrame:
    """Return the top states by charged units and the top colours, labelled by ``list_name``."""
    ranks = analyses.rank_states_and_colours(
        tables, top_states=top_states, top_colours=top_colours
    )
    return ranks.select("list_name", "place", "label", "unit_count")


def rank_all_speeding_makes(tables: CrashTables) -> DataFrame:
    """Rank all makes by speeding units with licensed drivers in the top states and colours."""
    return with_rank(
        analyses.speeding_units_per_make(tables), "unit_count", "veh_make_id"
    )


# Entry points


def male_deaths_by_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the crashes counted in analysis 1."""
    return list_male_fatality_crashes(open_tables(spark, data_dir))


def two_wheeler_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the two-wheelers counted in analysis 2."""
    return list_two_wheelers(open_tables(spark, data_dir))


def airbag_fatality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deaths from analysis 3 as driver fatality rates by make and airbag status."""
    return compute_airbag_fatality_rates(open_tables(spark, data_dir))


def hit_and_run_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all hit-and-run units; analysis 4 counts only those with a licensed driver."""
    return list_hit_and_runs(open_tables(spark, data_dir))


def no_female_crashes_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis 5 metrics for every state."""
    return compute_no_female_crash_rates(open_tables(spark, data_dir))


def make_casualty_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ranking from which analysis 6 selects three makes."""
    return rank_all_makes(open_tables(spark, data_dir))


def ethnicity_shares_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full distribution from which analysis 7 selects the top ethnic groups."""
    return compute_ethnicity_shares(open_tables(spark, data_dir))


def alcohol_crashes_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis 8 metrics for every ZIP code."""
    return compute_alcohol_crash_rates(open_tables(spark, data_dir))


def severe_insured_crash_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the crashes counted in analysis 9."""
    return list_severe_insured_crashes(open_tables(spark, data_dir))


def top_states_and_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the states and colours that analysis 10 filters on."""
    return list_top_states_and_colours(open_tables(spark, data_dir))


def speeding_make_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ranking from which analysis 10 selects the top five makes."""
    return rank_all_speeding_makes(open_tables(spark, data_dir))
