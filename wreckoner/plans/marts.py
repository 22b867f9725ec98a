"""Denormalised data marts for downstream teams, at crash, unit and charge grain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_set, lit, sort_array, to_date

from wreckoner import labels
from wreckoner.functions import conditions as C
from wreckoner.functions.measures import any_row, casualties, sum_or_zero
from wreckoner.operators.joins import join_aggregated, join_adaptive_skew
from wreckoner.operators.keyed import first_per_key, union_by_name
from wreckoner.schema import COUNT_COLUMNS, PERSONS, UNIT_KEY, UNITS
from wreckoner.sources.files import publish
from wreckoner.sources.tables import CrashTables, open_tables

NO_LICENCE_CONDITION = (labels.NONE, labels.UNKNOWN, labels.UNLICENSED)


def summarise_crashes(tables: CrashTables) -> DataFrame:
    """Return one row of totals and flags for each crash ID found in any input table.

    The tables are unioned rather than joined to avoid join fan-out.
    """
    units = tables.units.groupBy(*UNIT_KEY).agg(
        F.min("crash_ts").alias("crash_ts"),
        any_row(C.is_hit_and_run()).alias("hit_and_run"),
        any_row(C.involves_alcohol()).alias("alcohol"),
    )
    has_nonzero_count = C.any_column(COUNT_COLUMNS, lambda count: count != 0)
    casualty_counts = tables.records(
        UNITS, "crash_id", *COUNT_COLUMNS, where=has_nonzero_count
    )
    persons = tables.records(
        PERSONS, "crash_id", lit(True).alias("is_person"), C.is_female().alias("female")
    )
    charges = tables.distinct.charges.select(
        "crash_id",
        lit(True).alias("is_charge"),
        C.is_speeding_charge().alias("speeding"),
    )
    damages = tables.damages.select(
        "crash_id", (~C.has_no_damaged_property()).alias("property")
    )
    return (
        union_by_name([units, casualty_counts, persons, charges, damages])
        .dropna(subset="crash_id")
        .groupBy("crash_id")
        .agg(
            to_date(F.min("crash_ts")).alias("crash_date"),
            F.count("unit_nbr").alias("unit_count"),
            sum_or_zero("tot_injry_cnt").alias("injuries"),
            sum_or_zero("death_cnt").alias("deaths"),
            any_row("hit_and_run").alias("hit_and_run"),
            any_row("alcohol").alias("alcohol"),
            F.count("is_person").alias("person_rows"),
            any_row("female").alias("female_involved"),
            F.count("is_charge").alias("charge_rows"),
            any_row("speeding").alias("speeding"),
            any_row("property").alias("property_damaged"),
        )
    )


def build_unit_master(tables: CrashTables) -> DataFrame:
    """Return the latest report per unit key, enriched with person, charge and licence data."""

    def aggregate_licence_conditions(
        df: DataFrame, column: str, alias: str
    ) -> DataFrame:
        # Conditions come from a fixed code list, so collect_set stays bounded for each unit.
        return (
            df.filter(~col(column).isin(*NO_LICENCE_CONDITION))
            .groupBy(*UNIT_KEY)
            .agg(array_join(sort_array(collect_set(column)), "|").alias(alias))
        )

    report_age = lit("1970-01-01").cast("timestamp_ntz") - col("report_ts")
    master = first_per_key(
        tables.units.dropna(subset=UNIT_KEY).withColumn("report_age", report_age),
        UNIT_KEY,
        ["report_age", "vin", "veh_make_id", "veh_body_styl_id"],
    ).drop("report_age")
    unit_columns = master.columns
    for unit_aggregate in (
        tables.records(PERSONS, *UNIT_KEY, "drvr_zip")
        .groupBy(*UNIT_KEY)
        .agg(F.count("*").alias("person_rows"), F.min("drvr_zip").alias("drvr_zip")),
        tables.distinct.charges.groupBy(*UNIT_KEY).agg(
            F.count("*").alias("charge_rows")
        ),
        aggregate_licence_conditions(
            tables.endorsements, "drvr_lic_endors_id", "endorsement_list"
        ),
        aggregate_licence_conditions(
            tables.restrictions, "drvr_lic_restric_id", "restriction_list"
        ),
    ):
        master = join_aggregated(master, unit_aggregate, UNIT_KEY, "left")
    return master.fillna(
        {
            "person_rows": 0,
            "charge_rows": 0,
            "endorsement_list": "",
            "restriction_list": "",
        }
    ).select(
        *unit_columns,
        "person_rows",
        "charge_rows",
        "drvr_zip",
        "endorsement_list",
        "restriction_list",
    )


def enrich_charges(tables: CrashTables) -> DataFrame:
    """Join each charge to all person and unit records with the same unit key."""
    person_cols = ("prsn_type_id", "drvr_lic_type_id")
    vehicle_cols = ("vin", "veh_make_id", "veh_lic_state_id")
    charges = tables.distinct.charges.select(*UNIT_KEY, "charge", "citation_nbr")
    persons = tables.records(
        PERSONS, *UNIT_KEY, *person_cols, col("death_cnt").alias("person_deaths")
    )
    units = tables.records(
        UNITS, *UNIT_KEY, *vehicle_cols, casualties().alias("unit_casualties")
    )
    return join_adaptive_skew(
        join_adaptive_skew(charges, persons, UNIT_KEY), units, UNIT_KEY
    ).select(
        *charges.columns,
        *person_cols,
        *vehicle_cols,
        "person_deaths",
        "unit_casualties",
    )


# Entry points. Each overwrites ``output_path`` with its table and returns the written data.


def crash_summary(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish a crash-level summary table, which the source data does not provide."""
    return publish(
        summarise_crashes(open_tables(spark, data_dir)), output_path, file_format
    )


def unit_master(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the unit master table, deduplicated by unit key."""
    return publish(
        build_unit_master(open_tables(spark, data_dir)), output_path, file_format
    )


def charged_unit_details(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish charges enriched with person and vehicle details."""
    return publish(
        enrich_charges(open_tables(spark, data_dir)), output_path, file_format
    )
