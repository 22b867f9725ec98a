"""Streaming ingestion, alerting and aggregation jobs.

Once a job has processed all input, its output is independent of arrival order, micro-batch
boundaries and restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    to_date,
)

from wreckoner.functions import conditions as C
from wreckoner.functions.measures import any_row, report_delay, sum_or_zero
from wreckoner.operators.joins import join_adaptive_skew
from wreckoner.operators.keyed import union_by_name
from wreckoner.operators.ranking import with_rank
from wreckoner.plans.amendments import is_deletion, resolve_amendments
from wreckoner.plans.analyses import MALE_DEATH_THRESHOLD, casualties_per_make
from wreckoner.schema import COUNT_COLUMNS, CRASH_KEY, PERSONS, UNIT_KEY, UNITS
from wreckoner.sources.scratch import materialise, temporary_folder
from wreckoner.sources.tables import open_tables
from wreckoner.streaming.arrivals import StreamingTables, deduplicate_stream
from wreckoner.streaming.history import build_crash_range_filter
from wreckoner.streaming.runner import StreamRun

LATE_AFTER_HOURS = 720
CHARGE_COLUMNS = ("charge", "citation_nbr")
VEHICLE_COLUMNS = ("veh_make_id", "veh_color_id", "veh_lic_state_id")


def flag_male_fatalities(
    tables: StreamingTables, threshold: int = MALE_DEATH_THRESHOLD
) -> DataFrame:
    """Return crashes with more than ``threshold`` male fatalities."""
    return (
        tables.records(PERSONS, "crash_id", where=C.is_male() & C.was_killed())
        .groupBy("crash_id")
        .agg(count("*").alias("males_killed"))
        .filter(col("males_killed") > threshold)
    )


def store_licensed_drivers(persons: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise each unit's driver licence class, sorted by unit key, for reuse by batches."""
    licensed_drivers = (
        persons.filter(C.is_driver() & C.has_licence_class())
        .groupBy(*UNIT_KEY)
        .agg(F.min("drvr_lic_cls_id").alias("drvr_lic_cls_id"))
    )
    return materialise(licensed_drivers.orderBy(*UNIT_KEY), folder)


def stream_hit_and_run_vehicles(tables: StreamingTables) -> DataFrame:
    """Return a stream of hit-and-run vehicles, deduplicated by unit key and VIN."""
    vehicles = tables.units.filter(C.is_hit_and_run()).select(*UNIT_KEY, "vin").dropna()
    return deduplicate_stream(vehicles, "*")


def join_stored(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Join a batch to a stored table on the unit key, scanning only the batch's crash ID ranges."""
    return join_adaptive_skew(
        stored_df.filter(build_crash_range_filter(batch_df)),
        batch_df,
        UNIT_KEY,
        may_broadcast=True,
    )


def track_female_involvement(tables: StreamingTables) -> DataFrame:
    """Flag crashes involving a female so far, and count distinct person rows for the others."""
    # Any female row excludes its crash, so these rows skip deduplication and its state cost.
    is_female = coalesce(C.is_female(), lit(False))
    columns = ("crash_id", is_female.alias("female"))
    non_females = tables.records(PERSONS, *columns, where=~is_female)
    return (
        union_by_name([non_females, tables.persons.filter(is_female).select(*columns)])
        .dropna(subset="crash_id")
        .groupBy("crash_id")
        .agg(
            count("*").alias("person_rows"), any_row("female").alias("female_involved")
        )
    )


def aggregate_daily_casualties(
    tables: StreamingTables, late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Aggregate casualties by crash date, including a count of late-reported rows."""
    crash_date = to_date("crash_ts").alias("crash_date")
    is_late = report_delay() > make_dt_interval(hours=lit(late_after_hours))
    return (
        tables.records(UNITS, crash_date, *COUNT_COLUMNS, is_late.alias("late"))
        .groupBy("crash_date")
        .agg(
            count("*").alias("unit_rows"),
            sum_or_zero("tot_injry_cnt").alias("injuries"),
            sum_or_zero("death_cnt").alias("deaths"),
            count_if("late").alias("late_rows"),
        )
    )


def union_speeding_charges_and_vehicles(tables: StreamingTables) -> DataFrame:
    """Union and deduplicate speeding charges and vehicles. Vehicle rows have a null ``charge``."""
    charges = tables.charges.filter(C.is_speeding_charge()).select(
        *UNIT_KEY, *CHARGE_COLUMNS
    )
    combined = union_by_name(
        [charges, tables.units.select(*UNIT_KEY, *VEHICLE_COLUMNS)]
    )
    return deduplicate_stream(combined.dropna(subset=UNIT_KEY), "*")


def match_speeding_units(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """Join speeding charges to vehicles, returning pairs with at least one side in ``new``."""

    def select_charges(df: DataFrame) -> DataFrame:
        return df.filter(isnotnull("charge")).drop(*VEHICLE_COLUMNS)

    def select_vehicles(df: DataFrame) -> DataFrame:
        return df.filter(isnull("charge")).drop(*CHARGE_COLUMNS)

    new_charge_matches = join_stored(
        select_charges(new), select_vehicles(earlier.union(new))
    )
    new_vehicle_matches = join_stored(select_vehicles(new), select_charges(earlier))
    return new_charge_matches.unionByName(new_vehicle_matches).select(*new.columns)


def get_latest_amendments(tables: StreamingTables) -> DataFrame:
    """Return each unit's latest amendment. Tombstones stay in state to suppress older updates."""
    columns = ("amendment_id", "amended_ts", "vin", "veh_make_id", *COUNT_COLUMNS)
    latest = resolve_amendments(
        tables.amendments.select(*UNIT_KEY, *columns, "change_type")
    )
    return latest.select(*UNIT_KEY, *columns, is_deletion().alias("deleted"))


# Entry points. See StreamRun for ``work_dir`` and ``poll_every``.


def stream_load_units(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Ingest and deduplicate unit records as they arrive."""
    units = StreamingTables(spark, data_dir).records(UNITS, "*")
    return StreamRun(spark, work_dir, poll_every).append(units)


def stream_male_fatality_crashes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Maintain a table of crashes with more than two male fatalities."""
    crashes = flag_male_fatalities(StreamingTables(spark, data_dir))
    return StreamRun(spark, work_dir, poll_every).upsert(crashes, CRASH_KEY)


def stream_hit_and_run_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Emit an alert for each incoming hit-and-run vehicle with a licensed driver on file."""
    vehicles = stream_hit_and_run_vehicles(StreamingTables(spark, data_dir))
    with temporary_folder(spark) as temp_dir:
        drivers = store_licensed_drivers(open_tables(spark, data_dir).persons, temp_dir)
        return StreamRun(spark, work_dir, poll_every).append_matches(
            vehicles,
            lambda new, _: join_stored(new, drivers).select(
                *vehicles.columns, "drvr_lic_cls_id"
            ),
        )


def stream_no_female_crashes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Maintain a table of crashes with no females, deleting a crash if a late row reports one."""
    crashes = track_female_involvement(StreamingTables(spark, data_dir))
    return StreamRun(spark, work_dir, poll_every).upsert(
        crashes, CRASH_KEY, "female_involved"
    )


def stream_make_casualties(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Maintain a running ranking of vehicle makes by injuries plus deaths."""
    totals = casualties_per_make(StreamingTables(spark, data_dir))
    return StreamRun(spark, work_dir, poll_every).replace(
        totals, lambda df: with_rank(df, "casualties", "veh_make_id")
    )


def stream_daily_casualties(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Maintain casualty totals by crash date, updating them as late reports arrive."""
    daily_totals = aggregate_daily_casualties(StreamingTables(spark, data_dir))
    return StreamRun(spark, work_dir, poll_every).replace(daily_totals)


def stream_speeding_units(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Join speeding charges to their vehicles, regardless of arrival order."""
    combined = union_speeding_charges_and_vehicles(StreamingTables(spark, data_dir))
    return StreamRun(spark, work_dir, poll_every).append_matches(
        combined, match_speeding_units
    )


def stream_unit_amendments(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Maintain the current state of each amended unit, handling out-of-order amendments."""
    units = get_latest_amendments(StreamingTables(spark, data_dir))
    return StreamRun(spark, work_dir, poll_every).upsert(units, UNIT_KEY, "deleted")
