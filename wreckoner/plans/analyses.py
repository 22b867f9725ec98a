"""The ten standard analyses in the collision report.

Each analysis is a function of the crash tables. ``by`` lists grouping columns that exist in every
table and are constant within a crash, such as its year; results are computed for all groups in a
single pass. Ranked results include their rank (``place``) and count.

When a crash or unit has several values but can be attributed to only one, ties are broken by the
lowest unit number and then the smallest value, so results do not depend on row order.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    row_number,
    stack,
    when,
    zeroifnull,
)

from wreckoner import labels
from wreckoner.functions import conditions as C
from wreckoner.functions.measures import any_row, casualties, numeric_state
from wreckoner.operators.joins import count_join_pairs, join_aggregated, semi_join
from wreckoner.operators.keyed import (
    first_per_key,
    keys_without_match,
    intersect_keys,
    union_by_name,
)
from wreckoner.operators.ranking import filter_by_top_k_lists, filter_rank_range, top_k
from wreckoner.schema import (
    CRASH_KEY,
    DAMAGE_COLUMNS,
    FACTOR_COLUMNS,
    PERSONS,
    UNIT_KEY,
    UNITS,
)
from wreckoner.sources.files import publish
from wreckoner.sources.tables import CrashTables, open_tables

MALE_DEATH_THRESHOLD = 2
TOP_STATES = 25
TOP_COLOURS = 10


def count_male_fatality_crashes(
    tables: CrashTables,
    by: Sequence[str] = (),
    *,
    more_than: int = MALE_DEATH_THRESHOLD,
) -> DataFrame:
    """Count crashes with over ``more_than`` male deaths. Null crash IDs count as one crash."""
    male_deaths = tables.records(
        PERSONS, *by, "crash_id", where=C.is_male() & C.was_killed()
    )
    crashes = (
        male_deaths.groupBy(*by, "crash_id").count().filter(col("count") > more_than)
    )
    return crashes.groupBy(*by).agg(
        count("*").alias("no_of_crashes_of_male_death_gt_2")
    )


def count_two_wheelers(tables: CrashTables, by: Sequence[str] = ()) -> DataFrame:
    """Count the distinct VINs of motorcycles involved in a crash."""
    two_wheelers = tables.units.filter(C.is_two_wheeler())
    return two_wheelers.groupBy(*by).agg(
        count_distinct("vin").alias("no_of_distinct_two_wheelers")
    )


def rank_fatal_no_airbag_makes(
    tables: CrashTables, by: Sequence[str] = (), *, k: int = 5
) -> DataFrame:
    """Return the top ``k`` makes by distinct cars whose driver died with the airbag undeployed."""
    driver_deaths = tables.persons.filter(
        C.is_driver() & C.was_killed() & C.airbag_not_deployed()
    )
    cars = semi_join(
        tables.units.filter(C.is_car()), driver_deaths, UNIT_KEY, may_broadcast=True
    )
    count_col = "count_of_vehicles_per_veh_make"
    make_counts = cars.groupBy(*by, "veh_make_id").agg(
        count_distinct("vin").alias(count_col)
    )
    return top_k(make_counts, k, count_col, "veh_make_id", by)


def count_licensed_hit_and_runs(
    tables: CrashTables, by: Sequence[str] = ()
) -> DataFrame:
    """Count distinct hit-and-run vehicles whose driver has a licence class."""
    licensed_drivers = tables.persons.filter(C.is_driver() & C.has_licence_class())
    hit_and_runs = semi_join(
        tables.units.filter(C.is_hit_and_run()), licensed_drivers, UNIT_KEY
    )
    return hit_and_runs.groupBy(*by).agg(count_distinct("vin").alias("no_of_vehicles"))


def get_crash_states(tables: CrashTables, by: Sequence[str] = ()) -> DataFrame:
    """Return the licence state of each crash's first unit, a proxy for the unrecorded location."""
    return first_per_key(tables.units, CRASH_KEY, ["unit_nbr", "veh_lic_state_id", *by])


def rank_no_female_states(
    tables: CrashTables, by: Sequence[str] = (), *, k: int = 1
) -> DataFrame:
    """Return the top ``k`` states by crashes that have person records but no females."""
    no_female_keys = keys_without_match(tables.persons, CRASH_KEY, C.is_female())
    crashes = join_aggregated(get_crash_states(tables, by), no_female_keys, CRASH_KEY)
    state_counts = crashes.groupBy(*by, "veh_lic_state_id").count()
    return top_k(state_counts, k, "count", "veh_lic_state_id", by)


def casualties_per_make(tables: CrashTables, by: Sequence[str] = ()) -> DataFrame:
    """Sum injuries and deaths per make; the total is null if no record has both counts."""
    columns = (*by, "veh_make_id", casualties().alias("casualties"))
    if tables.deduplicated:
        units = tables.records(UNITS, *columns)
    else:
        # Most rows have zero or null casualties and cannot affect the sum, so skip deduplicating them.
        is_zero_or_null = zeroifnull(casualties()) == 0
        casualty_units = tables.records(UNITS, *columns, where=~is_zero_or_null)
        units = union_by_name(
            [casualty_units, tables.units.filter(is_zero_or_null).select(*columns)]
        )
    return units.groupBy(*by, "veh_make_id").agg(
        F.sum("casualties").alias("casualties")
    )


def rank_makes_by_injuries(
    tables: CrashTables, by: Sequence[str] = (), *, first: int = 3, last: int = 5
) -> DataFrame:
    """Return the makes ranked ``first`` to ``last`` by injuries plus deaths."""
    ranked = filter_rank_range(
        casualties_per_make(tables, by), first, last, "casualties", "veh_make_id", by
    )
    return ranked.withColumnRenamed("casualties", "total_injuries_veh_makeid")


def persons_per_style_and_ethnicity(
    tables: CrashTables, by: Sequence[str] = ()
) -> DataFrame:
    """Count person-unit pairs by body style and ethnicity, excluding unknown values."""
    style_col = "veh_body_styl_id"
    ethnicity_col = "prsn_ethnicity_id"
    units = tables.fingerprinted(
        UNITS, *UNIT_KEY, *by, style_col, where=C.has_known_body_style()
    )
    persons = tables.fingerprinted(
        PERSONS, *UNIT_KEY, ethnicity_col, where=C.has_known_ethnicity()
    )
    pair_counts = count_join_pairs(units, persons, UNIT_KEY)
    return pair_counts.groupBy(*by, style_col, ethnicity_col).agg(
        F.sum("pairs").alias("persons")
    )


def find_top_ethnicities(tables: CrashTables, by: Sequence[str] = ()) -> DataFrame:
    """Return the most frequent ethnicity per body style; ``place`` orders styles by name."""
    totals = persons_per_style_and_ethnicity(tables, by)
    modes = top_k(totals, 1, "persons", "prsn_ethnicity_id", [*by, "veh_body_styl_id"])
    style_window = Window.partitionBy(*by).orderBy("veh_body_styl_id")
    return modes.withColumn("place", row_number().over(style_window))


def alcohol_crashes_per_zip(tables: CrashTables, by: Sequence[str] = ()) -> DataFrame:
    """Count crashes per driver ZIP code, attributing each to one car with an alcohol factor."""
    cars = tables.units.filter(C.is_car() & C.involves_alcohol())
    persons = tables.persons.dropna(subset="drvr_zip")
    occupants = semi_join(persons, cars, UNIT_KEY, may_broadcast=True)
    crash_zips = first_per_key(occupants, CRASH_KEY, ["unit_nbr", "drvr_zip", *by])
    return crash_zips.groupBy(*by, "drvr_zip").agg(count("*").alias("alcohol_crashes"))


def rank_alcohol_zips(
    tables: CrashTables, by: Sequence[str] = (), *, k: int = 5
) -> DataFrame:
    """Return the top ``k`` driver ZIP codes by alcohol-related car crashes."""
    return top_k(
        alcohol_crashes_per_zip(tables, by), k, "alcohol_crashes", "drvr_zip", by
    )


def severely_damaged_insured_cars(tables: CrashTables, min_level: int) -> DataFrame:
    """Filter units to insured cars with a damage level of at least ``min_level``."""
    return tables.units.filter(C.is_car() & C.is_insured() & C.is_damaged(min_level))


def count_severe_insured_crashes(
    tables: CrashTables,
    by: Sequence[str] = (),
    *,
    min_level: int = labels.SEVERE_DAMAGE_LEVEL,
) -> DataFrame:
    """Count crashes with a severely damaged insured car and no observed property damage.

    A single damage row listing no property qualifies the crash, regardless of its other rows.
    """
    crashes = (
        severely_damaged_insured_cars(tables, min_level)
        .select(*by, "crash_id")
        .distinct()
    )
    property_damage_keys = keys_without_match(
        tables.damages, CRASH_KEY, C.has_no_damaged_property()
    )
    return (
        join_aggregated(crashes, property_damage_keys, CRASH_KEY, "left_anti")
        .groupBy(*by)
        .agg(count("crash_id").alias("count_of_distinct_crash_ids"))
    )


def _label_units(df: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per unit, keeping the minimum ``label`` value."""
    return df.groupBy(*UNIT_KEY).agg(
        *(F.min(name).alias(name) for name in (label, *by))
    )


def _count_units(units: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    return units.groupBy(*by, label).agg(count("*").alias("unit_count"))


def units_per_state_and_colour(
    tables: CrashTables, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``unit_count`` per ``label`` for two lists in a single scan of the units.

    The "state" list counts units with any charge by licence state, excluding numeric codes.
    The "colour" list counts all units with a recorded colour.
    """
    is_state = numeric_state().isNull()
    units = tables.units.select(
        *UNIT_KEY,
        *by,
        is_state.alias("has_state"),
        when(is_state, col("veh_lic_state_id")).alias("state"),
        when(C.has_colour(), col("veh_color_id")).alias("colour"),
    )
    charges = tables.charges.select(*UNIT_KEY, lit(True).alias("charged")).dropna()
    # Use stack: Spark does not treat two uses of an unpivot as the same plan and would aggregate twice.
    stack_expr = stack(lit(2), lit("state"), "state", lit("colour"), "colour")
    unit_labels = (
        union_by_name([units, charges])
        .groupBy(*UNIT_KEY)
        .agg(
            (any_row("has_state") & any_row("charged")).alias("counts_for_state"),
            *(F.min(name).alias(name) for name in ("state", "colour", *by)),
        )
        .select(*by, "counts_for_state", stack_expr.alias("list_name", "label"))
    )
    state_filter = when(col("list_name") == "state", col("counts_for_state"))
    return _count_units(
        unit_labels.filter(state_filter.otherwise(isnotnull("label"))),
        "label",
        [*by, "list_name"],
    )


def charged_units_per_state(tables: CrashTables) -> DataFrame:
    """Count units with at least one charge per licence state."""
    states = units_per_state_and_colour(tables).filter(col("list_name") == "state")
    return states.select(col("label").alias("veh_lic_state_id"), "unit_count")


def units_per_colour(tables: CrashTables) -> DataFrame:
    """Count units per recorded colour."""
    colours = units_per_state_and_colour(tables).filter(col("list_name") == "colour")
    return colours.select(col("label").alias("veh_color_id"), "unit_count")


def rank_states_and_colours(
    tables: CrashTables, by: Sequence[str] = (), *, top_states: int, top_colours: int
) -> DataFrame:
    """Return the top states and colours from :func:`units_per_state_and_colour`."""
    totals = units_per_state_and_colour(tables, by)
    max_k = max(top_states, top_colours)
    rank_limit = when(col("list_name") == "state", top_states).otherwise(top_colours)
    ranked = top_k(totals, max_k, "unit_count", "label", [*by, "list_name"])
    return ranked.filter(col("place") <= rank_limit)


def speeding_units_per_make(
    tables: CrashTables,
    by: Sequence[str] = (),
    *,
    top_states: int = TOP_STATES,
    top_colours: int = TOP_COLOURS,
) -> DataFrame:
    """Count speeding-charged units with a licensed driver per make, in the top states and colours."""
    licensed_speeding_keys = intersect_keys(
        tables.charges.filter(C.is_speeding_charge()),
        tables.persons.filter(C.has_driving_licence()),
        UNIT_KEY,
    )
    rankings = rank_states_and_colours(
        tables, by, top_states=top_states, top_colours=top_colours
    )
    units = filter_by_top_k_lists(
        tables.units, rankings, by, state="veh_lic_state_id", colour="veh_color_id"
    )
    units = semi_join(units, licensed_speeding_keys, UNIT_KEY, may_broadcast=True)
    return _count_units(_label_units(units, "veh_make_id", by), "veh_make_id", by)


def rank_speeding_makes(
    tables: CrashTables, by: Sequence[str] = (), *, k: int = 5
) -> DataFrame:
    """Return the top ``k`` makes from :func:`speeding_units_per_make`."""
    return top_k(
        speeding_units_per_make(tables, by), k, "unit_count", "veh_make_id", by
    )


@dataclass(frozen=True)
class RowSubset:
    """A selective row filter and the ``columns``, besides the key, an analysis needs from a table."""

    table: str
    condition: Callable[[], Column]
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Analysis:
    """A numbered analysis and the result columns included in its published output."""

    number: int
    compute: Callable[[CrashTables, Sequence[str]], DataFrame]
    label: str | None = None
    detail: str | None = None
    amount: str | None = None
    place: str | None = None
    rare_rows: RowSubset | None = None

    def ranked(self, tables: CrashTables, by: Sequence[str] = ()) -> DataFrame:
        """Return the result with a ``place`` rank column, set to 1 for scalar results."""
        result = self.compute(tables, by)
        return result if self.label else result.withColumn("place", lit(1))

    def answer(self, tables: CrashTables) -> DataFrame:
        """Return the output columns, with rows sorted by rank."""
        columns = [col(name) for name in (self.label, self.detail, self.amount) if name]
        if self.place:
            columns.append(col("place").alias(self.place))
        return self.ranked(tables).orderBy("place").select(*columns)

    def publish(
        self, tables: CrashTables, path: str | None, file_format: str
    ) -> DataFrame:
        """Overwrite ``path`` with the small result, coalesced to one file to preserve row order."""
        return publish(self.answer(tables).coalesce(1), path, file_format)


MALE_FATALITIES = Analysis(
    1,
    count_male_fatality_crashes,
    amount="no_of_crashes_of_male_death_gt_2",
    rare_rows=RowSubset(PERSONS.name, C.was_killed, ("death_cnt", "prsn_gndr_id")),
)
TWO_WHEELERS = Analysis(
    2,
    count_two_wheelers,
    amount="no_of_distinct_two_wheelers",
    rare_rows=RowSubset(UNITS.name, C.is_two_wheeler, ("veh_body_styl_id", "vin")),
)
NO_AIRBAG_MAKES = Analysis(
    3,
    rank_fatal_no_airbag_makes,
    label="veh_make_id",
    amount="count_of_vehicles_per_veh_make",
    rare_rows=RowSubset(
        PERSONS.name, C.was_killed, ("death_cnt", "prsn_type_id", "prsn_airbag_id")
    ),
)
HIT_AND_RUNS = Analysis(
    4,
    count_licensed_hit_and_runs,
    amount="no_of_vehicles",
    rare_rows=RowSubset(UNITS.name, C.is_hit_and_run, ("veh_hnr_fl", "vin")),
)
NO_FEMALE_STATE = Analysis(
    5, rank_no_female_states, label="veh_lic_state_id", amount="count"
)
INJURY_MAKES = Analysis(
    6,
    rank_makes_by_injuries,
    label="veh_make_id",
    amount="total_injuries_veh_makeid",
    place="row",
)
ETHNICITIES = Analysis(
    7, find_top_ethnicities, label="veh_body_styl_id", detail="prsn_ethnicity_id"
)
ALCOHOL_ZIPS = Analysis(
    8,
    rank_alcohol_zips,
    label="drvr_zip",
    rare_rows=RowSubset(
        UNITS.name,
        lambda: C.is_car() & C.involves_alcohol(),
        ("veh_body_styl_id", *FACTOR_COLUMNS),
    ),
)
SEVERE_INSURED = Analysis(
    9,
    count_severe_insured_crashes,
    amount="count_of_distinct_crash_ids",
    rare_rows=RowSubset(
        UNITS.name,
        lambda: C.is_car() & C.is_insured() & C.is_damaged(labels.SEVERE_DAMAGE_LEVEL),
        ("veh_body_styl_id", "fin_resp_type_id", *DAMAGE_COLUMNS),
    ),
)
SPEEDING_MAKES = Analysis(10, rank_speeding_makes, label="veh_make_id")

ANALYSES = (
    MALE_FATALITIES,
    TWO_WHEELERS,
    NO_AIRBAG_MAKES,
    HIT_AND_RUNS,
    NO_FEMALE_STATE,
    INJURY_MAKES,
    ETHNICITIES,
    ALCOHOL_ZIPS,
    SEVERE_INSURED,
    SPEEDING_MAKES,
)


# Entry points. Each overwrites ``output_path`` with its result and returns the written data.


def male_fatality_crashes(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Analysis 1: count crashes with more than two male deaths."""
    return MALE_FATALITIES.publish(
        open_tables(spark, data_dir), output_path, file_format
    )


def two_wheeler_count(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Analysis 2: count distinct two-wheelers involved in a crash."""
    return TWO_WHEELERS.publish(open_tables(spark, data_dir), output_path, file_format)


def fatal_no_airbag_makes(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Analysis 3: find the top five makes of cars whose driver died with the airbag undeployed."""
    return NO_AIRBAG_MAKES.publish(
        open_tables(spark, data_dir), output_path, file_format
    )


def licensed_hit_and_run(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Analysis 4: count distinct hit-and-run vehicles with a licensed driver."""
    return HIT_AND_RUNS.publish(open_tables(spark, data_dir), output_path, file_format)


def top_state_no_female(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Analysis 5: find the state with the most crashes involving no females."""
    return NO_FEMALE_STATE.publish(
        open_tables(spark, data_dir), output_path, file_format
    )


def injury_rank_makes(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Analysis 6: find the makes ranked third to fifth by injuries plus deaths."""
    return INJURY_MAKES.publish(open_tables(spark, data_dir), output_path, file_format)


def top_ethnicity_by_body_style(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Analysis 7: find the most frequent ethnicity for each body style."""
    return ETHNICITIES.publish(open_tables(spark, data_dir), output_path, file_format)


def alcohol_crash_zips(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Analysis 8: find the top five driver ZIP codes by alcohol-related car crashes."""
    return ALCOHOL_ZIPS.publish(open_tables(spark, data_dir), output_path, file_format)


def severe_insured_crashes(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Analysis 9: count crashes with a severely damaged insured car and no property damage."""
    return SEVERE_INSURED.publish(
        open_tables(spark, data_dir), output_path, file_format
    )


def speeding_makes(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Analysis 10: find the top five makes for licensed speeders in the top states and colours."""
    return SPEEDING_MAKES.publish(
        open_tables(spark, data_dir), output_path, file_format
    )
