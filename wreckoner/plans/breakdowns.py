"""Additional breakdowns of the crash data, beyond the ten standard analyses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count,
    count_if,
    explode,
    getbit,
    inline,
    isnotnull,
    lit,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from wreckoner import labels
from wreckoner.functions import conditions as C
from wreckoner.functions.measures import (
    age_band,
    any_row,
    crash_month,
    damage_level,
    contributing_factors,
    month_number,
    sum_or_zero,
    sum_where,
)
from wreckoner.functions.text import normalised
from wreckoner.operators.itemsets import frequent_itemsets
from wreckoner.operators.joins import join_aggregated, join_salted, join_adaptive_skew
from wreckoner.operators.keyed import flag_keys, pivot_two_row_groups, union_by_name
from wreckoner.operators.ranking import top_k, with_rank, with_tied_rank
from wreckoner.operators.repeats import deduplicate_by_fingerprint
from wreckoner.operators.skew import summarise_by_key
from wreckoner.schema import (
    COUNT_COLUMNS,
    CRASH_KEY,
    FACTOR_COLUMNS,
    PERSONS,
    UNIT_KEY,
    UNITS,
)
from wreckoner.sources.scratch import materialise
from wreckoner.sources.tables import CrashTables, open_tables

CUBE_DIMENSIONS = ("veh_lic_state_id", "veh_make_id", "veh_body_styl_id")
CUBE_ROWS_PER_TASK = 100_000


def cube_casualties(tables: CrashTables) -> DataFrame:
    """Build a cube of unit, crash and casualty counts over state, make and body style.

    ``rolled_up`` is a grouping ID with a bit set for each omitted dimension; the last is bit 0.
    Rows are pre-aggregated by cube cell and crash, with a bounded number of rows per task, before
    the final aggregation. The catch-all crash is distributed across all of its cells.
    """
    grouping_ids = explode(lit(list(range(1 << len(CUBE_DIMENSIONS)))))
    dimension_exprs = {
        name: when(getbit("rolled_up", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
    }

    def aggregate_by_crash(df: DataFrame) -> DataFrame:
        # Avoid grouping sets, which would make Spark lose track of the partitioning by crash.
        expanded = (
            deduplicate_by_fingerprint(df)
            .withColumn("rolled_up", grouping_ids)
            .withColumns(dimension_exprs)
        )
        return expanded.groupBy("crash_id", "rolled_up", *CUBE_DIMENSIONS).agg(
            count("*").alias("unit_rows"),
            F.sum("tot_injry_cnt").alias("injuries"),
            F.sum("death_cnt").alias("deaths"),
        )

    units = tables.fingerprinted(UNITS, "crash_id", *CUBE_DIMENSIONS, *COUNT_COLUMNS)
    crash_totals = summarise_by_key(
        units, CRASH_KEY, aggregate_by_crash, CUBE_ROWS_PER_TASK
    )
    return crash_totals.groupBy("rolled_up", *CUBE_DIMENSIONS).agg(
        F.sum("unit_rows").alias("unit_rows"),
        count("crash_id").alias("crashes"),
        sum_or_zero("injuries").alias("injuries"),
        sum_or_zero("deaths").alias("deaths"),
    )


def summarise_monthly_casualties(tables: CrashTables) -> DataFrame:
    """Count crashes, alcohol crashes and deaths by state and month, with prior-year crashes."""
    month_window = Window.partitionBy("veh_lic_state_id").orderBy(
        month_number("crash_month")
    )
    records = tables.records(
        UNITS,
        "veh_lic_state_id",
        crash_month().alias("crash_month"),
        "crash_id",
        C.involves_alcohol().alias("alcohol"),
        "death_cnt",
        where=isnotnull("crash_ts"),
    )
    return (
        records.groupBy("veh_lic_state_id", "crash_month", "crash_id")
        .agg(any_row("alcohol").alias("alcohol"), F.sum("death_cnt").alias("deaths"))
        .groupBy("veh_lic_state_id", "crash_month")
        .agg(
            count("crash_id").alias("crashes"),
            count_if(col("alcohol") & isnotnull("crash_id")).alias("alcohol_crashes"),
            sum_or_zero("deaths").alias("deaths"),
        )
        .withColumn(
            "crashes_year_before",
            F.max("crashes").over(month_window.rangeBetween(-12, -12)),
        )
    )


def rank_contributing_factors(tables: CrashTables) -> DataFrame:
    """Rank contributing factors by crash count, including unit row and fatal crash counts."""
    placeholders = (labels.NA, labels.NONE)
    has_factor = C.any_column(
        FACTOR_COLUMNS, lambda factor: ~factor.isin(*placeholders)
    )
    crash_factor_counts = (
        tables.records(UNITS, "crash_id", *FACTOR_COLUMNS, where=has_factor)
        .select(
            "crash_id", explode(contributing_factors(*placeholders)).alias("factor")
        )
        .groupBy("crash_id", "factor")
        .count()
    )
    totals = (
        join_aggregated(
            crash_factor_counts,
            _fatal_crashes(tables),
            CRASH_KEY,
            "left",
            may_broadcast=True,
        )
        .groupBy("factor")
        .agg(
            F.sum("count").alias("unit_rows"),
            count("crash_id").alias("crashes"),
            count_if("fatal").alias("fatal_crashes"),
        )
    )
    return with_rank(totals, "crashes", "factor")


def tabulate_damage(tables: CrashTables) -> DataFrame:
    """Count units (all, insured, in property-damage crashes) by body style and damage level."""
    level = damage_level().alias("damage_level")
    is_insured = C.is_insured().alias("insured")
    crash_totals = (
        tables.records(UNITS, "crash_id", "veh_body_styl_id", level, is_insured)
        .groupBy("crash_id", "veh_body_styl_id", "damage_level")
        .agg(count("*").alias("units"), count_if("insured").alias("insured"))
    )
    property_damage_flags = flag_keys(
        tables.damages.filter(~C.has_no_damaged_property()), CRASH_KEY, "damaging"
    )
    style_total = F.sum("unit_rows").over(Window.partitionBy("veh_body_styl_id"))
    return (
        join_aggregated(crash_totals, property_damage_flags, CRASH_KEY, "left")
        .groupBy("veh_body_styl_id", "damage_level")
        .agg(
            F.sum("units").alias("unit_rows"),
            F.sum("insured").alias("insured_rows"),
            sum_where("units", "damaging").alias("property_rows"),
        )
        .withColumn("share", col("unit_rows") / style_total)
    )


def compare_driver_ages(tables: CrashTables) -> DataFrame:
    """Count driver deaths, licences, alcohol factors and speeding by age band and gender."""
    alcohol_units = tables.units.filter(C.involves_alcohol()).withColumn(
        "alcohol", lit(True)
    )
    speeding_charges = tables.charges.filter(C.is_speeding_charge()).withColumn(
        "speeding", lit(True)
    )
    offence_flags = (
        union_by_name(
            [
                alcohol_units.select(*UNIT_KEY, "alcohol"),
                speeding_charges.select(*UNIT_KEY, "speeding"),
            ]
        )
        .groupBy(*UNIT_KEY)
        .agg(any_row("alcohol").alias("alcohol"), any_row("speeding").alias("speeding"))
    )
    drivers = tables.records(
        PERSONS,
        *UNIT_KEY,
        age_band().alias("age_band"),
        "prsn_gndr_id",
        C.was_killed().alias("killed"),
        C.has_licence_class().alias("licensed"),
        where=C.is_driver(),
    )
    flag_cols = ("killed", "licensed", "alcohol", "speeding")
    return (
        join_adaptive_skew(drivers, offence_flags, UNIT_KEY, "left")
        .groupBy("age_band", "prsn_gndr_id")
        .agg(
            count("*").alias("drivers"),
            *(count_if(name).alias(name) for name in flag_cols),
        )
    )


def compare_licence_conditions(tables: CrashTables) -> DataFrame:
    """Count units, and those with deaths or charges, per licence endorsement or restriction."""

    def select_conditions(df: DataFrame, kind: str, label_col: str) -> DataFrame:
        return df.select(
            *UNIT_KEY, lit(kind).alias("kind"), col(label_col).alias("label")
        )

    conditions = union_by_name(
        [
            select_conditions(tables.endorsements, "endorsement", "drvr_lic_endors_id"),
            select_conditions(
                tables.restrictions, "restriction", "drvr_lic_restric_id"
            ),
        ]
    )
    death_flags = flag_keys(tables.persons.filter(C.was_killed()), UNIT_KEY, "killed")
    charged_units = tables.charges.groupBy(*UNIT_KEY).agg(
        any_row(C.is_speeding_charge()).alias("sped")
    )
    with_death_flags = join_aggregated(
        conditions.dropna().distinct(), death_flags, UNIT_KEY, "left"
    )
    return (
        join_aggregated(with_death_flags, charged_units, UNIT_KEY, "left")
        .groupBy("kind", "label")
        .agg(
            count("*").alias("unit_count"),
            count_if("killed").alias("killed_units"),
            count("sped").alias("charged_units"),
            count_if("sped").alias("speeding_units"),
        )
    )


def rank_offences_per_state(tables: CrashTables, k: int = 5) -> DataFrame:
    """Return the top ``k`` offences by number of charged units in each licence state."""
    offences = (
        tables.charges.filter(trim("charge") != "")
        .select(*UNIT_KEY, normalised("charge").alias("offence"))
        .distinct()
    )
    states = tables.units.select(*UNIT_KEY, "veh_lic_state_id").distinct()
    totals = (
        join_adaptive_skew(offences, states, UNIT_KEY)
        .groupBy("veh_lic_state_id", "offence")
        .agg(count("*").alias("unit_count"))
    )
    return top_k(totals, k, "unit_count", "offence", ["veh_lic_state_id"]).select(
        "veh_lic_state_id", "place", "offence", "unit_count"
    )


def rank_damaged_property(tables: CrashTables) -> DataFrame:
    """Split the free-text damaged property lists into items and rank them by crash count."""
    item_array = split(normalised("damaged_property"), " ?, ?")
    items = materialise(
        tables.damages.dropna(subset="crash_id")
        .select("crash_id", explode(item_array).alias("item"))
        .filter(~col("item").isin("", labels.NONE, labels.NA))
        .distinct()
    )
    totals = (
        join_salted(
            items, _fatal_crashes(tables), CRASH_KEY, "left", may_broadcast=True
        )
        .groupBy("item")
        .agg(count("*").alias("crashes"), count_if("fatal").alias("fatal_crashes"))
    )
    return with_tied_rank(materialise(totals), "crashes")


def compare_colliding_styles(tables: CrashTables) -> DataFrame:
    """Aggregate casualties per ordered pair of body styles in crashes with exactly two units."""
    columns = ["unit_nbr", "veh_body_styl_id", *COUNT_COLUMNS]
    records = tables.records(UNITS, "crash_id", *columns, where=isnotnull("crash_id"))
    has_distinct_units = col("lower.unit_nbr") != col("higher.unit_nbr")
    crashes = pivot_two_row_groups(records, CRASH_KEY, columns).filter(
        has_distinct_units
    )
    ordered_pairs = array(
        struct(col("lower").alias("own"), col("higher").alias("opponent")),
        struct(col("higher").alias("own"), col("lower").alias("opponent")),
    )
    return (
        crashes.select(inline(ordered_pairs))
        .groupBy(
            col("own.veh_body_styl_id").alias("own_style"),
            col("opponent.veh_body_styl_id").alias("other_style"),
        )
        .agg(
            count("*").alias("unit_count"),
            sum_or_zero("own.tot_injry_cnt").alias("injuries"),
            sum_or_zero("own.death_cnt").alias("deaths"),
        )
    )


def find_frequent_circumstances(tables: CrashTables, one_in: int = 1000) -> DataFrame:
    """Mine itemsets of factors, body style, hit-and-run and outcome with support >= 1/``one_in``."""
    placeholders = (labels.NA, labels.NONE, labels.UNKNOWN)
    style = col("veh_body_styl_id")
    circumstances = concat(
        transform(
            contributing_factors(*placeholders),
            lambda factor: concat(lit("factor="), factor),
        ),
        array(
            when(~style.isin(*placeholders), concat(lit("style="), style)),
            when(C.is_hit_and_run(), "hit_and_run"),
            when(C.has_injuries(), "injury"),
            when(C.has_deaths(), "death"),
        ),
    )
    records = tables.records(
        UNITS, *FACTOR_COLUMNS, style, "veh_hnr_fl", *COUNT_COLUMNS
    )
    baskets = (
        records.groupBy(*records.columns).count().withColumn("items", circumstances)
    )
    return frequent_itemsets(baskets, "items", "count", one_in).select(
        array_join("items", "|").alias("itemset"),
        size("items").alias("item_count"),
        col("rows").alias("unit_rows"),
        "support",
    )


def _fatal_crashes(tables: CrashTables) -> DataFrame:
    return flag_keys(tables.units.filter(C.has_deaths()), CRASH_KEY, "fatal")


# Entry points


def casualty_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate casualties by state, make and body style, including all subtotals."""
    return cube_casualties(open_tables(spark, data_dir))


def monthly_casualty_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals per state, with a year-over-year crash comparison."""
    return summarise_monthly_casualties(open_tables(spark, data_dir))


def contributing_factor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all contributing factors by crash count."""
    return rank_contributing_factors(open_tables(spark, data_dir))


def damage_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise insurance and property damage by body style and damage level."""
    return tabulate_damage(open_tables(spark, data_dir))


def driver_age_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outcomes and offences by driver age band and gender."""
    return compare_driver_ages(open_tables(spark, data_dir))


def licence_condition_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outcomes and offences across licence endorsements and restrictions."""
    return compare_licence_conditions(open_tables(spark, data_dir))


def top_charges_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent offences for each licence state."""
    return rank_offences_per_state(open_tables(spark, data_dir))


def damaged_property_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank damaged property types by crash count."""
    return rank_damaged_property(open_tables(spark, data_dir))


def two_unit_collision_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare casualties across body style pairs in two-unit crashes."""
    return compare_colliding_styles(open_tables(spark, data_dir))


def frequent_circumstances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of circumstances that occur in at least 0.1% of unit records."""
    return find_frequent_circumstances(open_tables(spark, data_dir))
