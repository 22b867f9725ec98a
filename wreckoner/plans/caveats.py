"""Data quality caveats for the ten analyses: pooled crashes, multi-state crashes, label variants."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from wreckoner.functions import conditions as C
from wreckoner.functions.measures import most_frequent
from wreckoner.functions.text import normalised
from wreckoner.operators.joins import join_aggregated, join_salted
from wreckoner.operators.keyed import keys_without_match, union_by_name
from wreckoner.operators.repeats import select_deduplicated
from wreckoner.operators.sequences import sequence_rows
from wreckoner.operators.skew import find_hot_keys
from wreckoner.schema import CRASH_KEY, RECORD_TABLES, UNIT_KEY, TableSpec
from wreckoner.sources.scratch import materialise
from wreckoner.sources.tables import CrashTables, open_tables


def split_pooled_crashes(tables: CrashTables) -> DataFrame:
    """Split crashes that share an ID into episodes, numbered in unit order.

    Reports without a case number share a catch-all ID, so the analyses count them as one crash.
    Unit numbers continue across these reports, so a new episode starts whenever a unit's earliest
    timestamp differs from that of the previous timestamped unit. Units without a timestamp are
    assigned to the preceding episode, or to the first if there is none. Rows without a unit number
    cannot be ordered and are aggregated into a separate row with a null ``episode_nbr``.
    """
    is_pooled = F.min("crash_ts") < F.max("crash_ts")
    pooled_keys = (
        tables.units.groupBy("crash_id").agg(is_pooled.alias("pooled")).filter("pooled")
    )
    pooled_rows = join_salted(
        tables.units, pooled_keys, CRASH_KEY, "left_semi", may_broadcast=True
    )
    earliest_ts = F.min(when(isnotnull("unit_nbr"), col("crash_ts"))).alias("crash_ts")
    units = materialise(
        select_deduplicated(pooled_rows, *UNIT_KEY, "crash_ts")
        .groupBy(*UNIT_KEY)
        .agg(earliest_ts, count("*").alias("unit_rows"))
    )
    hot_keys = find_hot_keys(units, CRASH_KEY)
    timestamped_units = sequence_rows(
        units.dropna(), CRASH_KEY, ["unit_nbr", "crash_ts"], hot_keys
    )
    is_episode_start = ~col("crash_ts").eqNullSafe(col("previous.crash_ts"))
    flagged_units = timestamped_units.select(
        *units.columns, is_episode_start.alias("starts")
    ).unionByName(units.filter(isnull("crash_ts")).withColumn("starts", lit(False)))
    episode_nbr = greatest(col("flagged_before") + col("starts").cast("int"), lit(1))
    return (
        sequence_rows(flagged_units, CRASH_KEY, ["unit_nbr"], hot_keys, col("starts"))
        .groupBy(
            "crash_id", when(isnotnull("unit_nbr"), episode_nbr).alias("episode_nbr")
        )
        .agg(
            F.min("crash_ts").alias("crash_ts"),
            count("unit_nbr").alias("unit_count"),
            F.min("unit_nbr").alias("first_unit_nbr"),
            F.max("unit_nbr").alias("last_unit_nbr"),
            F.sum("unit_rows").alias("unit_rows"),
        )
    )


def compute_no_female_crash_bounds(tables: CrashTables) -> DataFrame:
    """Compute lower and upper bounds on each state's count of crashes involving no females.

    A crash with units from several states is attributed to only one by an arbitrary rule. A state
    ranks first under any rule if its lower bound (``fewest``) exceeds every other state's upper
    bound (``most``).
    """
    crash_states = tables.units.select("crash_id", "veh_lic_state_id").distinct()
    no_female_keys = keys_without_match(tables.persons, CRASH_KEY, C.is_female())
    # Each window partition has one row per state, regardless of how many units the crash has.
    state_count = count("*").over(Window.partitionBy("crash_id"))
    return (
        join_aggregated(crash_states, no_female_keys, CRASH_KEY)
        .withColumn("undisputed", state_count == 1)
        .groupBy("veh_lic_state_id")
        .agg(count_if("undisputed").alias("fewest"), count("*").alias("most"))
    )


def find_label_variants(tables: CrashTables) -> DataFrame:
    """Return case and spacing variants of more frequent labels, with their stored row counts.

    The analyses match labels exactly, so these rows are either missed or grouped separately.
    """

    def unpivot_labels(spec: TableSpec) -> DataFrame:
        df = tables[spec.name].select(
            lit(spec.name).alias("table_name"), *spec.label_columns
        )
        return df.unpivot("table_name", None, "column_name", "label")

    group_cols = ("table_name", "column_name")
    variant_window = Window.partitionBy(*group_cols, normalised("label"))
    return (
        union_by_name(
            unpivot_labels(spec) for spec in RECORD_TABLES if spec.label_columns
        )
        .dropna()
        .groupBy(*group_cols, "label")
        .agg(count("*").alias("stored_rows"))
        .withColumn(
            "usual_label", most_frequent("label", "stored_rows").over(variant_window)
        )
        .filter(col("label") != col("usual_label"))
    )


# Entry points


def pooled_crash_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the catch-all crash into episodes so its reports can be assigned case numbers."""
    return split_pooled_crashes(open_tables(spark, data_dir))


def no_female_state_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether the top state in analysis 5 depends on which unit determines a crash's state."""
    return compute_no_female_crash_bounds(open_tables(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the label variants missed by exact matching, each with its most frequent form."""
    return find_label_variants(open_tables(spark, data_dir))
