"""Record linkage by shared vehicle, recurring vehicle pair and fuzzy text match.

Vehicles are identified by usable VINs only, so placeholder values cannot create false matches.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    date_diff,
    explode,
    isnull,
    size,
    struct,
    to_date,
    trim,
)

from wreckoner.functions import conditions as C
from wreckoner.functions.measures import any_row, most_frequent
from wreckoner.functions.text import normalised
from wreckoner.operators.components import with_component
from wreckoner.operators.cooccurrence import find_repeated_cooccurrences
from wreckoner.operators.edits import one_edit_patterns, one_replacement_patterns
from wreckoner.operators.joins import join_salted, join_adaptive_skew
from wreckoner.operators.sequences import sequence_rows
from wreckoner.operators.skew import find_hot_keys
from wreckoner.sources.scratch import materialise
from wreckoner.sources.tables import CrashTables, open_tables


def build_vehicle_histories(tables: CrashTables) -> DataFrame:
    """Number each vehicle's crashes in date order, with null dates last.

    Each row includes the days since the previous crash and the count of earlier hit-and-runs.
    """
    crashes = (
        _units_with_usable_vin(tables)
        .groupBy("vin", "crash_id")
        .agg(
            to_date(F.min("crash_ts")).alias("crash_date"),
            any_row(C.is_hit_and_run()).alias("hit_and_run"),
        )
    )
    history = sequence_rows(
        crashes.withColumn("undated", isnull("crash_date")),
        key=["vin"],
        order=["undated", "crash_date", "crash_id"],
        hot_keys=find_hot_keys(_units_with_usable_vin(tables), ["vin"]),
        flag=col("hit_and_run"),
    )
    return history.select(
        *crashes.columns,
        col("position").cast("int").alias("crash_nbr"),
        date_diff("crash_date", "previous.crash_date").alias("days_since_previous"),
        col("flagged_before").alias("earlier_hit_and_runs"),
    )


def find_repeat_pairs(tables: CrashTables) -> DataFrame:
    """Find vehicle pairs that co-occur in at least two crashes."""
    return (
        find_repeated_cooccurrences(_units_with_usable_vin(tables), "vin", "crash_id")
        .groupBy(col("item_a").alias("vin_a"), col("item_b").alias("vin_b"))
        .agg(
            count("*").alias("shared_crashes"),
            F.min("crash_id").alias("first_crash_id"),
            F.max("crash_id").alias("last_crash_id"),
        )
    )


def find_vin_typos(tables: CrashTables) -> DataFrame:
    """Find all VIN pairs at Hamming distance 1, with the crash count of each VIN."""
    vehicles = materialise(
        tables.units.filter(C.has_usable_vin())
        .groupBy("vin")
        .agg(count_distinct("crash_id").alias("crashes"))
    )
    # A pattern matches at most 36 VINs (one per letter or digit), and every pair of them qualifies.
    return (
        one_replacement_patterns(vehicles, "vin", C.VIN_LENGTH)
        .groupBy("gap", "rest")
        .agg(collect_list(struct("vin", "crashes")).alias("alike"))
        .filter(size("alike") > 1)
        .withColumn("a", explode("alike"))
        .withColumn(
            "b", explode(F.filter("alike", lambda other: other["vin"] > col("a.vin")))
        )
        .select(
            col("a.vin").alias("vin_a"),
            col("b.vin").alias("vin_b"),
            col("gap").alias("differs_at"),
            col("a.crashes").alias("crashes_a"),
            col("b.crashes").alias("crashes_b"),
        )
    )


def group_linked_crashes(tables: CrashTables) -> DataFrame:
    """Assign each crash to a connected component of crashes linked by shared vehicles."""
    vin_crashes = _units_with_usable_vin(tables).select("vin", "crash_id")
    # Linking a vehicle's crashes to its lowest crash ID connects them with one edge per crash.
    first_crashes = (
        vin_crashes.groupBy("vin")
        .agg(F.min("crash_id").alias("first_id"), F.max("crash_id").alias("last_id"))
        .filter(col("first_id") < col("last_id"))
    )
    edges = join_adaptive_skew(vin_crashes, first_crashes, ["vin"]).select(
        "first_id", "crash_id"
    )
    crashes = with_component(
        tables.units.select("crash_id").dropna().distinct(), "crash_id", edges
    )
    return _with_group_totals(crashes).select(
        "crash_id", col("component").alias("group_id"), "group_size"
    )


def count_charge_spellings(tables: CrashTables) -> DataFrame:
    """Count charges per ``spelling`` after normalising case and whitespace."""
    return (
        tables.distinct.charges.filter(trim("charge") != "")
        .groupBy("charge")
        .count()
        .groupBy(normalised("charge").alias("spelling"))
        .agg(F.sum("count").alias("charge_rows"))
    )


def group_charge_spellings(tables: CrashTables) -> DataFrame:
    """Map each spelling to the most frequent one in its connected component.

    Edges link spellings at edit distance 1.
    """
    spellings = materialise(count_charge_spellings(tables))
    # Linking a pattern's spellings to their minimum connects them with one edge per spelling.
    edges = one_edit_patterns(spellings.select("spelling"), "spelling").select(
        F.min("spelling").over(Window.partitionBy("gap", "rest")), "spelling"
    )
    canonical = most_frequent("spelling", "charge_rows").alias("usual_spelling")
    return _with_group_totals(
        with_component(spellings, "spelling", edges), canonical
    ).select("spelling", "charge_rows", "usual_spelling", "group_size")


def _units_with_usable_vin(tables: CrashTables) -> DataFrame:
    return tables.units.filter(C.has_usable_vin()).dropna(subset="crash_id")


def _with_group_totals(nodes: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Add the component size and the given per-component aggregates to each node.

    The join is salted to handle skew, as one component often contains most of the nodes.
    """
    nodes = materialise(nodes)
    component_stats = nodes.groupBy("component").agg(
        count("*").alias("group_size"), *agg_exprs
    )
    return join_salted(nodes, component_stats, ["component"])


# Entry points


def vehicle_crash_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vehicle's chronological crash history."""
    return build_vehicle_histories(open_tables(spark, data_dir))


def repeat_vehicle_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring vehicle pairs, which may indicate staged collisions or duplicate reports."""
    return find_repeat_pairs(open_tables(spark, data_dir))


def vin_typo_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely mistyped VINs, which inflate distinct vehicle counts."""
    return find_vin_typos(open_tables(spark, data_dir))


def linked_crash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group crashes that are transitively linked by shared vehicles."""
    return group_linked_crashes(open_tables(spark, data_dir))


def charge_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelt charges to a canonical spelling to find variants that text matching misses."""
    return group_charge_spellings(open_tables(spark, data_dir))
