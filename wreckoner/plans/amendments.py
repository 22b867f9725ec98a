"""Apply amendments (updates, inserts and deletes) to the units table.

For each unit key, the valid amendment with the latest ``amended_ts`` applies, with ties broken by
the highest ``amendment_id``. It replaces or deletes all rows for that key. The latest amendments
are stored in a ledger, so amendments may arrive out of order, across runs and more than once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when
from pyspark.sql.types import StructType

from wreckoner import labels
from wreckoner.functions.measures import casualties, sum_or_zero
from wreckoner.operators.joins import join_aggregated, semi_join
from wreckoner.operators.keyed import union_by_name
from wreckoner.operators.sequences import sequence_rows
from wreckoner.operators.skew import find_hot_keys
from wreckoner.schema import AMENDMENTS, COUNT_COLUMNS, UNIT_KEY, UNITS
from wreckoner.session import run_concurrently
from wreckoner.sources.files import publish
from wreckoner.sources.scratch import scratch_folder
from wreckoner.sources.stored_table import StoredTable
from wreckoner.sources.tables import CrashTables, open_tables

PRECEDENCE = ("amended_ts", "amendment_id")

_ORIGINALS = "crash_id bigint, unit_nbr int, veh_make_id string, casualties bigint"
_MAKE_TOTALS = ("rows_before", "rows_after", "casualties_before", "casualties_after")


def rejection_reason() -> Column:
    """Return the reason an amendment fails validation, or null if it is valid."""
    return (
        when(isnull("crash_id") | isnull("unit_nbr"), "incomplete unit key")
        .when(isnull("amended_ts"), "no amended_ts")
        .when(col("change_type").isin(labels.UPSERT, labels.DELETE), None)
        .otherwise("unknown change_type")
    )


def is_deletion() -> Column:
    """Return whether an amendment deletes its unit."""
    return col("change_type") == labels.DELETE


def valid_amendments(amendments_df: DataFrame) -> DataFrame:
    """Return the valid amendments, including duplicates."""
    return amendments_df.filter(rejection_reason().isNull())


def rejected_amendments(amendments_df: DataFrame) -> DataFrame:
    """Return the distinct invalid amendments with their rejection ``reason``."""
    return (
        amendments_df.withColumn("reason", rejection_reason())
        .dropna(subset="reason")
        .distinct()
    )


def resolve_amendments(amendments_df: DataFrame) -> DataFrame:
    """Return the latest valid amendment per unit key. Also supports streaming DataFrames."""
    value_cols = [
        name for name in amendments_df.columns if name not in (*UNIT_KEY, *PRECEDENCE)
    ]
    latest = F.max(struct(*PRECEDENCE, *value_cols)).alias("winner")
    return (
        valid_amendments(amendments_df)
        .groupBy(*UNIT_KEY)
        .agg(latest)
        .select(*UNIT_KEY, "winner.*")
    )


class AmendedUnits:
    """The stored tables under ``work_dir`` that are incrementally updated from amendments.

    Each is initialised once from the original units. Every later step is one atomic, idempotent
    write, so an interrupted run leaves readable tables and can be completed by rerunning it.
    """

    def __init__(self, spark: SparkSession, work_dir: str):
        def open_stored_table(
            name: str, ddl: str, key: tuple[str, ...] = ()
        ) -> StoredTable:
            return StoredTable(
                spark, f"{work_dir}/{name}", StructType.fromDDL(ddl), key
            )

        totals_ddl = ", ".join(
            ["veh_make_id string", *(f"{name} bigint" for name in _MAKE_TOTALS)]
        )
        quarantine_ddl = f"{AMENDMENTS.ddl}, reason string"
        self._spark = spark
        self.units = open_stored_table("units", UNITS.ddl, UNIT_KEY)
        self.originals = open_stored_table("originals", _ORIGINALS)
        self.make_totals = open_stored_table("make_totals", totals_ddl)
        self.ledger = open_stored_table("ledger", AMENDMENTS.ddl, UNIT_KEY)
        self.quarantine = open_stored_table(
            "quarantine", quarantine_ddl, ("amendment_id",)
        )

    def merge(self, tables: CrashTables) -> DataFrame:
        """Merge the amendments into the stored units, writing only the affected keys."""
        run_concurrently(
            self._spark,
            lambda: self._record(tables.amendments),
            lambda: self.quarantine.upsert(rejected_amendments(tables.amendments)),
            lambda: self._start_units(tables),
        )
        latest_df = semi_join(self.ledger.read(), tables.amendments, UNIT_KEY)
        self.units.upsert(latest_df, is_deletion())
        return self.units.read()

    def refresh_make_totals(self, tables: CrashTables) -> DataFrame:
        """Refresh the stored totals per make, recomputing only the amended units.

        The ``before`` columns keep the original units' totals. The ``after`` columns are those
        totals minus the original rows of amended keys, plus their replacement rows.
        """
        run_concurrently(
            self._spark,
            lambda: self._record(tables.amendments),
            lambda: self._start_totals(tables),
        )
        latest_df = self.ledger.read().withColumn("casualties", casualties())
        baseline_df = self.make_totals.read().withColumns(
            {
                "rows_after": col("rows_before"),
                "casualties_after": col("casualties_before"),
            }
        )
        replaced_df = semi_join(
            self.originals.read(), latest_df, UNIT_KEY, may_broadcast=True
        )
        deltas = [
            _contributions(replaced_df, before=0, after=-1),
            _contributions(latest_df.filter(~is_deletion()), before=0, after=1),
        ]
        self.make_totals.replace(_sum_per_make(union_by_name([baseline_df, *deltas])))
        return self.make_totals.read()

    def _start_totals(self, tables: CrashTables) -> None:
        """Store the original per-record contributions and totals, so later runs skip the units."""
        if not self.make_totals.exists():
            casualty_count = casualties().alias("casualties")
            self.originals.replace(
                tables.records(UNITS, *UNIT_KEY, "veh_make_id", casualty_count)
            )
            contributions_df = _contributions(self.originals.read(), before=1, after=1)
            self.make_totals.replace(_sum_per_make(contributions_df))

    def _start_units(self, tables: CrashTables) -> None:
        if not self.units.exists():
            self.units.replace(tables.distinct.units)

    def _record(self, amendments_df: DataFrame) -> None:
        """Upsert the latest amendment, incoming or existing, into the ledger per affected key."""
        existing_df = semi_join(self.ledger.read(), amendments_df, UNIT_KEY)
        self.ledger.upsert(
            resolve_amendments(union_by_name([amendments_df, existing_df]))
        )


def _contributions(units: DataFrame, *, before: int, after: int) -> DataFrame:
    """Return each row's contribution to its make's totals, weighted by ``before`` and ``after``."""
    casualty_count = col("casualties")
    amounts = (lit(before), lit(after), casualty_count * before, casualty_count * after)
    return units.select("veh_make_id", *amounts).toDF("veh_make_id", *_MAKE_TOTALS)


def _sum_per_make(contributions_df: DataFrame) -> DataFrame:
    totals = [sum_or_zero(name).alias(name) for name in _MAKE_TOTALS]
    # A make that only appeared in a superseded amendment has no rows before or after.
    has_rows = col("rows_before") + col("rows_after") > 0
    return contributions_df.groupBy("veh_make_id").agg(*totals).filter(has_rows)


def version_units(tables: CrashTables) -> DataFrame:
    """Build an SCD Type 2 history of each unit's casualty counts, with version 0 as first reported."""
    amendments_df = valid_amendments(tables.amendments)
    initial_versions_df = (
        tables.units.dropna(subset=UNIT_KEY)
        .groupBy(*UNIT_KEY)
        .agg(
            lit(0).alias("version"),
            F.min("report_ts").alias("valid_from"),
            lit(False).alias("deleted"),
            *(F.max(name).alias(name) for name in COUNT_COLUMNS),
        )
    )
    first_changes_df = amendments_df.groupBy(*UNIT_KEY).agg(
        F.min("amended_ts").alias("valid_to")
    )
    changes_df = amendments_df.select(
        *UNIT_KEY,
        *PRECEDENCE,
        is_deletion().alias("deleted"),
        *(when(~is_deletion(), col(name)).alias(name) for name in COUNT_COLUMNS),
    )
    hot_keys = find_hot_keys(amendments_df, UNIT_KEY)
    amended_versions_df = sequence_rows(
        changes_df.distinct(), UNIT_KEY, PRECEDENCE, hot_keys
    ).select(
        *UNIT_KEY,
        col("position").cast("int").alias("version"),
        "amendment_id",
        col("amended_ts").alias("valid_from"),
        col("next.amended_ts").alias("valid_to"),
        "deleted",
        *COUNT_COLUMNS,
    )
    return union_by_name(
        [
            amended_versions_df,
            join_aggregated(initial_versions_df, first_changes_df, UNIT_KEY, "left"),
        ]
    )


# Entry points. Given the ``work_dir`` of an earlier run, a job resumes from its stored tables.


def merge_unit_amendments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the amendments into a stored units table, quarantining invalid ones."""
    store = AmendedUnits(spark, work_dir or scratch_folder(spark))
    return store.merge(open_tables(spark, data_dir))


def refresh_make_casualties(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply amendments to the stored casualty totals per make, returning before and after values."""
    store = AmendedUnits(spark, work_dir or scratch_folder(spark))
    return store.refresh_make_totals(open_tables(spark, data_dir))


def quarantined_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the amendments that a merge would quarantine, with the reason for each."""
    return rejected_amendments(open_tables(spark, data_dir).amendments)


def unit_version_history(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the version history of each unit's counts, used for point-in-time reporting."""
    return publish(
        version_units(open_tables(spark, data_dir)), output_path, file_format
    )
