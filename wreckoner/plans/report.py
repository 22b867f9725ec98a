"""Run all ten analyses on a single load of the tables.

Each result is written to its own folder with its own schema. The jobs return the results in one
long-format table of ``analysis``, ``place``, ``label``, ``detail`` and ``amount``. Outputs are
always overwritten, so an interrupted job can safely be rerun.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from wreckoner.config import ReportConfig, ReportOutputs, validate_output_paths
from wreckoner.operators.joins import join_salted_with_hot_keys
from wreckoner.operators.keyed import union_by_name
from wreckoner.operators.skew import find_hot_keys
from wreckoner.plans.amendments import AmendedUnits
from wreckoner.plans.analyses import ANALYSES, Analysis, RowSubset
from wreckoner.schema import CHARGES, CRASH_KEY, DAMAGES, PERSONS, UNITS, TableSpec
from wreckoner.session import map_concurrently, small_tasks
from wreckoner.sources.deliveries import load_deliveries, write_quarantine
from wreckoner.sources.files import publish
from wreckoner.sources.loading import load_tables
from wreckoner.sources.scratch import (
    materialise,
    materialise_partitioned,
    scratch_folder,
    temporary_folder,
)
from wreckoner.sources.tables import CrashTables, open_tables

logger = logging.getLogger(__name__)

QUERIED_TABLES = (UNITS, PERSONS, CHARGES, DAMAGES)


class AnalysisError(RuntimeError):
    """An analysis could not be computed or written."""


class DatedTables(CrashTables):
    """Deduplicated tables with a ``crash_year`` column, and the distinct ``years`` across them."""

    def __init__(self, dated_tables: Mapping[str, DataFrame], years: set[int | None]):
        super().__init__(dated_tables.__getitem__, deduplicated=True)
        self.years = years


def run_report(spark: SparkSession, config: ReportConfig) -> DataFrame:
    """Load the configured CSV tables and write the results of all ten analyses."""
    validate_output_paths(config.outputs.paths.values(), config.inputs.values(), spark)
    with temporary_folder(spark) as folder:
        tables = load_tables(spark, config.inputs, config.csv_options, folder)
        return write_report(tables, config.outputs)


def write_report(tables: CrashTables, outputs: ReportOutputs) -> DataFrame:
    """Write the analysis results concurrently and return the rows read back from the outputs.

    A failed analysis fails the job, but the other results are still written and are not rolled back.
    """

    def write_analysis(analysis: Analysis) -> DataFrame:
        path = outputs.paths[analysis.number]
        try:
            written_df = analysis.publish(
                inputs[analysis.number], path, outputs.file_format
            )
        except Exception as error:
            raise AnalysisError(
                f"analysis {analysis.number} was not written to {path}"
            ) from error
        logger.info("wrote analysis %d to %s", analysis.number, path)
        return _to_report_rows(
            analysis, _with_rank_from_row_order(analysis, written_df)
        )

    spark = tables.units.sparkSession
    outputs.refuse_overlap(spark)
    analyses = [analysis for analysis in ANALYSES if analysis.number in outputs.paths]
    with small_tasks(spark), temporary_folder(spark) as folder:
        try:
            inputs = share_scans(tables, analyses, folder)
        except Exception:
            # The error may come from a column that only one analysis reads.
            logger.warning(
                "no scan is shared, as a table could not be read", exc_info=True
            )
            inputs = dict.fromkeys(outputs.paths, tables)
        return union_by_name(map_concurrently(spark, write_analysis, analyses))


def share_scans(
    tables: CrashTables,
    analyses: Sequence[Analysis],
    folder: str | None,
    group_cols: Sequence[str] = (),
) -> dict[int, CrashTables]:
    """Return the input tables for each analysis, keyed by analysis number.

    When several analyses need only the ``rare_rows`` of a table, a single scan materialises those
    rows under ``folder``, including ``group_cols``, and each analysis reads only its own partition.
    Tables that may contain duplicates are passed through, as deduplication needs every column.
    """
    inputs = {analysis.number: tables for analysis in analyses}
    all_subsets = {
        analysis.number: analysis.rare_rows
        for analysis in analyses
        if analysis.rare_rows
    }
    for spec in QUERIED_TABLES:
        subsets = {
            number: subset
            for number, subset in all_subsets.items()
            if subset.table == spec.name
        }
        if len(subsets) < 2 or not tables.deduplicated:
            continue
        tagged_df = _tag_rows_by_analysis(
            tables[spec.name], subsets, [*spec.key, *group_cols]
        )
        partitioned_df = materialise_partitioned(tagged_df, ["_analysis"], folder)
        for number in subsets:
            subset_df = partitioned_df.filter(col("_analysis") == number).drop(
                "_analysis"
            )
            inputs[number] = _replace_tables(tables, {spec.name: subset_df})
    return inputs


def _tag_rows_by_analysis(
    df: DataFrame, subsets: Mapping[int, RowSubset], key: list[str]
) -> DataFrame:
    """Emit each row once per analysis that needs it, with the analysis number in ``_analysis``."""
    conditions = {number: subset.condition() for number, subset in subsets.items()}
    analysis_numbers = array(
        *(when(condition, number) for number, condition in conditions.items())
    )
    columns = sorted({name for subset in subsets.values() for name in subset.columns})
    return (
        df.filter(reduce(or_, conditions.values()))
        .select(*key, *columns, explode(analysis_numbers).alias("_analysis"))
        .dropna(subset="_analysis")
    )


def _replace_tables(
    tables: CrashTables, overrides: Mapping[str, DataFrame]
) -> CrashTables:
    def get_table(name: str) -> DataFrame:
        return overrides[name] if name in overrides else tables[name]

    return CrashTables(get_table, deduplicated=tables.deduplicated)


def with_crash_year(tables: CrashTables, folder: str | None = None) -> DatedTables:
    """Add ``crash_year`` to the queried tables: the year of the earliest crash timestamp, or null.

    Each table is deduplicated and joined to the years once, then materialised under ``folder`` for
    all ten analyses. Its distinct years are collected by an observation during the write.
    """
    crash_year = F.year(F.min("crash_ts")).alias("crash_year")
    years_df = materialise(tables.units.groupBy("crash_id").agg(crash_year), folder)
    observations = {spec.name: Observation() for spec in QUERIED_TABLES}
    # Wrap the year in a struct so that collect_set keeps nulls.
    distinct_years = collect_set(struct("crash_year")).alias("years")

    def materialise_table(spec: TableSpec) -> tuple[str, DataFrame]:
        df = get_records_with_year(tables, spec, years_df).observe(
            observations[spec.name], distinct_years
        )
        return spec.name, materialise(df, folder)

    dated_tables = dict(
        map_concurrently(years_df.sparkSession, materialise_table, QUERIED_TABLES)
    )
    return DatedTables(
        dated_tables,
        {year for obs in observations.values() for (year,) in obs.get["years"]},
    )


def get_records_with_year(
    tables: CrashTables, spec: TableSpec, years_df: DataFrame
) -> DataFrame:
    """Join a table's required columns to the crash year, salting the skewed catch-all crash ID."""
    hot_keys = find_hot_keys(tables[spec.name], CRASH_KEY)
    records_df = tables.records(spec, *spec.required)
    return join_salted_with_hot_keys(
        records_df, years_df, CRASH_KEY, hot_keys, "left", may_broadcast=True
    )


def compute_answers_by_year(
    tables: DatedTables, folder: str | None = None
) -> DataFrame:
    """Compute all ten analyses per ``crash_year``, covering every year in the same table scans.

    The result is backed by rows materialised under ``folder``, which defaults to a scratch folder.
    """
    group_cols = ["crash_year"]
    inputs = share_scans(tables, ANALYSES, folder, group_cols)
    results = [
        _to_report_rows(
            analysis, analysis.ranked(inputs[analysis.number], group_cols), group_cols
        )
        for analysis in ANALYSES
    ]
    # Count analyses must report 0 for a year that has records but no matching ones.
    count_analyses = [analysis.number for analysis in ANALYSES if not analysis.label]
    years = pa.table([pa.array(tables.years, pa.int32())], group_cols)
    zero_counts_df = tables.units.sparkSession.createDataFrame(years).select(
        *group_cols,
        explode(lit(count_analyses)).alias("analysis"),
        lit(1).alias("place"),
        lit(0).alias("amount"),
    )
    return (
        union_by_name([*results, zero_counts_df])
        .groupBy(*group_cols, "analysis", "place", "label", "detail")
        .agg(F.sum("amount").alias("amount"))
    )


def _with_rank_from_row_order(analysis: Analysis, written_df: DataFrame) -> DataFrame:
    """Restore the ``place`` rank, which most results store only as row order in a single file."""
    if analysis.place:
        return written_df.withColumnRenamed(analysis.place, "place")
    file_order_window = Window.orderBy(monotonically_increasing_id())
    return written_df.coalesce(1).withColumn(
        "place", row_number().over(file_order_window)
    )


def _to_report_rows(
    analysis: Analysis, ranked_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    def col_or_null(name: str | None, data_type: str) -> Column:
        return col(name) if name else lit(None).cast(data_type)

    return ranked_df.select(
        *group_cols,
        lit(analysis.number).alias("analysis"),
        "place",
        col_or_null(analysis.label, "string").alias("label"),
        col_or_null(analysis.detail, "string").alias("detail"),
        col_or_null(analysis.amount, "bigint").alias("amount"),
    )


# Entry points


def report_from_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Load the delivered CSV files and write the report and a quarantine table under one folder."""
    deliveries_df = open_tables(spark, data_dir).deliveries
    output_path = output_path or scratch_folder(spark)
    write_quarantine(deliveries_df, output_path)
    with temporary_folder(spark) as folder:
        outputs = ReportOutputs.under(output_path, file_format)
        return write_report(load_deliveries(deliveries_df, folder), outputs)


def report_by_year(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the report for every crash year, partitioned by ``crash_year``."""
    with temporary_folder(spark) as folder:
        report_df = compute_answers_by_year(
            with_crash_year(open_tables(spark, data_dir), folder), folder
        )
        return publish(report_df, output_path, file_format, partition_by=["crash_year"])


def report_after_amendments(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    file_format: str = "parquet",
    work_dir: str | None = None,
) -> DataFrame:
    """Merge the amendments into the stored units table and write the updated report."""
    tables = open_tables(spark, data_dir)
    outputs = ReportOutputs.under(output_path or scratch_folder(spark), file_format)
    with temporary_folder(spark) as folder:
        store = AmendedUnits(spark, work_dir or folder)
        store.merge(tables)
        store.units.compact()
        units_df = store.units.read()
        amended_tables = CrashTables(
            lambda name: units_df if name == UNITS.name else tables[name]
        )
        return write_report(amended_tables, outputs)
