"""Data quality checks: key conflicts, orphan rows, placeholder values and count mismatches."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    split,
    struct,
    when,
    zeroifnull,
)

from wreckoner import labels
from wreckoner.functions import conditions as C
from wreckoner.functions.measures import sum_or_zero, sum_where
from wreckoner.functions.text import column_named
from wreckoner.operators.joins import join_aggregated
from wreckoner.operators.key_filter import prefiltered_semi_join
from wreckoner.operators.keyed import union_by_name
from wreckoner.schema import (
    CRASH_KEY,
    DAMAGES,
    PERSONS,
    RECORD_TABLES,
    UNIT_KEY,
    UNITS,
    TableSpec,
)
from wreckoner.sources.tables import CrashTables, open_tables

# Maps each profile metric to the single-character code of the cell category it counts.
_CELL_KINDS = {"null_rows": "n", "placeholder_rows": "h", "padded_rows": "p"}


def find_key_conflicts(tables: CrashTables) -> DataFrame:
    """Return unit keys with conflicting rows within a table, and the columns that differ."""

    def name_if_differing(name: str) -> Column:
        value = column_named(name)
        partly_null = count(value).between(1, count("*") - 1)
        return when(partly_null | (F.min(value) != F.max(value)), name.lower())

    def find_table_conflicts(spec: TableSpec) -> DataFrame:
        df = tables[spec.name]
        # Duplicate keys are rare. Find them first to avoid shuffling all columns of the other rows.
        duplicate_keys = df.groupBy(*UNIT_KEY).count().filter(col("count") > 1)
        diff_exprs = [
            name_if_differing(name) for name in sorted(df.columns, key=str.lower)
        ]
        return (
            prefiltered_semi_join(df, duplicate_keys, UNIT_KEY)
            .distinct()
            .groupBy(lit(spec.name).alias("table_name"), *UNIT_KEY)
            .agg(
                count("*").alias("versions"),
                concat_ws(",", *diff_exprs).alias("differing_columns"),
            )
            .filter(col("versions") > 1)
        )

    return union_by_name([find_table_conflicts(UNITS), find_table_conflicts(PERSONS)])


def audit_orphans(tables: CrashTables) -> DataFrame:
    """Count the rows per table that an inner join would drop due to null or unmatched keys.

    Units are checked against persons, and every other table against units.
    """
    key_dfs = {spec.name: tables.records(spec, *spec.key) for spec in RECORD_TABLES}
    crash_key_dfs = {DAMAGES.name: key_dfs.pop(DAMAGES.name), UNITS.name: tables.units}
    ref_tables = dict.fromkeys(key_dfs, UNITS.name) | {UNITS.name: PERSONS.name}
    return union_by_name(
        [
            _audit_keys(key_dfs, UNIT_KEY, ref_tables),
            _audit_keys(crash_key_dfs, CRASH_KEY, {DAMAGES.name: UNITS.name}),
        ]
    )


def _audit_keys(
    dfs: Mapping[str, DataFrame], key: Sequence[str], ref_tables: Mapping[str, str]
) -> DataFrame:
    """Check referential integrity for each pair in ``ref_tables``, counting keys in one shuffle."""
    table_ids = {name: lit(index) for index, name in enumerate(dfs)}
    key_counts = (
        union_by_name(
            df.select(*key, table_ids[name].alias("_table")) for name, df in dfs.items()
        )
        .groupBy(*key)
        .agg(*(count_if(col("_table") == table_ids[name]).alias(name) for name in dfs))
    )
    has_null_key = C.any_column(key, isnull)

    def build_audit(name: str, ref_table: str) -> Column:
        is_orphan = ~has_null_key & (col(name) > 0) & (col(ref_table) == 0)
        return struct(
            lit(name).alias("table_name"),
            sum_or_zero(name).alias("row_count"),
            sum_where(name, has_null_key).alias("null_key_rows"),
            sum_where(name, is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
            sum_where(name, ~has_null_key & ~is_orphan).alias("matched_rows"),
        )

    audits = array(
        *(build_audit(name, ref_table) for name, ref_table in ref_tables.items())
    )
    return key_counts.agg(audits.alias("audits")).select(inline("audits"))


def profile_columns(tables: CrashTables) -> DataFrame:
    """Count null, placeholder, space-padded and distinct values for each column of each table.

    Columns are identified by a global ``column`` index, which is only resolved to a name in the
    final step. Values are compared in their native data type, with one aggregation per type.
    """
    column_names = []
    category_counts = []
    values_by_type = defaultdict(list)
    for spec in RECORD_TABLES:
        df = tables[spec.name]
        category_counts.append(
            _count_cell_kinds(tables, spec, first_column=len(column_names))
        )
        for data_type, values in _unpivot_by_type(
            df, first_column=len(column_names)
        ).items():
            values_by_type[data_type].append(values)
        column_names += [[spec.name, name.lower()] for name in df.columns]
    distinct_counts = [
        union_by_name(values)
        .dropna()
        .distinct()
        .groupBy("column")
        .agg(count("*").alias("values"))
        for values in values_by_type.values()
    ]
    # Include every column index so that columns of empty tables still appear in the profile.
    all_columns = tables.units.sparkSession.range(
        len(column_names), numPartitions=1
    ).toDF("column")
    name = get(lit(column_names), col("column").cast("int"))
    return (
        union_by_name([all_columns, *category_counts, *distinct_counts])
        .groupBy(name[0].alias("table_name"), name[1].alias("column_name"))
        .agg(
            sum_or_zero("count").alias("row_count"),
            *(
                sum_where("count", col("kind") == code).alias(metric)
                for metric, code in _CELL_KINDS.items()
            ),
            sum_or_zero("values").alias("distinct_values"),
        )
    )


def _count_cell_kinds(
    tables: CrashTables, spec: TableSpec, first_column: int
) -> DataFrame:
    """Count records by ``column`` and ``kind``, shuffling each as one character per cell."""

    def classify_cell(name: str, data_type: str) -> Column:
        cell = column_named(name)
        code = when(cell.isNull(), _CELL_KINDS["null_rows"])
        if data_type == "string":
            is_padded = cell.startswith(" ") | cell.endswith(" ")
            code = code.when(
                cell.isin(*labels.PLACEHOLDER_LABELS), _CELL_KINDS["placeholder_rows"]
            )
            code = code.when(is_padded, _CELL_KINDS["padded_rows"])
        return code.otherwise("-")

    encoded_row = concat(
        *(classify_cell(*column) for column in tables[spec.name].dtypes)
    )
    return (
        tables.records(spec, encoded_row.alias("letters"))
        .groupBy("letters")
        .count()
        .select("count", posexplode(split("letters", "")).alias("column", "kind"))
        .withColumn("column", col("column") + first_column)
    )


def _unpivot_by_type(df: DataFrame, first_column: int) -> dict[str, DataFrame]:
    """Unpivot into one DataFrame of ``column`` index and ``value`` pairs per data type."""
    columns_by_type = defaultdict(list)
    for index, (name, data_type) in enumerate(df.dtypes, start=first_column):
        columns_by_type[data_type].append(column_named(name).alias(str(index)))
    return {
        data_type: df.select(*columns)
        .unpivot([], None, "column", "value")
        .withColumn("column", col("column").cast("int"))
        for data_type, columns in columns_by_type.items()
    }


def find_death_mismatches(tables: CrashTables) -> DataFrame:
    """Return units that report fewer deaths than their primary person record."""
    persons = (
        tables.persons.filter(C.has_deaths())
        .groupBy(*UNIT_KEY)
        .agg(F.max("death_cnt").alias("person_deaths"))
    )
    units = tables.units.groupBy(*UNIT_KEY).agg(F.max("death_cnt").alias("unit_deaths"))
    return join_aggregated(persons, units, UNIT_KEY).filter(
        zeroifnull("unit_deaths") < col("person_deaths")
    )


# Entry points


def unit_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit keys with conflicting rows, which cause join fan-out."""
    return find_key_conflicts(open_tables(spark, data_dir))


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with null or unmatched join keys in each table."""
    return audit_orphans(open_tables(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column, counting nulls and placeholder labels separately."""
    return profile_columns(open_tables(spark, data_dir))


def death_count_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the death counts of units and persons."""
    return find_death_mismatches(open_tables(spark, data_dir))
