"""Validate and load delivered CSV files with varying schemas and data quality.

A delivery is a row of ``file_id``, ``table_name`` and the file contents as ``csv_text``. Each file
is parsed using its own header, matched case-insensitively. Files missing a required column and
lines with an unparseable key are quarantined without failing the load.

Header-dependent values are computed once per file, so each line only needs to be split and have
its fields selected by position.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    element_at,
    explode,
    isnull,
    lit,
    lower,
    ltrim,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wreckoner.functions.csv_text import (
    field_at,
    is_non_blank,
    leading_lines,
    split_fields,
    split_lines,
)
from wreckoner.functions.text import (
    INTEGER_TYPES,
    is_unreadable_integer,
    parse_integer,
    parse_timestamp,
)
from wreckoner.operators.keyed import union_by_name
from wreckoner.schema import COUNT_COLUMNS, RECORD_TABLES, UNIT_KEY, UNITS, TableSpec
from wreckoner.session import map_concurrently
from wreckoner.sources.files import publish, write_table
from wreckoner.sources.scratch import materialise, scratch_folder
from wreckoner.sources.tables import CrashTables, open_tables

_BYTE_ORDER_MARK = "\ufeff"
_HEADER_COLUMN = "struct<name: string, position: int>"
_EXTRA = "struct<name: string, value: string>"


def read_deliveries(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each non-empty file as one delivery row, including its ``file_path``.

    ``paths`` is keyed by table name. Each file is read as a single value, so this suits many small
    files. For large files, see :mod:`wreckoner.sources.loading`.
    """
    file_path = col("_metadata.file_path")
    return union_by_name(
        spark.read.text(path, wholetext=True).select(
            xxhash64(file_path).alias("file_id"),
            lit(name).alias("table_name"),
            ltrim("value", lit(_BYTE_ORDER_MARK)).alias("csv_text"),
            file_path,
        )
        for name, path in paths.items()
    )


def validate_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Report missing required columns, field count mismatches and invalid integers per file."""
    field_count = size("fields")
    header_count = size("header")
    is_data = _is_data_line()
    return (
        _explode_lines(_parse_headers(deliveries_df), [*UNIT_KEY, *COUNT_COLUMNS])
        .groupBy("file_id", "table_name", "missing_columns")
        .agg(
            count_if(is_data).alias("data_lines"),
            count_if(is_data & (field_count < header_count)).alias("short_lines"),
            count_if(is_data & (field_count > header_count)).alias("long_lines"),
            count_if(is_data & (_invalid_integer_fields(UNIT_KEY) != "")).alias(
                "bad_key_lines"
            ),
            count_if(is_data & (_invalid_integer_fields(COUNT_COLUMNS) != "")).alias(
                "bad_count_lines"
            ),
        )
    )


def parse_deliveries(deliveries_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse the loadable lines of one table's files into typed rows, keeping duplicates.

    Missing columns and unparseable counts or timestamps become null. ``extras`` holds the name and
    value of every non-null column that is not in the table's schema, sorted by name.
    """
    header_columns = transform(
        "header", lambda name, index: struct(name, index).cast(_HEADER_COLUMN)
    )
    unknown_columns = F.filter(
        header_columns, lambda column: ~column["name"].isin(*spec.columns)
    )
    files_df = (
        _parse_headers(deliveries_df.filter(col("table_name") == spec.name))
        .filter(col("missing_columns") == "")
        .withColumn("unknown", sort_array(unknown_columns))
    )

    def build_extra(column: Column) -> Column:
        return struct(column["name"], field_at("fields", column["position"])).cast(
            _EXTRA
        )

    extras = F.filter(
        transform("unknown", build_extra), lambda extra: extra["value"].isNotNull()
    )
    typed_columns = [
        _parse_field(name, data_type).alias(name)
        for name, data_type in spec.columns.items()
    ]
    return (
        _explode_lines(files_df, spec.columns)
        .withColumn("bad_keys", _evaluate_once(_invalid_integer_fields(spec.key)))
        .filter(_is_data_line() & (col("bad_keys") == ""))
        .select(*typed_columns, extras.alias("extras"))
    )


def quarantine_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the rejected files and lines, each with a reason.

    ``line_nbr`` and ``line`` are null when the whole file is rejected.
    """
    is_known_table = col("table_name").isin([spec.name for spec in RECORD_TABLES])
    file_error = when(~is_known_table, "unknown table").when(
        col("missing_columns") != "", concat(lit("missing "), "missing_columns")
    )
    # In a table keyed by crash_id alone, unit_nbr is just an unknown column.
    is_keyed_by_unit = _lookup_by_table(lambda spec: lit(spec.key == UNIT_KEY))
    lines_df = (
        _explode_lines(
            _parse_headers(deliveries_df).withColumn("file_fault", file_error), UNIT_KEY
        )
        .withColumn("unit_nbr", when(is_keyed_by_unit, col("unit_nbr")))
        .withColumn("bad_keys", _evaluate_once(_invalid_integer_fields(UNIT_KEY)))
    )
    is_valid_file = isnull("file_fault")
    bad_keys = col("bad_keys")
    # A rejected file is represented by its first line, which even an empty file has.
    is_rejected = when(is_valid_file, _is_data_line() & (bad_keys != ""))
    return lines_df.filter(is_rejected.otherwise(col("line_nbr") == 1)).select(
        "file_id",
        "table_name",
        coalesce("file_fault", concat(lit("unreadable "), bad_keys)).alias("reason"),
        *(when(is_valid_file, col(name)).alias(name) for name in ("line_nbr", "line")),
    )


def load_deliveries(deliveries_df: DataFrame, folder: str | None = None) -> CrashTables:
    """Build the six deduplicated tables from deliveries and materialise them under ``folder``.

    Rows that differ only in an unknown column are distinct records, so both are kept.
    """

    def load_table(spec: TableSpec) -> tuple[str, DataFrame]:
        return spec.name, materialise(
            parse_deliveries(deliveries_df, spec).distinct(), folder
        )

    tables = dict(
        map_concurrently(deliveries_df.sparkSession, load_table, RECORD_TABLES)
    )
    return CrashTables(tables.__getitem__, deduplicated=True)


def write_quarantine(deliveries_df: DataFrame, folder: str) -> None:
    """Overwrite the ``quarantine`` table under ``folder`` with the rejected files and lines."""
    write_table(quarantine_deliveries(deliveries_df), f"{folder}/quarantine", "parquet")


def publish_delivered_table(
    deliveries_df: DataFrame, spec: TableSpec, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite one typed, deduplicated ``table`` and its ``quarantine`` under ``folder``.

    Unknown columns are kept in ``extras`` as ``name=value`` pairs delimited by ``|``.
    """
    deliveries_df = deliveries_df.filter(col("table_name") == spec.name)
    write_quarantine(deliveries_df, folder)
    pairs = transform(
        "extras", lambda extra: concat_ws("=", extra["name"], extra["value"])
    )
    parsed_df = parse_deliveries(deliveries_df, spec).withColumn(
        "extras", array_join(pairs, "|")
    )
    return publish(parsed_df.distinct(), f"{folder}/table", file_format)


def _parse_headers(deliveries_df: DataFrame) -> DataFrame:
    """Add each file's ``header`` names, ``header_line`` number and ``missing_columns``."""
    header = split_fields(lower(element_at("leading_lines", -1)))
    required = _lookup_by_table(
        lambda spec: lit(sorted(spec.required)).cast("array<string>")
    )
    return (
        _repartition_deliveries(deliveries_df)
        .withColumn("leading_lines", _evaluate_once(leading_lines("csv_text")))
        .withColumn("header", _evaluate_once(header))
        .withColumn("header_line", size("leading_lines"))
        .withColumn("missing_columns", concat_ws(",", array_except(required, "header")))
    )


def _repartition_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Repartition the deliveries if there are too few input files to use all cores.

    Spark cannot split a Parquet row group, and a single one can hold gigabytes of text.
    """
    parallelism = deliveries_df.sparkSession.sparkContext.defaultParallelism
    # The public inputFiles() would fetch the file names from the JVM one at a time.
    if len(deliveries_df._jdf.inputFiles()) >= parallelism:
        return deliveries_df
    return deliveries_df.repartition(parallelism, "file_id")


def _explode_lines(files_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Explode files into one row per ``line``, with ``line_nbr``, ``fields`` and raw ``columns``."""
    # A missing column gets position -1, which never matches a field.
    positions = {
        name: (array_position("header", name) - 1).cast("int") for name in columns
    }
    return (
        files_df.withColumns(positions)
        .select("*", posexplode(split_lines("csv_text")).alias("line_index", "line"))
        .withColumn("line_nbr", col("line_index") + 1)
        .withColumn("fields", _evaluate_once(split_fields(col("line"))))
        .withColumns({name: field_at("fields", name) for name in positions})
    )


def _is_data_line() -> Column:
    return (col("line_nbr") > col("header_line")) & is_non_blank(col("line"))


def _evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row by stopping Spark from inlining it into each filter on it."""
    return explode(array(expr))


def _lookup_by_table(value: Callable[[TableSpec], Column]) -> Column:
    """Return ``value(spec)`` for the row's ``table_name``, or null if the table is unknown."""
    return coalesce(
        *(when(col("table_name") == spec.name, value(spec)) for spec in RECORD_TABLES)
    )


def _invalid_integer_fields(integer_columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the columns that are populated but not valid integers."""
    invalid_names = [
        when(is_unreadable_integer(col(name), UNITS.columns[name]), name)
        for name in integer_columns
    ]
    return concat_ws(",", *invalid_names)


def _parse_field(name: str, data_type: str) -> Column:
    raw_value = col(name)
    if data_type in INTEGER_TYPES:
        return parse_integer(raw_value, data_type)
    return parse_timestamp(raw_value) if data_type == "timestamp_ntz" else raw_value


# Entry points


def check_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivered CSV file before it is loaded."""
    return validate_deliveries(open_tables(spark, data_dir).deliveries)


def quarantined_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered files and lines that a load would quarantine, to return to the sender."""
    return quarantine_deliveries(open_tables(spark, data_dir).deliveries)


def load_raw_units(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Load the delivered unit files into one typed, deduplicated table, quarantining bad input."""
    deliveries_df = open_tables(spark, data_dir).deliveries
    folder = output_path or scratch_folder(spark)
    return publish_delivered_table(deliveries_df, UNITS, folder, file_format)
