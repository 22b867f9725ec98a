"""Load the six record tables from CSV paths.

Columns are matched by header name, in any order and case, and unknown columns are kept as strings.
Values are not trimmed or case-folded, and ZIP codes remain strings. Unparseable counts and
timestamps become null. A missing input, a missing required column or an unparseable key fails the
load; to quarantine such input and continue, see :mod:`wreckoner.sources.deliveries`.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    split,
    trim,
    when,
    xxhash64,
)

from wreckoner.functions.measures import sum_or_zero
from wreckoner.functions.text import INTEGER_TYPES, column_named, parse_integer
from wreckoner.operators.keyed import union_by_name
from wreckoner.schema import RECORD_TABLES, TableSpec
from wreckoner.session import map_concurrently, overriding, small_tasks
from wreckoner.sources.files import read_csv
from wreckoner.sources.scratch import materialise
from wreckoner.sources.tables import CrashTables

logger = logging.getLogger(__name__)

CsvOptions = Mapping[str, str | bool]

_COPIES = "_copies"
_STORED_AS = {"spark.sql.parquet.compression.codec": "zstd"}
_SEPARATOR, _NO_TEXT = "\x1f", "\x1e"
# Spark's header mismatch errors have no stable error class, but all contain this text.
_HEADER_MISMATCH = "CSV header"
_PATTERN_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


class InputError(ValueError):
    """An input is missing, lacks a required column or contains an unparseable key."""


class LoadedTables(CrashTables):
    """Deduplicated tables that track how many times each row occurred in the input."""

    def __init__(self, counted_tables: Mapping[str, DataFrame]):
        super().__init__(
            lambda name: counted_tables[name].drop(_COPIES), deduplicated=True
        )
        self._counted = counted_tables

    def summary(self) -> DataFrame:
        """Return row counts before and after deduplication, and distinct crashes, per table."""
        return union_by_name(
            df.agg(
                lit(name).alias("table_name"),
                sum_or_zero(_COPIES).alias("rows_read"),
                count("*").alias("rows_kept"),
                count_distinct("crash_id").alias("crashes"),
            )
            for name, df in self._counted.items()
        )


def load_tables(
    spark: SparkSession,
    paths: Mapping[str, str],
    csv_options: CsvOptions | None = None,
    folder: str | None = None,
) -> LoadedTables:
    """Load and deduplicate the tables at ``paths``, which is keyed by table name.

    All inputs are opened and their headers validated before any is parsed. Each table is then
    parsed and deduplicated once, and stored as Parquet under ``folder`` for reuse across jobs.
    """
    inputs = map_concurrently(
        spark,
        lambda spec: CsvInput(spark, spec, paths.get(spec.name), csv_options),
        RECORD_TABLES,
    )
    with small_tasks(spark), overriding(spark, _STORED_AS):
        counted_dfs = map_concurrently(
            spark, lambda csv_input: csv_input.load(folder), inputs
        )
    return LoadedTables({spec.name: df for spec, df in zip(RECORD_TABLES, counted_dfs)})


class CsvInput:
    """One table's CSV file or folder of files."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str | None,
        options: CsvOptions | None,
    ):
        if not path:
            raise InputError(f"no input is configured for table {spec.name}")
        self._spark = spark
        self._spec = spec
        self._path = path
        self._options = options or {}
        try:
            # With enforceSchema=False, Spark fails on a file whose header differs from the first.
            self._of_one_layout = self._read([path], enforceSchema=False)
        except AnalysisException as error:
            raise InputError(
                f"cannot read table {spec.name} from {path}: {error}"
            ) from error

    def load(self, folder: str | None) -> DataFrame:
        """Materialise the distinct rows with their occurrence counts.

        The files are first read assuming they share a header, as they nearly always do. An extra
        scan to group them by header runs only on a suspected mismatch. An unparseable key can also
        indicate one, because later splits of a large file are read without checking its header.
        """
        try:
            return _materialise_with_counts(self._of_one_layout, folder)
        except Exception as error:
            has_invalid_key = isinstance(error, InputError)
            if not has_invalid_key and _HEADER_MISMATCH not in str(error):
                raise
            file_groups = _group_by_header(self._spark, self._path)
            if has_invalid_key and len(file_groups) == 1:
                raise
        logger.info("table %s comes in %d layouts", self._spec.name, len(file_groups))
        return _materialise_with_counts(
            union_by_name(map(self._read, file_groups)), folder
        )

    def _read(self, files: list[str], **options: bool) -> DataFrame:
        raw_df = read_csv(
            self._spark, files, infer_schema=False, **{**self._options, **options}
        )
        return _bind_columns(raw_df, self._spec)


def _materialise_with_counts(rows: DataFrame, folder: str | None) -> DataFrame:
    try:
        return materialise(_count_copies(rows), folder)
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise InputError(error.getMessageParameters()["errorMessage"]) from error


def _count_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate on the exact values of all columns, adding each row's occurrence count.

    Short strings take twice their length in a shuffle, so the string columns are packed into one
    delimited string. Rows that contain the separator or null sentinel use an array instead.
    """
    string_cols = [name for name, data_type in rows.dtypes if data_type == "string"]
    other_cols = [
        column_named(name) for name in rows.columns if name not in string_cols
    ]
    string_array = array(*map(column_named, string_cols))
    concatenated = concat_ws("", *map(column_named, string_cols))
    has_sentinel = concatenated.contains(_SEPARATOR) | concatenated.contains(_NO_TEXT)
    packed = concat_ws(
        _SEPARATOR, *(coalesce(column_named(c), lit(_NO_TEXT)) for c in string_cols)
    )
    counted_df = rows.groupBy(
        *other_cols,
        when(~has_sentinel, packed).alias("_joined"),
        when(has_sentinel, string_array).alias("_apart"),
    ).agg(count("*").alias(_COPIES))

    def unpack_column(name: str) -> Column:
        if name not in string_cols:
            return column_named(name)
        fallback, unpacked = (
            col(array_col)[string_cols.index(name)]
            for array_col in ("_apart", "_parts")
        )
        return when(unpacked != _NO_TEXT, unpacked).otherwise(fallback).alias(name)

    split_df = counted_df.withColumn("_parts", split("_joined", _SEPARATOR))
    return split_df.select(*map(unpack_column, rows.columns), _COPIES)


def _group_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Group the input files by header, scanning them as plain text without parsing the CSV."""
    lines_df = spark.read.text(path)
    headers_df = (
        lines_df.filter(
            (col("_metadata.file_block_start") == 0) & (trim("value") != "")
        )
        .select(
            col("_metadata.file_path").alias("file"),
            xxhash64("value").alias("line"),
            monotonically_increasing_id().alias("position"),
        )
        .groupBy("file")
        .agg(min_by("line", "position"))
    )
    files_by_header = defaultdict(list)
    # Safe to collect: one row per file is no larger than the file listing Spark already holds.
    for file, header_hash in headers_df.collect():
        files_by_header[header_hash].append(
            _PATTERN_CHARACTERS.sub(r"\\\g<0>", unquote(file))
        )
    return sorted(map(sorted, files_by_header.values()))


def _bind_columns(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    names = [name.lower() for name in raw_df.columns]
    missing_cols = [name for name in spec.required if name not in names]
    if missing_cols:
        raise InputError(
            f"table {spec.name} lacks required columns: {', '.join(missing_cols)}"
        )
    known_cols = [
        (
            _cast_column(name, spec) if name in names else lit(None).cast(data_type)
        ).alias(name)
        for name, data_type in spec.columns.items()
    ]
    unknown_cols = [column_named(name) for name in names if name not in spec.columns]
    return raw_df.toDF(*names).select(*known_cols, *unknown_cols)


def _cast_column(name: str, spec: TableSpec) -> Column:
    raw_value = col(name)
    data_type = spec.columns[name]
    if data_type not in INTEGER_TYPES:
        return raw_value.try_cast(data_type)
    parsed_value = parse_integer(raw_value, data_type)
    if name not in spec.key:
        return parsed_value
    error_message = concat(
        lit(f"table {spec.name} has an unreadable {name}: "), raw_value
    )
    return when(
        raw_value.isNotNull(), coalesce(parsed_value, raise_error(error_message))
    )
