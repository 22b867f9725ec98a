"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from wreckoner.schema import TABLES, TableSpec
from wreckoner.session import start_session
from wreckoner.sources.tables import CrashTables

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "string": "VARCHAR",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def create_local_session() -> SparkSession:
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to catch jobs that treat wall-clock times as instants.
            "spark.sql.session.timeZone": "America/Chicago",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_dir(scale: str) -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the samples {scale}",
            pytrace=False,
        )
    return os.path.join(folder, scale)


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from row mappings, filling missing columns with nulls."""
    rows = list(rows)
    assert all(set(row) <= set(spec.columns) for row in rows)
    fields = [
        (name, ARROW_TYPES[data_type]) for name, data_type in spec.columns.items()
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl)


def make_crash_tables(
    spark: SparkSession, **rows_by_table: Sequence[Mapping]
) -> CrashTables:
    """Build CrashTables from the given rows. Unspecified tables are empty."""
    return CrashTables(
        lambda name: make_df(spark, TABLES[name], rows_by_table.get(name, []))
    )


def write_data_dir(folder: Path, **rows_by_table: Sequence[Mapping]) -> str:
    """Write all tables as Parquet files. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, spec in TABLES.items():
        pq.write_table(
            make_arrow_table(spec, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def open_duckdb(data_dir: str):
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    with open_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing floats to nine significant digits."""
    actual = sort_rows(df.collect())
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that column names, types and rows match the statement's result in DuckDB."""
    expected_schema = run_sql(data_dir, f"DESCRIBE {statement}")
    columns = [(name, DUCKDB_TYPES[data_type]) for name, data_type in df.dtypes]
    assert columns == [column[:2] for column in expected_schema]
    assert_rows_equal(df, run_sql(data_dir, statement))


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan, which is final once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    """Sum a metric over all shuffle exchanges. The DataFrame must already be collected."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(n)) for n in range(node.children().size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the rows unchanged, incrementing ``read_counter`` each time a row is read."""

    def increment_counter() -> bool:
        read_counter.add(1)
        return True

    return df.filter(udf(increment_counter, "boolean").asNondeterministic()())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config, restoring it on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
