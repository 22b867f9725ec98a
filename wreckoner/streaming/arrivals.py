"""Streaming file sources for the crash record tables."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import shiftright

from wreckoner.operators.repeats import FINGERPRINT_COLUMNS, fingerprint
from wreckoner.schema import TABLES, TableSpec
from wreckoner.sources.scratch import hadoop_path
from wreckoner.sources.tables import CrashTables, table_path

MAX_FILES_PER_BATCH = 10_000

# Pickle the mapInArrow function by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class StreamingTables(CrashTables):
    """The tables in ``data_dir``, streamed with their declared schemas. The paths must exist."""

    def __init__(self, spark: SparkSession, data_dir: str):
        def read_stream(name: str) -> DataFrame:
            path = table_path(data_dir, name)
            file_system, location = hadoop_path(spark, path)
            if file_system.isFile(location):
                # The file source requires a directory or glob, so match a single file with a glob.
                path = f"{data_dir}/{{{location.getName()}}}"
            reader = spark.readStream.schema(TABLES[name].ddl)
            return reader.option("maxFilesPerTrigger", MAX_FILES_PER_BATCH).parquet(
                path
            )

        super().__init__(read_stream)

    def records(
        self, spec: TableSpec, *columns: Column | str, where: Column | None = None
    ) -> DataFrame:
        """Select ``columns`` from the first occurrence of each distinct row matching ``where``."""
        df = self[spec.name] if where is None else self[spec.name].filter(where)
        return deduplicate_stream(df, *columns)


def deduplicate_stream(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate a stream on the full row, with no watermark, and select ``columns``.

    State grows with every distinct row, so it stores fingerprints rather than full rows. Spark does
    not deduplicate streams before the shuffle, so a heavily duplicated row would overload one task.
    A map-side deduplication pass reduces this skew.
    """
    fingerprinted = df.select(
        *columns, crash_id_bucket().alias("_block"), *fingerprint(df)
    )
    state_key = ["_block", *FINGERPRINT_COLUMNS]
    locally_deduped = fingerprinted.mapInArrow(
        _deduplicate_within_batches, fingerprinted.schema
    )
    return locally_deduped.dropDuplicates(state_key).drop(*state_key)


def crash_id_bucket() -> Column:
    """Return a bucket number that groups consecutive crash IDs.

    Nearby IDs tend to arrive together, so using it as a key prefix improves state store cache hits.
    """
    return shiftright("crash_id", 8)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed = pa.table(batch).append_column("_row", [np.arange(len(batch))])
        first_rows = indexed.group_by(
            list(FINGERPRINT_COLUMNS), use_threads=False
        ).aggregate([("_row", "min")])
        yield batch.take(first_rows["_row_min"].combine_chunks())
