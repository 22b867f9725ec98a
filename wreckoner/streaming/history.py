"""Micro-batch history tables, with range filters to limit how much of them each batch scans."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright
from pyspark.sql.types import StructType

from wreckoner.sources.scratch import hadoop_path

MAX_RANGES = 64


@dataclass(frozen=True)
class BatchLog:
    """A table partitioned by batch ID. A replayed batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and return a DataFrame backed by the written files."""
        partition_path = f"{self.path}/batch={batch_id}"
        df.write.parquet(partition_path, mode="overwrite")
        return self.spark.read.schema(self.schema).parquet(partition_path)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        file_system, location = hadoop_path(self.spark, self.path)
        paths = [self.path] if file_system.exists(location) else []
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add("batch", "long")
        )
        df = reader.parquet(*paths)
        return (df if before is None else df.filter(col("batch") < before)).drop(
            "batch"
        )


def build_crash_range_filter(batch_df: DataFrame) -> Column:
    """Build a predicate of at most ``MAX_RANGES`` ranges covering every crash ID in a batch.

    On a table sorted by ``crash_id``, Parquet predicate pushdown skips data outside these ranges.
    The more scattered the batch's IDs are, the wider the ranges become.
    """
    for shift_bits in range(12, 64, 4):
        buckets = batch_df.dropna(subset="crash_id").groupBy(
            shiftright("crash_id", shift_bits)
        )
        ranges = (
            buckets.agg(F.min("crash_id"), F.max("crash_id"))
            .limit(MAX_RANGES + 1)
            .collect()
        )
        if len(ranges) <= MAX_RANGES:
            break
    return reduce(
        or_, (col("crash_id").between(*bounds) for _, *bounds in ranges), lit(False)
    )
