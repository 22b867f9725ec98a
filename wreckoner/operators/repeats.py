"""Deduplicate wide rows without shuffling every column.

Duplicates are rows that are equal in every column, so a plain ``distinct()`` shuffles all columns
even if the job only uses two. Here the unused columns are replaced by a 128-bit fingerprint. Among
a trillion distinct rows, the probability of any collision is about 1e-15.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, xxhash64
from pyspark.sql.types import AtomicType

from wreckoner.functions.text import column_named

FINGERPRINT_COLUMNS = ("_fingerprint_1", "_fingerprint_2")


def select_deduplicated(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the equivalent of ``df.distinct().select(*columns)`` with a much smaller shuffle."""
    return deduplicate_by_fingerprint(select_with_fingerprint(df, *columns))


def select_with_fingerprint(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` plus a row fingerprint. Nested rows are deduplicated up front instead."""
    if not all(isinstance(field.dataType, AtomicType) for field in df.schema):
        # Spark's hash ignores the position of nulls inside an array or a struct.
        return df.distinct().select(*columns)
    return df.select(*columns, *fingerprint(df))


def deduplicate_by_fingerprint(df: DataFrame) -> DataFrame:
    """Deduplicate and drop the fingerprint columns. Return ``df`` unchanged if it lacks them."""
    return (
        df.distinct().drop(*FINGERPRINT_COLUMNS)
        if set(FINGERPRINT_COLUMNS) <= set(df.columns)
        else df
    )


def fingerprint(df: DataFrame) -> list[Column]:
    """Return two 64-bit hashes of a flat row, including its null mask as xxhash64 skips nulls."""
    columns = [column_named(name) for name in df.columns]
    null_mask_hash = xxhash64(*map(isnull, columns))
    hashes = (xxhash64(null_mask_hash, *columns), xxhash64(*columns, null_mask_hash))
    return [row_hash.alias(name) for row_hash, name in zip(hashes, FINGERPRINT_COLUMNS)]
