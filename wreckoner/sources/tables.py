"""Access to the crash record tables by name."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from wreckoner import schema
from wreckoner.operators.repeats import select_with_fingerprint, select_deduplicated


class CrashTables:
    """The tables of one crash dataset, each loaded lazily by ``read_table(name)``.

    Rows that match on all columns are duplicates. Deduplication requires a shuffle, so jobs apply
    it only where duplicates would affect the result: use :meth:`records` to count or sum a few
    columns, and :attr:`distinct` when most columns are needed. Tables marked ``deduplicated`` are
    not deduplicated again.
    """

    def __init__(
        self, read_table: Callable[[str], DataFrame], *, deduplicated: bool = False
    ):
        self._read = cache(read_table)
        self._deduplicated = deduplicated

    @staticmethod
    def of(**dataframes: DataFrame) -> CrashTables:
        """Wrap DataFrames from any source, keyed by table name."""
        return CrashTables(dataframes.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    @property
    def deduplicated(self) -> bool:
        """Whether the tables are known to contain no duplicate rows."""
        return self._deduplicated

    @cached_property
    def distinct(self) -> CrashTables:
        """The same tables with duplicate rows removed."""
        if self._deduplicated:
            return self
        return CrashTables(lambda name: self[name].distinct(), deduplicated=True)

    def records(
        self,
        spec: schema.TableSpec,
        *columns: Column | str,
        where: Column | None = None,
    ) -> DataFrame:
        """Select ``columns`` from the rows matching ``where``, deduplicated on the full row."""
        df = self[spec.name] if where is None else self[spec.name].filter(where)
        return (
            df.select(*columns)
            if self._deduplicated
            else select_deduplicated(df, *columns)
        )

    def fingerprinted(
        self,
        spec: schema.TableSpec,
        *columns: Column | str,
        where: Column | None = None,
    ) -> DataFrame:
        """Like :meth:`records`, but keep any duplicates and identify them by a row fingerprint.

        This lets a downstream operator deduplicate as part of a shuffle it already performs.
        """
        df = self[spec.name] if where is None else self[spec.name].filter(where)
        return (
            df.select(*columns)
            if self._deduplicated
            else select_with_fingerprint(df, *columns)
        )

    @property
    def units(self) -> DataFrame:
        return self[schema.UNITS.name]

    @property
    def persons(self) -> DataFrame:
        return self[schema.PERSONS.name]

    @property
    def charges(self) -> DataFrame:
        return self[schema.CHARGES.name]

    @property
    def damages(self) -> DataFrame:
        return self[schema.DAMAGES.name]

    @property
    def endorsements(self) -> DataFrame:
        return self[schema.ENDORSEMENTS.name]

    @property
    def restrictions(self) -> DataFrame:
        return self[schema.RESTRICTIONS.name]

    @property
    def amendments(self) -> DataFrame:
        return self[schema.AMENDMENTS.name]

    @property
    def deliveries(self) -> DataFrame:
        return self[schema.DELIVERIES.name]


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, either a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def open_tables(spark: SparkSession, data_dir: str) -> CrashTables:
    """Open the Parquet tables in ``data_dir``."""
    return CrashTables(lambda name: spark.read.parquet(table_path(data_dir, name)))
