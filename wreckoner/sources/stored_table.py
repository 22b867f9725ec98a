"""A Parquet table that remains readable during writes.

Overwriting a directory in place leaves the table unreadable if the job fails midway, and rewrites
all data for even a small change. Instead, each write goes to a new versioned directory, either a
full ``snapshot`` or a set of keyed ``changes``, and is committed once Spark writes its ``_SUCCESS``
marker. Reads merge the latest snapshot with later change sets. Concurrent writers are unsupported.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from wreckoner.sources.scratch import hadoop_path

_SNAPSHOT = "snapshot"
_CHANGES = "changes"


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table at ``path``, compacted after ``max_change_sets`` upserts.

    Directories written by this instance are deleted once two newer snapshots exist, giving readers
    one snapshot interval to finish. Directories written by previous runs are never deleted.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    max_change_sets: int = 50
    _own_folders: list[str] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return bool(self._live_folders())

    def read(self) -> DataFrame:
        """Read the current table. The result is valid until two more snapshots are written."""
        paths = [f"{self.path}/{name}" for name in self._live_folders()]
        snapshot = self.spark.read.schema(self.schema).parquet(*paths[:1])
        if len(paths) < 2:
            return snapshot
        change_schema = (
            StructType(list(self.schema)).add("_set", "long").add("_deleted", "boolean")
        )
        changes = self.spark.read.schema(change_schema).parquet(*paths[1:])
        join_condition = [snapshot[name].eqNullSafe(changes[name]) for name in self.key]
        latest = changes.groupBy(*self.key).agg(
            max_by(struct("*"), "_set").alias("_latest")
        )
        upserts = (
            latest.select("_latest.*")
            .filter(~col("_deleted"))
            .select(*self.schema.names)
        )
        return snapshot.join(changes, join_condition, "left_anti").unionByName(upserts)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by writing ``df`` as a new snapshot."""
        expired_folders = set(self.obsolete_folders()).intersection(self._own_folders)
        self._write(df.select(*self.schema.names), self._next_number(), _SNAPSHOT)
        for folder in expired_folders:
            file_system, location = hadoop_path(self.spark, folder)
            file_system.delete(location, True)
            self._own_folders.remove(folder)

    def upsert(self, df: DataFrame, is_deleted: Column | None = None) -> None:
        """Upsert ``df``, replacing all stored rows with a matching key (null-safe).

        ``df`` must have one row per key. Rows where ``is_deleted`` is true delete their key.
        """
        is_deleted = lit(False) if is_deleted is None else is_deleted
        live_folders = self._live_folders()
        if not live_folders:
            self.replace(df.filter(~is_deleted))
            return
        version = self._next_number()
        metadata_columns = [
            lit(version).cast("long").alias("_set"),
            is_deleted.alias("_deleted"),
        ]
        self._write(df.select(*self.schema.names, *metadata_columns), version, _CHANGES)
        if len(live_folders) >= self.max_change_sets:
            self.compact()

    def compact(self) -> None:
        """Merge the change sets into a new snapshot so that later reads avoid a join."""
        if len(self._live_folders()) > 1:
            self.replace(self.read())

    def obsolete_folders(self) -> list[str]:
        """List directories older than the latest snapshot, safe to delete once readers finish."""
        snapshot = next(iter(self._live_folders()), "")
        return [
            f"{self.path}/{name}" for name in self._newest_first() if name < snapshot
        ]

    def _write(self, df: DataFrame, version: int, write_type: str) -> None:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        folder = f"{self.path}/{version:09d}-{write_type}"
        writer.parquet(folder)
        self._own_folders.append(folder)

    def _next_number(self) -> int:
        return int(next(self._newest_first(), "0").partition("-")[0]) + 1

    def _newest_first(self) -> Iterator[str]:
        file_system, pattern = hadoop_path(self.spark, f"{self.path}/[0-9]*-*")
        for status in reversed(file_system.globStatus(pattern) or []):
            yield status.getPath().getName()

    def _live_folders(self) -> list[str]:
        """List the latest committed snapshot, followed by the change sets committed after it."""
        live_folders = []
        for name in self._newest_first():
            file_system, success_marker = hadoop_path(
                self.spark, f"{self.path}/{name}/_SUCCESS"
            )
            if file_system.exists(success_marker):
                live_folders.insert(0, name)
                if name.endswith(_SNAPSHOT):
                    break
        return live_folders
