"""Write streams to stored tables with exactly-once semantics.

Offsets and state are checkpointed under a work directory, so a job restarted with the same
directory resumes where it stopped. No watermarks are used because reports can arrive months late
and must still be counted. State is never evicted, so it is kept on disk in RocksDB, off the heap.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from wreckoner.session import is_local
from wreckoner.sources.scratch import scratch_folder
from wreckoner.sources.stored_table import StoredTable
from wreckoner.streaming.history import BatchLog

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# These settings are applied temporarily to a shared session, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


class StreamRun:
    """A single run of a streaming job, with its output table and checkpoint under ``work_dir``.

    ``poll_every`` is the trigger interval, such as ``"1 minute"``. If omitted, the run processes
    all available data and stops. Each write method returns the table once the query terminates.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str | None = None,
        poll_every: str | None = None,
    ):
        self._spark = spark
        self._poll_every = poll_every
        work_dir = work_dir or scratch_folder(spark)
        self._table_path = f"{work_dir}/table"
        self._arrivals_path = f"{work_dir}/arrivals"
        self._progress_path = f"{work_dir}/progress"

    def append(self, stream_df: DataFrame) -> DataFrame:
        """Append each row to the table exactly once."""
        self._run(
            stream_df.writeStream.format("parquet").option("path", self._table_path)
        )
        return self._spark.read.schema(stream_df.schema).parquet(self._table_path)

    def append_matches(
        self, stream_df: DataFrame, join_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Log each micro-batch and append the result of ``join_fn(batch, earlier_batches)``.

        ``join_fn`` runs on batch DataFrames, so unlike a stream-stream join it can use data
        skipping and split skewed keys.
        """
        input_log = BatchLog(self._spark, self._arrivals_path, stream_df.schema)
        empty_df = self._spark.read.schema(stream_df.schema).parquet()
        table = BatchLog(
            self._spark, self._table_path, join_fn(empty_df, empty_df).schema
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_df = input_log.write(
                batch_df.sortWithinPartitions("crash_id"), batch_id
            )
            table.write(join_fn(new_df, input_log.read(before=batch_id)), batch_id)

        self._run(stream_df.writeStream.foreachBatch(process_batch))
        return table.read()

    def upsert(
        self,
        aggregated_df: DataFrame,
        key_columns: Sequence[str],
        delete_column: str | None = None,
    ) -> DataFrame:
        """Upsert updated aggregates by key, deleting keys where ``delete_column`` is true.

        Writes are idempotent: a batch replayed after a restart writes the same rows for each key.
        """
        output_df = (
            aggregated_df.drop(delete_column) if delete_column else aggregated_df
        )
        table = StoredTable(
            self._spark, self._table_path, output_df.schema, key_columns
        )
        is_deleted = col(delete_column) if delete_column else None
        writer = aggregated_df.writeStream.outputMode("update")
        self._run(
            writer.foreachBatch(lambda batch_df, _: table.upsert(batch_df, is_deleted))
        )
        return table.read()

    def replace(
        self,
        aggregated_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Apply ``transform`` to a small aggregation and overwrite the table after each batch."""
        table = StoredTable(
            self._spark, self._table_path, transform(aggregated_df).schema
        )
        writer = aggregated_df.writeStream.outputMode("complete")
        self._run(
            writer.foreachBatch(lambda batch_df, _: table.replace(transform(batch_df)))
        )
        return table.read()

    def _run(self, writer: DataStreamWriter) -> None:
        if self._poll_every:
            writer = writer.trigger(processingTime=self._poll_every)
        else:
            writer = writer.trigger(availableNow=True)
        with _QUERY_START_LOCK, _use_state_store_defaults(self._spark):
            query = writer.option("checkpointLocation", self._progress_path).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them at startup."""
    defaults = dict(STATE_STORE_CONFIG)
    if is_local(spark):
        # Each partition has its own state stores, so the default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
