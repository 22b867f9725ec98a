"""Tests for streaming jobs that stop and restart while out-of-order records arrive in batches."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    read_rows,
    collect_rows,
    settings,
)
from wreckoner.catalogue import discover_jobs
from wreckoner.schema import TABLES, UNITS
from wreckoner.streaming import monitors, monitors_sql
from wreckoner.streaming.arrivals import StreamingTables
from wreckoner.streaming.runner import STATE_STORE_CONFIG

STREAMED_TABLES = ("units", "primary_person", "charges", "unit_amendments")


class StreamHarness:
    """Manages the input and work directories of a streaming job under test."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.data_dir = folder / "data"
        self.work_dir = folder / "work"

    def deliver(self, table_name, rows):
        table_dir = self.data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(TABLES[table_name], rows), table_dir / ".arriving"
        )
        (table_dir / ".arriving").rename(file_path)

    def run(self, job, **options):
        return job(self.spark, str(self.data_dir), str(self.work_dir), **options)

    def commits(self):
        return sorted((self.work_dir / "progress" / "commits").glob("[0-9]"))

    def lose_last_commit(self):
        """Simulate a failure between writing a micro-batch and committing it to the checkpoint."""
        commit = self.commits()[-1]
        commit.unlink()
        commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.mark.parametrize("name", discover_jobs(monitors))
def test_exactly_once_output_across_restarts_and_replays(feed, awkward_dir, name):
    job = getattr(monitors, name)
    if job is monitors.stream_hit_and_run_alerts:
        feed.deliver("primary_person", read_rows(awkward_dir, "primary_person"))
    for batch_index in range(3):
        for table_name in STREAMED_TABLES:
            feed.deliver(table_name, read_rows(awkward_dir, table_name)[batch_index::3])
        result_df = feed.run(job)
        if batch_index == 1:
            feed.lose_last_commit()
    assert_matches_sql(result_df, awkward_dir, getattr(monitors_sql, name.upper()))


def test_late_arriving_female_record_permanently_retracts_crash(feed):
    def run_batch(*rows):
        feed.deliver(
            "primary_person", [{"crash_id": n, "prsn_gndr_id": sex} for n, sex in rows]
        )
        return feed.run(monitors.stream_no_female_crashes)

    assert_rows_equal(run_batch((1, "MALE"), (2, None)), [(1, 1), (2, 1)])
    assert_rows_equal(run_batch((1, "FEMALE"), (2, None)), [(2, 1)])
    assert_rows_equal(run_batch((1, "UNKNOWN"), (2, "female")), [(2, 2)])


def test_deduplication_drops_only_exact_duplicates(feed):
    units = [
        {"vin": None, "veh_make_id": "NA"},
        {"vin": "NA", "veh_make_id": None},
        {"vin": "", "veh_make_id": "NA"},
        {"report_ts": datetime(2022, 1, 1, microsecond=1)},
        {"report_ts": datetime(2022, 1, 1, microsecond=2)},
        {},
    ]
    feed.deliver("units", units * 2)
    assert len(collect_rows(feed.run(monitors.stream_load_units))) == len(units)


def test_most_duplicates_are_dropped_before_state_store(spark, feed):
    feed.deliver("units", [{"crash_id": max(i % 300, 200)} for i in range(30_000)])
    writer = (
        StreamingTables(spark, str(feed.data_dir))
        .records(UNITS, "crash_id")
        .writeStream
    )
    query = writer.trigger(availableNow=True).start(
        format="noop", checkpointLocation=str(feed.work_dir)
    )
    query.awaitTermination()
    state_operator = query.lastProgress.stateOperators[0]
    assert state_operator.numRowsUpdated == 100
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 1000


def test_batch_join_prunes_persons_scan_by_crash_id(spark):
    persons_df = spark.range(400_000).selectExpr(
        "id AS crash_id",
        "1 AS unit_nbr",
        "'DRIVER' AS prsn_type_id",
        "'CLASS C' AS drvr_lic_cls_id",
    )
    batch_df = spark.createDataFrame(
        [(7, 1), (9, 1), (399_000, 1)], "crash_id long, unit_nbr int"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        alerts_df = monitors.join_stored(
            batch_df, monitors.store_licensed_drivers(persons_df)
        )
        assert len(alerts_df.collect()) == 3
    scan = alerts_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 3 < scan.metrics().apply("numOutputRows").value() <= 40_000


def test_hot_unit_key_triggers_skew_join(spark):
    def make_records(num_rows, key_expr, charge_expr):
        string_columns = ("citation_nbr", *monitors.VEHICLE_COLUMNS)
        return spark.range(num_rows, numPartitions=8).selectExpr(
            f"{key_expr} AS crash_id",
            "1 AS unit_nbr",
            f"{charge_expr} AS charge",
            *(f"string(id) AS {name}" for name in string_columns),
        )

    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    previous_df = make_records(6000, "if(id % 3 = 0, 0, id)", "string(NULL)")
    with settings(spark, skew_join_conf):
        matches_df = monitors.match_speeding_units(
            make_records(2, "id", "'SPEED'"), previous_df
        )
        assert len(matches_df.collect()) == 2001
        assert "skew=true" in get_executed_plan(matches_df)


def test_missing_input_raises_analysis_exception(feed):
    with pytest.raises(AnalysisException, match="units.parquet"):
        feed.run(monitors.stream_load_units)


def test_polling_stream_processes_new_files(spark, feed):
    def wait_for_batches(num_batches):
        deadline = time.monotonic() + 120
        while len(feed.commits()) < num_batches:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    feed.deliver("units", [{"crash_id": 1}])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            feed.run, monitors.stream_load_units, poll_every="1 second"
        )
        try:
            wait_for_batches(1)
            feed.deliver("units", [{"crash_id": 1}, {"crash_id": 2}])
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(future.result().select("crash_id"), [(1,), (2,)])
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_CONFIG)
