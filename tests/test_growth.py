"""Scalability tests for per-task data size and shuffle volume."""

from contextlib import nullcontext
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, grouping_id

from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    settings,
    sum_shuffle_metric,
    make_crash_tables,
)
from wreckoner import session
from wreckoner.config import ReportOutputs
from wreckoner.plans import analyses, breakdowns, details, quality, releases, report
from wreckoner.schema import RECORD_TABLES, UNITS
from wreckoner.sources import loading
from wreckoner.sources.tables import CrashTables


def generate_units(spark, count, **overrides):
    """Generate distinct units, two per crash. Overrides are SQL over ``id``; unset columns are null."""
    expressions = {"crash_id": "id div 2", "unit_nbr": "id", **overrides}
    columns = (
        expr(expressions.get(name, "null")).cast(dtype).alias(name)
        for name, dtype in UNITS.columns.items()
    )
    return spark.range(count, numPartitions=3).select(*columns)


def test_cube_partitions_scale_with_input_and_skewed_crash_counts_once(
    spark, monkeypatch
):
    monkeypatch.setattr(breakdowns, "CUBE_ROWS_PER_TASK", 4_000, raising=False)
    units = generate_units(
        spark,
        160_000,
        crash_id="case when id % 4 > 0 then -1 when id % 100 > 0 then id div 12 end",
        veh_lic_state_id="nullif(id % 3, 0)",
        veh_make_id="nullif(id % 5, 0)",
        veh_body_styl_id="id % 2",
        tot_injry_cnt="id % 7",
        death_cnt="id % 2",
    )
    expected = units.cube(*breakdowns.CUBE_DIMENSIONS).agg(
        grouping_id().alias("rolled_up"),
        F.count("*").alias("unit_rows"),
        count_distinct("crash_id").alias("crashes"),
        F.sum("tot_injry_cnt").alias("injuries"),
        F.sum("death_cnt").alias("deaths"),
    )
    units_with_duplicates = units.union(units.filter("unit_nbr < 4000"))
    cube = breakdowns.cube_casualties(CrashTables.of(units=units_with_duplicates))
    assert_rows_equal(cube, expected.select(*cube.columns).collect())
    expected_partitions = max(41, spark.sparkContext.defaultParallelism)
    assert f", {expected_partitions}), REPARTITION_BY_NUM" in get_executed_plan(cube)


@pytest.fixture
def few_conflicts(spark):
    """Return tables where the first unit has a conflicting row and the first four have duplicates."""
    units = generate_units(spark, 5_000).union(generate_units(spark, 4))
    return CrashTables.of(
        units=units.union(generate_units(spark, 1, vin="'A'")), primary_person=units
    )


def test_conflict_detection_shuffles_only_rows_with_duplicate_keys(
    spark, few_conflicts
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        conflicts = quality.find_key_conflicts(few_conflicts)
        assert_rows_equal(conflicts, [("units", 0, 0, 2, "vin")])
    assert 0 < sum_shuffle_metric(conflicts, "shuffleRecordsWritten") < 100


def test_saturated_key_filter_does_not_change_conflicts(few_conflicts, monkeypatch):
    monkeypatch.setattr("wreckoner.operators.key_filter.FILTER_WORDS", 1)
    monkeypatch.setattr("wreckoner.operators.key_filter.BITS_PER_KEY", 1)
    assert_rows_equal(
        quality.find_key_conflicts(few_conflicts), [("units", 0, 0, 2, "vin")]
    )


def test_driver_join_sorts_each_side_once_without_hash_aggregating_units(spark):
    key = {"crash_id": 1, "unit_nbr": 1}
    car = key | {"veh_body_styl_id": "CAR", "veh_make_id": "A"}
    driver = key | {"prsn_type_id": "DRIVER"}
    units = [car, car, car | {"vin": "B"}]
    persons = [driver, driver, driver | {"death_cnt": 1}]
    rates = details.compute_airbag_fatality_rates(
        make_crash_tables(spark, units=units, primary_person=persons)
    )
    plan = get_executed_plan(rates)
    assert "HashAggregate(keys=[crash_id" not in plan and plan.count("Sort [") == 2
    assert_rows_equal(rates, [("A", None, 4, 2, 0.5)])


def test_vehicle_master_shuffles_records_at_most_twice(spark):
    units = generate_units(
        spark, 2_000, vin="left(md5(string(id)), 17)", veh_make_id="'A'"
    )
    vehicles = releases.build_vehicle_master(CrashTables.of(units=units))
    assert [row[2:] for row in vehicles.collect()] == [("A", None, None, 1, 1)] * 2_000
    assert 0 < sum_shuffle_metric(vehicles, "shuffleRecordsWritten") <= 2 * 2_000


def test_vehicle_master_handles_skewed_vin(spark):
    vin_expr = "repeat(if(id < 6, 'A', 'B'), 17)"
    make_expr = "if(id % 3 = 0, 'X', 'Y')"
    units = generate_units(spark, 120_000, vin=vin_expr, veh_make_id=make_expr)
    vehicles = releases.build_vehicle_master(CrashTables.of(units=units))
    assert_rows_equal(
        vehicles.select("vins", "veh_make_id", "unit_rows", "crashes"),
        [("A" * 17, "Y", 6, 3), ("B" * 17, "Y", 119_994, 59_997)],
    )


def test_loading_shuffles_fewer_bytes_than_grouping_by_all_columns(spark, monkeypatch):
    monkeypatch.setattr(loading, "materialise", lambda df, folder: df)
    units = generate_units(
        spark, 1_000, **dict.fromkeys(UNITS.label_columns, "id % 50")
    )
    loaded_df = loading._materialise_with_counts(units, None)
    baseline_df = units.groupBy(*units.columns).count()
    assert_rows_equal(loaded_df, baseline_df.collect())
    assert (
        0
        < sum_shuffle_metric(loaded_df, "dataSize")
        < 0.6 * sum_shuffle_metric(baseline_df, "dataSize")
    )


def test_loading_distinguishes_rows_whose_concatenated_strings_collide(spark):
    # The strings with control characters are synthetic test data.
    texts = [None, "", " ", "a", "a\x1f", "\x1fa", "\x1f", "\x1e", "é"]
    rows = [(first, 1, second) for first in texts for second in texts]
    loaded_df = loading._materialise_with_counts(
        spark.createDataFrame(rows * 2, ["a.b", "n", "c"]), None
    )
    assert_rows_equal(loaded_df, [(*row, 2) for row in rows])


@pytest.fixture
def one_core(spark, monkeypatch):
    """Yield a session that splits inputs by size alone, into partitions of at most 20 kB."""
    monkeypatch.setattr(session, "TASK_BYTES", 20_000, raising=False)
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield spark


def test_large_input_is_loaded_in_small_partitions_and_stored_as_zstd_parquet(
    one_core, tmp_path, monkeypatch
):
    paths = {spec.name: str(tmp_path / spec.name) for spec in RECORD_TABLES}
    for spec in RECORD_TABLES:
        rows = [f"{n % 20_000},1" for n in range(30_000)] if spec is UNITS else []
        (tmp_path / spec.name).write_text("\n".join([",".join(spec.columns), *rows]))
    original_count_copies = loading._count_copies
    partition_counts = []

    def record_partition_count(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_count_copies(df)

    monkeypatch.setattr(loading, "_count_copies", record_partition_count)
    units = loading.load_tables(one_core, paths).units
    assert_rows_equal(
        units.select("crash_id", "unit_nbr"), [(n, 1) for n in range(20_000)]
    )
    assert max(partition_counts) > 10
    assert all(name.endswith(".zstd.parquet") for name in units.inputFiles())


def test_report_reads_large_table_in_small_partitions(one_core, tmp_path, monkeypatch):
    path = str(tmp_path / "units")
    partition_counts = []
    units = generate_units(
        one_core, 10_000, vin="md5(string(id))", veh_body_styl_id="'MOTORCYCLE'"
    )
    units.write.parquet(path)

    tables = CrashTables.of(units=one_core.read.parquet(path))

    def record_partition_count(tables, by):
        partition_counts.append(tables.units.rdd.getNumPartitions())
        return analyses.count_two_wheelers(tables, by)

    analysis = replace(analyses.TWO_WHEELERS, compute=record_partition_count)
    monkeypatch.setattr(report, "ANALYSES", [analysis])
    outputs = ReportOutputs.under(str(tmp_path / "report"), "parquet")
    assert_rows_equal(
        report.write_report(tables, outputs), [(2, 1, None, None, 10_000)]
    )
    assert partition_counts[0] > 10


@pytest.mark.parametrize("fails", [False, True])
@pytest.mark.parametrize(("own", "used"), [("1m", "1m"), ("1g", "16777216")])
def test_small_tasks_caps_partition_size_and_restores_session_conf(
    spark, own, used, fails
):
    scan_key, shuffle_key = session.TASK_SIZE_SETTINGS
    with settings(spark, {scan_key: own}):
        with pytest.raises(OSError) if fails else nullcontext(), session.small_tasks(
            spark
        ):
            assert (spark.conf.get(scan_key), spark.conf.get(shuffle_key)) == (
                used,
                "16777216",
            )
            if fails:
                raise OSError
        assert (spark.conf.get(scan_key), spark.conf.get(shuffle_key, None)) == (
            own,
            None,
        )
