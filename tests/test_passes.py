"""Test how many times multi-output jobs scan their input tables."""

import json
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, input_file_name, lit, raise_error, regexp_extract

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    with_read_counter,
    get_executed_plan,
    settings,
    make_crash_tables,
)
from wreckoner.config import ANALYSIS_NUMBERS, ReportOutputs
from wreckoner.plans import analyses, releases, report
from wreckoner.plans.releases_sql import CLEAN_RECORD_TABLES
from wreckoner.plans.report_sql import REPORT_BY_YEAR, REPORT_ROWS
from wreckoner.schema import CHARGES, DAMAGES, PERSONS, RECORD_TABLES, UNITS
from wreckoner.sources import files, scratch
from wreckoner.sources.tables import CrashTables, open_tables


def track_table_scans(spark, tables, deduplicated=False):
    """Return instrumented tables and a function that reports the scan count for a table."""
    rows_read = {spec.name: spark.sparkContext.accumulator(0) for spec in RECORD_TABLES}
    instrumented = CrashTables(
        lambda name: with_read_counter(tables[name], rows_read[name]),
        deduplicated=deduplicated,
    )
    return (
        instrumented,
        lambda spec: rows_read[spec.name].value / tables[spec.name].count(),
    )


def test_selective_analyses_share_a_scan(spark, awkward_dir, tmp_path):
    tables, count_scans = track_table_scans(
        spark, open_tables(spark, awkward_dir).distinct, deduplicated=True
    )
    report.write_report(tables, ReportOutputs.under(str(tmp_path), "parquet"))
    assert 0 < count_scans(UNITS) <= 8 and 0 < count_scans(PERSONS) <= 7


@pytest.mark.parametrize("records", ["awkward_dir", "empty_dir"])
def test_shared_scans_preserve_results(spark, request, records, tmp_path):
    data_dir = request.getfixturevalue(records)
    outputs = ReportOutputs.under(str(tmp_path), "parquet")
    results = report.write_report(open_tables(spark, data_dir).distinct, outputs)
    assert_matches_sql(results, data_dir, REPORT_ROWS)


def test_shared_scan_error_fails_only_affected_analysis(spark, awkward_dir, tmp_path):
    tables = open_tables(spark, awkward_dir).distinct
    units = tables.units.withColumn("veh_hnr_fl", raise_error("lost").cast("string"))
    broken = CrashTables(
        lambda n: units if n == UNITS.name else tables[n], deduplicated=True
    )
    with pytest.raises(report.AnalysisError, match="analysis 4"):
        report.write_report(broken, ReportOutputs.under(str(tmp_path), "parquet"))
    succeeded = {marker.parent.name for marker in tmp_path.glob("*/_SUCCESS")}
    assert succeeded == {
        f"analysis_{number}" for number in ANALYSIS_NUMBERS if number != 4
    }


def test_top_states_and_colours_broadcast_is_reused_across_joins(spark, awkward_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = analyses.SPEEDING_MAKES.answer(open_tables(spark, awkward_dir))
        result.collect()
    assert re.search("ReusedExchange .* BroadcastExchange", get_executed_plan(result))


def test_materialised_table_supports_partition_pruning(spark, tmp_path):
    df = spark.range(6).withColumn("rare", col("id") == 4)
    rare_df = scratch.materialise_partitioned(df, ["rare"], str(tmp_path)).filter(
        "rare"
    )
    assert_rows_equal(rare_df, [(4, True)])
    assert re.search(r"PartitionFilters: \[[^\]]*rare", get_executed_plan(rare_df))
    assert_rows_equal(
        scratch.materialise_partitioned(df.limit(0), ["rare"], str(tmp_path)).filter(
            "rare"
        ),
        [],
    )


def test_cleaning_computes_summary_without_rereading_output(
    spark, awkward_dir, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    read_table = files.read_table
    monkeypatch.setattr(
        files,
        "read_table",
        lambda *args: with_read_counter(read_table(*args), rows_read),
    )
    for _ in ("written", "overwritten"):
        summary = releases.clean_record_tables(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(summary, awkward_dir, CLEAN_RECORD_TABLES)
    assert rows_read.value == 0


def test_cleaning_stages_only_duplicate_or_invalid_units_partitioned_by_reason(
    spark, tmp_path, monkeypatch
):
    staged_counts = {}
    original_set_aside = releases._set_aside

    def capture_partition_counts(validated_df, spec):
        partition = regexp_extract(input_file_name(), "_fault=(null_key)", 1)
        staged_counts[spec.name] = dict(
            validated_df.groupBy(partition).count().collect()
        )
        return original_set_aside(validated_df, spec)

    monkeypatch.setattr(releases, "_set_aside", capture_partition_counts)
    units = [{"crash_id": n, "unit_nbr": 1} for n in (*range(200), 0, None)]
    releases.clean_tables(make_crash_tables(spark, units=units), str(tmp_path))
    assert staged_counts[UNITS.name] == {"": 2, "null_key": 1}


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_cleaning_preserves_extra_columns_and_quarantines_all_invalid_duplicates(
    spark, tmp_path, file_format
):
    keys = [{"crash_id": n, "unit_nbr": 1} for n in (1, 2, None)]
    base = make_crash_tables(spark, units=[keys[0], keys[2], keys[2]], charges=keys * 2)
    extras = {UNITS.name: lit(7), CHARGES.name: lit(" seen ")}
    tables = CrashTables(
        lambda name: (
            base[name].withColumn("a.b", extras[name]) if name in extras else base[name]
        )
    )
    summary = releases.clean_tables(tables, str(tmp_path), file_format)
    assert_rows_equal(
        summary.filter("rows_read > 0"),
        [("units", 3, 0, 2, 0, 0, 0, 1, 17), ("charges", 6, 6, 2, 2, 1, 0, 1, 2)],
    )
    path = str(tmp_path / "charges.parquet")
    charges = files.read_table(spark, path, tables.charges.schema, file_format)
    assert_rows_equal(charges, [(1, 1, None, None, "SEEN")])
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    actual = sorted(
        (name, reason, json.loads(record)["a.b"]) for name, reason, record in quarantine
    )
    invalid_charges = [
        ("charges", "null_key", " seen "),
        ("charges", "orphan", " seen "),
    ]
    assert actual == sorted([*invalid_charges, ("units", "null_key", 7)] * 2)


def test_yearly_report_shares_scans_and_lists_years_without_extra_scan(
    spark, awkward_dir, monkeypatch
):
    rows_read = {
        spec.name: spark.sparkContext.accumulator(0) for spec in report.QUERIED_TABLES
    }

    def materialise_with_read_counter(df, folder):
        materialised_df = scratch.materialise(df, folder)
        for spec in report.QUERIED_TABLES:
            if set(spec.required) <= set(df.columns):
                return with_read_counter(materialised_df, rows_read[spec.name])
        return materialised_df

    monkeypatch.setattr(report, "materialise", materialise_with_read_counter)
    assert_matches_sql(
        report.report_by_year(spark, awkward_dir), awkward_dir, REPORT_BY_YEAR
    )
    tables = open_tables(spark, awkward_dir).distinct
    for spec, max_scans in [(UNITS, 8), (PERSONS, 7), (CHARGES, 2), (DAMAGES, 1)]:
        assert 0 < rows_read[spec.name].value <= max_scans * tables[spec.name].count()


@pytest.mark.parametrize(
    ("strays", "years"),
    [
        ({}, {2021}),
        ({"units": [{"crash_id": 2}]}, {2021, None}),
        ({"units": [{"crash_ts": datetime(2019, 1, 1)}]}, {2021, None}),
        ({"damages": [{"crash_id": 2}]}, {2021, None}),
        ({"charges": [{"crash_id": None}]}, {2021, None}),
    ],
)
def test_years_include_crash_years_and_null_for_unmatched_rows(spark, strays, years):
    units = [
        {"crash_id": 1, "crash_ts": datetime(year, 1, 1)} for year in (2021, 2021, 2022)
    ]
    tables = make_crash_tables(
        spark, **strays | {"units": units + strays.get("units", [])}
    )
    assert report.with_crash_year(tables).years == years
