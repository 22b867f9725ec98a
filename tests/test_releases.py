import json
from datetime import datetime

import pytest

from tests.support import assert_rows_equal, make_crash_tables, write_data_dir
from wreckoner.config import ConfigError
from wreckoner.plans import analyses, releases
from wreckoner.sources.tables import open_tables


def test_each_anonymisation_level_counts_only_remaining_persons(spark):
    zips = ["07030"] * 4 + ["07030-1234"] + ["07031"] + ["10001"] * 3 + ["10002"] * 2
    zips += ["20001", "7030", None, "UNKNOWN"]
    persons = [
        {"crash_id": n, "drvr_zip": code, "prsn_age": 30 + n % 10}
        for n, code in enumerate(zips)
    ]
    persons += [
        {"drvr_zip": "07030", "prsn_age": 119, "prsn_gndr_id": "MALE", "death_cnt": 1}
    ] * 5
    anonymised = releases.anonymise_persons(
        make_crash_tables(spark, primary_person=persons)
    )
    assert_rows_equal(
        anonymised.groupBy(
            "release_level", "zip_area", "age_band", "prsn_gndr_id", "death_cnt"
        ).count(),
        [
            (1, "07030", 30, None, None, 5),
            (2, "100", 30, None, None, 5),
            (3, None, 30, None, None, 5),
            (4, None, None, None, 1, 1),
        ],
    )


def test_cleaning_reconciles_row_counts_and_is_idempotent(spark, tmp_path):
    key = {"crash_id": 1, "unit_nbr": 1}
    report_ts = datetime(2022, 2, 2)
    units = [
        {
            **key,
            "vin": " é  1",
            "veh_body_styl_id": "motorcycle",
            "report_ts": report_ts,
        },
        {**key, "vin": "É 1", "veh_body_styl_id": "MOTORCYCLE", "report_ts": report_ts},
        {**key, "vin": "Ü", "veh_body_styl_id": " unknown", "report_ts": report_ts},
        {
            **key,
            "vin": "FULL",
            "veh_make_id": "BUT",
            "veh_color_id": "NOT",
            "veh_hnr_fl": "DATED",
        },
        {"crash_id": 2, "vin": "no unit number"},
    ]
    damages = [
        {"crash_id": n, "damaged_property": text}
        for n, text in [(1, ""), (1, "NA"), (2, "wall ")]
    ]
    data_dir = write_data_dir(tmp_path / "in", units=units, damages=damages)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        summary = releases.clean_record_tables(spark, data_dir, output_dir)
    assert_rows_equal(
        summary.filter("rows_read > 0"),
        [("units", 5, 4, 1, 0, 1, 2, 1, 14), ("damages", 3, 3, 0, 1, 1, 0, 1, 1)],
    )
    assert_rows_equal(open_tables(spark, output_dir).units.select("vin"), [("É 1",)])
    assert_rows_equal(analyses.two_wheeler_count(spark, output_dir), [(1,)])
    orphan, null_key = sorted(spark.read.parquet(f"{output_dir}/quarantine").collect())
    assert (orphan.reason, json.loads(orphan.record)) == ("orphan", damages[2])
    assert (null_key.reason, json.loads(null_key.record)["vin"]) == (
        "null_key",
        "no unit number",
    )
    with pytest.raises(ConfigError, match="overwrite"):
        releases.clean_record_tables(spark, data_dir, data_dir)


def test_version_resolution_runs_only_on_duplicate_unit_keys(
    spark, tmp_path, monkeypatch
):
    input_counts = []
    latest_versions = releases._latest_versions

    def capture_input_count(versions):
        input_counts.append(versions.count())
        return latest_versions(versions)

    monkeypatch.setattr(releases, "_latest_versions", capture_input_count)
    units = [{"crash_id": n, "unit_nbr": 1, "vin": "A"} for n in range(200)]
    units += [units[0] | {"vin": " a"}, units[1] | {"report_ts": datetime(2022, 1, 1)}]
    summary = releases.clean_tables(
        make_crash_tables(spark, units=units), str(tmp_path / "clean")
    )
    assert_rows_equal(
        summary.filter("table_name = 'units'"),
        [("units", 202, 1, 0, 0, 1, 1, 200, 3199)],
    )
    assert input_counts == [3]


def test_vins_merge_transitively_only_through_shared_known_make(spark):
    def make_vin(suffix):
        return suffix.rjust(17, "A")

    rows = [
        (make_vin("11"), "FORD", 1),
        (make_vin("12"), "FORD", 1),
        (f" {make_vin('12').lower()} ", "AUDI", 2),
        (make_vin("22"), "AUDI", None),
        (make_vin("13"), "BMW", 3),
        (make_vin("14"), "NA", 4),
        (make_vin("15"), "NA", 5),
        ("0" * 17, "FORD", 6),
    ]
    units = [
        dict(zip(("vin", "veh_make_id", "crash_id"), row)) for row in rows + rows[:1]
    ]
    assert_rows_equal(
        releases.build_vehicle_master(make_crash_tables(spark, units=units)).drop(
            "veh_body_styl_id", "veh_color_id"
        ),
        [
            (make_vin("12"), "|".join(map(make_vin, ("11", "12", "22"))), "AUDI", 4, 2),
            (make_vin("13"), make_vin("13"), "BMW", 1, 1),
            (make_vin("14"), make_vin("14"), None, 1, 1),
            (make_vin("15"), make_vin("15"), None, 1, 1),
        ],
    )
