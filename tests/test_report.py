"""End-to-end tests, from the configuration file to the ten analysis outputs."""

import os
from dataclasses import replace

import pytest
import yaml
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    collect_rows,
    run_sql,
    sample_dir,
    settings,
    make_crash_tables,
)
from wreckoner import cli
from wreckoner.config import (
    ANALYSIS_NUMBERS,
    INPUT_KEYS,
    ConfigError,
    ReportConfig,
    ReportOutputs,
)
from wreckoner.plans import analyses_sql, details_sql
from wreckoner.plans.report import (
    AnalysisError,
    compute_answers_by_year,
    get_records_with_year,
    run_report,
    with_crash_year,
    write_report,
)
from wreckoner.plans.report_sql import REPORT_BY_YEAR, REPORT_ROWS
from wreckoner.schema import DAMAGES
from wreckoner.sources.tables import CrashTables, open_tables


@pytest.fixture(scope="module")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="module")
def csv_inputs(spark, small_dir, tmp_path_factory):
    """Write the tables as CSV with uppercase headers and reversed column order."""
    csv_dir = tmp_path_factory.mktemp("csv")
    tables = open_tables(spark, small_dir)
    for name in INPUT_KEYS.values():
        columns = [column.upper() for column in reversed(tables[name].columns)]
        tables[name].select(columns).write.csv(
            str(csv_dir / name),
            header=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    return {key: str(csv_dir / name) for key, name in INPUT_KEYS.items()}


@pytest.fixture
def report_settings(csv_inputs, tmp_path):
    return {
        "INPUT_FILE_PATHS": dict(csv_inputs),
        "OUTPUT_PATHS": {
            f"output_path_{n}": str(tmp_path / f"out{n}") for n in ANALYSIS_NUMBERS
        },
        "FILE_FORMAT": {"Output": "parquet"},
    }


@pytest.fixture
def config_file(report_settings, tmp_path):
    path = tmp_path / "report.yaml"
    path.write_text(yaml.safe_dump(report_settings))
    return str(path)


def test_report_from_csv_writes_each_analysis_with_its_own_schema(
    spark, small_dir, config_file
):
    config = ReportConfig.from_yaml(config_file)
    assert_matches_sql(run_report(spark, config), small_dir, REPORT_ROWS)
    sixth_df, tenth_df = (
        spark.read.parquet(config.outputs.paths[number]) for number in (6, 10)
    )
    assert_matches_sql(sixth_df, small_dir, analyses_sql.INJURY_RANK_MAKES)
    assert collect_rows(tenth_df) == run_sql(small_dir, analyses_sql.SPEEDING_MAKES)


def test_analysis_failure_is_isolated_and_rerun_succeeds(spark, small_dir, tmp_path):
    tables = open_tables(spark, small_dir)
    outputs = ReportOutputs.under(str(tmp_path), "json")
    bad_df = tables.damages.withColumn(
        "damaged_property", raise_error("lost").cast("string")
    )

    def run_failing_report():
        with pytest.raises(AnalysisError, match="analysis 9"):
            write_report(
                CrashTables(
                    lambda name: bad_df if name == DAMAGES.name else tables[name]
                ),
                outputs,
            )
        return {marker.parent.name for marker in tmp_path.glob("*/_SUCCESS")}

    all_outputs = {f"analysis_{number}" for number in ANALYSIS_NUMBERS}
    assert run_failing_report() == all_outputs - {"analysis_9"}
    assert_matches_sql(write_report(tables, outputs), small_dir, REPORT_ROWS)
    assert run_failing_report() == all_outputs


def test_crash_year_join_respects_broadcast_threshold(spark, awkward_dir):
    tables = open_tables(spark, awkward_dir)
    years = tables.units.select("crash_id", lit(2022).alias("crash_year"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in get_executed_plan(
            get_records_with_year(tables, DAMAGES, years)
        )
        assert_matches_sql(
            compute_answers_by_year(with_crash_year(tables)),
            awkward_dir,
            REPORT_BY_YEAR,
        )


def test_csv_output_preserves_padded_and_null_labels(spark, tmp_path):
    unit = {"unit_nbr": 1, "veh_color_id": "RED", "veh_lic_state_id": "TX"}
    person = {
        "unit_nbr": 1,
        "prsn_ethnicity_id": "A",
        "drvr_lic_type_id": "DRIVER LICENSE",
    }
    labels = dict(enumerate([None, "  ", " VAN ", "VAN"]))
    tables = make_crash_tables(
        spark,
        units=[
            {"crash_id": n, "veh_make_id": label, "veh_body_styl_id": label, **unit}
            for n, label in labels.items()
        ],
        primary_person=[{"crash_id": n, **person} for n in labels],
        charges=[{"crash_id": n, "unit_nbr": 1, "charge": "SPEED"} for n in labels],
    )
    outputs = ReportOutputs({n: str(tmp_path / str(n)) for n in (7, 10)}, "csv")
    styles = [(7, rank, label) for rank, label in labels.items() if label]
    makes = [(10, rank + 1, label) for rank, label in labels.items()]
    for _ in ("written", "overwritten"):
        assert_rows_equal(
            write_report(tables, outputs).select("analysis", "place", "label"),
            styles + makes,
        )


def test_output_format_defaults_to_csv(report_settings):
    del report_settings["FILE_FORMAT"]
    assert ReportConfig.from_mapping(report_settings).outputs.file_format == "csv"


@pytest.mark.parametrize(
    ("section", "key"),
    [("INPUT_FILE_PATHS", "Restrict"), ("OUTPUT_PATHS", "output_path_7")],
)
def test_config_error_names_missing_key(report_settings, section, key):
    del report_settings[section][key]
    with pytest.raises(ConfigError, match=f"{section}.{key}"):
        ReportConfig.from_mapping(report_settings)


@pytest.mark.parametrize("path", ["report/2", "report/2/", "report", "report/2/inner"])
def test_rejects_overlapping_output_paths(path):
    with pytest.raises(ConfigError, match="overwrite"):
        ReportOutputs({1: path, 2: "report/2"})


def test_rejects_output_path_that_overwrites_input(report_settings):
    config = ReportConfig.from_mapping(report_settings)
    with pytest.raises(ConfigError, match="overwrite"):
        replace(
            config,
            inputs={"units": "data/units.csv"},
            outputs=ReportOutputs({1: "data"}),
        )


@pytest.mark.parametrize(
    "spelling", ["{}/records", "file://{}/records", "{}/x/../records", "{}/link"]
)
def test_overwrite_check_resolves_equivalent_paths(spark, tmp_path, spelling):
    (tmp_path / "link").symlink_to(tmp_path / "records")
    inputs = {"units": os.path.relpath(tmp_path / "records" / "units.csv")}
    with pytest.raises(ConfigError, match="overwrite"):
        run_report(
            spark, ReportConfig(inputs, ReportOutputs({1: spelling.format(tmp_path)}))
        )


def test_cli_writes_only_selected_analyses(spark, small_dir, config_file, tmp_path):
    cli.main(["report", config_file, "--only", "2"])
    assert [path.name for path in tmp_path.glob("out*")] == ["out2"]
    output_df = spark.read.parquet(str(tmp_path / "out2"))
    assert_matches_sql(output_df, small_dir, analyses_sql.TWO_WHEELER_COUNT)


def test_cli_loads_tables_and_runs_job(spark, small_dir, config_file, tmp_path):
    data_dir = str(tmp_path / "tables")
    output = str(tmp_path / "register")
    cli.main(["load", config_file, data_dir])
    cli.main(
        ["run", "two_wheeler_register", data_dir, "--output", output, "--format", "orc"]
    )
    assert_rows_equal(
        spark.read.orc(output), run_sql(small_dir, details_sql.TWO_WHEELER_REGISTER)
    )


def test_cli_ingests_and_checks_raw_files(spark, small_dir, config_file, tmp_path):
    data_dir = str(tmp_path / "tables")
    output = str(tmp_path / "checks")
    cli.main(["gather", config_file, data_dir])
    cli.main(["run", "check_raw_files", data_dir, "--output", output])
    line_count = (
        spark.read.parquet(output)
        .filter("table_name = 'units'")
        .agg(F.sum("data_lines"))
    )
    assert_rows_equal(line_count, run_sql(small_dir, "SELECT count(*) FROM units"))


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["report", "absent.yaml"], "cannot read the configuration absent.yaml"),
        (["run", "casualty_cube", "data", "--work-dir", "work"], "takes no --work-dir"),
        (
            ["run", "casualty_cube", "data", "--output", "data"],
            "would overwrite data/units",
        ),
    ],
)
def test_cli_reports_invalid_arguments(capsys, arguments, message):
    with pytest.raises(SystemExit, match="1"):
        cli.main(arguments)
    assert message in capsys.readouterr().err


def test_cli_describes_every_job(capsys):
    cli.main(["jobs"])
    assert all(line.endswith(".") for line in capsys.readouterr().out.splitlines())
