"""Command-line interface."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from wreckoner.catalogue import get_all_jobs
from wreckoner.config import (
    ANALYSIS_NUMBERS,
    ConfigError,
    ReportConfig,
    validate_output_paths,
)
from wreckoner.plans.report import run_report
from wreckoner.schema import DELIVERIES, RECORD_TABLES, TABLES
from wreckoner.session import map_concurrently, start_session
from wreckoner.sources.deliveries import read_deliveries
from wreckoner.sources.files import write_table
from wreckoner.sources.loading import InputError, load_tables
from wreckoner.sources.tables import table_path

MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Configuration and input errors exit with a message instead of a traceback."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wreckoner").setLevel(logging.INFO)
    try:
        options.command(options)
    except (AnalysisException, ConfigError, InputError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wreckoner", description="Road-collision analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting; may be given several times",
    )
    commands = parser.add_subparsers(required=True)

    report = commands.add_parser(
        "report", help="load CSV tables and write the ten answers"
    )
    report.add_argument(
        "config", help="YAML file of input paths, output paths and format"
    )
    report.add_argument(
        "--only",
        type=int,
        nargs="+",
        choices=ANALYSIS_NUMBERS,
        metavar="N",
        help="which analyses",
    )
    report.set_defaults(command=_handle_report)

    load = commands.add_parser(
        "load", help="load CSV tables into a folder of Parquet tables"
    )
    load.add_argument("config", help="the same YAML file as for the report")
    load.add_argument("data_dir", help="folder whose six record tables are overwritten")
    load.set_defaults(command=_handle_load)

    gather = commands.add_parser(
        "gather", help="store CSV files unparsed, for the raw-file jobs"
    )
    gather.add_argument("config", help="the same YAML file as for the report")
    gather.add_argument(
        "data_dir", help="folder whose table of deliveries is overwritten"
    )
    gather.set_defaults(command=_handle_gather)

    run = commands.add_parser("run", help="run one job on a folder of Parquet tables")
    run.add_argument(
        "job", choices=get_all_jobs(), metavar="job", help="see the command 'jobs'"
    )
    run.add_argument("data_dir")
    run.add_argument(
        "--output", help="folder to overwrite with the result, instead of showing it"
    )
    run.add_argument("--format", default="parquet", help="file format of the output")
    run.add_argument(
        "--work-dir", help="where a stream or merge keeps its tables between runs"
    )
    run.add_argument(
        "--poll-every", help="keep a stream running, for example '1 minute'"
    )
    run.set_defaults(command=_run)

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form NAME=VALUE")
    return name, value


def _handle_report(options: argparse.Namespace) -> None:
    config = ReportConfig.from_yaml(options.config)
    if options.only:
        config = config.only(options.only)
    run_report(start_session(dict(options.conf)), config).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _handle_load(options: argparse.Namespace) -> None:
    config = ReportConfig.from_yaml(options.config)
    spark = start_session(dict(options.conf))
    paths = {
        spec.name: table_path(options.data_dir, spec.name) for spec in RECORD_TABLES
    }
    validate_output_paths(paths.values(), config.inputs.values(), spark)
    tables = load_tables(spark, config.inputs, config.csv_options)
    map_concurrently(
        spark, lambda name: write_table(tables[name], paths[name], "parquet"), paths
    )
    tables.summary().show()


def _handle_gather(options: argparse.Namespace) -> None:
    config = ReportConfig.from_yaml(options.config)
    deliveries_df = read_deliveries(start_session(dict(options.conf)), config.inputs)
    write_table(deliveries_df, table_path(options.data_dir, DELIVERIES.name), "parquet")


def _run(options: argparse.Namespace) -> None:
    job = get_all_jobs()[options.job]
    job_params = inspect.signature(job).parameters
    optional_args = {"work_dir": options.work_dir, "poll_every": options.poll_every}
    job_kwargs = {name: value for name, value in optional_args.items() if value}
    for name in job_kwargs.keys() - job_params.keys():
        raise ConfigError(f"{options.job} takes no --{name.replace('_', '-')}")
    spark = start_session(dict(options.conf))
    if options.output:
        input_paths = (table_path(options.data_dir, name) for name in TABLES)
        validate_output_paths([options.output], input_paths, spark)
    job_writes_output = "output_path" in job_params
    if job_writes_output:
        job_kwargs |= {"output_path": options.output, "file_format": options.format}
    result_df = job(spark, options.data_dir, **job_kwargs)
    if not options.output:
        result_df.show(MAX_DISPLAY_ROWS)
    elif not job_writes_output:
        write_table(result_df, options.output, options.format)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in get_all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job)}")
