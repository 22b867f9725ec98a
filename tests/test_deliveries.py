import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests import brute_force
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    read_rows,
    collect_rows,
    write_data_dir,
)
from wreckoner.plans.report import report_from_raw_files
from wreckoner.plans.report_sql import REPORT_ROWS
from wreckoner.schema import DAMAGES, DELIVERIES, RECORD_TABLES, TABLES, UNITS
from wreckoner.sources import deliveries
from wreckoner.sources.tables import open_tables

KEY_COLUMN_TYPES = {"crash_id": "bigint", "unit_nbr": "int"}
COUNT_COLUMN_TYPES = {"tot_injry_cnt": "int", "death_cnt": "int"}


def missing_columns(file):
    spec = TABLES.get(file["table_name"])
    required = spec.required if spec else ()
    return ",".join(
        sorted(set(required) - set(brute_force.parse_csv_header(file["csv_text"])))
    )


def checked(file):
    header = brute_force.parse_csv_header(file["csv_text"])
    lines = [
        fields for _, _, fields in brute_force.parse_csv_lines(file["csv_text"])[1:]
    ]
    return (
        file["file_id"],
        file["table_name"],
        missing_columns(file),
        len(lines),
        sum(len(fields) < len(header) for fields in lines),
        sum(len(fields) > len(header) for fields in lines),
        sum(
            bool(
                brute_force.find_unparseable_columns(
                    dict(zip(header, fields)), KEY_COLUMN_TYPES
                )
            )
            for fields in lines
        ),
        sum(
            bool(
                brute_force.find_unparseable_columns(
                    dict(zip(header, fields)), COUNT_COLUMN_TYPES
                )
            )
            for fields in lines
        ),
    )


def expected_quarantine_rows(files):
    for file in files:
        source = (file["file_id"], file["table_name"])
        if file["table_name"] not in TABLES:
            yield *source, "unknown table", None, None
        elif missing_columns(file):
            yield *source, f"missing {missing_columns(file)}", None, None
        else:
            header = brute_force.parse_csv_header(file["csv_text"])
            key_types = {
                name: KEY_COLUMN_TYPES[name] for name in TABLES[file["table_name"]].key
            }
            for line_number, line, fields in brute_force.parse_csv_lines(
                file["csv_text"]
            )[1:]:
                if invalid_columns := brute_force.find_unparseable_columns(
                    dict(zip(header, fields)), key_types
                ):
                    yield *source, f"unreadable {','.join(invalid_columns)}", line_number, line


def test_read_deliveries_reads_whole_files_and_strips_bom(spark, tmp_path):
    csv_texts = [
        "crash_id,damaged_property\r\n1,FAÇADE\r\n",
        "damaged_property,crash_id\n\nGATE,2",
    ]
    (tmp_path / "plain.csv").write_bytes(csv_texts[0].encode())
    (tmp_path / "marked.csv").write_bytes(csv_texts[1].encode("utf-8-sig"))
    raw_df = deliveries.read_deliveries(spark, {DAMAGES.name: str(tmp_path)})
    assert_rows_equal(raw_df.select("csv_text"), zip(csv_texts))
    assert_rows_equal(
        deliveries.validate_deliveries(raw_df).select("data_lines"), [(1,), (1,)]
    )
    parsed_df = deliveries.parse_deliveries(raw_df, DAMAGES)
    assert_rows_equal(parsed_df, [(1, "FAÇADE", []), (2, "GATE", [])])


def test_each_file_is_validated_against_its_own_header(spark, data_dir):
    files = read_rows(data_dir, DELIVERIES.name)
    assert_rows_equal(deliveries.check_raw_files(spark, data_dir), map(checked, files))


def test_quarantine_lists_skipped_files_and_rejected_lines(spark, data_dir):
    files = read_rows(data_dir, DELIVERIES.name)
    assert_rows_equal(
        deliveries.quarantined_deliveries(spark, data_dir),
        expected_quarantine_rows(files),
    )


def test_unit_files_load_into_one_typed_table(spark, data_dir):
    expected = brute_force.load_delivered_rows(
        read_rows(data_dir, DELIVERIES.name), UNITS
    )
    units = deliveries.load_raw_units(spark, data_dir)
    assert dict(units.dtypes) == {**UNITS.columns, "extras": "string"}
    assert_rows_equal(units, (row.values() for row in expected))


def test_deliveries_stored_in_one_file_are_parsed_in_parallel(spark, typical_dir):
    parsed_df = deliveries.parse_deliveries(
        open_tables(spark, typical_dir).deliveries, UNITS
    )
    num_partitions = parsed_df.select(spark_partition_id()).distinct().count()
    assert num_partitions >= min(2, spark.sparkContext.defaultParallelism)


def test_load_raw_units_is_idempotent(spark, awkward_dir, tmp_path):
    first_load = collect_rows(
        deliveries.load_raw_units(spark, awkward_dir, str(tmp_path))
    )
    assert_rows_equal(
        deliveries.load_raw_units(spark, awkward_dir, str(tmp_path)), first_load
    )
    files = read_rows(awkward_dir, DELIVERIES.name)
    expected = expected_quarantine_rows(
        file for file in files if file["table_name"] == UNITS.name
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "quarantine")), expected)


def test_report_from_raw_files_uses_valid_rows_and_quarantines_the_rest(
    spark, data_dir, tmp_path
):
    files = read_rows(data_dir, DELIVERIES.name)
    loaded_dir = write_data_dir(tmp_path / "loaded")
    for spec in RECORD_TABLES:
        rows = brute_force.load_delivered_rows(files, spec)
        extras = [row.pop("extras") for row in rows]
        table = make_arrow_table(spec, rows).append_column("extras", [extras])
        pq.write_table(table, f"{loaded_dir}/{spec.name}.parquet")
    report = report_from_raw_files(spark, data_dir, str(tmp_path / "report"))
    assert_matches_sql(report, loaded_dir, REPORT_ROWS)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "report/quarantine")),
        expected_quarantine_rows(files),
    )


@pytest.mark.parametrize(
    ("field", "value"),
    [
        ('""', None),
        ("NA", "NA"),
        ("  padded ", "  padded "),
        ('"a, b"', "a, b"),
        (r'"12\" PIPE"', '12" PIPE'),
        (r'"\",\""', '","'),
        (r"back\slash", r"back\slash"),
        pytest.param(
            '"' + r"long \", " * 50_000 + '"', 'long ", ' * 50_000, id="very long"
        ),
    ],
)
def test_field_quoting(spark, field, value):
    file = {
        "table_name": DAMAGES.name,
        "csv_text": f"DAMAGED_PROPERTY,crash_id\r\n{field}, 007",
    }
    parsed_df = deliveries.parse_deliveries(make_df(spark, DELIVERIES, [file]), DAMAGES)
    assert collect_rows(parsed_df) == [(7, value, [])]


def test_unbalanced_quotes_and_duplicate_columns_do_not_block_other_files(spark):
    csv_texts = [
        'crash_id,damaged_property\n1,"open\n2,mid"dle\n3,"',
        "crash_id,crash_id,damaged_property,x,x\n4,5,GATE,a,b",
        "crash_id,damaged_property\n6,FENCE",
    ]
    files = [{"table_name": DAMAGES.name, "csv_text": text} for text in csv_texts]
    parsed_df = deliveries.parse_deliveries(make_df(spark, DELIVERIES, files), DAMAGES)
    assert (6, "FENCE", []) in collect_rows(parsed_df)
