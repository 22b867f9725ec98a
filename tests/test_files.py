import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import raise_error

from tests.support import assert_rows_equal, make_df, collect_rows
from wreckoner.schema import CHARGES
from wreckoner.sources import files
from wreckoner.sources.tables import open_tables


@pytest.fixture
def csv_file(tmp_path):
    path = tmp_path / "input.csv"
    path.write_text('ID,ZIP,Note.Text\n5000000001,07030,NA\n2,,""\n3,10001,"a,b"\n4\n')
    return str(path)


def test_read_csv_uses_header_and_infers_schema(spark, csv_file):
    df = files.read_csv(spark, csv_file)
    assert collect_rows(df) == [
        (5000000001, 7030, "NA"),
        (2, None, None),
        (3, 10001, "a,b"),
        (4, None, None),
    ]
    assert collect_rows(files.describe_columns(df)) == [
        ("id", 1, "bigint", 4),
        ("zip", 2, "int", 2),
        ("note.text", 3, "string", 2),
    ]


def test_schema_inference_can_be_disabled(spark, csv_file):
    assert files.read_csv(spark, csv_file, infer_schema=False).first()["ZIP"] == "07030"


def test_header_can_be_disabled(spark, csv_file):
    first_row = files.read_csv(spark, csv_file, header=False).first()
    assert first_row.asDict() == {"_c0": "ID", "_c1": "ZIP", "_c2": "Note.Text"}


def test_read_csv_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="absent"):
        files.read_csv(spark, str(tmp_path / "absent"))


def test_positional_csv_schema_is_independent_of_first_line(spark, tmp_path):
    path = tmp_path / "input.csv"
    path.write_bytes(b'ONE\r\n\r\n  \n007, NA ,dropped\n"",\n#1,"12\\" a\\\\b"')
    assert collect_rows(files.read_positional_csv(spark, str(path), width=2)) == [
        ("ONE", None),
        ("007", " NA "),
        (None, None),
        ("#1", '12" a\\\\b'),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_write_overwrites_path_and_preserves_values(
    spark, awkward_dir, tmp_path, file_format
):
    tables = open_tables(spark, awkward_dir)
    files.write_table(tables.damages, str(tmp_path), file_format)
    assert_rows_equal(
        files.publish(tables.units, str(tmp_path), file_format), tables.units.collect()
    )


def test_write_defaults_to_csv_with_header_in_each_file(spark, tmp_path):
    texts = [' "STOP", §1 ', "", "  ", None, "two\nlines"]
    charges = make_df(
        spark, CHARGES, [{"crash_id": 1, "charge": text} for text in texts]
    )
    files.write_table(spark.range(1), str(tmp_path))
    files.write_table(charges.repartition(2), str(tmp_path))
    headers = [path.read_text().splitlines()[0] for path in tmp_path.glob("*.csv")]
    assert headers == ["crash_id,unit_nbr,charge,citation_nbr"] * 2
    assert_rows_equal(
        files.read_table(spark, str(tmp_path), charges.schema).select("charge"),
        [('"STOP", §1',), (None,), (None,), (None,), ("two\nlines",)],
    )


def test_failed_write_raises(spark, tmp_path):
    with pytest.raises(Exception, match="no good"):
        files.write_table(
            spark.range(1).filter(raise_error("no good").isNull()), str(tmp_path)
        )


@pytest.mark.parametrize(
    "value",
    ["if(id = 900, raise_error('no good'), id)", "array(id)"],
    ids=["row", "type"],
)
def test_failed_write_preserves_previous_output(spark, tmp_path, value):
    files.write_table(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="no good|ARRAY"):
        files.write_table(spark.range(1000).selectExpr(f"{value} AS id"), str(tmp_path))
    assert_rows_equal(files.read_table(spark, str(tmp_path), "id long"), zip(range(3)))
