import pytest

from tests.support import assert_rows_equal, collect_rows, settings
from wreckoner.schema import DAMAGES, PERSONS, RECORD_TABLES
from wreckoner.sources.loading import InputError, load_tables


@pytest.fixture
def write_inputs(tmp_path):
    """Return a function that writes the six input CSVs; omitted tables get a header-only file."""

    def write(**csv_by_table):
        for spec in RECORD_TABLES:
            (tmp_path / spec.name).write_text(
                csv_by_table.get(spec.name, ",".join(spec.columns))
            )
        return {spec.name: str(tmp_path / spec.name) for spec in RECORD_TABLES}

    return write


@pytest.fixture
def load_folder(spark, write_inputs, tmp_path):
    """Return a function that writes ``{file name: CSV text}`` to a folder and loads it as damages."""

    def load(files):
        folder = tmp_path / "folder"
        folder.mkdir()
        for name, text in files.items():
            (folder / name).write_text(text)
        return load_tables(spark, {**write_inputs(), DAMAGES.name: str(folder)}).damages

    return load


def test_deduplicates_on_all_columns(spark, write_inputs):
    paths = write_inputs(
        damages="Desk.Note,DAMAGED_PROPERTY,CRASH_ID\n"
        "a,NA,1\na,NA,01\nb,NA,1\n, gate,2\n,GATE,2\n,,\n,,\n"
    )
    tables = load_tables(spark, paths)
    assert tables.damages.columns == ["crash_id", "damaged_property", "desk.note"]
    assert_rows_equal(
        tables.damages,
        [
            (1, "NA", "a"),
            (1, "NA", "b"),
            (2, " gate", None),
            (2, "GATE", None),
            (None, None, None),
        ],
    )
    empty_summaries = [
        (spec.name, 0, 0, 0) for spec in RECORD_TABLES if spec is not DAMAGES
    ]
    assert_rows_equal(tables.summary(), [("damages", 7, 5, 2), *empty_summaries])


def test_zip_codes_stay_strings_and_unparseable_counts_become_null(spark, write_inputs):
    text = ",".join(PERSONS.required) + "\n1,1,MALE,1.5,,,,,,07030"
    person = load_tables(spark, write_inputs(primary_person=text)).persons.first()
    assert (person.drvr_zip, person.death_cnt, person.prsn_age) == ("07030", None, None)


def test_each_file_in_folder_is_parsed_with_its_own_header(load_folder):
    files = {
        "first file.csv": "crash_id,damaged_property\n1,GATE\n",
        "second [2].csv": "\nDAMAGED_PROPERTY,NOTE,CRASH_ID\n7,seen,2\n",
        "third.csv": "crash_id,damaged_property\r\n3,TREE\r\n",
        "empty.csv": "",
    }
    assert_rows_equal(
        load_folder(files), [(1, "GATE", None), (2, "7", "seen"), (3, "TREE", None)]
    )


def test_detects_reordered_columns_with_compatible_types(load_folder):
    files = {
        "a.csv": "crash_id,damaged_property\n1,2\n",
        "b.csv": "damaged_property,crash_id\n3,4",
    }
    assert_rows_equal(load_folder(files), [(1, "2"), (4, "3")])


def test_loads_reordered_columns_regardless_of_split_read_order(spark, load_folder):
    """Only a file's first split contains the header, so keys in later splits appear unparseable."""
    files = {
        "a.csv": "crash_id,damaged_property\n" + "1,GATE\n" * 3000,
        "b.csv": "damaged_property,crash_id\n" + "TREE,2\n" * 3000,
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "6000"}):
        assert_rows_equal(load_folder(files), [(1, "GATE"), (2, "TREE")])


def test_error_reports_required_column_missing_from_any_file(load_folder):
    files = {
        "a.csv": "crash_id,damaged_property\n1,GATE\n2,TREE\n",
        "b.csv": "crash_id\n3\n",
    }
    with pytest.raises(
        InputError, match="damages lacks required columns: damaged_property"
    ):
        load_folder(files)


def test_files_that_share_a_header_are_read_only_once(load_folder, monkeypatch):
    monkeypatch.delattr("wreckoner.sources.loading._group_by_header")
    files = {
        "a.csv": "crash_id,damaged_property\n1,GATE",
        "b.csv": "CRASH_ID,DAMAGED_PROPERTY\n2,",
    }
    assert_rows_equal(load_folder(files), [(1, "GATE"), (2, None)])


@pytest.mark.parametrize(("text", "rows"), [("what,ever,what\n1,2,3", 1), ("", 0)])
def test_licence_tables_accept_any_header(spark, write_inputs, text, rows):
    assert (
        len(
            collect_rows(
                load_tables(spark, write_inputs(endorsements=text)).endorsements
            )
        )
        == rows
    )


def test_missing_column_error_reports_table_and_column(spark, write_inputs):
    with pytest.raises(InputError, match="charges lacks required columns: unit_nbr"):
        load_tables(spark, write_inputs(charges="crash_id,charge\n1,SPEEDING"))


@pytest.mark.parametrize("path", [None, "absent.csv"])
def test_missing_input_error_reports_table(spark, write_inputs, path):
    with pytest.raises(InputError, match="table restrictions"):
        load_tables(spark, {**write_inputs(), "restrictions": path})


def test_unparseable_key_raises_input_error(spark, write_inputs):
    with pytest.raises(InputError, match="damages has an unreadable crash_id: N/A"):
        load_tables(spark, write_inputs(damages="crash_id,damaged_property\nN/A,GATE"))
