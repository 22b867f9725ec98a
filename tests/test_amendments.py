"""Test amendments with incremental batches, replayed batches and interrupted runs."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_rows,
    make_crash_tables,
    write_data_dir,
)
from wreckoner.plans import amendments, amendments_sql
from wreckoner.sources.stored_table import StoredTable
from wreckoner.sources.tables import table_path

JOBS = [
    pytest.param(
        amendments.merge_unit_amendments,
        amendments_sql.MERGE_UNIT_AMENDMENTS,
        id="merge",
    ),
    pytest.param(
        amendments.refresh_make_casualties,
        amendments_sql.REFRESH_MAKE_CASUALTIES,
        id="refresh",
    ),
]


@pytest.mark.parametrize(("job", "statement"), JOBS)
def test_overlapping_batches_match_single_run(
    spark, awkward_dir, tmp_path, job, statement
):
    """The source units table is available only to the first run."""
    units = read_rows(awkward_dir, "units")
    changes = read_rows(awkward_dir, "unit_amendments")
    for batch_index, batch in enumerate([changes[:100], changes[80:], changes[:100]]):
        data_dir = write_data_dir(
            tmp_path / str(batch_index), units=units, unit_amendments=batch
        )
        if batch_index:
            Path(table_path(data_dir, "units")).unlink()
        result = job(spark, data_dir, str(tmp_path / "work"))
    assert_matches_sql(result, awkward_dir, statement)


def test_make_superseded_by_later_amendment_is_removed_from_totals(spark, tmp_path):
    unit = {
        "crash_id": 1,
        "unit_nbr": 1,
        "veh_make_id": "ALFA",
        "tot_injry_cnt": 2,
        "death_cnt": 0,
    }
    change = {**unit, "change_type": "UPSERT", "amended_ts": datetime(2022, 1, 1)}
    store = amendments.AmendedUnits(spark, str(tmp_path))
    for amendment_id, make in enumerate(["BTEA", "BETA"]):
        changes = [{**change, "amendment_id": amendment_id, "veh_make_id": make}]
        totals = store.refresh_make_totals(
            make_crash_tables(spark, units=[unit], unit_amendments=changes)
        )
    assert_rows_equal(totals, [("ALFA", 1, 0, 2, 0), ("BETA", 0, 1, 0, 2)])


def test_interrupted_merge_leaves_table_readable(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = amendments.AmendedUnits(spark, str(tmp_path))
    original_upsert = StoredTable.upsert

    def fail_on_units_upsert(table, *args):
        if table.path == store.units.path:
            raise InterruptedError
        original_upsert(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "upsert", fail_on_units_upsert)
        amendments.merge_unit_amendments(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(store.units.read(), awkward_dir, "SELECT DISTINCT * FROM units")

    merged = amendments.merge_unit_amendments(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(merged, awkward_dir, amendments_sql.MERGE_UNIT_AMENDMENTS)
    assert_matches_sql(
        store.quarantine.read(), awkward_dir, amendments_sql.QUARANTINED_AMENDMENTS
    )
