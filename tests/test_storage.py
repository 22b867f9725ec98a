from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows_equal, make_df
from wreckoner.operators.components import with_component
from wreckoner.schema import CRASH_KEY, DAMAGES
from wreckoner.sources.scratch import materialise, shared_root, temporary_folder
from wreckoner.sources.stored_table import StoredTable


@pytest.fixture
def damages(spark):
    return lambda *rows: make_df(
        spark, DAMAGES, (dict(zip(DAMAGES.columns, row)) for row in rows)
    )


@pytest.fixture
def table(spark, damages, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), damages().schema, CRASH_KEY, 3)


def test_unwritten_table_reads_as_empty(table):
    assert not table.exists()
    assert_rows_equal(table.read(), [])


def test_upsert_replaces_deletes_and_reinserts_rows_by_key(table, damages):
    is_deleted = col("damaged_property") == "gone"
    table.replace(
        damages((1, "a"), (1, "b"), (2, "c"), (3, "d"), (3, "e"), (None, "f"))
    )
    table.upsert(
        damages((1, "new"), (2, "gone"), (None, "null key"), (4, "added")), is_deleted
    )
    previous_df = table.read()
    table.upsert(damages((2, "back"), (4, "gone")), is_deleted)
    unchanged_rows = [(1, "new"), (3, "d"), (3, "e"), (None, "null key")]
    assert_rows_equal(previous_df, [*unchanged_rows, (4, "added")])
    assert_rows_equal(table.read(), [*unchanged_rows, (2, "back")])


def test_change_sets_are_compacted_into_snapshot(table, damages):
    for version in range(5):
        table.upsert(damages((version % 3, f"version {version}")))
    assert_rows_equal(
        table.read(), [(0, "version 3"), (1, "version 4"), (2, "version 2")]
    )
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    obsolete_dirs = {Path(path).name for path in table.obsolete_folders()}
    assert (
        len(active_dirs) == 2
        and len(obsolete_dirs) == 4
        and not active_dirs & obsolete_dirs
    )


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.upsert])
def test_cleanup_limits_directory_count_and_preserves_previous_runs(
    table, damages, write
):
    replace(table).replace(damages((1, "earlier run")))
    for version in range(14):
        write(table, damages((1, f"version {version}")))
        dirs = sorted(path.name for path in Path(table.path).iterdir())
        assert (
            dirs[0] == "000000001-snapshot"
            and len(dirs) <= 2 * table.max_change_sets + 2
        )
    assert_rows_equal(table.read(), [(1, "version 13")])


def test_connected_components_cleans_up_intermediate_tables(spark):
    root = Path(urlparse(shared_root(spark)).path)
    existing_dirs = set(root.glob("*/rows-*"))
    edges_df = spark.range(400).select("id", col("id") + 1)
    components_df = with_component(spark.range(401), "id", edges_df, edges_per_task=150)
    assert len(set(root.glob("*/rows-*")) - existing_dirs) == 1
    assert_rows_equal(components_df.select("component").distinct(), [(0,)])


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.upsert])
def test_uncommitted_write_is_not_visible(table, damages, write):
    table.replace(damages((1, "before")))
    write(table, damages((1, "unfinished")))
    max(Path(table.path).glob("*/_SUCCESS")).unlink()
    assert_rows_equal(table.read(), [(1, "before")])
    table.upsert(damages((2, "after")))
    assert_rows_equal(table.read(), [(1, "before"), (2, "after")])


def test_intermediate_tables_are_written_to_shared_dir(spark):
    assert all(
        shared_root(spark) in file for file in materialise(spark.range(3)).inputFiles()
    )


def test_temp_dir_is_removed_on_failure_without_affecting_other_data(spark):
    retained_df = materialise(spark.range(3))
    with pytest.raises(InterruptedError), temporary_folder(spark) as temp_dir:
        assert materialise(spark.range(2), temp_dir).count() == 2
        raise InterruptedError
    assert not Path(urlparse(temp_dir).path).exists()
    assert retained_df.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))
